"""Check that table writes are published atomically and that scratch space uses shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmill import Lake
from reelmill.session import run_concurrently
from reelmill.storage import folders, scratch
from reelmill.storage import table as table_module
from reelmill.storage.lake import TableSpec, resolve_namespace
from tests.support import assert_rows

COLUMNS = "key string, value int"
SPEC = TableSpec("raw", "pairs", COLUMNS, key=("key",))


def test_upsert_replaces_rows_by_key_and_deletes_specified_keys(lake, table):
    pairs = lake.table(SPEC)
    assert pairs.read().isEmpty()
    pairs.overwrite(table(COLUMNS, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    pairs.upsert(
        table(COLUMNS, ("a", 3), (None, 2)),
        replacing=table("key string", ("a",), ("b",), ("z",)),
    )
    assert_rows(pairs.read(), [("a", 3), ("c", 1), (None, 2)])
    pairs.upsert(table(COLUMNS, ("b", 4), ("b", 4), ("a", None)))
    assert_rows(
        lake.table(SPEC).read(), [("a", None), ("b", 4), ("b", 4), ("c", 1), (None, 2)]
    )


def test_staged_write_is_isolated_and_fails_on_concurrent_modification(lake, table):
    pairs = lake.table(SPEC)
    pairs.upsert(table(COLUMNS, ("a", 1)))
    staged = pairs.stage_changes(table(COLUMNS, ("a", 2), ("b", 3)))
    assert_rows(pairs.read(), [("a", 1)])
    assert_rows(pairs.read(including=staged), [("a", 2), ("b", 3)])
    assert_rows(pairs.touched_by(staged, "value"), [(1,), (2,), (3,)])
    lake.table(SPEC).upsert(table(COLUMNS, ("c", 4)))
    with pytest.raises(RuntimeError, match="changed by another job"):
        pairs.publish(staged)
    assert_rows(pairs.read(), [("a", 1), ("c", 4)])


def test_overwrite_is_atomic_and_can_read_from_target_table(lake, table):
    original_df = lake.overwrite("mart", "pairs", table(COLUMNS, ("a", 1)))
    with pytest.raises(Exception, match="lost"):
        lake.overwrite(
            "mart",
            "pairs",
            original_df.selectExpr("key", "CAST(raise_error('lost') AS int) AS value"),
        )
    assert_rows(lake.read("mart", "pairs"), [("a", 1)])
    assert_rows(
        lake.overwrite(
            "mart", "pairs", original_df.selectExpr("key", "value + 1 AS value")
        ),
        [("a", 2)],
    )
    assert_rows(
        lake.overwrite("mart", "pairs", original_df.selectExpr("*", "7 AS `2026/01`")),
        [("a", 1, 7)],
    )


def test_catalog_reflects_upserts_and_changes_are_compacted_at_threshold(
    spark, lake, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_CHANGES", 3)
    pairs = lake.table(SPEC)
    pairs.create()
    for value, table_type in enumerate(["VIEW", "VIEW", "EXTERNAL", "VIEW"]):
        pairs.upsert(table(COLUMNS, ("a", value), (f"key{value}", value)))
        assert_rows(
            spark.table(pairs.name),
            [("a", value), *((f"key{n}", n) for n in range(value + 1))],
        )
        assert spark.catalog.getTable(pairs.name).tableType == table_type
    superseded = [path for path in lake.superseded() if "/published/" not in path]
    assert len(superseded) == 4
    assert not any(
        Path(folder).name in path
        for folder in superseded
        for path in pairs.read().inputFiles()
    )


@pytest.fixture
def videos(spark, lake, monkeypatch):
    """Create a table of 40,000 videos in 500 channels, large enough to be partitioned."""
    monkeypatch.setattr(table_module, "PARTITION_BYTES", 60_000)
    schema = "video bigint, channel bigint, title string"
    videos = lake.table(
        TableSpec("raw", "videos", schema, key=("video",), lookups=("video", "channel"))
    )
    df = spark.range(40_000).selectExpr(
        "id AS video", "id % 500 AS channel", "sha2(string(id), 256) AS title"
    )
    videos.overwrite(df)
    videos.upsert(df.limit(1))
    return videos


def count_files_read(df):
    """Execute `df` and return the total number of files read by its scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(
        metrics.apply("numFiles").value()
        for metrics in scan_metrics
        if metrics.contains("numFiles")
    )


def test_small_batch_lookup_prunes_partitions(spark, videos, table, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        count_files_read(videos.read()) == 64
        and spark.table(videos.name).count() == 40_000
    )
    videos.upsert(table("video bigint, channel bigint, title string", (7, 8, "Moved")))
    for column, value, expected_count in [
        ("video", 7, 1),
        ("channel", 7, 79),
        ("channel", 8, 81),
    ]:
        matched_df = videos.matching(table(f"{column} bigint", (value,)))
        assert (
            matched_df.count() == expected_count and count_files_read(matched_df) <= 12
        )
    assert videos.matching(table("video bigint")).isEmpty()
    assert spark.table(videos.name).agg(
        F.count("*"), F.count_distinct("video")
    ).first() == (40_000, 40_000)


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, lake, videos, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_CHANGES", 3)
    snapshot = videos.history()[-1]
    for batch in range(6):
        df = table(
            "video bigint, channel bigint, title string",
            (0, 0, f"Edit {batch}"),
            (-1 - batch, 0, "New"),
        )
        videos.upsert(df, replacing=table("video bigint", (batch + 1,)))
    for path in lake.superseded():
        file_system, location = folders.locate(spark, path)
        assert file_system.delete(location, True)
    base_write, *changes = table_module.get_current_writes(videos.history())
    assert base_write == snapshot and len(changes) < 3
    expected = [(0, 0, "Edit 5"), *((video, 0, "New") for video in range(-6, 0))]
    assert_rows(videos.read().where("video <= 6"), expected)
    assert_rows(spark.table(videos.name).where("video <= 6"), expected)


def test_table_stays_writable_and_retains_labels_after_old_versions_expire(
    spark, lake, table
):
    pairs = lake.table(SPEC)
    pairs.publish(pairs.stage_snapshot(table(COLUMNS, ("a", 1)), label="first"))
    unpublished_write = pairs.stage_changes(table(COLUMNS, ("never", 0)))
    pairs.upsert(table(COLUMNS, ("b", 2)))
    pairs.compact()
    expired_paths = list(lake.superseded())
    assert f"{pairs.folder}/{unpublished_write.folder}" in expired_paths
    for path in expired_paths:
        file_system, location = folders.locate(spark, path)
        assert file_system.delete(location, True)
    pairs.upsert(table(COLUMNS, ("a", 3)))
    assert_rows(pairs.read(), [("a", 3), ("b", 2)])
    assert [(write.number, write.label) for write in pairs.history()] == [
        (1, "first"),
        (3, ""),
        (4, ""),
    ]
    assert not list(lake.superseded())


def test_existing_tables_are_rediscovered_with_empty_catalog(spark, table, tmp_path):
    root = str(tmp_path / "it's a lake")
    Lake(spark, root, {"mart": scratch.make_unique_name("before")}).overwrite(
        "mart", "pairs", table(COLUMNS, ("a", 1))
    )
    assert_rows(
        Lake(spark, root, {"mart": scratch.make_unique_name("after")}).read(
            "mart", "pairs"
        ),
        [("a", 1)],
    )


def test_overwrite_refuses_to_replace_managed_table(lake, table):
    table("other int", (1,)).write.saveAsTable(lake.name("mart", "theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.overwrite("mart", "theirs", table(COLUMNS, ("a", 1)))
    assert_rows(lake.read("mart", "theirs"), [(1,)])


def test_layer_uses_trimmed_custom_namespace_or_default(spark, tmp_path):
    assert [resolve_namespace(custom, "public") for custom in (None, " mart ")] == [
        "public",
        "mart",
    ]
    lake = Lake(spark, str(tmp_path), {"mart": " gold "}, default_namespace="common")
    assert [lake.name(layer, "t") for layer in ("mart", "staging")] == [
        "gold.t",
        "common.t",
    ]
    assert spark.catalog.databaseExists("gold") and spark.catalog.databaseExists(
        "common"
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, table):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = scratch.materialize(table(COLUMNS, ("a", 1)), "test")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert checkpoint_dir in Lake.scratch(spark, "test").root


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("doubling")
    df = spark.range(1, 4)
    for expected in (12, 24, 48):
        df, metrics = checkpointer.advance(
            df.selectExpr("id * 2 AS id"), total=F.sum("id")
        )
        assert metrics == {"total": expected}
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("doubling_*"))) == 1
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    local_session = make_fake_session("local[2]")
    assert Path(scratch.get_shared_folder(local_session)).is_dir()
    assert scratch.get_shared_folder(local_session) == scratch.get_shared_folder(
        local_session
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn"))


def test_concurrent_steps_all_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: finished.append(spark.range(3).count()),
            },
        )
    assert finished == [3]


def test_bucketed_scratch_folder_writes_one_file_per_bucket_and_cleans_up(spark):
    tables_before = spark.catalog.listTables()
    with scratch.ScratchFolder(spark, "bucketed") as folder:
        bucketed_df = folder.write_bucketed(
            spark.range(100, numPartitions=5), "id", buckets=3
        )
        assert (
            len(bucketed_df.inputFiles()) == 3
            and spark.catalog.listTables() == tables_before
        )
        assert_rows(bucketed_df.groupBy("id").count(), [(i, 1) for i in range(100)])
    assert folders.list_names(spark, folder.path) == []
