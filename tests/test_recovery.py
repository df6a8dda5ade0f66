"""Jobs produce the same results after task failures and the loss of cached blocks and shuffle files."""

import pytest
from pyspark import TaskContext

from reelmill.plans import (
    audits_sql,
    extraction_sql,
    growth_sql,
    pages_sql,
    refresh_sql,
    tags_sql,
)
from reelmill.reports import discover_reports
from reelmill.storage.scratch import ScratchFolder
from reelmill.storage.table import Table
from tests.support import assert_rows, query_duckdb


def fail_first_attempt(df, failure_marker):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise InterruptedError

    return df.mapInArrow(yield_then_fail, df.schema)


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as happens when the executor that holds them is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("name", "statements"),
    [
        ("refresh_raw_posts", refresh_sql),
        ("stats_request_batches", extraction_sql),
        ("post_edit_history", growth_sql),
        ("frequent_tag_sets", tags_sql),
        ("creator_identity_groups", audits_sql),
        ("creator_page_influence", pages_sql),
    ],
)
def test_writes_recover_from_task_failure_and_executor_loss(
    spark, messy_dir, monkeypatch, tmp_path, name, statements
):
    failure_marker = tmp_path / "a task died"

    def inject_failures(write):
        def write_with_failures(self, df, *args, **kwargs):
            simulate_executor_loss(spark)
            return write(self, fail_first_attempt(df, failure_marker), *args, **kwargs)

        return write_with_failures

    monkeypatch.setattr(ScratchFolder, "write", inject_failures(ScratchFolder.write))
    monkeypatch.setattr(Table, "stage_snapshot", inject_failures(Table.stage_snapshot))
    _, expected = query_duckdb(messy_dir, getattr(statements, f"{name.upper()}_SQL"))
    assert_rows(discover_reports()[name](spark, messy_dir), expected)
    assert failure_marker.exists()
