"""Write-audit-publish overwrites and upserts for plain Parquet tables, which do not support MERGE.

Each write is staged in a new folder and committed by an empty marker file. Writes are therefore atomic, and
can read the table they replace. Jobs that change most rows write a new snapshot. Jobs that change few rows
write only a delta, which a view merges with the snapshot on read. Once `MAX_PENDING_CHANGES` deltas accumulate
they are compacted; the snapshot is rewritten only when they are large relative to it. Large writes are
hash-partitioned on the lookup columns.

This module never deletes files. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.operators.joins import lookup_join, union_all
from reelmill.sources.tables import create_empty_df
from reelmill.storage import catalog, folders
from reelmill.storage.scratch import make_unique_name

log = logging.getLogger(__name__)

MAX_PENDING_CHANGES = 16
# Compaction starts at the first write that is at most this many times the size of all later writes combined.
FOLD_RATIO = 4
PARTITION_BYTES = 512 << 20

# Merge-on-read: a row is current unless a later write contains its key.
CURRENT_ROWS = """
SELECT {columns}
FROM (
    SELECT {columns}, 0 AS _write FROM {snapshot}
    UNION ALL
    SELECT {columns}, _write FROM {changes} WHERE NOT _removed
) AS written
LEFT ANTI JOIN (SELECT {key}, max(_write) AS _write FROM {all_changes} GROUP BY {key}) AS latest
    ON {same_key} AND written._write < latest._write
"""


@dataclass(frozen=True)
class TableWrite:
    """One data folder, holding either a full snapshot or a delta on top of earlier writes."""

    folder: str
    label: str = ""

    @classmethod
    def after(
        cls,
        history: list[TableWrite],
        kind: str,
        label: str = "",
        parts: int = 1,
        folds: int = 0,
    ) -> TableWrite:
        """Create the next write, with a unique folder name that sorts after those in `history`."""
        version = history[-1].number + 1 if history else 1
        return cls(
            make_unique_name(f"{version:010d}_{kind}_parts-{parts}_folds-{folds}"),
            label,
        )

    @property
    def number(self) -> int:
        return int(self.folder.split("_")[0])

    @property
    def is_snapshot(self) -> bool:
        return self.folder.split("_")[1] == "snapshot"

    @property
    def parts(self) -> int:
        """Number of hash partitions per lookup column."""
        return self._stated("parts", 1)

    @property
    def folds(self) -> int:
        """Number of immediately preceding deltas compacted into this write."""
        return self._stated("folds", 0)

    @property
    def marker(self) -> str:
        return f"published/{self.folder}~{self.label}"

    def _stated(self, name: str, default: int) -> int:
        return int(self.folder.partition(f"_{name}-")[2].partition("_")[0] or default)


class Table:
    """A table stored under `folder` and registered as `name`. `lookups` are the columns used for partition pruning."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        lookups: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.lookups = lookups

    def history(self) -> list[TableWrite]:
        """Return the published writes, oldest first."""
        return list_published_writes(self.spark, self.folder)

    def read(self, including: TableWrite | None = None) -> DataFrame:
        """Read the current rows, optionally with the staged write `including` applied."""
        scans = [self._scan(write) for write in self._current(including)]
        return self._overlaid(scans, scans)

    def matching(
        self, lookup_values: DataFrame, including: TableWrite | None = None
    ) -> DataFrame:
        """Like `read`, but filtered to the single-column `lookup_values`, pruning partitions where possible."""
        (column,) = lookup_values.columns
        writes = self._current(including)
        scans = full_scans = [self._scan(write) for write in writes]
        if (
            column in self.lookups
            and (max_parts := max((write.parts for write in writes), default=1)) > 1
        ):
            # Partition counts are powers of two, so IDs for the largest count determine those for smaller counts.
            partition_ids = [
                part
                for (part,) in lookup_values.select(_part(column, max_parts))
                .distinct()
                .collect()
            ]
            scans = [
                (
                    scan.where(
                        F.col(f"{column}_part").isin(
                            *{part % write.parts for part in partition_ids}
                        )
                    )
                    if write.parts > 1
                    else scan
                )
                for scan, write in zip(full_scans, writes, strict=True)
            ]
        rows = self._overlaid(scans, scans if column in self.key else full_scans)
        return lookup_join(rows, lookup_values, [column], "left_semi")

    def rows_of(self, write: TableWrite) -> DataFrame:
        """Return the rows added by `write`, excluding tombstones."""
        rows = self._scan(write)
        return (rows if write.is_snapshot else rows.where("NOT _removed")).select(
            *self.schema.names
        )

    def written_rows(self) -> int:
        """Count the rows that a full read scans, including superseded ones, without shuffling them."""
        scans = [self._scan(write) for write in self._current(None)]
        return union_all(scans).count() if scans else 0

    def touched_by(self, staged_write: TableWrite, column: str) -> DataFrame:
        """Return the distinct values of `column` in the rows that `staged_write` adds and the rows they replace."""
        added_rows = self.rows_of(staged_write)
        return (
            added_rows.unionByName(self.matching(added_rows.select(*self.key)))
            .select(column)
            .distinct()
        )

    def create(self) -> None:
        """Ensure that the table exists and is registered in the catalog, preserving existing rows."""
        if history := self.history():
            self._show_in_catalog(*get_current_writes(history))
        else:
            self.overwrite(self.read())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self.publish(self.stage_snapshot(rows))

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `rows` by key, and delete keys that are in `replacing` but not in `rows`."""
        self.publish(self.stage_changes(rows, replacing))

    def compact(self) -> None:
        """Compact pending deltas into a snapshot to speed up repeated reads."""
        if len(get_current_writes(self.history())) > 1:
            self.overwrite(self.read())
        else:
            self.create()

    def stage_snapshot(self, rows: DataFrame, label: str = "") -> TableWrite:
        """Stage an overwrite. `label` is published with the snapshot to record its provenance."""
        history = self.history()
        write = TableWrite.after(
            history, "snapshot", label, self._parts_for(get_current_writes(history))
        )
        self._write(write, rows.select(*self.schema.names))
        return write

    def stage_changes(
        self, rows: DataFrame, replacing: DataFrame | None = None
    ) -> TableWrite:
        """Stage an upsert, which is invisible to readers until it is published."""
        history = self.history()
        if not history:
            return self.stage_snapshot(rows)
        write = TableWrite.after(history, "changes")
        changes = rows.select(*self.schema.names, F.lit(False).alias("_removed"))
        if replacing is not None:
            tombstones = replacing.select(*self.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(write, changes.withColumn("_write", F.lit(write.number)))
        return write

    def publish(self, write: TableWrite) -> None:
        """Commit a staged write, then compact the table if needed."""
        history = self.history()
        if history and history[-1].number >= write.number:
            raise RuntimeError(
                f"{self.name} was changed by another job after this write was staged"
            )
        folders.make_marker(self.spark, f"{self.folder}/{write.marker}")
        log.info("Published %s to %s", write.folder, self.name)
        writes = get_current_writes([*history, write])
        self._show_in_catalog(*writes)
        if len(writes) > MAX_PENDING_CHANGES:
            sizes = [self._size(write) for write in writes]
            eligible_indices = (
                i
                for i, size in enumerate(sizes)
                if size <= FOLD_RATIO * sum(sizes[i + 1 :])
            )
            self._fold(writes[next(eligible_indices, -2) :])
        elif (
            not write.is_snapshot
            and writes[0].parts == 1
            and self._parts_for(writes[:1]) > 1
        ):
            # The first snapshot is written before its size is known, so partition it now for subsequent batches.
            self._fold(writes)

    def _fold(self, writes: list[TableWrite]) -> None:
        """Compact the trailing `writes` into a single equivalent write."""
        if writes[0].is_snapshot:
            self.overwrite(self.read())
            return
        changes = union_all(map(self._scan, writes))
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_write").alias("_write")
        )
        rows = lookup_join(changes, latest_versions, [*self.key, "_write"], "left_semi")
        write = TableWrite.after(
            writes, "changes", parts=self._parts_for(writes), folds=len(writes)
        )
        self._write(write, rows.select(*self.schema.names, "_removed", "_write"))
        self.publish(write)

    def _current(self, including: TableWrite | None) -> list[TableWrite]:
        return get_current_writes(self.history() + ([including] if including else []))

    def _size(self, write: TableWrite) -> int:
        return folders.size(self.spark, self._path(write))

    def _parts_for(self, replaced_writes: list[TableWrite]) -> int:
        """Choose the partition count per lookup column from the total size of `replaced_writes`."""
        total_bytes = sum(map(self._size, replaced_writes)) if self.lookups else 0
        return next(
            2**bits
            for bits in count()
            if PARTITION_BYTES << (bits * len(self.lookups)) >= total_bytes
        )

    def _write(self, write: TableWrite, rows: DataFrame) -> None:
        part_cols = {
            f"{column}_part": _part(column, write.parts)
            for column in self.lookups
            if write.parts > 1
        }
        if part_cols:
            rows = (
                rows.withColumns(part_cols)
                .hint("rebalance", *part_cols)
                .sortWithinPartitions(*part_cols, *self.key)
            )
        rows.write.options(**folders.NO_SUCCESS_MARKER_OPTIONS).parquet(
            self._path(write), partitionBy=list(part_cols)
        )
        if part_cols and not self._size(write):
            # An empty partitioned write produces no files, but the catalog view needs one to infer the schema.
            first_partition = "/".join(f"{name}=0" for name in part_cols)
            create_empty_df(self.spark, rows.drop(*part_cols).schema).write.parquet(
                f"{self._path(write)}/{first_partition}"
            )

    def _scan(self, write: TableWrite) -> DataFrame:
        schema = StructType(list(self.schema))
        if not write.is_snapshot:
            schema.add("_removed", "boolean").add("_write", "integer")
        for column in self.lookups if write.parts > 1 else ():
            schema.add(f"{column}_part", "integer")
        return self.spark.read.schema(schema).parquet(self._path(write))

    def _overlaid(
        self, scans: list[DataFrame], key_scans: list[DataFrame]
    ) -> DataFrame:
        """Merge the `scans` of the current writes, dropping rows whose key has a later version in `key_scans`."""
        if len(scans) < 2:
            return (
                scans[0].select(*self.schema.names)
                if scans
                else create_empty_df(self.spark, self.schema)
            )
        query = self._current_rows("{snapshot}", "{changes}", "{all_changes}")
        changes = union_all(scans[1:])
        all_changes = union_all(key_scans[1:])
        return self.spark.sql(
            query, snapshot=scans[0], changes=changes, all_changes=all_changes
        )

    def _show_in_catalog(self, snapshot: TableWrite, *changes: TableWrite) -> None:
        if changes:
            base, *deltas = (
                f"parquet.`{self._path(write)}`" for write in (snapshot, *changes)
            )
            columns = ", ".join([*self.schema.names, "_removed", "_write"])
            deltas_sql = (
                "("
                + " UNION ALL ".join(
                    f"SELECT {columns} FROM {delta}" for delta in deltas
                )
                + ")"
            )
            catalog.register_view(
                self.spark, self.name, self._current_rows(base, deltas_sql, deltas_sql)
            )
        else:
            catalog.register_external_table(
                self.spark, self.name, self._path(snapshot), self.schema
            )

    def _current_rows(self, snapshot: str, changes: str, all_changes: str) -> str:
        return CURRENT_ROWS.format(
            columns=", ".join(self.schema.names),
            key=", ".join(self.key),
            same_key=" AND ".join(
                f"written.{column} <=> latest.{column}" for column in self.key
            ),
            snapshot=snapshot,
            changes=changes,
            all_changes=all_changes,
        )

    def _path(self, write: TableWrite) -> str:
        return f"{self.folder}/{write.folder}"


def _part(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), parts).cast("int")


def list_published_writes(spark: SparkSession, folder: str) -> list[TableWrite]:
    """List the published writes of the table under `folder`, oldest first."""
    return [
        TableWrite(*marker.split("~", 1))
        for marker in folders.list_names(spark, f"{folder}/published")
    ]


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the obsolete data folders and commit markers of the table under `folder`."""
    writes = list_published_writes(spark, folder)
    current_folders = [write.folder for write in get_current_writes(writes)] or [""]
    older_folders = (
        name
        for name in folders.list_names(spark, folder)
        if name[0].isdigit() and name < current_folders[-1]
    )
    markers = [
        write.marker
        for write in writes
        if write.folder < current_folders[0] and not write.label
    ]
    return [
        f"{folder}/{name}"
        for name in (*markers, *older_folders)
        if name not in current_folders
    ]


def get_current_writes(writes: list[TableWrite]) -> list[TableWrite]:
    """Return the latest snapshot and the subsequent deltas that compaction has not superseded."""
    current: list[TableWrite] = []
    for write in writes:
        current = (
            [write]
            if write.is_snapshot
            else [*current[: len(current) - write.folds], write]
        )
    return current
