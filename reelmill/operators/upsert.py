"""Keyed upserts whose result is independent of input order and batching."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergePolicy:
    """Defines which columns of a keyed table keep their earliest value and which take the latest.

    The table also stores `first_seen` and `last_seen`, the ordering values of the observations that supplied
    each set of columns. Both are null in rows written by other means. Such rows keep their `keep_first` values
    permanently, while any observation overwrites their `keep_last` values.
    """

    key: str
    keep_first: tuple[str, ...]
    keep_last: tuple[str, ...]

    @property
    def _first(self) -> Column:
        return F.struct(*self.keep_first, "first_seen")

    @property
    def _last(self) -> Column:
        return F.struct(*self.keep_last, "last_seen")

    def following(self, *columns: str) -> MergePolicy:
        """Return a copy of this policy with `keep_last` set to `columns`."""
        return replace(self, keep_last=columns)

    def condense(self, observations: DataFrame, order: Column) -> DataFrame:
        """Reduce observations to one row per key, using map-side aggregation before the shuffle."""
        return (
            observations.withColumns({"first_seen": order, "last_seen": order})
            .groupBy(self.key)
            .agg(
                F.min_by(self._first, "first_seen").alias("_first"),
                F.max_by(self._last, "last_seen").alias("_last"),
            )
            .select(self.key, "_first.*", "_last.*")
        )

    def changes(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the full rows that merging `incoming` (the output of `condense`) inserts or updates in `existing`.

        Filter `existing` to the incoming keys first so that a small batch never shuffles the whole table.
        """
        resolved = self._resolve(existing, incoming, "left")
        changed = resolved.where("NOT (_first <=> _old_first AND _last <=> _old_last)")
        return changed.select(self.key, "_first.*", "_last.*")

    def merged(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the full table after merging `incoming` (the output of `condense`) into `existing`."""
        return self._resolve(existing, incoming, "full").select(
            self.key, "_first.*", "_last.*"
        )

    def without(
        self, history: DataFrame, retracted: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        """Recompute rows with the `retracted` observations (key, `seen`) rolled back and `incoming` merged in.

        `history` holds the current and all previous rows for the keys. Keys with only retracted observations are
        dropped. A key with any remaining observation keeps a complete row, retaining old values where necessary.
        """
        for seen_col in ("first_seen", "last_seen"):
            flags = retracted.select(
                self.key,
                F.col("seen").alias(seen_col),
                F.lit(True).alias(f"{seen_col}_retracted"),
            )
            history = history.join(flags.distinct(), [self.key, seen_col], "left")
        is_first_valid = F.isnull("first_seen_retracted")
        is_last_valid = F.isnull("last_seen_retracted")
        return (
            history.unionByName(incoming, allowMissingColumns=True)
            .groupBy(self.key)
            .agg(
                F.min_by(self._first, F.struct(~is_first_valid, "first_seen")).alias(
                    "_first"
                ),
                F.max_by(self._last, F.struct(is_last_valid, "last_seen")).alias(
                    "_last"
                ),
                F.bool_or(is_first_valid | is_last_valid).alias("_observed"),
            )
            .where("_observed")
            .select(self.key, "_first.*", "_last.*")
        )

    def _resolve(self, existing: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
        old_values = existing.select(
            self.key, self._first.alias("_old_first"), self._last.alias("_old_last")
        )
        is_earlier = F.expr("_old_first IS NULL OR first_seen < _old_first.first_seen")
        is_later = F.expr("last_seen >= coalesce(_old_last.last_seen, last_seen)")
        return incoming.join(old_values, self.key, how).withColumns(
            {
                "_first": F.when(is_earlier, self._first).otherwise(
                    F.col("_old_first")
                ),
                "_last": F.when(is_later, self._last).otherwise(F.col("_old_last")),
            }
        )


def upsert_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing rows that match on `key`."""
    return existing.join(incoming, key, "left_anti").unionByName(
        incoming.select(*existing.columns)
    )


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, key: str, order: str
) -> DataFrame:
    """Return the first `incoming` row by `order` for each key that is not in `existing`."""
    values = F.struct(
        *(column for column in incoming.columns if column not in (key, order))
    )
    first_rows = (
        incoming.groupBy(key)
        .agg(F.min_by(values, order).alias("_first"))
        .select(key, "_first.*")
    )
    return first_rows.join(existing, key, "left_anti")
