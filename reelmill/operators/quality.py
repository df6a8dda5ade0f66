"""Uniqueness and not-null checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.totals import total


class QualityError(Exception):
    """Raised when a table fails required data quality checks."""


@dataclass(frozen=True)
class TableChecks:
    """Unique and not-null constraints on the columns of a table."""

    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    def report(self, model: str, rows: DataFrame) -> DataFrame:
        """Return one row per check, with columns model, column_name, test, failures and passed.

        A not_null check counts null rows; a unique check counts non-null values that occur more than once.
        All checks share one scan of `rows`.
        """
        null_counts = {name: F.count_if(F.isnull(name)) for name in self.not_null}
        duplicate_counts = {}
        if self.unique:
            values = F.posexplode(
                F.array(*(F.col(name).cast("string") for name in self.unique))
            )
            by_value = rows.select(
                *self.not_null, values.alias("_column", "_value")
            ).groupBy("_column", "_value")
            rows = by_value.agg(
                F.count("_value").alias("_rows"),
                *(count.alias(name) for name, count in null_counts.items()),
            )
            null_counts = {
                name: total(F.when(F.col("_column") == 0, F.col(name)))
                for name in self.not_null
            }
            duplicate_counts = {
                name: F.expr(f"count_if(_column = {n} AND _rows > 1)")
                for n, name in enumerate(self.unique)
            }
        results = [
            _build_check_result(name, check_type, failures)
            for check_type, counts in [
                ("unique", duplicate_counts),
                ("not_null", null_counts),
            ]
            for name, failures in counts.items()
        ]
        return (
            rows.agg(F.array(*results).alias("results"))
            .select(F.lit(model).alias("model"), F.inline("results"))
            .withColumn("passed", F.col("failures") == 0)
        )

    def require(self, model: str, rows: DataFrame) -> None:
        """Raise a `QualityError` unless `rows` pass every check."""
        raise_on_failure(self.report(model, rows))


def _build_check_result(column: str, check_type: str, failures: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(check_type).alias("test"),
        failures.alias("failures"),
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise a `QualityError` listing any failed checks in `report`, which has one row per check."""
    failed_checks = [
        f"{check.test}({check.model}.{check.column_name}): {check.failures}"
        for check in report.collect()
        if not check.passed
    ]
    if failed_checks:
        raise QualityError("failed checks: " + ", ".join(sorted(failed_checks)))
