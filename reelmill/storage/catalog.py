"""Catalog helpers for registering external tables over existing files and saving managed copies for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Table property that marks a managed table as created by this library.
MANAGED_COPY_PROPERTY = "reelmill.copy"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace `name` if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register `name` as an external table over the Parquet files at `path`.

    An existing external table with the same schema is repointed in one catalog update, so it stays available to readers.
    """
    table_type = _get_existing_table_type(spark, name)
    if (
        table_type == "TABLE"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
        return
    if table_type:
        spark.sql(f"DROP {table_type} {name}")
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    using_clause = (
        f"parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(path)}"
    )
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {using_clause}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register `query` as the view `name`, replacing any existing view or external table."""
    if _get_existing_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def save_managed(df: DataFrame, name: str, file_format: str) -> None:
    """Fully overwrite the managed table `name`. Raises `ValueError` if it exists but wasn't created by this function."""
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and (MANAGED_COPY_PROPERTY, "true")
        not in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    ):
        raise ValueError(f"{name} exists and is not one of this library's copies")
    df.write.saveAsTable(name, format=file_format, mode="overwrite")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{MANAGED_COPY_PROPERTY}' = 'true')"
    )


def get_table_format(spark: SparkSession, name: str) -> str:
    """Return the table's file format as recorded in the catalog, in lowercase."""
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }["Provider"].lower()


def _get_existing_table_type(spark: SparkSession, name: str) -> str | None:
    """Return TABLE, VIEW or None. Raises for a managed table: we don't own it, and dropping it would delete its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and is not an external table")
    return "VIEW" if table_type == "VIEW" else "TABLE"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
