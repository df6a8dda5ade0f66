"""Data lake tables under one root folder, organized into layers that each map to a catalog namespace."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.session import run_concurrently
from reelmill.sources.tables import SCHEMAS, Inputs, MissingTableError, load, table_path
from reelmill.storage import folders
from reelmill.storage.catalog import (
    create_namespace,
    register_external_table,
    register_view,
)
from reelmill.storage.scratch import ScratchFolder, register_cleanup
from reelmill.storage.table import Table, list_published_writes, list_superseded_paths

LAYERS = (
    "export",
    "analysis",
    "raw",
    "staging",
    "intermediate",
    "mart",
    "audit",
    "archive",
    "published",
)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a keyed table: layer, name, DDL schema, upsert key and lookup columns."""

    layer: str
    name: str
    columns: str
    key: tuple[str, ...]
    lookups: tuple[str, ...] = ()


def resolve_namespace(custom: str | None, default: str) -> str:
    """Return the custom namespace, trimmed and unprefixed, or `default` if none is set."""
    return default if custom is None else custom.strip()


class Lake:
    """The tables and views of one environment, such as production or a developer's copy.

    `namespaces` maps layers to custom namespaces; unmapped layers share `default_namespace`.
    If `namespaces` is omitted, each layer uses its own name as its namespace.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Mapping[str, str | None] | None = None,
        default_namespace: str = "default",
    ):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._custom = (
            {layer: layer for layer in LAYERS}
            if namespaces is None
            else dict(namespaces)
        )
        self._default = default_namespace
        self._created: set[str] = set()
        self._creating = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Lake:
        """Create an empty temporary lake in the cluster's shared folder, with namespaces unique to this run."""
        folder = ScratchFolder(spark, prefix)
        lake = cls(
            spark, folder.path, {layer: f"{folder.name}_{layer}" for layer in LAYERS}
        )

        def drop_namespaces() -> None:
            for namespace in lake._created:
                spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")

        register_cleanup(drop_namespaces)
        return lake

    def name(self, layer: str, table: str) -> str:
        """Return the qualified name of a table or view, creating the layer's namespace if needed."""
        namespace = resolve_namespace(self._custom.get(layer), self._default)
        with self._creating:
            if namespace not in self._created:
                create_namespace(self.spark, namespace, f"{self.root}/{layer}")
                self._created.add(namespace)
        return f"{namespace}.{table}"

    def holds(self, layer: str, table: str) -> bool:
        """Return whether the table has any published writes."""
        return bool(list_published_writes(self.spark, self._folder(layer, table)))

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table or view from the catalog.

        A session without a metastore starts with an empty catalog, so tables whose latest write is a snapshot
        are re-registered on demand.
        """
        name = self.name(layer, table)
        folder = self._folder(layer, table)
        if not self.spark.catalog.tableExists(name):
            writes = list_published_writes(self.spark, folder)
            if not writes:
                raise MissingTableError(f"the lake {self.root} has no table {name}")
            if not writes[-1].is_snapshot:
                raise LookupError(
                    f"{name} is not in the catalog; a keyed table is opened with Lake.table"
                )
            snapshot_path = f"{folder}/{writes[-1].folder}"
            register_external_table(
                self.spark,
                name,
                snapshot_path,
                self.spark.read.parquet(snapshot_path).schema,
            )
        return self.spark.table(name)

    def table(self, spec: TableSpec) -> Table:
        """Open a keyed table, which is empty until its first write."""
        name = self.name(spec.layer, spec.name)
        folder = self._folder(spec.layer, spec.name)
        return Table(
            self.spark,
            name,
            folder,
            StructType.fromDDL(spec.columns),
            spec.key,
            spec.lookups,
        )

    def overwrite(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the written table."""
        Table(
            self.spark, self.name(layer, table), self._folder(layer, table), df.schema
        ).overwrite(df)
        return self.read(layer, table)

    def overwrite_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        write_tasks = {
            table: partial(self.overwrite, layer, table, df)
            for table, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def publish_view(self, layer: str, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        register_view(self.spark, self.name(layer, view), query)
        return self.read(layer, view)

    def register_source(
        self, layer: str, table: str, inputs: Inputs, source: str
    ) -> None:
        """Register the input `source` in a layer. File-based inputs become external tables and are not copied."""
        if isinstance(inputs, Mapping):
            self.overwrite(layer, table, load(self.spark, inputs, source))
        else:
            location = folders.qualify_path(self.spark, table_path(inputs, source))
            register_external_table(
                self.spark,
                self.name(layer, table),
                location,
                StructType.fromDDL(SCHEMAS[source]),
            )

    def stream_folder(self, stream_name: str) -> str:
        """Return the folder for a stream's checkpoint and state."""
        return f"{self.root}/streams/{stream_name}"

    def superseded(self) -> Iterator[str]:
        """Yield obsolete table files and folders that a retention policy can expire."""
        for layer in LAYERS:
            for table in folders.list_names(self.spark, f"{self.root}/{layer}"):
                yield from list_superseded_paths(self.spark, self._folder(layer, table))

    def _folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"
