"""Discovery of the library's `run_<name>(spark, inputs)` entry points."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelmill import learning, plans, streaming
from reelmill.plans.raw_layer import RAW_TABLES
from reelmill.sources.tables import SCHEMAS, Inputs, load
from reelmill.storage import folders
from reelmill.storage.lake import Lake

Report = Callable[[SparkSession, Inputs], DataFrame]


def iter_job_modules() -> Iterator[ModuleType]:
    """Import and yield the batch, streaming and machine learning modules."""
    for package in (plans, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def discover_reports() -> dict[str, Report]:
    """Return the entry points keyed by report name. Each takes a SparkSession and the input tables."""
    return {
        name.removeprefix("run_"): member
        for module in iter_job_modules()
        for name, member in vars(module).items()
        if name.startswith("run_")
    }


def load_lake_inputs(lake: Lake, data_dir: str | None = None) -> dict[str, DataFrame]:
    """Load the current input tables from `lake`, falling back to `data_dir` for those not in the lake."""
    file_names = folders.list_names(lake.spark, data_dir) if data_dir else []
    landed = {
        name: load(lake.spark, data_dir, name)
        for name in SCHEMAS
        if f"{name}.parquet" in file_names
    }
    exported = {
        name: lake.read("export", name)
        for name in ("posts_creator", "users_yt")
        if lake.holds("export", name)
    }
    raw = {
        name: lake.table(spec).read()
        for name, spec in RAW_TABLES.items()
        if lake.holds(spec.layer, spec.name)
    }
    return landed | exported | raw
