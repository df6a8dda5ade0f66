"""Read landing folders as streams and replay archived data through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmill.storage import folders
from reelmill.storage.lake import Lake
from reelmill.storage.scratch import ScratchFolder

MAX_BATCH_BYTES = 64 * 1024**3
DELIVERIES = 3
# Columns that a fetcher may encode in Hive-style paths (e.g. run_date=2026-09-01) and omit from the files.
PARTITION_COLUMNS = ("run_date", "endpoint")

StreamJob = Callable[[Lake, DataFrame], StreamingQuery]


def read_landed(
    spark: SparkSession, landing_path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from `landing_path` in size-limited micro-batches.

    Partition values are parsed from each file's path because Spark discovers partition columns only when the
    stream starts, even if the folder is still empty.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    df = reader.parquet(landing_path, recursiveFileLookup=True)

    def fill_from_path(name: str, data_type: str) -> Column:
        partition_value = F.regexp_extract(
            "_metadata.file_path", f"/{name}=([^/]+)/", 1
        )
        return F.coalesce(name, partition_value.try_cast(data_type))

    return df.withColumns(
        {
            name: fill_from_path(name, dtype)
            for name, dtype in df.dtypes
            if name in PARTITION_COLUMNS
        }
    )


def replay(
    lake: Lake, archive: DataFrame, job: StreamJob, num_deliveries: int = DELIVERIES
) -> None:
    """Replay `archive` through a streaming job that has not run in `lake` before.

    Rows are split randomly into `num_deliveries` groups to simulate late and out-of-order data. After each
    delivery, the job resumes from its checkpoint, processes the available data and stops, like a scheduled run.
    """
    spark = lake.spark
    with ScratchFolder(spark, "replay") as folder:
        staging_path = f"{folder.path}/waiting"
        landing_path = f"{folder.path}/inbox"
        deliveries = archive.withColumn(
            "delivery", F.floor(F.rand(seed=0) * num_deliveries)
        )
        deliveries.write.partitionBy("delivery").parquet(staging_path)
        folders.make_folder(spark, landing_path)
        for delivery in folders.list_names(spark, staging_path):
            if delivery.startswith("delivery="):
                folders.move(
                    spark, f"{staging_path}/{delivery}", f"{landing_path}/{delivery}"
                )
                job(
                    lake, read_landed(spark, landing_path, archive.schema)
                ).awaitTermination()
