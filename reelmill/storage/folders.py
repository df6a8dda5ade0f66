"""File system helpers for any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Writer options for output directories that don't need a _SUCCESS marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of entries directly under `directory`, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under `directory`."""
    fs, hadoop_path = locate(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that the catalog and readers resolve it to the same location."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create `directory` and its parents if they don't exist."""
    fs, hadoop_path = locate(spark, directory)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file; fails if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = locate(spark, source)
    if not fs.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
