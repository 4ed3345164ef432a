"""Marker, metadata and listing helpers for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of folder entries matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []
    )


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `make_temporary_folder` before exit. No-op for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
