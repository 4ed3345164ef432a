"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import temporary_settings
from tillwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a checkpoint is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Falls back to the system temp folder only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted on application exit."""
    folder = f"{get_checkpoint_root(spark)}/tillwise-{purpose}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame once and return a copy with its lineage truncated.

    Unlike `DataFrame.checkpoint`, this writes Parquet, which enables column pruning and gives the planner
    accurate size statistics for joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**FAST_COMPRESSION_OPTIONS).parquet(f"{folder}/rows")
    checkpoint_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _checkpoint_folders[checkpoint_df] = folder
    return checkpoint_df


def release_checkpoints(*checkpoint_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `checkpoint`. They must not be read afterwards."""
    for df in checkpoint_dfs:
        files.remove_temporary_folder(df.sparkSession, _checkpoint_folders.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce partitions, or a small cached result would span all shuffle partitions and as many files.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
