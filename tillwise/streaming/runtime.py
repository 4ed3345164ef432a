"""Shared infrastructure for streaming jobs: the file source, query startup and sink tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.schemas import TableSpec
from tillwise.session import temporary_settings
from tillwise.sources import files
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.parquet import MissingTable, table_path
from tillwise.sources.scratch import cached

# Without a watermark, state outgrows the heap, so use RocksDB unless the session config overrides it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: TableSpec,
    batch_bytes: int = 256 * 2**30,
    wait_for_table: bool = False,
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream.

    A backlog is processed in batches of `batch_bytes`, or one larger file, to limit the work lost on interruption.
    A missing table raises an error unless `wait_for_table` is set, which is intended for long-running jobs.
    """
    if not wait_for_table and not files.exists(spark, table_path(folder, table.name)):
        raise MissingTable(
            f"There is no {table_path(folder, table.name)} to stream from."
        )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    # Using a glob allows the path to be a single file or a folder that does not exist yet.
    return reader.parquet(table_path(folder, f"{{{table.name}}}"))


class StreamingTable:
    """A persistent table maintained by a streaming query. Subclasses define `schema`, `key` and `start`.

    Each micro-batch derives a table version from the earlier versions and writes it under its batch ID. Writes
    are therefore idempotent: a replayed batch replaces its first attempt instead of being double-counted.
    """

    schema: StructType | str
    key: Sequence[str]
    nullable: Sequence[str] = ()
    table_type = KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = self.table_type(
            spark, f"{folder}/table", self.schema, self.key, self.nullable
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _start(
        self,
        updates_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        interval: str | None,
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint.

        With a trigger `interval` such as "1 minute", it runs until stopped. Otherwise it processes the
        available data and terminates.
        """
        writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        }
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _add(self, deltas_df: DataFrame, version: int) -> None:
        """Apply deltas to the stored totals, deleting a key when its first metric, a count, reaches zero."""
        metric_columns = [
            name for name in self.table.schema.names if name not in self.key
        ]
        sums = [F.sum(name).alias(name) for name in metric_columns]
        with cached(deltas_df.groupBy(*self.key).agg(*sums)) as net_deltas_df:
            stored_df = self.table.lookup(
                net_deltas_df.select(*self.key), before=version
            )
            updated_df = (
                stored_df.unionByName(net_deltas_df).groupBy(*self.key).agg(*sums)
            )
            self.table.write(version, updated_df, deleted=F.col(metric_columns[0]) == 0)


class SessionTotals(StreamingTable, ABC):
    """Incremental totals over sessions, where later rows can change a session's contribution.

    Per-session state is stored alongside the totals. Each batch retracts the previous contributions of the
    affected sessions and adds their updated ones, so other sessions are not recomputed.
    """

    session_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", self.session_schema, ["website_session_id"]
        )

    @abstractmethod
    def _summaries(self) -> list[Column]:
        """Return the aggregate expressions that merge `session_schema` rows into one row per session."""

    @abstractmethod
    def _contributions(self, sessions_df: DataFrame) -> DataFrame:
        """Return each session's contribution to the totals, multiplied by its `sign`."""

    def _store(self, batch_df: DataFrame, version: int) -> None:
        with (
            cached(batch_df.select(*self.sessions.key).distinct()) as affected_keys_df,
            cached(
                self.sessions.lookup(affected_keys_df, before=version)
            ) as previous_df,
        ):
            merged_df = (
                previous_df.unionByName(batch_df)
                .groupBy(*self.sessions.key)
                .agg(*self._summaries())
            )
            updated_df = self.sessions.write(version, merged_df)
            signed_df = updated_df.withColumn("sign", F.lit(1)).unionByName(
                previous_df.withColumn("sign", F.lit(-1))
            )
            self._add(self._contributions(signed_df), version)
