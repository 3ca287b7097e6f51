"""Shared checkpointing, trigger modes and result access for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.session import is_local, temporary_settings
from lapsewatch.sources.keyed_table import KeyedTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State grows with the number of customers, so use RocksDB, which need not fit it in memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
}

# On a local disk, Spark's default file manager spawns several processes per checkpoint file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job whose checkpoint and tables are stored under ``path``."""

    spark: SparkSession
    writer: DataStreamWriter
    path: str
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(self.writer.trigger(processingTime=every))

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the stored result."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with _start_lock, temporary_settings(
            self.spark, get_streaming_conf(self.spark)
        ):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")


def get_streaming_conf(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults that the session has not overridden.

    Spark never coalesces state partitions, so local mode caps shuffle partitions at the core count.
    """
    defaults = LOCAL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS
    conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) > num_cores:
        conf[_SHUFFLE_PARTITIONS_KEY] = str(num_cores)
    return conf


def build_upsert_job(
    aggregated_df: DataFrame,
    path: str,
    key: str,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Sync a table with a streaming aggregation by upserting the groups updated in each batch.

    Rows hold totals rather than increments, so upserts are idempotent and a batch retried after a
    failure does not double-count.
    """
    table = KeyedTable(aggregated_df.sparkSession, f"{path}/table", [key])
    update_writer = aggregated_df.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, _: table.upsert(transform_batch(batch_df))
    )
    return StreamJob(table.spark, writer, path, table.read)
