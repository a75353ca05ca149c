"""Base class and helpers for streaming jobs: output and checkpoint locations, and query startup."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gravamen.operators.dedup import last_per_key
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.scratch import is_local_mode
from gravamen.storage.table import Table

# No job drops late rows, so state is never evicted. RocksDB keeps it on disk instead of on the
# heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_MODE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class StreamingJob:
    """A streaming job that stores its output tables and checkpoint under ``folder``.

    Restarting with the same folder resumes from the checkpoint. Without a trigger ``interval``,
    such as "1 minute", the job processes all available data and then stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.interval = interval

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _stream_settings(self.spark):
            return writer.start()

    def _start_batches(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        final_sink: Table | BatchLog,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each uncommitted micro-batch and its ID to ``write_batch``.

        After a crash Spark replays the last batch, whether or not it was written. A batch counts
        as committed once ``final_sink``, the sink that is written last, has recorded its ID.
        """

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if final_sink.has_batch(str(batch_id)):
                # Spark only commits its state store when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, str(batch_id))

        return self._start(
            rows.writeStream.outputMode(mode).foreachBatch(write_idempotently)
        )


def set_aside(rows: DataFrame, log: BatchLog, batch_id: str) -> None:
    """Quarantine rejected rows. Once the log exists, skip empty batches to avoid many empty files."""
    if not log.exists() or not rows.isEmpty():
        log.append(rows, batch_id)


def get_latest_updates(log: BatchLog, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from the log of an update-mode stream."""
    updates = log.read()
    typed_updates = updates.withColumn("batch", updates["batch"].cast("long"))
    return last_per_key(typed_updates, keys, ["batch"]).drop("batch")


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset streaming settings. A query copies them when it starts."""
    settings = STATE_SETTINGS | (LOCAL_MODE_SETTINGS if is_local_mode(spark) else {})
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
