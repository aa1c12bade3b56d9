"""Start a streaming query, or run it once over all available data."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hireloom.session import SHUFFLE_PARTITIONS, session_settings, task_count
from hireloom.streaming.sinks import Sink

# Without a watermark, state is unbounded. RocksDB keeps it off-heap and checkpoints only what changed.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and the table it maintains. The tables and checkpoint are stored under ``folder``.

    ``apply`` processes one micro-batch and writes to ``sink`` last, so a batch committed to ``sink`` is complete.
    """

    rows: DataFrame
    folder: str
    sink: Sink
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.foreachBatch(self._apply_once)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        with _START_LOCK:
            defaults = {
                **_STATE_STORE_DEFAULTS,
                SHUFFLE_PARTITIONS: str(task_count(spark)),
            }
            with session_settings(
                spark,
                {key: spark.conf.get(key, value) for key, value in defaults.items()},
            ):
                return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the sink's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.sink.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sink.has_batch(batch_id):
            # Spark commits a batch's state only after its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)
