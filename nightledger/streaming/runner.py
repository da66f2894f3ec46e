"""Run streaming queries with exactly-once semantics for each micro-batch.

Jobs keep their state in tables rather than in Spark's state store. The state store handles each key in
a single task and needs a watermark to stay bounded, whereas here one card may account for a third of the
stream and late data is never dropped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.storage.scratch import scratch_scope

# PySpark starts the Py4J callback server on the first foreachBatch call, and that startup is not thread-safe.
_ATTACH_LOCK = threading.Lock()


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval of a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it processes
    all available data and stops, then resumes from the checkpoint when restarted.
    """

    path: str
    interval: str | None = None

    def state_path(self, name: str) -> str:
        """Return the path of a state table under the checkpoint location."""
        return f"{self.path}/tables/{name}"


def start_batches(
    stream_df: DataFrame,
    config: Progress,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, tag)`` for each micro-batch.

    The tag is an idempotency key: a batch that Spark replays after a failure gets the same tag, so
    tables can detect writes they have already committed.
    """

    def process_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"{query_id}-{batch_id}")

    with _ATTACH_LOCK:
        writer = stream_df.writeStream.foreachBatch(process_tagged_batch).option(
            "checkpointLocation", str(config.path)
        )
    trigger_options = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()


def parse_batch_number(tag: str) -> int:
    """Extract the micro-batch ID from a batch tag."""
    return int(tag.rpartition("-")[2])
