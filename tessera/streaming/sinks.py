"""Streaming sinks: keyed records into the log, change logs, and result emission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.log import stamp_envelope, write_log
from tessera.streaming.runner import batch_writer, start
from tessera.streaming.windowed import window_changelog

# Offsets of a streamed publish: micro-batch id in the high bits, position in the
# batch below, so offsets grow from batch to batch and a replay reuses its own.
BATCH_OFFSET_BITS = 40


def _publish_batch(path: str, topic: str, partitions: int):
    def publish(batch: DataFrame, batch_id: int) -> None:
        records = stamp_envelope(batch.select("record_key", "payload"), topic,
                                 batch_id << BATCH_OFFSET_BITS, partitions)
        write_log(records, f"{path}/batch_id={batch_id}", mode="overwrite")

    return publish


def publish_stream(records: DataFrame, path: str, checkpoint: str, topic: str,
                   trigger: dict | None = None, partitions: int = 32) -> StreamingQuery:
    """Append a stream of keyed records (record_key, payload) to the log.

    Each micro-batch is written whole into its own folder; a batch replayed
    after a failure overwrites that folder, so no record is published twice.
    """
    return start(records.writeStream.foreachBatch(_publish_batch(path, topic, partitions)), checkpoint, trigger)


def write_changelog(classified: DataFrame, path: str, checkpoint: str | None = None, topic: str = "grid-world",
                    trigger: dict | None = None) -> StreamingQuery | None:
    """Write classified windows as keyed upserts and tombstones, dropping the window.

    A batch DataFrame is written at once; a stream needs ``checkpoint`` and
    is published micro-batch by micro-batch.
    """
    records = window_changelog(classified)
    if not classified.isStreaming:
        _publish_batch(path, topic, 32)(records, 0)
        return None
    return publish_stream(records, path, checkpoint, topic, trigger)


def emit_results(result: DataFrame, path: str, checkpoint: str, mode: str = "complete",
                 trigger: dict | None = None) -> StreamingQuery:
    """Emit a streaming result whole (``complete``) or change by change (``update``).

    Every trigger writes its emission to a folder named by the batch id; the
    default trigger is every 10 seconds of processing time.
    """
    writer = result.writeStream.outputMode(mode).foreachBatch(batch_writer(path))
    return start(writer, checkpoint, trigger or {"processingTime": "10 seconds"})
