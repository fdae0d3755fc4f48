"""Streaming operators over the record log: de-duplication and latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.changelog import LOG_KEY, LOG_ORDER, LOG_POSITION, latest_record


def dedupe_stream(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop records delivered again at a log position already seen.

    Without ``lateness`` the state keeps every position for ever.  With it,
    positions are forgotten once the watermark on ``log_time`` passes them;
    copies share their time, so a copy arriving within ``lateness`` of the
    newest time seen is still recognised.
    """
    if lateness is None:
        return log.dropDuplicates(list(LOG_POSITION))
    return log.withWatermark("log_time", lateness).dropDuplicates([*LOG_POSITION, "log_time"])


def latest_by_key_stream(log: DataFrame) -> DataFrame:
    """Continuously maintained last record per (topic, key), tombstones included.

    The same aggregate as the batch ``latest_record``; run it in update
    mode: each trigger emits the keys whose winner changed, and a winner
    with a null payload is a delete for the sink to apply.
    """
    return latest_record(log, LOG_KEY, LOG_ORDER)
