"""Streaming jobs over the stored tables, run to completion.

Each job builds a Structured Streaming query over a table read as a stream,
runs it with an ``availableNow`` trigger (read what exists, then stop) and a
checkpoint below the shared checkpoint folder, and returns what its sink
holds afterwards.  The same query builders run unchanged on a
processing-time trigger in production.

Without ``state_dir`` a job starts anew in a folder of its own.  With it, the
job keeps its checkpoint and output there, and a later call with the same
folder, also from another application, reads on where the last one stopped.

Jobs that emit a running result also take ``trigger``, for example
``{"processingTime": "10 seconds"}``.  Such a query goes on running after the call, which
returns what was emitted once everything stored so far had been read; stop it through
``spark.streams``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import record_key_bytes
from tessera.functions.payloads import encode_cell, with_decoded
from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE
from tessera.operators import cells as C
from tessera.operators import changelog as cl
from tessera.sources.committed import publish_once
from tessera.sources.sinks import write_quarantine, write_table
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming import log_streams as ls
from tessera.streaming.change_table import read_current, write_changes
from tessera.streaming.live_density import KEYS, density_changes, density_states, last_states
from tessera.streaming.refine import refine_passes
from tessera.streaming.running import running_counts, running_density
from tessera.streaming.runner import BATCH, batch_writer, latest_batch, read_batches, run_until_drained, wait_until_drained
from tessera.streaming.seen_offsets import new_records, remember
from tessera.streaming.sinks import emit_results, write_changelog
from tessera.streaming.windowed import classify_windows, window_changelog, windowed_reduce
from tessera.workspace import cut_lineage, job_dir, path_exists

INITIAL_TOPIC = "grid-initial"
ENVELOPE = ["topic", "log_partition", "log_offset", "record_key"]
# Allowed lateness of the windowed streams.
WINDOW_LATENESS = "5 seconds"
WINDOW = "10 seconds"
# Read what is there, then stop.
AVAILABLE_NOW = {"availableNow": True}


def _file_sink(df: DataFrame, root: str, mode: str = "append") -> DataFrame:
    """Run ``df`` into a Parquet file sink (exactly once via its commit log) and read it back."""
    spark = df.sparkSession
    run_until_drained(df.writeStream.format("parquet").outputMode(mode).option("path", f"{root}/out"),
                      f"{root}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{root}/out")


def _decoded_cells(log: DataFrame) -> DataFrame:
    """Active decoded cells of the published starting grid."""
    decoded = with_decoded(log.where(F.col("topic") == F.lit(INITIAL_TOPIC)))
    return decoded.where(F.col("payload").isNotNull() & F.col("reason").isNull() & F.col("alive"))


def _quarantine_stream(log: DataFrame, root: str) -> None:
    """Side query: undecodable records of the stream, each position once, into a quarantine."""
    bad = with_decoded(log).where(F.col("reason").isNotNull()).select(*ENVELOPE, "payload", "reason")
    bad = bad.dropDuplicates(["topic", "log_partition", "log_offset"])
    run_until_drained(bad.writeStream.format("parquet").outputMode("append").option("path", f"{root}/quarantine"),
                      f"{root}/quarantine-checkpoint")


# ---------------------------------------------------------------------------
# Log streams


def read_log_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Subscribe to the log from its earliest records; every stored row delivered once."""
    log = read_table_stream(spark, data_dir, "cell_log")
    return _file_sink(log, state_dir or job_dir(spark, "log-stream"))


def stream_dedupe_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming removal of records delivered again at the same log position."""
    root = state_dir or job_dir(spark, "log-dedupe-stream")
    log = read_table_stream(spark, data_dir, "cell_log")
    writer = batch_writer(f"{root}/out")

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        writer(new_records(batch, batch_id, f"{root}/seen"), batch_id)
        remember(spark.read.parquet(f"{root}/out/{BATCH}={batch_id}"), batch_id, f"{root}/seen")

    run_until_drained(log.writeStream.foreachBatch(keep_new), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/out").select(*log.columns)


def stream_decode_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming decode into typed cells, undecodable records to a quarantine, each position once."""
    root = state_dir or job_dir(spark, "log-decode-stream")
    log = read_table_stream(spark, data_dir, "cell_log")
    out_writer, bad_writer = batch_writer(f"{root}/out"), batch_writer(f"{root}/quarantine")
    columns = ["topic", "log_partition", "log_offset", "x", "y", "generation", "alive", "neighbor_count"]

    def split(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded(new_records(batch, batch_id, f"{root}/seen")).persist()
        out_writer(decoded.where(F.col("payload").isNotNull() & F.col("reason").isNull()).select(*columns), batch_id)
        bad_writer(decoded.where(F.col("reason").isNotNull()).select(*ENVELOPE, "payload", "reason"), batch_id)
        remember(decoded, batch_id, f"{root}/seen")
        decoded.unpersist()

    run_until_drained(log.writeStream.foreachBatch(split), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/out").drop(BATCH)


def stream_latest_by_key(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest value per log key, maintained continuously; tombstones reach the sink as deletes.

    The sink is a table of snapshots and later changes, so a read does not go
    through all changes ever written.
    """
    root = state_dir or job_dir(spark, "latest-by-key-stream")
    log = read_table_stream(spark, data_dir, "cell_log")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{root}/table", batch_id, cl.LOG_KEY)

    run_until_drained(ls.latest_by_key_stream(log).writeStream.outputMode("update").foreachBatch(apply), f"{root}/checkpoint")
    return read_current(spark, f"{root}/table", cl.LOG_KEY, "payload").select(
        "topic", "record_key", "log_partition", "log_offset", "payload")


# ---------------------------------------------------------------------------
# Running counts


def running_neighbor_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Unwindowed neighbour counts per generation over every published cell, as a complete table."""
    root = state_dir or job_dir(spark, "running-counts")
    cells = _decoded_cells(read_table_stream(spark, data_dir, "cell_log"))
    wait_until_drained(emit_results(running_counts(cells), f"{root}/out", f"{root}/checkpoint", "complete", trigger or AVAILABLE_NOW), endless=bool(trigger))
    return latest_batch(spark, f"{root}/out").select("x", "y", "generation", "alive", "neighbor_count")


def stream_running_density_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Streaming density over the published grid: the next generation of every generation seen.

    Emits the complete result on each trigger; undecodable payloads are
    quarantined by a side query.
    """
    root = state_dir or job_dir(spark, "running-density")
    log = read_table_stream(spark, data_dir, "cell_log")
    _quarantine_stream(log.where(F.col("topic") == F.lit(INITIAL_TOPIC)), root)
    result = running_density(_decoded_cells(log), DEFAULT_RULE)
    wait_until_drained(emit_results(result, f"{root}/out", f"{root}/checkpoint", "complete", trigger or AVAILABLE_NOW), endless=bool(trigger))
    return latest_batch(spark, f"{root}/out").select("x", "y", "generation", "alive")


def emit_streaming_results(spark: SparkSession, data_dir: str, state_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running counts emitted change by change (update mode) and applied to a keyed result.

    The change table holds only the counts that moved in each micro-batch;
    applying them in order gives the same table a complete-mode emission on
    a 10 s processing-time trigger would show.
    """
    root = state_dir or job_dir(spark, "emitted-counts")
    counts = running_counts(_decoded_cells(read_table_stream(spark, data_dir, "cell_log")))
    wait_until_drained(emit_results(counts, f"{root}/changes", f"{root}/checkpoint", "update", trigger or AVAILABLE_NOW), endless=bool(trigger))
    changes = read_batches(spark, f"{root}/changes")
    current = cl.latest_record(changes, keys=("generation", "x", "y"), order=(BATCH,))
    return current.select("x", "y", "generation", "alive", "neighbor_count")


# ---------------------------------------------------------------------------
# Windows


def windowed_reduce_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """10 s windows with 5 s allowed lateness, each emitted once when the watermark passes it."""
    rows = read_table_stream(spark, data_dir, "cell_counts")
    reduced = windowed_reduce(rows, WINDOW, WINDOW_LATENESS)
    return _file_sink(reduced, state_dir or job_dir(spark, "windowed-stream"))


def windowed_changes_with_lateness(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Completed 10 s windows classified into upserts and tombstones and written as a changelog."""
    root = state_dir or job_dir(spark, "windowed-changes")
    rows = read_table_stream(spark, data_dir, "cell_counts")
    classified = classify_windows(windowed_reduce(rows, WINDOW, WINDOW_LATENESS), DEFAULT_RULE)
    records = classified.select("window_start", "x", "y", "generation", "upsert",
                                record_key_bytes("x", "y").alias("record_key"),
                                encode_cell("x", "y", "generation", F.lit(True), F.lit(0),
                                            present=F.col("upsert")).alias("payload"))
    return _file_sink(records, root)


def windowed_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 s window and coordinate reduced to its newest generation, classified, and written
    as a keyed changelog (window dropped, upserts active with count 0, tombstones null).

    A batch run over the whole table: every row counts, late ones included,
    and each window is written once, complete.
    """
    rows = read_table(spark, data_dir, "cell_counts")
    classified = classify_windows(windowed_reduce(rows, WINDOW), DEFAULT_RULE)
    root = job_dir(spark, "windowed-changelog")
    write_table(classified.select("window_start", "x", "y", "generation", "upsert"), f"{root}/windows")
    written = spark.read.parquet(f"{root}/windows")
    write_changelog(written, f"{root}/log")
    return written


def live_density_changes_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Publish each cell as soon as its neighbours make it active, and take it back when a later one proves that wrong.

    One row for each contribution that changes something.  The changes also go to the log in
    ``log_dir`` as upserts and tombstones keyed by coordinate, each exactly once.
    """
    root = state_dir or job_dir(spark, "live-density")
    log_dir = log_dir or f"{root}/log"
    writer = batch_writer(f"{root}/changes")

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = read_current(spark, f"{root}/state", KEYS, before=batch_id)
        states = cut_lineage(density_states(batch, known, DEFAULT_RULE), "density-states")
        writer(density_changes(states), batch_id)
        changes = spark.read.parquet(f"{root}/changes/{BATCH}={batch_id}").withColumn("upsert", F.col("change") != "delete")
        publish_once(window_changelog(changes, "arrival_id"), log_dir, f"batch-{batch_id}", "grid-world", "arrival_id")
        write_changes(last_states(states), f"{root}/state", batch_id, KEYS)

    run_until_drained(read_table_stream(spark, data_dir, "cell_counts").writeStream.foreachBatch(publish), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/changes").drop(BATCH)


# ---------------------------------------------------------------------------
# Publishing and feedback


def publish_cells_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream raw cells into keyed encoded records; rows without coordinates go to a quarantine."""
    root = state_dir or job_dir(spark, "published-stream")
    raw = read_table_stream(spark, data_dir, "initial_cells")
    records_writer, bad_writer = batch_writer(f"{root}/records"), batch_writer(f"{root}/quarantine")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cells = C.conform_cells(batch)
        records_writer(cells.select(record_key_bytes("x", "y").alias("record_key"),
                                    encode_cell("x", "y", "generation", "alive", None).alias("payload")), batch_id)
        bad_writer(C.invalid_cells(batch), batch_id)
        batch.unpersist()

    run_until_drained(raw.writeStream.foreachBatch(publish), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/records").select("record_key", "payload")


def refine_stream_restartable_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Nine passes fed back through a generation-partitioned log, restartable without duplicates."""
    root = state_dir or job_dir(spark, "refine-stream")
    log = read_table(spark, data_dir, "cell_log").where(F.col("topic") == F.lit(INITIAL_TOPIC))
    decoded = with_decoded(log)
    if not path_exists(spark, f"{root}/quarantine/_SUCCESS"):
        write_quarantine(decoded.where(F.col("reason").isNotNull()).select(*ENVELOPE, "payload", "reason"), f"{root}/quarantine")
    start = decoded.where(F.col("payload").isNotNull() & F.col("reason").isNull() & F.col("alive"))
    start = start.select("x", "y").distinct()
    return refine_passes(spark, start, f"{root}/log", f"{root}/checkpoint", DEFAULT_PASSES, DEFAULT_RULE)
