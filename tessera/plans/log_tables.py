"""Jobs over the keyed cell log table.

The log holds cell records keyed ``key<x>-<y>`` in two topics: the published
starting grid and the stream of world changes.  These jobs compact and
materialise it, audit its health (partitioning, lateness, skew, reader lag),
and validate, decode and re-encode its payloads.  Jobs that produce a table
for others write it below the shared checkpoint folder and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import parse_record_key, record_key_bytes
from tessera.functions.payloads import encode_cell, with_decoded
from tessera.functions.rules import DEFAULT_RULE, next_alive
from tessera.operators import changelog as cl
from tessera.operators.grid_versions import daily_changes, table_at, version_report
from tessera.operators.guards import alert_on_rows, spread
from tessera.operators.history import states_at_positions, version_history
from tessera.operators.neighborhood import contributions
from tessera.operators.repartitioning import carried_positions, repartition_log
from tessera.sources.committed import append_once, committed_appends, publish_once, read_append, read_committed
from tessera.sources.log import LOG_COLUMNS, next_offset
from tessera.sources.sinks import write_quarantine, write_table
from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage, job_dir

WORLD_TOPIC = "grid-world"
INITIAL_TOPIC = "grid-initial"
#: Name of the append that holds the changes of all daily versions.
VERSIONS = "versions"
ENVELOPE = ["topic", "log_partition", "log_offset", "record_key"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_log")


def _log_to_decode(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """The log (or one topic of it) spread over the cores for payload decoding."""
    log = _log(spark, data_dir)
    if topic is not None:
        log = log.where(F.col("topic") == F.lit(topic))
    return spread(log)


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = job_dir(spark, label)
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Compaction and latest values


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a table: the last record per (topic, key) wins; a tombstone deletes the key."""
    latest = cl.latest_by_key(_log(spark, data_dir))
    return latest.select("topic", "record_key", "log_partition", "log_offset", "payload")


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts only: every record with a value, nothing retracted, payloads untouched."""
    return cl.drop_tombstones(_log(spark, data_dir)).select(*LOG_COLUMNS)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted log: the last record of each key, tombstones kept."""
    compacted = cl.compact_log(_log(spark, data_dir)).select(
        "topic", "record_key", "log_partition", "log_offset", "payload", "log_time", "time_type")
    return _written(spark, compacted, "compacted-log")


def dedupe_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per log position; producer retries at other offsets are kept."""
    return cl.dedupe_positions(_log(spark, data_dir)).select(*LOG_COLUMNS)


def collapse_unchanged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only real changes: drop records that repeat the previous value of their key byte for byte."""
    unique = cl.dedupe_positions(_log(spark, data_dir)).select(
        "topic", "log_partition", "log_offset", "record_key", "payload")
    return cl.collapse_unchanged(unique).select("topic", "log_partition", "log_offset", "record_key", "payload")


# ---------------------------------------------------------------------------
# Payload validation


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside every record whose payload cannot be decoded, with the first failed check."""
    root = job_dir(spark, "payload-quarantine")
    _decoded_split(spark, _log_to_decode(spark, data_dir), root)
    return spark.read.parquet(f"{root}/quarantine")


def _decoded_split(spark: SparkSession, log: DataFrame, label_or_root: str) -> DataFrame:
    """Decode payloads once, quarantine the undecodable records and return all decoded rows.

    The decoded log is written once to the job's folder before anything
    filters on it; the quarantine and the caller's output both read it, so no
    payload is parsed twice and no decoding filter is pushed into the scan.
    Payload bytes are kept only for quarantined rows; ``tombstone`` marks the
    null payloads.
    """
    root = label_or_root if "/" in label_or_root else job_dir(spark, label_or_root)
    decoded = with_decoded(log)
    decoded.select(*[c for c in decoded.columns if c != "payload"],
                   F.col("payload").isNull().alias("tombstone"),
                   F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
                   ).write.parquet(f"{root}/decoded")
    decoded = spark.read.parquet(f"{root}/decoded")
    write_quarantine(decoded.where(F.col("reason").isNotNull()).select(*ENVELOPE, "payload", "reason"),
                     f"{root}/quarantine")
    return decoded


def decode_log_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cell columns for every record with a valid payload; invalid ones are quarantined."""
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir), "decode-quarantine")
    return decoded.where(~F.col("tombstone") & F.col("reason").isNull()).select(
        "topic", "log_partition", "log_offset", "x", "y", "generation", "alive", "neighbor_count")


def windowed_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last usable record of each key in every 10 s window of log time.

    Puts the log beside the windowed counts.  Windows align to the epoch; a
    record counts in the window of its own time, however late it was written.
    Undecodable records are quarantined, and a winning tombstone keeps its
    row with null cell values.
    """
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir), "windowed-latest")
    usable = decoded.where(F.col("reason").isNull()).select(
        F.window("log_time", "10 seconds").alias("window"), "topic", "record_key", "log_offset", "log_partition",
        "generation", "alive", "neighbor_count")
    last = cl.latest_record(usable, ["window", "topic", "record_key"], ["log_offset", "log_partition"])
    return last.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "topic", "record_key",
        parse_record_key("record_key").alias("cell"), "generation", "alive", "neighbor_count",
    ).select("window_start", "window_end", "topic", "record_key", "cell.x", "cell.y", "generation", "alive", "neighbor_count")


def encode_cell_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode decoded cells as JSON record values; tombstones stay null.

    Decoding the encoded value gives back exactly the decoded cell.
    """
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir), "encode").where(F.col("reason").isNull())
    value = encode_cell(present=~F.col("tombstone"))
    return decoded.select(*ENVELOPE, value.alias("value"))


# ---------------------------------------------------------------------------
# Log health


def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, tombstones, distinct keys, offset and time ranges."""
    unique = cl.dedupe_positions(_log(spark, data_dir))
    return unique.groupBy("topic", "log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("payload").isNull()).alias("tombstones"),
        F.count_distinct("record_key").alias("distinct_keys"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.min("log_time").alias("min_log_time"),
        F.max("log_time").alias("max_log_time"),
    )


def key_partition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written to more than one partition of a topic; warns when any exist."""
    positions = _log(spark, data_dir).select("topic", "record_key", "log_partition", "log_offset").distinct()
    per_partition = positions.groupBy("topic", "record_key", "log_partition").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_partition.groupBy("topic", "record_key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("records"))
    violations = per_key.where(F.col("partitions") > 1)
    return alert_on_rows(violations, "keys found in more than one log partition")


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records timestamped more than 30 s behind records appended before them in their partition."""
    unique = cl.dedupe_positions(_log(spark, data_dir)).select(
        "topic", "log_partition", "log_offset", "record_key", "log_time")
    late = cl.late_records(unique)
    return late.select("topic", "log_partition", "log_offset", "record_key", "lateness_us")


def key_record_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key) with exact repeats counted once."""
    unique = log.select("topic", "record_key", "log_partition", "log_offset").distinct()
    return unique.groupBy("topic", "record_key").agg(F.count(F.lit(1)).alias("records"))


def hot_keys_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rewritten keys of each topic, ties broken by key bytes.

    The rank filter is planned as a per-task group limit before the shuffle,
    so each topic's window sees only ten candidates per task.
    """
    counts = key_record_counts(_log(spark, data_dir))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("record_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "record_key", "records")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per topic (about 1% standard error)."""
    return _log(spark, data_dir).groupBy("topic").agg(
        F.approx_count_distinct("record_key", 0.01).cast("double").alias("approx_keys"))


def approx_heavy_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records, with their record counts.

    Counts come from a map-side combined aggregate, so they are exact and a
    hot key never reaches one task whole; the threshold is the only
    approximation, and it only decides which keys are reported.
    """
    counts = key_record_counts(_log(spark, data_dir))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("total"))
    joined = counts.join(totals, "topic")
    heavy = joined.where(F.col("records") >= F.col("total") * F.lit(min_share))
    return heavy.select("topic", "record_key", F.col("records").cast("double").alias("est_records"))


def stale_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose generation is below one already seen for the key."""
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir), "stale-generations")
    valid = decoded.where(~F.col("tombstone") & F.col("reason").isNull()).select(
        "topic", "log_partition", "log_offset", "record_key", "generation")
    stale = cl.stale_records(cl.dedupe_positions(valid))
    return stale.select("topic", "log_partition", "log_offset", "record_key", "generation", "newest_before")


# ---------------------------------------------------------------------------
# Readers


# Offsets are counted in chunks of two to this power.
LAG_CHUNK_BITS = 16


def _partition_bounds(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    unique = log.select("topic", "log_partition", "log_offset").distinct()
    return unique, unique.groupBy("topic", "log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader group and log partition: committed position, end of log and records behind.

    Records are counted per chunk of offsets first; only the records of the
    chunk that holds a committed position are compared with it one by one.
    """
    log = _log(spark, data_dir)
    offsets = read_table(spark, data_dir, "consumer_offsets").dropDuplicates(
        ["group_id", "topic", "log_partition"]).select("group_id", "topic", "log_partition", "committed_offset")
    unique, bounds = _partition_bounds(log)
    chunked = unique.withColumn("chunk", F.shiftright("log_offset", LAG_CHUNK_BITS))
    positions = offsets.withColumn("at", F.shiftright("committed_offset", LAG_CHUNK_BITS))
    later = (chunked.groupBy("topic", "log_partition", "chunk").agg(F.count(F.lit(1)).alias("records"))
             .join(positions, ["topic", "log_partition"]).where(F.col("chunk") > F.col("at")))
    near = (chunked.join(positions.withColumnRenamed("at", "chunk"), ["topic", "log_partition", "chunk"])
            .where(F.col("log_offset") >= F.col("committed_offset")).withColumn("records", F.lit(1).cast("long")))
    reader = ["group_id", "topic", "log_partition"]
    behind = later.select(*reader, "records").union(near.select(*reader, "records")).groupBy(*reader).agg(F.sum("records").alias("behind"))
    # One report row for each reader group and partition.
    per_group = bounds.crossJoin(offsets.select("group_id").distinct())
    out = (per_group.join(offsets, ["group_id", "topic", "log_partition"], "left")
           .join(behind, ["group_id", "topic", "log_partition"], "left"))
    lag = F.when(F.col("committed_offset").isNull(), F.col("records")).otherwise(F.coalesce("behind", F.lit(0)))
    return out.select("group_id", "topic", "log_partition", "committed_offset", "end_offset",
                      lag.cast("long").alias("lag"))


def resume_from_committed_offsets(spark: SparkSession, data_dir: str,
                                  group_id: str = "density-refiner") -> DataFrame:
    """Every record at or after the group's committed position, then commit the new positions.

    Positions are read before the log; new positions (one past the last
    offset read per partition) are written only after the output is.
    """
    committed = (read_table(spark, data_dir, "consumer_offsets")
                 .where(F.col("group_id") == F.lit(group_id))
                 .dropDuplicates(["topic", "log_partition"])
                 .select("topic", "log_partition", "committed_offset"))
    unique = cl.dedupe_positions(_log(spark, data_dir))
    joined = unique.join(committed, ["topic", "log_partition"], "left")
    out = joined.where(F.col("committed_offset").isNull() | (F.col("log_offset") >= F.col("committed_offset")))
    out = out.select("topic", "log_partition", "log_offset", "record_key", "payload")
    root = job_dir(spark, f"resume-{group_id}")
    write_table(out, f"{root}/records")
    written = spark.read.parquet(f"{root}/records")
    # A partition without new records keeps its position.
    read_to = written.select("topic", "log_partition", (F.col("log_offset") + 1).alias("committed_offset"))
    new_positions = read_to.unionByName(committed).groupBy("topic", "log_partition").agg(
        F.max("committed_offset").alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "log_partition", "committed_offset",
        F.current_timestamp().alias("committed_at"))
    write_table(new_positions, f"{root}/committed_offsets")
    return written


def net_changes_since_commit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reader group has missed: the net change of every cell since the group's committed positions.

    A cell that was written many times is one change, and one that came and went is none.
    Undecodable records are quarantined and change nothing.
    """
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir, WORLD_TOPIC), "catch-up-quarantine")
    cell = F.when(~F.col("tombstone") & F.col("alive"), F.struct("generation", "neighbor_count", "x", "y"))
    log = decoded.where(F.col("reason").isNull()).select("record_key", "log_partition", "log_offset", cell.alias("state"))
    offsets = read_table(spark, data_dir, "consumer_offsets")
    committed = F.when(F.col("topic") == F.lit(WORLD_TOPIC), F.col("committed_offset"))
    positions = offsets.select(F.col("group_id").alias("reader"), "log_partition", committed.alias("committed")).groupBy("reader", "log_partition").agg(
        F.max("committed").alias("committed"))
    seen = states_at_positions(log, positions)
    old, new = F.col("old"), F.col("new")
    same = (old["generation"] == new["generation"]) & (old["neighbor_count"] == new["neighbor_count"])
    change = (F.when(old.isNull() & new.isNotNull(), "insert").when(old.isNotNull() & new.isNull(), "delete")
              .when(old.isNotNull() & ~same, "update"))
    return seen.select(
        F.col("reader").alias("group_id"), "record_key", change.alias("change"), F.coalesce(new["x"], old["x"]).alias("x"),
        F.coalesce(new["y"], old["y"]).alias("y"), new["generation"].alias("generation"), new["neighbor_count"].alias("neighbor_count"),
    ).where(F.col("change").isNotNull())


def cell_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History table of the world: which cells were active in which generation, and from when until when.

    Undecodable records are quarantined and change nothing.
    """
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir, WORLD_TOPIC), "history-quarantine")
    log = decoded.where(F.col("reason").isNull()).select(
        "record_key", "log_partition", "log_offset", "log_time", F.when(~F.col("tombstone") & F.col("alive"), F.col("generation")).alias("state"), "x", "y")
    history = version_history(log, content=("x", "y"))
    return _written(spark, history.select(
        "record_key", "version", "x", "y", F.col("state").alias("generation"), "valid_from", "valid_to"), "cell-history")


def daily_grid_versions_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep the world as a table with one version per UTC day of its log, and report what each day changed.

    The changes of all versions are committed to ``table_dir`` at once, so readers never see half
    a version; ``world_at_version`` reads one.  Undecodable records are quarantined.
    """
    table_dir = table_dir or job_dir(spark, "grid-versions")
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir, WORLD_TOPIC), "versions-quarantine").where(F.col("reason").isNull())
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("log_time") / 86400).cast("int"))
    state = F.when(~F.col("tombstone") & F.col("alive"), F.struct("x", "y", "generation", "neighbor_count"))
    log = decoded.select("record_key", "log_offset", "log_partition", day.alias("day"), state.alias("state"))
    # One row per day: small enough to number in one task and to send to every other.
    days = cut_lineage(log.select("day").distinct().withColumn("version", F.row_number().over(Window.orderBy("day")).cast("long")), "days")
    append_once(daily_changes(log, ["generation", "neighbor_count"]).join(F.broadcast(days), "day"), table_dir, VERSIONS)
    return version_report(days, read_append(spark, table_dir, VERSIONS))


def world_at_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The cells of one version that ``daily_grid_versions_job`` wrote: record_key, x, y, generation, neighbor_count."""
    return table_at(read_append(spark, table_dir, VERSIONS), version).select("record_key", "state.*")


def change_partition_count_job(spark: SparkSession, data_dir: str, partitions: int = 48, log_dir: str | None = None) -> DataFrame:
    """Move the log to another number of partitions and carry over the position of each reader group.

    Writes the log to ``log_dir`` and, once that is complete, the positions beside it, which are returned.
    """
    log_dir = log_dir or job_dir(spark, "moved-log")
    write_table(repartition_log(cl.dedupe_positions(_log(spark, data_dir)), partitions), f"{log_dir}/log", mode="error")
    committed = read_table(spark, data_dir, "consumer_offsets").select("group_id", "topic", "log_partition", "committed_offset").distinct()
    write_table(carried_positions(spark.read.parquet(f"{log_dir}/log"), committed), f"{log_dir}/positions", mode="error")
    return spark.read.parquet(f"{log_dir}/positions")


# ---------------------------------------------------------------------------
# Materialising the world


def current_grid_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current grid: last valid record per key wins, tombstones delete, only active cells remain."""
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir, WORLD_TOPIC), "world-quarantine")
    choosable = decoded.where(F.col("reason").isNull()).select(
        "topic", "record_key", "log_partition", "log_offset", "log_time", "tombstone",
        "x", "y", "generation", "alive", "neighbor_count")
    latest = cl.latest_record(choosable)
    grid = latest.where(~F.col("tombstone") & F.col("alive")).select(
        "x", "y", "generation", "neighbor_count")
    return _written(spark, grid, "current-grid")


def merge_changes_into_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest world changes into the starting grid; tombstones and inactive cells delete.

    The merge is one aggregate over the union of snapshot rows and change
    rows, keyed by coordinate, instead of a join: the latest change wins over
    the snapshot row, and the coordinate survives only if the winner is present.
    """
    initial = read_table(spark, data_dir, "initial_cells")
    snapshot = (initial.where(F.col("x").isNotNull() & F.col("y").isNotNull())
                .select("x", "y", F.lit(0).cast("long").alias("generation"),
                        F.lit(True).alias("present"), F.lit(0).alias("priority"),
                        F.lit(None).cast("long").alias("log_offset")))
    decoded = _decoded_split(spark, _log_to_decode(spark, data_dir, WORLD_TOPIC), "merge-quarantine")
    choosable = decoded.where(F.col("reason").isNull()).select(
        "topic", "record_key", "log_partition", "log_offset", "log_time", "tombstone",
        "x", "y", "generation", "alive")
    latest = cl.latest_record(choosable)
    key_coord = parse_record_key("record_key")
    changes = latest.select(
        F.coalesce("x", key_coord["x"]).alias("x"), F.coalesce("y", key_coord["y"]).alias("y"),
        "generation", (~F.col("tombstone") & F.col("alive")).alias("present"),
        F.lit(1).alias("priority"), "log_offset").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    merged = snapshot.unionByName(changes).groupBy("x", "y").agg(
        F.max_by(F.struct("present", "generation"), F.struct("priority", "log_offset")).alias("w"))
    grid = merged.where(F.col("w.present")).select("x", "y", F.col("w.generation").alias("generation"))
    return _written(spark, grid, "merged-grid")


def changelog_refine_job(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """One generation-aware density pass over the world, written back to the log as changes.

    The changes are appended to the log in ``log_dir``, by default a new one, and a later call
    with the same log refines the world as these changes left it.

    Every world cell of generation g sends generation g + 1 contributions to
    its 3 x 3 block; only the newest generation counts per coordinate.  An
    active result is an upsert, anything else a tombstone.
    """
    log_dir = log_dir or job_dir(spark, "refine-log")
    log, changed = _log_to_decode(spark, data_dir, WORLD_TOPIC), read_committed(spark, log_dir)
    if changed is not None:
        log = log.unionByName(changed.select(*log.columns))
    decoded = _decoded_split(spark, log, "refine-quarantine")
    choosable = decoded.where(F.col("reason").isNull()).select(
        "topic", "record_key", "log_partition", "log_offset", "log_time", "tombstone",
        "x", "y", "generation", "alive")
    world = cl.latest_record(choosable).where(~F.col("tombstone") & F.col("alive"))
    cells = world.select("x", "y", (F.col("generation") + 1).alias("generation"), F.lit(True).alias("alive"))
    contrib = contributions(cells)
    reduced = cl.reduce_newest(contrib.withColumnRenamed("weight", "neighbor_count"))
    upsert = next_alive("alive", "neighbor_count", DEFAULT_RULE)
    changes = reduced.select(record_key_bytes("x", "y").alias("record_key"), "x", "y", "generation",
                             upsert.alias("upsert"))
    written = _written(spark, changes, "refine-changes")
    records = written.select("record_key", encode_cell(
        "x", "y", "generation", F.lit(True), F.lit(0), present=F.col("upsert")).alias("payload"))
    passes = len(committed_appends(spark, log_dir))
    publish_once(records, log_dir, f"pass-{passes + 1}", WORLD_TOPIC, "record_key", first_offset=next_offset(_log(spark, data_dir)))
    return written


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

_LATEST_RECORD = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, record_key
                               ORDER BY log_offset DESC, log_time DESC, log_partition DESC) AS rn
  FROM cell_log) WHERE rn = 1"""

LATEST_BY_KEY_SQL = f"""
SELECT topic, record_key, log_partition, log_offset, payload FROM ({_LATEST_RECORD}) WHERE payload IS NOT NULL"""

COMPACT_LOG_SQL = f"""
SELECT topic, record_key, log_partition, log_offset, payload, log_time, time_type FROM ({_LATEST_RECORD})"""

DROP_TOMBSTONES_SQL = """
SELECT record_key, payload, topic, log_partition, log_offset, log_time, time_type
FROM cell_log WHERE payload IS NOT NULL"""

DEDUPE_LOG_RECORDS_SQL = """
SELECT DISTINCT record_key, payload, topic, log_partition, log_offset, log_time, time_type FROM cell_log"""

COLLAPSE_UNCHANGED_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT topic, log_partition, log_offset, record_key, payload FROM cell_log),
l AS (SELECT *, lag(payload) OVER w AS prev, row_number() OVER w AS rn
      FROM u WINDOW w AS (PARTITION BY topic, record_key ORDER BY log_offset))
SELECT topic, log_partition, log_offset, record_key, payload FROM l
WHERE rn = 1 OR prev IS DISTINCT FROM payload"""

LOG_PARTITION_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM cell_log)
SELECT topic, log_partition, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE payload IS NULL) AS BIGINT) AS tombstones,
       CAST(count(DISTINCT record_key) AS BIGINT) AS distinct_keys,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       min(log_time) AS min_log_time, max(log_time) AS max_log_time
FROM u GROUP BY 1, 2"""

KEY_PARTITION_VIOLATIONS_SQL = """
SELECT topic, record_key, CAST(count(DISTINCT log_partition) AS BIGINT) AS partitions,
       CAST(count(DISTINCT (log_partition, log_offset)) AS BIGINT) AS records
FROM cell_log GROUP BY 1, 2 HAVING count(DISTINCT log_partition) > 1"""

LATE_LOG_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT topic, log_partition, log_offset, record_key, log_time FROM cell_log),
w AS (SELECT *, max(log_time) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM u)
SELECT topic, log_partition, log_offset, record_key,
       CAST(epoch_us(before) - epoch_us(log_time) AS BIGINT) AS lateness_us
FROM w WHERE epoch_us(before) - epoch_us(log_time) > 30000000"""

HOT_KEYS_TOP10_SQL = """
WITH c AS (SELECT topic, record_key, CAST(count(*) AS BIGINT) AS records
           FROM (SELECT DISTINCT topic, record_key, log_partition, log_offset FROM cell_log) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, record_key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, record_key, records FROM r WHERE rank <= 10"""

CONSUMER_LAG_SQL = """
WITH u AS (SELECT DISTINCT topic, log_partition, log_offset FROM cell_log),
p AS (SELECT topic, log_partition, max(log_offset) + 1 AS end_offset FROM u GROUP BY 1, 2),
g AS (SELECT DISTINCT group_id FROM consumer_offsets),
o AS (SELECT DISTINCT group_id, topic, log_partition, committed_offset FROM consumer_offsets),
j AS (SELECT g.group_id, p.topic, p.log_partition, o.committed_offset, p.end_offset
      FROM g CROSS JOIN p
      LEFT JOIN o ON o.group_id = g.group_id AND o.topic = p.topic AND o.log_partition = p.log_partition)
SELECT j.group_id, j.topic, j.log_partition, j.committed_offset, j.end_offset,
       CAST((SELECT count(*) FROM u WHERE u.topic = j.topic AND u.log_partition = j.log_partition
             AND (j.committed_offset IS NULL OR u.log_offset >= j.committed_offset)) AS BIGINT) AS lag
FROM j"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH u AS (SELECT DISTINCT topic, log_partition, log_offset, record_key, payload FROM cell_log),
o AS (SELECT DISTINCT topic, log_partition, committed_offset FROM consumer_offsets
      WHERE group_id = 'density-refiner')
SELECT u.topic, u.log_partition, u.log_offset, u.record_key, u.payload
FROM u LEFT JOIN o ON o.topic = u.topic AND o.log_partition = u.log_partition
WHERE o.committed_offset IS NULL OR u.log_offset >= o.committed_offset"""


def log_key_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log key: how often it was written and deleted, its offset span, and whether its
    last record deletes it.  Exact repeats count once; one aggregate with map-side partial
    steps, so a hot key never reaches one task whole."""
    unique = cl.dedupe_positions(_log(spark, data_dir).select(
        "topic", "record_key", "log_partition", "log_offset", "log_time", "payload"))
    order = F.struct(*[F.col(c) for c in cl.LOG_ORDER])
    return unique.groupBy("topic", "record_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("payload").isNull()).alias("tombstones"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.max_by(F.col("payload").isNull(), order).alias("deleted"))


LOG_KEY_LIFETIMES_SQL = """
WITH u AS (SELECT DISTINCT topic, record_key, log_partition, log_offset, log_time, payload FROM cell_log)
SELECT topic, record_key, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE payload IS NULL) AS BIGINT) AS tombstones,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       arg_max(payload IS NULL, (log_offset, log_time, log_partition)) AS deleted
FROM u GROUP BY 1, 2"""
