"""Running streaming queries and writing their micro-batches idempotently.

Production jobs run on a processing-time trigger; a bounded run (a backfill,
a test, a catch-up after an outage) uses ``availableNow`` so the query reads
everything present at start, processes it in micro-batches and stops.  Either
way the checkpoint folder records progress, so a restarted query resumes
where it stopped.

``foreachBatch`` sinks write each micro-batch to a folder named by its batch
id and overwrite it, so a batch that is replayed after a failure replaces its
own earlier partial output instead of adding duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, query_name: str | None = None):
    """Start a streaming query with a checkpoint; ``trigger`` defaults to draining what is available."""
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_until_drained(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> None:
    """Run a query over everything available now and wait for it to stop; raise its error."""
    wait_until_drained(start(writer, checkpoint, {"availableNow": True}, query_name))


def wait_until_drained(query: StreamingQuery, endless: bool = False) -> None:
    """Wait until a started query has handled everything available now; raise its error.

    An ``endless`` query, one on a processing-time trigger, goes on running until the caller stops it.
    """
    if endless:
        query.processAllAvailable()
    else:
        query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to ``path/batch_id=<id>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Read every micro-batch written by ``batch_writer``, with its ``batch_id`` column."""
    reader = spark.read
    if schema_ddl:
        reader = reader.schema(f"{schema_ddl}, {BATCH} long")
    return reader.option("basePath", path).parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))


def latest_batch(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Rows of the last micro-batch only: the current result of a complete-mode query."""
    batches = read_batches(spark, path, schema_ddl)
    last = batches.agg(F.max(BATCH).alias("m")).first()["m"]
    return batches.where(F.col(BATCH) == F.lit(last)).drop(BATCH)
