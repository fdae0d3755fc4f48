"""A bounded, restartable multi-pass job that feeds each generation back into its log.

Each generation is one append to a log with a list of commits.  One streaming query reads
that list; each run uses ``availableNow``, so it sees exactly the generations that were
committed before it started.  Its ``foreachBatch`` step computes the next generation
with a density pass and appends it, which the next run then reads.

Restarts are safe at any moment:

* a generation counts once it is in the list of commits, so a half-written one is never read;
* the streaming checkpoint records which commits were read, so a finished pass is not
  computed again;
* a batch that is replayed after a failure finds its generation committed and adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import record_key_bytes
from tessera.functions.payloads import encode_cell, with_decoded
from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE, DensityRule
from tessera.operators.neighborhood import density_pass
from tessera.sources.committed import append_once, committed_appends, read_append, read_commits
from tessera.streaming.runner import run_until_drained

def _append_id(generation: int) -> str:
    return f"generation-{generation}"


def encode_generation(cells: DataFrame) -> DataFrame:
    """Cells (x, y) of one generation as keyed log records."""
    return cells.select(record_key_bytes("x", "y").alias("record_key"),
                        encode_cell("x", "y", "generation", F.lit(True), F.lit(0)).alias("payload"))


def publish_generation(cells: DataFrame, log_dir: str, generation: int) -> None:
    """Append one whole generation, which may be empty, unless it was committed before."""
    append_once(encode_generation(cells.withColumn("generation", F.lit(generation).cast("long"))), log_dir, _append_id(generation))


def refine_passes(spark: SparkSession, start: DataFrame, log_dir: str, checkpoint: str,
                  passes: int = DEFAULT_PASSES, rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """Publish generations 1..``passes`` of ``start`` (distinct x, y) through the log.

    Returns the published records of generations 1..passes decoded to
    (x, y, generation, alive).  Calling it again with the same folders
    resumes where an earlier call stopped.
    """
    publish_generation(start.select("x", "y"), log_dir, 0)

    def last_published() -> int:
        commits = committed_appends(spark, log_dir)
        return max(g for g in range(passes + 1) if _append_id(g) in commits)

    def step(batch: DataFrame, batch_id: int) -> None:
        for generation in sorted(int(r.value.removeprefix(_append_id(0)[:-1])) for r in batch.collect()):
            if generation < passes:
                cells = with_decoded(read_append(spark, log_dir, _append_id(generation))).select("x", "y")
                publish_generation(density_pass(cells, rule, generation=generation + 1).select("x", "y"), log_dir, generation + 1)

    # The first run after a stop may only repeat the batch that was not finished.
    before, idle = last_published(), 0
    while before < passes:
        run_until_drained(read_commits(spark, log_dir).writeStream.foreachBatch(step), checkpoint)
        now = last_published()
        idle = idle + 1 if now == before else 0
        if idle > 1:
            raise RuntimeError(f"generation {now + 1} was not published: {log_dir} has no unread records of generation {now}")
        before = now
    generations = [read_append(spark, log_dir, _append_id(g)) for g in range(1, passes + 1)]
    out = with_decoded(reduce(DataFrame.unionByName, generations or [read_append(spark, log_dir, _append_id(0)).limit(0)]))
    return out.select("x", "y", "generation", F.lit(True).alias("alive"))
