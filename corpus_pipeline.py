"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents that the previous one kept.  Stages are written
as Parquet tables and read again, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order in which their sources mix evenly."""
    return mixing.in_mixed_order(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the mixed order into contiguous shards of nearly equal size."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result has one more column, ``shard``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
