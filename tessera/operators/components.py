"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot_keys
from tessera.workspace import remove_cut, write_cut


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).head())


def components(links: DataFrame) -> DataFrame:
    """Connected components: ``node`` and the smallest node it reaches, as ``root``.

    ``links`` has the columns ``node`` and ``peer`` of any one type that can be ordered;
    nodes without a link to another node are left out.  Every round hangs all neighbours of a node on its smallest
    neighbour, first those above it and then those below, until each component
    is a star.  Rounds are written as tables, so a lost executor costs no
    earlier round.
    """
    spark = links.sparkSession
    edges = links.where("node <> peer").select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("root")).distinct()
    edges, path = write_cut(edges, "links")
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        above = join_hot_keys(both, smallest, ["node"]).where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        above = above.union(smallest.where("low < node").select("node", F.col("low").alias("root"))).distinct()
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        below = join_hot_keys(above, lowest, ["node"]).where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        new, new_path = write_cut(below.union(lowest.select("node", F.col("low").alias("root"))).distinct(), "links")
        after = _fingerprint(new)
        remove_cut(spark, path)
        edges, path = new, new_path
        if after == before:
            return edges
        before = after
