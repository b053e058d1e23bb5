"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatrack.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and cut off from their lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component: the smallest node reachable, for every node of an edge.

    Alternates two steps until nothing changes: every node hands the smallest
    node it sees to its larger neighbours, then to its smaller ones. A node
    with very many edges costs partial minima and a join that can be split,
    never one task. Edges with a null end are ignored.
    """
    pairs = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("seen")).select(
            "node", F.least("node", "seen").alias("least"))
        large = (both.join(lowest, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("e"))
            .select("e.*").where("node != low").distinct())
        pairs = stored(small)
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            break
        before = state
    return (pairs.select("node", F.col("low").alias("component"))
            .union(pairs.select("low", "low")).distinct())
