"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import keep


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour; the number of passes grows with the logarithm of the
    longest path.  Every pass is written to the checkpoint folder.  Links of a
    node to itself are allowed and make it a component of its own; rows with a
    null take no part.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    pairs = keep(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    before = None
    while (state := _state(pairs)) != before:
        before = state
        pairs = keep(_small_star(_large_star(pairs)), "links")
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots).distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(
        pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(xxhash64(low, high, 7))"))
        .first()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        pairs.where("high != low").select(F.col("low"), F.col("high"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node OR other = least")
        .select(
            F.when(F.col("other") > F.col("node"), F.col("other")).otherwise(F.col("node")).alias("high"),
            F.least("node", "least").alias("low"),
        )
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
