"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import stage


def connected(links: DataFrame) -> DataFrame:
    """For links (a, b): every node's ``id`` and ``root``, the least id of its component.

    In each round, every node hands its neighbours the least id it sees, first to the larger ones
    and then to the smaller ones. That keeps the components and turns each of them into a star
    around its least id in a number of rounds that grows with the logarithm of its size.
    """
    links = stage(_ordered(links), "links")
    while True:
        both = links.union(links.select("b", "a"))
        seen = both.groupBy("a").agg(F.min("b").alias("least"))
        seen = seen.select("a", F.least("a", "least").alias("least"))
        outer = both.where("b > a").join(seen, "a").select(F.col("least").alias("a"), "b")
        outer = _ordered(outer)
        least = outer.groupBy("b").agg(F.min("a").alias("least"))
        inner = outer.join(least, "b").select(
            "b", "least", F.explode(F.array_distinct(F.array("a", "b"))).alias("node")
        )
        found = stage(
            _ordered(inner.select(F.col("least").alias("a"), F.col("node").alias("b"))), "links"
        )
        if _mark(found) == _mark(links):
            return found.select(F.col("b").alias("id"), F.col("a").alias("root")).union(
                found.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct()
            )
        links = found


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where("a < b")
        .distinct()
    )


def _mark(links: DataFrame) -> tuple:
    """Differs for different sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
