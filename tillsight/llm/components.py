"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``: the smallest node that can
    be reached from it, itself included.

    Alternating star contraction: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it has. The links shrink to one star
    per component in a number of rounds that grows with the logarithm of the
    longest chain. A node with very many links is never gathered in one place:
    minima are pre-aggregated and joined back. Links with a null end are ignored.
    """
    stars = _settled(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                     .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))))
    state = None
    while (now := _state(stars)) != state:
        state = now
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        larger = _with_lowest(both).where("low > node").select(F.col("low").alias("node"), F.least("lowest", F.col("node")).alias("low"))
        held = _with_lowest(larger.distinct())
        stars = _settled(
            held.select("node", F.col("lowest").alias("low"))
            .unionByName(held.where("low <> lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low")))
        )
    labelled = stars.select("node", F.col("low").alias("component"))
    return labelled.unionByName(labelled.select(F.col("component").alias("node"), "component").distinct())


def _with_lowest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("node").agg(F.min("low").alias("lowest")), "node")


def _settled(links: DataFrame) -> DataFrame:
    return links.distinct().checkpoint()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
