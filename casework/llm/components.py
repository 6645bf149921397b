"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``edges`` has two long columns. Each round hangs a node's smaller neighbours,
    then its larger ones, on the smallest neighbour known, until every component
    is a star. A round is a grouped minimum and a join, so a node with very many
    links needs no task that holds them all. Links with a null end or from a node
    to itself are ignored.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links, before = stored(links.distinct(), "links"), None
    while (now := _digest(links)) != before:
        before = now
        links = stored(_hang_larger(_hang_smaller(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(links)
    moved = links.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its own smallest neighbour."""
    above = _lowest(links).withColumnRenamed("high", "low")
    return links.join(above, "low", "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct()
