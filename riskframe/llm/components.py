"""Connected components of a stored link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskframe.session import cut_lineage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours, stored so that joins with busy nodes can be split."""
    return cut_lineage(links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has the columns ``a`` and ``b`` of an orderable type; links with a null end
    are ignored, as are loops. Alternates two rewiring steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. The links turn into stars around the roots, their number never
    grows, and the number of steps grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both)
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(larger.distinct())
        low = _smallest_neighbour(links)
        smaller = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
