"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kharcha.session import scratch_path


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read back, which cuts their lineage."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def to_smallest(edges: DataFrame) -> DataFrame:
    """For each ``node``, the smallest of itself and its neighbours ``other``."""
    return stored(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")), "star")


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node but the roots.

    ``edges`` has two columns of one type, ``node`` and ``other``; direction,
    repeats and loops don't matter.  Each round hooks every node's larger, then
    its smaller neighbours to the smallest one in reach, which flattens a
    component to a star in about as many rounds as the logarithm of its size.
    """
    edges = stored(
        edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(),
        "edges",
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            both.join(to_smallest(both), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        larger = stored(larger.distinct(), "edges")
        least = to_smallest(larger)
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(smaller.union(least.select("node", F.col("least").alias("other"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select("node", F.col("other").alias("root"))
        seen = now
