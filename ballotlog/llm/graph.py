"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.llm.storage import saved


def _pointed(edges: DataFrame) -> DataFrame:
    """Each edge u-v with ``m``, the smallest of u and its neighbours in ``edges``."""
    return edges.join(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "u")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node that is not the smallest.

    ``edges`` has two columns of numbers. Each round links neighbours to the
    smallest node around them, until only stars are left.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pointed(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        small = _pointed(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        stars = saved(small.where("u != v").distinct(), "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.toDF("node", "label")
        before = now
