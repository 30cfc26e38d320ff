"""Putting each document beside the one that follows it by id, without one global sort task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SMALLEST = -(1 << 63)


def _range_of(value: Column, bounds: list[float]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, looked up in two steps."""
    step = isqrt(len(bounds)) + 1

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b <= value))

    block = F.greatest(below(F.lit(bounds[::step])) - 1, F.lit(0))
    return block * step + below(F.slice(F.lit(bounds), block * step + 1, F.lit(step)))


def in_descending_ranges(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, WindowSpec]:
    """Documents dealt into ranges of ids, and a window in which ``lead`` gives the next document.

    The order is by descending id, then by a hash of the text; null ids come
    last and the first document follows the last. Each range also holds a
    copy of the next range's first document, marked ``borrowed``, to be
    dropped after the last use of the window. Ranges are as many as shuffle
    partitions, twice, so one driver row for each is small.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({b for b in docs.approxQuantile(doc_id, [i / parts for i in range(1, parts)], 0.2 / parts)})
    order = F.coalesce(F.col(doc_id), F.lit(SMALLEST))
    part = _range_of(order, bounds) if bounds else F.lit(0)
    rows = docs.withColumn("range", part.cast("long"))
    firsts = sorted(rows.groupBy("range").agg(F.max(order).alias("first")).collect(), reverse=True)
    before = [(r["range"], r["first"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    heads = rows.join(F.broadcast(spark.createDataFrame(before, "range long, first long, before long")), "range").where(order == F.col("first"))
    heads = heads.groupBy("before").agg(F.min_by(F.struct(*docs.columns), F.xxhash64(text)).alias("head"))
    heads = heads.select("head.*", F.col("before").alias("range"), F.lit(True).alias("borrowed"))
    every = rows.withColumn("borrowed", F.lit(False)).unionByName(heads).withColumn("tie", F.xxhash64(text))
    return every, Window.partitionBy("range").orderBy("borrowed", F.desc(doc_id), "tie")
