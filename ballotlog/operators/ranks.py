"""Places in one order over a whole table, found by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.session import fresh_folder


def with_place(df: DataFrame, order: list[Column], place: str = "place") -> DataFrame:
    """``df`` with each row's place, counted from 1, when sorted by ``order``.

    The rows are dealt into sorted ranges and stored, so a range keeps its
    rows whatever happens to a task. Each range is numbered by itself, then
    moved up by the rows of the ranges before it; only those counts, one row
    for each range, meet in one task. Rows that tie in ``order`` get
    successive places in any order.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = rows.join(F.broadcast(ranges), "_range").withColumn(place, F.col("_before") + within)
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], place)
