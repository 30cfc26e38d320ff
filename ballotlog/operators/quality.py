"""Data quality of the consolidated log: repeated rows, unreadable times, per-file profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.functions.paths import state_code
from ballotlog.functions.timestamps import parse_event_time
from ballotlog.schema import RAW_LOG

RAW_NAMES = RAW_LOG.fieldNames()

# Copies are brought together by sorting. Log and time lead, so a stored
# result keeps the rows of a log side by side and compresses well.
SORTED_BY = ["filename", *RAW_NAMES[:-1]]


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each set of identical rows (nulls equal) stored more than once, with its size.

    As in :func:`dedupe`, only rows of crowded seconds are counted before the
    shuffle, so a set of copies holding a large share of the table never
    reaches one task whole.
    """
    crowded, others = split_crowded_seconds(raw.select(*RAW_NAMES))
    copies = Window.partitionBy(*SORTED_BY).orderBy("filename")
    size = F.count(F.lit(1)).over(copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = others.repartition(*RAW_NAMES).withColumns({"copies": size, "_place": F.row_number().over(copies)})
    sets = crowded.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return sets.unionByName(counted.where("_place = 1 and copies > 1").drop("_place"))


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the seven columns.

    Most rows have no copy, so they are not combined before the shuffle: that
    would hold every row of a task in memory and leave as many. Only rows of
    crowded seconds are.
    """
    crowded, others = split_crowded_seconds(raw.select(*RAW_NAMES))
    earlier_copy = F.lag(F.lit(True)).over(Window.partitionBy(*SORTED_BY).orderBy("filename"))
    first = others.repartition(*RAW_NAMES).withColumn("_earlier_copy", earlier_copy).where("_earlier_copy is null").drop("_earlier_copy")
    return crowded.distinct().unionByName(first)


def split_crowded_seconds(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` of those seconds of a log that hold over a thousandth of all rows, and all other rows.

    All copies of a row share its log and time, so a row with very many copies
    is always in the first part. The sketch that finds these seconds has a
    fixed size and names at most 2,000 of them, however large the table is; in
    a table of few rows it may name emptier ones too.
    """
    second = F.xxhash64("filename", "column0")
    found = rows.select(second.alias("second")).agg(F.expr("approx_top_k(second, 2000, 4096)").alias("top"))
    crowded = F.broadcast(found.select(F.explode("top.item").alias("_second")))
    same = second == F.col("_second")
    return rows.join(crowded, same, "left_semi"), rows.join(crowded, same, "left_anti")


def file_row_counts(raw: DataFrame, round_no: int = 2) -> DataFrame:
    """Per stored file: state, rows, rows without a readable time, first and last event time."""
    ts = parse_event_time(F.col("column0"))
    per_file = raw.groupBy("filename").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(ts.isNull().cast("long")).alias("bad_timestamp_count"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
    )
    return per_file.select(
        "filename",
        state_code("filename", round_no).alias("uf"),
        "row_count",
        "bad_timestamp_count",
        "first_event",
        "last_event",
    )
