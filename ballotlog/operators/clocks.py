"""Gaps and steps back in the event times of machine logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.functions.rules import is_marker, rule_predicate
from ballotlog.functions.timestamps import seconds_between
from ballotlog.operators.events import date_prefix_filter, enrich
from ballotlog.profile import DEFAULT_PROFILE, LogProfile, rule_by_number

# Lines of a file are compared within blocks of 2 ** 20 line numbers.
BLOCK_BITS = 20
READY_RULE = 7


def machine_silences(raw: DataFrame, minutes: float = 30, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stretches of a voting day in which a machine logged nothing for more than ``minutes``.

    Voting runs from the first "ready for votes" of a log and day to its last
    computed vote. Every row with a readable time counts, whatever its
    message. Rows are reduced to one per second before the windows, so a busy
    log has at most 86,400 rows a day, and repeated rows change nothing.
    """
    day = ["uf", "filename", "event_date"]
    events = enrich(raw.where(date_prefix_filter(F.col("column0"), profile.dates)), profile).where("event_timestamp is not null")
    ready = F.coalesce(rule_predicate("event_description", rule_by_number(READY_RULE, profile.rules)), F.lit(False))
    voted = F.coalesce(is_marker("event_description", profile.end_marker), F.lit(False))
    seconds = events.groupBy(*day, F.col("event_timestamp").alias("silence_start")).agg(F.max(ready).alias("_ready"), F.max(voted).alias("_voted"))
    whole = Window.partitionBy(*day)
    gaps = seconds.select(
        *day,
        "silence_start",
        F.lead("silence_start").over(whole.orderBy("silence_start")).alias("silence_end"),
        F.min(F.when(F.col("_ready"), F.col("silence_start"))).over(whole).alias("_from"),
        F.max(F.when(F.col("_voted"), F.col("silence_start"))).over(whole).alias("_to"),
    )
    silences = gaps.where("silence_start >= _from and silence_end <= _to").withColumn("silence_seconds", seconds_between("silence_start", "silence_end"))
    return silences.where(F.col("silence_seconds") > 60 * minutes).drop("_from", "_to")


def clock_setbacks(times: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Records whose time is earlier than that of the record before them in the same file.

    ``times`` has ``filename``, ``line_no`` and ``event_timestamp``; records
    without a time are passed over. A file is dealt out in blocks of line
    numbers, so many tasks share a large one. Within a block each record is
    held against the one before it; then each block's first record is held
    against the last one of the block before.
    """
    file_block = ["filename", "_block"]
    rows = times.where("event_timestamp is not null").select("filename", "line_no", "event_timestamp")
    rows = rows.withColumn("_block", F.shiftright("line_no", block_bits)).repartition(*file_block)
    before = F.lag("event_timestamp").over(Window.partitionBy(*file_block).orderBy("line_no"))
    within = rows.withColumn("previous_timestamp", before)

    record = F.struct("line_no", "event_timestamp")
    blocks = rows.groupBy(*file_block).agg(F.min(record).alias("first"), F.max(record).alias("last"))
    last = F.lag("last.event_timestamp").over(Window.partitionBy("filename").orderBy("_block"))
    between = blocks.select("filename", "first.*", "_block", last.alias("previous_timestamp"))

    back = within.unionByName(between).where("event_timestamp < previous_timestamp")
    return back.select(
        "filename", "line_no", "previous_timestamp", "event_timestamp", seconds_between("event_timestamp", "previous_timestamp").alias("setback_seconds")
    )
