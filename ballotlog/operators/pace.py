"""What makes votes slow: queues, steps taken, fingerprint trouble, and votes that the session rule cannot measure."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.functions.paths import parent_folder
from ballotlog.functions.rules import is_marker, rule_predicate
from ballotlog.functions.timestamps import seconds_between
from ballotlog.operators import sessions as ss
from ballotlog.operators.events import isolate
from ballotlog.profile import ACCEPTED_DATES, DEFAULT_PROFILE, VOTER_ID_TYPED, LogProfile, rule_by_number
from ballotlog.sources.lines import consolidate

VOTE = ["uf", "event_date", "zone_code", "filename", "vote_id"]
FIRST_ROUND_DATES = ("2024-10-06", "2024-10-07")


def unmeasured_votes(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone, every computed vote and whether it became a measured vote, or why not.

    A computed vote is a second with an end marker. It is lost if its session
    has no start (as after midnight), if the next vote starts in the same
    second, or if the same session ends again later.
    """
    session = Window.partitionBy(*VOTE)
    rows = ss.timestamp_profile(events, profile).select(
        "uf",
        "zone_code",
        ss.TS,
        "n_end",
        F.min(F.when(F.col("n_start") > 0, F.col(ss.TS))).over(session).alias("start"),
        F.max(F.when(F.col("n_end") > 0, F.col(ss.TS))).over(session).alias("end"),
    )
    time = F.col(ss.TS)
    kind = F.when(F.col("start").isNull(), "no_start").when(time == F.col("start"), "same_time").when(time < F.col("end"), "ended_again").otherwise("measured")
    computed = rows.where("n_end > 0").withColumn("kind", kind)
    counts = [F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in ("measured", "same_time", "ended_again", "no_start")]
    return computed.groupBy("uf", "zone_code").agg(F.count(F.lit(1)).alias("computed_count"), *counts)


def queue_periods(events: DataFrame, pause: float = 60, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stretches in which a machine took one voter after another.

    A queue begins with an identified voter before whom nobody was identified
    or voted for more than ``pause`` seconds, and goes on until the next one
    begins. Only queues of at least two voters count.
    """
    log = ["uf", "zone_code", "filename"]
    typed, voted = is_marker(ss.DESC, VOTER_ID_TYPED), is_marker(ss.DESC, profile.end_marker)
    seconds = events.where(typed | voted).groupBy(*log, ss.TS).agg(F.max(typed).alias("typed"), F.max(voted).alias("voted"))
    order = Window.partitionBy(*log).orderBy(ss.TS)
    idle = F.coalesce(seconds_between(F.lag(ss.TS).over(order), ss.TS) > pause, F.lit(True))
    begun = seconds.withColumn("begins", (F.col("typed") & ~F.col("voted") & idle).cast("long")).withColumn("queue", F.sum("begins").over(order))
    queues = begun.where("queue > 0").groupBy(*log, "queue").agg(
        F.min(ss.TS).alias("queue_start"), F.max(F.when(F.col("voted"), F.col(ss.TS))).alias("queue_end"), F.count_if("typed").alias("voter_count")
    )
    return queues.where("voter_count > 1").drop("queue")


def handled_votes(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Completed votes of every machine with ``handling_seconds``, from the voter's identification to the vote.

    ``requests`` counts fingerprint requests, ``manual`` says whether the
    voter was authorised by hand. Votes without an identification before
    their end are left out.
    """
    features = {
        "typed": is_marker(ss.DESC, VOTER_ID_TYPED),
        "request": rule_predicate(ss.DESC, rule_by_number(15, profile.rules)),
        "manual": rule_predicate(ss.DESC, rule_by_number(16, profile.rules)),
    }
    votes = ss.completed(ss.vote_table(events, profile, "machine", features))
    return votes.select(
        *VOTE,
        "vote_end",
        seconds_between("typed_first", "vote_end").alias("handling_seconds"),
        F.coalesce("request_rows", F.lit(0)).alias("requests"),
        (F.coalesce("manual_rows", F.lit(0)) > 0).alias("manual"),
    ).where("handling_seconds > 0")


def zone_slowness(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone, the mean handling time against what votes with the same fingerprint trouble take everywhere.

    Votes are first summed per zone and kind, so the means of the kinds join
    a table that has a few rows for each zone.
    """
    kind = ["requests", "manual"]
    parts = handled_votes(events, profile).groupBy("uf", "zone_code", *kind).agg(F.count(F.lit(1)).alias("votes"), F.sum("handling_seconds").alias("seconds"))
    usual = parts.groupBy(*kind).agg((F.sum("seconds") / F.sum("votes")).alias("usual"))
    zones = parts.join(usual, kind).groupBy("uf", "zone_code").agg(
        F.sum("votes").alias("vote_count"),
        (F.sum("seconds") / F.sum("votes")).alias("avg_handling_seconds"),
        (F.sum(F.col("usual") * F.col("votes")) / F.sum("votes")).alias("expected_handling_seconds"),
    )
    return zones.withColumn("slowness", F.col("avg_handling_seconds") / F.col("expected_handling_seconds"))


def vote_patterns(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Which messages votes have between start and end, how many votes have the same, and their mean handling time.

    Log times are whole seconds, so the order of steps within a vote is not used.
    """
    steps = ss.assign_vote_ids(events, profile.start_marker).where(~F.col(ss.DESC).isin(profile.start_marker, profile.end_marker))
    steps = steps.select(*VOTE, ss.TS, ss.DESC).distinct()
    votes = handled_votes(events, profile).select(*VOTE, "vote_end", "handling_seconds")
    taken = votes.join(steps, VOTE).where(F.col(ss.TS) <= F.col("vote_end"))
    each = taken.groupBy(*VOTE).agg(F.array_join(F.array_sort(F.collect_set(ss.DESC)), " | ").alias("pattern"), F.first("handling_seconds").alias("seconds"))
    return each.groupBy("pattern").agg(F.count(F.lit(1)).alias("vote_count"), F.avg("seconds").alias("avg_handling_seconds"))


def compare_rounds(lines: DataFrame, profile: LogProfile = DEFAULT_PROFILE, dates=(*FIRST_ROUND_DATES, *ACCEPTED_DATES)) -> DataFrame:
    """Each zone's votes and mean vote time in the first and second round, from the text lines of converted logs."""

    def stats(number: int) -> DataFrame:
        own = replace(profile, round_no=number, dates=tuple(dates))
        chosen = lines.where(parent_folder("path").isin([f"{number}_{uf}" for uf in profile.states]))
        found = ss.zone_stats(ss.vote_durations(isolate(consolidate(chosen, number), own), own, grain="zone"))
        return found.toDF("uf", "zone_code", f"avg_seconds_round{number}", f"votes_round{number}")

    both = stats(1).join(stats(2), ["uf", "zone_code"], "full")
    return both.select(
        "uf",
        "zone_code",
        *[F.coalesce(f"votes_round{n}", F.lit(0)).alias(f"votes_round{n}") for n in (1, 2)],
        "avg_seconds_round1",
        "avg_seconds_round2",
        (F.col("avg_seconds_round2") / F.col("avg_seconds_round1")).alias("change_ratio"),
    )
