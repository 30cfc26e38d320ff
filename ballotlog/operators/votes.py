"""Reports over vote sessions and isolated events.

All vote-level reports start from :func:`ballotlog.operators.sessions.vote_table`
at machine grain, so every busy machine log is first reduced to one row per
timestamp. Aggregations are algebraic (count, sum, min, max, mean) and use
map-side partial aggregation; the exact median keeps one machine-day's
durations, which is bounded by the number of votes of one machine in a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.functions.rules import group_predicate, is_marker, rule_predicate
from ballotlog.functions.timestamps import seconds_between
from ballotlog.operators.sessions import DESC, TS, completed, vote_durations, vote_table, zone_stats
from ballotlog.profile import (
    DEFAULT_PROFILE,
    LATE_DATES,
    RULE_GROUPS,
    VOTER_ENABLED,
    VOTER_ID_TYPED,
    LogProfile,
    rule_by_number,
)

# The day of the second election round.
SECOND_ROUND_DAY = "2024-11-29"


def machine_votes(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Completed votes of every machine log (machine grain)."""
    return vote_durations(events, profile, grain="machine")


def machine_day_bounds(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine log and day: when it became ready, first vote start, last vote end, events."""
    ready = rule_predicate(F.col(DESC), rule_by_number(7, profile.rules))
    return events.groupBy("uf", "filename", "event_date").agg(
        F.min(F.when(ready, F.col(TS))).alias("ready_at"),
        F.min(F.when(is_marker(DESC, profile.start_marker), F.col(TS))).alias("first_start"),
        F.max(F.when(is_marker(DESC, profile.end_marker), F.col(TS))).alias("last_end"),
        F.count(F.lit(1)).alias("event_count"),
    )


def late_closing_sections(events: DataFrame, late_dates=LATE_DATES) -> DataFrame:
    """Machine logs with events dated the day after an election day, which the ranking cannot count."""
    late = F.col("event_date").isin([F.lit(d).cast("date") for d in late_dates])
    return (
        events.groupBy("uf", "zone_code", "section_code", "filename")
        .agg(
            F.sum(late.cast("long")).alias("late_event_count"),
            F.max(TS).alias("last_event"),
        )
        .filter(F.col("late_event_count") > 0)
    )


def machines_per_zone(events: DataFrame) -> DataFrame:
    """Distinct machine logs and events per zone and day."""
    return events.groupBy("uf", "zone_code", "event_date").agg(
        F.countDistinct("filename").alias("machine_count"),
        F.count(F.lit(1)).alias("event_count"),
    )


def daily_state_event_counts(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Events per state and day, split by rule group."""
    counts = [F.count(F.lit(1)).alias("event_count")]
    for group in RULE_GROUPS:
        counts.append(F.sum(group_predicate(DESC, group, profile.rules).cast("long")).alias(f"{group}_count"))
    return events.groupBy("uf", "event_date").agg(*counts)


def zone_rank_within_state(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every zone ranked within its state by average per-machine vote time (ties share a rank)."""
    stats = zone_stats(machine_votes(events, profile))
    w = Window.partitionBy("uf").orderBy(F.col("avg_vote_seconds").desc())
    return stats.withColumn("state_rank", F.rank().over(w).cast("int"))


def machine_stats(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine log over all dates: its zone, average vote time and vote count."""
    return machine_votes(events, profile).groupBy("uf", "filename").agg(
        F.min("zone_code").alias("zone_code"),
        F.avg("duration_seconds").alias("avg_vote_seconds"),
        F.count(F.lit(1)).alias("vote_count"),
    )


def machine_vote_stats(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine log and day: completed votes and mean, median, shortest and longest duration."""
    d = F.col("duration_seconds")
    return machine_votes(events, profile).groupBy("uf", "filename", "event_date").agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.avg(d).alias("avg_vote_seconds"),
        F.median(d).alias("median_vote_seconds"),
        F.min(d).alias("min_vote_seconds"),
        F.max(d).alias("max_vote_seconds"),
    )


def state_vote_stats(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per state: completed votes, machine logs with votes and average vote time."""
    return machine_votes(events, profile).groupBy("uf").agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.countDistinct("filename").alias("machine_count"),
        F.avg("duration_seconds").alias("avg_vote_seconds"),
    )


def hourly_vote_throughput(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Completed votes per state, day and hour of completion, with their mean duration."""
    return (
        machine_votes(events, profile)
        .withColumn("hour", F.hour("vote_end").cast("int"))
        .groupBy("uf", "event_date", "hour")
        .agg(F.count(F.lit(1)).alias("vote_count"), F.avg("duration_seconds").alias("avg_vote_seconds"))
    )


def hourly_vote_time(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per state, day and hour of vote start: completed votes and the mean and longest vote time.

    Grouped by the hour a vote began, so a rise of the mean at the busiest
    hours shows the voting itself slowing down, not just more voters.
    """
    return (
        machine_votes(events, profile)
        .withColumn("hour", F.hour("vote_start").cast("int"))
        .groupBy("uf", "event_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("vote_count"),
            F.avg("duration_seconds").alias("avg_vote_seconds"),
            F.max("duration_seconds").alias("max_vote_seconds"),
        )
    )


def voter_wait_gaps(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Idle time between consecutive completed votes of each machine log and day.

    The window holds the completed votes of one machine in one day, which is
    bounded by what one machine can record in a day.
    """
    w = Window.partitionBy("uf", "filename", "event_date").orderBy("vote_id")
    gaps = machine_votes(events, profile).withColumn(
        "gap", seconds_between(F.col("vote_end"), F.lead("vote_start").over(w))
    )
    return (
        gaps.filter(F.col("gap").isNotNull())
        .groupBy("uf", "filename", "event_date")
        .agg(
            F.count(F.lit(1)).alias("gap_count"),
            F.avg("gap").alias("avg_gap_seconds"),
            F.max("gap").alias("max_gap_seconds"),
        )
    )


def vote_step_durations(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone: mean time waiting for the voter, authorising the voter and casting the vote."""
    feats = {"typed": is_marker(DESC, VOTER_ID_TYPED), "enabled": is_marker(DESC, VOTER_ENABLED)}
    votes = completed(vote_table(events, profile, "machine", feats))
    s, t, e, v = (F.col(c) for c in ("vote_start", "typed_first", "enabled_first", "vote_end"))
    ordered = t.isNotNull() & e.isNotNull() & (s <= t) & (t <= e) & (e <= v)
    return (
        votes.filter(ordered)
        .groupBy("uf", "zone_code")
        .agg(
            F.count(F.lit(1)).alias("vote_count"),
            F.avg(seconds_between(s, t)).alias("avg_wait_seconds"),
            F.avg(seconds_between(t, e)).alias("avg_authorise_seconds"),
            F.avg(seconds_between(e, v)).alias("avg_cast_seconds"),
        )
    )


def biometric_share_by_zone(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone: completed votes, votes authorised by fingerprint, votes needing manual authorisation."""
    feats = {
        "biometric": rule_predicate(DESC, rule_by_number(14, profile.rules)),
        "manual": rule_predicate(DESC, rule_by_number(16, profile.rules)),
    }
    votes = completed(vote_table(events, profile, "machine", feats))
    return (
        votes.groupBy("uf", "zone_code")
        .agg(
            F.count(F.lit(1)).alias("vote_count"),
            F.count(F.when(F.col("biometric_rows") > 0, 1)).alias("biometric_votes"),
            F.count(F.when(F.col("manual_rows") > 0, 1)).alias("manual_votes"),
        )
        .withColumn("biometric_share", F.col("biometric_votes") / F.col("vote_count"))
    )


def fingerprint_retries(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """How many completed votes needed 0, 1, 2, ... fingerprint requests."""
    feats = {"request": rule_predicate(DESC, rule_by_number(15, profile.rules))}
    votes = completed(vote_table(events, profile, "machine", feats))
    return (
        votes.select(F.coalesce(F.col("request_rows"), F.lit(0)).cast("long").alias("attempts"))
        .groupBy("attempts")
        .agg(F.count(F.lit(1)).alias("vote_count"))
    )


def abandoned_votes_by_zone(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone: started votes and those that never reached the end marker."""
    votes = vote_table(events, profile, "machine").filter(F.col("vote_id") >= 1)
    return votes.groupBy("uf", "zone_code").agg(
        F.count(F.lit(1)).alias("started_votes"),
        F.count(F.when(F.coalesce(F.col("end_rows"), F.lit(0)) == 0, 1)).alias("abandoned_votes"),
    )


def repeat_election_zones(events: DataFrame, day: str = SECOND_ROUND_DAY, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Zones with completed votes on ``day``: votes, machine logs and mean duration."""
    votes = machine_votes(events, profile).filter(F.col("event_date") == F.lit(day).cast("date"))
    return votes.groupBy("uf", "zone_code").agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.countDistinct("filename").alias("machine_count"),
        F.avg("duration_seconds").alias("avg_vote_seconds"),
    )


def approx_vote_quantiles(events: DataFrame, accuracy: int = 10_000, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone: exact vote count, approximate median and 90th percentile of per-machine vote time.

    ``percentile_approx`` keeps a fixed-size summary per zone and task, so
    the result's rank error is at most ``vote_count / accuracy``.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        machine_votes(events, profile)
        .groupBy("uf", "zone_code")
        .agg(F.count(F.lit(1)).alias("vote_count"), q.alias("_q"))
        .select(
            "uf",
            "zone_code",
            "vote_count",
            F.col("_q")[0].alias("p50_vote_seconds"),
            F.col("_q")[1].alias("p90_vote_seconds"),
        )
    )


def first_vote_delay(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine log and day: seconds from "ready for votes" to the first vote start.

    Only machine-days with both a ready message and a start marker appear;
    a large delay marks a section that opened late.
    """
    bounds = machine_day_bounds(events, profile)
    return bounds.filter(F.col("ready_at").isNotNull() & F.col("first_start").isNotNull()).select(
        "uf",
        "filename",
        "event_date",
        "ready_at",
        "first_start",
        seconds_between(F.col("ready_at"), F.col("first_start")).alias("delay_seconds"),
    )


def vote_time_by_authorisation(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per zone: completed votes and mean vote time, split by fingerprint and manual authorisation.

    A vote counts as biometric when one of its rows matches the biometric
    authorisation rule, and as manual when one equals the manual
    authorisation message (a vote can be both after a failed fingerprint).
    """
    feats = {
        "biometric": rule_predicate(DESC, rule_by_number(14, profile.rules)),
        "manual": rule_predicate(DESC, rule_by_number(16, profile.rules)),
    }
    votes = completed(vote_table(events, profile, "machine", feats))
    bio = F.coalesce(F.col("biometric_rows"), F.lit(0)) > 0
    manual = F.coalesce(F.col("manual_rows"), F.lit(0)) > 0
    d = F.col("duration_seconds")
    return votes.groupBy("uf", "zone_code").agg(
        F.count(F.lit(1)).alias("vote_count"),
        F.count(F.when(bio, 1)).alias("biometric_votes"),
        F.avg(F.when(bio, d)).alias("biometric_avg_seconds"),
        F.count(F.when(manual, 1)).alias("manual_votes"),
        F.avg(F.when(manual, d)).alias("manual_avg_seconds"),
    )


def section_load_curve(events: DataFrame, bucket_minutes: int = 15, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per section log and day: completed votes per time bucket of completion, and the running total.

    Each polling section has one machine log, so a section is a ``filename``.
    The running total is a window over one section-day's buckets, at most
    ``24 * 60 / bucket_minutes`` rows.
    """
    bucket = F.window("vote_end", f"{bucket_minutes} minutes").start.alias("bucket_start")
    counts = (
        machine_votes(events, profile)
        .groupBy("uf", "zone_code", "filename", "event_date", bucket)
        .agg(F.count(F.lit(1)).alias("vote_count"))
    )
    running = Window.partitionBy("uf", "zone_code", "filename", "event_date").orderBy("bucket_start")
    return counts.withColumn("cumulative_votes", F.sum("vote_count").over(running))


def zone_vote_thresholds(votes: DataFrame, quantile: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Per zone: the approximate ``quantile`` of vote time and the exact vote count.

    ``percentile_approx`` keeps a fixed-size summary per zone and task and
    merges them, so no zone's durations are gathered in one task; the rank
    error is at most ``zone_vote_count / accuracy``.
    """
    return votes.groupBy("uf", "zone_code").agg(
        F.percentile_approx("duration_seconds", quantile, accuracy).alias("zone_threshold_seconds"),
        F.count(F.lit(1)).alias("zone_vote_count"),
    )


def zone_vote_outliers(
    events: DataFrame, quantile: float = 0.99, accuracy: int = 10_000, profile: LogProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Completed votes longer than their zone's ``quantile`` of per-machine vote time.

    The one-row-per-zone thresholds of :func:`zone_vote_thresholds` are
    joined back to the votes; adaptive execution broadcasts them once their
    measured size is known to be small. A vote is an outlier when its
    duration is strictly above the threshold; every such vote is returned,
    with its machine log and times.
    """
    votes = machine_votes(events, profile)
    thresholds = zone_vote_thresholds(votes, quantile, accuracy)
    return votes.join(thresholds, ["uf", "zone_code"]).filter(
        F.col("duration_seconds") > F.col("zone_threshold_seconds")
    ).select(
        "uf",
        "zone_code",
        "filename",
        "event_date",
        "vote_id",
        "vote_start",
        "vote_end",
        "duration_seconds",
        "zone_threshold_seconds",
        "zone_vote_count",
    )


def office_confirmations(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine log, day and office: computed votes against the choices confirmed for that office.

    Each computed vote should be preceded by one "Voto confirmado para
    [office]" line per office on the ballot, so ``confirmation_gap``
    (computed votes minus confirmations) is zero for a complete log; a
    positive gap means lost confirmation lines, a negative one lost
    computed-vote lines. The office is the text between the first ``[`` and
    the last ``]`` (empty when there are none). A log-day with computed
    votes but no confirmation at all gets one row with a null office.

    One scan and one aggregation with map-side partial counts give a row per
    (log-day, office), with the computed votes under a null office; a window
    over the few rows of each log-day then spreads that count to its offices.
    """
    log_day = ["uf", "event_date", "filename"]
    confirmed = rule_predicate(DESC, rule_by_number(11, profile.rules))
    computed = is_marker(DESC, profile.end_marker)
    office = F.when(confirmed, F.regexp_extract(DESC, r"\[(.*)\]", 1))
    per_office = (
        events.filter(confirmed | computed)
        .groupBy(*log_day, office.alias("office"))
        .agg(
            F.count(F.when(confirmed, 1)).alias("confirmed_votes"),
            F.count(F.when(computed, 1)).alias("_computed"),
        )
    )
    w = Window.partitionBy(*log_day)
    spread = per_office.select(
        *log_day,
        "office",
        F.sum("_computed").over(w).alias("computed_votes"),
        "confirmed_votes",
        F.count("office").over(w).alias("_offices"),
    )
    return spread.filter(F.col("office").isNotNull() | (F.col("_offices") == 0)).select(
        *log_day,
        "office",
        "computed_votes",
        "confirmed_votes",
        (F.col("computed_votes") - F.col("confirmed_votes")).alias("confirmation_gap"),
    )


def midnight_votes(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Votes that start on one day and end after midnight, which day-keyed vote sessions lose.

    Sessions are numbered within one log and day, so a vote still open at
    midnight leaves its start as the day's last session without an end, and
    its end among the next day's events before the first start (session 0);
    every vote report drops both halves. This pairs them: the last session
    (``vote_id`` >= 1) of a log and day with a start and no end marker, and
    the same log's session 0 of the next day when that holds an end marker.
    ``vote_end`` is the latest such end, as for any vote.

    One pass: the per-session table is reduced to one row per log-day with
    its last session and its session-0 end, and a window over each log's
    few days looks one day ahead.
    """
    log = ["uf", "filename"]
    sessions = (
        vote_table(events, profile, "machine")
        .groupBy(*log, "event_date", "vote_id")
        .agg(F.min("zone_code").alias("zone_code"), F.min("vote_start").alias("vote_start"), F.max("vote_end").alias("vote_end"))
    )
    last = F.struct("vote_id", "zone_code", "vote_start", "vote_end")
    per_day = sessions.groupBy(*log, "event_date").agg(
        F.max(F.when(F.col("vote_id") >= 1, last)).alias("last"),
        F.max(F.when(F.col("vote_id") == 0, F.col("vote_end"))).alias("head_end"),
    )
    ahead = Window.partitionBy(*log).orderBy("event_date")
    paired = per_day.select(
        *log,
        "event_date",
        "last",
        F.lead("event_date").over(ahead).alias("next_date"),
        F.lead("head_end").over(ahead).alias("vote_end"),
    )
    spans = (
        F.col("last.vote_start").isNotNull()
        & F.col("last.vote_end").isNull()
        & (F.col("next_date") == F.date_add("event_date", 1))
        & F.col("vote_end").isNotNull()
    )
    return paired.filter(spans).select(
        "uf",
        F.col("last.zone_code").alias("zone_code"),
        "filename",
        F.col("event_date").alias("start_date"),
        F.col("last.vote_start").alias("vote_start"),
        "vote_end",
        seconds_between("last.vote_start", "vote_end").alias("duration_seconds"),
    )
