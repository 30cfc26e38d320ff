"""Vote sessions: numbering, bounds, durations and per-zone averages.

A machine log has no voter id. A vote session runs from one start marker to
the next: within one log and day, the ``vote_id`` of an event is the number
of start markers at or before its time, so events with equal timestamps
share a ``vote_id`` and events before the first start get 0.

Skew. One machine log may hold a large share of all rows, so the session
window never sees raw events. Events are first reduced, with map-side
partial aggregation, to one row per (log, day, zone, timestamp) carrying
counts of the messages of interest. Log times are whole seconds, so a log
day has at most 86,400 such rows, whatever the number of repeated or busy
events; the running count over that bounded series is the only window.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.functions.rules import is_marker
from ballotlog.functions.timestamps import seconds_between
from ballotlog.profile import DEFAULT_PROFILE, LogProfile

# An event series: one machine log on one day.
SESSION_KEYS = ("event_date", "uf", "filename")
TS = "event_timestamp"
DESC = "event_description"


def _series_window() -> Window:
    return (
        Window.partitionBy(*SESSION_KEYS)
        .orderBy(TS)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def assign_vote_ids(events: DataFrame, start_marker: str = DEFAULT_PROFILE.start_marker) -> DataFrame:
    """Every event with its ``vote_id``.

    Start markers are counted per (log, day, timestamp) first; the running
    count over those distinct timestamps is joined back to the events on
    (log, day, timestamp). The join spreads a busy log over many tasks by
    timestamp, and adaptive execution splits a hot timestamp.
    """
    starts = is_marker(F.col(DESC), start_marker).cast("long")
    per_ts = events.groupBy(*SESSION_KEYS, TS).agg(F.sum(starts).alias("_starts"))
    numbered = per_ts.select(
        *[F.col(k).alias(f"_k_{k}") for k in (*SESSION_KEYS, TS)],
        F.sum("_starts").over(_series_window()).alias("vote_id"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in (*SESSION_KEYS, TS)]
    return events.join(numbered, cond, "inner").select(*events.columns, "vote_id")


def boundary_events(numbered: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Start and end markers of events that carry a ``vote_id``, with the columns a vote needs."""
    markers = F.col(DESC).isin(profile.start_marker, profile.end_marker)
    return numbered.filter(markers).select(
        TS, DESC, "uf", "event_date", "filename", "city_code", "zone_code", "section_code", "vote_id"
    )


def message_counts(
    events: DataFrame,
    profile: LogProfile = DEFAULT_PROFILE,
    features: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (log, day, zone, timestamp) with message counts.

    ``n_start`` and ``n_end`` count the start and end markers; every entry of
    ``features`` (name -> boolean column over events) adds a count column
    ``n_<name>``. Events matching none of them cannot change any vote and are
    dropped before the shuffle.
    """
    preds = {
        "start": is_marker(F.col(DESC), profile.start_marker),
        "end": is_marker(F.col(DESC), profile.end_marker),
        **(features or {}),
    }
    relevant = events.filter(reduce(or_, preds.values()))
    return relevant.groupBy(*SESSION_KEYS, "zone_code", TS).agg(
        *[F.sum(p.cast("long")).alias(f"n_{name}") for name, p in preds.items()]
    )


def timestamp_profile(
    events: DataFrame,
    profile: LogProfile = DEFAULT_PROFILE,
    features: dict[str, Column] | None = None,
) -> DataFrame:
    """The rows of :func:`message_counts` with their ``vote_id``."""
    return with_vote_ids(message_counts(events, profile, features))


def with_vote_ids(counts: DataFrame) -> DataFrame:
    """Number the votes of message counts per (log, day, zone, timestamp)."""
    return counts.withColumn("vote_id", F.sum("n_start").over(_series_window()))


def vote_table(
    events: DataFrame,
    profile: LogProfile = DEFAULT_PROFILE,
    grain: str = "zone",
    features: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per vote group, completed or not.

    ``grain="zone"`` groups by (uf, event_date, zone_code, vote_id): the n-th
    votes of all machines of a zone merge into one vote, from the earliest
    start to the latest end. ``grain="machine"`` adds ``filename`` so each
    vote is one session of one machine. ``vote_start`` is the earliest start,
    ``vote_end`` the latest end, ``end_rows`` the number of end markers; each
    feature adds ``<name>_rows`` and ``<name>_first`` (earliest time).
    """
    return votes_of(timestamp_profile(events, profile, features), grain, features)


def votes_of(numbered: DataFrame, grain: str = "zone", features: Iterable[str] | None = None) -> DataFrame:
    """The votes of numbered message counts, as :func:`vote_table` describes them."""
    if grain not in ("zone", "machine"):
        raise ValueError("grain must be 'zone' or 'machine'")
    keys = ["uf", "event_date", "zone_code"] + (["filename"] if grain == "machine" else []) + ["vote_id"]
    aggs = [
        F.min(F.when(F.col("n_start") > 0, F.col(TS))).alias("vote_start"),
        F.max(F.when(F.col("n_end") > 0, F.col(TS))).alias("vote_end"),
        F.sum("n_end").alias("end_rows"),
    ]
    for name in features or {}:
        aggs.append(F.sum(f"n_{name}").alias(f"{name}_rows"))
        aggs.append(F.min(F.when(F.col(f"n_{name}") > 0, F.col(TS))).alias(f"{name}_first"))
    return numbered.groupBy(*keys).agg(*aggs)


def completed(votes: DataFrame) -> DataFrame:
    """Votes with both bounds and a strictly later end, with ``duration_seconds``."""
    return votes.filter(F.col("vote_end") > F.col("vote_start")).withColumn(
        "duration_seconds", seconds_between("vote_start", "vote_end")
    )


def vote_durations(events: DataFrame, profile: LogProfile = DEFAULT_PROFILE, grain: str = "zone") -> DataFrame:
    """Every completed vote with start, end and duration in seconds."""
    keys = ["uf", "event_date", "zone_code"] + (["filename"] if grain == "machine" else []) + ["vote_id"]
    return completed(vote_table(events, profile, grain)).select(
        *keys, "vote_start", "vote_end", "duration_seconds"
    )


def zone_stats(votes: DataFrame) -> DataFrame:
    """Mean duration and vote count per (uf, zone_code), over all dates."""
    return votes.groupBy("uf", "zone_code").agg(
        F.avg("duration_seconds").alias("avg_vote_seconds"),
        F.count(F.lit(1)).alias("vote_count"),
    )


def top_by(df: DataFrame, metric: str, tie_keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``metric``; ties broken by ``tie_keys`` ascending.

    Planned as a single take-ordered step: each task keeps its own top k and
    only those reach the final merge.
    """
    return df.orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def slowest_zones(events: DataFrame, k: int = 10, grain: str = "zone", profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """The ``k`` zones with the longest average time per vote."""
    stats = zone_stats(vote_durations(events, profile, grain))
    return top_by(stats, "avg_vote_seconds", ["uf", "zone_code"], k)
