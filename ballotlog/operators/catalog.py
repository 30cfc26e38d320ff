"""Message catalogue of the consolidated log: rule hits, unmatched texts, frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.functions.paths import log_name, state_code
from ballotlog.functions.rules import any_rule, rule_group, rule_predicate
from ballotlog.profile import DEFAULT_PROFILE, LogProfile

MSG = "column4"


def rule_hit_counts(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Rows matched by each rule (a row counts once for every rule it matches); always one row per rule.

    Rows are first counted per distinct message text, which combines
    map-side (a text repeated in a third of all rows is one row per task),
    so each rule is tested once per text instead of once per row; the
    per-text counts are then summed per rule in one pass, and the single
    result row is turned into one row per rule.
    """
    per_text = raw.groupBy(MSG).agg(F.count(F.lit(1)).alias("_rows"))
    sums = per_text.agg(
        *[F.sum(F.when(rule_predicate(MSG, r), F.col("_rows"))).alias(f"r{r.number}") for r in profile.rules]
    )
    entries = [
        F.struct(
            F.lit(r.number).cast("int").alias("rule_number"),
            F.lit(r.group).alias("rule_group"),
            F.coalesce(F.col(f"r{r.number}"), F.lit(0)).cast("long").alias("match_count"),
        )
        for r in profile.rules
    ]
    return sums.select(F.inline(F.array(*entries)))


def message_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct files per exact message text (null text is one group)."""
    return raw.groupBy(MSG).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("filename").alias("file_count"),
    )


def message_catalog(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every distinct message text with frequency, file count and rule group.

    The group depends only on the text, so it is computed once per distinct
    text after the aggregation.
    """
    return message_counts(raw).select(
        F.col(MSG).alias("event_description"),
        "row_count",
        "file_count",
        rule_group(F.col(MSG), profile.rules).alias("rule_group"),
    )


def unmatched_messages(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Message texts no rule matches, with how often they occur and in how many files."""
    misses = raw.filter(F.col(MSG).isNotNull() & ~any_rule(MSG, profile.rules))
    return message_counts(misses).withColumnRenamed(MSG, "event_description")


def top_messages(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null message texts with their counts (ties by text).

    Counts are exact: map-side partial aggregation keeps the shuffle to one
    row per distinct text and task, and only each task's top k reaches the
    final merge.
    """
    counts = raw.filter(F.col(MSG).isNotNull()).groupBy(MSG).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        counts.orderBy(F.col("row_count").desc(), F.col(MSG).asc())
        .limit(k)
        .select(F.col(MSG).alias("event_description"), "row_count")
    )


def distinct_machines_per_state(raw: DataFrame, relative_sd: float = 0.01, round_no: int = 2) -> DataFrame:
    """Approximate number of distinct machine logs per state.

    Stored paths are de-duplicated first (per task, then globally), so the
    path parsing runs once per file rather than once per row; a HyperLogLog
    sketch per state then counts distinct log names.
    """
    paths = raw.select("filename").distinct()
    return paths.groupBy(state_code("filename", round_no).alias("uf")).agg(
        F.approx_count_distinct(log_name("filename"), relative_sd).alias("machine_count")
    )
