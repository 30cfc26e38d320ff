"""From the consolidated raw log to typed, enriched and filtered events.

All steps are narrow (no shuffle): they compose into one scan, filter and
project stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlog.functions.paths import location_codes, log_name, state_code
from ballotlog.functions.rules import any_rule, group_predicate
from ballotlog.functions.timestamps import parse_event_time, readable_on_real_date
from ballotlog.profile import DEFAULT_PROFILE, MESSAGE_RULES, LogProfile, MessageRule
from ballotlog.schema import ISOLATED_COLUMNS, LOG_FIELD_NAMES, RAW_COLUMNS


def name_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give the six positional columns their names; ``filename`` becomes ``source_path``. Columns in ``keep`` follow."""
    cols = [F.col(src).alias(dst) for src, dst in zip(RAW_COLUMNS, LOG_FIELD_NAMES)]
    cols.append(F.col("filename").alias("source_path"))
    return raw.select(*cols, *keep)


def enrich(
    raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE, keep_source_path: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Name, type and locate every raw log row (one output row per input row).

    ``event_timestamp`` is the typed ``column0`` (null when unreadable) and
    ``event_date`` its date; the log name, state and the city, zone and
    section codes come from the row's path. With ``keep_source_path`` the
    stored path is kept as a last column ``source_path``; columns in ``keep``
    follow as they are.
    """
    named = name_columns(raw, keep)
    name = log_name(F.col("source_path"))
    codes = location_codes(name, profile.layout)
    cols = [
        parse_event_time(F.col("event_timestamp")).alias("event_timestamp"),
        F.col("event_type"),
        F.col("some_id"),
        F.col("event_system"),
        F.col("event_description"),
        F.col("event_id"),
        name.alias("filename"),
        codes["city_code"].alias("city_code"),
        codes["zone_code"].alias("zone_code"),
        codes["section_code"].alias("section_code"),
        state_code(F.col("source_path"), profile.round_no).alias("uf"),
    ]
    if keep_source_path:
        cols.append(F.col("source_path"))
    # The date is taken from the parsed time in a second projection, which
    # the optimizer keeps apart, so each time is parsed once.
    typed = named.select(*cols, *keep)
    ordered = ["event_timestamp", "event_date"] + typed.columns[1:]
    return typed.withColumn("event_date", F.col("event_timestamp").cast("date")).select(*ordered)


def match_rules(df: DataFrame, rules: tuple[MessageRule, ...] = MESSAGE_RULES, column: str = "column4") -> DataFrame:
    """Rows whose message matches at least one rule, unchanged and once each."""
    return df.filter(any_rule(F.col(column), rules))


def match_group(df: DataFrame, group: str, rules: tuple[MessageRule, ...] = MESSAGE_RULES, column: str = "column4") -> DataFrame:
    """Rows whose message matches a rule of one group (metadata, ready, vote or biometric)."""
    return df.filter(group_predicate(F.col(column), group, rules))


def on_dates(df: DataFrame, dates=DEFAULT_PROFILE.dates, column: str = "event_date") -> DataFrame:
    """Rows whose date is one of ``dates``; null dates are dropped."""
    return df.filter(F.col(column).isin([F.lit(d).cast("date") for d in dates]))


def date_prefix_filter(column0: Column, dates) -> Column:
    """A cheap necessary condition for a readable time on one of ``dates``.

    A readable time starts with its date in one of the two layouts, so rows
    failing this test can never pass the date filter and are skipped before
    the timestamp is parsed.
    """
    prefixes = []
    for d in dates:
        y, m, day = d.split("-")
        prefixes += [f"{day}/{m}/{y}", f"{y}-{m}-{day}"]
    return F.substring(column0, 1, 10).isin(prefixes)


def isolate(
    raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE, keep_source_path: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Enrich the raw log and keep rule-matching events on the accepted dates, or on all dates if the profile has none.

    The rule filter runs on the raw message and a date-prefix test on the raw
    time before any parsing, so most rows are dropped by cheap string tests.
    A row passing the prefix test carries one of the dates, a real date, so
    it is kept exactly when its time is readable, which a string test
    decides; each kept time is then parsed once.
    """
    t = F.col("column0")
    timed = date_prefix_filter(t, profile.dates) & readable_on_real_date(t) if profile.dates else parse_event_time(t).isNotNull()
    out = enrich(raw.filter(any_rule(F.col("column4"), profile.rules) & timed), profile, keep_source_path, keep)
    cols = list(ISOLATED_COLUMNS) + (["source_path"] if keep_source_path else []) + list(keep)
    return out.select(*cols)


def unreadable_times(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is null or cannot be read; these and the typed rows partition the input."""
    return raw.filter(parse_event_time(F.col("column0")).isNull())
