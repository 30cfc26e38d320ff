"""What each machine log says about itself, compared with what its path says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlog.functions.paths import location_codes, log_name, state_code
from ballotlog.functions.rules import any_rule, rule_predicate
from ballotlog.functions.timestamps import parse_event_time
from ballotlog.operators.events import isolate
from ballotlog.operators.sessions import DESC, completed, vote_durations, vote_table
from ballotlog.profile import DEFAULT_PROFILE, LogProfile, rule_by_number, rules_in_group

# Output name of the value of each metadata rule, in rule order.
METADATA_FIELDS = ("logged_zone", "logged_section", "logged_city", "logged_place", "logged_round", "logged_model")


def message_value(text: Column) -> Column:
    """The text after the first ``:``, spaces trimmed; null when there is no ``:``."""
    pos = F.instr(text, ":")
    return F.when(pos > 0, F.trim(F.substr(text, pos + 1)))


def machine_metadata(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per stored file with the values of its own metadata messages.

    For each metadata rule the earliest matching message wins (ties: the
    smallest text; messages without a readable time only when no timed one
    exists). Only metadata messages, a few per log, reach the aggregation
    that picks them (conditional minimums of one struct per rule); every
    file comes from a hash aggregation of the path column alone, which
    combines map-side. Both results are partitioned by file, so the join
    that gives files without metadata their nulls adds no shuffle.
    """
    ts = parse_event_time(F.col("column0"))
    order = F.struct(ts.isNull().alias("untimed"), ts.alias("ts"), F.col("column4").alias("text"))
    rules = rules_in_group("metadata", profile.rules)
    picks = [
        F.min(F.when(rule_predicate("column4", rule), order)).alias(name)
        for rule, name in zip(rules, METADATA_FIELDS)
    ]
    files = raw.select("filename").distinct()
    messages = raw.filter(any_rule(F.col("column4"), rules)).groupBy(F.col("filename").alias("_file")).agg(*picks)
    per_file = files.join(messages, files["filename"] == messages["_file"], "left")
    return per_file.select("filename", *[message_value(F.col(f"{n}.text")).alias(n) for n in METADATA_FIELDS])


def path_metadata_mismatch(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stored files whose logged zone, section or city differs from the code in their path."""
    meta = machine_metadata(raw, profile)
    codes = location_codes(log_name("filename"), profile.layout)
    out = meta.select(
        "filename",
        state_code("filename", profile.round_no).alias("uf"),
        codes["zone_code"].alias("zone_code"),
        "logged_zone",
        codes["section_code"].alias("section_code"),
        "logged_section",
        codes["city_code"].alias("city_code"),
        "logged_city",
    )
    differs = [
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
        for a, b in (("zone_code", "logged_zone"), ("section_code", "logged_section"), ("city_code", "logged_city"))
    ]
    return out.filter(differs[0] | differs[1] | differs[2])


def log_models(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per (state, log name) with the machine model its own metadata states.

    A log stored under several paths keeps the largest model text.
    """
    return (
        machine_metadata(raw, profile)
        .select(
            state_code("filename", profile.round_no).alias("m_uf"),
            log_name("filename").alias("m_log"),
            F.col("logged_model"),
        )
        .groupBy("m_uf", "m_log")
        .agg(F.max("logged_model").alias("model"))
    )


def _with_model(per_log: DataFrame, models: DataFrame) -> DataFrame:
    on = (per_log["uf"] == models["m_uf"]) & (per_log["filename"] == models["m_log"])
    return per_log.join(models, on, "left")


def machine_model_vote_stats(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Average time per vote by machine model, each log's model taken from its own metadata.

    Votes are summed per machine log first (count and total seconds), so
    the join with the one-row-per-log models carries one row per log, and
    the per-model average is the total seconds over the total votes.
    """
    votes = vote_durations(isolate(raw, profile), profile, grain="machine")
    per_log = votes.groupBy("uf", "filename").agg(
        F.count(F.lit(1)).alias("_votes"),
        F.sum("duration_seconds").alias("_seconds"),
    )
    per_model = (
        _with_model(per_log, log_models(raw, profile))
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("machine_count"),
            F.sum("_votes").alias("vote_count"),
            F.sum("_seconds").alias("_seconds"),
        )
    )
    return per_model.select(
        "model", "machine_count", "vote_count", (F.col("_seconds") / F.col("vote_count")).alias("avg_vote_seconds")
    )


def authorisation_by_model(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per machine model: completed votes, manual authorisations and fingerprint requests per vote.

    A vote needed manual authorisation when one of its rows equals the
    manual authorisation message, which the machine shows after the
    fingerprint reader fails; a model with a high manual share or many
    requests per vote has poor readers. Votes are summed per machine log
    first, so the join with the one-row-per-log models carries one row per
    log, not one per vote.
    """
    feats = {
        "request": rule_predicate(DESC, rule_by_number(15, profile.rules)),
        "manual": rule_predicate(DESC, rule_by_number(16, profile.rules)),
    }
    votes = completed(vote_table(isolate(raw, profile), profile, "machine", feats))
    per_log = votes.groupBy("uf", "filename").agg(
        F.count(F.lit(1)).alias("_votes"),
        F.count(F.when(F.coalesce(F.col("manual_rows"), F.lit(0)) > 0, 1)).alias("_manual"),
        F.sum(F.coalesce(F.col("request_rows"), F.lit(0))).alias("_requests"),
    )
    per_model = (
        _with_model(per_log, log_models(raw, profile))
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("machine_count"),
            F.sum("_votes").alias("vote_count"),
            F.sum("_manual").alias("manual_votes"),
            F.sum("_requests").alias("_requests"),
        )
    )
    return per_model.select(
        "model",
        "machine_count",
        "vote_count",
        "manual_votes",
        (F.col("manual_votes") / F.col("vote_count")).alias("manual_share"),
        (F.col("_requests") / F.col("vote_count")).alias("requests_per_vote"),
    )
