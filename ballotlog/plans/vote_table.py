"""One lasting table of all votes, kept up to date as machine logs are re-sent.

The target holds the consolidated log and its votes, both in buckets by
machine log. Re-sent logs change the log first, then the votes of those logs
alone. If a run stops in between, the next one with the same delivery goes on
from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlog.functions.paths import log_name, state_code
from ballotlog.functions.rules import is_marker, rule_predicate
from ballotlog.functions.timestamps import seconds_between
from ballotlog.operators import sessions as ss
from ballotlog.operators.events import isolate
from ballotlog.profile import DEFAULT_PROFILE, VOTER_ID_TYPED, LogProfile, rule_by_number
from ballotlog.session import broadcast_if_small
from ballotlog.sources import buckets


def votes_of_logs(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every vote with a start marker, abandoned ones too, with its steps and how the voter was authorised."""
    features = {"typed": is_marker(ss.DESC, VOTER_ID_TYPED)}
    features |= {name: rule_predicate(ss.DESC, rule_by_number(n, profile.rules)) for name, n in (("biometric", 14), ("request", 15), ("manual", 16))}
    votes = ss.vote_table(isolate(raw, profile), profile, "machine", features).where("vote_start is not null")
    return votes.select(
        "uf",
        "event_date",
        "zone_code",
        "filename",
        "vote_id",
        "vote_start",
        F.col("typed_first").alias("identified_at"),
        "vote_end",
        F.when(F.col("vote_end") > F.col("vote_start"), seconds_between("vote_start", "vote_end")).alias("duration_seconds"),
        F.coalesce("request_rows", F.lit(0)).alias("fingerprint_requests"),
        (F.coalesce("biometric_rows", F.lit(0)) > 0).alias("biometric"),
        (F.coalesce("manual_rows", F.lit(0)) > 0).alias("manual"),
    )


def _dealt(votes: DataFrame, count: int) -> DataFrame:
    return votes.select("*", buckets.bucket_of(F.col("uf"), F.col("filename"), count))


def store(raw: DataFrame, target: str, profile: LogProfile = DEFAULT_PROFILE, count: int | None = None) -> None:
    """Store a consolidated log and its votes at ``target``, a new folder."""
    buckets.create(raw, f"{target}/log", count)
    stored = buckets.last_entry(raw.sparkSession, f"{target}/log")["buckets"]
    buckets.switch(_dealt(votes_of_logs(buckets.read(raw.sparkSession, f"{target}/log"), profile), stored), f"{target}/votes", stored)


def refresh(resent: DataFrame, target: str, profile: LogProfile = DEFAULT_PROFILE) -> None:
    """Replace re-sent logs in both tables; only their votes are worked out anew. The same delivery again changes nothing."""
    spark, log, votes = resent.sparkSession, f"{target}/log", f"{target}/votes"
    buckets.upsert(resent, log)
    entry = buckets.last_entry(spark, log)
    if buckets.last_entry(spark, votes)["batch"] == entry["batch"]:
        return
    uf, name = state_code("filename", profile.round_no), log_name("filename")
    sent = broadcast_if_small(resent.select(uf.alias("sent_uf"), name.alias("sent_log")).distinct())
    touched = {r[0] for r in sent.select(buckets.bucket_of(F.col("sent_uf"), F.col("sent_log"), entry["buckets"])).distinct().collect()}
    again = buckets.read(spark, log, touched).join(sent, (uf == F.col("sent_uf")) & (name == F.col("sent_log")), "left_semi")
    same_log = (F.col("uf") == F.col("sent_uf")) & (F.col("filename") == F.col("sent_log"))
    kept = buckets.read(spark, votes, touched).join(sent, same_log, "left_anti")
    buckets.switch(_dealt(kept.unionByName(votes_of_logs(again, profile)), entry["buckets"]), votes, entry["buckets"], touched, entry["batch"])


def read(spark: SparkSession, target: str) -> DataFrame:
    """All votes as they stand."""
    return buckets.read(spark, f"{target}/votes")
