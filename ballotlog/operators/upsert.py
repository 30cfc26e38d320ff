"""Replace re-transmitted machine logs in the consolidated table, and what that does to the zone ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.functions.paths import file_identity
from ballotlog.operators.ranks import with_place
from ballotlog.schema import RAW_COLUMNS
from ballotlog.session import broadcast_if_small


def sent_files(batch: DataFrame, path: str = "filename") -> DataFrame:
    """The distinct files of a batch, marked for broadcast if they are proven few."""
    return broadcast_if_small(batch.select(file_identity(path).alias("_file")).distinct())


def without_files(rows: DataFrame, sent: DataFrame, path: str = "filename") -> DataFrame:
    """The rows whose file is not in ``sent``."""
    return rows.join(sent, file_identity(rows[path]) == sent["_file"], "left_anti")


def upsert_files(current: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of ``batch`` plus the rows of ``current`` whose file the batch does not carry.

    A file is identified by its last two path segments (folder and name), so
    a copy re-sent under another prefix or separator style replaces the
    original. Applying the same batch twice gives the same table as applying
    it once.
    """
    return without_files(current, sent_files(batch)).unionByName(batch.select(*current.columns))


def file_differences(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per re-sent file, how many records it would lose, gain and keep.

    Equal records are paired one to one, so copies count; null equals null.
    Records are counted per distinct content first, which also spreads a
    large file over many tasks.
    """
    file = F.when(F.col("filename").rlike(r"[/\\]"), file_identity("filename")).otherwise(F.col("filename"))
    known = current.join(sent_files(batch), file_identity(current["filename"]) == F.col("_file"), "left_semi")
    sides = [df.select(file.alias("file"), *RAW_COLUMNS, F.lit(a).alias("stored"), F.lit(b).alias("resent")) for df, a, b in ((known, 1, 0), (batch, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("file", *RAW_COLUMNS).agg(F.sum("stored").alias("stored"), F.sum("resent").alias("resent"))
    files = counts.groupBy("file").agg(
        F.sum("stored").alias("stored_count"), F.sum("resent").alias("resent_count"), F.sum(F.least("stored", "resent")).alias("kept_count")
    )
    return files.select("*", (F.col("stored_count") - F.col("kept_count")).alias("lost_count"), (F.col("resent_count") - F.col("kept_count")).alias("added_count"))


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each zone's mean vote time, votes and place in the ranking, before and after.

    Both tables are zone statistics (``uf``, ``zone_code``,
    ``avg_vote_seconds``, ``vote_count``). Places count from 1 in the order of
    the ranking: longest mean first, ties by state and zone.
    """
    order = [F.desc("avg_vote_seconds"), F.asc("uf"), F.asc("zone_code")]

    def ranked(stats: DataFrame, version: str) -> DataFrame:
        return with_place(stats, order).select(
            "uf",
            "zone_code",
            F.col("avg_vote_seconds").alias(f"avg_seconds_{version}"),
            F.col("vote_count").alias(f"votes_{version}"),
            F.col("place").cast("int").alias(f"rank_{version}"),
        )

    both = ranked(before, "before").join(ranked(after, "after"), ["uf", "zone_code"], "full")
    votes = [F.coalesce(f"votes_{v}", F.lit(0)).alias(f"votes_{v}") for v in ("before", "after")]
    return both.select("uf", "zone_code", "avg_seconds_before", "avg_seconds_after", *votes, "rank_before", "rank_after")
