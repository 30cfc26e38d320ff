"""Running statistics over event streams: per-zone vote times and hourly event counts.

Both are counts that Spark's own streaming aggregation keeps as state, so rows
that arrive late or in another order change the result exactly as if they had
arrived in time. Vote sessions depend on the order of all start markers of a
machine's day. The state therefore counts start and end markers per log, day,
zone and second, and the votes are worked out when the statistics are read.

Each batch appends the counts it changed to a table. From time to time the
latest counts are written together as a snapshot, and readers take the last
snapshot and the batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ballotlog.functions.rules import is_marker
from ballotlog.operators import sessions as ss
from ballotlog.operators.events import enrich
from ballotlog.profile import DEFAULT_PROFILE, LogProfile
from ballotlog.schema import ISOLATED_EVENTS
from ballotlog.streaming.isolate import BATCH_BYTES

MARKER_KEY = [*ss.SESSION_KEYS, "zone_code", ss.TS]
HOURLY_KEY = ["uf", "window_start"]
COMPACT_EVERY = 50


def read_isolated_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Isolated events as a stream of arriving Parquet files matching ``source``."""
    return spark.readStream.schema(ISOLATED_EVENTS).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def append_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append one micro-batch's rows to ``table`` under its ``batch_id``.

    Nothing is ever replaced or deleted. A batch replayed after a restart
    recomputes the same rows from the same state and offsets, so it only adds
    identical copies, of which :func:`latest_rows` takes one.
    """
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("append").partitionBy("batch_id").parquet(f"{table}/batches")


def _with_batch(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The latest row of each ``key`` and the batch it comes from."""
    rows = spark.read.parquet(f"{table}/batches")
    try:
        last = spark.read.parquet(f"{table}/_snapshots").orderBy(F.desc("upto")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    else:
        later = rows.where(F.col("batch_id") > last["upto"])
        rows = spark.read.schema(rows.schema).parquet(last["path"]).unionByName(later)
    values = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_last")).select(*key, "_last.*")


def latest_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The row of each ``key`` from the last batch that changed it."""
    return _with_batch(spark, table, key).drop("batch_id")


def keep_batch(batch: DataFrame, batch_id: int, table: str, key: list[str], compact_every: int = COMPACT_EVERY) -> None:
    """Append a batch; every so many batches, write the latest rows of all as a new snapshot.

    A snapshot counts from its line in ``_snapshots``, which is written last.
    """
    append_batch(batch, batch_id, table)
    if (batch_id + 1) % compact_every == 0:
        spark = batch.sparkSession
        path = f"{table}/snapshots/{batch_id}-{uuid.uuid4().hex[:12]}"
        _with_batch(spark, table, key).write.parquet(path)
        spark.createDataFrame([(batch_id, path)], "upto long, path string").coalesce(1).write.mode("append").parquet(f"{table}/_snapshots")


def _start(counts: DataFrame, table: str, key: list[str], checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = (
        counts.writeStream.foreachBatch(lambda batch, batch_id: keep_batch(batch, batch_id, table, key))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_zone_stats(
    events: DataFrame,
    table: str,
    checkpoint: str,
    profile: LogProfile = DEFAULT_PROFILE,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the counts of start and end markers, per log, day, zone and second, in the table at ``table``."""
    return _start(ss.message_counts(events, profile), table, MARKER_KEY, checkpoint, available_now, interval)


def zone_stats_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Per-zone average vote time and vote count of all events so far, machines kept apart."""
    numbered = ss.with_vote_ids(latest_rows(spark, table, MARKER_KEY))
    return ss.zone_stats(ss.completed(ss.votes_of(numbered, grain="machine")))


def hourly_counts_stream(raw: DataFrame, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Events, vote starts and vote ends per state and event-time hour, over all rows with a readable time.

    No watermark is set: rows arriving weeks late still count. The state is
    one row per (state, hour), which stays small.
    """
    events = enrich(raw, profile).filter(F.col("event_timestamp").isNotNull())
    start = is_marker("event_description", profile.start_marker)
    end = is_marker("event_description", profile.end_marker)
    return (
        events.groupBy("uf", F.window("event_timestamp", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(start.cast("long")).alias("start_count"),
            F.sum(end.cast("long")).alias("end_count"),
        )
    )


def start_hourly_counts(
    raw: DataFrame,
    table: str,
    checkpoint: str,
    profile: LogProfile = DEFAULT_PROFILE,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the hourly counts in the table at ``table``."""
    return _start(hourly_counts_stream(raw, profile), table, HOURLY_KEY, checkpoint, available_now, interval)


def hourly_counts_from_table(spark: SparkSession, table: str) -> DataFrame:
    """The current count of every (state, hour)."""
    return latest_rows(spark, table, HOURLY_KEY)
