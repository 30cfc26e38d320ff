"""Isolate events continuously as consolidated log files arrive.

The transformation is the batch one (enrich, rule filter, date filter) and
is stateless, so each micro-batch is independent. The sink is Spark's file
sink: it commits each batch's files to its own log together with the
checkpoint, so a restart after a stop neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballotlog.operators.events import isolate
from ballotlog.profile import DEFAULT_PROFILE, LogProfile
from ballotlog.schema import ISOLATED_EVENTS, RAW_LOG
from ballotlog.sources.tables import read_partitioned

# New files are taken in batches of about so many bytes, whatever their number.
BATCH_BYTES = 10 << 30


def read_raw_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES, fmt: str = "parquet") -> DataFrame:
    """The consolidated raw log as a stream of arriving files matching ``source`` (a folder or glob)."""
    return (
        spark.readStream.format(fmt)
        .schema(RAW_LOG)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(source)
    )


def start_isolation(
    raw_stream: DataFrame,
    sink: str,
    checkpoint: str,
    profile: LogProfile = DEFAULT_PROFILE,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start appending isolated events to the Parquet table at ``sink`` (partitioned by state and date)."""
    writer = (
        isolate(raw_stream, profile)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("uf", "event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_isolated(spark: SparkSession, sink: str) -> DataFrame:
    """The committed contents of an isolation sink, columns in their declared order."""
    return read_partitioned(spark, sink, ISOLATED_EVENTS)
