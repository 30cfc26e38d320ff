"""Consolidate transcoded machine logs as new files land in the state folders.

The file source remembers which files it has read (in the checkpoint), so
each file contributes once even across restarts; the file sink commits
each batch atomically. Records are validated exactly as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotlog.functions.paths import metadata_path
from ballotlog.schema import RAW_LOG
from ballotlog.sources.lines import consolidate
from ballotlog.streaming.isolate import BATCH_BYTES


def read_line_stream(spark: SparkSession, root: str, round_no: int = 2, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Lines of ``{round}_*/*_new.csv`` files under ``root`` as they arrive, with their path."""
    lines = (
        spark.readStream.format("text")
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", "*_new.csv")
        .load(f"{root.rstrip('/')}/{round_no}_*/")
    )
    return lines.select(
        metadata_path().alias("path"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def start_consolidation(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    round_no: int = 2,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start appending six-field records of arriving files to the Parquet table at ``sink``."""
    writer = (
        consolidate(lines, round_no)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_consolidated(spark: SparkSession, sink: str) -> DataFrame:
    """The committed contents of a consolidation sink."""
    return spark.read.schema(RAW_LOG).parquet(sink)
