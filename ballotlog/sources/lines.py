"""Text lines of transcoded machine logs: reading, record validation and consolidation.

A line is a record when it is not empty and splits, on tabs with
double-quote quoting, into exactly six fields. The parser is Spark's own CSV
reader applied per line (``from_csv``), so validation stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ballotlog.functions.paths import base_name, metadata_path, parent_folder
from ballotlog.functions.records import is_valid_record, parse_record, record_fields
from ballotlog.functions.timestamps import parse_event_time
from ballotlog.profile import STATES
from ballotlog.schema import LOG_FIELD_NAMES, RAW_COLUMNS

_P = "_record"


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_P, parse_record("line"))


def consolidation_files(path: Column, round_no: int = 2) -> Column:
    """Files the consolidated log takes: folder ``{round}_*`` and name ``*_new.csv``."""
    return parent_folder(path).startswith(f"{round_no}_") & base_name(path).endswith("_new.csv")


def state_folder_files(path: Column, states=STATES, round_no: int = 2) -> Column:
    """Files the event table takes: folder exactly ``{round}_{uf}`` for a listed state, name ``*.csv``."""
    return parent_folder(path).isin([f"{round_no}_{uf}" for uf in states]) & base_name(path).endswith(".csv")


def consolidate(lines: DataFrame, round_no: int = 2) -> DataFrame:
    """The consolidated raw log: six-field records of round files, empty fields as null, tagged with the path."""
    chosen = _parsed(lines.filter(consolidation_files(F.col("path"), round_no)))
    return chosen.filter(is_valid_record("line", F.col(_P))).select(
        *record_fields(F.col(_P), RAW_COLUMNS, empty_as_null=True), F.col("path").alias("filename")
    )


def record_times(lines: DataFrame, round_no: int = 2) -> DataFrame:
    """File, line number and time of the records that :func:`consolidate` takes; an unreadable time is null."""
    chosen = _parsed(lines.filter(consolidation_files(F.col("path"), round_no)))
    return chosen.filter(is_valid_record("line", F.col(_P))).select(
        F.col("path").alias("filename"), "line_no", parse_event_time(F.col(_P)["f0"]).alias("event_timestamp")
    )


def event_rows(lines: DataFrame, states=STATES, round_no: int = 2) -> DataFrame:
    """Rows of the stored event table: named text fields (empty kept as ''), file base name."""
    chosen = _parsed(lines.filter(state_folder_files(F.col("path"), states, round_no)))
    return chosen.filter(is_valid_record("line", F.col(_P))).select(
        *record_fields(F.col(_P), LOG_FIELD_NAMES, empty_as_null=False), base_name("path").alias("filename")
    )


def rejected_lines(lines: DataFrame, states=STATES, round_no: int = 2) -> DataFrame:
    """Lines of the state-folder files that are empty or do not have six fields, with their file."""
    chosen = _parsed(lines.filter(state_folder_files(F.col("path"), states, round_no)))
    return chosen.filter(~is_valid_record("line", F.col(_P))).select(
        "path", "line_no", "line", base_name("path").alias("source_file")
    )


def record_width_report(lines: DataFrame, states=STATES, round_no: int = 2) -> DataFrame:
    """Per state-folder file: lines accepted as records and lines rejected."""
    chosen = _parsed(lines.filter(state_folder_files(F.col("path"), states, round_no)))
    ok = is_valid_record("line", F.col(_P))
    return chosen.groupBy("path").agg(
        F.sum(ok.cast("long")).alias("valid_count"),
        F.sum((~ok).cast("long")).alias("rejected_count"),
    )


def read_lines(spark: SparkSession, pattern: str, line_numbers: bool = False) -> DataFrame:
    """Lines of the text files matching a path glob, as ``path, line_no, line``.

    Without line numbers files are split across tasks like any text scan and
    ``line_no`` is null. With them each file is read whole by one task and
    numbered from 1 (a file must then fit in one value). No matching file
    gives an empty frame.
    """
    try:
        if line_numbers:
            whole = spark.read.text(pattern, wholetext=True)
            text = F.regexp_replace(F.col("value"), r"\n\z", "")
            parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n"))
            return whole.select(
                metadata_path().alias("path"), F.posexplode(parts).alias("pos", "line")
            ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
        return spark.read.text(pattern).select(
            metadata_path().alias("path"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "path string, line_no bigint, line string")


def read_logs(spark: SparkSession, root: str, round_no: int = 2) -> DataFrame:
    """The consolidated raw log straight from the transcoded files under ``root``.

    Reads every ``{round}_*/*_new.csv`` as tab-separated UTF-8 and tags each
    record with its path.
    """
    return consolidate(read_lines(spark, f"{root.rstrip('/')}/{round_no}_*/*_new.csv"), round_no)


def read_state_logs(spark: SparkSession, root: str, states=STATES, round_no: int = 2) -> DataFrame:
    """Lines of every ``*.csv`` in the listed state folders, with line numbers; missing folders are skipped."""
    folders = ",".join(f"{round_no}_{uf}" for uf in states)
    return read_lines(spark, f"{root.rstrip('/')}/{{{folders}}}/*.csv", line_numbers=True)
