"""Machine-log deliveries, loaded once into a lasting target and ranked from there.

A delivery is a listing of state archives, or of machine logs that are already
unpacked. The target folder holds, each with one folder per run:

* ``unpacked``: the machine logs as bytes, which later steps start from;
* ``logs``: one row for each machine log, with its lines or why it has none;
* ``data``: the consolidated log, by round and state;
* ``events``: isolated events of every date, by round, state and date;
* ``_manifest``: the outcome of each archive, written last, as one file.

Only runs in the manifest are ever read, so a run that stopped leaves nothing
behind that counts. A later run skips archives that were loaded in full. Of
those with failures it tries the missing members again, and a changed archive
takes the place of its earlier version. Input is only read, and nothing is
deleted. One run at a time should write to a target.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ballotlog.functions.timestamps import parse_event_time
from ballotlog.operators.events import isolate, on_dates
from ballotlog.operators.sessions import slowest_zones, vote_durations
from ballotlog.profile import DEFAULT_PROFILE, LogProfile
from ballotlog.schema import ISOLATED_COLUMNS, ISOLATED_EVENTS, RAW_LOG
from ballotlog.session import arrow_batch_rows, broadcast_if_small
from ballotlog.sources import archives as ar
from ballotlog.sources.tables import write_partitioned

STATES = DEFAULT_PROFILE.states
_OWNER = "archive_id string, run_id string"
_LOGS = "archive string, member string, stem string, line_count long, error string, " + _OWNER
_MANIFEST = "archive string, archive_id string, round int, uf string, size long, modified timestamp_ntz, version string, run_id string, failures long, committed_at timestamp"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Path, size and time of every file below ``root``, without reading any content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", "length", "modificationTime")


def load(
    spark: SparkSession, files: DataFrame, target: str, rounds=(2,), states=STATES, unpacked: bool = False, profile: LogProfile = DEFAULT_PROFILE
) -> None:
    """Load what ``target`` lacks of the chosen rounds and states.

    ``files`` is a binary-file listing. With a ``content`` column bytes are
    taken from it; without one, files are opened by path. ``unpacked`` takes
    machine logs in folders ``{round}_{uf}`` in place of state archives.
    """
    run_id = uuid.uuid4().hex
    version = {"length": "long", "modificationTime": "timestamp_ntz"}
    files = files.withColumns({c: (F.col(c) if c in files.columns else F.lit(None)).cast(t) for c, t in version.items()})
    chosen = (ar.select_log_files if unpacked else ar.select_archives)(files, rounds, states)
    known = _latest(spark, target).select("archive", "size", "modified", "version", "failures")
    if known.isEmpty():
        todo, loaded = chosen.withColumn("version", F.lit(run_id)), None
    else:
        todo = _unfinished(chosen, known, run_id)
        again = todo.where(F.col("version") != run_id).select("archive")
        done = _stored(spark, target, "logs", _LOGS).where("error is null").join(again, "archive", "left_semi")
        loaded = broadcast_if_small(done.select("archive", "member"))
    if todo.drop("content").isEmpty():
        return

    if unpacked:
        members = ar.read_log_files(todo, loaded)
    else:
        members = (ar.unpack_members if "content" in todo.columns else ar.unpack_archive_files)(todo, loaded=loaded)
    with arrow_batch_rows(spark, ar.ARCHIVE_BATCH_ROWS):
        members.write.parquet(f"{target}/unpacked/run_id={run_id}")
    staged = spark.read.parquet(f"{target}/unpacked/run_id={run_id}")

    archive_id = F.substring(F.sha2("archive", 256), 1, 32).alias("archive_id")
    lines = F.when(F.col("error").isNull(), F.size(ar.text_lines(F.col("content"))).cast("long")).alias("line_count")
    logs = f"{target}/logs/run_id={run_id}"
    staged.select("archive", "member", "stem", lines, "error", archive_id).write.parquet(logs)
    records = ar.log_records(staged, keep_archive=True).select(*RAW_LOG.fieldNames(), archive_id, "round", "uf")
    write_partitioned(records, f"{target}/data/run_id={run_id}", ["round", "uf"])

    stored = _read(spark, target, "data", _records_schema(), [run_id]).withColumnRenamed("uf", "state")
    events = isolate(stored, replace(profile, dates=()), keep=("archive_id", "round", "state")).withColumn("uf", F.col("state")).drop("state")
    write_partitioned(events, f"{target}/events/run_id={run_id}", ["round", "uf", "event_date"])

    failures = spark.read.parquet(logs).where("error is not null").groupBy("archive").agg(F.count(F.lit(1)).alias("failures"))
    (
        todo.drop("content")
        .join(failures, "archive", "left")
        .select(
            "archive",
            archive_id,
            "round",
            "uf",
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified"),
            "version",
            F.lit(run_id).alias("run_id"),
            F.coalesce("failures", F.lit(0)).alias("failures"),
            F.current_timestamp().alias("committed_at"),
        )
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{target}/_manifest")
    )


def _unfinished(chosen: DataFrame, known: DataFrame, run_id: str) -> DataFrame:
    """Archives that are new, changed or failed in part; only those last ones keep their ``version``."""
    same = F.col("version").isNotNull() & F.col("length").eqNullSafe(F.col("size")) & F.col("modificationTime").eqNullSafe(F.col("modified"))
    return (
        chosen.join(broadcast_if_small(known), "archive", "left")
        .where(~same | (F.col("failures") > 0))
        .withColumn("version", F.when(same, F.col("version")).otherwise(F.lit(run_id)))
        .drop("size", "modified", "failures")
    )


def _records_schema() -> str:
    return ", ".join(f"{c} string" for c in RAW_LOG.fieldNames()) + ", round int, uf string, " + _OWNER


def _entries(spark: SparkSession, target: str) -> DataFrame:
    """Every committed outcome; none before the first commit."""
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{target}/_manifest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], _MANIFEST)


def _latest(spark: SparkSession, target: str) -> DataFrame:
    """The last outcome of each archive."""
    entries = _entries(spark, target)
    return entries.groupBy("archive").agg(F.max_by(F.struct(*entries.columns), "committed_at").alias("last")).select("last.*")


def _read(spark: SparkSession, target: str, part: str, schema: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [f"{target}/{part}/run_id={run}" for run in runs]
    return spark.read.schema(schema).option("basePath", f"{target}/{part}").parquet(*paths)


def _stored(spark: SparkSession, target: str, part: str, schema: str) -> DataFrame:
    """The rows of ``part`` that count: those of each archive's latest version, from every run that loaded some of it."""
    valid = _entries(spark, target).join(_latest(spark, target).select("archive", "version"), ["archive", "version"], "left_semi")
    runs = [r["run_id"] for r in valid.select("run_id").distinct().collect()]
    keys = broadcast_if_small(valid.select("archive_id", "run_id"))
    return _read(spark, target, part, schema, runs).join(keys, ["archive_id", "run_id"], "left_semi")


def _chosen(df: DataFrame, rounds, states) -> DataFrame:
    return df.where(F.col("round").isin([*rounds]) & F.col("uf").isin([*states]))


def read_ingested(spark: SparkSession, target: str, rounds=None, states=STATES) -> DataFrame:
    """The consolidated log stored at ``target``, of all rounds or the chosen ones."""
    rows = _stored(spark, target, "data", _records_schema())
    return (rows if rounds is None else _chosen(rows, rounds, states)).select(*RAW_LOG.fieldNames())


def read_ingest_errors(spark: SparkSession, target: str) -> DataFrame:
    """``archive``, ``member`` and ``error`` of everything that could not be read when it was last tried."""
    last = broadcast_if_small(_latest(spark, target).select("archive_id", "run_id"))
    logs = _stored(spark, target, "logs", _LOGS).where("error is not null")
    return logs.join(last, ["archive_id", "run_id"], "left_semi").select("archive", "member", "error")


def read_events(spark: SparkSession, target: str, rounds=(2,), states=STATES, dates=DEFAULT_PROFILE.dates) -> DataFrame:
    """Isolated events stored at ``target``; only the folders of the chosen rounds, states and dates are read."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in ISOLATED_EVENTS.fields]
    rows = _stored(spark, target, "events", ", ".join(fields) + ", round int, " + _OWNER)
    return on_dates(_chosen(rows, rounds, states), dates).select(*ISOLATED_COLUMNS)


def ingest_archives(spark: SparkSession, files: DataFrame, target: str, rounds=(2,), states=STATES) -> DataFrame:
    """State archives to the consolidated log stored at ``target``; returns what is stored."""
    load(spark, files, target, rounds, states)
    return read_ingested(spark, target)


def rank_zones_from_archives(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    rounds=(2,),
    states=STATES,
    dates=DEFAULT_PROFILE.dates,
    k: int = 10,
    unpacked: bool = False,
) -> DataFrame:
    """From delivered files to the ``k`` zones with the longest average time per vote.

    What ``target`` already holds is not loaded again. ``uf`` is the state in
    the archive's name. Logs of one state with the same name count as one log,
    even from different archives. No usable archive gives an empty result.
    """
    load(spark, files, target, rounds, states, unpacked)
    return slowest_zones(read_events(spark, target, rounds, states, dates), k=k)


def load_report(spark: SparkSession, target: str, rounds=(2,), states=STATES, dates=DEFAULT_PROFILE.dates) -> DataFrame:
    """Per state, what is left of its delivery at each step from archives to completed votes.

    All counts come from what :func:`load` stored: no archive is opened.
    ``rejected_count`` are lines that are no six-field records.
    """
    archives = _chosen(_latest(spark, target), rounds, states)
    report = archives.groupBy("uf").agg(F.count(F.lit(1)).alias("archive_count"), F.sum("failures").alias("failure_count"))
    logs = _stored(spark, target, "logs", _LOGS).where("error is null").join(broadcast_if_small(archives.select("archive_id", "uf")), "archive_id")
    records = _chosen(_stored(spark, target, "data", _records_schema()), rounds, states)
    events = read_events(spark, target, rounds, states, dates)
    rows = F.count(F.lit(1))
    parts = [
        logs.groupBy("uf").agg(rows.alias("log_count"), F.sum("line_count").alias("lines")),
        records.groupBy("uf").agg(rows.alias("record_count"), F.count_if(parse_event_time("column0").isNull()).alias("bad_timestamp_count")),
        events.groupBy("uf").agg(rows.alias("event_count")),
        vote_durations(events, grain="machine").groupBy("uf").agg(rows.alias("vote_count")),
    ]
    for part in parts:
        report = report.join(part, "uf", "left")
    report = report.na.fill(0).withColumn("rejected_count", F.col("lines") - F.col("record_count"))
    return report.select(
        "uf", "archive_count", "failure_count", "log_count", "record_count", "rejected_count", "bad_timestamp_count", "event_count", "vote_count"
    )
