"""Nested machine archives: state zips holding one ``.jez`` archive per machine.

Unpacking runs in two executor passes with a shuffle between them. The
first opens each selected state archive and emits its ``.jez`` members as
bytes (reading only the member table and the members themselves); the
shuffle spreads those members over all tasks by (archive, member), so a
state with many machines is not unpacked by one task; the second pass opens
each member and takes its top-level ``logd.dat``. A damaged archive or
member becomes an ``error`` row and never stops the job.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ballotlog.functions.paths import base_name, parent_folder
from ballotlog.functions.records import is_valid_record, parse_record, record_fields
from ballotlog.functions.text import decode_text, detect_encoding
from ballotlog.profile import STATES
from ballotlog.schema import RAW_COLUMNS
from ballotlog.session import broadcast_if_small
from ballotlog.sources.files import pending_files

MEMBER_SUFFIX = ".jez"
LOG_MEMBER = "logd.dat"
# The member name minus this many trailing characters is the log's stem.
STEM_CUT = 7

_MEMBERS = "round int, uf string, archive string, member string, stem string, inner binary, error string"
_LOGS = "round int, uf string, archive string, member string, stem string, content binary, error string"

SEVEN_ZIP_MAGIC = b"7z\xbc\xaf\x27\x1c"

# Python workers hand back unpacked bytes in frames of about this size, so a
# state archive with thousands of members never becomes one huge batch.
BATCH_BYTES = 64 << 20
# Members read by path are dealt to tasks in chunks of about this many
# compressed bytes, so an archive is opened once for each chunk.
CHUNK_BYTES = 256 << 20
# Rows per Arrow batch sent to the workers while archives are unpacked; each
# row can carry a whole machine archive, so batches stay small.
ARCHIVE_BATCH_ROWS = 16


def select_archives(files: DataFrame, rounds=(2,), states=STATES) -> DataFrame:
    """Archives named ``{round}_{uf}.zip`` for the chosen rounds and states, with both parsed out.

    ``files`` is a binary-file listing; its size, time and content are kept when present.
    """
    name = base_name(F.col("path"))
    wanted = [f"{r}_{uf}.zip" for r in rounds for uf in states]
    return files.filter(name.isin(wanted)).select(
        F.regexp_extract(name, r"^(\d+)_", 1).cast("int").alias("round"),
        F.regexp_extract(name, r"^\d+_(.*)\.zip$", 1).alias("uf"),
        F.col("path").alias("archive"),
        *[c for c in ("length", "modificationTime", "content") if c in files.columns],
    )


def _error(err: Exception) -> str:
    return f"{type(err).__name__}: {err}"


def _chunked(rows: Iterator[tuple], columns: list[str], size_of, max_bytes: int = BATCH_BYTES) -> Iterator[pd.DataFrame]:
    """Group ``rows`` into frames of at most about ``max_bytes`` (``size_of`` measures one row)."""
    chunk, held = [], 0
    for row in rows:
        chunk.append(row)
        held += size_of(row)
        if held >= max_bytes:
            yield pd.DataFrame(chunk, columns=columns)
            chunk, held = [], 0
    if chunk:
        yield pd.DataFrame(chunk, columns=columns)


def _byte_len(value) -> int:
    return len(value) if value is not None else 0


def _archive_members(rnd, uf, archive, content) -> Iterator[tuple]:
    """The ``.jez`` members of one state archive's bytes, one at a time (the last of a repeated name)."""
    try:
        outer = zipfile.ZipFile(io.BytesIO(bytes(content)))
    except Exception as err:
        yield (rnd, uf, archive, None, None, None, _error(err))
        return
    with outer:
        try:
            last = {}
            for info in outer.infolist():
                member = info.filename.replace("\\", "/").rsplit("/", 1)[-1]
                if not info.is_dir() and member.endswith(MEMBER_SUFFIX):
                    last.pop(member, None)
                    last[member] = info
        except Exception as err:
            yield (rnd, uf, archive, None, None, None, _error(err))
            return
        for member, info in last.items():
            stem = member[:-STEM_CUT]
            try:
                yield (rnd, uf, archive, member, stem, outer.read(info), None)
            except Exception as err:
                yield (rnd, uf, archive, member, stem, None, _error(err))


_MEMBER_COLUMNS = ["round", "uf", "archive", "member", "stem", "inner", "error"]


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = (
            member
            for rnd, uf, archive, content in zip(pdf["round"], pdf["uf"], pdf["archive"], pdf["content"])
            for member in _archive_members(rnd, uf, archive, content)
        )
        yield from _chunked(rows, _MEMBER_COLUMNS, lambda row: _byte_len(row[5]))


def _extract_log(inner, error) -> tuple:
    """``(content, error)`` of one machine archive: the bytes of its top-level log, or why there are none."""
    if error is not None or inner is None:
        return None, error or "member could not be read"
    data = bytes(inner)
    try:
        if data.startswith(SEVEN_ZIP_MAGIC):
            raise ValueError("7z inner archives are not supported")
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return z.read(LOG_MEMBER), None
    except KeyError:
        return None, f"no top-level {LOG_MEMBER}"
    except Exception as err:
        return None, _error(err)


_LOG_COLUMNS = ["round", "uf", "archive", "member", "stem", "content", "error"]


def _open_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = (
            (rnd, uf, archive, member, stem, *_extract_log(inner, error))
            for rnd, uf, archive, member, stem, inner, error in zip(
                pdf["round"], pdf["uf"], pdf["archive"], pdf["member"], pdf["stem"], pdf["inner"], pdf["error"]
            )
        )
        yield from _chunked(rows, _LOG_COLUMNS, lambda row: _byte_len(row[5]))


def _without(members: DataFrame, loaded: DataFrame | None) -> DataFrame:
    return members if loaded is None else members.join(loaded.select("archive", "member"), ["archive", "member"], "left_anti")


def unpack_members(archives: DataFrame, spread: int | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """One row per ``.jez`` member of the selected archives (the last of a repeated name) plus one per unreadable archive.

    Members listed in ``loaded`` (``archive``, ``member``) are left out.

    ``content`` is the exact bytes of the member's top-level ``logd.dat``;
    when the member or its archive cannot be opened, or lacks the log,
    ``content`` is null and ``error`` says why. ``member`` is the member's
    base name (null for an archive error).
    """
    members = _without(archives.mapInPandas(_list_members, _MEMBERS), loaded).select(*_MEMBER_COLUMNS)
    spread_out = members.repartition(spread, "archive", "member") if spread else members.repartition("archive", "member")
    return spread_out.mapInPandas(_open_members, _LOGS)


def unpack(archives: DataFrame) -> DataFrame:
    """Machine logs of the selected archives: ``round, uf, archive, stem, content, error``."""
    return unpack_members(archives).select("round", "uf", "archive", "stem", "content", "error")


def archive_errors(unpacked_members: DataFrame) -> DataFrame:
    """Every archive or member that did not yield a machine log, with the reason."""
    return unpacked_members.filter(F.col("error").isNotNull()).select("archive", "member", "error")


def text_lines(content: Column) -> Column:
    """The lines of a log's bytes, decoded; a final line break ends the last line, and an empty log has none."""
    text = decode_text(content, detect_encoding(content))
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return F.when(F.length(content) > 0, lines).otherwise(F.array().cast("array<string>"))


def log_records(unpacked: DataFrame, keep_archive: bool = False) -> DataFrame:
    """Six-field records of the extracted logs, as the consolidated raw log.

    Each log is decoded as raw files are (encoding detection, BOM removed,
    CR LF and CR to LF), its final line break dropped, and split into lines;
    lines of exactly six fields become rows with ``filename`` =
    ``{round}_{uf}/{stem}_new.csv``. Empty fields stay empty strings. With
    ``keep_archive`` the archive, its round and its state follow.
    """
    logs = unpacked.filter(F.col("content").isNotNull())
    lines = logs.select(
        "round",
        "uf",
        "archive",
        F.concat(F.col("round").cast("string"), F.lit("_"), F.col("uf"), F.lit("/"), F.col("stem"), F.lit("_new.csv")).alias("filename"),
        F.explode(text_lines(F.col("content"))).alias("line"),
    )
    parsed = lines.withColumn("_record", parse_record("line"))
    rows = parsed.filter(is_valid_record("line", F.col("_record"))).select(
        *record_fields(F.col("_record"), RAW_COLUMNS, empty_as_null=False),
        "filename",
        *(["round", "uf", "archive"] if keep_archive else []),
    )
    return rows


def scan_archives(spark: SparkSession, root: str, rounds=(2,), states=STATES, with_content: bool = True) -> DataFrame:
    """State archives under ``root`` (any depth) named ``{round}_{uf}.zip`` for the chosen rounds and states.

    Returns ``round, uf, archive`` and, with ``with_content``, the archive
    bytes. Without content only the file listing is read. An empty or
    missing folder gives an empty frame.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.zip")
            .load(root.rstrip("/"))
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "round int, uf string, archive string" + (", content binary" if with_content else ""))
    return select_archives(files.select("path", *(["content"] if with_content else [])), rounds, states)


def _open_archive(path: str):
    from pyarrow import fs

    if "://" in path:
        filesystem, local = fs.FileSystem.from_uri(path)
    else:
        filesystem, local = fs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path
    return filesystem.open_input_file(local)


_ENTRIES = "round int, uf string, archive string, member string, stem string, entry string, chunk long, error string"
_ENTRY_COLUMNS = ["round", "uf", "archive", "member", "stem", "entry", "chunk", "error"]


def _list_file_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for rnd, uf, archive in zip(pdf["round"], pdf["uf"], pdf["archive"]):
            rows = []
            try:
                with _open_archive(archive) as handle, zipfile.ZipFile(handle) as outer:
                    last = {}
                    for info in outer.infolist():
                        member = info.filename.replace("\\", "/").rsplit("/", 1)[-1]
                        if not info.is_dir() and member.endswith(MEMBER_SUFFIX):
                            last.pop(member, None)
                            last[member] = info
                    size = 0
                    for member, info in last.items():
                        rows.append((rnd, uf, archive, member, member[:-STEM_CUT], info.filename, size // CHUNK_BYTES, None))
                        size += info.compress_size
            except Exception as err:
                rows = [(rnd, uf, archive, None, None, None, 0, _error(err))]
            yield pd.DataFrame(rows, columns=_ENTRY_COLUMNS)


def _read_file_logs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Logs of the listed members. Rows of one archive come together, so it is opened once for all of them."""
    with ExitStack() as files:
        current, outer, failure = None, None, None

        def read(archive: str, entry: str) -> tuple:
            nonlocal current, outer, failure
            if archive != current:
                files.close()
                current, outer, failure = archive, None, None
                try:
                    outer = files.enter_context(zipfile.ZipFile(files.enter_context(_open_archive(archive))))
                except Exception as err:
                    failure = _error(err)
            if failure:
                return None, failure
            try:
                return outer.read(entry), None
            except Exception as err:
                return None, _error(err)

        for pdf in batches:
            rows = (
                (rnd, uf, archive, member, stem, *_extract_log(*(read(archive, entry) if error is None else (None, error))))
                for rnd, uf, archive, member, stem, entry, _, error in pdf[_ENTRY_COLUMNS].itertuples(index=False)
            )
            yield from _chunked(rows, _LOG_COLUMNS, lambda row: _byte_len(row[5]))


def unpack_archive_files(archives: DataFrame, spread: int | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Like :func:`unpack_members`, for archives given by path (``round, uf, archive``) instead of bytes.

    Pass one reads only each archive's member table and deals the members in
    chunks. After the shuffle a task opens an archive once for all chunks it
    has of it and seeks to its members, so no archive is ever held whole in
    memory and a state with thousands of machines is unpacked by many tasks.
    Works for archives of any size on any file system Arrow can open.
    """
    listed = _without(archives.select("round", "uf", "archive").mapInPandas(_list_file_members, _ENTRIES), loaded).select(*_ENTRY_COLUMNS)
    spread_out = listed.repartition(spread, "archive", "chunk") if spread else listed.repartition("archive", "chunk")
    return spread_out.sortWithinPartitions("archive", "chunk").mapInPandas(_read_file_logs, _LOGS)


def select_log_files(files: DataFrame, rounds=(2,), states=STATES) -> DataFrame:
    """Unpacked machine logs in folders ``{round}_{uf}``, in the columns of :func:`select_archives` plus ``member`` and ``stem``.

    Each file stands for itself, as its own archive. A log that was converted
    (``{name}_new.csv``) is taken in that form, and its original is left out.
    """
    folder, name = parent_folder("path"), base_name("path")
    wanted = files.filter(folder.isin([f"{r}_{uf}" for r in rounds for uf in states]) & name.endswith(".csv"))
    waiting = pending_files(wanted).where("done").select(F.col("path").alias("converted"))
    kept = wanted.join(broadcast_if_small(waiting), F.col("path") == F.col("converted"), "left_anti")
    return kept.select(
        F.substring_index(folder, "_", 1).cast("int").alias("round"),
        F.substring_index(folder, "_", -1).alias("uf"),
        F.col("path").alias("archive"),
        name.alias("member"),
        F.regexp_replace(F.substring_index(name, ".", 1), r"_new\z", "").alias("stem"),
        *[c for c in ("length", "modificationTime", "content") if c in files.columns],
    )


def _read_whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def content(path: str) -> tuple:
        try:
            with _open_archive(path) as handle:
                return handle.read(), None
        except Exception as err:
            return None, _error(err)

    for pdf in batches:
        rows = ((*row, *content(row[2])) for row in pdf[_LOG_COLUMNS[:5]].itertuples(index=False))
        yield from _chunked(rows, _LOG_COLUMNS, lambda row: _byte_len(row[5]))


def read_log_files(logs: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`unpack_members` for logs that are already unpacked; without ``content`` each is read by its path."""
    logs = _without(logs, loaded)
    if "content" in logs.columns:
        return logs.select(*_LOG_COLUMNS[:6], F.lit(None).cast("string").alias("error"))
    return logs.repartition("archive").mapInPandas(_read_whole, _LOGS)
