"""Raw log files waiting for conversion to UTF-8, and their conversion.

Works on a binary-file listing (``path, modificationTime, length,
content``) such as ``spark.read.format("binaryFile")`` returns. A file is
pending when its base name ends with ``.csv`` but not ``_new.csv``; its
converted copy goes beside it, named after the base name up to its first dot
plus ``_new.csv``.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ballotlog.functions.paths import base_name
from ballotlog.functions.text import decode_text, detect_encoding
from ballotlog.session import broadcast_if_small


def is_pending(path: Column) -> Column:
    """Base name ends with ``.csv`` and not ``_new.csv`` (case-sensitive)."""
    name = base_name(path)
    return name.endswith(".csv") & ~name.endswith("_new.csv")


def target_path(path: Column) -> Column:
    """Same folder, base name up to its first dot, plus ``_new.csv``."""
    folder = F.regexp_extract(path, r"^(.*[/\\])", 1)
    return F.concat(folder, F.substring_index(base_name(path), ".", 1), F.lit("_new.csv"))


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """A binary-file listing of the files matching a glob (one row per file)."""
    return spark.read.format("binaryFile").load(pattern)


def pending_files(files: DataFrame, max_broadcast_paths: int = 2_000_000) -> DataFrame:
    """Pending files, their target name, and whether the target already exists in the listing.

    Every target ends with ``_new.csv``, so only listed files with that
    ending can be targets; only their paths are collected for the lookup.
    """
    pending = files.filter(is_pending(F.col("path"))).select("path", target_path(F.col("path")).alias("target_path"))
    converted = files.filter(base_name(F.col("path")).endswith("_new.csv"))
    existing = converted.select(F.col("path").alias("_existing")).distinct()
    existing = broadcast_if_small(existing, max_broadcast_paths)
    joined = pending.join(existing, pending["target_path"] == existing["_existing"], "left")
    return joined.select("path", "target_path", F.col("_existing").isNotNull().alias("done"))


def transcode(files: DataFrame) -> DataFrame:
    """Every pending file with its target name, detected encoding and UTF-8 text."""
    pending = files.filter(is_pending(F.col("path")))
    enc = pending.select("path", "content", detect_encoding(F.col("content")).alias("encoding"))
    return enc.select(
        "path",
        target_path(F.col("path")).alias("target_path"),
        "encoding",
        decode_text(F.col("content"), F.col("encoding")).alias("text"),
    )


def _read_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path in pdf["path"]:
            content = None
            try:
                filesystem, local = _filesystem(path)
                with filesystem.open_input_stream(local) as stream:
                    content = stream.read()
            except OSError as err:
                print(f"{path} could not be read: {err}", file=sys.stderr)
            yield pd.DataFrame({"path": [path], "content": [content]})


def with_content(files: DataFrame) -> DataFrame:
    """``path`` and ``content`` of listed files. Without a ``content`` column each file is opened by its path; content is null if that fails."""
    if "content" in files.columns:
        return files.select("path", "content")
    return files.select("path").repartition("path").mapInPandas(_read_contents, "path string, content binary")


def convert(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Convert all pending files once, into the folder ``target``; returns path, target path, encoding and text of each.

    The texts are stored as a table below ``texts``, and from there written
    as UTF-8 files below ``files``, which keep their own paths. A later run
    drops files that are already converted by their path, before it reads any
    content, and writes only the text files that are missing. The outcome of
    each write is listed below ``status``. A file that cannot be read has no
    text and is tried again. Originals are only read.
    """
    texts, out = f"{target}/texts", f"{target}/files"
    done = _stored(spark, texts, "path string, target_path string, encoding string, text string")
    waiting = files.where(is_pending(F.col("path"))).join(broadcast_if_small(done.select("path")), "path", "left_anti")
    if not waiting.select("path").isEmpty():
        read = with_content(waiting)
        transcode(read).where("text is not null").write.mode("append").parquet(texts)
        done = _stored(spark, texts, done.schema)
    written = _stored(spark, f"{target}/status", "path string, status string").where("status != 'failed'").select("path")
    missing = done.join(broadcast_if_small(written), "path", "left_anti")
    if not missing.select("path").isEmpty():
        write_texts(missing, out).write.mode("append").parquet(f"{target}/status")
    return done


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def encoding_summary(files: DataFrame) -> DataFrame:
    """Pending files and their bytes per detected encoding."""
    pending = files.filter(is_pending(F.col("path")))
    return pending.groupBy(detect_encoding(F.col("content")).alias("encoding")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("length").cast("long").alias("byte_count"),
    )


def _filesystem(uri: str):
    from pyarrow import fs

    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri[len("file:"):]
    return fs.LocalFileSystem(), uri


def _write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, target, text in zip(pdf["path"], pdf["target"], pdf["text"]):
            status, error = "written", None
            try:
                filesystem, local = _filesystem(target)
                if filesystem.get_file_info(local).type.name != "NotFound":
                    status = "skipped"
                else:
                    folder = local.rsplit("/", 1)[0]
                    filesystem.create_dir(folder, recursive=True)
                    partial = f"{local}.part-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(partial) as stream:
                        stream.write((text or "").encode("utf-8"))
                    filesystem.move(partial, local)
            except Exception as err:
                status, error = "failed", f"{type(err).__name__}: {err}"
            out.append((path, target, status, error))
        yield pd.DataFrame(out, columns=["path", "target_path", "status", "error"])


def write_texts(converted: DataFrame, out_root: str | None = None) -> DataFrame:
    """Write each converted text as a UTF-8 file at its target; returns one status row per file.

    Runs on the executors, one file per row. A target that already exists is
    skipped, so a run stopped half-way resumes where it left off; each file
    is written under a temporary name and moved into place, so a stopped
    write never leaves a partial target. A failure is reported in ``error``
    and does not stop the other files. With ``out_root`` the targets are
    placed under that folder (keeping their own path below it) instead of
    beside the originals. Original files are never touched.
    """
    target = F.col("target_path")
    if out_root is not None:
        local = F.regexp_replace(target, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")
        target = F.concat(F.lit(out_root.rstrip("/")), local)
    todo = converted.select("path", target.alias("target"), "text")
    return todo.mapInPandas(_write_batches, "path string, target_path string, status string, error string")
