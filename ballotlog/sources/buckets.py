"""Stored tables by machine log, in which logs can be replaced without writing the whole table again.

Rows are dealt into buckets by their log (state and name). A manifest says
which version of each bucket counts. A change writes new versions of the
buckets it touches, then appends one manifest entry, a single file, which
switches them all at once. The other buckets keep their files. Readers see the
table before or after, never a mix. One writer at a time; older versions stay
in place for readers still on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ballotlog.functions.paths import log_name, state_code
from ballotlog.operators.upsert import upsert_files
from ballotlog.schema import RAW_LOG
from ballotlog.sources.tables import write_partitioned

ROWS_PER_BUCKET = 4_000_000
_ENTRY = "number long, buckets int, versions map<int, string>, columns string, batch string"


def bucket_of(uf: Column, log: Column, buckets: int) -> Column:
    """The bucket of a machine log."""
    return F.pmod(F.xxhash64(uf, log), F.lit(buckets)).cast("int").alias("bucket")


def _raw_bucket(buckets: int) -> Column:
    return bucket_of(state_code("filename"), log_name("filename"), buckets)


def create(df: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store a raw log as a new table at ``path``; by default buckets hold about ``ROWS_PER_BUCKET`` rows."""
    if buckets is None:
        buckets = max(16, df.count() // ROWS_PER_BUCKET)
    switch(df.select(*RAW_LOG.fieldNames(), _raw_bucket(buckets)), path, buckets)


def read(spark: SparkSession, path: str, only: set[int] | None = None) -> DataFrame:
    """The table's current rows, or those of some buckets only."""
    entry = last_entry(spark, path)
    folders = [f"{path}/data/version={version}/bucket={b}" for b, version in entry["versions"].items() if only is None or b in only]
    return spark.read.schema(entry["columns"]).parquet(*folders) if folders else spark.createDataFrame([], entry["columns"])


def upsert(batch: DataFrame, path: str) -> None:
    """Replace the files that ``batch`` carries in a raw log, and add those not seen before.

    The batch that was applied last changes nothing when it comes again.
    """
    spark = batch.sparkSession
    entry, name = last_entry(spark, path), digest(batch)
    if name == entry["batch"]:
        return
    own = _raw_bucket(entry["buckets"])
    touched = {r[0] for r in batch.select(own).distinct().collect()}
    merged = upsert_files(read(spark, path, touched), batch)
    switch(merged.select(*RAW_LOG.fieldNames(), own), path, entry["buckets"], touched, name)


def switch(df: DataFrame, path: str, buckets: int, touched: set[int] | None = None, batch: str | None = None) -> None:
    """Let ``df``, whose rows name their ``bucket``, take the place of the ``touched`` buckets, or be a new table without any."""
    version, spark = uuid.uuid4().hex, df.sparkSession
    folder = f"{path}/data/version={version}"
    write_partitioned(df, folder, ["bucket"])
    written = spark.read.schema(df.schema).parquet(folder).select("bucket").distinct().collect()
    number, versions = 0, {}
    if touched is not None:
        before = last_entry(spark, path)
        number, versions = before["number"] + 1, {b: v for b, v in before["versions"].items() if b not in touched}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "bucket")
    entry = Row(number=number, buckets=buckets, versions=versions | {r["bucket"]: version for r in written}, columns=columns, batch=batch)
    spark.createDataFrame([entry], _ENTRY).coalesce(1).write.mode("append").parquet(f"{path}/_manifest")


def digest(batch: DataFrame) -> str:
    """Names a raw log's rows, whatever their order."""
    columns = RAW_LOG.fieldNames()
    hashes = [F.sum(F.xxhash64(F.to_json(F.struct(*cs))).cast("decimal(38,0)")) for cs in (columns, columns[::-1])]
    return "-".join(str(part) for part in batch.agg(F.count(F.lit(1)), *hashes).first())


def last_entry(spark: SparkSession, path: str) -> Row:
    """The manifest entry that counts."""
    return spark.read.schema(_ENTRY).parquet(f"{path}/_manifest").orderBy(F.desc("number")).first()
