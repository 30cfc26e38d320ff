"""Reading and writing the jobs' tables: Parquet catalogues, CSV exports and stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of exported tables: quotes are doubled (not backslash-escaped),
# spaces are kept, and times are written to the second without a 'T'.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


# Stands for "no text at all" when reading: the parser reports an unquoted
# empty field as this token, which then reads as null, while a quoted empty
# field stays an empty string.
NULL_TOKEN = "\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header row.

    Empty strings are written as ``""`` and nulls as nothing, so both
    survive a read with :func:`read_csv_table`. Every task writes its own
    part file; readers skip each part's header. An existing ``path`` is an
    error unless ``mode`` says otherwise.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header row; types are inferred only when no schema is given.

    Quoted values may span lines, which takes one task for each file. Where
    no value does, ``multi_line=False`` lets many tasks share a large file. An unquoted empty field reads as null and
    a quoted empty one (``""``) as an empty string, as written by
    :func:`write_csv_table`. A missing path raises an error.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", "")
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "true").schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write Parquet partitioned by ``partition_by``.

    A rebalance on the partition columns lets adaptive execution size the
    write tasks from the measured data: small partition values are written
    together and a hot one (such as one state holding a large share of the
    rows) is split over several tasks, so the file count follows the data
    size rather than the task count. ``path`` must not exist yet.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema, columns in schema order."""
    return with_empty_state(spark.read.schema(schema).parquet(path)).select(*schema.fieldNames())


def with_empty_state(events: DataFrame) -> DataFrame:
    """Give back the empty ``uf`` that partition folders store as null; isolated events never have a null one."""
    return events.withColumn("uf", F.coalesce("uf", F.lit(""))) if "uf" in events.columns else events


def replace_table(spark: SparkSession, df: DataFrame, table: str, versions_root: str) -> DataFrame:
    """Atomically replace the contents of catalog table ``table`` with ``df``.

    The new contents are written to a fresh version folder first; only then
    is the table pointed at it, in one catalog update. Readers see either the
    old or the new version, never a half-written one, and a failed write
    leaves the table unchanged. Old versions are left in place for readers
    still using them.
    """
    path = f"{versions_root.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def append_rows(spark: SparkSession, rows: DataFrame, table: str, location: str, schema: T.StructType) -> None:
    """Create the stored table if it is absent, then append ``rows``.

    Appending the same rows twice stores them twice.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{location}'")
    rows.select(*schema.fieldNames()).write.mode("append").insertInto(table)
