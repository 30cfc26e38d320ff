"""Session settings and the shared folder jobs write their intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; timestamps carry no zone;
# stream state lives in RocksDB on local disk rather than on the JVM heap,
# since the per-machine-day vote state grows with the number of machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "ballotlog", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session without one gets a fresh temporary folder,
    set as the context's checkpoint folder so later calls return the same
    one; a cluster must name a shared folder, since executors cannot see
    each other's local disks. ``spark.checkpoint.dir`` itself is a core
    setting that cannot be changed on a running session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ballotlog-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ballotlog/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, send Arrow batches of at most ``rows`` rows to Python workers.

    For actions whose rows carry large binary values (such as whole
    archives). A smaller setting already in force is kept, and the previous
    setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    current = int(previous) if previous else 10_000
    spark.conf.set(key, str(min(rows, current) if current > 0 else rows))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    Its rows are counted and sized by all tasks; above either bound the frame
    is returned unchanged and the join shuffles (adaptive execution may still
    switch it to a broadcast from measured sizes).
    """
    widths = [_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    row_bytes = reduce(add, widths, F.lit(0)).cast("long")
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def _value_bytes(c: Column, data_type: T.DataType) -> Column:
    """An estimate of a value's size: strings and binaries by length, nested values by their JSON text."""
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(16 if isinstance(data_type, T.DecimalType) else 8)
