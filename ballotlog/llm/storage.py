"""Intermediate tables and batch sizes shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ballotlog.session import fresh_folder

BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 250, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from the stored rows.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_batches(spark: SparkSession) -> None:
    """Send Python workers small batches, since whole texts can be long.

    The settings stay on the session, because frames built from it run later.
    Smaller values already in force are kept.
    """
    for key, most in BATCH.items():
        current = int(spark.conf.get(key).removesuffix("b"))
        if not 0 < current <= most:
            spark.conf.set(key, str(most))


def arrow_type(schema: T.StructType) -> pa.Schema:
    """The Arrow schema that Python workers return for ``schema``."""
    return to_arrow_schema(schema)
