"""Declared schemas of every table the jobs read or write.

Schemas are always declared, never inferred: inference turns codes such as
``0001`` into numbers and leaves day-first timestamps as strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = ("column0", "column1", "column2", "column3", "column4", "column5")

# Consolidated raw log: six positional text fields plus the source path.
RAW_LOG = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("filename", T.StringType())]
)

# The names given to the six positional fields, in field order.
LOG_FIELD_NAMES = ("event_timestamp", "event_type", "some_id", "event_system", "event_description", "event_id")

# Stored seven-column text table of the event loader.
EVENT_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOG_FIELD_NAMES]
    + [T.StructField("filename", T.StringType())]
)

# Typed, enriched and filtered events.
ISOLATED_EVENTS = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("some_id", T.StringType()),
        T.StructField("event_system", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("section_code", T.StringType()),
        T.StructField("uf", T.StringType()),
    ]
)
ISOLATED_COLUMNS = tuple(f.name for f in ISOLATED_EVENTS.fields)

# Text lines of transcoded files.
LOG_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# A binary-file listing: raw log files and delivered archives.
BINARY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Machine logs extracted from state archives.
UNPACKED_LOGS = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("uf", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("stem", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
