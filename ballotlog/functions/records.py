"""Quote-aware parsing of tab-separated six-field log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlog.schema import LOG_FIELD_NAMES

_BAD = "_malformed"
_SCHEMA = ", ".join(f"f{i} string" for i in range(len(LOG_FIELD_NAMES))) + f", {_BAD} string"
# Tabs separate fields; a field in double quotes may hold tabs, and "" inside
# quotes is one quote. Spaces are data. No text means "null", so an empty
# field stays an empty string.
_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}
WIDTH = len(LOG_FIELD_NAMES)


def parse_record(line: Column | str) -> Column:
    """Parse a line into a struct ``f0..f5`` plus ``_malformed``.

    ``_malformed`` holds the line when it does not have exactly six fields.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _SCHEMA, _OPTIONS)


def is_valid_record(line: Column | str, parsed: Column) -> Column:
    """A line is a record when it is not empty and yields exactly six fields."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNotNull() & (c != "") & parsed[_BAD].isNull()


def record_fields(parsed: Column, names=LOG_FIELD_NAMES, empty_as_null: bool = False) -> list[Column]:
    """The six fields, named; empty fields become null when asked."""
    out = []
    for i, name in enumerate(names):
        f = parsed[f"f{i}"]
        if empty_as_null:
            f = F.when(f != "", f)
        else:
            f = F.coalesce(f, F.lit(""))
        out.append(f.alias(name))
    return out
