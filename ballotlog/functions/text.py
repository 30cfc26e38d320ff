"""Text encoding of raw log files: detection and decoding to UTF-8 text.

Detection is a fixed rule on the bytes: a UTF-8 byte-order mark gives
``UTF-8-SIG``, a UTF-16 mark gives ``UTF-16``, bytes that are valid UTF-8
give ``UTF-8`` (an empty file too), anything else ``ISO-8859-1``.

Decoding runs in the JVM for the common cases (valid UTF-8, Latin-1, and
UTF-8 after a mark when the rest is valid). Only UTF-16 and damaged files
after a UTF-8 mark need a decoder that drops undecodable bytes; those rows,
and only those, pass their bytes to a vectorised Python UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTF8_SIG, UTF16, UTF8, LATIN1 = "UTF-8-SIG", "UTF-16", "UTF-8", "ISO-8859-1"

# Python codec for each detected name.
_CODECS = {UTF8_SIG: "utf-8-sig", UTF16: "utf-16", UTF8: "utf-8", LATIN1: "latin-1"}


def _starts_with(content: Column, hex_prefix: str) -> Column:
    n = len(hex_prefix) // 2
    return F.substring(content, 1, n) == F.unhex(F.lit(hex_prefix))


def detect_encoding(content: Column) -> Column:
    """The encoding name of a file's bytes."""
    return (
        F.when(_starts_with(content, "EFBBBF"), F.lit(UTF8_SIG))
        .when(_starts_with(content, "FFFE") | _starts_with(content, "FEFF"), F.lit(UTF16))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )


@F.pandas_udf(T.StringType())
def _decode_lossy(content: pd.Series, encoding: pd.Series) -> pd.Series:
    """Decode bytes, dropping undecodable ones; null bytes give null."""
    return pd.Series(
        [
            None if b is None else bytes(b).decode(_CODECS.get(e, "utf-8"), errors="ignore")
            for b, e in zip(content, encoding)
        ],
        dtype=object,
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """The file's text: decoded, byte-order mark removed, CR LF and lone CR turned into LF."""
    rest = F.substring(content, 4, F.length(content))
    after_mark_ok = (encoding == UTF8_SIG) & F.is_valid_utf8(rest.cast("string"))
    jvm = (
        F.when(encoding == UTF8, content.cast("string"))
        .when(encoding == LATIN1, F.decode(content, "ISO-8859-1"))
        .when(after_mark_ok, rest.cast("string"))
    )
    needs_python = encoding.isin(UTF8_SIG, UTF16) & ~after_mark_ok
    lossy = _decode_lossy(F.when(needs_python, content), encoding)
    text = F.when(needs_python, lossy).otherwise(jvm)
    return F.regexp_replace(text, "\r\n?", "\n")
