"""State, log name and location codes taken from a log's path.

Paths may use ``/`` or ``\\``; only the last two segments matter, so the
same file under another prefix or separator style gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlog.profile import NameLayout


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _last_segment(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def base_name(path: Column | str) -> Column:
    """Last path segment."""
    return _last_segment(_as_col(path))


def parent_folder(path: Column | str) -> Column:
    """The segment before the last one, or '' when there is none."""
    p = _as_col(path)
    head = p.substr(F.lit(1), F.length(p) - F.length(_last_segment(p)) - 1)
    return _last_segment(head)


def file_identity(path: Column | str) -> Column:
    """``folder/name``: identifies a file independently of prefix and separators."""
    return F.concat_ws("/", parent_folder(path), base_name(path))


def log_name(path: Column | str) -> Column:
    """The machine log name: base name without ``_new.csv``."""
    return F.replace(base_name(path), F.lit("_new.csv"), F.lit(""))


def state_code(path: Column | str, round_no: int = 2) -> Column:
    """State code: the parent folder with every ``{round}_`` removed."""
    return F.replace(parent_folder(path), F.lit(f"{round_no}_"), F.lit(""))


def location_codes(name: Column, layout: NameLayout = NameLayout()) -> dict[str, Column]:
    """City, zone and section codes from a log name, as strings with leading zeros.

    The codes sit at fixed 1-based positions of the name up to its first
    ``-``; a short name gives shorter or empty codes.
    """
    base = F.substring_index(name, "-", 1)
    return {
        "city_code": F.substring(base, *layout.city),
        "zone_code": F.substring(base, *layout.zone),
        "section_code": F.substring(base, *layout.section),
    }


def metadata_path(column: Column | str = "_metadata.file_path") -> Column:
    """Decode the URL-encoded path Spark reports for a scanned file.

    ``url_decode`` turns ``+`` into a space, so literal plus signs are
    protected first.
    """
    return F.url_decode(F.replace(_as_col(column), F.lit("+"), F.lit("%2B")))
