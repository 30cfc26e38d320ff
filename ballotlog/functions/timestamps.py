"""Typing of the log's event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted event-time layouts, dd/MM/yyyy HH:mm:ss and yyyy-MM-dd
# HH:mm:ss, as one whole-string shape test.
EVENT_TIME_SHAPE = r"^(?:\d{2}/\d{2}/\d{4}|\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}\z"


def parse_event_time(text: Column | str) -> Column:
    """Read a log time as ``timestamp_ntz``.

    The whole string must be ``dd/MM/yyyy HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``
    and name a real calendar date and time; anything else, including empty
    strings and nulls, gives null. One shape test fixes the layout; a
    day-first time is then reordered to ``yyyy-MM-dd HH:mm:ss`` and both go
    through Spark's own string-to-timestamp cast, which rejects impossible
    dates and times (such as 30/02 or 24:00:00). No time zone is involved,
    so the result does not depend on the session zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    day_first = F.concat(
        F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2), F.substring(t, 11, 9)
    )
    iso = F.when(F.substring(t, 3, 1) == F.lit("/"), day_first).otherwise(t)
    return F.when(t.rlike(EVENT_TIME_SHAPE), iso.try_cast("timestamp_ntz"))


def readable_on_real_date(text: Column | str) -> Column:
    """Whether ``parse_event_time`` reads ``text``, for a text whose date part is a real date.

    With the date known to be valid, only the shape and the clock fields can
    fail: hours above 23 and minutes or seconds above 59. The shape test
    guarantees ASCII digits, so the fields compare as text. This avoids the
    reordering and cast where only the yes-or-no answer is needed.
    """
    t = F.col(text) if isinstance(text, str) else text
    return (
        t.rlike(EVENT_TIME_SHAPE)
        & (F.substring(t, 12, 2) <= F.lit("23"))
        & (F.substring(t, 15, 2) <= F.lit("59"))
        & (F.substring(t, 18, 2) <= F.lit("59"))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double, with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)
