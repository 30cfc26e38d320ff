"""Silences and steps back in log times, on made-up logs and against plain Python over the tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ballotlog.operators import clocks as ck
from ballotlog.operators.events import enrich
from ballotlog.plans import jobs
from ballotlog.profile import ACCEPTED_DATES, END_MARKER
from ballotlog.schema import RAW_LOG
from ballotlog.sources.lines import record_times

READY, OTHER = "Urna pronta para receber votos", "Eleitor foi habilitado"


def at(hms, day=27):
    return dt.datetime(2024, 10, day, *map(int, hms.split(":")))


def log(*events, name="o1000100010001-", day=27):
    return [(f"{day}/10/2024 {hms}", "INFO", "1", "VOTA", text, "A", f"/d/2_SP/{name}_new.csv") for hms, text in events]


def test_silences_lie_within_voting_and_exceed_the_limit(spark):
    rows = log(("06:00:00", OTHER), ("07:00:00", READY), ("07:30:00", OTHER), ("08:00:01", None), ("08:00:01", None), ("10:00:00", READY), ("10:10:00", END_MARKER), ("10:50:00", END_MARKER), ("12:00:00", OTHER))
    rows += log(("07:00:00", READY), ("09:00:00", OTHER), name="never-voted")
    rows += log(("07:00:00", END_MARKER), ("09:00:00", READY), name="voted-before")
    rows += log(("07:00:00", "urna PRONTA para receber vot"), ("07:45:00", END_MARKER), name="lower-case")
    rows += log(("07:00:00", READY), ("09:00:00", END_MARKER), name="other-day", day=20)
    rows.append(("27/10/2024 09:00", "INFO", "1", "VOTA", OTHER, "A", "/d/2_SP/o1000100010001-_new.csv"))
    rows = rows * 2
    random.Random(4).shuffle(rows)
    found = {(r.filename, r.silence_start, r.silence_end, r.silence_seconds) for r in ck.machine_silences(spark.createDataFrame(rows, RAW_LOG)).collect()}
    first = "o1000100010001-"
    assert found == {
        (first, at("07:30:00"), at("08:00:01"), 1801.0),
        (first, at("08:00:01"), at("10:00:00"), 7199.0),
        (first, at("10:10:00"), at("10:50:00"), 2400.0),
        ("lower-case", at("07:00:00"), at("07:45:00"), 2700.0),
    }


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_silences_equal_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    days = defaultdict(list)
    for r in enrich(spark.read.parquet(f"{root}/machine_logs.parquet")).where("event_timestamp is not null").collect():
        if str(r.event_date) in ACCEPTED_DATES:
            days[r.uf, r.filename, r.event_date].append((r.event_timestamp, r.event_description or ""))
    expected = set()
    for key, events in days.items():
        ready = [t for t, text in events if text.lower().startswith("urna pronta para receber vot")]
        voted = [t for t, text in events if text == END_MARKER]
        if ready and voted:
            times = sorted({t for t, _ in events if min(ready) <= t <= max(voted)})
            expected |= {(*key, a, b, (b - a).total_seconds()) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(minutes=30)}
    assert {tuple(r) for r in jobs.machine_silences(spark, root).collect()} == expected


def test_setbacks_across_blocks_of_lines(spark):
    lines = [(-3, "10:00:00"), (0, "09:00:00"), (5, None), (7, "08:30:00"), (9, "08:30:00"), (2000, "09:30:00"), (4096, "08:00:00"), (4097, "08:15:00")]
    rows = [("a", n, t and at(t)) for n, t in lines] + [("b", 1, at("01:00:00"))]
    times = spark.createDataFrame(rows, "filename string, line_no long, event_timestamp timestamp_ntz")
    expected = {("a", 0, at("10:00:00"), at("09:00:00"), 3600.0), ("a", 7, at("09:00:00"), at("08:30:00"), 1800.0), ("a", 4096, at("09:30:00"), at("08:00:00"), 5400.0)}
    for bits in (0, 2, 11, 20):
        assert {tuple(r) for r in ck.clock_setbacks(times, bits).collect()} == expected


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_setbacks_equal_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = defaultdict(list)
    for r in record_times(spark.read.parquet(f"{root}/log_lines.parquet")).where("event_timestamp is not null").collect():
        files[r.filename].append((r.line_no, r.event_timestamp))
    expected = set()
    for name, records in files.items():
        records.sort()
        expected |= {(name, n, before, t, (before - t).total_seconds()) for (_, before), (n, t) in zip(records, records[1:]) if t < before}
    assert {tuple(r) for r in jobs.clock_setbacks(spark, root).collect()} == expected
    assert expected or folder == "odd"
