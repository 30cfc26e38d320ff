"""Queues, lost votes, steps and handling times, on made-up logs and against plain Python over the tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ballotlog.operators import pace
from ballotlog.operators import sessions as ss
from ballotlog.plans import jobs
from ballotlog.profile import END_MARKER, START_MARKER, VOTER_ID_TYPED
from ballotlog.schema import ISOLATED_EVENTS
from tests.test_sessions import CASES, ev

S, E, T = START_MARKER, END_MARKER, VOTER_ID_TYPED


def rows_of(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_each_computed_vote_has_one_class(spark):
    # Computed, measured, same time, ended again, no start; zone 3 ends a vote as the next one starts.
    expected = {"0001": (2, 2, 0, 0, 0), "0002": (2, 2, 0, 0, 0), "0003": (2, 1, 1, 0, 0), "0004": (2, 1, 0, 0, 1),
                "0005": (2, 1, 0, 1, 0), "0006": (1, 0, 1, 0, 0), "0007": (1, 0, 0, 0, 1), "0008": (1, 1, 0, 0, 0)}
    found = pace.unmeasured_votes(spark.createDataFrame(CASES * 2, ISOLATED_EVENTS))
    assert {r.zone_code: tuple(r)[2:] for r in found.collect()} == expected


def test_queues_begin_after_a_pause(spark):
    times = [("08:00:00", T), ("08:00:40", E), ("08:01:40", T), ("08:02:00", E), ("08:03:01", T), ("08:04:01", T), ("08:30:00", E), ("08:30:00", T), ("08:30:10", T), ("09:00:00", T)]
    rows = [ev("0001", 1, "07:00:00", E)] + [ev("0001", 1, *t) for t in times]
    found = pace.queue_periods(spark.createDataFrame(rows[::-1] * 2, ISOLATED_EVENTS)).collect()
    clock = lambda t: t and f"{t:%H:%M:%S}"
    assert {(clock(r.queue_start), clock(r.queue_end), r.voter_count) for r in found} == {("08:00:00", "08:02:00", 2), ("08:03:01", "08:30:00", 4)}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_handling_times_and_patterns_equal_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    votes = defaultdict(list)
    for r in ss.assign_vote_ids(spark.read.parquet(f"{root}/isolated_events.parquet")).collect():
        votes[r.uf, r.event_date, r.zone_code, r.filename, r.vote_id].append((r.event_timestamp, r.event_description))
    handled, kinds = [], defaultdict(list)
    for key, rows in votes.items():
        starts, typed, ends = ([t for t, text in rows if text == marker] for marker in (S, T, E))
        if starts and ends and max(ends) > min(starts) and typed and max(ends) > min(typed):
            seconds = (max(ends) - min(typed)).total_seconds()
            kind = sum(text.lower().startswith("solicita digital") for _, text in rows), any("para habilitação manual" in text for _, text in rows)
            pattern = " | ".join(sorted({text for t, text in rows if t <= max(ends)} - {S, E}))
            handled.append((key[0], key[2], kind, pattern, seconds))
            kinds[kind].append(seconds)
    zones, patterns = defaultdict(list), defaultdict(list)
    for uf, zone, kind, pattern, seconds in handled:
        zones[uf, zone].append((seconds, sum(kinds[kind]) / len(kinds[kind])))
        patterns[pattern].append(seconds)
    mean = lambda values: sum(values) / len(values)
    expected = {key: (len(v), mean([a for a, _ in v]), mean([b for _, b in v])) for key, v in zones.items()}
    found = {(r.uf, r.zone_code): r for r in jobs.zone_slowness(spark, root).collect()}
    assert handled and found.keys() == expected.keys()
    for key, (n, own, usual) in expected.items():
        assert tuple(found[key])[2:] == pytest.approx((n, own, usual, own / usual))
    assert {r.pattern: (r.vote_count, round(r.avg_handling_seconds, 6)) for r in jobs.vote_patterns(spark, root).collect()} == {
        p: (len(v), round(mean(v), 6)) for p, v in patterns.items()
    }


def test_rounds_are_compared_by_zone(spark):
    def lines(path, day, *times):
        texts = [f"{day} {hms}\tINFO\t1\tVOTA\t{text}\tA" for hms, text in times] + ["", "two\tfields"]
        return [(path, i, line) for i, line in enumerate(texts)]

    rows = lines("/l/1_SP/o1000100010001-_new.csv", "06/10/2024", ("08:00:00", S), ("08:00:40", E))
    rows += lines("/l/2_SP/o1000100010001-_new.csv", "27/10/2024", ("08:00:00", S), ("08:00:50", E), ("08:01:00", S), ("08:01:10", E))
    rows += lines("/l/1_RJ/o1000100020001-_new.csv", "2024-10-06", ("08:00:00", S), ("08:00:20", E))
    rows += lines("/l/2_XX/o1000100020001-_new.csv", "27/10/2024", ("08:00:00", S), ("08:00:20", E))
    rows += lines("/l/2_RJ/o1000100030001-_new.csv", "27/10/2023", ("08:00:00", S), ("08:00:20", E))
    found = pace.compare_rounds(spark.createDataFrame(rows, "path string, line_no long, line string"))
    assert rows_of(found) == {("SP", "0001", 1, 2, 40.0, 30.0, 0.75), ("RJ", "0002", 1, 0, 20.0, None, None)}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_differences_of_resent_files_equal_multisets(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables = []
    for name in ("machine_logs", "resent_logs"):
        files = defaultdict(Counter)
        for r in spark.read.parquet(f"{root}/{name}.parquet").collect():
            files["/".join(r.filename.replace("\\", "/").split("/")[-2:])][tuple(r)[:6]] += 1
        tables.append(files)
    stored, resent = tables
    expected = set()
    for file, new in resent.items():
        old = stored.get(file, Counter())
        kept = (old & new).total()
        expected.add((file, old.total(), new.total(), kept, old.total() - kept, new.total() - kept))
    assert rows_of(jobs.resent_log_differences(spark, root)) == expected
