"""Vote sessions on hand-made machine logs, and invariance properties."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pytest

from ballotlog.operators import sessions as ss
from ballotlog.operators import votes as vt
from ballotlog.plans import jobs
from ballotlog.profile import END_MARKER, START_MARKER
from ballotlog.schema import ISOLATED_EVENTS

S, E, X = START_MARKER, END_MARKER, "Eleitor foi habilitado"
DAY = dt.date(2024, 10, 27)


def ev(zone, machine, hms, desc, day=DAY):
    h, m, s = (int(x) for x in hms.split(":"))
    ts = dt.datetime(day.year, day.month, day.day, h, m, s)
    name = f"o10001{zone}{machine:04d}-"
    return (ts, ts.date(), "INFO", "1", "VOTA", desc, "AB", name, "10001", zone, f"{machine:04d}", "SP")


NEXT = dt.date(2024, 10, 28)
# Made-up machine logs, one zone per case.
CASES = [
    ev("0001", 1, "08:00:00", S), ev("0001", 1, "08:00:10", X), ev("0001", 1, "08:00:30", E),
    ev("0001", 1, "08:01:00", S), ev("0001", 1, "08:02:00", E),
    ev("0002", 1, "08:00:00", S), ev("0002", 1, "08:00:30", E),
    ev("0002", 2, "09:00:00", S), ev("0002", 2, "09:00:50", E),
    ev("0003", 1, "08:00:00", S), ev("0003", 1, "08:00:40", E), ev("0003", 1, "08:00:40", S), ev("0003", 1, "08:01:00", E),
    ev("0004", 1, "07:59:00", E), ev("0004", 1, "08:00:00", S), ev("0004", 1, "08:01:00", S),
    ev("0004", 1, "08:01:25", E), ev("0004", 1, "08:02:00", S),
    ev("0005", 1, "08:00:00", S), ev("0005", 1, "08:00:10", E), ev("0005", 1, "08:00:35", E),
    ev("0006", 1, "08:00:00", S), ev("0006", 1, "08:00:00", E),
    ev("0007", 1, "23:59:50", S), ev("0007", 1, "00:00:20", E, NEXT),
    ev("0008", 1, "08:00:00", S), ev("0008", 2, "08:10:00", S), ev("0008", 2, "08:10:15", E),
]

ZONE_GRAIN = {"0001": (45.0, 2), "0002": (3650.0, 1), "0003": (20.0, 1), "0004": (25.0, 1), "0005": (35.0, 1), "0008": (615.0, 1)}
MACHINE_GRAIN = {"0001": (45.0, 2), "0002": (40.0, 2), "0003": (20.0, 1), "0004": (25.0, 1), "0005": (35.0, 1), "0008": (15.0, 1)}


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASES, ISOLATED_EVENTS)


@pytest.mark.parametrize("grain,expected", [("zone", ZONE_GRAIN), ("machine", MACHINE_GRAIN)])
def test_session_cases(cases, grain, expected):
    got = {r.zone_code: (r.avg_vote_seconds, r.vote_count) for r in ss.zone_stats(ss.vote_durations(cases, grain=grain)).collect()}
    assert got == expected


def test_top_three_and_ties(spark, cases):
    top = [r.zone_code for r in ss.slowest_zones(cases, k=3).collect()]
    assert top == ["0002", "0008", "0001"]
    rows = []
    for z in range(1, 13):
        zone = f"{z:04d}"
        rows += [ev(zone, 1, "08:00:00", S), ev(zone, 1, "08:00:30", E)]
    tied = spark.createDataFrame(rows, ISOLATED_EVENTS)
    assert [r.zone_code for r in ss.slowest_zones(tied, k=10).collect()] == [f"{z:04d}" for z in range(1, 11)]


def test_vote_ids_ignore_order_and_partitioning(cases):
    base = sorted(tuple(r) for r in ss.assign_vote_ids(cases).collect())
    shuffled = cases.repartition(7).orderBy("event_id", "event_timestamp", ascending=False)
    assert sorted(tuple(r) for r in ss.assign_vote_ids(shuffled).collect()) == base
    by_zone = {}
    for r in ss.assign_vote_ids(cases).collect():
        by_zone.setdefault((r.zone_code, r.section_code), []).append((r.event_timestamp, r.event_description, r.vote_id))
    assert sorted(by_zone[("0003", "0001")]) == sorted(
        [(dt.datetime(2024, 10, 27, 8, 0, 0), S, 1), (dt.datetime(2024, 10, 27, 8, 0, 40), E, 2),
         (dt.datetime(2024, 10, 27, 8, 0, 40), S, 2), (dt.datetime(2024, 10, 27, 8, 1, 0), E, 2)]
    )
    assert [v for t, d, v in by_zone[("0004", "0001")] if t.hour == 7] == [0]


def test_filtering_markers_first_changes_nothing(cases):
    markers = cases.filter(cases.event_description.isin(S, E))
    for grain in ("zone", "machine"):
        a = sorted(tuple(r) for r in ss.vote_durations(cases, grain=grain).collect())
        b = sorted(tuple(r) for r in ss.vote_durations(markers, grain=grain).collect())
        assert a == b


def test_grains_agree_with_one_machine_per_zone(spark, tiny):
    events = spark.read.parquet(f"{tiny}/isolated_events.parquet")
    one = events.groupBy("uf", "zone_code").agg({"filename": "approx_count_distinct"})
    single = one.filter("`approx_count_distinct(filename)` = 1").select("uf", "zone_code")
    only = events.join(single, ["uf", "zone_code"], "left_semi")
    zone = sorted(tuple(r) for r in ss.zone_stats(ss.vote_durations(only, grain="zone")).collect())
    machine = sorted(tuple(r) for r in ss.zone_stats(ss.vote_durations(only, grain="machine")).collect())
    assert zone == machine


def test_quantiles_within_rank_tolerance(spark, small):
    events = spark.read.parquet(f"{small}/isolated_events.parquet")
    durations = pd.DataFrame([tuple(r) for r in vt.machine_votes(events).select("uf", "zone_code", "duration_seconds").collect()],
                             columns=["uf", "zone_code", "d"])
    got = {(r.uf, r.zone_code): r for r in vt.approx_vote_quantiles(events).collect()}
    assert set(got) == set(map(tuple, durations[["uf", "zone_code"]].drop_duplicates().values))
    for (uf, zone), group in durations.groupby(["uf", "zone_code"]):
        values = sorted(group["d"])
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        row = got[(uf, zone)]
        assert row.vote_count == n
        for q, value in ((0.5, row.p50_vote_seconds), (0.9, row.p90_vote_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - target) <= tol for r in ranks), (uf, zone, q)


def test_distinct_machines_within_five_percent(spark, small):
    from ballotlog.plans import jobs

    logs = pd.read_parquet(f"{small}/machine_logs.parquet")
    parts = logs["filename"].str.replace("\\", "/", regex=False).str.rsplit("/", n=2, expand=True)
    exact = pd.DataFrame({"uf": parts[1].str.replace("2_", "", regex=False), "log": parts[2].str.replace("_new.csv", "", regex=False)})
    exact = exact.groupby("uf")["log"].nunique().to_dict()
    got = {r.uf: r.machine_count for r in jobs.approx_distinct_machines(spark, small).collect()}
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert abs(got[uf] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_zone_outliers_match_brute_force(spark, request, folder):
    events = spark.read.parquet(f"{request.getfixturevalue(folder)}/isolated_events.parquet")
    machine = vt.machine_votes(events)
    votes = pd.DataFrame(
        [tuple(r) for r in machine.select("uf", "zone_code", "filename", "event_date", "vote_id", "duration_seconds").collect()],
        columns=["uf", "zone_code", "filename", "event_date", "vote_id", "d"],
    )
    thresholds = {(r.uf, r.zone_code): r for r in vt.zone_vote_thresholds(machine).collect()}
    expected = Counter()
    for (uf, zone), group in votes.groupby(["uf", "zone_code"]):
        values = sorted(group["d"])
        n = len(values)
        row = thresholds[(uf, zone)]
        assert row.zone_vote_count == n
        tol = max(1, math.ceil(n / 10_000))
        ranks = [i + 1 for i, v in enumerate(values) if v == row.zone_threshold_seconds]
        assert any(abs(r - math.ceil(0.99 * n)) <= tol for r in ranks), (uf, zone)
        for vote in group[group["d"] > row.zone_threshold_seconds].itertuples():
            expected[(uf, zone, vote.filename, vote.event_date, vote.vote_id)] += 1
    assert set(thresholds) == set(map(tuple, votes[["uf", "zone_code"]].drop_duplicates().values))
    got = Counter((r.uf, r.zone_code, r.filename, r.event_date, r.vote_id) for r in vt.zone_vote_outliers(events).collect())
    assert got == expected


def _plain_office_confirmations(rows):
    """Brute-force counts per log-day and office, from the event tuples."""
    confirmed, computed = Counter(), Counter()
    for r in rows:
        key, desc = (r[11], r[1], r[7]), r[5]
        if desc is not None and desc.lower().startswith("voto confirmado par"):
            start, end = desc.find("["), desc.rfind("]")
            confirmed[key + (desc[start + 1 : end] if 0 <= start < end else "",)] += 1
        elif desc == E:
            computed[key] += 1
    out = set()
    for uf, day, name, office in confirmed:
        n = computed[(uf, day, name)]
        out.add((uf, day, name, office, n, confirmed[(uf, day, name, office)], n - confirmed[(uf, day, name, office)]))
    with_office = {k[:3] for k in confirmed}
    for key, n in computed.items():
        if key not in with_office:
            out.add(key + (None, n, 0, n))
    return out


def test_office_confirmations_against_plain_counts(spark):
    # Made-up logs: two offices in one log, a log without confirmations, a
    # confirmation without brackets, mixed case, another day, a null state,
    # and a log with confirmations but no computed vote.
    rows = [
        ev("0001", 1, "08:00:00", "Voto confirmado para [Prefeito]"),
        ev("0001", 1, "08:00:01", "Voto confirmado para [Vereador]"),
        ev("0001", 1, "08:00:02", E),
        ev("0001", 1, "08:01:00", "VOTO CONFIRMADO PARA [Prefeito]"),
        ev("0001", 1, "08:01:02", E),
        ev("0001", 1, "08:02:02", E),
        ev("0002", 2, "09:00:00", E),
        ev("0002", 2, "09:00:05", E),
        ev("0003", 3, "10:00:00", "Voto confirmado para"),
        ev("0003", 3, "10:00:01", E),
        ev("0003", 3, "10:00:00", "Voto confirmado para [Prefeito]", day=NEXT),
        ev("0004", 4, "11:00:00", "Voto confirmado para [Prefeito]"),
        ev("0004", 4, "11:00:01", X),
    ]
    rows.append(ev("0005", 5, "12:00:00", E)[:11] + (None,))
    events = spark.createDataFrame(rows, ISOLATED_EVENTS)
    got = {tuple(r) for r in vt.office_confirmations(events).collect()}
    assert got == _plain_office_confirmations(rows)
    assert len(got) == 7


def _plain_midnight_votes(rows):
    """Brute-force pairing of each log-day's open last session with the next day's leading end."""
    by_log_day = {}
    for r in rows:
        by_log_day.setdefault((r[11], r[7], r[1]), []).append((r[0], r[5], r[9]))
    days = {}
    for (uf, name, day), evs in by_log_day.items():
        starts = sorted(t for t, d, _ in evs if d == S)
        sessions = {}
        for t, d, zone in evs:
            vid = sum(1 for s in starts if s <= t)
            if d in (S, E):
                sessions.setdefault(vid, []).append((t, d, zone))
        days[(uf, name, day)] = sessions
    out = set()
    for (uf, name, day), sessions in days.items():
        ids = [v for v in sessions if v >= 1]
        nxt = days.get((uf, name, day + dt.timedelta(days=1)), {})
        head_ends = [t for t, d, _ in nxt.get(0, []) if d == E]
        if not ids or not head_ends:
            continue
        last = sessions[max(ids)]
        if any(d == E for _, d, _ in last):
            continue
        start = min(t for t, d, _ in last if d == S)
        end = max(head_ends)
        out.add((uf, min(z for _, _, z in last), name, day, start, end, (end - start).total_seconds()))
    return out


def test_midnight_votes_against_plain_pairing(spark):
    # Made-up logs around midnight: an open last vote ended after midnight,
    # a closed last vote, a next day starting with a new vote, no next day,
    # a next day only, two ends before the next day's first start, and an
    # earlier open vote before the last one.
    rows = [
        ev("0001", 1, "23:59:00", S), ev("0001", 1, "23:59:30", X),
        ev("0001", 1, "00:01:00", E, day=NEXT), ev("0001", 1, "00:05:00", S, day=NEXT), ev("0001", 1, "00:06:00", E, day=NEXT),
        ev("0001", 2, "23:00:00", S), ev("0001", 2, "23:01:00", E), ev("0001", 2, "00:02:00", E, day=NEXT),
        ev("0001", 3, "23:58:00", S), ev("0001", 3, "00:01:00", S, day=NEXT), ev("0001", 3, "00:02:00", E, day=NEXT),
        ev("0002", 4, "23:50:00", S),
        ev("0002", 5, "00:03:00", E, day=NEXT),
        ev("0002", 6, "23:59:50", S), ev("0002", 6, "00:00:10", E, day=NEXT), ev("0002", 6, "00:00:20", E, day=NEXT),
        ev("0003", 7, "22:00:00", S), ev("0003", 7, "23:00:00", S), ev("0003", 7, "00:10:00", E, day=NEXT),
    ]
    events = spark.createDataFrame(rows, ISOLATED_EVENTS)
    got = {tuple(r) for r in vt.midnight_votes(events).collect()}
    assert got == _plain_midnight_votes(rows)
    assert sorted(r[-1] for r in got) == [30.0, 120.0, 4200.0]


def test_boundary_events_job_keeps_numbered_markers(spark, tmp_path):
    rows = [r for r in CASES if r[9] in ("0001", "0004")]
    spark.createDataFrame(rows, ISOLATED_EVENTS).write.parquet(str(tmp_path / "isolated_events.parquet"))
    found = Counter((r.zone_code, r.event_timestamp.strftime("%H:%M:%S"), r.event_description, r.vote_id) for r in jobs.boundary_events(spark, str(tmp_path)).collect())
    assert found == Counter([
        ("0001", "08:00:00", S, 1), ("0001", "08:00:30", E, 1), ("0001", "08:01:00", S, 2), ("0001", "08:02:00", E, 2),
        ("0004", "07:59:00", E, 0), ("0004", "08:00:00", S, 1), ("0004", "08:01:00", S, 2), ("0004", "08:01:25", E, 2), ("0004", "08:02:00", S, 3),
    ])
