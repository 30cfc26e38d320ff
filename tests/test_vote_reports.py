"""Every vote report on one made-up election, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ballotlog.plans import jobs
from ballotlog.profile import END_MARKER, START_MARKER, VOTER_ENABLED, VOTER_ID_TYPED
from ballotlog.schema import ISOLATED_EVENTS, RAW_LOG

S, E, TYPED, ENABLED = START_MARKER, END_MARKER, VOTER_ID_TYPED, VOTER_ENABLED
MANUAL = "Solicitação de dado pessoal do eleitor para habilitação manual"
FIRST, SECOND = dt.date(2024, 10, 27), dt.date(2024, 11, 29)
A, B, C, D = "o1000100010001-", "o1000100010002-", "o1000100020001-", "o2000100010009-"

# Votes of A: 30, 60 and 50 seconds, then one that is given up. B: 100 and, a month later, 20. C: 60. D: 10.
EVENTS = [
    ("SP", A, FIRST, "08:00:00", S), ("SP", A, FIRST, "08:00:10", TYPED), ("SP", A, FIRST, "08:00:15", "Solicita digital do eleitor"),
    ("SP", A, FIRST, "08:00:16", "SOLICITA DIGITAL. Tentativa 2"), ("SP", A, FIRST, "08:00:20", "Tipo de habilitação do eleitor [biométrica]"),
    ("SP", A, FIRST, "08:00:20", ENABLED), ("SP", A, FIRST, "08:00:30", E),
    ("SP", A, FIRST, "08:01:00", S), ("SP", A, FIRST, "08:01:20", TYPED), ("SP", A, FIRST, "08:01:30", MANUAL),
    ("SP", A, FIRST, "08:01:40", ENABLED), ("SP", A, FIRST, "08:02:00", E),
    ("SP", A, FIRST, "09:59:50", S), ("SP", A, FIRST, "10:00:40", E), ("SP", A, FIRST, "11:00:00", S),
    ("SP", B, FIRST, "08:00:00", S), ("SP", B, FIRST, "08:01:40", E), ("SP", B, SECOND, "08:00:00", S), ("SP", B, SECOND, "08:00:20", E),
    ("SP", C, FIRST, "08:00:00", S), ("SP", C, FIRST, "08:01:00", E),
    ("RJ", D, FIRST, "12:00:00", S), ("RJ", D, FIRST, "12:00:10", E),
]
MODELS = [("SP", A, "UE2020"), ("SP", B, "UE2015"), ("SP", C, "UE2020")]


def at(day, hms):
    return dt.datetime.combine(day, dt.time.fromisoformat(hms))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    rows = [(at(day, hms), day, "INFO", "1", "VOTA", text, "A", log, log[1:6], log[6:10], log[10:14], uf) for uf, log, day, hms, text in EVENTS]
    spark.createDataFrame(rows, ISOLATED_EVENTS).write.parquet(f"{folder}/isolated_events.parquet")
    named = [(uf, log, FIRST, "06:00:00", f"Identificação do Modelo de Urna: {model}") for uf, log, model in MODELS]
    raw = [(f"{day:%d/%m/%Y} {hms}", "INFO", "1", "VOTA", text, "A", f"/d/2_{uf}/{log}_new.csv") for uf, log, day, hms, text in EVENTS + named]
    spark.createDataFrame(raw, RAW_LOG).write.parquet(f"{folder}/machine_logs.parquet")
    return folder


EXPECTED = {
    "machine_vote_stats": {
        ("SP", A, FIRST, 3, 46.666667, 50.0, 30.0, 60.0), ("SP", B, FIRST, 1, 100.0, 100.0, 100.0, 100.0), ("SP", B, SECOND, 1, 20.0, 20.0, 20.0, 20.0),
        ("SP", C, FIRST, 1, 60.0, 60.0, 60.0, 60.0), ("RJ", D, FIRST, 1, 10.0, 10.0, 10.0, 10.0),
    },
    "state_vote_stats": {("SP", 6, 3, 53.333333), ("RJ", 1, 1, 10.0)},
    "hourly_vote_throughput": {("SP", FIRST, 8, 4, 62.5), ("SP", FIRST, 10, 1, 50.0), ("SP", SECOND, 8, 1, 20.0), ("RJ", FIRST, 12, 1, 10.0)},
    "hourly_vote_time": {
        ("SP", FIRST, 8, 4, 62.5, 100.0), ("SP", FIRST, 9, 1, 50.0, 50.0), ("SP", SECOND, 8, 1, 20.0, 20.0), ("RJ", FIRST, 12, 1, 10.0, 10.0)
    },
    "voter_wait_gaps": {("SP", A, FIRST, 2, 3550.0, 7070.0)},
    "vote_step_durations": {("SP", "0001", 2, 15.0, 15.0, 15.0)},
    "biometric_share_by_zone": {("SP", "0001", 5, 1, 1, 0.2), ("SP", "0002", 1, 0, 0, 0.0), ("RJ", "0001", 1, 0, 0, 0.0)},
    "fingerprint_retries": {(2, 1), (0, 6)},
    "abandoned_votes_by_zone": {("SP", "0001", 6, 1), ("SP", "0002", 1, 0), ("RJ", "0001", 1, 0)},
    "repeat_election_zones": {("SP", "0001", 1, 1, 20.0)},
    "zone_rank_within_state": {("SP", "0001", 52.0, 5, 2), ("SP", "0002", 60.0, 1, 1), ("RJ", "0001", 10.0, 1, 1)},
    "vote_time_by_authorisation": {("SP", "0001", 5, 1, 30.0, 1, 60.0), ("SP", "0002", 1, 0, None, 0, None), ("RJ", "0001", 1, 0, None, 0, None)},
    "section_load_curve": {
        ("SP", "0001", A, FIRST, at(FIRST, "08:00:00"), 2, 2), ("SP", "0001", A, FIRST, at(FIRST, "10:00:00"), 1, 3), ("SP", "0001", B, FIRST, at(FIRST, "08:00:00"), 1, 1),
        ("SP", "0001", B, SECOND, at(SECOND, "08:00:00"), 1, 1), ("SP", "0002", C, FIRST, at(FIRST, "08:00:00"), 1, 1), ("RJ", "0001", D, FIRST, at(FIRST, "12:00:00"), 1, 1),
    },
    "machine_model_vote_stats": {("UE2020", 2, 4, 50.0), ("UE2015", 1, 2, 60.0), (None, 1, 1, 10.0)},
    "authorisation_by_model": {("UE2020", 2, 4, 1, 0.25, 0.5), ("UE2015", 1, 2, 0, 0.0, 0.0), (None, 1, 1, 0, 0.0, 0.0)},
}


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    rows = getattr(jobs, name)(spark, root).collect()
    assert len(rows) == len(EXPECTED[name]) and {rounded(r) for r in rows} == EXPECTED[name]


def test_slowest_machines_in_order(spark, root):
    found = [rounded(r) for r in jobs.slowest_machines(spark, root).collect()]
    assert found == [("SP", B, "0001", 60.0, 2), ("SP", C, "0002", 60.0, 1), ("SP", A, "0001", 46.666667, 3), ("RJ", D, "0001", 10.0, 1)]
