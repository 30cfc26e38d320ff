"""Re-sent logs: replaced in a bucketed table, and their effect on the ranking."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ballotlog.operators import sessions as ss
from ballotlog.operators.events import isolate
from ballotlog.operators.ranks import with_place
from ballotlog.operators.upsert import ranking_changes, upsert_files
from ballotlog.plans import jobs, vote_table
from ballotlog.profile import END_MARKER, START_MARKER
from ballotlog.schema import RAW_LOG
from ballotlog.sources import buckets
from ballotlog.sources.tables import write_partitioned


def rows(*files, text="old"):
    """Made-up rows: two for each file."""
    return [(str(i), text, None, "", "m", "e", path) for path in files for i in range(2)]


def stored_files(table):
    return {str(p) for p in Path(table).rglob("*.parquet")}


def test_upsert_rewrites_only_the_buckets_of_its_files(spark, tmp_path):
    table = str(tmp_path / "table")
    names = [f"/d/2_SP/log{i}_new.csv" for i in range(40)]
    current = spark.createDataFrame(rows(*names), RAW_LOG)
    buckets.create(current, table, 16)
    batch = spark.createDataFrame(rows("C:\\x\\2_SP\\log7_new.csv", "/d/2_RJ/new_new.csv", text="sent"), RAW_LOG)
    before = buckets.last_entry(spark, table)
    buckets.upsert(batch, table)
    after = buckets.last_entry(spark, table)
    changed = {b for b in after["versions"] if after["versions"][b] != before["versions"].get(b)}
    assert 1 <= len(changed) <= 2
    expected = Counter(map(tuple, upsert_files(current, batch).collect()))
    assert Counter(map(tuple, buckets.read(spark, table).collect())) == expected

    files = stored_files(table)
    buckets.upsert(batch.repartition(3), table)
    assert stored_files(table) == files

    # A run that stopped before its manifest entry leaves nothing that counts.
    write_partitioned(batch.withColumn("bucket", F.lit(3)), f"{table}/data/version=stopped", ["bucket"])
    assert Counter(map(tuple, buckets.read(spark, table).collect())) == expected
    older = spark.createDataFrame(rows(names[7]), RAW_LOG)
    for part in (older, batch):
        buckets.upsert(part, table)
    assert Counter(map(tuple, buckets.read(spark, table).collect())) == expected


def test_places_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit("x").alias("place_of"))
    placed = with_place(df.repartition(9), [F.desc("v")]).collect()
    assert sorted((r.place, r.v) for r in placed) == [(i + 1, 999 - i) for i in range(1000)]
    assert with_place(df.limit(0), [F.desc("v")]).collect() == []


def test_ranking_changes_of_made_up_zones(spark):
    stats = "uf string, zone_code string, avg_vote_seconds double, vote_count long"
    before = spark.createDataFrame([("SP", "1", 50.0, 3), ("SP", "2", 40.0, 1), ("AC", "9", 40.0, 2)], stats)
    after = spark.createDataFrame([("SP", "1", 30.0, 4), ("AC", "9", 40.0, 2), ("RJ", "5", 99.0, 1)], stats)
    found = {tuple(r) for r in ranking_changes(before, after).collect()}
    assert found == {
        ("SP", "1", 50.0, 30.0, 3, 4, 1, 3), ("SP", "2", 40.0, None, 1, 0, 3, None),
        ("AC", "9", 40.0, 40.0, 2, 2, 2, 2), ("RJ", "5", None, 99.0, 0, 1, None, 1),
    }


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_ranking_changes_follow_the_ranking(spark, request, folder):
    root = request.getfixturevalue(folder)
    logs, resent = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("machine_logs", "resent_logs"))
    found = jobs.zone_ranking_changes(spark, root).collect()
    for version, raw in (("before", logs), ("after", upsert_files(logs, resent))):
        order = [(r.uf, r.zone_code, r.vote_count) for r in ss.slowest_zones(isolate(raw), k=10_000).collect()]
        ranked = sorted((r for r in found if r[f"rank_{version}"]), key=lambda r: r[f"rank_{version}"])
        assert [(r.uf, r.zone_code, r[f"votes_{version}"]) for r in ranked] == order
        assert [r[f"rank_{version}"] for r in ranked] == list(range(1, len(order) + 1))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_refreshed_votes_equal_those_of_the_merged_log(spark, request, folder):
    root = request.getfixturevalue(folder)
    logs, resent = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("machine_logs", "resent_logs"))
    expected = Counter(map(tuple, vote_table.votes_of_logs(upsert_files(logs, resent)).collect()))
    assert Counter(map(tuple, jobs.refresh_vote_table(spark, root).collect())) == expected
    measured = {(r.uf, r.event_date, r.zone_code, r.filename, r.vote_id) for r in ss.vote_durations(isolate(upsert_files(logs, resent)), grain="machine").collect()}
    assert measured == {v[:5] for v in expected if v[8]}


def test_refresh_works_out_only_resent_logs_and_once(spark, tmp_path):
    def log(name, end):
        # A made-up log of one vote.
        texts = [("08:00:00", START_MARKER), ("08:00:05", "Solicita digital"), (f"08:00:{end}", END_MARKER)]
        return [(f"27/10/2024 {hms}", "INFO", "1", "VOTA", text, "A", f"/d/2_SP/{name}_new.csv") for hms, text in texts]

    target = str(tmp_path / "votes")
    names = [f"o100010001{i:04d}-" for i in range(20)]
    vote_table.store(spark.createDataFrame([r for n in names for r in log(n, 30)], RAW_LOG), target)
    before = buckets.last_entry(spark, f"{target}/votes")["versions"]
    sent = spark.createDataFrame(log(names[4], 50) + log("o1000100019999-", 20), RAW_LOG)
    for _ in range(2):
        vote_table.refresh(sent, target)
        found = {r.filename: (r.duration_seconds, r.fingerprint_requests) for r in vote_table.read(spark, target).collect()}
        assert found == {n: (30.0, 1) for n in names} | {names[4]: (50.0, 1), "o1000100019999-": (20.0, 1)}
        after = buckets.last_entry(spark, f"{target}/votes")
        assert after["number"] == 1 and sum(before.get(b) != v for b, v in after["versions"].items()) <= 2
