"""Table I/O: CSV round trips, atomic replacement and idempotent upserts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ballotlog.operators.upsert import upsert_files
from ballotlog.plans import jobs
from ballotlog.schema import ISOLATED_EVENTS, RAW_LOG
from ballotlog.session import broadcast_if_small, fresh_folder
from ballotlog.sources.tables import read_csv_table, replace_table, write_csv_table

TS = dt.datetime(2024, 10, 27, 8, 0, 0)
# Made-up rows whose text needs quoting, escaping or null handling.
AWKWARD = [
    (TS, TS.date(), "INFO", None, "", 'a "q"\tb', " lead ", "o1-", "10001", "0002", "0003", "SP"),
    (TS, TS.date(), "INFO", "x", "y", "line1\nline2", "cr\rhere", "o1-", "10001", "0002", "0003", "SP"),
    (None, None, "\\N", "null", "NULL", ",", '"', "o1-", "10001", "0002", "0003", ""),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(AWKWARD, ISOLATED_EVENTS)
    path = fresh_folder(spark, "csv-test")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, ISOLATED_EVENTS)
    assert back.schema == ISOLATED_EVENTS
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_one_large_csv_is_read_by_many_tasks(spark):
    path = fresh_folder(spark, "csv-test")
    write_csv_table(spark.range(50_000).selectExpr("id", "'some text' text").coalesce(1), path)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, parts = (read_csv_table(spark, path, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < parts.rdd.getNumPartitions()
        assert parts.agg({"id": "sum"}).first()[0] == 50_000 * 49_999 // 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_loading_events_twice_doubles_them(spark, tiny):
    once = jobs.load_event_table(spark, tiny, "events_loaded_twice").count()
    assert once > 0 and jobs.load_event_table(spark, tiny, "events_loaded_twice").count() == 2 * once


def test_reading_a_missing_csv_raises(spark):
    with pytest.raises(Exception):
        read_csv_table(spark, fresh_folder(spark, "missing"), ISOLATED_EVENTS).collect()


def test_replace_table_swaps_versions(spark):
    folder = fresh_folder(spark, "replace-test")
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    second = spark.createDataFrame([("b", 2), ("c", 3)], "k string, v int")
    replace_table(spark, first, "replace_test_table", folder)
    assert [tuple(r) for r in spark.table("replace_test_table").collect()] == [("a", 1)]
    replace_table(spark, second, "replace_test_table", folder)
    assert sorted(tuple(r) for r in spark.table("replace_test_table").collect()) == [("b", 2), ("c", 3)]


def test_upsert_replaces_whole_files_and_is_idempotent(spark):
    # Made-up logs: file A is re-sent under another prefix and separator style.
    current = spark.createDataFrame(
        [
            ("1", "a", "a", "a", "a", "a", "C:\\x\\2_SP\\A_new.csv"),
            ("2", "a", "a", "a", "a", "a", "C:\\x\\2_SP\\A_new.csv"),
            ("3", "b", "b", "b", "b", "b", "/d/2_SP/B_new.csv"),
            ("3", "b", "b", "b", "b", "b", "/d/2_SP/B_new.csv"),
        ],
        RAW_LOG,
    )
    batch = spark.createDataFrame(
        [("9", "a", "a", "a", "a", "a", "/other/2_SP/A_new.csv"), ("7", "c", "c", "c", "c", "c", "/d/2_RJ/C_new.csv")],
        RAW_LOG,
    )
    once = upsert_files(current, batch)
    twice = upsert_files(once, batch)
    expected = Counter(
        [
            ("3", "b", "b", "b", "b", "b", "/d/2_SP/B_new.csv"),
            ("3", "b", "b", "b", "b", "b", "/d/2_SP/B_new.csv"),
            ("9", "a", "a", "a", "a", "a", "/other/2_SP/A_new.csv"),
            ("7", "c", "c", "c", "c", "c", "/d/2_RJ/C_new.csv"),
        ]
    )
    assert Counter(map(tuple, once.collect())) == expected
    assert Counter(map(tuple, twice.collect())) == expected


def _joins_by_broadcast(spark, small_side) -> bool:
    big = spark.range(1000).selectExpr("cast(id % 7 as string) as k")
    plan = big.join(small_side, "k")._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"),
    [(10, 1 << 20, True), (2, 1 << 20, False), (10, 4, False)],
)
def test_broadcast_only_within_row_and_byte_bounds(spark, max_rows, max_bytes, expected):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        side = spark.createDataFrame([("1", 1), ("2", 2), ("3", None)], "k string, v int")
        assert _joins_by_broadcast(spark, broadcast_if_small(side, max_rows, max_bytes)) is expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
