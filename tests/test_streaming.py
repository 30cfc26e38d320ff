"""Streams give the batch result whatever the split into files, arrival order and restarts."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from ballotlog.operators import events as ev
from ballotlog.operators import sessions as ss
from ballotlog.session import fresh_folder
from ballotlog.streaming import isolate as si
from ballotlog.streaming import stats as st


def _split(pdf: pd.DataFrame, folder, parts: int, order=None):
    folder.mkdir(parents=True, exist_ok=True)
    idx = list(range(parts)) if order is None else order
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    return [(folder / f"part-{n:03d}.parquet", chunks[i]) for n, i in enumerate(idx)]


def test_isolation_restart_neither_loses_nor_duplicates(spark, odd, tmp_path):
    raw = pd.read_parquet(f"{odd}/machine_logs.parquet")
    files = _split(raw, tmp_path / "in", 3)
    folder = fresh_folder(spark, "stream-test")
    sink, ckpt = f"{folder}/table", f"{folder}/ckpt"
    for i, (path, chunk) in enumerate(files):
        chunk.to_parquet(path)
        q = si.start_isolation(si.read_raw_stream(spark, str(tmp_path / "in")), sink, ckpt, available_now=True)
        q.awaitTermination()
        if i == 1:
            again = si.start_isolation(si.read_raw_stream(spark, str(tmp_path / "in")), sink, ckpt, available_now=True)
            again.awaitTermination()
    got = Counter(tuple(r) for r in si.read_isolated(spark, sink).collect())
    expected = Counter(tuple(r) for r in ev.isolate(spark.read.parquet(f"{odd}/machine_logs.parquet")).collect())
    assert got == expected


def test_zone_stats_ignore_arrival_order(spark, odd, tmp_path):
    events = pd.read_parquet(f"{odd}/isolated_events.parquet").sort_values("event_timestamp", ascending=False)
    files = _split(events, tmp_path / "in", 4, order=[3, 1, 0, 2])
    folder = fresh_folder(spark, "stream-zone-test")
    for path, chunk in files:
        chunk.to_parquet(path)
        q = st.start_zone_stats(st.read_isolated_stream(spark, str(tmp_path / "in")), f"{folder}/t", f"{folder}/c", available_now=True)
        q.awaitTermination()
    got = {(r.uf, r.zone_code): (round(r.avg_vote_seconds, 6), r.vote_count) for r in st.zone_stats_from_table(spark, f"{folder}/t").collect()}
    batch = ss.zone_stats(ss.vote_durations(spark.read.parquet(f"{odd}/isolated_events.parquet"), grain="machine"))
    assert got == {(r.uf, r.zone_code): (round(r.avg_vote_seconds, 6), r.vote_count) for r in batch.collect()}


def test_hourly_counts_count_late_rows(spark, odd, tmp_path):
    raw = pd.read_parquet(f"{odd}/machine_logs.parquet")
    late_first = raw.sort_values("column0", ascending=False, na_position="first")
    files = _split(late_first, tmp_path / "in", 3)
    folder = fresh_folder(spark, "stream-hour-test")
    for path, chunk in files:
        chunk.to_parquet(path)
        q = st.start_hourly_counts(si.read_raw_stream(spark, str(tmp_path / "in")), f"{folder}/t", f"{folder}/c", available_now=True)
        q.awaitTermination()
    got = Counter(tuple(r) for r in st.hourly_counts_from_table(spark, f"{folder}/t").collect())
    expected = Counter(tuple(r) for r in st.hourly_counts_stream(spark.read.parquet(f"{odd}/machine_logs.parquet")).collect())
    assert got == expected


def test_replayed_batch_is_counted_once(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([("SP", 1, 5), ("RJ", 1, 2)], "uf string, window_start int, event_count int")
    later = spark.createDataFrame([("SP", 1, 9)], "uf string, window_start int, event_count int")
    st.append_batch(first, 0, table)
    st.append_batch(later, 1, table)
    st.append_batch(later, 1, table)
    got = sorted(tuple(r) for r in st.hourly_counts_from_table(spark, table).collect())
    assert got == [("RJ", 1, 2), ("SP", 1, 9)]


def test_compaction_keeps_the_latest_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    for batch in range(7):
        rows = [("SP", 1, batch), (f"S{batch}", 1, 1)]
        st.keep_batch(spark.createDataFrame(rows, "uf string, window_start int, event_count int"), batch, table, st.HOURLY_KEY, compact_every=3)
    assert len(list((tmp_path / "t" / "snapshots").glob("*/_SUCCESS"))) == 2
    expected = [(f"S{i}", 1, 1) for i in range(7)] + [("SP", 1, 6)]
    assert sorted(tuple(r) for r in st.hourly_counts_from_table(spark, table).collect()) == expected
    # Batches before the last snapshot are not read again.
    plan = st.hourly_counts_from_table(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan
