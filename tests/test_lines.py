"""Line validation and consolidation against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from ballotlog.functions.timestamps import parse_event_time
from ballotlog.plans import jobs
from ballotlog.profile import STATES
from ballotlog.sources import lines as ln
from ballotlog.sources.tables import read_partitioned, write_partitioned

STATE_FOLDERS = {f"2_{uf}" for uf in STATES}


def split_path(path: str) -> tuple[str, str]:
    parts = path.replace("\\", "/").split("/")
    return (parts[-2] if len(parts) > 1 else ""), parts[-1]


def fields(line: str):
    rows = list(csv.reader([line], delimiter="\t")) if line else []
    return rows[0] if rows and len(rows[0]) == 6 else None


def expected_tables(root: str):
    lines = pd.read_parquet(Path(root) / "log_lines.parquet")
    consolidated, events, rejected, widths = Counter(), Counter(), Counter(), {}
    for path, line_no, line in lines.itertuples(index=False):
        folder, name = split_path(path)
        f = fields(line)
        if folder.startswith("2_") and name.endswith("_new.csv") and f is not None:
            consolidated[tuple(x if x != "" else None for x in f) + (path,)] += 1
        if folder in STATE_FOLDERS and name.endswith(".csv"):
            ok, bad = widths.get(path, (0, 0))
            if f is not None:
                events[tuple(f) + (name,)] += 1
                widths[path] = (ok + 1, bad)
            else:
                rejected[(path, int(line_no), line, name)] += 1
                widths[path] = (ok, bad + 1)
    return consolidated, events, rejected, widths


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_line_jobs_match_python_csv(spark, request, folder):
    root = request.getfixturevalue(folder)
    consolidated, events, rejected, widths = expected_tables(root)
    lines = spark.read.parquet(f"{root}/log_lines.parquet")
    assert Counter(tuple(r) for r in ln.consolidate(lines).collect()) == consolidated
    assert Counter(tuple(r) for r in ln.event_rows(lines).collect()) == events
    assert Counter(tuple(r) for r in ln.rejected_lines(lines).collect()) == rejected
    assert {r.path: (r.valid_count, r.rejected_count) for r in ln.record_width_report(lines).collect()} == widths


def test_accepted_and_rejected_partition_the_chosen_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    chosen = lines.filter(ln.state_folder_files(lines["path"]))
    assert ln.event_rows(lines).count() + ln.rejected_lines(lines).count() == chosen.count()


def test_widths_and_quotes(spark):
    # Made-up lines covering every width rule; "→" in the names stands for a tab.
    rows = [
        ("/d/2_SP/a.csv", 1, "1\t2\t3\t4\t5\t6"),
        ("/d/2_SP/a.csv", 2, "1\t2\t3\t4\t5\t"),
        ("/d/2_SP/a.csv", 3, '1\t2\t3\t4\t"x\ty"\t6'),
        ("/d/2_SP/a.csv", 4, '1\t2\t3\t4\t"x""y"\t6'),
        ("/d/2_SP/a.csv", 5, "1\t2\t3\t4\t5"),
        ("/d/2_SP/a.csv", 6, "1\t2\t3\t4\t5\t6\t7"),
        ("/d/2_SP/a.csv", 7, ""),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = sorted(tuple(r)[:6] for r in ln.event_rows(lines).collect())
    assert got == sorted(
        [("1", "2", "3", "4", "5", "6"), ("1", "2", "3", "4", "5", ""), ("1", "2", "3", "4", "x\ty", "6"),
         ("1", "2", "3", "4", 'x"y', "6")]
    )
    assert sorted(r.line_no for r in ln.rejected_lines(lines).collect()) == [5, 6, 7]


def test_load_twice_doubles_rows(spark, tiny):
    from ballotlog.schema import EVENT_TABLE
    from ballotlog.session import fresh_folder
    from ballotlog.sources.tables import append_rows

    lines = spark.read.parquet(f"{tiny}/log_lines.parquet")
    rows = ln.event_rows(lines)
    folder = fresh_folder(spark, "append-test")
    append_rows(spark, rows, "events_append_test", folder, EVENT_TABLE)
    append_rows(spark, rows, "events_append_test", folder, EVENT_TABLE)
    assert spark.table("events_append_test").count() == 2 * rows.count()


def test_consolidate_job_round_trips_csv(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/log_lines.parquet")
    expected = Counter(tuple(r) for r in ln.consolidate(lines).collect())
    assert Counter(tuple(r) for r in jobs.consolidate_logs(spark, tiny).collect()) == expected


def test_read_lines_from_files(spark, tmp_path):
    folder = tmp_path / "2_SP"
    folder.mkdir()
    (folder / "o1000100020003-_new.csv").write_text("a\tb\tc\td\te\tf\nbad\n", encoding="utf-8")
    (tmp_path / "2_RJ").mkdir()
    (tmp_path / "2_RJ" / "x.csv").write_text("", encoding="utf-8")
    got = ln.read_logs(spark, str(tmp_path)).collect()
    assert [tuple(r)[:6] for r in got] == [("a", "b", "c", "d", "e", "f")]
    assert got[0].filename.endswith("2_SP/o1000100020003-_new.csv")
    numbered = ln.read_state_logs(spark, str(tmp_path), states=("SP", "RJ", "MG")).collect()
    assert sorted((r.line_no, r.line) for r in numbered) == [(1, "a\tb\tc\td\te\tf"), (2, "bad")]
    assert ln.read_logs(spark, str(tmp_path / "missing")).count() == 0


def test_a_blank_last_line_is_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one\n\n")
    rows = ln.read_lines(spark, f"{tmp_path}/*.csv", line_numbers=True).collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "one"), (2, "")]


def test_a_time_ends_with_its_text(spark):
    times = spark.createDataFrame([("27/10/2024 08:00:00\n",), ("27/10/2024 08:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [True, False]


def test_an_empty_state_is_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), ("SP", 2)], "uf string, n int")
    write_partitioned(rows, f"{tmp_path}/t", ["uf"])
    assert sorted(r.uf for r in read_partitioned(spark, f"{tmp_path}/t", rows.schema).collect()) == ["", "SP"]
