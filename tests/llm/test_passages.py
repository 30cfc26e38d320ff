import json
import os
import random
import subprocess
import sys
from pathlib import Path

from ballotlog.llm import passages
from ballotlog.llm.passages import repeated_passages, without_repeated_passages


def brute_force(rows, size):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i : i + size])
            if run in seen:
                gone.update(range(i, i + size))
            seen.add(run)
        out.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


def test_removed_words_equal_brute_force(spark):
    rng = random.Random(4)
    passages = [" ".join(f"p{rng.randrange(500)}" for _ in range(n)) for n in (19, 20, 21, 45, 130)]
    rows = [(900, None), (901, ""), (902, "one"), (903, "la " * 70), (904, "la x " * 19)]
    for i in rng.sample(range(800), 90):
        parts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(25))) for _ in range(4)]
        rows.append((i, "\n".join(x for p in parts for x in (p, rng.choice([*passages, ""])))))
    rows += [(i + 1000, rows[i][1]) for i in range(5, 40)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, name string")
    found = sorted(tuple(r) for r in without_repeated_passages(docs).collect())
    assert found == brute_force(rows, 20)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "a b")], "doc_id long, text string")
    found = [(r.doc_id, r.n_removed) for r in without_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == [(3, 0), (3, 0), (None, 0), (None, 30)]
    assert without_repeated_passages(docs.limit(0)).collect() == []


def test_factors_name_their_sources(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    mixed = " ".join(["new", *a.split()[10:40], *b.split()[5:30], "end"])
    docs = spark.createDataFrame([(1, a), (2, f"{b} x"), (3, mixed), (None, mixed), (5, None)], "doc_id long, text string")
    found = {tuple(r) for r in repeated_passages(docs).collect()}
    assert found == {(3, 1, 31, 1, 10), (3, 31, 56, 2, 5), (None, 0, 57, 3, 0)}


def test_frequent_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 5)
    rng = random.Random(6)
    often, seldom = (" ".join(f"{x}{i}" for i in range(50)) for x in "ab")
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(9)) + f" {often} " + (seldom if i % 7 == 3 else "")) for i in range(25)]
    rows += [(30, "la " * 60), (31, f"{seldom} {often}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in without_repeated_passages(docs).collect()) == brute_force(rows, 20)


PAIRS = """
import sys
from ballotlog.llm.passages import without_repeated_passages
from ballotlog.session import build_session
log = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + sys.argv[1], "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
spark = build_session("local[2]", "pairs", {**log, "spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1"})
rows = [(i, f"start{i} " + " ".join(f"{i // 2}x{k}" for k in range(500))) for i in range(300)]
assert without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 500").count() == 150
spark.stop()
"""


def test_windows_are_shuffled_once(tmp_path):
    root = str(Path(passages.__file__).parents[2])
    subprocess.run([sys.executable, "-c", PAIRS, str(tmp_path)], check=True, cwd=tmp_path, env={**os.environ, "PYTHONPATH": root}, timeout=300)
    events = [json.loads(line) for file in tmp_path.iterdir() if file.is_file() for line in file.open()]
    written = [e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    windows = 300 * 481
    assert windows < sum(written) < 2 * windows
