import random

import corpus_pipeline
from ballotlog.llm.lines import without_repeated_runs
from ballotlog.llm.queries import line_runs_removed


def brute_force(rows, least):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - least + 1):
            run = tuple(lines[i : i + least])
            if run in seen:
                gone.update(range(i, i + least))
            seen.add(run)
        out.append((doc_id, "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return out


def test_later_copies_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "", "long line"], k=rng.randrange(1, 12)))) for i in range(60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, at string")
    for least in (1, 2, 3, 5):
        found = without_repeated_runs(docs, least).collect()
        assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == brute_force(rows, least)
        assert {r["at"] for r in found} == {"x"}


def test_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a\nb"), (3, "a\nb"), (None, "a\nb\nc")], "doc_id long, text string")
    found = without_repeated_runs(docs).collect()
    assert sorted((r.doc_id or 9, r.text) for r in found if r.text is not None) == [(2, ""), (3, "a\nb"), (3, "a\nb"), (9, "c")]
    assert without_repeated_runs(docs.limit(0)).collect() == []


def test_single_lines_are_runs_but_blank_ones_are_not(spark, tmp_path):
    texts = ["shared\n\none", "two\n\nshared\n \nthree", "four\n\nfive\n\nsix", "one\n\n\ntwo", "seven\n\nfive\n\nsix"]
    rows = [(i, t, len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    left = {0: "shared\n\none", 1: "two\n\n \nthree", 2: "four\n\nfive\n\nsix", 3: "\n", 4: "seven"}
    found = line_runs_removed(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {i: (t, texts[i].count("\n") - t.count("\n")) for i, t in left.items()}
    stage = corpus_pipeline.without_line_copies(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert {r.doc_id: r.text for r in stage.collect()} == {i: t for i, t in left.items() if t.strip()}


def test_a_long_copied_run_goes_whole(spark):
    block = [f"line {i % 97} of {i}" for i in range(700)]
    rows = [(1, block), (2, ["top", *block, "end"]), (3, [*block[100:333], "x", *block[90:340]]), (4, block)]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_runs(docs, 3).collect()}
    assert found == {1: ("\n".join(block), 0), 2: ("top\nend", 700), 3: ("x", 483), 4: ("", 700)}
