"""Every stage of the corpus pipeline on odd rows, with columns named like those that operators add."""

import pytest

import corpus_pipeline

NAMES = ["_id", "_content", "_lines", "_found", "spans", "base", "n_removed", "lang_pred", "lang_score", "document", "a.b", "kept"]
WORDS = "the house with water that people have their world would think about night and".split()
# The key is made up for the test.
KEY = "token = AbCd1234EfGh5678"


def text(i):
    return " ".join(WORDS[(i * k) % len(WORDS)] + str(i) for k in range(1, 40))


ROWS = {
    1: text(1), 2: text(2) + "\n" + KEY, 3: text(3) + "\nshared line here", 4: text(4) + "\nshared line here",
    5: text(5), 6: text(5) + " more", 7: None, 8: "", 9: "12 %", 10: text(10) * 500,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, 0, *range(len(NAMES))) for i, t in [*ROWS.items(), (1, ROWS[1])]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` int" for n in NAMES))


KEPT = {
    "language": {i: t for i, t in ROWS.items() if i not in (7, 8, 9)},
    "lines": ROWS | {4: text(4)},
    "near duplicates": {i: t for i, t in ROWS.items() if i != 6},
    "secrets": ROWS | {2: text(2) + "\n[secret]"},
}


@pytest.mark.parametrize("name", KEPT)
def test_stage_keeps_columns_and_clean_rows(spark, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert {r.doc_id: r.text for r in rows} == KEPT[name]
    assert len(rows) == len(KEPT[name]) + 1
    assert all([r[n] for n in NAMES] == list(range(len(NAMES))) for r in rows)
    assert stage(spark, docs.limit(0), "").collect() == []


def test_packing_takes_every_document(spark, docs):
    found = dict(corpus_pipeline.STAGES)["packing"](spark, docs, "")
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(ROWS)
