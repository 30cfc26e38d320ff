from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ballotlog.llm.mixing import copies, with_taken, word_count
from ballotlog.llm.queries import mixed_sources


def targets(sizes, weights, most, total):
    """Share out, cut at the limit, and share the rest again, until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        found = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if found[s] > most * sizes[s]}
        if not above:
            return found | {s: most * sizes[s] for s in full}
        full |= above


def test_sources_meet_their_targets(spark):
    rows = [(i, [None, "a", "b", "É", "z"][i % 5] if i % 50 else "small", i % 90, "x") for i in range(4000)]
    rows += [(9999, "small", None, "x"), (None, "a", 5, "x"), (None, "a", 5, "x"), (9998, "none", 0, "x"), (9997, "none", -4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, `row` string").repartition(5)
    found = with_taken(docs).collect()
    assert len(found) == len(rows) and found[0]["row"] == "x"
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        size = max(r["size"] or 0, 0)
        sizes[r.source] += size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * size
    expected = targets(sizes, (5, 2, 1), 3, sum(sizes.values()))
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert any(taken[s] == 3 * sizes[s] for s in sizes if sizes[s])
    again = with_taken(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_quality_steers_the_part_epoch(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"), (F.col("id") % 2 * 3 + 1).alias("quality"))
    taken = with_taken(docs, share=0.3, quality="quality").groupBy("quality").agg(F.sum("taken")).collect()
    assert sum(n for _, n in taken) == 18_000
    low, high = (dict(taken)[q] for q in (1, 4))
    assert high > 2.5 * low


def test_copies_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(1, "a b\tc"), (2, "d  e"), (3, None), (4, "f")], "doc_id long, text string")
    mixed = docs.withColumn("size", word_count(F.col("text"))).withColumn("taken", F.expr("int(element_at(array(7, 2, 0, 0), int(doc_id)))"))
    found = sorted((r.doc_id, r["copy"], r.text) for r in copies(mixed).collect())
    assert found == [(1, 1, "a b\tc"), (1, 2, "a b\tc"), (1, 3, "a"), (2, 1, "d  e")]


def test_documents_without_rows_or_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, None), (2, "s", ""), (3, "s", "one two")], "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {(r.doc_id, r.size, r.taken) for r in mixed_sources(spark, str(tmp_path)).collect()} == {(1, 0, 0), (2, 0, 0), (3, 2, 2)}
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert with_taken(empty).collect() == []
