import hashlib
import random

from pyspark.sql import functions as F

from ballotlog.llm.fingerprints import likeness, with_fingerprint
from ballotlog.llm.queries import edit_fingerprints


def near(spark, a, b):
    docs = spark.createDataFrame([(a, b)], "text string, other string")
    both = with_fingerprint(with_fingerprint(docs), "other", "second")
    return both.select(likeness(F.col("fingerprint"), F.col("second"))).first()[0]


def test_likeness_follows_content_and_order(spark):
    words = [f"w{i}" for i in random.Random(5).sample(range(9999), 900)]
    text = " ".join(words)
    assert near(spark, text, text) == 1
    assert near(spark, text, text.replace("w", "x")) == 0
    edited = near(spark, text, " ".join([*words[:450], *words[449::-1]]))
    small = near(spark, text, " ".join([*words[:450], "new", *words[450:]]))
    assert edited < 0.6 < small
    moved = near(spark, text, " ".join(words[450:] + words[:450]))
    assert moved < 0.75  # the same k-mers, but in another order


def test_repeats_count(spark):
    assert near(spark, "a b c " * 40, "a b c " * 20) < 1


def test_short_null_and_long_texts(spark):
    assert near(spark, None, " \n") == 1
    assert near(spark, "one", "one") == 1
    assert near(spark, "one", None) == 0
    assert near(spark, "la " * 50000, "la " * 50000) == 1


def test_next_document_in_descending_order(spark, tmp_path):
    texts = {i: f"text {i} " * (i % 7) for i in range(0, 400, 3)}
    rows = [(i, t or None, 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in edit_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    assert len(found) == len(order)
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert found[i].n_chars == len(texts[i])
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
