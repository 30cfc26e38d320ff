import hashlib

from pyspark.sql import functions as F

from ballotlog.llm.exact import content_groups


def test_groups_equal_brute_force(spark):
    texts = {i: ["same " * 9, "a", "a ", "", None, "A"][i % 6] for i in range(300)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, kept int")
    rows = content_groups(docs).collect()
    assert len(rows) == 300
    for r in rows:
        group = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_repeated_rows_and_null_ids_leave_one(spark):
    docs = spark.createDataFrame([(5, "x"), (5, "x"), (None, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    rows = content_groups(docs).collect()
    assert sorted((r.keep_id is None, r.group_size, r.kept) for r in rows) == [(False, 3, False), (False, 3, False), (False, 3, True), (True, 2, False), (True, 2, True)]


def test_normalised_content(spark):
    docs = spark.createDataFrame([(1, "Ab"), (2, "aB")], "doc_id long, text string")
    assert {r.keep_id for r in content_groups(docs, normalised=F.lower("text")).collect()} == {2}
    assert content_groups(docs.limit(0)).collect() == []
