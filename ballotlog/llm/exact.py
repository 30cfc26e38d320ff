"""Exact duplicates by content sort.

Sampled splitters range-partition the texts, an external sort puts equal ones
next to each other, and comparing neighbours finds the groups. The documents
of a group are first dealt into parts by id, so the copies of one text can
spread over many tasks; a second, narrow step joins the parts by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.storage import saved

PARTS = 64


def content_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", normalised: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when ``normalised`` (by default the text itself, null
    read as empty) is identical. The row with the largest id stays; a null id
    is smaller than any other, and of repeated rows exactly one stays. Other
    columns are not read.
    """
    content = F.col(f"`{text}`") if normalised is None else normalised
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(content, F.lit("")).alias("content"))
    # Splitters are samples of the sort key, so long texts enter it by their start and digest.
    key = ["start", "text_sha256", "part"]
    dealt = rows.select(
        "*",
        F.left("content", F.lit(32)).alias("start"),
        F.sha2("content", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
    )
    equal = Window.partitionBy(*key, "content")
    local = dealt.repartitionByRange(*key).select(
        "doc_id",
        "part",
        F.row_number().over(equal.orderBy(F.desc("doc_id"))).alias("place"),
        F.count(F.lit(1)).over(equal).alias("copies"),
        "text_sha256",
    )
    local = saved(local, "content-groups")
    groups = local.where("place = 1").groupBy("text_sha256").agg(F.max(F.struct("doc_id", "part")).alias("best"), F.sum("copies").alias("group_size"))
    return local.join(groups, "text_sha256").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("place") == 1) & F.struct("doc_id", "part").eqNullSafe(F.col("best"))).alias("kept"),
        "text_sha256",
    )
