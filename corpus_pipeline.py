"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the one before
it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlog.llm import language, packing, secrets
from ballotlog.llm.lines import without_repeated_runs
from ballotlog.llm.near import near_duplicates
from ballotlog.llm.queries import vocabulary
from ballotlog.llm.storage import saved


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all columns but the text in one, so no name can clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _together(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now and ``changed`` columns."""
    changed["text"] = F.col("text")
    return found.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def readable_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its predicted language; those without one, such as null and empty texts, go."""
    found = language.with_language(_apart(docs), language.train(docs))
    return _together(found.where("lang_pred != 'und'"), docs, lang=F.col("lang_pred"))


def without_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete repeated lines and runs of lines; documents of which only blank lines are left go.

    Null and blank texts that lose nothing stay, and repeated rows count as one document.
    """
    left = without_repeated_runs(_apart(docs), single=True).where(F.expr(r"n_removed = 0 or text rlike r'\S'"))
    return _together(left, docs, n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and empty texts stay, and so do all rows of an id that stays."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every text; all rows stay."""
    found = secrets.with_secrets(_apart(docs))
    found = found.withColumn("text", secrets.masked(F.col("text"), F.col("spans")))
    return _together(found, docs, n_chars=F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens; a null or empty text is one end token."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces)


STAGES = [
    ("language", readable_documents),
    ("lines", without_line_copies),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
