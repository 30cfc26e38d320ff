"""Corpus jobs over a folder's ``documents`` table, one row per document unless said otherwise.

Each job runs an operator of this package over every whole text and returns
digests of its results. Rank files come from ``tokenizer_dir``, by default the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlog.llm import bpe, exact, language, mixing, packing, secrets, toxicity
from ballotlog.llm.fingerprints import likeness, with_fingerprint
from ballotlog.llm.lines import without_repeated_runs
from ballotlog.llm.near import near_duplicates
from ballotlog.llm.neighbours import in_descending_ranges
from ballotlog.llm.passages import without_repeated_passages
from ballotlog.llm.storage import saved


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text and decode it again: token count and digests of ids and decoded bytes."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(documents(spark, root), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place."""
    pieces = packing.token_pieces(documents(spark, root), vocabulary("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half is taken from the next document.

    Gives the likeness of each document to its edited copy and to the next
    document, by descending id.
    """
    docs = documents(spark, root).withColumn("text", F.coalesce("text", F.lit("")))
    rows, order = in_descending_ranges(docs)
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(following, int(n_chars div 2)))")
    rows = (
        rows.withColumn("following", F.lead("text").over(order))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.coalesce(edited, F.lit("")))
    )
    marked = with_fingerprint(with_fingerprint(rows), "edited", "edited_fingerprint")
    return (
        marked.withColumn("edited_sha256", F.sha2("edited", 256))
        .drop("text", "following", "edited")
        .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .where("not borrowed")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.array_join("fingerprint", " ").alias("fingerprint"),
            F.array_join("edited_fingerprint", " ").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def content_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents of identical text; of each group the one with the largest id stays."""
    return exact.content_groups(documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text: counts by fixed pattern, a digest of their spans, and all spans found."""
    found = secrets.with_secrets(documents(spark, root))
    counts = [
        F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(secrets.KINDS[:3])
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.described(F.col("base")), 256).alias("base_sha256"),
        secrets.described(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every text for toxicity; a third of the documents, by a checksum of their id, is never learned from."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(docs, labels)
    scored = toxicity.with_toxicity(docs, model, score="score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every text; a quarter of the documents, by a checksum of their id, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model, score="score")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents linked by near-equal texts; the one with the smallest id stays."""
    return near_duplicates(documents(spark, root))


def line_runs_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines and runs of lines that occur earlier, and how many lines went."""
    return without_repeated_runs(documents(spark, root), single=True)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Remove runs of 20 words that start earlier in the corpus: word counts and a digest of what is left."""
    kept = without_repeated_passages(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source: how many words of each are taken, repeats counted.

    Documents labelled good are four times as likely to be in a part epoch as
    those labelled bad; the others lie between.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    rated = saved(docs.join(labels, "doc_id", "left").withColumn("quality", quality), "rated-documents")
    return mixing.with_taken(rated, quality="quality").select("doc_id", "size", "source_size", "target", "taken")
