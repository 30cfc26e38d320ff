"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates.

One hash deals a document's word shingles into bins and keeps each bin's
smallest; empty bins borrow from others, chosen by hashes of their numbers.
Documents that agree on a band of bins share a bucket. Each bucket is a star
around its hub, the member with the most company in all its buckets, and every
edge is confirmed on the full shingle sets. Where a star leaves its bucket in
several components, the overlaps with the hub bound what two other members can
share, and only pairs that could still be similar are compared as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.graph import components
from ballotlog.llm.storage import saved, text_batches
from ballotlog.llm.words import mix, shingle_sets

BANDS, ROWS = 40, 5
BINS = 256
TRIES = 48
_NUMBERS = np.arange(BINS, dtype=np.uint64)
_BORROW = np.array([mix(_NUMBERS + np.uint64(BINS * t + 1)) % np.uint64(BINS) for t in range(TRIES)], np.int64)
_PAIRS = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(BINS * TRIES + 1)).reshape(BINS, BINS)
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
_BAND = np.arange(BANDS, dtype=np.uint64)


def buckets(shingles: np.ndarray) -> np.ndarray:
    """The buckets of a sorted, non-empty set of shingle hashes, one for each band."""
    number = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    full = np.zeros(BINS, bool)
    full[number[first]] = True
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for borrow in _BORROW:
        if not len(empty):
            break
        source[empty] = borrow[empty]
        empty = empty[~full[source[empty]]]
    # Similar sets fill nearly the same bins, so the filled bin with the smallest hash is mostly the same one.
    filled = number[first]
    source[empty] = filled[_PAIRS[np.ix_(empty, filled)].argmin(axis=1)]
    smallest = np.zeros(BINS, np.uint64)
    smallest[number[first]] = shingles[first]
    signature = smallest[source][: BANDS * ROWS].reshape(BANDS, ROWS)
    return mix((signature * _FACTORS).sum(axis=1) + _BAND)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, found = [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            names.append(int(mix(shingles).sum().astype(np.int64)) if len(shingles) else 0)
            found.append(buckets(shingles).astype(np.int64) if len(shingles) else [])
        columns = [*batch.select(["doc_id", "content"]).columns, pa.array(sizes, "int64"), pa.array(names, "int64"), pa.array(found, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "n_shingles", "name", "buckets"])


def _own_shingles(nodes: DataFrame, width: int) -> DataFrame:
    """For each ``node``, how many of its shingles no other node's ``text`` has (``own``); none gives no row."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, found in zip(batch.column("node"), shingle_sets(batch.column("text"), width)):
                owner = pa.array(np.full(len(found), node.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([owner, pa.array(found.astype(np.int64))], ["node", "shingle"])

    found = nodes.select("node", "text").mapInArrow(shingles, "node long, shingle long")
    owners = found.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    return owners.groupBy("node").agg(F.count(F.lit(1)).alias("own"))


def _tested(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (hub, node) with the number of shingles that both have (``both``)."""

    @F.pandas_udf("long")
    def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(pd.concat([a, b], ignore_index=True))
        sets = list(shingle_sets(pa.array(distinct, pa.string()), width))
        sides = zip(codes[: len(a)], codes[len(a) :])
        return pd.Series([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in sides], dtype="int64")

    sides = pairs.join(texts.toDF("node", "b"), "node").join(texts.toDF("hub", "a"), "hub")
    return sides.select(*pairs.columns, overlap("a", "b").alias("both"))


def _untested(members: DataFrame, labels: DataFrame, texts: DataFrame, alike: Callable[[Column, Column], Column], width: int) -> DataFrame:
    """Pairs that share a bucket, are not yet in one component and could still be similar.

    Two nodes share at most the smaller of their overlaps with the hub, and
    the smaller of their other shingles that any second node has. Most pairs
    around a hub fail that bound without a look at their texts.
    """
    members = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = members.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    rest = saved(members.join(split.select("bucket"), "bucket"), "open-buckets")
    own = _own_shingles(texts.toDF("node", "text").join(rest.select("node").distinct(), "node"), width)
    rest = rest.where("node != hub").join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    rest = rest.where(alike(F.col("n") - F.col("own"), F.col("n")))
    rest = rest.withColumn("others", F.col("n") - F.col("both") - F.col("own")).withColumn("buckets", F.collect_list("bucket").over(Window.partitionBy("node")))
    rest = saved(rest.select("bucket", "node", "label", "n", "both", "others", "buckets"), "open-nodes")
    a, b = rest.alias("a"), rest.alias("b")
    most = F.least("a.both", "b.both") + F.least("a.others", "b.others")
    possible = (F.col("a.label") != F.col("b.label")) & alike(most, F.col("a.n") + F.col("b.n") - most)
    once = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node")) & possible & once)
    return pairs.select(F.col("a.node").alias("hub"), F.col("b.node").alias("node"), (F.col("a.n") + F.col("b.n")).alias("total"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.75, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles (A-Z as a-z; a shorter text is one shingle) is at
    least ``similarity``. ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the document with that id. Null and empty texts
    link with nothing; a null id counts as the smallest; repeated rows get
    the same result each. Other columns are not read.
    """
    text_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn("content", F.xxhash64("text"))
    fields = "doc_id long, content long, n_shingles long, name long, buckets array<long>"
    signed = saved(rows.mapInArrow(lambda batches: _signatures(batches, width), fields), "signatures")
    # Documents with the same set are one node, named by a hash of the set.
    owner = F.struct("doc_id", "content")
    nodes = signed.where("n_shingles > 0").groupBy("name").agg(F.min(owner).alias("owner"))
    entries = signed.join(nodes, "name").where(owner.eqNullSafe(F.col("owner"))).select(F.explode("buckets").alias("bucket"), F.col("name").alias("node"), F.col("n_shingles").alias("n"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    central = F.sum("size").over(Window.partitionBy("node"))
    members = saved(entries.join(shared, "bucket").withColumn("central", central), "buckets")
    wanted = members.select(F.col("node").alias("name")).distinct().join(nodes, "name").select("name", "owner.*")
    same = rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["content"] == wanted["content"])
    texts = saved(rows.join(wanted, same).select("name", "text").dropDuplicates(["name"]), "candidates")

    percent = round(100 * similarity)

    def alike(both: Column, either: Column) -> Column:
        return 100 * both >= percent * either

    hubs = members.groupBy("bucket").agg(F.max(F.struct("central", "node", "n")).alias("hub"))
    members = members.join(hubs, "bucket").select("bucket", "node", "n", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"))
    stars = members.where("node != hub").select("hub", "node", (F.col("n") + F.col("hub_n")).alias("total")).distinct()
    stars = saved(_tested(stars, texts, width), "stars")
    similar = alike(F.col("both"), F.col("total") - F.col("both"))
    links = components(stars.where(similar).select("hub", "node"))
    members = members.join(stars.select("hub", "node", "both"), ["hub", "node"], "left")
    more = saved(_tested(_untested(members, links, texts, alike, width), texts, width).where(similar), "links")
    links = components(links.select(F.col("label").alias("hub"), "node").unionByName(more.select("hub", "node")))

    named = signed.select("doc_id", "n_shingles", "name")
    named = named.join(links.withColumnRenamed("node", "name"), "name", "left").withColumn("name", F.coalesce("label", "name"))
    first = named.where("n_shingles > 0").groupBy("name").agg(F.min(F.struct("doc_id")).alias("first"))
    linked = named.join(first, "name", "left")
    reached = F.when((F.col("n_shingles") > 0), F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", reached.alias("component_id"), reached.eqNullSafe(F.col("doc_id")).alias("kept"))
