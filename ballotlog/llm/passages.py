"""Removing passages that occur earlier, by parsing each document relative to all others.

The corpus is its own reference. Every window of words is represented by the
smallest of its short word groups, an anchor. Anchors found more than once
lead to the reference blocks that may hold the same window. A document is then
parsed into factors: the longest stretches that continue one earlier place word
for word. Windows that cross the boundary of two factors are looked up by
themselves, so the spans are exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.groups import PARTS, with_group
from ballotlog.llm.storage import saved, text_batches
from ballotlog.llm.words import windows, word_blocks

GROUP = 6
# Windows whose anchor is found more often than this may form groups too large for one task.
FREQUENT = 1000
LAST = (1 << 63) - 1
PACKED = "name long, doc_id long, packed binary"
Batches = Iterator[pa.RecordBatch]


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` hashes."""
    span = 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    return np.minimum(hashes[: len(hashes) - (width - span)], hashes[width - span :])


def _parsed(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's number of words, word groups, and anchor and hash of each window of ``size`` words."""
    none = np.zeros(0, np.uint64)
    for _, _, _, _, words, cuts in word_blocks(texts):
        groups, whole = windows(words, GROUP), windows(words, size)
        anchors = _least(groups, size - GROUP + 1) if len(whole) else none
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            last = b - size + 1
            yield (b - a, groups[a : b - GROUP + 1], anchors[a:last], whole[a:last]) if last > a else (b - a, none, none, none)


def _anchors(size: int) -> Callable[[Batches], Batches]:
    """Distinct anchors of each document; one whose words occur in it again is given twice."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            counts, found = [], []
            for n, groups, anchors, _ in _parsed(batch.column("text"), size):
                distinct, times = np.unique(groups, return_counts=True)
                own = np.unique(anchors)
                found.append(np.concatenate([own, np.intersect1d(own, distinct[times > 1], assume_unique=True)]).astype(np.int64))
                counts.append(n)
            columns = [*batch.select(["name", "doc_id", "content"]).columns, pa.array(counts, "int32"), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "content", "n_words", "anchors"])

    return find


def _windows(size: int) -> Callable[[Batches], Batches]:
    """Start and hash of each window whose anchor is among the repeated ones, and whether it is a frequent one."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            starts, hashes, frequent = [], [], []
            texts = _unpacked(batch.column("packed"))
            for (_, _, anchors, whole), known, often in zip(_parsed(texts, size), batch.column("repeated"), batch.column("frequent")):
                at = np.flatnonzero(np.isin(anchors, np.asarray(known.values).astype(np.uint64)))
                starts.append(at.astype(np.int32))
                hashes.append(whole[at].astype(np.int64))
                frequent.append(np.isin(anchors[at], np.asarray(often.values).astype(np.uint64)))
            columns = [*batch.select(["name", "doc_id"]).columns, pa.array(starts, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64())), pa.array(frequent, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "starts", "hashes", "frequent"])

    return find


def _packed(batches: Batches) -> Batches:
    """Texts compressed for the shuffle, after their length."""
    for batch in batches:
        values = [(x.as_py() or "").encode() for x in batch.column("text")]
        data = [len(v).to_bytes(8, "little") + pa.compress(v, "zstd", asbytes=True) for v in values]
        yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("doc_id"), pa.array(data, "binary")], ["name", "doc_id", "packed"])


def _unpacked(packed: pa.Array) -> pa.Array:
    values = (x.as_py() for x in packed)
    return pa.array([pa.decompress(v[8:], int.from_bytes(v[:8], "little"), "zstd", asbytes=True) for v in values], "binary").cast("string")


def _kept(batches: Batches) -> Batches:
    """The words that no factor covers, joined by single spaces."""
    for batch in batches:
        out, removed, totals = [], [], []
        for text, factors in zip(_unpacked(batch.column("packed")), batch.column("factors")):
            words = text.as_py().encode().split()
            edge = np.zeros(len(words) + 1, np.int64)
            if factors.is_valid:
                np.add.at(edge, np.asarray(factors.values.field("start")), 1)
                np.add.at(edge, np.asarray(factors.values.field("end")), -1)
            left = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            out.append(b" ".join(left).decode())
            removed.append(len(words) - len(left))
            totals.append(len(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, "string"), pa.array(totals, "int64"), pa.array(removed, "int64")], ["doc_id", "text", "n_words", "n_removed"])


def _later(windows: DataFrame) -> DataFrame:
    """Windows whose words also stand earlier, with the place where these stand ``first``.

    Equal windows share their anchor, so all of them are frequent or none is.
    Frequent ones are dealt to many parts; a row without a name tells each
    part the first place of all.
    """
    place = F.struct("doc_id", "start")
    part = F.when(F.col("frequent"), F.pmod(F.hash(place), F.lit(PARTS))).otherwise(0)
    dealt = windows.withColumn("part", part)
    firsts = dealt.where("frequent").groupBy("hash").agg(F.min(place).alias("first"), F.collect_set("part").alias("parts"))
    told = firsts.select(F.lit(None).cast("long").alias("name"), "first.doc_id", "first.start", "hash", F.explode("parts").alias("part"))
    members = dealt.drop("frequent").unionByName(told)
    found = members.withColumn("first", F.min(place).over(Window.partitionBy("hash", "part")))
    return found.where(F.col("name").isNotNull() & (place != F.col("first")))


def _factors(later: DataFrame, size: int) -> DataFrame:
    """Windows (``start``, and ``first``, where the same words stand first) joined while both move on together."""
    later = later.select("name", "doc_id", "start", F.col("first.doc_id").alias("source_id"), (F.col("first.start") - F.col("start")).alias("shift"))
    key = ["name", "source_id", "shift"]
    along = later.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.collect_set("start").alias("starts"))
    along = along.select(*key, "doc_id", F.posexplode(F.array_sort("starts")).alias("place", "start"))
    ends = along.groupBy(*key, (F.col("start") - F.col("place")).alias("factor")).agg(F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), (F.max("start") + size).alias("end"))
    return ends.select("name", "doc_id", "start", "end", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))


def _prepared(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    text_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.withColumns({"content": F.xxhash64("text"), "name": F.xxhash64("doc_id", "text")})


def _parse(rows: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    fields = "name long, doc_id long, content long, n_words int, anchors array<long>"
    parsed = saved(rows.select("name", F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "content", "text").mapInArrow(_anchors(size), fields), "anchors")
    # Of identical texts only the first is parsed; each other one is a single factor.
    own = with_group(parsed.where(f"n_words >= {size}"), "content", F.col("name"), "true", source_id=F.min("doc_id"))
    start = F.lit(0)
    copies = own.where("doc_id != source_id").select("name", "doc_id", start.alias("start"), F.col("n_words").alias("end"), "source_id", start.alias("source_start")).distinct()
    entries = own.where("doc_id = source_id").select("name", "doc_id", F.explode("anchors").alias("anchor"))
    common = entries.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    often = F.collect_set(F.when(F.col("n") > FREQUENT, F.col("anchor")))
    suspects = entries.join(common, "anchor").groupBy("name").agg(F.first("doc_id").alias("doc_id"), F.collect_set("anchor").alias("repeated"), often.alias("frequent"))
    fields = "name long, doc_id long, starts array<int>, hashes array<long>, frequent array<boolean>"
    found = saved(suspects.join(texts.drop("doc_id"), "name").mapInArrow(_windows(size), fields), "windows")
    each = found.select("name", "doc_id", F.explode(F.arrays_zip("starts", "hashes", "frequent")).alias("w"))
    single = each.select("name", "doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"), F.col("w.frequent").alias("frequent"))
    return saved(_factors(_later(single), size).unionByName(copies), "factors")


def repeated_passages(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where passages of at least ``size`` words were copied from: one row per factor.

    ``doc_id`` has the words from ``start`` up to ``end`` (from 0, exclusive),
    which also stand in ``source_id`` from ``source_start`` on. The source is
    where the first words of the factor occur first; factors may overlap.
    Null ids count as the largest and are null here.
    """
    rows = _prepared(docs, doc_id, text)
    found = _parse(rows, rows.mapInArrow(_packed, PACKED), size).drop("name")
    return found.withColumns({c: F.nullif(c, F.lit(LAST)) for c in ("doc_id", "source_id")})


def without_repeated_passages(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text``, ``n_words`` and ``n_removed``.

    A word goes when it lies in a run of ``size`` words that also starts
    earlier: in a document of smaller id (null counts as the largest) or
    further up. The remaining words are joined by single spaces. A null text
    has no words, repeated rows count as one document, and other columns are
    not read.
    """
    rows = _prepared(docs, doc_id, text)
    texts = rows.mapInArrow(_packed, PACKED)
    factors = _parse(rows, texts, size).groupBy("name").agg(F.collect_set(F.struct("start", "end")).alias("factors"))
    return texts.join(factors, "name", "left").mapInArrow(_kept, "doc_id long, text string, n_words long, n_removed long")
