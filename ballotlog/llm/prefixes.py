"""Prefix trie of conversations.

A node is a distinct sequence of first turns; every conversation that starts
with it is a member. Most prefixes belong to one conversation, and such tails
need no grouping. A count-min sketch of prefix digests finds them: it never
counts too low, so an estimate of one proves that a prefix occurs once. Those
nodes are written where they are found. Only prefixes that may be shared are
shuffled and grouped, which settles the rest exactly.

A conversation owns the nodes of which it is the smallest member. They are
always the last stretch of its path, so all totals over subtrees are sums over
members of a few numbers per conversation, at any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.storage import saved
from ballotlog.session import arrow_batch_rows

NODE = ["k1", "k2"]
MOST_COUNTERS = 1 << 27
_MAP_BITS = 1 << 15
_ID_BITS = 12


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation, the empty one included, with a 128-bit digest of its turns.

    ``before`` and ``total`` are the bytes of text above this prefix's last
    turn and in the whole conversation.
    """
    starts = ids.select("conv", F.lit(False).alias("said"), *[F.lit(None).cast("long").alias(c) for c in ("at", "h1", "h2")], F.lit(0).alias("size"))
    rows = starts.unionByName(turns.withColumn("said", F.lit(True)))
    order = Window.partitionBy("conv").orderBy("said", F.asc_nulls_first("at"), "h1", "h2")
    whole = Window.partitionBy("conv")
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long") - 1)
    for own, h in (("o1", "h1"), ("o2", "h2")):
        placed = placed.withColumn(own, F.when(F.col("said"), F.xxhash64("depth", h)).otherwise(F.lit(0)))
    return placed.select(
        "conv",
        "depth",
        (F.count(F.lit(1)).over(whole) - 1).alias("length"),
        (F.sum("size").over(order) - F.col("size")).alias("before"),
        F.sum("size").over(whole).alias("total"),
        F.bit_xor("o1").over(order).alias("k1"),
        F.bit_xor("o2").over(order).alias("k2"),
        "o1",
        "o2",
    ).select("conv", "depth", "length", "before", "total", *NODE, F.col("k1").bitwiseXOR(F.col("o1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("o2")).alias("p2"))


def _maybe_shared(paths: DataFrame, most_counters: int) -> Column:
    """Whether a prefix, or the one above it, may occur more than once.

    The sketch has two rows of counters, one for each half of the digest. What
    is sent to all tasks is one bit for each counter, whether it passed one:
    at most ``most_counters`` / 4 bytes.
    """
    width = 1 << 16
    while width < min(16 * paths.count(), most_counters):
        width *= 2
    slots = F.array(F.pmod("k1", F.lit(width)), F.pmod("k2", F.lit(width)) + width)
    often = paths.select(F.explode(slots).alias("slot")).groupBy("slot").count().where("count > 1").select((F.col("slot") + 1).alias("slot"))
    maps = often.groupBy(F.bitmap_bucket_number("slot").alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(2 * width // 8, np.uint8)
    for row in maps.toLocalIterator():
        start = (row["map"] - 1) * _MAP_BITS // 8
        bits[start : start + _MAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    sketch = paths.sparkSession.sparkContext.broadcast(bits)

    def passed_one(slots: np.ndarray) -> np.ndarray:
        return (sketch.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    @F.pandas_udf("boolean")
    def maybe(k1: pd.Series, k2: pd.Series, p1: pd.Series, p2: pd.Series) -> pd.Series:
        own = passed_one(k1.to_numpy() % width) & passed_one(k2.to_numpy() % width + width)
        above = passed_one(p1.to_numpy() % width) & passed_one(p2.to_numpy() % width + width)
        return pd.Series(own | above)

    return maybe(*NODE, "p1", "p2")


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, whose blocks arrive in order, one after the other."""
    node, digest = None, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends"])

    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if (k1, k2) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (k1, k2), hashlib.sha256(ids.encode())
        yield table(done)
    if node:
        yield table([(*node, digest.hexdigest())])


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node: written out in blocks of ids by many tasks, then hashed block by block."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    blocks = rows.where("depth = length").groupBy(*NODE, F.shiftright("conv", _ID_BITS).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    with arrow_batch_rows(rows.sparkSession, 250):
        return saved(ordered.mapInArrow(_digest_lists, "k1 long, k2 long, ends string"), "node-ends")


def prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    most_counters: int = MOST_COUNTERS,
) -> DataFrame:
    """One row for each node of the trie over all conversations, from the root at depth 0.

    * ``conv_id``: the smallest member, which together with ``depth`` names the node;
    * ``parent_conv_id``: that of the node above (null for the root);
    * ``n_convs``, ``n_children``, ``n_leaves``: members, child nodes, and childless nodes in the subtree, itself included;
    * ``shared_bytes``: bytes of text in the subtree that need not be stored or read again, as each node's last turn is needed once;
    * ``ends_sha256``: SHA-256 of the ids that end here, ascending, joined by commas.

    ``ids`` may list whole-number ids of conversations without turns, in its
    only column. Turns are ordered by ``turn``, null first, and ties by a hash
    of role and text; repeated rows are repeated turns. A null role or text is
    empty. Rows with a null id belong to no conversation and are left out. No
    other columns are read, and no rows give an empty trie.
    """
    said = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"),
        F.col(turn).cast("long").alias("at"),
        F.xxhash64(*said).alias("h1"),
        F.xxhash64(F.lit("second"), *reversed(said)).alias("h2"),
        F.octet_length(said[1]).alias("size"),
    )
    known = rows.select("conv")
    if ids is not None:
        known = known.unionByName(ids.toDF("conv").where("conv is not null").select(F.col("conv").cast("long")))
    paths = saved(_paths(rows, known.distinct()), "prefixes")
    paths = saved(paths.withColumn("maybe", (F.col("depth") <= 1) | _maybe_shared(paths, most_counters)), "screened-prefixes")
    tails = paths.where("not maybe").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, F.col("conv")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("shared_bytes"),
        F.sha2(F.when(F.col("depth") == F.col("length"), F.col("conv").cast("string")).otherwise(F.lit("")), 256).alias("ends_sha256"),
    )
    return tails.unionByName(_grouped(paths.where("maybe")))


def _grouped(rows: DataFrame) -> DataFrame:
    """The nodes of all prefixes in ``rows``, which hold every member of each, by exact grouping."""
    nodes = saved(
        rows.groupBy(*NODE).agg(
            F.min(F.struct("conv", "depth", "before", "p1", "p2", "length")).alias("owner"), F.max("length").alias("deepest")
        ).select(*NODE, "owner.*", "deepest"),
        "shared-nodes",
    )
    # What each owner needs to know of its path: where its own stretch begins, and whether others go on from its end.
    owners = nodes.groupBy("conv").agg(
        F.min(F.struct("depth", "before", "p1", "p2")).alias("top"),
        F.max((F.col("depth") == F.col("length")) & (F.col("deepest") > F.col("length"))).alias("continued"),
    ).select("conv", F.col("top.depth").alias("first"), F.col("top.before").alias("until"), "top.p1", "top.p2", "continued")
    root = nodes.where("depth = 0").select("conv").first()
    above = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv").alias("above"))
    columns = ["conv", "first", "until", "continued", "above"]
    near_root = owners.where("first <= 1").withColumn("above", F.when(F.col("first") == 1, F.lit(root and root["conv"])).cast("long"))
    owners = saved(near_root.select(columns).unionByName(owners.where("first > 1").join(above, ["p1", "p2"]).select(columns)), "owners")

    first = F.coalesce("first", F.col("length") + 1)
    parent = F.when(F.col("depth") > first, F.col("conv")).when(F.col("depth") == first, F.col("above"))
    found = rows.join(owners, "conv", "left").groupBy(*NODE).agg(
        F.min(F.struct("conv", "depth", parent.alias("parent"))).alias("node"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(((first <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).cast("long")).alias("n_children"),
        F.sum(F.coalesce(~F.col("continued"), F.lit(False)).cast("long")).alias("n_leaves"),
        F.sum(F.when(first > F.col("depth"), F.coalesce("until", "total") - F.col("before")).otherwise(F.lit(0))).alias("shared_bytes"),
    )
    return found.join(_ends(rows), NODE, "left").select(
        F.col("node.conv").alias("conv_id"),
        "node.depth",
        F.col("node.parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "shared_bytes",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
