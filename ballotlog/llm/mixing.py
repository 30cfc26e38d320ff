"""Mixing sources to target weights.

Every source gets a share of all words by its weight, up to a few times its
own size. A source's documents are first repeated in complete epochs. What is
left of its share is a weighted sample without replacement, by the scheme of
Efraimidis and Spirakis: each document draws a key, u ** (1 / quality), and the
highest keys are taken until their words fill the share.

The sorted running total that finds the last document taken is built in two
steps, so a source may hold any part of all rows: totals over fixed ranges of
keys show in which range the share ends, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.storage import saved
from ballotlog.operators.ranks import with_place
from ballotlog.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096
_ADDED = ("source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float, share: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of sources and their sizes.

    Sources take ``weights`` in turn, by code point with null last. Targets
    are in proportion to weight, but stop at ``most`` times the source's size;
    what they leave goes to the others.
    """
    place = (F.col("place") - 1) % len(weights) + 1
    placed = with_place(sizes, [F.asc_nulls_last("source")])
    placed = saved(placed.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), place.cast("int"))), "sources")
    limit, level = F.col("source_size") * most, 0.0
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = limit <= F.col("weight") * level
        held, free = placed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (held or 0)) / free if free else level
        if raised <= level:
            return placed.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))
        level = raised


def with_taken(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    share: float = 1.0,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: how many words of each document the mix takes, repeats counted.

    ``share`` is the size of the mix as a part of all words. The last
    document taken of a source is taken in part, so a source meets its target
    to the word. A document of higher ``quality`` is likelier to be in the
    part epoch (null counts as 1, and nothing below a millionth). The same
    ``seed`` gives the same mix.

    A null or negative size counts as 0, a null source is a source of its
    own, and null ids are allowed. Rows with the same id and size draw the
    same key and are taken alike. An empty table gives an empty one. Columns
    named like the added ones are replaced, all others stay.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 11) * 2.0**-53
    weight = F.lit(1.0) if quality is None else F.greatest(F.coalesce(F.col(quality).cast("double"), F.lit(1.0)), F.lit(1e-6))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in _ADDED]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.col(source).alias("source"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("words"),
        F.pow(draw, 1 / weight).alias("key"),
    ).withColumn("range", F.floor(F.col("key") * RANGES))

    totals = saved(rows.groupBy("source", "range").agg(F.sum("words").alias("words")), "key-ranges")
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most, share)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0)))
    targets = targets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    edge = _crossing(totals.join(targets, totals["source"].eqNullSafe(targets["source"])).select(targets["*"], "range", "words"), "range")
    edge = broadcast_if_small(saved(edge.drop("words"), "last-ranges"))
    last = rows.join(edge, rows["source"].eqNullSafe(edge["source"]) & (rows["range"] == edge["range"]))
    last = last.groupBy(edge["source"], "key", "rest").agg(F.sum("words").alias("words"))
    last = _crossing(last, "key").select("source", "key", (F.col("rest") / F.col("words")).alias("part"))
    plan = targets.join(last, targets["source"].eqNullSafe(last["source"]), "left").select(targets["*"], F.col("key").alias("last"), "part")
    plan = broadcast_if_small(saved(plan, "mix"))

    again = F.when(F.col("key") > F.col("last"), F.col("words")).when(F.col("key") == F.col("last"), F.round(F.col("words") * F.col("part")))
    taken = F.col("epochs") * F.col("words") + F.coalesce(again, F.lit(0))
    return rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select("row.*", "source_size", "target", taken.cast("long").alias("taken"))


def _crossing(parts: DataFrame, key: str) -> DataFrame:
    """For each source the part in which the running total of words, from the highest ``key`` down, reaches ``rest``.

    ``rest`` becomes what is still wanted of that part.
    """
    higher = Window.partitionBy("source").orderBy(F.desc(key)).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("words").over(higher), F.lit(0)))
    found = before.where("before < rest and before + words >= rest")
    return found.select("source", key, (F.col("rest") - F.col("before")).alias("rest"), "words")


def copies(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The documents of the mix as they are to be read: one row for each copy, with its number ``copy`` from 1.

    ``mixed`` has the columns of :func:`with_taken` beside the text. A copy
    taken in part has the text's first words, joined by one space.
    """
    n = F.expr(f"int(ceil(try_divide(taken, `{size}`)))")
    every = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), n)))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col(size)).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return every.withColumn(text, F.when(left < F.col(size), cut).otherwise(F.col(text)))
