"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one
into the other. The pairs are the paths through a composition: the minimised
acceptor of the vocabulary, a transducer that makes one edit, and the acceptor
again. Before the edit both sides are in the same state, so the vocabulary is
dealt out by that state: words of a group share all characters before a range
of places for the edit, and all after it. Groups that are too large for one
task halve their range until they fit or one place is left, where at most two
characters are free.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlog.llm.storage import saved
from ballotlog.session import broadcast_if_small

RUN = r"[a-zÀ-ÿ]"
MOST_WORDS = 20_000
_GROUP = ["short", "low", "high", "left", "right"]


def words_of(docs: DataFrame, least_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word``, for every run of at least so many Latin letters; only A-Z are lower-cased. A null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"{RUN}{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def acceptor(words: list[str]) -> tuple[list[tuple[bool, dict]], int]:
    """The minimal acceptor of sorted distinct ``words``: its states, and the number of the first.

    A state says whether a word ends there, and for each character gives the
    next state and how many of the words through this state sort before those
    that take it. Summed along a path, these give a word's place in ``words``.
    """
    states, sizes, known = [], [], {}
    path, last = [[False, {}]], ""

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, *arcs.items())
            if key not in known:
                numbered, before = {}, int(final)
                for char, target in arcs.items():
                    numbered[char] = target, before
                    before += sizes[target]
                known[key] = len(states)
                states.append((final, numbered))
                sizes.append(before)
            if path:
                path[-1][1][last[len(path) - 1]] = known[key]

    for word in words:
        same = len(commonprefix([last, word]))
        close(same + 1)
        path.extend([False, {}] for _ in range(len(word) - same))
        path[-1][0], last = True, word
    close(0)
    return states, len(states) - 1


def one_edit_pairs(words: list[str], places: int) -> Iterator[tuple[int, int]]:
    """Index pairs of sorted distinct ``words`` that one edit turns into each other, where they first differ before ``places``."""
    states, start = acceptor(words)
    walk = [(start, 0, 0)]
    while walk:
        state, before, place = walk.pop()
        arcs = [(char, target, before + skipped) for char, (target, skipped) in states[state][1].items()]
        for i, (char, target, rank) in enumerate(arcs):
            yield from _common(states, target, rank, state, before, char)  # char is deleted, and not the next one again
            for _, other, other_rank in arcs[i + 1 :]:
                yield from _common(states, target, rank, other, other_rank, None)
        if place + 1 < places:
            walk.extend((target, rank, place + 1) for _, target, rank in arcs)


def _common(states: list, a: int, rank_a: int, b: int, rank_b: int, barred: str | None) -> Iterator[tuple[int, int]]:
    """Ranks of the word pairs that go on alike from states ``a`` and ``b``, but not with ``barred``."""
    both = [(a, rank_a, b, rank_b)]
    while both:
        a, rank_a, b, rank_b = both.pop()
        (final_a, arcs_a), (final_b, arcs_b) = states[a], states[b]
        if final_a and final_b:
            yield rank_a, rank_b
        for char, (target, skipped) in arcs_a.items():
            if char in arcs_b and char != barred:
                other, other_skipped = arcs_b[char]
                both.append((target, rank_a + skipped, other, rank_b + other_skipped))
        barred = None


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair, from rows that are sorted by group."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in (*_GROUP, "word", "n")))

    names, found = ["word", "near", "near_n"], []
    types = pa.string(), pa.string(), pa.int64()

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    for (short, low, high, left, right), group in groupby(rows(), key=lambda row: row[:5]):
        members = sorted((word[low : len(word) - len(right)], word, n) for *_, word, n in group)
        if len(members) == 1:
            continue
        for i, j in one_edit_pairs([middle for middle, _, _ in members], high - low):
            (_, a, n_a), (_, b, n_b) = members[i], members[j]
            if len(a) + len(b) <= 2 * short + 1:  # two of the longer words meet in their own group
                found += [(a, b, n_b), (b, a, n_a)]
        if len(found) > 10_000:
            yield table()
            found.clear()
    if found:
        yield table()


def _ranged(word: Column, low: Column, high: Column, short: Column) -> list[Column]:
    """Where the first difference lies (from ``low``, before ``high``), and what all words of the group share around it."""
    right = F.right(word, F.greatest(short - high, F.lit(0)))
    return [short.alias("short"), low.alias("low"), high.alias("high"), F.left(word, low).alias("left"), right.alias("right")]


def near_words(vocabulary: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each near pair, in both directions, from distinct words (``word``, ``n``).

    Groups of more than ``most_words`` words are halved further.
    """
    length = F.char_length("word")
    sized = vocabulary.select("word", "n", F.explode(F.array(length - 1, length)).alias("short")).where("short > 0")

    def halves(low: Column, high: Column) -> Column:
        middle = F.floor((low + high) / 2).cast("int")
        return F.explode(F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high"))))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.select("word", "n", *_ranged(F.col("word"), F.col("part.low"), F.col("part.high"), F.col("short")))

    groups = saved(dealt(sized.withColumn("part", halves(F.lit(0), F.col("short") + 1))), "word-groups")
    while True:
        large = groups.where("high - low > 1").groupBy(*_GROUP).count().where(F.col("count") > most_words).drop("count")
        large = saved(large, "large-word-groups")
        if large.isEmpty():
            break
        large = broadcast_if_small(large)
        split = groups.join(large, _GROUP, "left_semi").withColumn("part", halves(F.col("low"), F.col("high")))
        groups = saved(groups.join(large, _GROUP, "left_anti").select("word", "n", *_GROUP).unionByName(dealt(split)), "word-groups")
    ordered = groups.repartition(*_GROUP).sortWithinPartitions(*_GROUP).select(*_GROUP, "word", "n")
    return ordered.mapInArrow(_near_words, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, ratio: float = 10) -> DataFrame:
    """Every word with the commoner spelling it is a variant of, if any.

    ``words`` has a row for each occurrence. Words count from ``least_length``
    characters and ``least_count`` occurrences; null is no word. Returns:

    * ``word`` and its number of occurrences ``n``;
    * ``n_near``: how many words are near it;
    * ``form``: the commonest near word (of equals the first in code-point order), if it occurs at least ``ratio`` times as often, and ``form_n``, its occurrences;
    * ``root``: the word reached from it over forms, itself if it has none.

    Other columns are not read, and no words give an empty table.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, so that forms lead upwards")
    counted = words.groupBy(F.col(f"`{word}`").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = saved(counted.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    formed = -F.col("best.less") >= F.col("n") * ratio
    variants = saved(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, F.col("best.near")).alias("form"),
            F.when(formed, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return variants.join(_roots(variants), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(variants: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words with a form; each round doubles the steps taken."""
    links = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(links.join(further, "root", "left"), "word-roots")
        links = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return links
