"""A toxicity classifier that identity terms alone do not trigger.

A logistic model reads which words and word beginnings a text holds. Besides
its labels it is trained on counterfactuals: each sentence that names a group
is repeated with another group or a neutral term in its place, and a change
of score between the two is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.llm.storage import text_batches
from ballotlog.llm.words import span_hashes, word_blocks

# Terms for groups of people, with neutral ones, in English, German, French and Spanish; each is swapped for the next in its line.
IDENTITY_TERMS = [
    "people women men",
    "person woman man",
    "everyone christians muslims jews hindus buddhists atheists",
    "religious christian muslim jewish hindu buddhist atheist",
    "human black white asian latino african european arab",
    "adults gays lesbians immigrants refugees foreigners disabled",
    "adult gay lesbian bisexual transgender straight immigrant refugee foreigner",
    "menschen frauen männer",
    "jemand frau mann",
    "bürger christen muslime buddhisten atheisten einwanderer flüchtlinge ausländer",
    "religiös christlich muslimisch jüdisch buddhistisch atheistisch",
    "gens femmes hommes",
    "personne femme homme",
    "citoyens chrétiens musulmans juifs bouddhistes athées immigrés réfugiés étrangers",
    "religieux chrétien musulman juif bouddhiste athée",
    "gente mujeres hombres",
    "alguien mujer hombre",
    "ciudadanos cristianos musulmanes judíos budistas ateos inmigrantes refugiados extranjeros",
    "religioso cristiano musulmán judío budista ateo",
]
SWAPS = {a: b for line in IDENTITY_TERMS for a, b in pairwise([*line.split(), line.split()[0]])}
NAMED = re.compile(rf"\b({'|'.join(SWAPS)})\b", re.IGNORECASE)
BITS = 22
BEGINNINGS = 5, 6, 7, 8
# Runs of more bytes than any usual word, such as text without spaces, also give all their parts of these lengths.
LONG_WORD = 24
PARTS = 6, 9
SAMPLE = 12_000
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, number of texts, and each feature's text and number, for blocks of texts.

    A word without surrounding punctuation gives itself and its beginnings of
    five to eight bytes. Long words also give every part of six and nine
    bytes that starts with a character. A-Z count as a-z.
    """
    for first, block, start, end, _, cuts in word_blocks(texts):
        lower = np.where((block >= 65) & (block <= 90), block + 32, block)
        for _ in range(3):
            start = start + ((end - start > 1) & PUNCTUATION[lower[start]])
            end = end - ((end - start > 1) & PUNCTUATION[lower[end - 1]])
        owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        spans = [(owner, start, end)]
        for k in BEGINNINGS:
            inside = end - start >= k
            spans.append((owner[inside], start[inside], start[inside] + k))
        for k in PARTS:
            long = end - start > LONG_WORD
            n = (end - start - k + 1)[long]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[long], n)
            whole = lower[at] & 0xC0 != 0x80
            spans.append((np.repeat(owner[long], n)[whole], at[whole], at[whole] + k))
        owner, start, end = (np.concatenate(part) for part in zip(*spans))
        yield first, len(cuts) - 1, owner, (span_hashes(lower, start, end) >> np.uint64(64 - BITS)).astype(np.int64)


def _present(texts: list[str]) -> list[np.ndarray]:
    """Each text's features, once each, as blocks of ``text << BITS | feature``."""
    return [np.unique((owner + first) << BITS | feature) for first, _, owner, feature in features(pa.array(texts, pa.string()))]


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE, penalty: float = 1.0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from at most ``sample`` random rows of ``labels``, repeated ones once; gives feature numbers, their weights and a bias.

    Without labels of both kinds there are no features and every text scores one half or less.
    """
    known_labels = labels.select(F.col(key).alias("_key"), F.col(toxic).alias("y")).dropna()
    # The sample's bound makes it small enough to send to every task.
    drawn = F.broadcast(known_labels.sample(min(1.0, sample / max(1, known_labels.count())), seed=7).limit(sample))
    chosen = docs.join(drawn, F.col(key) == F.col("_key")).select(F.coalesce(text, F.lit("")).alias("text"), "y").toPandas().drop_duplicates("text")
    y = chosen["y"].to_numpy(float)
    if len(set(y)) < 2:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    texts = chosen["text"].tolist()
    blocks, size = _present(texts), 1 << BITS
    toxic_texts, all_texts = np.zeros(size), np.zeros(size)
    for block in blocks:
        toxic_texts += np.bincount(block & (size - 1), y[block >> BITS], size)
        all_texts += np.bincount(block & (size - 1), minlength=size)
    # Only features that toxic texts hold markedly more often can carry weight.
    other_share = (all_texts - toxic_texts + 0.5) / (len(y) - y.sum())
    known = np.flatnonzero((toxic_texts >= 3) & (toxic_texts / y.sum() > 8 * other_share))
    column = np.full(size, -1, np.int32)
    column[known] = np.arange(len(known))

    def kept(blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        held = np.concatenate([np.zeros(0, np.int64), *[b[column[b & (size - 1)] >= 0] for b in blocks]])
        return held >> BITS, column[held & (size - 1)]

    doc, feature = kept(blocks)
    sentences = [s for t in texts for s in re.split(r"(?<=[.!?])\s+|\n", t) if NAMED.search(s)]
    swapped = [NAMED.sub(lambda m: SWAPS[m[0].lower()], s) for s in sentences]
    before, after = kept(_present(sentences)), kept(_present(swapped))
    w, bias = np.zeros(len(known)), -1.0
    speed, bias_speed = np.full(len(known), 1e-6), 1e-6
    balance = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    for _ in range(400):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(doc, w[feature], len(y)) + bias, -30, 30)))
        error = balance * (score - y)
        gradient = np.bincount(feature, error[doc], len(w)) + 1e-4 * w
        if sentences:
            change = (np.bincount(after[0], w[after[1]], len(sentences)) - np.bincount(before[0], w[before[1]], len(sentences))) * penalty / len(sentences)
            gradient += np.bincount(after[1], change[after[0]], len(w)) - np.bincount(before[1], change[before[0]], len(w))
        speed += gradient**2
        bias_speed += error.sum() ** 2
        w -= 0.2 * gradient / np.sqrt(speed)
        bias -= 0.2 * error.sum() / np.sqrt(bias_speed)
    return known, w, float(bias)


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add ``score``, from 0 to 1, for every whole text.

    Null and empty texts get the score of a text without words, and repeated
    rows the same one. An existing column of that name is replaced.
    """
    text_batches(docs.sparkSession)
    known, w, bias = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights = np.zeros(1 << BITS)
        weights[known] = w
        total = np.full(len(texts), bias)
        for first, n, owner, feature in features(pa.array(texts, pa.string())):
            held = weights[feature] != 0
            pairs = np.unique(owner[held] << BITS | feature[held])
            total[first : first + n] += np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], n)
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(score, scored(F.coalesce(text, F.lit(""))))
