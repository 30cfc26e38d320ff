"""Language identification in two steps: the family first, then close relatives within it.

Both steps take one-versus-one linear support vector machines over byte
trigrams of the whole text. They are trained on a bounded sample of labelled
texts; every text is classified.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.llm.storage import text_batches

# Families of related languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr mk pl ru sk sl sr uk",
}
CELLS = 4096
SAMPLE = 1000
STEPS = 300


def trigrams(texts: list[str]) -> np.ndarray:
    """Square roots of hashed byte trigram counts, scaled to length 1."""
    out = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(f" {text} ".encode(), np.uint8).astype(np.uint32)
        h = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
        row[:] = np.sqrt(np.bincount(h >> np.uint32(20), minlength=CELLS))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; ``y`` is 1 or -1, classes weigh the same."""
    y = y.astype(np.float32)  # one type throughout, or each product copies x
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * ((weight * y * slack) @ x)
        before, w = w, ahead - gradient / 2
        ahead = w + step / (step + 3) * (w - before)
    return w


@dataclass
class Pairwise:
    """One separating plane for each pair of classes."""

    classes: list[str]
    planes: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Pairwise:
        classes = sorted(set(labels))
        planes = [_separate(x[m := (labels == a) | (labels == b)], np.where(labels[m] == a, 1, -1)) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(planes, np.float32).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class whose smallest margin is largest, and that margin."""
        least = np.full((len(x), len(self.classes)), 9.0)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), (x @ self.planes.T).T):
            least[:, a] = np.minimum(least[:, a], margin)
            least[:, b] = np.minimum(least[:, b], -margin)
        best = least.argmax(axis=1)
        return np.array(self.classes, object)[best], least[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: Pairwise
    members: dict[str, Pairwise]

    def predict(self, texts: list[str]) -> pd.DataFrame:
        x = trigrams(texts)
        family, margin = self.families.predict(x)
        language = np.full(len(texts), None, object)
        for name, members in self.members.items():
            own = family == name
            language[own], inner = members.predict(x[own])
            margin[own] = np.minimum(margin[own], inner)
        return pd.DataFrame({"lang": language, "score": 1 / (1 + np.exp(-4 * margin))})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from about ``sample`` random rows of each language; None when no text has a label."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chosen = rows.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=7).limit(2 * sample * len(sizes)).toPandas()
    x, labels = trigrams(chosen["text"].tolist()), chosen["lang"].to_numpy()
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    families = np.array([family_of.get(code, code) for code in labels], object)
    return LanguageModel(Pairwise.train(x, families), {f: Pairwise.train(x[families == f], labels[families == f]) for f in set(families)})


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the predicted language and a score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text without a model. Existing columns of these names are replaced.
    """
    text_batches(docs.sparkSession)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    readable = F.coalesce(F.regexp(text, F.lit(r"\p{L}")), F.lit(False))
    guess = F.lit(None).cast("struct<lang:string,score:double>") if model is None else predicted(F.coalesce(text, F.lit("")))
    return (
        docs.withColumn("_guess", guess)
        .withColumn(lang, F.when(readable, F.coalesce("_guess.lang", F.lit("und"))).otherwise("und"))
        .withColumn(score, F.when(readable, F.coalesce("_guess.score", F.lit(0.0))).otherwise(0.0))
        .drop("_guess")
    )
