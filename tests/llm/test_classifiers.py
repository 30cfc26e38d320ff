import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlog.llm import language, toxicity

WORDS = {
    "en": "the and with house water that people have their world would think about night",
    "de": "der und nicht haus wasser dass menschen haben ihre welt würde denken über nacht",
    "fr": "les des avec maison eau que gens ont leur monde serait penser sur nuit",
    "es": "los con casa agua que gente tienen su mundo sería pensar sobre noche",
}


def sentences(seed, n):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words.split(), k=rng.randrange(4, 40)))) for lang, words in WORDS.items() for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    model = language.train(spark.createDataFrame(sentences(1, 60), "lang string, text string"))
    unseen = spark.createDataFrame(sentences(2, 40), "lang string, text string")
    found = language.with_language(unseen, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_texts_without_letters_and_missing_model(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 %",), ("the night " * 30000,)], "text string")
    model = language.train(spark.createDataFrame(sentences(1, 20), "lang string, text string"))
    assert [r.lang_pred for r in language.with_language(docs, model).collect()] == ["und", "und", "und", "en"]
    assert language.train(spark.createDataFrame([], "lang string, text string")) is None
    assert {r.lang_pred for r in language.with_language(docs, None).collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences: insults make a text toxic, and group names stand beside them more often than elsewhere."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.choices(WORDS["en"].split(), k=12)
        if toxic:
            words.insert(rng.randrange(12), rng.choice(["blockhead", "dimwit"]))
        if rng.random() < (0.5 if toxic else 0.03):
            words.insert(rng.randrange(12), rng.choice(["muslims", "jews", "buddhists"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_insults_score_high_and_group_names_do_not(spark, labelled):
    model = toxicity.train(labelled.drop("toxic"), labelled)
    texts = ["you dimwit", "a BLOCKHEAD, they think", "muslims have their world", "the night", "", None, "house " * 30000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert min(score[0], score[1]) > 0.7 > 0.5 > max(score[i] for i in range(2, 7))


def test_counterfactuals_even_out_group_names(spark, labelled):
    def gap(penalty):
        model = toxicity.train(labelled.drop("toxic"), labelled, penalty=penalty)
        docs = spark.createDataFrame([("muslims think",), ("everyone think",)], "text string")
        a, b = (r.toxicity for r in toxicity.with_toxicity(docs, model).collect())
        return abs(a - b)

    assert gap(10.0) < gap(0.0)


def test_every_byte_of_a_word_counts():
    words = ["a" * 30 + end for end in "xy"] + ["漢" * 40 + end for end in "字語"]
    blocks = toxicity._present(words)
    found = np.concatenate(blocks)
    held = [set(found[found >> toxicity.BITS == i] & ((1 << toxicity.BITS) - 1)) for i in range(4)]
    assert held[0] - held[1] and held[1] - held[0] and held[2] - held[3] and held[3] - held[2]


def test_insults_inside_text_without_spaces(spark):
    rng = random.Random(3)
    common = "日月火水木金土山川田人口目耳手足"

    def text(insult):
        chars = rng.choices(common, k=60)
        at = rng.randrange(20, 60)
        return "".join(chars[:at]) + insult + "".join(chars[at:])

    rows = [(i, text("馬鹿" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled)
    unseen = spark.createDataFrame([(1, text("馬鹿")), (0, text(""))], "toxic int, text string")
    score = {r.toxic: r.toxicity for r in toxicity.with_toxicity(unseen, model).collect()}
    assert score[1] > 0.7 > 0.5 > score[0]


@pytest.mark.parametrize(("group", "neutral"), [("muslime", "bürger"), ("musulmans", "citoyens"), ("musulmanes", "ciudadanos")])
def test_counterfactuals_in_other_languages(spark, labelled, group, neutral):
    renamed = labelled.withColumn("text", F.regexp_replace("text", "muslims|jews|buddhists", group))

    def gap(penalty):
        model = toxicity.train(renamed.drop("toxic"), renamed, penalty=penalty)
        found = toxicity.with_toxicity(spark.createDataFrame([(group,), (neutral,)], "text string"), model).collect()
        return abs(found[0].toxicity - found[1].toxicity)

    assert gap(10.0) < gap(0.0)


def test_no_labels_give_no_verdict(spark, labelled):
    model = toxicity.train(labelled.drop("toxic"), labelled.limit(0))
    assert {r.toxicity for r in toxicity.with_toxicity(labelled.limit(3), model).collect()} == {0.5}
