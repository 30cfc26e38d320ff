import random
from collections import Counter

import pytest

from ballotlog.llm.spelling import acceptor, near_words, one_edit_pairs, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def random_words(rng, n, letters="ab", lengths=(1, 9)):
    return sorted({"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(n)})


def test_acceptor_is_minimal():
    states, _ = acceptor(["tap", "taps", "top", "tops"])
    assert len(states) == 5


def test_composition_equals_brute_force():
    rng = random.Random(5)
    for letters in ("ab", "abcé"):
        words = random_words(rng, 150, letters)
        for places in (1, 3, 99):
            found = [frozenset((words[i], words[j])) for i, j in one_edit_pairs(words, places)]
            differ = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            expected = {frozenset((a, b)) for a in words for b in words if one_edit(a, b) and differ(a, b) < places}
            assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("most_words", [20_000, 3])
def test_pairs_over_all_groups_equal_brute_force(spark, most_words):
    words = random_words(random.Random(6), 120, "abü", (1, 8)) + ["shared" * 5 + c for c in "abcdefg"]
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = Counter(tuple(r) for r in near_words(vocabulary, most_words).collect())
    assert found == Counter((a, b, n) for a in words for n, b in enumerate(words) if one_edit(a, b))


def test_forms_and_roots_equal_brute_force(spark):
    rng = random.Random(7)
    counts = {w: rng.choice([2, 3, 25, 40, 300]) for w in random_words(rng, 40, "abc", (3, 5))}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("once",), ("ab",), ("ab",)]
    found = spelling_variants(spark.createDataFrame(rows, "word string"), least_length=3)
    assert {tuple(r) for r in found.collect()} == brute_force(counts, 10)


def test_very_long_and_missing_words(spark):
    long = "é" * 20_000
    docs = spark.createDataFrame([(1, f"{long} {long}x, A{long}", 0), (2, None, 0), (3, "", 0), (4, f"{long};{long}X", 0)], "doc_id long, text string, word int")
    words = words_of(docs)
    assert words.count() == 5
    found = {r.word: (r.n, r.n_near) for r in spelling_variants(words).collect()}
    assert found == {long: (2, 1), long + "x": (2, 1)}
    assert spelling_variants(words.limit(0)).collect() == []
