import random

from ballotlog.llm.near import near_duplicates

BREAKS = "".join(chr(c) for c in (32, *range(9, 14)))


def shingles(text):
    words = "".join(" " if c in BREAKS else c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return {doc_id: (len(sets[i]), min(groups[root(i)])) for i, (doc_id, _) in enumerate(rows)}


def test_components_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", "one", "One\n", "a b c d", "a b c d e", "a  b c d", " \t"]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 30, 120, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(14)):  # chains of edits: ends may be linked only through the middle
            for _ in range(max(1, len(base) // 60)):
                base[rng.randrange(len(base))] = f"x{rng.randrange(4000)}"
            texts.append("\t".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, name string")
    found = near_duplicates(docs).collect()
    expected = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "A b"), (None, "c d")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_short_texts_with_one_more_word_are_linked(spark):
    rng = random.Random(4)
    rows = []
    for i in range(0, 600, 2):
        words = [f"w{n}" for n in rng.sample(range(100000), 8)]
        rows += [(i, " ".join(words[:7])), (i + 1, " ".join(words))]  # 3 of 4 shingles are shared
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
