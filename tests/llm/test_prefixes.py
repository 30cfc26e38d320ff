import hashlib
import random

from ballotlog.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(conv)
    rows = set()
    for turns, members in nodes.items():
        below = [t for t in nodes if t[: len(turns)] == turns]
        ends = sorted(c for c in members if conversations[c] == turns)
        rows.add((
            min(members), len(turns), min(nodes[turns[:-1]]) if turns else None, len(members),
            sum(len(t) == len(turns) + 1 for t in below),
            sum(not any(len(u) == len(t) + 1 and u[: len(t)] == t for u in below) for t in below),
            sum((len(nodes[t]) - 1) * len(t[-1][1].encode()) for t in below if t),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def trie_of(spark, conversations, **options):
    # The turns are made up for the test.
    turns = [(c, i, role, text, 0) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "depth long")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, **options).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def test_trie_equals_brute_force(spark):
    rng = random.Random(3)
    conversations = {c * 1000: tuple(("ua"[i % 2], rng.choice(["hé", "x", ""])) for i in range(rng.randrange(6))) for c in range(-3, 90)}
    expected = brute_force(conversations)
    assert trie_of(spark, conversations) == expected
    assert trie_of(spark, conversations, most_counters=1) == expected


def test_one_conversation_and_many_equal_ones(spark):
    single = {7: tuple(("user", str(i)) for i in range(300))}
    assert trie_of(spark, single) == brute_force(single)
    equal = {c: (("user", "same"), ("assistant", "answer")) for c in range(9000)} | {9001: (("user", "same"),)}
    assert {r[:7] for r in trie_of(spark, equal)} == {
        (0, 0, None, 9001, 1, 1, 9000 * 4 + 8999 * 6), (0, 1, 0, 9001, 1, 1, 9000 * 4 + 8999 * 6), (0, 2, 0, 9000, 0, 1, 8999 * 6)
    }


def test_nulls_and_no_rows(spark):
    rows = [(1, None, None, "a", 0), (1, 0, "u", None, 0), (2, 0, "", "a", 0), (2, 5, "u", "", 0), (None, 1, "u", "left out", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert prefix_trie(turns.limit(0)).collect() == []
