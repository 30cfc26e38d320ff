import base64
import os
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlog.llm import bpe
from ballotlog.llm.bpe import SPLIT, TreeEncoder, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoders():
    data = open(RANKS, "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    return TreeEncoder(data), tiktoken.Encoding("same", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("ab theing'\n é1", max_size=60)))
def test_tree_equals_sequential_merging(encoders, text):
    tree, plain = encoders
    ids = np.frombuffer(tree.pack(text), "<u4")
    assert ids.tolist() == plain.encode_ordinary(text)
    assert tree.decode(ids) == text.encode()


def test_one_very_long_piece(encoders):
    tree, plain = encoders
    text = "thequickbrown" * 400
    assert np.frombuffer(tree.pack(text), "<u4").tolist() == plain.encode_ordinary(text)


@pytest.mark.parametrize("run", ["あ", "aab", "é", "あいう"])
def test_very_long_runs_take_seconds(encoders, run):
    tree, plain = encoders
    began = time.process_time()
    ids = np.frombuffer(tree.pack(run * 100_000), "<u4").tolist()
    assert time.process_time() - began < 60
    assert tree.decode(np.array(ids, np.uint32)) == (run * 100_000).encode()
    assert ids == plain.encode_ordinary(run * 100_000)


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=65, max_size=300) | st.text("abthe", min_size=65, max_size=200).map(str.encode))
def test_heap_merges_as_the_short_way(encoders, data):
    tree, _ = encoders
    longer, tree_short = tree._merged_by_heap(data), bpe.SHORT
    bpe.SHORT = 1000
    try:
        assert tree._merged(data) == longer
    finally:
        bpe.SHORT = tree_short


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "", "b"), (None, "x y " * 9000, "c")], "doc_id long, text string, ids string")
    rows = decode(encode(docs, RANKS), RANKS).collect()
    assert sorted(len(r.ids) for r in rows)[:3] == [0, 0, 0]
    assert sorted(bytes(r.decoded).decode() for r in rows) == ["", "", "", "x y " * 9000]
