import os

import numpy as np
from tokenizers import Tokenizer

from ballotlog.llm.packing import OpenSequences, pack, token_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def test_fullest_sequence_with_room_is_taken():
    bins = OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 5, 4, 5, 7, 8, 9)] == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0), (3, 0), (4, 0)]
    assert bins.place(3) == (2, 7)  # the fullest, with 2 free, was closed for the piece of 9


def test_pieces_hold_the_tokenizer_ids(spark):
    texts = [None, "", "Hello  world's\n\n end ", "ab cd " * 3000, "é日本🙂 \t1234", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = token_pieces(docs, VOCABULARY + ".tiktoken").orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY + ".json")
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own[:-1]]]).tolist()
        assert all(r.length == 2048 for r in own[1:])


def test_sequences_are_gapless_and_few(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 60, 3000).tolist() + [64] * 5 + [0]
    pieces = spark.createDataFrame([(i // 2, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(7)
    rows = pack(pieces, size=64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i // 2, n) for i, n in enumerate(lengths))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(lengths) / 64 * 1.03 + 2


def test_no_pieces_give_no_sequences(spark):
    assert pack(spark.createDataFrame([], "length long")).collect() == []
