"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: two neighbouring byte strings are encoded apart and
then joined. A join re-encodes a small window around the seam and widens it
until the tokens on both sides are stable. That is provable locally: a token
sequence is the BPE encoding of its bytes exactly when every pair of
neighbouring tokens is the encoding of its own bytes.

Token ids are stored as one binary value of little-endian unsigned 32-bit
integers, the layout of training shards.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlog.llm.storage import text_batches

# The split pattern published with the rank files.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KNOWN_BYTES = 96 << 20
KNOWN_PAIRS = 100_000
SHORT = 64
LEAF_BYTES = 8
LEAF_TOKENS = 4096


class Known(dict):
    """Results of ``compute`` by text or bytes, worked out on first use.

    The table is emptied when it has grown to about ``KNOWN_BYTES``, so a few
    very long keys cannot fill the memory.
    """

    def __init__(self, compute):
        self.compute, self.held = compute, 0

    def __missing__(self, key):
        value = self.compute(key)
        self.held += 200 + 12 * len(key)
        if self.held > KNOWN_BYTES:
            self.clear()
            self.held = 0
        self[key] = value
        return value


class TreeEncoder:
    """BPE over the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.tree = Known(self._tree).__getitem__
        self.merged = Known(self._merged).__getitem__
        self.stable = lru_cache(KNOWN_PAIRS)(self._stable)
        self.pieces = Known(lambda piece: array("I", self.encode(piece.encode("utf-8"))).tobytes())

    def pack(self, text: str) -> bytes:
        """The packed ids of a whole text, piece by piece as the split pattern cuts it."""
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def encode(self, piece: bytes) -> tuple[int, ...]:
        rank = self.ranks.get(piece)
        return self.tree(piece) if rank is None else (rank,)

    def _tree(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF_BYTES:
            return self._merged(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring encodings' bytes."""
        if self.stable(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            window = self.merged(b"".join([self.tokens[i] for i in left[-a:] + right[:b]]))
            before = a == len(left) or self.stable(left[-a - 1], window[0])
            after = b == len(right) or self.stable(window[-1], right[b])
            if before and after:
                return left[:-a] + window + right[b:]
            a = a if before else min(2 * a, len(left))
            b = b if after else min(2 * b, len(right))

    def _stable(self, first: int, second: int) -> bool:
        return self._merged(self.tokens[first] + self.tokens[second]) == (first, second)

    def _merged(self, data: bytes) -> tuple[int, ...]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        if len(data) > SHORT:
            return self._merged_by_heap(data)
        rank, last = self.ranks.get, len(self.tokens)
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[i : i + 2], last) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < last:
            i = pairs.index(best)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(data[cuts[i] : cuts[i + 2]], last)
            if i:
                pairs[i - 1] = rank(data[cuts[i - 1] : cuts[i + 1]], last)
        return tuple([self.ranks[data[i:j]] for i, j in zip(cuts, cuts[1:])])

    def _merged_by_heap(self, data: bytes) -> tuple[int, ...]:
        """The same for long windows: pairs wait in a heap, and parts know where the next and the last one begin."""
        rank, size = self.ranks.get, len(data)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(r, i, i + 2) for i in range(size - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, i, end = heappop(waiting)
            middle = after[i]
            if middle >= size or after[middle] != end:
                continue  # one of the two parts has changed meanwhile
            after[i] = end
            after[middle] = size + 1
            if end < size:
                before[end] = i
                if (r := rank(data[i : after[end]])) is not None:
                    heappush(waiting, (r, i, after[end]))
            if i and (r := rank(data[before[i] : end])) is not None:
                heappush(waiting, (r, before[i], end))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[data[i : after[i]]])
            i = after[i]
        return tuple(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence, joined pairwise up the tree."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join([self.tokens[i] for i in ids.tolist()])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the packed token ids of column ``text``, without special tokens.

    Null and empty texts give an empty value. An existing column named
    ``ids`` is replaced; other columns and repeated rows pass unchanged.
    """
    text_batches(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(ranks).pack)

    return docs.withColumn(ids, packed(F.coalesce(F.col(text), F.lit(""))))


def decode(tokens: DataFrame, rank_file: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add binary column ``data``: the bytes that the packed ``ids`` stand for (null: empty)."""
    text_batches(tokens.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("binary")
    def unpacked(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: encoder(ranks).decode(np.frombuffer(x, "<u4")))

    return tokens.withColumn(data, unpacked(F.coalesce(F.col(ids), F.lit(b""))))
