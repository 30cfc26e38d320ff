"""Packing token pieces into training sequences by bounded-space best fit.

Each task keeps a fixed number of open sequences in a bitset keyed by free
space. A piece goes to the fullest open sequence that has room; when none has
and all are in use, the fullest is closed for a new one. Pieces stream
through, so a task holds one batch and its open sequences, whatever its size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlog.llm.bpe import SPLIT
from ballotlog.llm.storage import arrow_type, saved, text_batches

PACKED = "sequence_id", "offset"


class OpenSequences:
    """At most ``slots`` open sequences of ``size`` tokens; bit f is set when one has f tokens free."""

    def __init__(self, size: int, slots: int, first_id: int):
        self.size, self.slots, self.next_id = size, slots, first_id
        self.used, self.bits = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.used -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens, at most ``size``."""
        room = self.bits >> length
        if room:
            free = length + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.used == self.slots:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.used += 1
        return sequence, self.size - free


@lru_cache(2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, rank_file: str, size: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """Tokenise each whole text, add ``end_id``, and cut only what is longer than ``size``.

    One row per piece: the other columns, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    The first piece of a long document is the short one. A null or empty text
    is the end token alone; columns of the same names are replaced.
    """
    text_batches(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in {"piece", "start", "length", "ids"}])
    rest = [c for c in kept.columns if c != text]
    schema = T.StructType([kept.schema[c] for c in rest]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, target = _encoding(ranks).encode_ordinary, arrow_type(schema)
        for batch in batches:
            rows, out = [], ([], [], [], [])
            for i, value in enumerate(batch.column(text)):
                ids = np.array([*encode(value.as_py() or ""), end_id], "<u4")
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size) if piece else 0
                    rows.append(i)
                    for column, x in zip(out, (piece, start, end - start, ids[start:end].tobytes())):
                        column.append(x)
            same = batch.select(rest).take(pa.array(rows, "int64")).columns
            yield pa.RecordBatch.from_arrays([*same, *[pa.array(x, target.field(len(rest) + k).type) for k, x in enumerate(out)]], schema=target)

    return kept.mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int = 2048, slots: int = 1024, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` in it to pieces of 0 to ``size`` tokens.

    Every task packs its own pieces. What its last open sequences hold is
    then packed once more, together with those of other tasks, as whole
    blocks. Ids are unique, not consecutive. Columns of the same names are
    replaced, repeated rows are pieces of their own.
    """
    kept = pieces.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in PACKED])
    schema = T.StructType([*kept.schema.fields]).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, target = OpenSequences(size, slots, TaskContext.get().partitionId() << 40), arrow_type(schema)
        for batch in batches:
            lengths = np.asarray(batch.column(length))
            places = np.zeros((len(lengths), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                places[i] = bins.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0]), pa.array(places[:, 1])], schema=target)

    placed = saved(kept.mapInArrow(place, schema), "packed")
    return _merge_ends(placed, size, slots, length)


def _merge_ends(placed: DataFrame, size: int, slots: int, length: str) -> DataFrame:
    """Move sequences that tasks left partly filled into others, as blocks.

    There are at most ``slots`` of them for each task, and a sixty-fourth as
    many tasks pack them.
    """
    fields = "sequence_id long, to long, shift long"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, slots, -1 << 62 | TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, filled = (np.asarray(batch.column(i)) for i in (0, 1))
            order = np.argsort(-filled, kind="stable")
            moved = np.array([bins.place(n) for n in filled[order].tolist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[order], moved[:, 0], moved[:, 1])], ["sequence_id", "to", "shift"])

    filled = placed.groupBy("sequence_id").agg(F.sum(length).cast("long").alias("filled"))
    ends = filled.where(F.col("filled") <= size - size // 16).repartition(1 + placed.rdd.getNumPartitions() // 64)
    moves = saved(ends.mapInArrow(join, fields), "moves")
    return placed.join(moves, "sequence_id", "left").select(
        *[F.col(f"`{c}`") for c in placed.columns if c not in PACKED],
        F.coalesce("to", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
