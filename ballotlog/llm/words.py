"""Hashes of words and word shingles, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the controls 0x09-0x0D. Word
hashes are polynomials over the text's bytes, read off one running sum, so a
batch costs a few array operations and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_RANDOM = np.random.default_rng(20240905)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def _scales(n: int) -> list[np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES)
        _POWERS[:] = [_powers(int(_STEP), size), _powers(pow(int(_STEP), -1, 2**64), size)]
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, of any length; equal bytes hash alike wherever they stand."""
    up, down = _scales(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_blocks(texts: pa.Array, fold: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of consecutive texts, about ``BLOCK_BYTES`` of text at a time (a longer text is one block).

    Yields the first text's index, the bytes, each word's start and end in
    them, its hash, and for each text the index of its first word (one more
    at the end). A null text has no words. ``fold`` reads A-Z as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    table = _FOLDED if fold else _BYTES
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        inside = _IS_WORD[block]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = cuts[(cuts > 0) & (cuts < len(block))]
        starts[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _scales(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * up[: len(block)], out=total[1:])
        yield first, block, start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, cuts)
        first = last


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; shorter input gives none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, step, span = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if width & span:
            out = mix(out * _STEP + step[done : done + n])
            done += span
        if done == width:
            return out
        step = mix(step[:-span] * _STEP + step[span:])
        span *= 2


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its lower-cased ``width``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    for _, _, _, _, words, cuts in word_blocks(texts, fold=True):
        every = windows(words, width)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= width:
                yield np.unique(every[a : b - width + 1])
            else:
                yield windows(words[a:b], b - a) if b > a else words[:0]
