"""Words and word shingles of whole Arrow batches of texts, as NumPy arrays.

A word is a maximal run of characters other than the six ASCII white-space
characters. Words are compared by 64-bit hashes of their UTF-8 bytes, in
which the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2_000_000
WORDS_PER_BLOCK = 32_768

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of a batch. Words ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray    # the bytes of all texts
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mixing of 64-bit integers, so that all their bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces_of(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def raw_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins in them (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray = _IS_WORD) -> Words:
    """The words of every text; a word never reaches over the end of its text.

    ``inside`` tells for each of the 256 bytes whether it belongs to words.
    """
    data, offsets = raw_texts(texts)
    word = inside[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    opens[edge] = word[edge]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[edge - 1] = word[edge - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, by differences of one running polynomial over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    for a in range(0, len(out), WORDS_PER_BLOCK):
        starts, ends = words.starts[a:a + WORDS_PER_BLOCK], words.ends[a:a + WORDS_PER_BLOCK]
        low = starts[0]
        up, down = _power_tables(int(ends[-1] - low) + 1)
        sums = np.zeros(int(ends[-1] - low) + 1, np.uint64)
        np.cumsum(_LOWER[words.data[low:ends[-1]]] * up[:len(sums) - 1], out=sums[1:])
        out[a:a + len(starts)] = mix((sums[ends - low] - sums[starts - low]) * down[starts - low] + (ends - starts).astype(np.uint64))
    return out


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes = hash_words(words)
    grams = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        grams = mix(grams + hashes[i:i + len(grams)])
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            runs = np.sort(grams[a:b - width + 1])
            yield runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)
