"""Varied byte-pair segmentations with the pieces of a trained SentencePiece model.

Merges are done in the order of the pieces' scores, as in plain encoding, but
each candidate merge may be skipped, by chance and anew for every word of a
text. The same text then has many segmentations, all of which decode to it.

No piece joins the end of a word with the space after it, nor characters that
stand together in no piece, such as letters and punctuation. A text is thus cut
into words, each with the spaces before it, without losing a merge. A hash of
seed, key and place decides which steps of a word are skipped. The same word
with the same steps skipped always gives the same ids, so these are kept.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.words import mix, pieces_of

SPACE = "▁"
CACHED_WORDS = 1_000_000
_MASK = 2 ** 64 - 1
_NEVER = 2 ** 62


def word_pattern(pieces: list[str]) -> re.Pattern[str]:
    """Matches runs of characters that pieces may join, with the spaces before them."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        joined = set(piece.lstrip(SPACE))
        if len(joined) and not joined <= group.get(piece[-1], set()):
            joined = joined.union(*(group.get(c, ()) for c in joined))
            group.update(dict.fromkeys(joined, joined))
    classes = {id(g): "".join(map(re.escape, sorted(g))) for g in group.values() if SPACE not in g}
    return re.compile(" *(?:" + "".join(f"[{c}]+|" for c in sorted(classes.values(), key=len, reverse=True)) + r"[^ ])| +")


class PieceCoder:
    """Encoding with merge-dropout, and decoding, by one model."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        names = [pieces.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.order = [names[i] for i in sorted(plain, key=lambda i: (-pieces.get_score(i), i))]
        self.ranks = {name: rank << 32 for rank, name in enumerate(self.order)}
        self.bytes = [next(i for i in range(size) if pieces.is_byte(i) and int(names[i][1:-1], 16) == b) for b in range(256)]
        raw = [b""] * size
        for i in plain:
            raw[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        self.words = word_pattern([names[i] for i in plain if len(names[i].lstrip(SPACE)) > 1])
        self.raw = pa.array(raw, pa.large_binary())
        self.rate = -math.inf if dropout <= 0 else -0.0 if dropout >= 1 else 1 / math.log1p(-dropout)
        # For each word: the number of steps without a skip, the ids, and the same by the next step skipped.
        self.seed, self.n_known, self.known = seed, 0, {}

    def _next_skip(self, skip: int, state: int) -> tuple[int, int]:
        """The step skipped after step ``skip``, and the state that gives the one after it."""
        state = (state * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & _MASK
        return skip + 1 + int(math.log(((state >> 12) + 0.5) * 2.0 ** -52) * self.rate), state

    def segment(self, word: str, skip: int, state: int) -> tuple[int, list[int], int]:
        """The number of steps, the ids of one word, in which spaces are SPACE, and the number of skips.

        The agenda holds candidate merges as numbers: the rank of the piece that
        they make, then their place in the word. A step takes the first one that
        is still possible; ``skip`` is the first step that doesn't merge it.
        """
        symbols: list[str | None] = list(word)
        size = len(word)
        before, after = list(range(-1, size)), list(range(1, size + 2))
        rank_of, order, step, skips = self.ranks.get, self.order, -1, 0
        agenda = [rank + i for i, pair in enumerate(map(str.__add__, word, word[1:])) if (rank := rank_of(pair)) is not None]
        heapify(agenda)
        while agenda:
            merge = heappop(agenda)
            i, pair = merge & 0xFFFFFFFF, order[merge >> 32]
            j = after[i]
            left, right = symbols[i], symbols[j] if j < size else None
            if left is None or right is None or left + right != pair:
                continue
            step += 1
            if step == skip:
                skip, state = self._next_skip(skip, state)
                skips += 1
                continue
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of(pair + symbols[k])) is not None:
                    heappush(agenda, rank + i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] + pair)) is not None:
                heappush(agenda, rank + h)
        ids: list[int] = []
        for s in symbols:
            if s is not None:
                ids += [self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()]
        return step + 1, ids, skips

    def encode(self, text: str, key: int) -> bytes:
        """The ids of a text as 32-bit integers; ``key`` varies the steps skipped."""
        words = self.words.findall(" " + text) if text else []
        start = mix(mix(np.array([key & _MASK], np.uint64)) + np.uint64(self.seed & _MASK))
        states = mix(start + np.arange(len(words), dtype=np.uint64))
        skips = np.minimum(np.log(((states >> np.uint64(12)) + 0.5) * 2.0 ** -52) * self.rate, _NEVER).astype(np.int64)
        if self.n_known > CACHED_WORDS:
            self.known.clear()
            self.n_known = 0
        find, vary = self.known.get, self._vary
        return b"".join([node[1] if (node := find(word)) and skip >= node[0] else vary(word, skip, state)
                         for word, skip, state in zip(words, skips.tolist(), states.tolist())])

    def _vary(self, word: str, skip: int, state: int) -> bytes:
        known, name, depth, first = self.known, word, 0, (skip, state)
        while (node := known.get(name)) and skip < node[0]:
            known, name, depth = node[2], skip, depth + 1
            skip, state = self._next_skip(skip, state)
        if node:
            return node[1]
        steps, ids, skips = self.segment(word.replace(" ", SPACE), *first)
        coded = array("i", ids).tobytes()
        if skips == depth:
            known[name] = (steps, coded, {})
            self.n_known += 1
        return coded

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids."""
        flat = self.raw.take(ids.flatten())
        ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        bounds = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        raw = memoryview(flat.buffers()[2] or b"")
        return pa.array([bytes(raw[a + 1:b]).decode(errors="replace") for a, b in zip(bounds, bounds[1:])], pa.string())


@lru_cache(maxsize=2)
def piece_coder(model: bytes, dropout: float, seed: int) -> PieceCoder:
    """The coder of this process, which keeps its words from task to task."""
    return PieceCoder(model, dropout, seed)


def encode_texts(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: key, ids array<int>, n_ids, and whether decoding gives the text back (lossless).

    ``key`` holds integers; with the same seed, a row with the same key and text
    always gets the same ids, and dropout 0 gives the model's own encoding. Null
    texts give null ids, empty ones none. Texts that hold the character U+2581
    decode with spaces instead, as with any such model. Null keys count as 0.
    Rows keep their number; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value, dropout, seed)
        for batch in batches:
            for part in pieces_of(batch, text):
                texts = part[text].to_pylist()
                coded = [coder.encode(t or "", k or 0) for t, k in zip(texts, part[key].to_pylist())]
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))
                back = coder.decode(ids)
                same = [t is None or t == b for t, b in zip(texts, back.to_pylist())]
                ids = pa.ListArray.from_arrays(pa.array(ends), ids.values, mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays([part[key], ids, pa.array(np.diff(ends)), pa.array(same)], [key, "ids", "n_ids", "lossless"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"{key} {kind}, ids array<int>, n_ids int, lossless boolean")


def decode_texts(coded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts (key, text) of rows with ids; null ids give a null text."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value, 0.0, 0)
        for batch in batches:
            texts = [None if missing else t for t, missing in zip(coder.decode(batch[ids]).to_pylist(), batch[ids].is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(texts, pa.string())], [key, "text"])

    return coded.select(key, ids).mapInArrow(decode, f"{key} {coded.schema[key].dataType.simpleString()}, text string")
