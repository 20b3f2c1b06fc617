"""Best-fit packing of tokenised texts into sequences of a fixed length.

Tasks first pack the pieces that they have read, each into the fullest
sequence with room for it. Sequences that are nearly full are done. The
others travel on as items: every round brings them together in fewer tasks,
which pack them again, until one task is left or a round gains nothing. A
sequence carries its pieces along, at most one for each token, so no row and
no task grows with the input.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import pieces_of

NEARLY_FULL = 0.995
FAN_IN = 8
BINS_PER_TASK = 50_000  # that a later round packs together
CACHED_WORDS = 1_000_000
MARK = "<|endoftext|>"


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words, one after another. Words
    are encoded once and kept while there is room.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.mark = self.tokenizer.token_to_id(MARK)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if "<|" not in w]
        for a in range(0, len(plain), 1000):  # a mark between words tells where each begins
            some = plain[a:a + 1000]
            ids = self._ids(MARK.join(some))
            cuts = [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            raw = ids.tobytes()
            self.known.update((w, raw[4 * (x + 1):4 * y]) for w, x, y in zip(some, cuts, cuts[1:]))
        self.known.update((w, self._ids(w).tobytes()) for w in words if "<|" in w)

    def encode(self, texts: pa.Array) -> tuple[memoryview, np.ndarray]:
        """All ids as little-endian 32-bit integers, and where in these bytes each text begins."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        starts = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        return memoryview(ids.buffers()[2] or b""), starts[bounds - bounds[0]]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from task to task."""
    return WordEncoder(vocabulary)


def best_fit(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, each into the fullest bin with room for it; returns each bin's items.

    ``rooms`` has a bit for every amount of free room that some bin has, so the
    tightest bin is found without a search over bins.
    """
    sizes, bins, by_room, rooms = list(sizes), [], [[] for _ in range(capacity + 1)], 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if fitting := rooms >> sizes[i]:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        if left := room - sizes[i]:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _packed(items: list[tuple[int, list]], capacity: int, round_: int) -> Iterator[pa.RecordBatch]:
    """Pack (size, pieces) items and yield the sequences; their ids tell round, task and place."""
    task = (round_ << 56) | (TaskContext.get().partitionId() << 28)
    bins = best_fit([size for size, _ in items], capacity)
    for a in range(0, len(bins), 2000):
        some = bins[a:a + 2000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(task + a, task + a + len(some)), pa.int64()),
             pa.array([sum(items[i][0] for i in b) for b in some], pa.int64()),
             pa.array([[p for i in b for p in items[i][1]] for b in some], pa.list_(PIECE))],
            ["sequence_id", "size", "pieces"])


PIECE = pa.struct([("row", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
SEQUENCES = "sequence_id long, size long, pieces array<struct<row: {}, piece: int, start: long, length: long, ids_crc32: long>>"


def _cut(rows: list, ids: memoryview, starts: np.ndarray, capacity: int, end: bytes) -> Iterator[tuple[int, list]]:
    for i, row in enumerate(rows):
        text = bytes(ids[starts[i]:starts[i + 1]]) + end
        for piece, at in enumerate(range(0, len(text), 4 * capacity)):
            part = text[at:at + 4 * capacity]
            yield len(part) // 4, [(row, piece, at // 4, len(part) // 4, zlib.crc32(part))]


def pack_texts(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text",
               encoder: Callable[[str], WordEncoder] = word_encoder) -> DataFrame:
    """Tokenise every text, add ``end_id`` and pack all pieces into sequences of at most ``capacity`` ids.

    ``vocabulary`` is the content of a tokenizer's JSON file. Only texts longer
    than a sequence are cut. Returns per piece: key, piece (from 0), start (the
    text's ids before it), length, ids_crc32 (of its little-endian 32-bit ids),
    sequence_id and offset (its place there, without gaps from 0). A null text
    counts as empty and still takes its ``end_id``. Repeated rows and null keys
    are packed like any others; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared, end = spark.sparkContext.broadcast(vocabulary), end_id.to_bytes(4, "little")
    key_type = docs.schema[key].dataType.simpleString()
    schema, least = SEQUENCES.format("long"), int(NEARLY_FULL * capacity)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, items = encoder(shared.value), []
        for batch in batches:
            for part in pieces_of(batch, text, 16_000_000):
                items += _cut(part[key].to_pylist(), *model.encode(part[text]), capacity, end)
        yield from _packed(items, capacity, 0)

    def again(round_: int) -> Callable:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = []
            for batch in batches:
                pieces = batch["pieces"].to_pylist()
                items += [(size, [tuple(p.values()) for p in own]) for size, own in zip(batch["size"].to_pylist(), pieces)]
            yield from _packed(items, capacity, round_)
        return pack

    current = stored(docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(first, schema), "packed")
    done = current.where(F.col("size") >= least)
    rest, tasks, round_ = current.where(F.col("size") < least), current.rdd.getNumPartitions(), 0
    n = rest.count()
    while tasks > 1 and n > 1:
        round_, tasks = round_ + 1, max(-(-tasks // FAN_IN), -(-n // BINS_PER_TASK))
        current = stored(rest.select("size", "pieces").repartition(tasks).mapInArrow(again(round_), schema), "packed")
        done, before = done.union(current.where(F.col("size") >= least)), n
        rest = current.where(F.col("size") < least)
        n = rest.count()
        if tasks > 1 and n > 0.99 * before:
            break
    offset = F.expr("aggregate(slice(pieces, 1, place), 0L, (n, p) -> n + p.length)")
    return (done.union(rest).select("sequence_id", "pieces", F.posexplode("pieces").alias("place", "p"))
            .select(F.col("p.row").cast(key_type).alias(key), "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", offset.alias("offset")))
