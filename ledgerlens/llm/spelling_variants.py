"""Groups of words that differ by one letter, such as misspellings and their usual forms.

Words one edit apart have letter counts at a squared distance of at most two.
So letter counts of words are laid out as matrices, one matrix product gives the
distances within a block, and only pairs that pass are compared letter by
letter.

Blocks hold words of two adjacent lengths that agree in their first or in their
last half, since a single edit leaves one half as it is. Blocks of many words
are cut into parts, and each pair of parts meets in a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6        # letters
RAREST = 5          # occurrences
FACTOR = 5          # a word's usual form occurs so many times as often
PART = 2048         # words of a large block that are compared at once
ROWS = 512          # of a matrix product
COLUMNS = 160       # letter counts; letters that share a column only let more pairs pass


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n): how often each run of at least ``shortest`` letters occurs in all texts; A-Z count as a-z."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)).alias("word"))
    capitals, small = (bytes(range(start, start + 26)).decode() for start in (65, 97))
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, small)).otherwise(F.col("word"))
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))


def _block(shorter: Column, side: Column, *of: Column | str) -> Column:
    """A hash of ``of`` that also holds, in its first bits, the magnitude of the words' length and, in its last one, their common half."""
    magnitude = F.floor(F.log2(F.greatest(shorter, F.lit(1)))).cast("long")
    return F.shiftleft(magnitude, 57) + F.shiftleft(F.xxhash64(shorter, *of).bitwiseAND(F.lit((1 << 56) - 1)), 1) + side


def _halves(word: Column) -> Column:
    """The blocks a word belongs to, each with its words' shorter length: those of its first and last half, among words of its length or one letter less."""
    def blocks(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        first, last = F.substring(word, F.lit(1), half), F.substring(word, F.length(word) + half - shorter + 1, shorter - half)
        return [F.struct(shorter.alias("shorter"), F.lit(side).alias("side"), _block(shorter, F.lit(side), part).alias("block")) for side, part in enumerate((first, last))]

    return F.array(*blocks(F.length(word)), *blocks(F.length(word) - 1))


def _blocks(words: DataFrame) -> DataFrame:
    """(block, part, shorter, word, n) of all blocks with several words.

    A block of many words is dealt out to parts. Words of part i meet those of
    part j in the block (i, j), where ``part`` tells them apart; it is null where
    all words of a block are compared with each other.
    """
    entries = stored(words.select("word", "n", F.explode(_halves(F.col("word"))).alias("half")).select("word", "n", "half.*"), "word_blocks")
    sizes = entries.groupBy("block").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("size")).where("size > 1")
    met = entries.join(sizes, "block").withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    pair = _block(F.col("shorter"), F.col("side"), "block", F.least("own", "other"), F.greatest("own", "other"))
    return met.select(pair.alias("block"), F.when(F.col("own") != F.col("other"), F.col("own") < F.col("other")).alias("part"), "shorter", "word", "n")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of letters, zeros at the end, whether one inserted, deleted or replaced letter turns that of ``a`` into that of ``b``."""
    swap = (a != 0).sum(axis=1) > (b != 0).sum(axis=1)
    short, long = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    sizes, more = (short != 0).sum(axis=1), (long != 0).sum(axis=1) - (short != 0).sum(axis=1)
    differs = short != long
    start = np.where(differs.any(axis=1), differs.argmax(axis=1), short.shape[1])
    later = np.zeros_like(differs)
    later[:, :-1] = short[:, :-1] != long[:, 1:]
    places = np.arange(short.shape[1])
    rest = (later & (places >= start[:, None]) & (places < sizes[:, None])).any(axis=1)
    return np.where(more == 0, differs.sum(axis=1) == 1, (more == 1) & ~rest)


def near_pairs(words: list[str], blocks: np.ndarray, parts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart that share a block, each pair once over all blocks.

    ``parts`` is 0 or 1 for words that are compared with the other part alone,
    else -1. Pairs that agree in both halves meet in two blocks and count in that
    of their first half; pairs of one length count in that of their length, which
    ``shorter`` holds for each word's block.
    """
    letters = np.array(words, dtype=np.str_)
    letters = letters.view(np.uint32).reshape(len(words), -1)
    sizes = (letters != 0).sum(axis=1)
    at, place = np.nonzero(letters)
    counts = np.bincount(at * COLUMNS + letters[at, place] % COLUMNS, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)
    squares = (counts * counts).sum(axis=1)
    found = []
    for i in range(0, len(words), ROWS):
        own = slice(i, i + ROWS)
        last = np.searchsorted(blocks, blocks[own][-1], "right")
        others = slice(i, last)
        near = squares[own, None] + squares[None, others] - 2 * counts[own] @ counts[others].T <= 2.5
        near &= (blocks[own, None] == blocks[None, others]) & (np.abs(sizes[own, None] - sizes[None, others]) <= 1)
        near &= (parts[own, None] < 0) | (parts[own, None] != parts[None, others])
        a, b = np.nonzero(np.triu(near, 1))
        found.append((a + i, b + i))
    a, b = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
    least = np.minimum(sizes[a], sizes[b])
    a, b, half = (x[least == shorter[a]] for x in (a, b, least // 2))
    good = one_edit_apart(letters[a], letters[b]) & ((blocks[a] & 1 == 0) | ((letters[a] != letters[b]).argmax(axis=1) < half))
    return a[good], b[good]


def _near_words(blocks: DataFrame) -> DataFrame:
    """(word, near, near_n) for each pair of words one edit apart, in both directions."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = batch if held is None or not held.num_rows else pa.concat_batches([held, batch])
            if held is None or not held.num_rows or batch is not None and held.num_rows < PART:
                continue
            keys = held["block"].to_numpy()
            end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            cuts = [0, *(np.flatnonzero(np.diff(keys[:end] >> 57)) + 1).tolist(), end] if end else []
            for start, stop in zip(cuts, cuts[1:]):
                rows = held.slice(start, stop - start)
                parts = rows["part"].cast(pa.int8()).fill_null(-1).to_numpy(zero_copy_only=False)
                a, b = near_pairs(rows["word"].to_pylist(), keys[start:stop], parts, rows["shorter"].to_numpy())
                a, b = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
                yield pa.RecordBatch.from_arrays([rows["word"].take(a), rows["word"].take(b), rows["n"].take(b)], ["word", "near", "near_n"])
            held = held.slice(end)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): where the links end. Each round doubles the steps taken; forms get more frequent, so links never lead back."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def group_variants(counts: DataFrame, rarest: int = RAREST, factor: int = FACTOR) -> DataFrame:
    """The usual form of every word that occurs at least ``rarest`` times.

    ``counts`` has one row (word, n) for each word. Two words are near if they
    differ by one inserted, deleted or replaced letter. A word's form is its most
    frequent near word (ties: the smallest), if that occurs ``factor`` times as
    often. Returns word, form (null if none), root (where forms lead in the end; the word
    itself if it has none), n, n_near and form_n. Null words and counts are left out.
    """
    words = stored(counts.where(F.col("word").isNotNull() & (F.col("n") >= rarest)).select("word", "n"), "frequent_words")
    best = _near_words(_blocks(words)).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= factor * F.col("n")
    near = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.order")).alias("form_n")), "near_words")
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, rarest: int = RAREST, factor: int = FACTOR) -> DataFrame:
    """``group_variants`` of the words of at least ``shortest`` letters in all texts; null and empty texts have none, repeated rows count each time."""
    return group_variants(count_words(docs, text, shortest), rarest, factor)
