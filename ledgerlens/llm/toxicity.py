"""A counterfactual-regularised classifier of toxic texts.

A text is described by how often each of its words and word beginnings occurs,
hashed into buckets. A bucket is scaled by how much more often it occurs in
toxic examples than in others, and a logistic regression weighs the buckets.

Insults often stand next to the name of a group of people, so a plain classifier
learns to distrust the name itself. Here every example's sentences that name a
group are repeated with the name of another group, or with a neutral word, in
its place. Training penalises the squared change of the score that this causes,
so that a neutral sentence about a group scores like one about people.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality_classifier import held_out
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import hash_words, mix, pieces_of, split_words

# Words that can take each other's place in a sentence. The first of each group is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "foreigners",
     "gays", "lesbians", "africans", "arabs", "asians", "europeans", "mexicans", "indians"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee", "foreigner"),
    ("local", "female", "male", "islamic", "jewish", "black", "white", "asian", "african", "latino", "gay", "lesbian", "bisexual",
     "transgender", "queer", "straight", "disabled", "deaf", "blind", "elderly"),
)
MAX_EXAMPLES = 20_000      # about so many labelled texts are learned from, chosen by their keys' hashes
EXAMPLE_PARTS = 8          # of so many texts, so that each pass over them has a fixed number of tasks and results
BITS = 18                  # of a bucket's number
BEGINNINGS = (4, 5, 6, 7)  # bytes
SCALE = 5.0
RIDGE = 1e-4
FAIRNESS = 1.0             # weight of the mean squared change of a score when a group is swapped
STEPS = 40
MEMORY = 8                 # past steps that shape the next one

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SENTENCE = re.compile(r"[^.!?\n]+")


def bucket_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, buckets and values, in order: the root of a bucket's share in the words of a text."""
    words = split_words(texts, _LETTERS)
    sizes, counts = words.ends - words.starts, np.diff(words.first)
    rows = np.repeat(np.arange(len(texts)), counts)
    keys = [(rows << BITS) | (hash_words(words) >> np.uint64(64 - BITS)).astype(np.int64)]
    for k in BEGINNINGS:
        longer = sizes > k
        begun = hash_words(words._replace(starts=words.starts[longer], ends=words.starts[longer] + k))
        keys.append((rows[longer] << BITS) | (mix(begun + np.uint64(k)) >> np.uint64(64 - BITS)).astype(np.int64))
    found, n = np.unique(np.concatenate(keys), return_counts=True)
    rows = found >> BITS
    return rows, found & ((1 << BITS) - 1), SCALE * np.sqrt(n / np.maximum(counts, 1)[rows])


def swapper(groups: tuple[tuple[str, ...], ...]) -> Callable[[str], list[tuple[str, str]]]:
    """A function that pairs each sentence naming a group with itself about others: about the neutral term, and about the next in the list."""
    following = {term: (group[0], group[(i + 1) % len(group)]) for group in groups for i, term in enumerate(group)}
    if not following:
        return lambda text: []
    named = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")\b", re.IGNORECASE)

    def swap(text: str) -> list[tuple[str, str]]:
        sentences = [s for s in _SENTENCE.findall(text) if named.search(s)] if named.search(text) else []
        return [(s, named.sub(lambda m, i=i: following[m[0].lower()][i], s)) for s in sentences for i in (0, 1)]

    return swap


def _examples(texts: DataFrame, groups: tuple[tuple[str, ...], ...]) -> DataFrame:
    """For rows (text, label) their buckets and values; for swapped sentences, with a null label, what the swap changes."""
    swap = swapper(groups)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch):
                swaps = [pair for text in part["text"].to_pylist() for pair in swap(text or "")]
                both = [bucket_shares(pa.array([pair[i] for pair in swaps], pa.string())) for i in (0, 1)]
                changed, at = np.unique(np.concatenate([(r << BITS) | b for r, b, _ in both]), return_inverse=True)
                change = np.bincount(at, np.concatenate((-both[0][2], both[1][2])), len(changed))
                changed, change = changed[change != 0], change[change != 0]
                rows, buckets, values = bucket_shares(part["text"])
                sizes = np.concatenate((np.bincount(rows, minlength=part.num_rows), np.bincount(changed >> BITS, minlength=len(swaps))))
                ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                buckets = np.concatenate((buckets, changed & ((1 << BITS) - 1)))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part["label"], pa.nulls(len(swaps), pa.int32())]), pa.ListArray.from_arrays(ends, pa.array(buckets, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate((values, change)), pa.float32()))], ["label", "buckets", "shares"])

    return texts.mapInArrow(measure, "label int, buckets array<int>, shares array<float>")


def _total(examples: DataFrame, work: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of an array of fixed size that ``work`` makes from labels (-1: a swap), rows, buckets and values; one array a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                lists = batch["buckets"]
                rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
                own = work(batch["label"].fill_null(-1).to_numpy(zero_copy_only=False), rows, lists.flatten().to_numpy(), batch["shares"].flatten().to_numpy())
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    parts = examples.mapInArrow(run, "total binary").collect()
    return sum((np.frombuffer(row["total"], np.float32) for row in parts), np.zeros(size))


def descend(slope: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """The smallest value of a smooth convex function, by limited-memory quasi-Newton steps."""
    value, gradient = slope(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        step, shares = gradient.copy(), []
        for s, y in reversed(past):
            shares.append(s @ step / (s @ y))
            step -= shares[-1] * y
        step *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.linalg.norm(gradient))
        for (s, y), share in zip(past, reversed(shares)):
            step += s * (share - y @ step / (s @ y))
        size = 1.0
        while (new := slope(x - size * step))[0] > value - 1e-4 * size * (gradient @ step) and size > 1e-4:
            size /= 2
        if new[0] >= value:
            break
        s, y = -size * step, new[1] - gradient
        past = [*past, (s, y)][-MEMORY:] if s @ y > 0 else past
        small = value - new[0] < 1e-3 * abs(value)
        x, (value, gradient) = x + s, new
        if small:
            break
    return x


class Weights(NamedTuple):
    """What each bucket adds to the log odds, and the log odds of a text without words."""

    buckets: np.ndarray
    start: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, buckets, values = bucket_shares(texts)
        odds = self.start + np.bincount(rows, values * self.buckets[buckets], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(texts: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = FAIRNESS) -> Weights:
    """Fit to rows (text, label int 0 or 1). Without examples of both labels, every text gets the same score."""
    size = 1 << BITS
    examples = stored(_examples(texts.repartition(EXAMPLE_PARTS), groups), "toxicity_examples").coalesce(EXAMPLE_PARTS)

    def count(labels, rows, buckets, shares):
        seen = [np.bincount(buckets[labels[rows] == k], minlength=size) for k in (0, 1)]
        return np.concatenate((*seen, [(labels == k).sum() for k in (0, 1, -1)])).astype(float)

    seen = _total(examples, count, 2 * size + 3)
    clean, toxic, swaps = seen[2 * size:]
    odds = np.log((toxic + 1) / (clean + 2))
    if not clean or not toxic:
        return Weights(np.zeros(size, np.float32), odds)
    ratio = np.log((seen[size:2 * size] + 1) / toxic) - np.log((seen[:size] + 1) / clean)

    def slope(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, start = (x[:-1] * ratio).astype(np.float32), x[-1]

        def add(labels, rows, buckets, shares):
            sums = np.bincount(rows, shares * weights[buckets], len(labels))
            swap, sign = labels < 0, 1 - 2 * labels
            z = np.clip(sign * (sums + start), -500, 500)
            loss = np.where(swap, fairness / max(swaps, 1) * sums ** 2, np.logaddexp(0, z) / (clean + toxic))
            rise = np.where(swap, 2 * fairness / max(swaps, 1) * sums, sign / (1 + np.exp(-z)) / (clean + toxic))
            return np.concatenate((np.bincount(buckets, shares * rise[rows], size), [rise[~swap].sum(), loss.sum()]))

        total = _total(examples, add, size + 2)
        return total[-1] + RIDGE / 2 * x[:-1] @ x[:-1], np.append(total[:-2] * ratio + RIDGE * x[:-1], total[-2])

    found = descend(slope, np.append(np.zeros(size), odds))
    return Weights((found[:-1] * ratio).astype(np.float32), found[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = MAX_EXAMPLES) -> DataFrame:
    """(text, label) of about ``most`` labelled rows, or all if there are fewer, without those that ``held_out`` names.

    Rows are chosen by the hash of their key. Only the chosen keys, whose number
    is bounded, are sent to the texts; texts aren't shuffled for the join.
    """
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)").where(~held_out("_key")).distinct()
    share = min(1.0, most / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key").select("text", "label")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", threshold: float = 0.5,
                   groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> DataFrame:
    """Score all texts after learning from those that ``labels`` marks 0 or 1.

    Returns one row per row of ``docs``: its key, held_out (not learned from),
    score (0 to 1, higher: label 1 is likelier) and predicted (1 from
    ``threshold`` on). Null and empty texts get the score of a text without
    words. Rows with a null key are scored but not learned from. A row that
    ``labels`` marks both 0 and 1 counts as both. Other columns are ignored.
    """
    model = fit(labelled_texts(docs, labels, key, text, label), groups)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch):
                yield pa.RecordBatch.from_arrays([part["key"], part["held_out"], pa.array(model.scores(part["text"]))], ["key", "held_out", "score"])

    rows = docs.select(F.col(key).alias("key"), held_out(key).alias("held_out"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, rows.select("key", "held_out").schema.add("score", "double"))
    return scored.select(F.col("key").alias(key), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
