"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it,
times that of the word within its class, given the same words. Both factors are
softmaxes over weights of hashed features: each of the last words alone (skips)
and the last two together (n-gram). A large class is divided again and again, so
that its words are told apart by a few choices among BRANCHES each. Tasks update
the weights by the gradient over their own texts, and the updates are averaged
by how often each feature occurred.

Classes hold words of like frequency that stand near the same frequent words.
Counts cover all words; those beyond a vocabulary of fixed size are looked up
by a join. Words too rare for CLASSED share one class, which also holds a place
for unseen ones; within it each has its plain share, whatever stands before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored, tree_total
from ledgerlens.llm.words import hash_words, mix, pieces_of, split_words

VOCABULARY = 1 << 19       # words whose counts every task holds
CLASSED = 1 << 16          # of these, the words in classes of their own kind
ANCHORS = 256              # frequent words that tell the others' groups
GROUPS = 8
BINS = (32, 512, 8192)     # ranks at which a group's next class begins
START_SHIFT = np.uint64(43)  # leaves the first 21 bits of a hash
SKIPS = 3
BUCKETS = 1 << 13          # of each kind of feature
BRANCHES = 16              # within a class, each choice is among so many parts or words
CHOICES = 4                # enough for a class that holds all CLASSED words
BRANCH_ROWS = 1 << 14      # of weights for pairs of a feature and a choice
BRANCH_SHIFT = np.uint64(50)  # leaves the first 14 bits of a hash
STEP = 0.2
TOKENS_PER_UPDATE = 32_768
COUNTS_PER_ROW_GROUP = 2_000_000
SMOOTHING = 0.1
END = np.uint64(0xE5D0F7E87)   # stands for the end of a text, and for what is before its start
CLASSES = 2 + GROUPS * (len(BINS) + 1)   # 0: beyond CLASSED, 1: the end


class Vocabulary(NamedTuple):
    """The most frequent words: hashes in order, and for each its rank, count and class."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    starts: np.ndarray  # for each beginning of a hash, the first place where it may be
    choices: np.ndarray  # for each, what leads to it within its class: choice * BRANCHES + branch, or -1; the last row is for other words

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Places in the vocabulary, -1 for other words."""
        last = len(self.hashes) - 1
        if last < 0:
            return np.full(len(tokens), -1)
        at = np.minimum(self.starts[tokens >> START_SHIFT], last)
        late = np.flatnonzero((self.hashes[at] < tokens) & (at < last))
        while len(late):
            at[late] += 1
            late = late[(self.hashes[at[late]] < tokens[late]) & (at[late] < last)]
        return np.where(self.hashes[at] == tokens, at, -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text begins."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = hash_words(words)
    return tokens, first


def _history(tokens: np.ndarray, first: np.ndarray, back: int) -> np.ndarray:
    """The token ``back`` places before each, END where the text hasn't begun."""
    before = np.concatenate((np.full(min(back, len(tokens)), END, np.uint64), tokens[:-back]))
    for i in range(back):
        at = first[:-1] + i
        before[at[at < first[1:]]] = END
    return before


def _summed(docs: DataFrame, text: str, work: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of a float32 array of fixed size that ``work`` makes from their tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = work(_tokens(part[text]) for batch in batches for part in pieces_of(batch, text))
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    totals = docs.select(text).mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32))
    return tree_total(totals, np.add, work(iter(())).astype(np.float32))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each word (by its hash) occurs, ends of texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(at, np.concatenate([n for _, n in held]), len(words)).astype(np.int64)

        for batch in batches:
            for part in pieces_of(batch, text):
                held.append(np.unique(_tokens(part[text])[0], return_counts=True))
                if sum(len(w) for w, _ in held) > COUNTS_PER_ROW_GROUP:
                    held = [merged()]
                    if len(held[0][0]) > COUNTS_PER_ROW_GROUP // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "n"])
                        held = []
        if held:
            words, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _anchor_groups(near: np.ndarray) -> np.ndarray:
    """Cluster anchors by which others stand near them (rows of ``near``)."""
    expected = near.sum(1, keepdims=True) * near.sum(0) / max(near.sum(), 1)
    rows = np.log((near + 1) / (expected + 1))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9
    centres = rows[:1]
    while len(centres) < min(GROUPS, len(rows)):  # the next centre is the row farthest from all others
        centres = np.vstack((centres, rows[np.argmin((rows @ centres.T).max(axis=1))]))
    for _ in range(20):
        group = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[group == g].mean(axis=0) if (group == g).any() else c for g, c in enumerate(centres)])
    return group


def make_vocabulary(docs: DataFrame, text: str, counts: DataFrame) -> Vocabulary:
    """The VOCABULARY most frequent words with their classes."""
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    hashes = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    starts = np.searchsorted(hashes[order], np.arange(1 << 64 - int(START_SHIFT), dtype=np.uint64) << START_SHIFT)
    bare = Vocabulary(hashes[order], order, top["n"].to_numpy().astype(np.int64)[order], np.zeros(len(order), np.int64), starts.astype(np.int32),
                      np.full((len(order) + 1, CHOICES), -1, np.int32))
    shared = docs.sparkSession.sparkContext.broadcast(bare)

    def meet(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        known, near = shared.value, np.zeros(ANCHORS * ANCHORS)
        for tokens, _ in parts:
            at = known.find(tokens)
            rank = np.where(at >= 0, known.ranks[at], ANCHORS)
            for back in range(1, SKIPS + 1):
                both = (rank[back:] < ANCHORS) & (rank[:-back] < ANCHORS)
                near += np.bincount(rank[back:][both] * ANCHORS + rank[:-back][both], minlength=len(near))
        return near

    near = _summed(docs, text, meet).reshape(ANCHORS, ANCHORS).astype(float)
    anchors = np.append(_anchor_groups(near + near.T), GROUPS)

    def neighbours(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        known, total = shared.value, np.zeros(CLASSED * (GROUPS + 1))
        for tokens, _ in parts:
            at = known.find(tokens)
            rank = np.where(at >= 0, known.ranks[at], CLASSED)
            group = anchors[np.minimum(rank, ANCHORS)]
            for back in range(1, SKIPS + 1):
                for here, there in ((rank[back:], group[:-back]), (rank[:-back], group[back:])):
                    own = here < CLASSED
                    total += np.bincount(here[own] * (GROUPS + 1) + there[own], minlength=len(total))
        return total

    table = _summed(docs, text, neighbours).reshape(CLASSED, GROUPS + 1)[:, :GROUPS]
    share = table.sum(axis=0) / max(table.sum(), 1)
    group = ((table + share) / (share + 1e-9)).argmax(axis=1)
    classes = np.where(order < CLASSED, 2 + group[np.minimum(order, CLASSED - 1)] * (len(BINS) + 1) + np.searchsorted(BINS, order, "right"), 0)
    classes[bare.hashes == END] = 1
    return bare._replace(classes=classes, choices=_choices(classes, order))


def _choices(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Number the choices that lead to each word within its class, where words of like rank stay together."""
    order = np.lexsort((ranks, classes))
    first = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    place, sizes = np.empty(len(order), np.int64), np.diff(first)
    place[order] = np.arange(len(order)) - first[classes[order]]
    found, n = np.full((len(order) + 1, CHOICES), -1, np.int32), 0
    for i in range(CHOICES):
        part = BRANCHES ** i
        divided = np.flatnonzero((classes > 0) & (sizes[classes] > part))
        names, choice = np.unique(classes[divided] * CLASSED + place[divided] // (part * BRANCHES), return_inverse=True)
        found[divided, i] = (n + choice) * BRANCHES + place[divided] // part % BRANCHES
        n += len(names)
    return found


def _branch_bias(vocabulary: Vocabulary) -> np.ndarray:
    """For each choice the logarithms of its branches' shares of all occurrences."""
    at, i = np.nonzero(vocabulary.choices >= 0)
    branch = vocabulary.choices[at, i]
    n = np.bincount(branch, vocabulary.counts[at], BRANCHES * (int(branch.max(initial=0)) // BRANCHES + 1)).reshape(-1, BRANCHES)
    return np.log(np.maximum(n, 1e-30) / np.maximum(n.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _features(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of each token's history, one row for each kind of feature."""
    last = [_history(tokens, first, back) for back in range(1, SKIPS + 1)]
    return np.stack([*last, mix(last[0] + mix(last[1]))])


def _class_rows(features: np.ndarray) -> np.ndarray:
    """The rows of weights that features have for the choice of a class."""
    kinds = np.arange(len(features), dtype=np.uint64)[:, None]
    return ((features >> np.uint64(20)) % np.uint64(BUCKETS) + kinds * np.uint64(BUCKETS)).astype(np.uint16)


def _branch_rows(features: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """The rows of weights that features have for choices within classes."""
    kinds = np.arange(len(features), dtype=np.uint64)[:, None]
    names = (choices.astype(np.uint64) * np.uint64(len(features)) + kinds) * np.uint64(0x9E3779B97F4A7C15)
    return (((features ^ names) * np.uint64(0xD1342543DE82EF95)) >> BRANCH_SHIFT).astype(np.uint16)


def _chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax over the sums of the given rows of weights and the bias."""
    chances = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        chances += weights.take(row, axis=0)
    chances += bias
    np.clip(chances, -60, 60, out=chances)
    np.exp(chances, out=chances)
    chances /= (chances @ np.ones(chances.shape[1], np.float32))[:, None]
    return chances


class Weights:
    """Weights that one task learns, with what their steps and their average need.

    Where all kinds of features share the rows, their gradients are summed first.
    """

    def __init__(self, rows: int, width: int, shared: bool):
        self.shared = shared
        self.values, self.squares = np.zeros((rows, width), np.float32), np.ones((rows, width), np.float32)
        self.seen = np.zeros((rows, 1), np.float32)

    def learn(self, bias: np.ndarray, rows: np.ndarray, goal: np.ndarray) -> None:
        """A step along the gradient over some tokens, of which ``goal`` came true."""
        error = -_chances(self.values, bias, rows)
        error[np.arange(len(goal)), goal] += 1
        for row in rows.reshape(-1, rows.size) if self.shared else rows:
            order = np.argsort(row, kind="stable")  # a radix sort, as these are 16-bit numbers
            in_order = row[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(in_order, prepend=-1))
            touched, n = in_order[starts], np.diff(starts, append=len(in_order))
            pairs = error.take(order % len(goal), axis=0).view(np.complex64)  # adds two numbers at a time
            gradient = np.add.reduceat(pairs, starts).view(np.float32)
            squares = self.squares.take(touched, axis=0) + gradient ** 2
            self.squares[touched] = squares
            self.values[touched] += STEP * gradient / np.sqrt(squares)
            self.seen[touched, 0] += n

    def weighted(self) -> np.ndarray:
        return np.hstack((self.values * self.seen, self.seen)).ravel()


def train(docs: DataFrame, text: str, vocabulary: Vocabulary, bias: np.ndarray, branch_bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights for classes and for choices within them, by gradient updates in every task over all its texts, then averaged."""
    shared, rows = docs.sparkSession.sparkContext.broadcast((vocabulary, branch_bias)), (SKIPS + 1) * BUCKETS

    def update(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        known, inner_bias = shared.value
        classes, branches = Weights(rows, CLASSES, shared=False), Weights(BRANCH_ROWS, BRANCHES, shared=True)
        for tokens, first in parts:
            at, features = known.find(tokens), _features(tokens, first)
            wanted = np.where(at >= 0, known.classes[at], 0)
            for a in range(0, len(tokens), TOKENS_PER_UPDATE):
                some = features[:, a:a + TOKENS_PER_UPDATE]
                classes.learn(bias, _class_rows(some), wanted[a:a + TOKENS_PER_UPDATE])
                token, choice, branch = _made(known, at[a:a + TOKENS_PER_UPDATE])
                if len(token):
                    branches.learn(inner_bias.take(choice, axis=0), _branch_rows(some.take(token, axis=1), choice), branch)
        return np.concatenate((classes.weighted(), branches.weighted()))

    total = _summed(docs, text, update)
    parts = total[:rows * (CLASSES + 1)].reshape(rows, -1), total[rows * (CLASSES + 1):].reshape(BRANCH_ROWS, -1)
    return tuple(part[:, :-1] / (part[:, -1:] + 1) for part in parts)


def _made(vocabulary: Vocabulary, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices within classes that give the words at these places: the index of the word, the choice and the branch taken."""
    made = vocabulary.choices.take(at, axis=0, mode="wrap").ravel()
    some = np.flatnonzero(made >= 0)
    return some // CHOICES, made[some] // BRANCHES, made[some] % BRANCHES


def _log_chances(vocabulary: Vocabulary, weights: tuple[np.ndarray, np.ndarray], bias: np.ndarray, branch_bias: np.ndarray,
                 features: np.ndarray, at: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log10 of the chance of each word's class and, within it, of the choices that give the word."""
    chance = _chances(weights[0], bias, _class_rows(features))[np.arange(len(at)), classes]
    token, choice, branch = _made(vocabulary, at)
    if not len(token):
        return np.log10(np.maximum(chance, 1e-30))
    inner = _chances(weights[1], branch_bias.take(choice, axis=0), _branch_rows(features.take(token, axis=1), choice))[np.arange(len(token)), branch]
    return np.log10(np.maximum(chance, 1e-30)) + np.bincount(token, np.log10(np.maximum(inner, 1e-30)), len(at))


def held_out(key: str, folds: int = 10):
    """Whether a row stays out of training: its key's CRC-32 is divisible by ``folds``, or it has no key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all rows.

    Tokens are the words, A-Z as a-z, and one end per text. Returns key,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens (all
    tokens of training), base_score (log10 probability by smoothed counts
    alone) and score (by the model). A null text counts as empty: its one token
    is the end. Repeated rows and null keys are scored like any others. Without
    any training row, both scores come from the smoothing alone. Other columns
    are ignored. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    learned = docs.where(~held_out(key))
    counts = stored(count_words(learned, text), "word_counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    vocabulary = make_vocabulary(learned, text, counts)

    inside = vocabulary.classes > 0
    by_class = np.bincount(vocabulary.classes[inside], vocabulary.counts[inside], CLASSES)
    rest = size.n - by_class.sum() + SMOOTHING * (size.v - inside.sum() + 1)  # of words without a class, and the unseen one
    by_class[0] = rest
    bias = np.log((by_class + 1e-3) / (by_class.sum() + 1e-3 * CLASSES)).astype(np.float32)
    branch_bias = _branch_bias(vocabulary)
    weights = train(learned, text, vocabulary, bias, branch_bias)

    everything, log_rest = np.log10(size.n + SMOOTHING * (size.v + 1)), np.log10(rest)
    base = np.log10(vocabulary.counts + SMOOTHING) - everything
    own = np.where(inside, 0, np.log10(vocabulary.counts + SMOOTHING) - log_rest)
    model = spark.sparkContext.broadcast((vocabulary, weights, bias, branch_bias, np.append(base, -everything), np.append(own, -log_rest)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias, branch_bias, base, own = model.value
        for batch in batches:
            for part in pieces_of(batch, text):
                tokens, first = _tokens(part[text])
                at, features = known.find(tokens), _features(tokens, first)
                wanted, plain, scored = np.where(at >= 0, known.classes[at], 0) if len(known.hashes) else np.zeros(len(at), int), base[at], own[at]
                for a in range(0, len(tokens), TOKENS_PER_UPDATE):
                    block = slice(a, a + TOKENS_PER_UPDATE)
                    scored[block] += _log_chances(known, weights, bias, branch_bias, features[:, block], at[block], wanted[block])
                other = at < 0
                ends = np.concatenate(([0], np.cumsum(other)))[first].astype(np.int32)
                sums = [np.add.reduceat(x, first[:-1]) for x in (plain, scored)]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part[key], part["held_out"], pa.array(np.diff(first).astype(np.int64)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[other].view(np.int64)))],
                    ["row", key, "held_out", "n_tokens", "base", "own", "others"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), key, held_out(key).alias("held_out"), text)
    scored = stored(rows.mapInArrow(score, f"row long, {key} {kind}, held_out boolean, n_tokens long, base double, own double, others array<long>"), "text_scores")
    looked_up = (scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
                 .join(counts, "word", "left").groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
                                                                  F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unseen")))
    return scored.join(looked_up, "row", "left").select(
        key, "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unseen", F.lit(0))).alias("n_known"), F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), (F.col("own") + F.coalesce("more", F.lit(0.0))).alias("score"))
