"""Regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of transformed statistics. Every class gets a
mean and a covariance, shrunk towards the covariance of both, and a text's
score is the class posterior from the two Mahalanobis distances. The moments
are sums over all labelled rows, added up in a tree of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerlens.llm.storage import tree_total
from ledgerlens.llm.words import Words, hash_words, pieces_of, raw_texts, split_words

SHRINKAGE = 0.15   # share of the pooled covariance in that of each class
RIDGE = 0.02       # added to every standardised variance
STATISTICS = ("words", "word length", "distinct words", "repeated neighbours", "repeated pairs", "distinct lines", "words per line",
              "upper case", "digits", "symbols", "stops", "exclamations", "other punctuation", "other bytes")

_KIND = np.zeros(256, np.uint8)  # 0: lower case
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,", b"!?", b"'\"()[]{}:;-_/\\+=@^~`", b" \t\n\x0b\x0c\r"), 1):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 8


def _distinct_share(x: np.ndarray) -> float:
    return len(np.unique(x)) / len(x) if len(x) else 1.0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; an empty or null text has all counts at zero and no repeats."""
    words: Words = split_words(texts)
    data, offsets = raw_texts(texts)
    hashes, kinds = hash_words(words), _KIND[data]
    out = np.zeros((len(texts), len(STATISTICS)))
    for i, (a, b, x, y) in enumerate(zip(offsets, offsets[1:], words.first, words.first[1:])):
        own, n, size = hashes[x:y], y - x, max(1, b - a)
        breaks = np.flatnonzero(data[a:b] == 10)
        lines = np.searchsorted(words.starts[x:y], np.concatenate((breaks + a, [b])))
        starts = np.concatenate(([0], lines[:-1]))[np.diff(lines, prepend=0) > 0]
        sums = np.add.reduceat(own * (np.arange(n, dtype=np.uint64) - np.repeat(starts, np.diff(starts, append=n)).astype(np.uint64) + np.uint64(1)), starts) if n else own
        count = np.bincount(kinds[a:b], minlength=9) / size
        out[i] = (np.log1p(n), (words.ends[x:y] - words.starts[x:y]).mean() if n else 0, np.log(_distinct_share(own) * max(n, 1) + 1) / np.log(n + 2),
                  (own[1:] == own[:-1]).mean() if n > 1 else 0, 1 - _distinct_share(own[1:] * np.uint64(3) + own[:-1]), _distinct_share(sums),
                  np.log1p(n / max(1, len(starts))), *np.sqrt(count[1:7]), np.sqrt(count[8]))
    return out


class Discriminant(NamedTuple):
    """Per class: mean, inverse Cholesky factor of its covariance, and constant of its log density."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The posterior of class 1."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(examples: DataFrame) -> Discriminant:
    """Fit to rows (x array<double>, label int). A class without rows takes the moments of both."""
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d, 1 + d))
        for batch in batches:
            x = np.column_stack((np.ones(batch.num_rows), batch["x"].flatten().to_numpy().reshape(-1, d)))
            for k in (0, 1):
                own = x[batch["label"].to_numpy() == k]
                total[k] += own.T @ own
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    sums = tree_total(examples.mapInArrow(moments, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]).reshape(2, 1 + d, 1 + d)), np.add, np.zeros((2, 1 + d, 1 + d)))

    def describe(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = total[0, 1:] / max(total[0, 0], 1)
        return mean, total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean)

    every = sums.sum(axis=0)
    _, spread = describe(every)
    ridge = np.diag(RIDGE * np.diag(spread) + 1e-6)
    parts = [describe(s if s[0, 0] else every) for s in sums]
    pooled = sum(max(s[0, 0], 1) * c for s, (_, c) in zip(sums, parts)) / max(every[0, 0], 1)
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * c + SHRINKAGE * pooled + ridge) for _, c in parts]
    prior = np.log((sums[:, 0, 0] + 1) / (every[0, 0] + 2))
    return Discriminant(np.array([m for m, _ in parts]), np.array([np.linalg.inv(f) for f in factors]),
                        np.array([p - np.log(np.diag(f)).sum() for p, f in zip(prior, factors)]))


def document_statistics(docs: DataFrame, *kept: str, text: str = "text") -> DataFrame:
    """The columns ``kept`` and the statistics (x) of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, text):
                x = statistics(part[text])
                columns = [part[c] for c in kept] + [pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "x"])

    return docs.select(*kept, text).mapInArrow(measure, docs.select(*kept).schema.add("x", ArrayType(DoubleType())))


def held_out(key: str, folds: int = 5):
    """Whether a row stays out of training: its key's CRC-32 is divisible by ``folds``, or it has no key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def score_quality(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Score all rows of ``document_statistics`` after learning from those that ``labels`` marks 0 or 1.

    Rows that ``held_out`` names aren't learned from. Returns all columns
    but x, held_out, score (0 to 1, higher: label 1 is likelier) and predicted
    (1 from ``threshold`` on). Rows with other or no labels are ignored in training; a
    row that several labels name counts once for each. Every row is scored,
    repeated rows, null keys and empty texts included.
    """
    marked = labels.select(key, F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    model = fit(measured.where(~held_out(key)).join(marked, key).select("x", "label"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores)], [*kept, "score"])

    rows = measured.withColumn("held_out", held_out(key))
    kept = [c for c in rows.columns if c != "x"]
    scored = rows.mapInArrow(score, rows.select(*kept).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
