"""Hard negatives against a search of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as hn


def vectors():
    """Clusters, each with several labels, and one vector that a third of all rows share."""
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 8))).round(3)
    x[300:600] = x[300]
    return x, rng.integers(0, 4, 900)


def expected(x, labels, share):
    x, found = np.floor(256 * x), set()
    for a in range(0, len(x), 20):
        score = (x @ x[a]).astype(int)
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and share * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, int(p), k + 1, int(i), int(score[p]), int(score[i])) for k, i in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize("leaf", [2048, 20])
def test_negatives_are_those_of_a_full_search(spark, monkeypatch, leaf):
    monkeypatch.setattr(hn, "LEAF", leaf)
    monkeypatch.setattr(hn, "QUERIES", 16)
    x, labels = vectors()
    odd = [(1000, None, 1, 0), (1020, [0.5] * 8, None, 0), (1040, [float("nan")] * 8, 1, 0), (1060, [None] * 8, 1, 0), (None, [0.5] * 8, 1, 0), (1080, [float("inf")] * 8, 1, 0)]
    rows = [(i, v.tolist(), int(k), -i) for i, (v, k) in enumerate(zip(x, labels))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score long").repartition(4)
    for share in (80, 0):
        found = hn.mine_hard_negatives(table, F.col("id") % 20 == 0, percent=share).collect()
        assert {tuple(r) for r in found} == expected(x, labels, share) and len(found) == len(set(found))


def test_no_vectors(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0


def test_annuli_rule_out_leaves():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 3))[np.repeat(np.arange(40), 50)] * 10 + rng.normal(size=(2000, 3))
    points, children = hn.grow(x, 60)
    leaves = hn.leaf_of(x, points, children)
    near, far = np.full((*children.shape, hn.WAYS), np.inf), np.full((*children.shape, hn.WAYS), -np.inf)
    for node, _, distances, ways in hn._descend(x, points, children):
        for way in np.unique(ways):
            near[node, :, way], far[node, :, way] = distances[ways == way].min(axis=0), distances[ways == way].max(axis=0)
    inner, outer = np.full(20, 1.0), np.full(20, 3.0)
    at, reached = hn.leaves_in_reach(x[:20], inner, outer, hn.Tree(points, children, near, far))
    distance = np.linalg.norm(x[:20, None] - x, axis=2)
    needed = {(int(i), int(leaves[j])) for i, j in zip(*np.nonzero((distance >= 1) & (distance <= 3)))}
    assert needed <= set(zip(at.tolist(), reached.tolist())) and len(at) < 0.4 * 20 * len(np.unique(leaves))


def test_queries_that_reach_many_leaves_are_copied_in_small_batches():
    x = np.random.default_rng(8).normal(size=(500, 4))
    points, children = hn.grow(x, 5)
    tree = hn.Tree(points, children, np.zeros((*children.shape, hn.WAYS)), np.full((*children.shape, hn.WAYS), 9.0))
    everywhere = [pa.array([row.tobytes() for row in x[:, :3]], pa.binary()), pa.array([-np.inf] * 500), pa.array([np.inf] * 500)]
    sizes = [batch.num_rows for batch in hn.visits_of(pa.RecordBatch.from_arrays(everywhere, ["vec", "low", "high"]), tree, 30.0)]
    assert sum(sizes) == 500 * (children < 0).sum() > 10 * hn.VISITS and max(sizes) <= hn.VISITS
