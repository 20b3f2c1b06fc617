"""Exact mining of hard negatives with a multiway hyperplane tree.

A tree node has several split points, and each vector goes to the nearest one.
For each split point the node stores between which distances from it the vectors
of every sibling subtree lie. The rows that a query wants have scores within a
window, so they lie in an annulus around it. A subtree is passed over if, for
some split point, no part of the annulus can have such distances. The leaves
that remain are searched row by row, as products of blocks of queries with
blocks of vectors, so that the result is exact.

Split points come from a bounded sample. The distances cover all vectors. All
vectors get one more component, which brings them to the same length; then the
inner product with a query alone decides the distance from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored, tree_total

SAMPLE = 4096      # vectors that split points are taken from
WAYS = 8           # split points of a node
LEAF = 2048        # vectors that a leaf has if the sample is large enough, and vectors of a block
QUERIES = 512      # of a block
VISITS = 4096      # pairs of query and leaf that are made at once
SLACK = 1e-6       # relative error allowed for distances

QUERY = "anchor long, bound long, vec binary, label long, same boolean, low double, high double"


class Tree(NamedTuple):
    """Split points of every node, and what their subtrees are: nodes, or leaves as negative numbers."""

    points: np.ndarray    # node, way, component
    children: np.ndarray  # node, way
    near: np.ndarray      # node, split point, way: the smallest distance from the split point to the way's vectors
    far: np.ndarray       # the largest


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T))


def _lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """With one more component, which makes the square of each length ``longest``."""
    return np.column_stack((x, np.sqrt(np.maximum(0, longest - (x * x).sum(axis=1)))))


def grow(sample: np.ndarray, leaf: float) -> tuple[np.ndarray, np.ndarray]:
    """Split points and children of all nodes, for a sample of which a leaf holds ``leaf`` vectors."""
    points, children, leaves = [], [], 0

    def split(x: np.ndarray) -> int:
        nonlocal leaves
        chosen = [0]
        least = _distances(x, x[:1])[:, 0] if len(x) > leaf else np.zeros(1)
        while len(chosen) < WAYS and least.max() > 0:
            chosen.append(int(least.argmax()))
            least = np.minimum(least, _distances(x, x[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            leaves += 1
            return -leaves
        own, node = x[np.resize(chosen, WAYS)], len(points)
        points.append(own)
        children.append([0] * WAYS)
        nearest = _distances(x, own).argmin(axis=1)
        for way in range(len(chosen)):
            children[node][way] = split(x[nearest == way])
        return node

    split(sample)
    width = sample.shape[1]
    return np.array(points).reshape(-1, WAYS, width), np.array(children, np.int64).reshape(-1, WAYS)


def _descend(x: np.ndarray, points: np.ndarray, children: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every node that rows of x come through: the node, the rows, their distances from its points, and the ways they take."""
    open_nodes = [(0, np.arange(len(x)))] if len(points) else []
    while open_nodes:
        node, rows = open_nodes.pop()
        distances = _distances(x[rows], points[node])
        ways = distances.argmin(axis=1)
        yield node, rows, distances, ways
        for way in np.unique(ways):
            if children[node, way] >= 0:
                open_nodes.append((int(children[node, way]), rows[ways == way]))


def leaf_of(x: np.ndarray, points: np.ndarray, children: np.ndarray) -> np.ndarray:
    leaves = np.full(len(x), -1)
    for node, rows, _, ways in _descend(x, points, children):
        leaves[rows] = children[node, ways]
    return leaves


def leaves_in_reach(queries: np.ndarray, inner: np.ndarray, outer: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and leaf that can't be ruled out, for vectors whose distance from the query lies between inner and outer."""
    if not len(tree.points):
        return np.arange(len(queries)), np.full(len(queries), -1)
    pairs, open_nodes = [], [(0, np.arange(len(queries)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        d, least, most = _distances(queries[rows], tree.points[node]), inner[rows, None], outer[rows, None]
        slack = SLACK * (1 + d + np.where(np.isfinite(most), most, 0))
        low, high = np.maximum(least - d, d - most) - slack, d + most + slack
        meets = (low[:, :, None] <= tree.far[node]) & (high[:, :, None] >= tree.near[node])
        reach = meets.all(axis=1) & (d - most - slack <= (d + most + slack).min(axis=1)[:, None])
        for way, child in enumerate(tree.children[node]):
            own = rows[reach[:, way]]
            if child < 0:
                pairs.append((own, np.full(len(own), child)))
            elif len(own) and child > node:
                open_nodes.append((int(child), own))
    return tuple(np.concatenate([pair[i] for pair in pairs]) for i in (0, 1))


def usable_rows(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vec) of rows that take part, components multiplied by ``scale`` and rounded down; vec holds them as doubles."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    bad = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("values")).where("id IS NOT NULL AND label IS NOT NULL AND size(values) > 0").where(~bad)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.floor(scale * batch["values"].flatten().to_numpy()).reshape(batch.num_rows, -1) + 0.0
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([row.tobytes() for row in x], pa.binary())], ["id", "label", "vec"])

    return good.mapInArrow(pack, "id long, label long, vec binary")


def build_tree(rows: DataFrame) -> tuple[Tree, DataFrame, float]:
    """The tree over (id, label, vec), the rows with their leaf, and the square of the largest length."""
    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"longest": pa.array([(_matrix(batch["vec"]) ** 2).sum(axis=1).max()])})

    most, size = rows.mapInArrow(longest, "longest double").agg(F.max("longest")).first()[0] or 0.0, rows.count()
    sample = rows.select("vec", F.xxhash64("id").alias("h")).orderBy("h").limit(SAMPLE).select("vec").collect()
    vectors = _lengthened(np.stack([np.frombuffer(r["vec"]) for r in sample]), most)
    points, children = grow(vectors, LEAF * len(sample) / size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = leaf_of(_lengthened(_matrix(batch["vec"]), most), points, children)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], [*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.full((2, *children.shape, WAYS), -np.inf)
        for batch in batches:
            if batch.num_rows:
                for node, _, distances, ways in _descend(_lengthened(_matrix(batch["vec"]), most), points, children):
                    for way in np.unique(ways):
                        own = distances[ways == way]
                        span[0, node, :, way] = np.maximum(span[0, node, :, way], -own.min(axis=0))
                        span[1, node, :, way] = np.maximum(span[1, node, :, way], own.max(axis=0))
        yield pa.RecordBatch.from_pydict({"span": pa.array([span.tobytes()], pa.binary())})

    spans = rows.mapInArrow(measure, "span binary").rdd.map(lambda row: np.frombuffer(row[0]))
    span = tree_total(spans, np.maximum, np.zeros(0)).reshape(2, *children.shape, WAYS)
    return Tree(points, children, -span[0], span[1]), stored(rows.mapInArrow(assign, "id long, label long, vec binary, leaf int"), "tree_leaves"), most


def _in_blocks(rows: DataFrame, order: Column, size: int, columns: list[str], name: str) -> DataFrame:
    """(leaf, a list of about ``size`` rows at most), several for each leaf with more rows."""
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64(order), F.col("parts"))
    return rows.join(parts, "leaf").groupBy("leaf", part.alias("part")).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part")


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _visit(visits: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """(anchor, bound, id, score): for queries with a leaf, the best ``count`` rows in their windows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, rows = (pa.RecordBatch.from_struct_array(batch[name].slice(i, 1).flatten()) for name in ("queries", "rows"))
                rows = rows.take(pa.array(np.argsort(rows["id"].to_numpy(), kind="stable")))
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                column = {name: queries[name].to_numpy(zero_copy_only=False)[:, None] for name in ("anchor", "label", "same", "low", "high")}
                score = _matrix(queries["vec"]) @ _matrix(rows["vec"]).T
                fits = ((labels == column["label"]) == column["same"]) & (ids != column["anchor"]) & (score >= column["low"]) & (score <= column["high"])
                # Whole scores less a fraction that grows with the id, so that ties go to the smaller id.
                order = np.where(fits, np.arange(len(ids)) / len(ids) - score, np.inf)
                best = np.argpartition(order, count - 1, axis=1)[:, :count] if count < len(ids) else np.broadcast_to(np.arange(len(ids)), order.shape)
                at, place = np.repeat(np.arange(len(order)), best.shape[1]), best.ravel()
                at, place = at[fits[at, place]], place[fits[at, place]]
                yield pa.RecordBatch.from_arrays([queries["anchor"].take(pa.array(at)), queries["bound"].take(pa.array(at)), pa.array(ids[place]), pa.array(score[at, place].astype(np.int64))],
                                                 ["anchor", "bound", "id", "score"])

    asked = _in_blocks(visits, F.struct("anchor", "bound"), QUERIES, ["anchor", "bound", "vec", "label", "same", "low", "high"], "queries")
    return stored(_best(asked.join(blocks, "leaf").select("queries", "rows").mapInArrow(compare, "anchor long, bound long, id long, score long"), count), "tree_search")


def visits_of(queries: pa.RecordBatch, tree: Tree, longest: float) -> Iterator[pa.RecordBatch]:
    """The queries with every leaf that they must visit, at most VISITS pairs at a time, as each holds a copy of its query."""
    x = np.column_stack((_matrix(queries["vec"]), np.zeros(queries.num_rows)))
    squares = (x * x).sum(axis=1) + longest
    inner, outer = (np.sqrt(np.maximum(0, squares - 2 * queries[name].to_numpy())) for name in ("high", "low"))
    at, leaves = leaves_in_reach(x, inner, outer, tree)
    for start in range(0, len(at), VISITS):
        some = slice(start, start + VISITS)
        yield pa.RecordBatch.from_arrays([*queries.take(pa.array(at[some])).columns, pa.array(leaves[some], pa.int32())], [*queries.schema.names, "leaf"])


def search(queries: DataFrame, blocks: DataFrame, tree: Tree, longest: float, count: int) -> DataFrame:
    """The best ``count`` rows for each query, found exactly: (anchor, bound, id, score, place).

    ``queries`` has the columns of QUERY: rows sought have the query's label, or
    another one if same is false, and a score from low to high. The query's own
    leaf is searched first. What it holds narrows the window for the others.
    """
    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = leaf_of(_lengthened(_matrix(batch["vec"]), longest), tree.points, tree.children)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], [*batch.schema.names, "leaf"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                yield from visits_of(batch.slice(start, QUERIES), tree, longest)

    columns = [part.split()[0] for part in QUERY.split(", ")]
    first = _visit(queries.select(*columns).mapInArrow(home, QUERY + ", leaf int"), blocks, count)
    least = first.where(F.col("place") == count).select("anchor", "bound", F.col("score").alias("least"))
    narrowed = queries.join(least, ["anchor", "bound"], "left").withColumn("low", F.greatest("low", F.col("least").cast("double")))
    return _visit(narrowed.select(*columns).mapInArrow(reach, QUERY + ", leaf int"), blocks, count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the rows of other labels that score nearly as high.

    An anchor is a row for which the column ``is_anchor`` of ``id`` holds. Its
    positives are the ``positives`` rows of its label with the highest inner
    product; negatives have another label and ``percent`` of the positive's score
    at least, but no higher one. Components are first multiplied by ``scale`` and rounded down, so
    that scores are whole numbers, exact below 2**53. Ties go to the smaller key.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; anchors and positives without negatives have no rows. Rows with
    a null key or label, and vectors that are null, empty or hold null or non-finite
    components, take no part. Keys are expected to be unique and vectors to have the
    same length. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stored(usable_rows(vectors, key, vector, label, scale), "vectors")
    if rows.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    # Of equal vectors with one label, only the first can be among the best.
    copies = Window.partitionBy("label", "vec").orderBy("id")
    searched = rows.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= max(positives + 1, negatives)).drop("place")
    tree, leaves, longest = build_tree(stored(searched, "searched_vectors"))
    blocks = stored(_in_blocks(leaves, F.col("id"), LEAF, ["id", "label", "vec"], "rows"), "vector_blocks")

    infinite = float("inf")
    anchors = rows.where(is_anchor).select(F.col("id").alias("anchor"), "vec", "label")
    asked = anchors.select("*", F.lit(0).cast("long").alias("bound"), F.lit(True).alias("same"), F.lit(-infinite).alias("low"), F.lit(infinite).alias("high"))
    best = search(asked, blocks, tree, longest, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("bound"))
    windows = best.where("bound >= 0").select("anchor", "bound").distinct().join(anchors, "anchor")
    asked = windows.select("*", F.lit(False).alias("same"), F.expr(f"(bound * {percent} + 99) div 100").cast("double").alias("low"), F.col("bound").cast("double").alias("high"))
    found = search(asked, blocks, tree, longest, negatives)
    return best.join(found, ["anchor", "bound"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("bound").alias("positive_score"), F.col("score").alias("negative_score"))
