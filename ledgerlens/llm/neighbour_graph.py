"""Approximate nearest neighbours by a neighbour graph built with NN-descent.

A first graph joins vectors that share a near pivot. Then every round joins
each vector with the neighbours of its neighbours and keeps the nearest. A
search walks the graph greedily: it looks at the neighbours of the best
vectors found so far until these are all known.

The graph's table holds each vector's neighbours together with their vectors,
so that a step, of building or searching, is one join on the vector's id. It is
stored in buckets of that id: a step moves the walks to the graph, never the graph.
Nearness is the inner product. Vectors are first lengthened by one component
to the same norm, so that the largest inner product is also the nearest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

NEIGHBOURS = 20      # of each vector in the graph
PIVOTS = 1024        # at most; a bounded sample of vectors, for the first graph alone
PER_PIVOT = 1_000
PIVOTS_EACH = 5
BLOCK = 4096         # vectors that are compared with each other for the first graph
SETTLED = 0.01       # share of changed links below which the graph is done
BEAM = 250           # vectors that a search keeps
PER_TASK = 2 * BLOCK
PER_BUCKET = 20_000  # nodes of the graph's table


def _rows(column: pa.Array) -> np.ndarray:
    """Binary vectors of equal length as a matrix; walks need no more than 16-bit components."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _binary(matrix: np.ndarray) -> pa.Array:
    raw, width = np.ascontiguousarray(matrix, np.float16).tobytes(), 2 * matrix.shape[1]
    return pa.array([raw[i:i + width] for i in range(0, len(raw), width)], pa.binary())


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, values array<double>) that take part: neither null nor zero, all components finite.

    Ids are expected to be unique; of a repeated one, the smallest vector stays.
    """
    values = F.col(vector).cast("array<double>")
    bad = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).alias("id"), values.alias("values")).where("id IS NOT NULL AND values IS NOT NULL")
            .where(~bad & F.exists("values", lambda x: x != 0)).groupBy("id").agg(F.min("values").alias("values")))


def _lengthened(nodes: DataFrame) -> DataFrame:
    """Node and binary vector with one more component, which brings all to the largest norm."""
    square = F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x)
    largest = nodes.agg(F.max(square)).first()[0] or 0.0

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1)
                rest = np.sqrt(np.maximum(0, largest - (x * x).sum(axis=1)))
                yield pa.RecordBatch.from_arrays([batch["node"], _binary(np.column_stack((x, rest)) / np.sqrt(largest))], ["node", "vec"])

    return nodes.select("node", "values").mapInArrow(lengthen, "node long, vec binary")


def _top(edges: DataFrame, group: str, size: int, *kept: str) -> DataFrame:
    """The rows with the largest near for each group, ties to the smaller node; each node once.

    least is what another node's near must exceed to be among them.
    """
    best = edges.groupBy(group, "other").agg(F.max("near").alias("near"), *(F.max(c).alias(c) for c in kept))
    order = Window.partitionBy(group).orderBy(F.desc("near"), "other")
    all_of = Window.partitionBy(group)
    least = F.when(F.count("*").over(all_of) >= size, F.min("near").over(all_of)).otherwise(F.lit(float("-inf")).cast("float"))
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place").withColumn("least", least)


def _best_of(near: np.ndarray, size: int) -> np.ndarray:
    return np.argpartition(-near, size - 1, axis=1)[:, :size] if size < near.shape[1] else np.broadcast_to(np.arange(near.shape[1]), near.shape)


def _first_graph(nodes: DataFrame, size: int, tasks: int) -> DataFrame:
    sample = nodes.orderBy(F.xxhash64("node")).limit(min(PIVOTS, -(-size // PER_PIVOT) + PIVOTS_EACH)).collect()
    pivots = np.stack([np.frombuffer(row["vec"], np.float16).astype(np.float32) for row in sample])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = _best_of(_rows(batch["vec"]) @ pivots.T, min(PIVOTS_EACH, len(pivots)))
                at = pa.array(np.repeat(np.arange(batch.num_rows), cells.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().astype(np.int32)), batch["node"].take(at), batch["vec"].take(at)], ["cell", "node", "vec"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in [*batches, None]:
            if batch is not None and batch.num_rows:
                held = pa.concat_batches([held, batch]) if held is not None else batch
            while held is not None and held.num_rows and (batch is None or held.num_rows >= 2 * BLOCK):
                block, held = held.slice(0, BLOCK), held.slice(BLOCK)
                x, ids = _rows(block["vec"]), block["node"].to_numpy()
                for own, part in ((ids[i:i + 256], x[i:i + 256]) for i in range(0, len(ids), 256)):
                    near = part @ x.T
                    near[own[:, None] == ids] = -np.inf
                    best = _best_of(near, min(NEIGHBOURS, len(ids)))
                    rows = np.repeat(np.arange(len(own)), best.shape[1])
                    score = near[rows, best.ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array(a[score > -np.inf]) for a in (own[rows], ids[best.ravel()], score)], ["node", "other", "near"])

    cells = nodes.mapInArrow(assign, "cell int, node long, vec binary")
    blocks = cells.repartitionByRange(tasks, "cell", F.xxhash64("node")).sortWithinPartitions("cell", F.xxhash64("node"))
    return _top(blocks.mapInArrow(compare, "node long, other long, near float"), "node", NEIGHBOURS)


def _graph_table(edges: DataFrame, nodes: DataFrame, buckets: int) -> str:
    """Store the graph as a table of nodes with their neighbours and the vectors of these, and return its name; links lead both ways."""
    edges = edges.select("node", "other", "near")
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "near")
    links = _top(edges.union(back), "node", NEIGHBOURS + NEIGHBOURS // 2)
    others = nodes.select(F.col("node").alias("other"), "vec")
    graph = links.join(others, "other").groupBy("node").agg(F.collect_list(F.struct("other", "vec")).alias("links"))
    name = f"neighbour_graph_{uuid.uuid4().hex}"
    graph.repartition(buckets, "node").write.bucketBy(buckets, "node").sortBy("node").saveAsTable(name)
    return name


def _drop(nodes: DataFrame, table: str) -> None:
    nodes.sparkSession.sql(f"DROP TABLE {table}")


def _step(walks: DataFrame, graph: DataFrame, group: str) -> DataFrame:
    """For walks (group, self, vec, node, least) the node's neighbours that are nearer than least."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                links = part["links"]
                ends = links.offsets.to_numpy() - links.offsets[0].as_py()
                others, vectors = (links.flatten().field(i) for i in (0, 1))
                at = np.repeat(np.arange(part.num_rows), np.diff(ends))
                near = np.einsum("ij,ij->i", _rows(part["vec"])[at], _rows(vectors))
                own = part["self"].to_numpy()[at]
                good = (near > part["least"].to_numpy()[at]) & (others.to_numpy() != own)
                yield pa.RecordBatch.from_arrays([part[group].take(pa.array(at[good])), others.filter(pa.array(good)), pa.array(near[good])], [group, "other", "near"])

    return walks.join(graph, "node").select(group, "self", "vec", "least", "links").mapInArrow(look, f"{group} long, other long, near float")


def build_graph(nodes: DataFrame) -> str:
    """NN-descent over (node, vec) until few links change: the name of a table of each node's neighbours and their vectors."""
    spark, size = nodes.sparkSession, nodes.count()
    tasks = max(spark.sparkContext.defaultParallelism, PIVOTS_EACH * size // PER_TASK)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PER_BUCKET)
    edges = stored(_first_graph(nodes, size, tasks).withColumn("known", F.lit(False)), "neighbours")
    changed = size * NEIGHBOURS
    while changed > SETTLED * size * NEIGHBOURS:
        graph = _graph_table(edges, nodes, buckets)
        # Links that an earlier round has followed rarely lead to anything new.
        start = edges.where("NOT known").select(F.col("node").alias("from"), F.col("node").alias("self"), F.col("other").alias("node"), "least")
        walks = start.join(nodes.select(F.col("node").alias("self"), "vec"), "self")
        found = _step(walks, spark.table(graph), "from").select(F.col("from").alias("node"), "other", "near", F.lit(False).alias("known"))
        both = edges.select("node", "other", "near", F.lit(True).alias("known")).union(found)
        edges = stored(_top(both.repartition("node"), "node", NEIGHBOURS, "known"), "neighbours")
        _drop(nodes, graph)
        changed = edges.where("NOT known").count()
    return _graph_table(edges, nodes, buckets)


def _search(queries: DataFrame, graph: DataFrame) -> DataFrame:
    """Greedy walks from each query's own node, until all of the best are looked at; returns (query, other, near) of these.

    A query's added component is set to zero, so that the inner product alone counts.
    """
    own = queries.select(F.col("node").alias("query"), F.col("node").alias("self"), F.expr("concat(substring(vec, 1, length(vec) - 2), X'0000')").alias("vec"))
    nothing = F.lit(float("-inf")).cast("float")
    pool = own.select("query", F.col("query").alias("other"), nothing.alias("near"), F.lit(False).alias("seen"), nothing.alias("least"))
    while not pool.where("NOT seen").isEmpty():
        fresh = pool.where("NOT seen").select("query", F.col("other").alias("node"), "least").join(own, "query")
        found = _step(fresh, graph, "query").withColumn("seen", F.lit(False))
        known = pool.where("near > '-Infinity'").select("query", "other", "near", F.lit(True).alias("seen"))
        pool = stored(_top(known.union(found).repartition("query"), "query", BEAM, "seen"), "search")
    return pool


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of each row for which the column ``is_query`` of ``id`` holds.

    Returns query_id, rank (from 1), the neighbour's key and score, its inner
    product with the query in double precision; nearest first, ties to the
    smaller key. A query's own row is no candidate. Vectors that are null or
    zero, or hold null or non-finite components, take no part. Equal vectors are
    one node of the graph, which stands for its smallest ids. All vectors must
    have the same length. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, key, vector).withColumn("node", F.min("id").over(Window.partitionBy("values"))), "vectors")
    reps = rows.where("id = node")
    if reps.isEmpty():
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    nodes = stored(_lengthened(reps), "nodes")
    graph = build_graph(nodes)
    queries = rows.where(is_query)
    found = _search(nodes.join(queries.select("node").distinct(), "node", "left_semi"), spark.table(graph))
    _drop(nodes, graph)

    near = found.select("query", "other").union(queries.select(F.col("node").alias("query"), F.col("node").alias("other")).distinct())
    copies = Window.partitionBy("node").orderBy("id")
    members = rows.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= count + 1)
    members = members.select(F.col("node").alias("other"), F.col("id").alias("found"), F.col("values").alias("there"))
    pairs = queries.select(F.col("id").alias("query_id"), F.col("node").alias("query"), "values").join(near, "query").join(members, "other").where("found <> query_id")
    score = F.aggregate(F.zip_with("values", "there", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (pairs.select("query_id", "found", score.alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias(key), "score"))
