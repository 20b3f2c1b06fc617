"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

Two texts whose sets reach the wanted similarity must share a shingle within
a short prefix of both sets, under whatever order the shingles are put in.
Here shingles of rare buckets come first. Prefixes then hold few shingles that
many texts share, and a text with many shingles of its own meets no other.

Candidates whose sizes and parity bits fit are compared shingle by shingle.
Their texts are brought together for that, as these take less room than the
sets.

A group of near copies isn't expanded into its pairs. Each prefix shingle
first offers every text one partner, the one with the fewest rarer shingles.
Links that hold make classes, and only texts of different classes that still
share a prefix shingle are compared after that, so no link between classes is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored, tree_total
from ledgerlens.llm.words import mix, pieces_of, shingle_sets, split_words

SLOT_BITS = 21  # shingle frequencies are kept for 2**21 buckets of shingles
COMMON = 160    # levels from here on are far beyond chance
PARITY_WORDS = 8
WANTED_BITS = 25
ORDER = np.uint64(0x51ED270B)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _prefix_size(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1 if n else 0


def _fingerprint(shingles: np.ndarray) -> int:
    """60 bits that stand for a whole set."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))) >> np.uint64(4))


def shingle_levels(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How common the shingles of each bucket are over all texts, from 0 to 255.

    Up to COMMON a level counts sixteenths of a standard deviation, beyond it
    eighths of a doubling. The table has a fixed size, whatever the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for part in pieces_of(batch, text):
                sets = list(shingle_sets(split_words(part[text]), width))
                np.add.at(total, _slots(np.concatenate(sets)), 1)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    counts = docs.select(text).mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int32).astype(np.float32))
    total = tree_total(counts, np.add, np.zeros(1 << SLOT_BITS, np.float32))
    z = (total - total.mean()) / np.sqrt(total.mean() + 1)
    return np.where(z < 8, 16 * (z + 2), COMMON + 8 * np.log2(np.maximum(z, 8) / 8)).clip(0, 255).astype(np.uint8)


def _signatures(docs: DataFrame, key: str, text: str, width: int, percent: int, levels) -> DataFrame:
    """Per row its key, set size (n) and set (node); for the first row of each set that a
    task meets also the prefix, the parity bits and a hash of the text (text_id).

    A node's four highest bits tell how much of the prefix is rare, so that of
    many near copies the one with the fewest changes has the smallest node.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value, set()
        for batch in batches:
            for part in pieces_of(batch, text):
                sizes, nodes, prefixes, parities, firsts = [], [], [], [], []
                for s in shingle_sets(split_words(part[text]), width):
                    node = prefix = parity = None
                    if n := len(s):
                        own, k = level[_slots(s)], _prefix_size(n, percent)
                        rank = (mix(s ^ ORDER) >> np.uint64(8)) | (own.astype(np.uint64) << np.uint64(56))
                        first = np.argpartition(rank, k - 1)[:k]
                        rare = min(7, int(8 * (own[first] < COMMON).mean()))
                        node = (rare << 60) | _fingerprint(s)
                        if node not in seen:
                            seen.add(node)
                            prefix = s[first[np.argsort(rank[first])]].view(np.int64)
                            odd = np.bincount((s & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                            parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    for column, value in zip((sizes, nodes, prefixes, parities, firsts), (n, node, prefix, parity, prefix is not None)):
                        column.append(value)
                longs = pa.list_(pa.int64())
                text_ids = pc.if_else(pa.array(firsts, pa.bool_()), part["text_id"], None)
                yield pa.RecordBatch.from_arrays(
                    [part[key], pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()), pa.array(prefixes, longs), pa.array(parities, longs), text_ids],
                    ["id", "n", "node", "prefix", "parity", "text_id"])

    return docs.select(key, text, F.xxhash64(text).alias("text_id")).mapInArrow(
        sign, f"id {docs.schema[key].dataType.simpleString()}, n int, node long, prefix array<long>, parity array<long>, text_id long")


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size with a mark for each text_id."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << WANTED_BITS - 3, np.uint8)
        for batch in batches:
            at = batch["text_id"].to_numpy() & ((1 << WANTED_BITS) - 1)
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"bits": pa.array([bits.tobytes()], pa.binary())})

    tables = ids.select("text_id").mapInArrow(mark, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    return tree_total(tables, np.bitwise_or, np.zeros(1 << WANTED_BITS - 3, np.uint8))


def _texts(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted text_ids, each once, and a few others.

    The bit table keeps most unwanted ones from being shuffled.
    """
    marks = docs.sparkSession.sparkContext.broadcast(_marked(wanted))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = marks.value, set()
        for batch in batches:
            ids = batch["text_id"].to_numpy()
            at = ids & ((1 << WANTED_BITS) - 1)
            found = {ids[i]: i for i in np.flatnonzero(bits[at >> 3] >> (at & 7) & 1).tolist() if ids[i] not in seen}
            seen.update(found)
            yield batch.take(pa.array(found.values(), pa.int64()))

    found = docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).mapInArrow(pick, "text_id long, text string")
    return found.dropDuplicates(["text_id"])


def _fits(a_pos: str, a_n: str, b_pos: str, b_n: str, percent: int):
    """Whether sets that first meet at these places of their prefixes can be similar enough."""
    need = F.ceil(percent * (F.col(a_n) + F.col(b_n)) / (100 + percent) - 1e-6)
    return (F.col(a_n) - F.col(a_pos) >= need) & (F.col(b_n) - F.col(b_pos) >= need)


def _alike(a: str, b: str, percent: int):
    """Whether the sizes (n) and parity bits of two sets leave open that they are similar enough.

    ``a`` and ``b`` begin the names of their columns. Each shingle flips one of
    512 bits, so sets differ in as many shingles as their bits do, at least.
    """
    flips = sum(F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i])) for i in range(PARITY_WORDS))
    total = F.col(f"{a}n") + F.col(f"{b}n")
    need = F.ceil(percent * total / (100 + percent) - 1e-6)
    return (F.least(f"{a}n", f"{b}n") >= need) & (flips <= total - 2 * need)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "a_text"):
                sets = zip(*(shingle_sets(split_words(part[side]), width) for side in ("a_text", "b_text")))
                sizes = ((len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))) for a, b in sets)
                alike = [100 * common >= percent * (a + b - common) for a, b, common in sizes]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left, right = (texts.select(F.col("text_id").alias(f"{side}_text_id"), F.col("text").alias(f"{side}_text")) for side in "ab")
    both = pairs.join(left, "a_text_id").join(right, "b_text_id")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def link_classes(links: DataFrame) -> DataFrame:
    """The connected components of links (a, b): each node with the smallest node it reaches (root).

    Every round, each node and its larger neighbours link to its smallest
    neighbour, then its smaller ones do; the number of rounds grows with the
    logarithm of the longest chain. Either half is one shuffle, in which
    repeated links also fall away. Each round is stored.
    """
    ordered = Window.partitionBy("a").orderBy("b")
    least, repeated = F.least("a", F.first("b").over(ordered)), F.coalesce(F.lag("b").over(ordered) == F.col("b"), F.lit(False))
    edges = links.select("a", "b").where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a")).select("a", "b", least.alias("root"), repeated.alias("repeated")).where("NOT repeated")
        large = both.select(F.expr("CASE WHEN b > a THEN b WHEN b = root THEN a END").alias("a"), F.col("root").alias("b")).where("a <> b")
        small = large.select("a", "b", least.alias("root"), repeated.alias("repeated")).where("NOT repeated")
        edges = stored(small.select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b")), "link_classes")
        # Done when every node has one root, and every root only itself.
        roots = edges.union(edges.select("b", "b")).groupBy("a").agg((F.min("b") < F.max("b")).alias("open"))
        if not roots.agg(F.bool_or("open")).first()[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()


def _links(docs: DataFrame, text: str, width: int, percent: int, pairs: DataFrame) -> DataFrame:
    """The candidate pairs whose sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a_text_id", "b_text_id")).alias("text_id"))
    return stored(_verified(pairs, _texts(docs, text, wanted), width, percent), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Each row's key, set size (n_shingles) and class (component_id).

    Words are as in ``words``; a text's set holds its distinct runs of
    ``width`` words, or its whole word sequence where it has fewer. Two texts
    link when 100 * common >= percent * (size of the union); a class is what
    links connect, named by its smallest key. Texts that are null or without
    words have an empty set, link with nothing and keep their own key. Every
    input row gives one row, repeated rows and null keys included (nulls don't
    name a class unless all its keys are null). Other columns of ``docs`` are
    ignored. Sets are told apart by 60-bit fingerprints.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, text, width))
    signed = stored(_signatures(docs, key, text, width, percent, levels), "signatures")

    rows = signed.where("prefix IS NOT NULL").select("node", F.posexplode("prefix").alias("pos", "token"))
    group = Window.partitionBy("token")
    held = rows.select("*", F.min("node").over(group).alias("leader"), F.max("node").over(group).alias("last"), F.count("*").over(group).alias("holders"))
    shared = stored(held.where("leader < last").drop("last"), "shared_prefixes")
    parities = signed.where("parity IS NOT NULL").select("node", "n", "parity", "text_id").dropDuplicates(["node"])
    offers = shared.select(F.col("leader").alias("a"), F.col("node").alias("b")).where("a < b").distinct()
    for side in "ab":
        offers = offers.join(parities.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("n", "parity", "text_id"))), side)
    offers = stored(offers.where(_alike("a_", "b_", percent)).select("a", "b", "a_text_id", "b_text_id"), "offers")
    links = _links(docs, text, width, percent, offers)
    classes = link_classes(links)

    # The two holders of a shingle have been compared; only shingles with more can still link classes.
    named = shared.where("holders > 2").drop("holders").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lead_root = classes.select(F.col("node").alias("leader"), F.col("root").alias("l_root"))
    named = stored(named.join(lead_root, "leader", "left").withColumn("l_root", F.coalesce("l_root", "leader")), "classed_prefixes")
    mixed = (named.join(named.where("root <> l_root").select("token").distinct(), "token", "left_semi")
             .join(parities, "node"))
    apart = mixed.where("root <> l_root").select("token", *(F.col(c).alias(f"x_{c}") for c in ("node", "n", "pos", "root", "parity", "text_id")))
    rest = (mixed.join(apart, "token").where("root <> x_root AND (root = l_root OR node < x_node)")
            .where(_fits("pos", "n", "x_pos", "x_n", percent) & _alike("", "x_", percent))
            .select(*(side(F.struct("node", "text_id"), F.struct(F.col("x_node").alias("node"), F.col("x_text_id").alias("text_id"))).alias(name)
                      for side, name in ((F.least, "a"), (F.greatest, "b"))))
            .select(*(F.col(f"{side}.{old}").alias(side + new) for side in "ab" for old, new in (("node", ""), ("text_id", "_text_id")))).distinct())
    rest = stored(rest.join(offers, ["a", "b"], "left_anti"), "offers")
    if not rest.isEmpty():
        classes = link_classes(links.union(_links(docs, text, width, percent, rest)))

    placed = signed.select("id", "n", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
