"""Packing, near duplicates and neighbour search against plain versions."""

import os
import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import jaccard_join
from ledgerlens.llm.neighbour_graph import nearest_neighbours
from ledgerlens.llm.packing import best_fit, pack_texts
from ledgerlens.llm.queries import packed_documents, tokenizer_file
from ledgerlens.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n", "a", "One two", "one TWO", "é ü 日本 🎉 x", "a b c d e f g h " * 2000, "<|endoftext|> it's 3.14\x1c\x85z"]


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def near_copies():
    """Made-up texts: one base with many edited copies, some of which only link through others."""
    rng, words = np.random.default_rng(3), [f"w{i}" for i in range(4000)]
    base, texts = list(rng.choice(words, 120)), list(ODD_TEXTS)
    for edits in list(range(12)) * 6:
        copy = list(base)
        for place in rng.choice(120, edits, replace=False):
            copy[place] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [" ".join(rng.choice(words, 60)) for _ in range(30)] + texts[-3:]


def test_classes_are_those_of_all_pairs(spark):
    texts = near_copies()
    sets = [shingles(t, 4) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = sorted((root[i], root[j]))[::-1]
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, width=4, percent=85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_no_rows(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_duplicates_store_less_than_the_texts(spark):
    rng, words, texts = np.random.default_rng(4), np.array([f"{i:x}" for i in range(256, 4096)]), []
    for _ in range(30):  # made-up texts, each with a near copy
        text = rng.choice(words, 5000)
        texts += [" ".join(text), " ".join([*text[:-20], *rng.choice(words, 20)])]
    root = checkpoint_root(spark).removeprefix("file:")

    def size():
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)

    before = size()
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4, percent=85)
    assert {r.component_id for r in found.collect()} == set(range(0, 60, 2))
    assert size() - before < sum(map(len, texts))


def test_classes_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] * 2 + [(60, 50), (70, 60), (50, 50), (80, 80)]
    found = jaccard_join.link_classes(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 41)] + [(60, 50), (70, 50)]


def test_best_fit_takes_the_tightest_room():
    assert best_fit([5, 4, 3, 6], 10) == [[3, 1], [0, 2]]


def test_packing_fills_its_sequences(spark, data_root):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    pieces = packed_documents(spark, f"{data_root}/sf0.01")
    totals = pieces.agg(F.sum("length").alias("ids"), F.countDistinct("sequence_id").alias("sequences"), F.countDistinct("doc_id").alias("docs")).first()
    fullest = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used")).agg(F.max("used")).first()[0]
    assert totals.docs == docs.count() and fullest <= 2048
    # No packing can use fewer sequences than the ids fill.
    assert totals.sequences <= 1.02 * totals.ids / 2048 + 1


@pytest.mark.parametrize("capacity", [2048, 7])
def test_packing_keeps_every_id(spark, capacity):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, size int").repartition(3)
    rows = pack_texts(docs, vocabulary, capacity).collect()
    wanted = []
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        wanted += [(i or None, k, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes())) for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity


def test_neighbours_find_nine_tenths(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).round(3)
    x[10:40] = x[10]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), jaccard_join.F.col("id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -score.round(9))) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert {r.query_id for r in found} == set(range(0, 600, 20)) and hits >= 0.9 * 300


def test_tokenizer_folder_can_be_given():
    assert tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


def test_neighbours_are_found_where_blocks_hold_a_small_part_of_a_cell(spark, monkeypatch):
    from ledgerlens.llm import neighbour_graph

    monkeypatch.setattr(neighbour_graph, "PIVOTS", 20)
    monkeypatch.setattr(neighbour_graph, "PER_PIVOT", 100)
    monkeypatch.setattr(neighbour_graph, "BLOCK", 125)
    rng = np.random.default_rng(11)
    x = rng.normal(size=(6000, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    hits = 0
    for r in nearest_neighbours(table, jaccard_join.F.col("id") % 100 == 0, 10).collect():
        score = x @ x[r.query_id]
        score[r.query_id] = -np.inf
        hits += score[r.vec_id] >= np.partition(score, -10)[-10]
    assert hits >= 0.9 * 600
