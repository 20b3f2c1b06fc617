"""Spelling variants against a comparison of all pairs of words."""

import collections
import itertools
import re

import numpy as np

from ledgerlens.llm import spelling_variants as sv

TEXTS = [None, "", " 12 ", "Receive receive receive RECEIVE receive recieve, receve!", "naïveté naïvete Naïveté", "Élégance élégance", "aaaaaa aaaaaaa aaaaaaaa", "short words only", "kitten's-mittens"]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, rarest, factor):
    counts = collections.Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 6:
                counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if n >= rarest}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= factor * counts[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def made_up_texts():
    """Made-up words of few letters with many near words, whose counts differ widely so that forms lead on to other forms."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(300)]
    return [" ".join([w] * int(n)) for w, n in zip(words, rng.choice([1, 2, 6, 12, 40, 200], 300))]


def rows_of(df):
    return {tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_are_those_of_all_pairs(spark):
    texts = TEXTS + made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string").repartition(5)
    assert rows_of(sv.spelling_variants(docs, rarest=1)) == expected(texts, 1, 5)
    assert rows_of(sv.spelling_variants(docs)) == expected(texts, 5, 5)


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(sv, "PART", 16)
    assert rows_of(sv.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), rarest=1)) == expected(texts, 1, 5)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_very_long_words(spark):
    long = "ab" * 30_000
    docs = spark.createDataFrame([(" ".join([long] * 10 + [long[1:]]),), ("letters " * 9 + "leters",)], "text string")
    assert {(r.word, r.form) for r in sv.spelling_variants(docs, rarest=1).collect()} == {(long, None), (long[1:], long), ("letters", None), ("leters", "letters")}


def test_edits():
    words = ["".join(w) for n in (2, 3, 4) for w in itertools.product("ab", repeat=n)]
    a, b = (np.array(side, dtype="<U4").view(np.uint32).reshape(-1, 4) for side in zip(*itertools.product(words, words)))
    assert sv.one_edit_apart(a, b).tolist() == [one_edit(x, y) for x, y in itertools.product(words, words)]
