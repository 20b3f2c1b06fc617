"""The language model, the quality classifier and merge-dropout on small made-up texts."""

import collections
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import language_model, merge_dropout
from ledgerlens.llm.language_model import score_texts
from ledgerlens.llm.quality_classifier import document_statistics, score_quality
from ledgerlens.llm.queries import tokenizer_file


def test_model_beats_counts_on_held_out_texts(spark):
    rng, tongues = np.random.default_rng(1), [[f"{t}{i}" for i in range(200)] for t in "abc"]
    texts = [None, ""] + [" ".join(rng.choice(tongues[i % 3], 80)) for i in range(600)]
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    counts, total = {}, 0
    for i, t in enumerate(texts):
        if zlib.crc32(str(i).encode()) % 10:
            for w in [*(t or "").split(), "\n"]:
                counts[w] = counts.get(w, 0) + 1
                total += 1
    for r in rows:
        words = [*(texts[r.doc_id] or "").split(), "\n"]
        plain = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total) and abs(r.base_score - plain) < 1e-3
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_context_tells_words_of_one_class_apart(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"a{i} b{i}" for i in rng.integers(0, 20, 50)) for _ in range(2000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    known = language_model.make_vocabulary(docs, "text", language_model.count_words(docs, "text"))
    classes = np.minimum(known.classes, 2)  # the end, and all words together
    known = known._replace(classes=classes, choices=language_model._choices(classes, known.ranks))
    bias, inner = np.full(language_model.CLASSES, -50, np.float32), language_model._branch_bias(known)
    bias[1:3] = 0
    weights = language_model.train(docs, "text", known, bias, inner)
    for i in range(20):
        tokens, first = language_model._tokens(pa.array([f"b7 a{i} b{i}"]))
        history = language_model._features(tokens, first)[:, 2:3].repeat(len(classes), axis=1)
        chances = 10 ** language_model._log_chances(known, weights, bias, inner, history, np.arange(len(classes)), classes)
        assert abs(chances.sum() - 1) < 1e-4 and chances.argmax() == known.find(tokens[2:3])[0]


def test_classifier_separates_held_out_rows(spark):
    rng = np.random.default_rng(2)
    good = [" ".join(f"w{x}" for x in rng.integers(0, 500, 80)) + ".\nMore of it." for _ in range(200)]
    texts = good + [t.replace(" ", "### ").upper() for t in good] + ["", None]
    labels = spark.createDataFrame([(i, int(i < 200), None) for i in range(400)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_quality(document_statistics(docs, "doc_id"), labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id < 200) for r in rows if r.held_out and r.doc_id < 400)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_encodings_decode_to_their_texts(spark, dropout):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    texts = [None, "", " ", "  a  b\n c\t", "ﬁ x　y é 日本 🎉", "The quick brown fox jumps over the lazy dog " * 5]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    coded = merge_dropout.encode_texts(docs, model, dropout, seed=7)
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    same = [r.ids == (None if texts[r.doc_id] is None else plain.encode(texts[r.doc_id])) for r in coded.collect()]
    assert all(same) == (dropout == 0)
    assert {r.doc_id: r.text for r in merge_dropout.decode_texts(coded, model).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("word", ["the", "window", "international"])
def test_every_occurrence_is_varied_by_itself(word):
    import sentencepiece

    model, n = tokenizer_file("piece_bpe_32k.model"), 5000
    coder, plain = merge_dropout.PieceCoder(model, 0.1, seed=3), sentencepiece.SentencePieceProcessor(model_proto=model)
    codes = [coder.encode(word, key) for key in range(n)]
    got = collections.Counter(tuple(np.frombuffer(c, np.int32).tolist()) for c in codes)
    want = collections.Counter(tuple(plain.encode(word, enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(n))
    assert all(abs(got[ids] - want[ids]) < 0.04 * n for ids in got | want) and 0.6 < len(got) / len(want) < 1.6
    inside = coder.encode(" ".join([word] * n), 1)
    fresh = merge_dropout.PieceCoder(model, 0.1, seed=3)
    assert fresh.encode(" ".join([word] * n), 1) == inside and [fresh.encode(word, key) for key in reversed(range(n))] == codes[::-1]
