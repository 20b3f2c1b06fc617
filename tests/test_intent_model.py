"""The intent classifier reaches the required held-out accuracy."""

from __future__ import annotations

from ledgerlens.plans import intent_model as im
from ledgerlens.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    q = read_table(spark, sf001, "questions")
    labels = read_table(spark, sf001, "question_labels")
    model = im.train_intent_model(q, labels)
    n_test, accuracy = im.held_out_accuracy(model, q, labels).first()
    assert n_test > 50 and accuracy >= 0.8
    pred = im.predict_intents(model, q)
    assert pred.count() == q.select("question_id").distinct().count()
    assert {r.intent for r in pred.select("intent").distinct().collect()} <= set(im.INTENTS)
