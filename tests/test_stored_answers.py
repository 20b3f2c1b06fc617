"""Searches by distinct term sets, answers from a stored catalog, and stored replies."""

from __future__ import annotations

import collections
import datetime
import re
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerlens.operators import inference
from ledgerlens.operators.search import NOT_FOUND_MESSAGE, STOP_TERMS, best_by_terms
from ledgerlens.plans import questions, replies
from ledgerlens.plans.catalog import statements_of
from ledgerlens.sources.tables import read_table


@pytest.mark.parametrize("often", [0, 8, 1000])
def test_best_entries_are_those_of_all_pairs(spark, often):
    rng = np.random.default_rng(8)
    share = 1 / np.arange(2, 42)
    sets = [(f"s{i}", [f"t{j}" for j in np.flatnonzero(rng.random(40) < share * 2)]) for i in range(40)]
    entries = [(i, {f"t{j}": int(rng.integers(1, 4)) for j in np.flatnonzero(rng.random(40) < share)}) for i in range(150)]
    found = best_by_terms(spark.createDataFrame([(s, t) for s, terms in sets for t in terms], "set_id string, term string"),
                          spark.createDataFrame([(e, t, w) for e, terms in entries for t, w in terms.items()], "entry int, term string, weight long"), 5, often)
    wanted = set()
    for name, terms in sets:
        scores = sorted((-sum(weights.get(t, 0) for t in terms), e) for e, weights in entries)
        wanted |= {(name, e, -score, i + 1) for i, (score, e) in enumerate(scores[:5]) if score}
    assert {(r.set_id, r.entry, r.score, r["rank"]) for r in found.collect()} == wanted


def finished(terms):
    return {t[:-1] if len(t) > 3 and t.endswith("s") else t for t in terms} - {*STOP_TERMS, ""}


def name_terms(name):
    return {name.lower(), *(p.lower() for p in re.split(r"[^A-Za-z0-9]+", re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name)))}


def test_prompts_hold_the_best_statements(spark, sf001):
    modified = {r.path: r.modified_at for r in read_table(spark, sf001, "sql_scripts").select("path", "modified_at").collect()}
    rows = sorted((r for r in statements_of(spark, sf001).collect() if r.kind in ("create_table", "create_table_as", "select")),
                  key=lambda r: (datetime.datetime.max - modified[r.path], r.path, r.stmt_no))
    first = {}
    for r in rows:
        first.setdefault(r.body, r)
    entries = [(r, finished(set().union(*(name_terms(n) for n in re.findall("[A-Za-z0-9_]+", f"{r.comment or ''} {r.body}"))))) for r in first.values()]
    asked = {r.question_id: r.question for r in questions.questions_of(spark, sf001).collect()}
    best = {}
    found = {r.question_id: r for r in replies.grounded_prompts(spark, sf001).collect()}
    assert found.keys() == asked.keys()
    for number, text in asked.items():
        terms = frozenset(finished(re.split("[^a-z0-9]+", text.lower())))
        if terms not in best:
            scores = sorted((-len(terms & own), i) for i, (_, own) in enumerate(entries))
            best[terms] = [entries[i][0] for score, i in scores[:10] if score]
        row = found[number]
        assert [(e.path, e.stmt_no) for e in row.evidence] == [(r.path, r.stmt_no) for r in best[terms]]
        content, at = row.messages[1].content, 0
        assert text.lower() in content
        for r in best[terms]:
            at = content.index(f"{r.path}, statement {r.stmt_no}\n{r.body}", at) + 1
        assert best[terms] or replies.NO_EVIDENCE in content


class Counting:
    """Made up for the test: notes each call in a file, and fails on some prompts."""

    def __init__(self, path, fails):
        self.path, self.fails = path, fails

    def complete(self, messages, max_tokens, temperature):
        with open(self.path, "a") as file:
            file.write(messages[0]["content"] + "\n")
        if self.fails in messages[0]["content"]:
            raise ValueError("no answer")
        return messages[0]["content"].upper()


def test_replies_are_paid_for_once(spark, scratch_dir, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setattr(inference, "CALLS_PER_BATCH", 4)
    message = F.array(F.struct(F.lit("user").alias("role"), F.concat(F.lit("prompt "), (F.col("id") % 10).cast("string")).alias("content")))
    prompts = spark.range(30).select(F.col("id").alias("question_id"), message.alias("messages"))
    log = f"{scratch_dir}/calls"

    def run(fails):
        rows = inference.complete_once(prompts, lambda: Counting(log, fails), f"{scratch_dir}/store")
        assert rows.count() == 30 and rows.count() == 30
        return {r.question_id: (r.reply, r.error) for r in rows.collect()}

    first = run("7")
    assert len(open(log).readlines()) == 10
    assert first[17] == (None, "ValueError: no answer") and first[18] == ("PROMPT 8", None)
    assert run("none")[17] == ("PROMPT 7", None) and len(open(log).readlines()) == 11
    run("none")
    assert len(open(log).readlines()) == 11
