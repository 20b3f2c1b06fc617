"""Question routing and catalog searches over the generated corpus."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import search as se
from ledgerlens.plans import questions as qp
from tests import corpus
from tests.helpers import write_tables

N = 30
QUESTIONS = [
    (1, "How is the metric Turnover calculated?"),
    (2, "formula for TURNOVER"),
    (3, "Which table has the column AccountKey?"),
    (4, "Any table with purchase lines?"),
    (5, "Describe PurchaseLines_7"),
    (6, "How are Accounts_7 and PurchaseLines_7 related?"),
    (7, "meanlines"),
    (8, "formula for Churn"),
    (9, ""),
    (10, "  Which TABLES hold\nDigest data? "),
]


@pytest.fixture(scope="module")
def folder(spark):
    stamp = datetime.datetime(2024, 1, 1)
    qrows = [(i, q, stamp, "user") for i, q in QUESTIONS] + [(1, QUESTIONS[0][1], stamp, "user")]
    assets = [(1, "Tables ", ["users", None, "orders", "users"], stamp), (2, None, ["turnover_api"], stamp),
              (3, "Metrics", None, stamp), (4, "APIs", [], stamp)]
    return write_tables(spark, {
        "sql_scripts": (corpus.SCRIPTS_SCHEMA, corpus.corpus_rows(N)),
        "questions": ("question_id bigint, question string, asked_at timestamp_ntz, asked_by string", qrows),
        "asset_lists": ("list_id bigint, kind string, names array<string>, updated_at timestamp_ntz", assets),
    })


def test_routing(spark, folder):
    got = {r.question_id: r.intent for r in qp.route_questions(spark, folder).collect()}
    assert got == {1: "find_metric", 2: "find_metric", 3: "find_column", 4: "search_tables", 5: "describe_tables",
                   6: "find_relationships", 7: "search_assets", 8: "find_metric", 9: "search_assets",
                   10: "search_tables"}


def test_find_metric(spark, folder):
    rows = qp.find_metric(spark, folder).collect()
    for qid in (1, 2):
        exprs = [r.expression for r in rows if r.question_id == qid]
        assert len(exprs) == N
        assert sorted(set(exprs)) == ["SUM(l.NetAmount)", "SUM(l.Units * l.NetAmount)"]
        assert exprs.count("SUM(l.NetAmount)") == N // 2
    assert not [r for r in rows if r.question_id == 8]


def test_find_column(spark, folder):
    rows = qp.find_column(spark, folder).filter(F.col("question_id") == 3).collect()
    assert len(rows) == 3 * N
    assert {r.table_name.split("_")[0] for r in rows} == {"Accounts", "PurchaseLines", "Digest"}


def test_search_tables(spark, folder):
    rows = qp.search_tables(spark, folder).filter(F.col("question_id") == 4).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.score == 9 and r.table_name.startswith("PurchaseLines_") for r in rows)
    assert [r.path for r in rows] == sorted(r.path for r in rows)


def test_describe_tables(spark, folder):
    rows = qp.describe_tables(spark, folder).collect()
    assert [(r.question_id, r.table_name, r.purpose, r.key_columns) for r in rows] == [
        (5, "PurchaseLines_7", "Sales of widget 7; it's one row per line", "LineKey, AccountKey")]


def test_find_relationships(spark, folder):
    rows = qp.find_relationships(spark, folder).collect()
    assert [(r.question_id, r.table_a, r.table_b, r.condition, r.is_declared, r.n_uses) for r in rows] == [
        (6, "accounts_7", "purchaselines_7", "accounts_7.accountkey = purchaselines_7.accountkey", True, 2)]


def test_named_table_without_links_gives_no_other_links(spark):
    asked = spark.createDataFrame([(1, "How are Orders and Invoices related?"), (2, "How are Orders and Customers related?"),
                                   (3, "What is Orders related to?")], "question_id bigint, question string")
    tables = spark.createDataFrame([("Orders",), ("Invoices",), ("Customers",)], "table_name string")
    links = spark.createDataFrame([("a.sql", "customers", "id", "orders", "customer_id", True, 1)],
                                  "path string, table_a string, column_a string, table_b string, column_b string, "
                                  "is_declared boolean, n_uses bigint")
    rows = se.find_relationships(se.route_questions(asked), links, tables).collect()
    assert sorted(r.question_id for r in rows) == [2, 3]


def test_search_assets(spark, folder):
    rows = {(r.question_id, r.kind, r.name) for r in qp.search_assets(spark, folder).collect()}
    assert (7, "metric", "MeanLines") in rows
    assert not [r for r in rows if r[0] == 9]


def test_unanswered_and_answers(spark, folder):
    missing = {r.question_id: r.message for r in qp.unanswered_questions(spark, folder).collect()}
    assert set(missing) == {8, 9}
    answers = qp.answer_questions(spark, folder).collect()
    assert sorted(a.question_id for a in answers) == [i for i, _ in QUESTIONS]
    by_id = {a.question_id: a for a in answers}
    assert not by_id[8].found and by_id[1].found
    assert "SUM(l.NetAmount)" in by_id[1].direct_answer
    for a in answers:
        assert a.answer.count("<strong>") == 3 and a.direct_answer.startswith("• ")


def test_one_linked_table_answers_a_relationship_question(spark):
    stamp = datetime.datetime(2024, 1, 1)
    asked = ["How are Accounts_7 and PurchaseLines_8 related?", "How are Accounts_7 and Digest_7 related?", "How is Digest_7 related?"]
    folder = write_tables(spark, {
        "sql_scripts": (corpus.SCRIPTS_SCHEMA, corpus.corpus_rows(9)),
        "questions": ("question_id bigint, question string, asked_at timestamp_ntz, asked_by string",
                      [(i, q, stamp, "user") for i, q in enumerate(asked)]),
        "asset_lists": ("list_id bigint, kind string, names array<string>, updated_at timestamp_ntz", [(1, "APIs", [], stamp)]),
    })
    assert [(r.question_id, r.intent) for r in qp.unanswered_questions(spark, folder).collect()] == [(2, "find_relationships")]


def test_asset_inventory_positions(spark, folder):
    rows = sorted((r.list_id, r.kind, r.position, r.name) for r in qp.asset_inventory(spark, folder).collect())
    assert rows == [(1, "Tables ", 1, "users"), (1, "Tables ", 3, "orders"), (1, "Tables ", 4, "users"),
                    (2, None, 1, "turnover_api")]


def test_normalize_keeps_white_space(spark, folder):
    got = {r.question_id: r.normalized for r in qp.normalize_questions(spark, folder).collect()}
    assert got[10] == "  which tables hold\ndigest data? " and got[9] == ""
    assert len(got) == len(QUESTIONS)


def test_matches_are_not_shuffled(spark, folder):
    for search in (qp.describe_tables, qp.find_relationships, qp.search_assets):
        plan = search(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("Join")]


def test_questions_with_the_same_words_are_answered_once(spark, folder):
    plan = qp.answer_questions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
