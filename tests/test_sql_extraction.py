"""Script cleaning, statement splitting and catalog extraction."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import extract as ex
from ledgerlens.operators.scripts import clean_scripts, split_statements
from ledgerlens.plans import catalog
from tests import corpus
from tests.helpers import write_tables

N = 30


@pytest.fixture(scope="module")
def corpus_folder(spark):
    return write_tables(spark, {"sql_scripts": (corpus.SCRIPTS_SCHEMA, corpus.corpus_rows(N))})


@pytest.fixture(scope="module")
def statements(spark, corpus_folder):
    return catalog.statements_of(spark, corpus_folder).cache()


def _scripts(spark, texts):
    stamp = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"t{i}.sql", t, stamp) for i, t in enumerate(texts)], corpus.SCRIPTS_SCHEMA)


def _split(spark, *texts):
    return split_statements(clean_scripts(_scripts(spark, texts))).orderBy("path", "stmt_no").collect()


def test_rtf_round_trip(spark):
    plain = ["SELECT '{a}' AS x, 'C:\\\\dir\\\\' AS y;\nSELECT 1;\n", "line one\r\nline {two}\r\n}{\\",
             "  leading spaces\n\n\ttab\n", "Zoë; 'it''s'\n-- comment {x}\n"]
    wrapped = [corpus.wrap_rtf(t) for t in plain]
    rows = clean_scripts(_scripts(spark, wrapped)).orderBy("path").collect()
    assert [r.text_clean for r in rows] == [t.replace("\r\n", "\n") for t in plain]


def test_rtf_groups_and_bom(spark):
    rtf = ("\ufeff{\\rtf1\\ansi\\ansicpg1252{\\fonttbl\\f0\\fmodern\\fcharset0 Courier;}\n"
           "{\\colortbl;\\red0\\green0\\blue0;}\n{\\*\\expandedcolortbl;;}\n\\pard\\tx720\\pardirnatural\n\n"
           "\\f0\\fs20 \\cf0 -- Lookup\\\nSELECT 1;\\\n}")
    plain = "\ufeffSELECT 2;\r\n"
    rows = clean_scripts(_scripts(spark, [rtf, plain])).orderBy("path").collect()
    assert rows[0].text_clean == "-- Lookup\nSELECT 1;\n"
    assert rows[1].text_clean == "SELECT 2;\r\n"


def test_split_odd_statements(spark):
    text = ("/* header -- not a comment line */\n-- first\n--  second  \nuse db_one;\n"
            "-- has a quote: it's; fine\nselect 'a;b' AS s from t;\n"
            "USE db_two;\nGRANT SELECT ON t TO x;\n;\n  \n-- only a comment\n;\n"
            "create table T2 as select 1 AS one\n")
    rows = _split(spark, text)
    assert [r.kind for r in rows] == ["use", "select", "use", "other", "create_table_as"]
    assert [r.stmt_no for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].comment == "first\nsecond"
    assert rows[1].comment == "has a quote: it's; fine"
    assert rows[1].body == "select 'a;b' AS s from t"
    assert [r.database_name for r in rows] == ["db_one", "db_one", "db_two", "db_two", "db_two"]
    assert rows[3].comment is None
    assert rows[4].body == "create table T2 as select 1 AS one"


def test_empty_and_comment_only_scripts_give_no_statements(spark):
    assert _split(spark, "", "   \n\t\n", "-- nothing here\n/* or here */") == []


def test_corpus_counts(statements):
    assert statements.count() == 5 * N
    kinds = {r.kind: r["count"] for r in statements.groupBy("kind").count().collect()}
    assert kinds == {"create_table": 2 * N, "select": 2 * N, "create_table_as": N}
    assert ex.extract_tables(statements).count() == 3 * N
    cols = ex.extract_columns(statements)
    assert cols.filter(F.col("data_type").isNotNull()).count() == 7 * N
    assert cols.filter(F.col("expression").isNotNull()).count() == 3 * N
    assert cols.filter("is_primary_key").count() == 2 * N
    assert ex.extract_foreign_keys(statements).count() == N
    joins = ex.extract_joins(statements)
    assert joins.count() == 2 * N
    assert joins.filter(F.col("join_type") == "left").count() == N // 3
    assert ex.extract_metrics(statements).count() == 5 * N


def test_corpus_facts_per_script(statements):
    k = 6
    path = corpus.script_path(k)
    tables = {r.table_name: r for r in ex.extract_tables(statements).filter(F.col("path") == path).collect()}
    assert set(tables) == {f"Accounts_{k}", f"PurchaseLines_{k}", f"Digest_{k}"}
    assert tables[f"Accounts_{k}"].purpose == f"Accounts that buy widget {k}"
    assert tables[f"Digest_{k}"].is_derived
    assert tables[f"Digest_{k}"].source_tables == [f"Accounts_{k}", f"PurchaseLines_{k}"]
    cols = ex.extract_columns(statements).filter(F.col("path") == path).orderBy("stmt_no", "position").collect()
    acc = [(c.column_name, c.data_type, c.is_primary_key) for c in cols if c.table_name == f"Accounts_{k}"]
    assert acc == [("AccountKey", "INT", True), ("Label", f"VARCHAR({10 + k % 40})", False), ("OpenedOn", "DATE", False)]
    lines = [(c.column_name, c.data_type) for c in cols if c.table_name == f"PurchaseLines_{k}"]
    assert lines[-1] == ("NetAmount", "DECIMAL(12,2)")
    digest = [(c.column_name, c.expression) for c in cols if c.table_name == f"Digest_{k}"]
    assert digest == [("AccountKey", "a.AccountKey"), ("Caption", "CONCAT(a.Label, ', ', a.OpenedOn)"),
                      ("UnitsBought", "SUM(l.Units)")]
    fk = ex.extract_foreign_keys(statements).filter(F.col("path") == path).collect()
    assert [(r.table_name, r.column_name, r.ref_table, r.ref_column) for r in fk] == [
        (f"PurchaseLines_{k}", "AccountKey", f"Accounts_{k}", "AccountKey")]
    joins = ex.extract_joins(statements).filter(F.col("path") == path).orderBy("stmt_no").collect()
    assert [(j.join_type, j.left_table, j.left_column, j.right_table, j.right_column) for j in joins] == [
        ("left", f"Accounts_{k}", "AccountKey", f"PurchaseLines_{k}", "AccountKey"),
        ("inner", f"PurchaseLines_{k}", "AccountKey", f"Accounts_{k}", "AccountKey")]
    metrics = ex.extract_metrics(statements).filter(F.col("path") == path).orderBy("stmt_no", "item_no").collect()
    assert [(m.metric_name, m.expression, m.is_aggregate) for m in metrics] == [
        ("Turnover", corpus.metric_of(k), True), ("MeanLines", "AVG(LineCount)", True),
        ("LineCount", "COUNT(LineKey)", True), ("Caption", "CONCAT(a.Label, ', ', a.OpenedOn)", False),
        ("UnitsBought", "SUM(l.Units)", True)]
    assert metrics[0].description == "Turnover by account"


def test_metric_and_join_forms(spark):
    text = ("SELECT (COUNT(CASE WHEN o.Status = 'Paid' THEN 1 END) * 100.0 / COUNT(*)) AS PaidShare, "
            "DATE_FORMAT(o.OrderDate, '%Y-%m') AS Month, SUM(o.Total) as Revenue\n"
            "FROM Orders AS o LEFT OUTER JOIN Customers c ON c.Id = o.CustomerId\n"
            "JOIN (SELECT Id, MAX(x) AS Top FROM Extra GROUP BY Id) AS e ON e.Id = o.Id\n"
            "INNER JOIN Orders ON Orders.Id = c.Id;")
    s = split_statements(clean_scripts(_scripts(spark, [text])))
    metrics = ex.extract_metrics(s).orderBy("item_no").collect()
    assert [m.metric_name for m in metrics] == ["PaidShare", "Month", "Revenue", "Top"]
    assert metrics[0].expression == "(COUNT(CASE WHEN o.Status = 'Paid' THEN 1 END) * 100.0 / COUNT(*))"
    assert [m.is_aggregate for m in metrics] == [True, False, True, True]
    joins = ex.extract_joins(s).orderBy("join_no").collect()
    assert [(j.join_type, j.left_table, j.left_column, j.right_table, j.right_column) for j in joins] == [
        ("left", "Customers", "Id", "Orders", "CustomerId"), ("inner", None, "Id", "Orders", "Id"),
        ("inner", "Orders", "Id", "Customers", "Id")]
    assert joins[0].condition == "c.Id = o.CustomerId"


def test_constraints_and_inline_references(spark):
    text = ("CREATE TABLE `Lines` (\n  id INT,\n  order_id INT REFERENCES Orders(id),\n"
            "  note VARCHAR (20),\n  PRIMARY KEY (id),\n  CONSTRAINT fk1 FOREIGN KEY ( note ) REFERENCES Notes ( code )\n);")
    s = split_statements(clean_scripts(_scripts(spark, [text])))
    cols = ex.extract_columns(s).orderBy("position").collect()
    assert [(c.table_name, c.column_name, c.data_type, c.is_primary_key) for c in cols] == [
        ("Lines", "id", "INT", True), ("Lines", "order_id", "INT", False), ("Lines", "note", "VARCHAR(20)", False)]
    fks = ex.extract_foreign_keys(s).orderBy("column_name").collect()
    assert [(f.column_name, f.ref_table, f.ref_column) for f in fks] == [("note", "Notes", "code"),
                                                                          ("order_id", "Orders", "id")]
    keys = ex.table_key_columns(s).collect()
    assert keys[0].key_columns == "id, order_id, note"


def test_metric_sources(statements):
    rows = ex.metric_sources(statements).filter(F.col("path") == corpus.script_path(4)).collect()
    got = sorted((r.metric_name, r.table_name) for r in rows)
    assert got == sorted([("Turnover", "Accounts_4"), ("Turnover", "PurchaseLines_4"),
                          ("MeanLines", "PurchaseLines_4"), ("LineCount", "PurchaseLines_4"),
                          ("Caption", "Accounts_4"), ("Caption", "PurchaseLines_4"),
                          ("UnitsBought", "Accounts_4"), ("UnitsBought", "PurchaseLines_4")])
