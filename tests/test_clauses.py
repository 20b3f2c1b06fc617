"""Clauses of nested queries, and what is read from them. All statements are made up for the tests."""

from __future__ import annotations

import datetime
import tracemalloc

import pyarrow as pa
import pytest

from ledgerlens.functions.clauses import PART, split_batch, split_clauses
from ledgerlens.operators import extract as ex
from ledgerlens.operators.scripts import clean_scripts, split_statements
from ledgerlens.plans import script_versions
from tests.helpers import write_tables


def statements(spark, *texts):
    return split_statements(clean_scripts(spark.createDataFrame([(f"{i}.sql", t) for i, t in enumerate(texts)], "path string, text string")))


def nested(depth):
    return "(y - " * depth + "1" + ")" * depth


def test_forty_levels_lose_nothing(spark):
    deep = nested(40)
    s = statements(spark, f"CREATE TABLE t (id INT, n INT CHECK {deep}, z INT REFERENCES u(z), FOREIGN KEY (n) REFERENCES v(n));"
                          f"SELECT ABS{deep} AS deep, (SELECT MAX(x) FROM u JOIN w ON u.a = w.a AND {deep} > 0) AS top_x FROM t;")
    assert [r.column_name for r in ex.extract_columns(s).orderBy("position").collect()] == ["id", "n", "z"]
    assert {(r.column_name, r.ref_table) for r in ex.extract_foreign_keys(s).collect()} == {("z", "u"), ("n", "v")}
    assert [(r.metric_name, r.expression[:10]) for r in ex.extract_metrics(s).orderBy("item_no").collect()] == [("deep", "ABS(y - (y"), ("top_x", "(SELECT MA")]
    assert [r.condition for r in ex.extract_joins(s).collect()] == [f"u.a = w.a AND {deep} > 0"]


def test_metrics_of_any_form(spark):
    s = statements(spark, """SELECT DISTINCT (SELECT MAX(x) AS inner_x FROM u) AS top_x, "a b" AS "my col", (n+1)AS more, EXTRACT(YEAR FROM d) AS y,
        CAST(n AS INT), SUBSTRING(s FROM 2) AS tail, t.limit AS cap FROM t ORDER BY 1""")
    assert [(r.item_no, r.metric_name, r.expression) for r in ex.extract_metrics(s).orderBy("item_no").collect()] == [
        (1, "inner_x", "MAX(x)"), (2, "top_x", "(SELECT MAX(x) AS inner_x FROM u)"), (3, '"my col"', '"a b"'), (4, "more", "(n+1)"), (5, "y", "EXTRACT(YEAR FROM d)"),
        (6, "tail", "SUBSTRING(s FROM 2)"), (7, "cap", "t.limit")]


def test_joins_of_any_form(spark):
    s = statements(spark, """SELECT * FROM t a, v AS z JOIN w ON z.id = w.id, "odd name" o LEFT OUTER JOIN (SELECT q.id FROM q CROSS JOIN r z) d ON d.id = o.id
        NATURAL JOIN n WHERE EXISTS (SELECT 1 FROM (x1 FULL JOIN x2 z ON z.k = x1.k))""")
    assert [tuple(r)[2:] for r in ex.extract_joins(s).orderBy("join_no").collect()] == [
        (1, "inner", "z.id = w.id", "v", "id", "w", "id"), (2, "left", "d.id = o.id", None, "id", "odd name", "id"), (3, "inner", None, None, None, None, None),
        (4, "inner", None, None, None, None, None), (5, "full", "z.k = x1.k", "x2", "k", "x1", "k")]


QUERY = """SELECT {p}.Category, SUM(Quantity) AS Total, (SELECT COUNT(*) AS n FROM Lines GROUP BY Day) AS days
    FROM Products {p} JOIN (SELECT ProductId, SUM(Amount) AS Amount FROM Lines {l} GROUP BY {l}.ProductId, ROUND({l}.Amount, 2)) s ON s.ProductId = {p}.Id
    GROUP BY {p}.Category , s.Amount,
    YEAR( {p}.Made ) HAVING COUNT(*) > 1 UNION SELECT MIN(x) AS least, 1, 2 FROM y"""


@pytest.mark.parametrize("aliases", [("p", "l"), ("x1", "Products")])
def test_groupings_belong_to_their_select(spark, aliases):
    p, lines = aliases
    rows = ex.metric_groupings(statements(spark, QUERY.format(p=p, l=lines))).collect()
    assert {r.metric_name: r.group_by for r in rows} == {
        "Total": ["Products.Category", "s.Amount", f"YEAR( {p}.Made )"], "n": ["Day"], "days": ["Products.Category", "s.Amount", f"YEAR( {p}.Made )"],
        "Amount": ["Lines.ProductId", f"ROUND({lines}.Amount, 2)"], "least": []}


def test_unfinished_and_empty_statements():
    assert split_clauses(None) == split_clauses("") == split_clauses("CREATE TABLE t (a INT, b") == []
    assert split_clauses("INSERT INTO t VALUES (1, 2), (3") == [(1, 1, "row", "1"), (1, 2, "row", "2")]
    assert [piece[3] for piece in split_clauses(")) SELECT a, (b")] == ["a"]


def test_queries_of_dropped_columns_are_broken(spark):
    def at(day):
        return datetime.datetime(2024, 1, day)

    old = "USE shop; CREATE TABLE Orders (id INT, total INT, note INT); CREATE TABLE Buyers (id INT);"
    queries = """USE shop; SELECT o.Total, o.note, 'o.gone', b.id FROM Orders o JOIN Buyers b ON b.id = o.buyer;
        SELECT total AS t, NULL AS n, x AS y FROM (SELECT id, total, MAX(note) AS x FROM ORDERS) q; SELECT lost FROM Nowhere;"""
    folder = write_tables(spark, {
        "sql_scripts": ("path string, text string, modified_at timestamp_ntz", [("a.sql", old, at(1)), ("q.sql", queries, at(1)), ("r.sql", "SELECT total FROM Orders", at(1))]),
        "script_changes": ("change_id long, path string, text string, changed_at timestamp_ntz, changed_by string",
                           [(1, "b.sql", "use SHOP; CREATE TABLE orders (id INT, note INT, buyer INT)", at(3), None), (2, "c.sql", "USE shop; CREATE TABLE orders (id INT, total INT)", at(2), None)])})
    assert sorted(map(tuple, script_versions.broken_queries(spark, folder).collect())) == [("q.sql", 2, "orders", "total", "b.sql"), ("q.sql", 3, "orders", "total", "b.sql")]


def test_pieces_of_many_statements_do_not_pile_up_as_objects():
    texts = [None, "", *["INSERT INTO t VALUES " + ", ".join(f"({i}, 'x{i}')" for i in range(500))] * 400]
    tracemalloc.start()
    found = split_batch(pa.array(texts, pa.string()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * PART
    assert found[:2].to_pylist() == [[], []] and len(found) == len(texts)
    assert [tuple(piece.values()) for piece in found[401].as_py()] == split_clauses(texts[401])


def times_read(df):
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_foreign_keys_read_each_statement_once(spark):
    found = ex.extract_foreign_keys(statements(spark, "CREATE TABLE t (id INT REFERENCES u (id))"))
    assert times_read(found) == 1 and [r.ref_table for r in found.collect()] == ["u"]


def test_columns_used_read_each_statement_once_for_each_way_of_naming(spark):
    assert times_read(script_versions.columns_used(statements(spark, "SELECT a FROM t"))) == 2
