"""Comments and deep nesting in scripts, full answers, large baskets, and tables stored as directories."""

from pyspark.sql import functions as F

from ledgerlens.operators import extract as ex
from ledgerlens.operators.inference import SYSTEM_RULES
from ledgerlens.plans import questions

DEEP = "(y - " * 10 + "1" + ")" * 10


def statement(spark, kind, body):
    return spark.createDataFrame([("p", 1, None, "c", kind, body)], "path string, stmt_no int, database_name string, comment string, kind string, body string")


def test_comments_and_nesting_keep_columns(spark):
    body = f"CREATE TABLE t (id INT, -- the customer's id\n -- surrogate\n n INT CHECK {DEEP}, z INT)"
    assert [r.column_name for r in ex.extract_columns(statement(spark, "create_table", body)).orderBy("position").collect()] == ["id", "n", "z"]


def test_comments_and_nesting_keep_metrics_and_joins(spark):
    body = f"SELECT a, -- net, not gross AS billed\n ROUND(SUM{DEEP}) AS deep, '--x' AS note FROM t /* join q on x */ JOIN u ON t.a = u.a"
    query = statement(spark, "select", body)
    assert [r.metric_name for r in ex.extract_metrics(query).orderBy("item_no").collect()] == ["deep", "note"]
    assert [r.condition for r in ex.extract_joins(query).collect()] == ["t.a = u.a"]


def test_long_expressions_and_conditions(spark):
    total, condition = " + ".join(["price"] * 5000), " AND ".join(["t.a = u.a"] * 4000)
    query = statement(spark, "select", f"SELECT {total}  AS total, b AS c FROM t JOIN u ON {condition}")
    assert [(r.metric_name, r.expression) for r in ex.extract_metrics(query).orderBy("item_no").collect()] == [("total", total), ("c", "b")]
    assert [r.condition for r in ex.extract_joins(query).collect()] == [condition]


def test_answers_list_every_fact(spark, sf001):
    most = questions.answer_questions(spark, sf001).select(F.max(F.size(F.split("direct_answer", "\n")))).first()[0]
    assert most > 100


def test_prompt_rules_name_what_answers_need():
    for part in ("bullet", "name", "key columns", "join condition or foreign key", "lacks the answer", "short"):
        assert part in SYSTEM_RULES
