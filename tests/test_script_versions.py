"""Changing scripts, owners, evidence and replies, on small tables with known results."""

import datetime as dt

import pytest

from ledgerlens.operators import extract as ex
from ledgerlens.operators.scripts import clean_scripts, split_statements
from ledgerlens.plans import reply_quality
from ledgerlens.plans import script_versions as sv
from tests.conftest import duck
from tests.helpers import assert_same, duck_rows, rows_of, write_tables


def day(n):
    return dt.datetime(2024, 1, n)


def table(name, *columns):
    return f"CREATE TABLE {name} ({', '.join(c + ' INT' for c in columns)});"


@pytest.fixture(scope="module")
def folder(spark):
    # Invented scripts, changes, rules, questions and replies.
    return write_tables(spark, {
        "sql_scripts": ("path string, text string, modified_at timestamp_ntz", [
            ("a/1.sql", table("T", "x", "y"), day(1)), ("a/2.sql", table("t", "y", "x"), day(3)),
            ("b/3.sql", table("T", "x", "z"), day(2)), ("b/gone.sql", table("T", "q"), day(9)),
            ("b/sum.sql", "SELECT SUM(x) AS total FROM T JOIN U ON T.x = U.x;", day(1))]),
        "script_changes": ("change_id long, path string, text string, changed_at timestamp_ntz, changed_by string", [
            (1, "b/gone.sql", None, day(10), "ann"), (2, "a/1.sql", "", day(1) - dt.timedelta(1), None),
            (3, "b/new.sql", table("U", "x"), day(4), None), (4, "b/new.sql", table("U", "x", "w"), day(4), None)]),
        "script_owners": ("rule_id long, path_prefix string, owner string, since timestamp_ntz", [
            (1, "a/", "Ann ", day(1)), (2, "a/2.sql", None, day(1)), (3, "b/", "bo", day(1)), (4, "b/", "Cy", day(2))]),
        "questions": ("question_id long, question string, asked_at timestamp_ntz, asked_by string", [
            (1, "How are T and U joined?", day(1), None), (2, "Is t  related to u", day(2), None),
            (3, "formula of TOTAL", day(3), None), (4, " HOW are t and u joined?", day(5), None)]),
        "model_replies": ("reply_id long, question_id long, model string, reply string, error string, created_at timestamp_ntz, latency_ms int", [
            (1, 1, "m", "T has x and w\nU", None, day(2), 1), (2, 1, "m", "late", None, day(5), 1), (3, 1, "m", None, "e", day(3), 1)]),
    })


def test_refresh_is_the_same_in_any_batches(spark, folder, scratch_dir):
    want = rows_of(ex.extract_columns(split_statements(clean_scripts(sv.current_scripts(spark, folder)))).select(
        *sv.catalog_refresh(spark, folder).columns))
    assert_same(rows_of(sv.catalog_refresh(spark, folder)), want)
    assert {r[0] for r in want} == {"a/1.sql", "a/2.sql", "b/3.sql", "b/new.sql"} and len(want) == 8
    changes = sv.change_versions(spark, folder)
    for batch in (changes.where("version.change_id > 2"), sv.script_versions(spark, folder), changes.where("version.change_id < 3"), changes):
        sv.merge_scripts(batch, scratch_dir)
    assert_same(rows_of(sv.stored_columns(spark, scratch_dir)), want)


def test_periods_of_definitions(spark):
    # Invented versions: the second repeats the first, the third drops y, the fourth restores it, the last deletes the file.
    texts = [table("T", "x", "y"), "-- again\n" + table("T", "x", "y"), table("T", "x"), table("T", "x", "y"), None]
    rows = [("p", text, (day(n + 1), True, n)) for n, text in enumerate(texts)]
    rows += [("p", table("T", "lost"), (day(3), False, 0)), ("q", table("T", "x"), (day(2), False, 0))]
    got = rows_of(sv.definition_periods(spark.createDataFrame(rows[::-1], f"path string, text string, version {sv.VERSION}")).select("path", "column_name", "valid_from", "valid_to"))
    assert_same(got, [("p", "x", day(1), day(5)), ("p", "y", day(1), day(3)), ("p", "y", day(4), day(5)), ("q", "x", day(2), None)])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_open_periods_are_the_current_catalog(spark, data_root, name):
    path = f"{data_root}/{name}"
    history = sv.catalog_history(spark, path)
    now = sv.catalog_refresh(spark, path).select(*history.columns[:6]).distinct()
    assert_same(rows_of(history.where("valid_to IS NULL").drop("valid_from", "valid_to")), rows_of(now))


def test_stale_definitions(spark, folder):
    assert sorted(rows_of(sv.stale_scripts(spark, folder))) == [("b/3.sql", 1, "T", "a/2.sql", 1, ("y", "z")), ("a/1.sql", 1, "T", "b/3.sql", 1, ("y", "z"))][::-1]


def test_earlier_replies(spark, folder):
    assert sorted(rows_of(reply_quality.reply_reuse(spark, folder))) == [(1, None), (2, None), (3, None), (4, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reply_jobs_match_duckdb(spark, data_root, name):
    path = f"{data_root}/{name}"
    for job, sql in ((reply_quality.question_answer_feedback, reply_quality.QUESTION_ANSWER_FEEDBACK_SQL), (reply_quality.reply_reuse, reply_quality.REPLY_REUSE_SQL)):
        assert_same(rows_of(job(spark, path)), duck_rows(duck(path), sql))


def test_stale_definitions_match_a_plain_search(spark, sf001):
    found = sv._definitions(sv.current_scripts(spark, sf001)).collect()
    want = {}
    for d in found:
        newer = [o for o in found if (o.db, o.key) == (d.db, d.key) and o.place.age < d.place.age and set(o.columns) != set(d.columns)]
        if newer:
            best = min(newer, key=lambda o: (o.place.age, o.path, -o.stmt_no))
            want[d.path, d.stmt_no] = (best.path, best.stmt_no, sorted({c.name for c in set(best.columns) ^ set(d.columns)}))
    got = {(r.path, r.stmt_no): (r.newer_path, r.newer_stmt_no, r.changed_columns) for r in sv.stale_scripts(spark, sf001).collect()}
    assert want and got == want
