"""Question and reply jobs against their DuckDB statements, plus the
approximate reports against exact counts."""

from __future__ import annotations

import pytest

from ledgerlens.plans import questions as qp
from ledgerlens.plans import replies as rp
from ledgerlens.plans import reply_quality as rq
from tests.conftest import duck
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    (qp.asset_inventory, qp.ASSET_INVENTORY_SQL, False),
    (qp.normalize_questions, qp.NORMALIZE_QUESTIONS_SQL, False),
    (qp.route_questions, qp.ROUTE_QUESTIONS_SQL, False),
    (qp.popular_questions, qp.POPULAR_QUESTIONS_SQL, True),
    (qp.label_disagreements, qp.LABEL_DISAGREEMENTS_SQL, False),
    (qp.question_reply_coverage, qp.QUESTION_REPLY_COVERAGE_SQL, False),
    (rp.answer_html, rp.ANSWER_HTML_SQL, False),
    (rp.reply_error_summary, rp.REPLY_ERROR_SUMMARY_SQL, False),
    (rq.reply_cost_by_user, rq.REPLY_COST_BY_USER_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("func,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, func, sql, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_same(rows_of(func(spark, folder)), duck_rows(duck(folder), sql), ordered=ordered)
