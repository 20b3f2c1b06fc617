"""Reply formatting and section splitting on hand-built replies."""

from __future__ import annotations

import datetime
import sys

from pyspark import cloudpickle

from ledgerlens.plans import replies as rp
from tests.helpers import write_tables

SCHEMA = ("reply_id bigint, question_id bigint, model string, reply string, error string, "
          "created_at timestamp_ntz, latency_ms int")

# Replies below are made up for the test.
REPLIES = [
    (1, 10, "m1", "<strong>Direct Answer:</strong>\n• Orders\n<strong>Supporting Details:</strong>\r\n - a • b\n"
                  "<strong>Additional Context:</strong>  none \n", None),
    (2, 10, "m1", "**Direct Answer:** plain text\nline two", None),
    (3, 11, "m2", None, "timeout"),
    (4, 12, "m2", "<strong>Additional Context:</strong> first<strong>Direct Answer:</strong>\tx\t", None),
    (5, 12, "m2", "<br> already • here", None),
]


class HalfBrokenClient:
    """Made up for the test: fails on one question and repeats the others' prompt."""

    def complete(self, messages, max_tokens, temperature):
        if "broken" in messages[1]["content"]:
            raise ValueError("no answer")
        return f"{max_tokens} {temperature} {messages[1]['content']}"


def test_prompts_hold_question_and_script_and_errors_stay_in_their_row(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    stamp = datetime.datetime(2024, 1, 1)
    folder = write_tables(spark, {
        "questions": ("question_id bigint, question string, asked_at timestamp_ntz, asked_by string",
                      [(1, "What is Sales?", stamp, "u"), (2, "A broken one", stamp, "u"), (1, "What is Sales?", stamp, "u")]),
        "sql_scripts": ("path string, text string, modified_at timestamp_ntz",
                        [("b.sql", "SELECT 2", stamp), ("a.sql", "CREATE TABLE Sales (id INT);", stamp)])})
    prompts = {r.question_id: r.messages for r in rp.question_prompts(spark, folder).collect()}
    assert set(prompts) == {1, 2} and [m.role for m in prompts[1]] == ["system", "user"]
    assert "what is sales?" in prompts[1][1].content and "CREATE TABLE Sales (id INT);" in prompts[1][1].content
    rows = {r.question_id: r for r in rp.complete_prompts(spark, folder, HalfBrokenClient).collect()}
    assert rows[1].reply == f"2000 0.3 {prompts[1][1].content}" and rows[1].error is None
    assert rows[2].reply is None and rows[2].error == "ValueError: no answer"


def _folder(spark):
    stamp = datetime.datetime(2024, 1, 1)
    rows = [(a, b, c, d, e, stamp, 100 * a) for a, b, c, d, e in REPLIES]
    return write_tables(spark, {"model_replies": (SCHEMA, rows)})


def test_answer_html(spark):
    got = {r.reply_id: r.html for r in rp.answer_html(spark, _folder(spark)).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert got[1].startswith("<strong>Direct Answer:</strong><br><br>• Orders<br>")
    assert "\r<br> - a <br>• b" in got[1]
    for rid, reply, *_ in [(r[0], r[3]) for r in REPLIES if r[3] and "<br>" not in r[3]]:
        assert got[rid].replace("<br>", "") == reply.replace("\n", "")


def test_reply_sections(spark):
    got = {r.reply_id: r for r in rp.reply_sections(spark, _folder(spark)).collect()}
    assert set(got) == {1, 2, 4, 5}
    one = got[1]
    assert (one.direct_answer, one.supporting_details, one.additional_context, one.sections_found) == (
        "• Orders", "- a • b", "none", 3)
    assert (got[2].direct_answer, got[2].sections_found) == (None, 0)
    four = got[4]
    assert (four.direct_answer, four.additional_context, four.supporting_details, four.sections_found) == (
        "x", "first", None, 2)
