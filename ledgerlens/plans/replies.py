"""Jobs over model replies and prompts: HTML formatting, section splitting,
error statistics, prompt building and batch completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import format_answer_html, normalize_question
from ledgerlens.operators import inference as inf
from ledgerlens.operators import search as se
from ledgerlens.plans.catalog import stored_statements_of
from ledgerlens.session import cut_lineage, new_work_dir
from ledgerlens.sources.tables import read_table


def html_of(replies: DataFrame) -> DataFrame:
    return replies.filter(F.col("reply").isNotNull()).select(
        "reply_id", "question_id", format_answer_html(F.col("reply")).alias("html"))


def answer_html(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-NULL reply as the HTML fragment the search page shows."""
    return html_of(read_table(spark, folder, "model_replies"))


ANSWER_HTML_SQL = """
SELECT reply_id, question_id, replace(replace(reply, chr(10), '<br>'), '• ', '<br>• ') AS html
FROM model_replies WHERE reply IS NOT NULL
"""


def reply_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-NULL reply split into direct answer, supporting details and additional context."""
    r = read_table(spark, folder, "model_replies").filter(F.col("reply").isNotNull())
    reply = F.col("reply")
    found = sum((F.locate(h, reply) > 0).cast("int") for h in inf.HEADINGS)
    return r.select("reply_id", "question_id",
                    inf.reply_section(reply, inf.HEADINGS[0]).alias("direct_answer"),
                    inf.reply_section(reply, inf.HEADINGS[1]).alias("supporting_details"),
                    inf.reply_section(reply, inf.HEADINGS[2]).alias("additional_context"),
                    found.cast("int").alias("sections_found"))


def reply_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: calls, failures, failure rate, mean latency and distinct questions served."""
    r = read_table(spark, folder, "model_replies")
    return r.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_calls"),
        F.count_if(F.col("reply").isNull()).cast("bigint").alias("n_failed"),
        (F.count_if(F.col("reply").isNull()) / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.avg("latency_ms").cast("double").alias("avg_latency_ms"),
        F.count_distinct("question_id").cast("bigint").alias("n_questions"))


REPLY_ERROR_SUMMARY_SQL = """
SELECT model, COUNT(*) AS n_calls, COUNT(*) FILTER (WHERE reply IS NULL) AS n_failed,
       (COUNT(*) FILTER (WHERE reply IS NULL))::DOUBLE / COUNT(*) AS failure_rate,
       AVG(latency_ms)::DOUBLE AS avg_latency_ms, COUNT(DISTINCT question_id) AS n_questions
FROM model_replies GROUP BY model
"""


def _script(spark: SparkSession, folder: str, script_path: str | None) -> DataFrame:
    s = read_table(spark, folder, "sql_scripts").select("path", "text")
    if script_path is None:
        return s.filter(F.col("path") == s.select(F.min("path")).scalar())
    return s.filter(F.col("path") == F.lit(script_path))


def question_prompts(spark: SparkSession, folder: str, script_path: str | None = None) -> DataFrame:
    """One two-message prompt per distinct question, with one script's text as context.

    ``script_path`` names the script (default: the first path in code-point
    order). The script text enters every row as a scalar subquery over its
    unique path: it is read once and no join is planned.
    """
    q = se.distinct_questions(read_table(spark, folder, "questions")).select(
        "question_id", normalize_question("question").alias("question"))
    text = _script(spark, folder, script_path).select("text").scalar()
    return q.select("question_id", chat_messages(F.col("question"), text).alias("messages"))


def chat_messages(question: Column, sql_text: Column) -> Column:
    """The answering rules as the system's message, and the question with its SQL as the user's."""
    return F.array(F.named_struct(F.lit("role"), F.lit("system"), F.lit("content"), F.lit(inf.SYSTEM_RULES)),
                   F.named_struct(F.lit("role"), F.lit("user"), F.lit("content"), inf.user_message(question, sql_text)))


NO_EVIDENCE = "-- No SQL statement matches this question."


def statement_entries(statements: DataFrame, modified: DataFrame) -> DataFrame:
    """(entry, body, terms) of the distinct definitions and queries in scripts.

    ``entry`` is a struct (age, path, stmt_no) that puts the latest scripts first;
    of equal statements only the first one stays. Terms are those of all names in
    the statement and its comment. ``modified`` has rows (path, modified_at).
    """
    age = F.expr("timestampdiff(MICROSECOND, modified_at, TIMESTAMP_NTZ'9999-12-31')")
    s = statements.where(F.col("kind").isin("create_table", "create_table_as", "select")).join(modified, "path").select(
        F.struct(age.alias("age"), "path", "stmt_no").alias("entry"), "comment", "body", F.sha2("body", 256).alias("text_id"))
    first = s.groupBy("text_id").agg(F.min("entry").alias("entry"))
    names = F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", "comment", "body"), F.lit("[A-Za-z0-9_]+"), 0))
    return s.join(first, ["text_id", "entry"], "left_semi").select("entry", "body", F.array_distinct(F.flatten(F.transform(names, se.name_terms))).alias("terms"))


def grounded_prompts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """One prompt per distinct question, holding the ``k`` SQL statements that share most terms with it.

    Statements are scored once for each distinct set of terms that questions have.
    ``evidence`` tells where the statements stand, the best first.
    """
    statements = cut_lineage(statement_entries(stored_statements_of(spark, folder), read_table(spark, folder, "sql_scripts").select("path", "modified_at")), "statement_entries")
    asked = cut_lineage(se.with_term_set(se.distinct_questions(read_table(spark, folder, "questions"))), "asked_questions")
    entries = statements.select("entry", F.explode("terms").alias("term"), F.lit(1).cast("long").alias("weight"))
    best = se.best_by_terms(se.term_sets(asked), entries, k).join(statements.select("entry", "body"), "entry")
    found = best.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("rank", "entry.path", "entry.stmt_no", "body"))).alias("found"))
    text = F.array_join(F.transform("found", lambda s: F.concat(F.lit("-- "), s["path"], F.lit(", statement "), s["stmt_no"].cast("string"), F.lit("\n"), s["body"], F.lit(";"))), "\n\n")
    evidence = F.transform("found", lambda s: F.named_struct(F.lit("path"), s["path"], F.lit("stmt_no"), s["stmt_no"]))
    texts = cut_lineage(found.select("set_id", evidence.alias("evidence"), text.alias("sql_text")), "evidence")
    return asked.select("question_id", "question", "set_id").join(texts, "set_id", "left").select(
        "question_id", F.coalesce("evidence", F.array().cast("array<struct<path:string,stmt_no:int>>")).alias("evidence"),
        chat_messages(normalize_question("question"), F.coalesce("sql_text", F.lit(NO_EVIDENCE))).alias("messages"))


def complete_prompts(spark: SparkSession, folder: str, client_factory: Callable[[], object] | None = None,
                     script_path: str | None = None, store: str | None = None) -> DataFrame:
    """Send question prompts to a chat model and keep (question_id, reply, error).

    Replies are kept in the folder ``store`` (default: a new one), so that a later
    run with the same folder calls the model only for prompts without a reply.
    Without a ``client_factory`` the offline :class:`DigestClient` answers,
    which exercises the whole pipeline without a model service.
    """
    return inf.complete_once(question_prompts(spark, folder, script_path), client_factory or inf.DigestClient, store or new_work_dir(spark, "reply_store"))
