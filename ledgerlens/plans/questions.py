"""Question jobs: routing, catalog searches, answers, and question statistics.

Questions come from the ``questions`` table, the catalog from the
``sql_scripts`` corpus, and inventory assets from ``asset_lists``. Each
search joins question words or terms to a catalog index (see
:mod:`ledgerlens.operators.search`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import format_month, normalize_question
from ledgerlens.operators import extract as ex
from ledgerlens.operators import search as se
from ledgerlens.plans.catalog import statements_of, stored_statements_of, write_catalog
from ledgerlens.session import cut_lineage, new_work_dir
from ledgerlens.sources.tables import read_table


def questions_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def routed_of(spark: SparkSession, folder: str) -> DataFrame:
    return se.route_questions(questions_of(spark, folder))


def inventory(asset_lists: DataFrame) -> DataFrame:
    """(list_id, kind, position, name): one row per non-NULL element of each list."""
    return (asset_lists.select("list_id", "kind", F.posexplode("names").alias("p", "name"))
            .filter(F.col("name").isNotNull())
            .select("list_id", "kind", (F.col("p") + 1).cast("int").alias("position"), "name"))


def asset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Data assets of the inventory lists, one row per list element."""
    return inventory(read_table(spark, folder, "asset_lists"))


ASSET_INVENTORY_SQL = """
SELECT list_id, kind, position::INTEGER AS position, name
FROM (SELECT list_id, kind, unnest(names) AS name, generate_subscripts(names, 1) AS position FROM asset_lists)
WHERE name IS NOT NULL
"""


def normalize_questions(spark: SparkSession, folder: str) -> DataFrame:
    """(question_id, normalized): each distinct question lower-cased, white space kept."""
    q = se.distinct_questions(questions_of(spark, folder))
    return q.select("question_id", normalize_question("question").alias("normalized"))


def route_questions(spark: SparkSession, folder: str) -> DataFrame:
    """(question_id, intent): which catalog search answers each distinct question."""
    return routed_of(spark, folder).select("question_id", "intent")


def find_metric(spark: SparkSession, folder: str) -> DataFrame:
    return se.find_metric(routed_of(spark, folder), ex.extract_metrics(statements_of(spark, folder)))


def find_column(spark: SparkSession, folder: str) -> DataFrame:
    return se.find_column(routed_of(spark, folder), ex.extract_columns(statements_of(spark, folder)))


def search_tables(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    s = statements_of(spark, folder)
    return se.search_tables(routed_of(spark, folder), ex.extract_tables(s), ex.extract_columns(s), k)


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    s = statements_of(spark, folder)
    return se.describe_tables(routed_of(spark, folder), ex.extract_tables(s), ex.table_key_columns(s))


def _edges(statements: DataFrame) -> DataFrame:
    return se.relationship_edges(ex.extract_foreign_keys(statements), ex.extract_joins(statements))


def links_of(foreign_keys: DataFrame, joins: DataFrame) -> DataFrame:
    """Each distinct link once for all scripts, with the first script that has it."""
    return se.relationship_edges(foreign_keys, joins).groupBy("table_a", "column_a", "table_b", "column_b").agg(
        F.min("path").alias("path"), F.max("is_declared").alias("is_declared"), F.sum("n_uses").alias("n_uses"))


def find_relationships(spark: SparkSession, folder: str) -> DataFrame:
    s = statements_of(spark, folder)
    return se.find_relationships(routed_of(spark, folder), _edges(s), ex.extract_tables(s))


def _candidates(spark: SparkSession, folder: str, statements: DataFrame) -> DataFrame:
    inv = inventory(read_table(spark, folder, "asset_lists"))
    return se.asset_candidates(ex.extract_tables(statements), statements, ex.extract_metrics(statements), inv)


def search_assets(spark: SparkSession, folder: str) -> DataFrame:
    s = statements_of(spark, folder)
    return se.search_assets(routed_of(spark, folder), _candidates(spark, folder, s))


def _answered_ids(spark: SparkSession, folder: str, routed: DataFrame, statements: DataFrame) -> DataFrame:
    """question_ids whose routed search finds something (semi joins, no full results)."""
    tables = ex.extract_tables(statements)
    columns = ex.extract_columns(statements)
    metric = (se._words_of(routed, "find_metric")
              .join(ex.extract_metrics(statements).select(F.lower("metric_name").alias("word")), "word", "left_semi")
              .select("question_id"))
    column = (se._words_of(routed, "find_column")
              .join(columns.select(F.lower("column_name").alias("word")), "word", "left_semi").select("question_id"))
    described = (se._words_of(routed, "describe_tables")
                 .join(tables.select(F.lower("table_name").alias("word")), "word", "left_semi").select("question_id"))
    searched = (se._terms_of(routed, "search_tables")
                .join(se.table_term_index(tables, columns).select("term"), "term", "left_semi").select("question_id"))
    assets = (se._terms_of(routed, "search_assets")
              .join(_candidates(spark, folder, statements)
                    .select(F.explode(se.name_terms(F.col("name"))).alias("term")), "term", "left_semi")
              .select("question_id"))
    keys, joins = ex.extract_foreign_keys(statements), ex.extract_joins(statements)
    linked = (keys.select(F.explode(F.array("table_name", "ref_table")).alias("name"))
              .unionByName(joins.select(F.explode(F.array("left_table", "right_table")).alias("name"))))
    related = (se._words_of(routed, "find_relationships")
               .join(linked.select(F.lower("name").alias("word")), "word", "left_semi").select("question_id"))
    return metric.unionByName(column).unionByName(described).unionByName(searched).unionByName(
        assets).unionByName(related).distinct()


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """(question_id, intent, message) for questions whose routed search finds nothing."""
    s = stored_statements_of(spark, folder)
    routed = routed_of(spark, folder)
    answered = _answered_ids(spark, folder, routed, s)
    return routed.join(answered, "question_id", "left_anti").select(
        "question_id", "intent", F.lit(se.NOT_FOUND_MESSAGE).alias("message"))


def _fact_index(df: DataFrame, word, fact, detail) -> DataFrame:
    """(word, fact, n, detail): identical facts counted once per matching word.

    Pre-aggregating the catalog side means a common name (one formula used in
    thousands of scripts) joins each question once per distinct fact instead
    of once per occurrence.
    """
    return df.groupBy(word.alias("word"), fact.alias("fact")).agg(
        F.count(F.lit(1)).alias("n"), F.min(detail).alias("detail"))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one three-section bulleted answer per distinct question.

    An answer depends only on the set of a question's words. Questions that share
    it are looked up once, as one, and each gets the finished answer at the end.
    Each search contributes (question_id, fact, detail, n) rows, where n
    counts the catalog occurrences of the fact; every distinct fact is listed,
    the most frequent first, and the context states how many matches and distinct facts were
    found in total. Questions with no match say that the SQL code lacks the
    information.
    """
    s, tables, columns, keys, joins, metrics = write_catalog(statements_of(spark, folder), new_work_dir(spark, "catalog"))
    words = F.array_sort(F.array_distinct(se.question_words(F.col("question"))))
    asked = cut_lineage(routed_of(spark, folder).withColumn("answer_id", F.sha2(F.concat_ws(" ", words), 256)), "routed_questions")
    routed = cut_lineage(asked.groupBy(F.col("answer_id").alias("question_id")).agg(F.min("intent").alias("intent"), F.min("question").alias("question")), "distinct_questions")
    metric_idx = _fact_index(metrics, F.lower("metric_name"), F.concat_ws(" = ", "metric_name", "expression"),
                             F.concat(F.lit("defined in "), F.col("path")))
    column_idx = _fact_index(columns, F.lower("column_name"), F.concat_ws(".", "table_name", "column_name"),
                             F.concat(F.lit("type "), F.coalesce("data_type", F.lit("derived")), F.lit(" in "),
                                      F.col("path")))
    described = tables.join(ex.table_key_columns(s), ["path", "stmt_no"], "left")
    describe_idx = _fact_index(described, F.lower("table_name"),
                               F.concat_ws(": ", "table_name", F.coalesce("purpose", F.lit("no description"))),
                               F.concat(F.lit("key columns: "), F.coalesce("key_columns", F.lit("none")),
                                        F.lit(" in "), F.col("path")))

    def matched(intent: str, idx: DataFrame) -> DataFrame:
        return se._words_of(routed, intent).join(idx, "word").select("question_id", "fact", "detail", "n")

    found = se.search_tables(routed, tables, columns).select(
        "question_id", F.col("table_name").alias("fact"),
        F.concat(F.lit("score "), F.col("score").cast("string"), F.lit(" in "), F.col("path")).alias("detail"),
        F.lit(1).cast("bigint").alias("n"))
    related = se.find_relationships(routed, links_of(keys, joins), tables).select(
        "question_id", F.concat("condition", F.when(F.col("is_declared"), F.lit(" (foreign key)"))
                                .otherwise(F.lit(" (join)"))).alias("fact"),
        F.concat(F.lit("used in "), F.col("n_uses").cast("string"), F.lit(" joins, first in "),
                 F.col("path")).alias("detail"), F.lit(1).cast("bigint").alias("n"))
    assets = se.search_assets(routed, se.asset_candidates(tables, s, metrics, inventory(read_table(spark, folder, "asset_lists")))).select(
        "question_id", F.concat_ws(" ", "kind", "name").alias("fact"), F.lit("listed asset").alias("detail"),
        F.lit(1).cast("bigint").alias("n"))
    facts = (matched("find_metric", metric_idx).unionByName(matched("find_column", column_idx))
             .unionByName(matched("describe_tables", describe_idx)).unionByName(found).unionByName(related)
             .unionByName(assets))
    grouped = facts.groupBy("question_id", "fact").agg(F.sum("n").alias("n"), F.min("detail").alias("detail"))
    totals = grouped.groupBy("question_id").agg(F.sum("n").alias("n_hits"), F.count(F.lit(1)).alias("n_facts"))
    w = Window.partitionBy("question_id").orderBy(F.desc("n"), "fact")
    top = (grouped.withColumn("r", F.row_number().over(w))
           .groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("r", "fact", "detail", "n"))).alias("top")))
    bullet = F.lit("• ")
    direct = F.array_join(F.transform("top", lambda x: F.concat(bullet, x["fact"])), "\n")
    support = F.array_join(F.transform("top", lambda x: F.concat(
        bullet, x["fact"], F.lit(": "), x["detail"],
        F.when(x["n"] > 1, F.concat(F.lit(" and "), (x["n"] - 1).cast("string"), F.lit(" more"))).otherwise(F.lit("")))),
        "\n")
    context = F.concat(bullet, F.lit("Search: "), F.col("intent"), F.lit("; "), F.col("n_hits").cast("string"),
                       F.lit(" matches, "), F.col("n_facts").cast("string"), F.lit(" distinct findings."))
    a = routed.join(top, "question_id", "left").join(totals, "question_id", "left")
    has = F.col("top").isNotNull()
    out = a.select(
        "question_id", "intent", has.alias("found"),
        F.when(has, direct).otherwise(F.concat(bullet, F.lit(se.NOT_FOUND_MESSAGE))).alias("direct_answer"),
        F.when(has, support).otherwise(F.concat(bullet, F.lit("No table, column, key, join or metric matched."))).alias(
            "supporting_details"),
        F.when(has, context).otherwise(F.concat(bullet, F.lit("Search: "), F.col("intent"), F.lit("; 0 matches.")))
        .alias("additional_context"))
    answers = cut_lineage(out.withColumnRenamed("question_id", "answer_id").withColumn("answer", F.concat(
        F.lit("<strong>Direct Answer:</strong>\n"), "direct_answer",
        F.lit("\n\n<strong>Supporting Details:</strong>\n"), "supporting_details",
        F.lit("\n\n<strong>Additional Context:</strong>\n"), "additional_context")), "answers")
    return asked.select("question_id", "answer_id").join(answers, "answer_id").drop("answer_id")


# ---------------------------------------------------------------- question statistics


def popular_questions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most asked question texts after lower-casing and collapsing white space."""
    q = questions_of(spark, folder)
    text = F.regexp_replace(F.regexp_replace(F.lower("question"), r"\s+", " "), r"^ | $", "")
    t = q.select(text.alias("question_text"), "question_id", "asked_by").filter(F.col("question_text") != F.lit(""))
    counts = t.groupBy("question_text").agg(F.count_distinct("question_id").alias("n_asked"),
                                            F.count_distinct("asked_by").alias("n_askers"))
    return counts.orderBy(F.desc("n_asked"), F.asc("question_text")).limit(k).select(
        "question_text", F.col("n_asked").cast("bigint"), F.col("n_askers").cast("bigint"))


POPULAR_QUESTIONS_SQL = r"""
SELECT question_text, COUNT(DISTINCT question_id) AS n_asked, COUNT(DISTINCT asked_by) AS n_askers
FROM (SELECT trim(regexp_replace(lower(question), '\s+', ' ', 'g')) AS question_text, question_id, asked_by
      FROM questions)
WHERE question_text <> ''
GROUP BY question_text ORDER BY n_asked DESC, question_text ASC LIMIT 20
"""


def label_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Questions labelled with two or more distinct intents."""
    lab = read_table(spark, folder, "question_labels")
    per = lab.groupBy("question_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_labels"),
                                         F.array_sort(F.collect_set("intent")).alias("intents"))
    return per.filter(F.size("intents") >= 2)


LABEL_DISAGREEMENTS_SQL = """
SELECT question_id, COUNT(*) AS n_labels, list_sort(list(DISTINCT intent)) AS intents
FROM question_labels GROUP BY question_id HAVING COUNT(DISTINCT intent) >= 2
"""


def question_reply_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of asking: questions answered, failed only, or never sent to the model."""
    q = se.distinct_questions(questions_of(spark, folder), "asked_at").select(
        "question_id", format_month("asked_at").alias("month"))
    r = (read_table(spark, folder, "model_replies").groupBy("question_id")
         .agg(F.max(F.col("reply").isNotNull().cast("int")).alias("ok")))
    j = q.join(r, "question_id", "left")
    return j.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_questions"),
        F.count_if(F.col("ok") == 1).cast("bigint").alias("n_answered"),
        F.count_if(F.col("ok") == 0).cast("bigint").alias("n_failed"),
        F.count_if(F.col("ok").isNull()).cast("bigint").alias("n_unasked"))


QUESTION_REPLY_COVERAGE_SQL = """
WITH q AS (SELECT question_id, any_value(strftime(asked_at, '%Y-%m')) AS month FROM questions GROUP BY question_id),
     r AS (SELECT question_id, MAX(CASE WHEN reply IS NOT NULL THEN 1 ELSE 0 END) AS ok FROM model_replies
           GROUP BY question_id)
SELECT month, COUNT(*) AS n_questions, COUNT(*) FILTER (WHERE ok = 1) AS n_answered,
       COUNT(*) FILTER (WHERE ok = 0) AS n_failed, COUNT(*) FILTER (WHERE ok IS NULL) AS n_unasked
FROM q LEFT JOIN r USING (question_id) GROUP BY month
"""


def route_questions_sql_words() -> str:
    """DuckDB expression list of the routing rules, for cross-checks."""
    parts = []
    for intent, keys in se.ROUTES:
        cond = " OR ".join(f"list_contains(w, '{k}')" for k in keys)
        parts.append(f"WHEN {cond} THEN '{intent}'")
    return "CASE " + " ".join(parts) + f" ELSE '{se.DEFAULT_ROUTE}' END"


ROUTE_QUESTIONS_SQL = f"""
SELECT question_id, {route_questions_sql_words()} AS intent
FROM (SELECT question_id, any_value(string_split_regex(lower(question), '[^a-z0-9_]+')) AS w
      FROM questions GROUP BY question_id)
"""

NORMALIZE_QUESTIONS_SQL = """
SELECT question_id, any_value(lower(question)) AS normalized FROM questions GROUP BY question_id
"""
