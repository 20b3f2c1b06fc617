"""Answering metadata questions from an extracted SQL catalog.

A question is matched to catalog facts by equi-joins on words or terms:
the question side is exploded into its distinct words (or terms), the
catalog side is indexed by lower-cased names (or name terms), and the two
meet in a hash or sort-merge join. No question is compared with every
catalog row; a very common word is a hot join key, which adaptive skew-join
handling splits across tasks.

Words: the lower-cased text split at every character other than a-z, 0-9
and '_'. Terms: for names, the lower-cased name plus its pieces split at
lower-to-upper case changes and non-alphanumerics; for questions, the
lower-cased text split at characters other than a-z and 0-9. Both sides
drop a final 's' from terms longer than three characters, then drop the
stop words below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import DATABASE_NAME, unquote
from ledgerlens.session import cut_lineage

# Words that route a question to a search, in rule order (first match wins).
ROUTES = [
    ("find_metric", ["metric", "calculation", "calculated", "formula"]),
    ("find_column", ["column"]),
    ("find_relationships", ["join", "joined", "related", "relationship", "foreign"]),
    ("describe_tables", ["describe", "purpose"]),
    ("search_tables", ["table", "tables"]),
]
DEFAULT_ROUTE = "search_assets"

# Stop words dropped from search terms.
STOP_TERMS = ["a", "an", "by", "contain", "from", "in", "is", "of", "table", "that", "the", "there",
              "what", "which"]

NOT_FOUND_MESSAGE = "The SQL code does not contain the information needed to answer this question."


def question_words(text: Column) -> Column:
    """Distinct-agnostic array of words of a question (empty pieces dropped)."""
    return F.array_remove(F.split(F.lower(text), r"[^a-z0-9_]+"), "")


def _finish_terms(terms: Column) -> Column:
    stripped = F.transform(terms, lambda t: F.when(F.length(t) > 3, F.regexp_replace(t, "s$", "")).otherwise(t))
    stop = F.array(*[F.lit(w) for w in STOP_TERMS])
    return F.array_distinct(F.filter(stripped, lambda t: (t != F.lit("")) & ~F.array_contains(stop, t)))


def question_terms(text: Column) -> Column:
    return _finish_terms(F.split(F.lower(text), r"[^a-z0-9]+"))


def name_terms(name: Column) -> Column:
    pieces = F.split(F.regexp_replace(name, r"([a-z0-9])([A-Z])", "$1 $2"), r"[^A-Za-z0-9]+")
    return _finish_terms(F.concat(F.array(F.lower(name)), F.transform(pieces, F.lower)))


def route(words: Column) -> Column:
    expr = F.lit(DEFAULT_ROUTE)
    for intent, keys in reversed(ROUTES):
        expr = F.when(F.arrays_overlap(words, F.array(*[F.lit(k) for k in keys])), F.lit(intent)).otherwise(expr)
    return expr


def distinct_questions(questions: DataFrame, *cols: str) -> DataFrame:
    """One row per question_id with the given columns (default: the text).

    Rows sharing an id are copies, so a distinct over the needed columns (a
    hash aggregation that reads only those columns) removes them.
    """
    keep = ["question_id", *(cols or ("question",))]
    return questions.filter(F.col("question_id").isNotNull()).select(*keep).distinct()


def route_questions(questions: DataFrame) -> DataFrame:
    """(question_id, intent, question) for every distinct question."""
    q = distinct_questions(questions).withColumn("words", question_words(F.col("question")))
    return q.select("question_id", route(F.col("words")).alias("intent"), "question")


def _words_of(routed: DataFrame, intent: str) -> DataFrame:
    return (routed.filter(F.col("intent") == F.lit(intent))
            .select("question_id", F.explode(F.array_distinct(question_words(F.col("question")))).alias("word")))


def _terms_of(routed: DataFrame, intent: str) -> DataFrame:
    return (routed.filter(F.col("intent") == F.lit(intent))
            .select("question_id", F.explode(question_terms(F.col("question"))).alias("term")))


def find_metric(routed: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every calculation whose lower-cased name is a word of a metric question."""
    w = _words_of(routed, "find_metric")
    m = metrics.select("path", "stmt_no", "item_no", "metric_name", "expression",
                       F.lower(unquote(F.col("metric_name"))).alias("word"))
    return w.join(m, "word").select("question_id", "path", "stmt_no", "item_no", "metric_name", "expression")


def find_column(routed: DataFrame, columns: DataFrame) -> DataFrame:
    """Every table column whose lower-cased name is a word of a column question."""
    w = _words_of(routed, "find_column")
    c = columns.select("path", "stmt_no", "position", "table_name", "column_name", "data_type",
                       F.lower("column_name").alias("word"))
    return w.join(c, "word").select("question_id", "path", "stmt_no", "position", "table_name", "column_name",
                                    "data_type")


def describe_tables(routed: DataFrame, tables: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Purpose and key columns of every table named by a description question."""
    w = _words_of(routed, "describe_tables")
    t = tables.join(key_columns, ["path", "stmt_no"], "left").select(
        "path", "stmt_no", "table_name", "purpose", "key_columns", F.lower("table_name").alias("word"))
    return w.join(t, "word").select("question_id", "path", "stmt_no", "table_name", "purpose", "key_columns")


def table_term_index(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """(term, path, stmt_no, table_name, weight): 3 for a table-name term,
    2 for a term of any of its column names, 1 for a purpose term; summed
    when a term is in several of them."""
    by_name = tables.select("path", "stmt_no", "table_name",
                            F.explode(name_terms(F.col("table_name"))).alias("term"), F.lit(3).alias("w"))
    by_purpose = tables.filter(F.col("purpose").isNotNull()).select(
        "path", "stmt_no", "table_name", F.explode(name_terms(F.col("purpose"))).alias("term"), F.lit(1).alias("w"))
    by_column = (columns.select("path", "stmt_no", "table_name",
                                F.explode(name_terms(F.col("column_name"))).alias("term"))
                 .distinct().select("path", "stmt_no", "table_name", "term", F.lit(2).alias("w")))
    return (by_name.unionByName(by_purpose).unionByName(by_column)
            .groupBy("term", "path", "stmt_no", "table_name").agg(F.sum("w").alias("weight")))


OFTEN = 100  # entries with a term, beyond which it counts as frequent


def best_by_terms(sets: DataFrame, entries: DataFrame, k: int, often: int = OFTEN) -> DataFrame:
    """The ``k`` entries with the highest score for each set of terms, found exactly.

    ``sets`` has rows (set_id, term), ``entries`` rows (entry, term, weight), each
    pair once. An entry's score is the sum of its weights for the set's terms;
    ties go to the smaller entry. Returns set_id, entry, score and rank.

    A set meets each entry only through its rare terms. Its frequent terms are
    shared by many sets and many entries: entries that agree in all frequent terms
    score alike, so each such kind is scored once for each distinct choice of
    frequent terms, and only its first ``k`` entries can be among the best. An
    entry found in both ways keeps its higher score, which is the full one.
    """
    sets = cut_lineage(sets.select("set_id", "term"), "term_sets")
    entries = cut_lineage(entries.select("entry", "term", "weight").join(sets.select("term"), "term", "left_semi"), "term_entries")
    frequent = entries.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") > often).select("term")
    order = F.struct((-F.col("score")).alias("order"), "entry")

    def first(df: DataFrame, group: str, by: Column) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(by))).where(F.col("rank") <= k)

    def combined(df: DataFrame, key: str, *parts: str) -> DataFrame:
        return df.join(frequent, "term", "left_semi").groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*parts))).alias("parts"))

    kinds = cut_lineage(combined(entries, "entry", "term", "weight").withColumn("kind", F.sha2(F.to_json("parts"), 256)), "entry_kinds")
    choices = cut_lineage(combined(sets, "set_id", "term").withColumn("choice", F.sha2(F.to_json("parts"), 256)), "term_choices")
    members = cut_lineage(first(kinds, "kind", F.col("entry")).select("kind", "entry", "rank"), "kind_members")
    weights = kinds.dropDuplicates(["kind"]).select("kind", F.explode("parts").alias("p")).select("kind", "p.term", "p.weight")
    asked = choices.dropDuplicates(["choice"]).select("choice", F.explode("parts").alias("p")).select("choice", "p.term")
    scores = asked.join(weights, "term").groupBy("choice", "kind").agg(F.sum("weight").alias("score"))
    leading = first(scores.join(members.where("rank = 1").select("kind", "entry"), "kind"), "choice", order).select("choice", "kind", "score")
    shared = first(leading.join(members.select("kind", "entry"), "kind"), "choice", order).select("choice", "entry", "score")
    by_frequent = choices.select("set_id", "choice").join(shared, "choice").select("set_id", "entry", "score")

    rare = sets.join(entries.join(frequent, "term", "left_anti"), "term").groupBy("set_id", "entry").agg(F.sum("weight").alias("rare"))
    whole = rare.join(kinds.select("entry", "parts"), "entry", "left").join(choices.select("set_id", F.transform("parts", lambda p: p["term"]).alias("own")), "set_id", "left")
    more = F.aggregate(F.filter("parts", lambda p: F.array_contains("own", p["term"])), F.lit(0).cast("long"), lambda total, p: total + p["weight"])
    by_rare = whole.select("set_id", "entry", (F.col("rare") + F.coalesce(more, F.lit(0))).alias("score"))
    best = by_frequent.unionByName(by_rare).groupBy("set_id", "entry").agg(F.max("score").alias("score"))
    return first(best, "set_id", order)


def with_term_set(questions: DataFrame) -> DataFrame:
    """Adds the question's terms, in order, and set_id, which questions with the same terms share."""
    terms = questions.withColumn("terms", F.array_sort(question_terms(F.col("question"))))
    return terms.withColumn("set_id", F.sha2(F.array_join("terms", " "), 256))


def term_sets(questions: DataFrame) -> DataFrame:
    """(set_id, term) of the distinct sets of terms in questions that ``with_term_set`` has read."""
    return questions.select("set_id", "terms").dropDuplicates(["set_id"]).select("set_id", F.explode("terms").alias("term"))


def search_tables(routed: DataFrame, tables: DataFrame, columns: DataFrame, k: int = 5) -> DataFrame:
    """The best ``k`` tables per table-search question by term score.

    Questions with the same terms are answered once.
    """
    asked = with_term_set(routed.filter(F.col("intent") == F.lit("search_tables")))
    entries = table_term_index(tables, columns).select(F.struct("path", "table_name", "stmt_no").alias("entry"), "term", "weight")
    best = best_by_terms(term_sets(asked), entries, k)
    return asked.select("question_id", "set_id").join(best, "set_id").select(
        "question_id", "entry.path", "entry.table_name", F.col("score").cast("int").alias("score"), F.col("rank").cast("int").alias("rank"))


def relationship_edges(foreign_keys: DataFrame, joins: DataFrame) -> DataFrame:
    """Undirected (path, table_a, column_a, table_b, column_b) links, lower-cased,
    the smaller (table, column) pair first, with is_declared and n_uses."""
    fk = foreign_keys.select("path", F.lower("table_name").alias("t1"), F.lower("column_name").alias("c1"),
                             F.lower("ref_table").alias("t2"), F.lower("ref_column").alias("c2"),
                             F.lit(1).alias("declared"), F.lit(0).alias("used"))
    used = (joins.filter(F.col("left_table").isNotNull() & F.col("left_column").isNotNull()
                         & F.col("right_table").isNotNull() & F.col("right_column").isNotNull())
            .select("path", F.lower("left_table").alias("t1"), F.lower("left_column").alias("c1"),
                    F.lower("right_table").alias("t2"), F.lower("right_column").alias("c2"),
                    F.lit(0).alias("declared"), F.lit(1).alias("used")))
    both = fk.unionByName(used)
    first = F.struct("t1", "c1") <= F.struct("t2", "c2")
    oriented = both.select(
        "path", F.when(first, F.col("t1")).otherwise(F.col("t2")).alias("table_a"),
        F.when(first, F.col("c1")).otherwise(F.col("c2")).alias("column_a"),
        F.when(first, F.col("t2")).otherwise(F.col("t1")).alias("table_b"),
        F.when(first, F.col("c2")).otherwise(F.col("c1")).alias("column_b"), "declared", "used")
    return oriented.groupBy("path", "table_a", "column_a", "table_b", "column_b").agg(
        (F.max("declared") > 0).alias("is_declared"), F.sum("used").cast("bigint").alias("n_uses"))


def find_relationships(routed: DataFrame, edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Links of the tables a relationship question names.

    With one named table, all its links; with several, the links between
    named tables, none if they have none. Output: question_id, path, table_a,
    table_b, condition, is_declared, n_uses.

    A question with one named table meets the links by either of their ends. One
    with several becomes pairs of its tables, which meet the links by both ends.
    So only links that count leave the joins, and nothing moves them afterwards.
    A table is named if it is created by a script or is an end of a link.
    """
    w = _words_of(routed, "find_relationships")
    links = ["path", "table_a", "column_a", "table_b", "column_b", "is_declared", "n_uses"]
    ends = edges.select(*links, F.explode(F.array_distinct(F.array("table_a", "table_b"))).alias("word"))
    known = tables.select(F.lower("table_name").alias("word")).union(ends.select("word")).distinct()
    named = w.join(known, "word", "left_semi").groupBy("question_id").agg(F.array_sort(F.collect_list("word")).alias("named"))
    single = named.filter(F.size("named") == 1).select("question_id", F.col("named")[0].alias("word"))
    first = named.filter(F.size("named") > 1).select("question_id", "named", F.explode("named").alias("table_a"))
    pairs = first.select("question_id", "table_a", F.explode(F.filter("named", lambda x: x >= F.col("table_a"))).alias("table_b"))
    kept = (single.join(ends, "word").select("question_id", *links)
            .unionByName(pairs.join(edges, ["table_a", "table_b"]).select("question_id", *links)))
    cond = F.concat_ws(" = ", F.concat_ws(".", "table_a", "column_a"), F.concat_ws(".", "table_b", "column_b"))
    return kept.select("question_id", "path", "table_a", "table_b", cond.alias("condition"), "is_declared", "n_uses")


def asset_candidates(tables: DataFrame, statements: DataFrame, metrics: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """Distinct (kind, name) of tables, databases, metrics and inventory assets."""
    t = tables.select(F.lit("table").alias("kind"), F.col("table_name").alias("name"))
    d = (statements.filter(F.col("kind") == F.lit("create_database"))
         .select(F.lit("database").alias("kind"), F.regexp_extract("body", DATABASE_NAME, 1).alias("name")))
    m = metrics.select(F.lit("metric").alias("kind"), F.col("metric_name").alias("name"))
    kind = F.regexp_replace(F.lower(F.regexp_replace("kind", r"^\s+|\s+$", "")), "s$", "")
    a = inventory.select(F.coalesce(kind, F.lit("asset")).alias("kind"), "name")
    return (t.unionByName(d).unionByName(m).unionByName(a)
            .filter(F.col("name").isNotNull() & (F.col("name") != F.lit(""))).distinct())


def asset_terms(candidates: DataFrame) -> DataFrame:
    """(term, kind, name) for every term of an asset's name."""
    return candidates.select(F.explode(name_terms(F.col("name"))).alias("term"), "kind", "name")


def search_assets(routed: DataFrame, candidates: DataFrame) -> DataFrame:
    """(question_id, kind, name) for assets sharing a term with an asset question.

    Questions with the same terms are answered once.
    """
    asked = with_term_set(routed.filter(F.col("intent") == F.lit("search_assets")))
    found = term_sets(asked).join(asset_terms(candidates), "term").select("set_id", "kind", "name").distinct()
    return asked.select("question_id", "set_id").join(found, "set_id").select("question_id", "kind", "name")
