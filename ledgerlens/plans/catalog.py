"""Catalog jobs over a corpus of SQL scripts (the ``sql_scripts`` table).

The corpus is cleaned and split into statements in one narrow pass; the
extractors in :mod:`ledgerlens.operators.extract` then turn statements into
catalog tables. Jobs that compare across scripts (duplicates, conflicting
definitions, lineage, join families) aggregate the extracted facts, which
are far smaller than the script text; no job shuffles whole scripts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as st
from ledgerlens.operators import extract as ex
from ledgerlens.operators.graph import connected_components, reachability
from ledgerlens.operators.scripts import clean_scripts as clean_op
from ledgerlens.operators.scripts import split_statements as split_op
from ledgerlens.session import new_work_dir, spread
from ledgerlens.sources.tables import read_table


def scripts_of(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "sql_scripts"))


def statements_of(spark: SparkSession, folder: str) -> DataFrame:
    return split_op(clean_op(scripts_of(spark, folder)))


def stored_statements_of(spark: SparkSession, folder: str) -> DataFrame:
    """Statements split once and written as Parquet under the shared work folder.

    Jobs that run several extractors read this instead of splitting the
    script text once per extractor; the written table also bounds the
    lineage a lost executor has to recompute.
    """
    out = new_work_dir(spark, "statements")
    statements_of(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- per-statement extraction jobs


def clean_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """(path, text_clean): each script with any RTF wrapper and byte-order mark removed."""
    return clean_op(scripts_of(spark, folder))


def split_statements(spark: SparkSession, folder: str) -> DataFrame:
    """(path, stmt_no, kind, database_name, comment, body) for every statement."""
    return statements_of(spark, folder)


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ex.extract_tables(statements_of(spark, folder))


def extract_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ex.extract_columns(statements_of(spark, folder))


def extract_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ex.extract_foreign_keys(statements_of(spark, folder))


def extract_joins(spark: SparkSession, folder: str) -> DataFrame:
    return ex.extract_joins(statements_of(spark, folder))


def extract_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ex.extract_metrics(statements_of(spark, folder))


def metric_sources(spark: SparkSession, folder: str) -> DataFrame:
    """(path, stmt_no, item_no, metric_name, table_name): the tables each metric reads."""
    return ex.metric_sources(statements_of(spark, folder))


def metric_groupings(spark: SparkSession, folder: str) -> DataFrame:
    """What each aggregate metric is grouped by, to tell apart metrics that share a name or formula."""
    return ex.metric_groupings(statements_of(spark, folder))


def script_statement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Statements per script and kind. All statements of a script come out of
    one task, so the map-side partial count is already final per script."""
    s = statements_of(spark, folder)
    return s.groupBy("path", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("n_statements"))


# ---------------------------------------------------------------- cross-script comparisons


def duplicate_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Scripts whose cleaned, non-empty text equals another script's.

    Texts are grouped by a 384-bit content fingerprint (SHA-256 and MD5 of
    the cleaned text), so only fingerprints - never script text - are
    shuffled. Group sizes and smallest paths combine map-side, and the join
    back to paths is an equi-join on the fingerprint.
    """
    c = clean_op(scripts_of(spark, folder)).filter(F.col("text_clean") != F.lit(""))
    keyed = c.select("path", F.concat(F.sha2("text_clean", 256), F.md5("text_clean")).alias("fp"))
    groups = (keyed.groupBy("fp").agg(F.min("path").alias("group_path"),
                                      F.count(F.lit(1)).cast("bigint").alias("group_size"))
              .filter(F.col("group_size") > 1))
    return keyed.join(groups, "fp").select("path", "group_path", "group_size")


def metric_definition_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Metric names (case-insensitive) defined by two or more distinct formulas.

    Formulas compare lower-cased with all white space removed. Distinct
    (name, formula) and (name, path) pairs are formed first, so a very
    common metric name collapses map-side before its group is built.
    """
    m = ex.extract_metrics(statements_of(spark, folder)).select(
        F.lower("metric_name").alias("metric_key"),
        F.lower(F.regexp_replace("expression", r"\s", "")).alias("definition"), "path")
    defs = (m.select("metric_key", "definition").distinct().groupBy("metric_key")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_definitions"),
                 F.array_sort(F.collect_list("definition")).alias("definitions"))
            .filter(F.col("n_definitions") >= 2))
    paths = (m.select("metric_key", "path").distinct().groupBy("metric_key")
             .agg(F.count(F.lit(1)).cast("bigint").alias("n_scripts")))
    return defs.join(paths, "metric_key").select("metric_key", "n_definitions", "n_scripts", "definitions")


def column_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Column names (case-insensitive) declared with two or more data types."""
    c = (ex.extract_columns(statements_of(spark, folder)).filter(F.col("data_type").isNotNull())
         .select(F.lower("column_name").alias("column_key"), "data_type", "path", "stmt_no"))
    types = (c.select("column_key", "data_type").distinct().groupBy("column_key")
             .agg(F.count(F.lit(1)).cast("bigint").alias("n_types"),
                  F.array_sort(F.collect_list("data_type")).alias("types"))
             .filter(F.col("n_types") >= 2))
    tables = (c.select("column_key", "path", "stmt_no").distinct().groupBy("column_key")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_tables")))
    return types.join(tables, "column_key").select("column_key", "n_types", "types", "n_tables")


def table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every table each derived table depends on within its script, with the fewest steps."""
    t = ex.extract_tables(statements_of(spark, folder)).filter(F.col("is_derived"))
    edges = t.select("path", F.lower("table_name").alias("src"),
                     F.explode("source_tables").alias("dst")).select("path", "src", F.lower("dst").alias("dst"))
    closure = reachability(edges, group="path")
    return closure.select("path", F.col("node").alias("table_key"), F.col("anc").alias("ancestor"),
                          F.col("depth").cast("int"))


def _table_links(statements: DataFrame) -> DataFrame:
    fk = ex.extract_foreign_keys(statements).select(F.lower("table_name").alias("a"), F.lower("ref_table").alias("b"))
    j = (ex.extract_joins(statements).filter(F.col("left_table").isNotNull() & F.col("right_table").isNotNull())
         .select(F.lower("left_table").alias("a"), F.lower("right_table").alias("b")))
    return fk.unionByName(j).distinct()


def join_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of tables (lower-cased names, corpus-wide) connected by foreign keys or joins."""
    comps = connected_components(_table_links(statements_of(spark, folder)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("table_key"), "component", "component_size")


def _oriented(df: DataFrame, t1: str, c1: str, t2: str, c2: str) -> DataFrame:
    a = F.struct(F.lower(t1).alias("t"), F.lower(c1).alias("c"))
    b = F.struct(F.lower(t2).alias("t"), F.lower(c2).alias("c"))
    lo, hi = F.least(a, b), F.greatest(a, b)
    return df.select("path", lo["t"].alias("table_a"), lo["c"].alias("column_a"),
                     hi["t"].alias("table_b"), hi["c"].alias("column_b"))


def undeclared_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Join conditions used by queries that no foreign key of the same script declares."""
    s = statements_of(spark, folder)
    j = ex.extract_joins(s).filter(F.col("left_table").isNotNull() & F.col("left_column").isNotNull()
                                   & F.col("right_table").isNotNull() & F.col("right_column").isNotNull())
    used = _oriented(j, "left_table", "left_column", "right_table", "right_column")
    declared = _oriented(ex.extract_foreign_keys(s), "table_name", "column_name", "ref_table", "ref_column").distinct()
    key = ["path", "table_a", "column_a", "table_b", "column_b"]
    return (used.join(declared, key, "left_anti").groupBy(*key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_uses")))


def statement_identifiers(statements: DataFrame) -> DataFrame:
    """(path, stmt_no, token): distinct lower-cased words and dotted word pairs
    of each statement body, outside comments and string literals."""
    masked = st.mask_strings_and_comments(F.col("body"))
    words = F.regexp_extract_all(masked, F.lit(r"[A-Za-z0-9_]+"), 0)
    pairs = F.regexp_extract_all(masked, F.lit(r"(?=(?<![A-Za-z0-9_.])([A-Za-z0-9_]+\.[A-Za-z0-9_]+))"), 1)
    tokens = F.array_distinct(F.transform(F.concat(words, pairs), F.lower))
    return statements.select("path", "stmt_no", F.explode(tokens).alias("token"))


def unused_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables that no other statement of the same script mentions as a whole word."""
    s = statements_of(spark, folder)
    base = ex.extract_tables(s).filter(~F.col("is_derived")).select(
        "path", "stmt_no", "table_name", F.lower("table_name").alias("token"))
    mentions = statement_identifiers(s).withColumnRenamed("stmt_no", "other_no")
    used = (base.join(mentions, ["path", "token"]).filter(F.col("other_no") != F.col("stmt_no"))
            .select("path", "stmt_no").distinct())
    return base.join(used, ["path", "stmt_no"], "left_anti").select("path", "stmt_no", "table_name")


# ---------------------------------------------------------------- catalog store and dictionary


def dictionary_entries(statements: DataFrame) -> DataFrame:
    """One nested row per extracted table: its columns, keys, purpose and sources."""
    tables = ex.extract_tables(statements)
    cols = (ex.extract_columns(statements).groupBy("path", "stmt_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type", "is_primary_key",
                                             "expression"))).alias("columns")))
    fks = (ex.extract_foreign_keys(statements).groupBy("path", "stmt_no").agg(
        F.array_sort(F.collect_list(F.struct("column_name", "ref_table", "ref_column"))).alias("foreign_keys")))
    keys = ex.table_key_columns(statements)
    out = tables.join(cols, ["path", "stmt_no"], "left").join(fks, ["path", "stmt_no"], "left").join(
        keys, ["path", "stmt_no"], "left")
    pk = F.transform(F.filter(F.coalesce("columns", F.array()), lambda c: c["is_primary_key"]),
                     lambda c: c["column_name"])
    return out.select("path", "stmt_no", "database_name", "table_name", "purpose", "is_derived", "source_tables",
                      F.coalesce("columns", F.array()).alias("columns"), pk.alias("primary_key"),
                      F.coalesce("foreign_keys", F.array()).alias("foreign_keys"), "key_columns")


def write_dictionary(statements: DataFrame, path: str) -> None:
    """Write the data dictionary as JSON Lines under ``path``, replacing what is there."""
    (dictionary_entries(statements).write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """(path, stmt_no, table_name, entry) with ``entry`` the JSON object as written."""
    raw = spark.read.text(path)
    return raw.select(F.get_json_object("value", "$.path").alias("path"),
                      F.get_json_object("value", "$.stmt_no").cast("int").alias("stmt_no"),
                      F.get_json_object("value", "$.table_name").alias("table_name"),
                      F.col("value").alias("entry"))


def data_dictionary_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the data dictionary as JSON Lines and return it as read back."""
    out = out or new_work_dir(spark, "data_dictionary")
    write_dictionary(stored_statements_of(spark, folder), out)
    return read_dictionary(spark, out)


CATALOG_TABLES = ["statements", "tables", "columns", "foreign_keys", "joins", "metrics"]


class Catalog(NamedTuple):
    """The tables of a stored catalog, in the order of CATALOG_TABLES."""

    statements: DataFrame
    tables: DataFrame
    columns: DataFrame
    foreign_keys: DataFrame
    joins: DataFrame
    metrics: DataFrame


def read_catalog(spark: SparkSession, out: str) -> Catalog:
    return Catalog(*(spark.read.parquet(f"{out}/{name}") for name in CATALOG_TABLES))


def write_catalog(statements: DataFrame, out: str) -> Catalog:
    """Write statements and the five extracted catalog tables as Parquet under ``out``, and return them as stored.

    Statements are written first and the extractors read them back, so the
    script text is scanned and split once.
    """
    statements.write.mode("overwrite").parquet(f"{out}/statements")
    stored = statements.sparkSession.read.parquet(f"{out}/statements")
    for name, extract in zip(CATALOG_TABLES[1:], (ex.extract_tables, ex.extract_columns, ex.extract_foreign_keys, ex.extract_joins, ex.extract_metrics)):
        extract(stored).write.mode("overwrite").parquet(f"{out}/{name}")
    return read_catalog(statements.sparkSession, out)


def build_catalog(statements: DataFrame, out: str) -> dict[str, str]:
    """Write the catalog tables and the data dictionary under ``out``; returns their folders."""
    write_dictionary(write_catalog(statements, out).statements, f"{out}/dictionary")
    return {name: f"{out}/{name}" for name in [*CATALOG_TABLES, "dictionary"]}


def catalog_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the catalog under ``out``, then report (catalog_table, n_rows) from the stored data."""
    out = out or new_work_dir(spark, "catalog")
    paths = build_catalog(statements_of(spark, folder), out)
    parts = []
    for name in CATALOG_TABLES:
        df = spark.read.parquet(paths[name])
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                     .select(F.lit(name).alias("catalog_table"), "n_rows"))
    d = spark.read.text(paths["dictionary"])
    parts.append(d.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                 .select(F.lit("dictionary").alias("catalog_table"), "n_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
