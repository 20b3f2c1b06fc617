"""Jobs over changing scripts: a stored column catalog that takes in changes,
the history of definitions, definitions that newer scripts have overtaken, and
queries that these broke."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as st
from ledgerlens.operators import extract as ex
from ledgerlens.operators.scripts import clean_scripts, split_statements
from ledgerlens.session import cut_lineage, new_work_dir
from ledgerlens.sources.tables import read_table

VERSION = "struct<at:timestamp_ntz,is_change:boolean,change_id:bigint>"


def script_versions(spark: SparkSession, folder: str) -> DataFrame:
    """(path, text, version) of the scripts as first stored."""
    version = F.struct(F.col("modified_at").alias("at"), F.lit(False).alias("is_change"), F.lit(0).cast("bigint").alias("change_id"))
    return read_table(spark, folder, "sql_scripts").select("path", "text", version.alias("version"))


def change_versions(spark: SparkSession, folder: str) -> DataFrame:
    """(path, text, version) of later changes; a null text deletes the file."""
    version = F.struct(F.col("changed_at").alias("at"), F.lit(True).alias("is_change"), "change_id")
    return read_table(spark, folder, "script_changes").select("path", "text", version.alias("version"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each path. Only paths and versions are grouped, not texts."""
    latest = versions.groupBy("path").agg(F.max("version").alias("version"))
    return versions.join(latest, ["path", "version"], "left_semi").dropDuplicates(["path", "version"])


def current_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """(path, text, version) of every script that exists after all changes."""
    return latest_versions(script_versions(spark, folder).unionByName(change_versions(spark, folder))).where("text IS NOT NULL")


# ---------------------------------------------------------------- stored catalog


def _current_batches(spark: SparkSession, store: str) -> DataFrame:
    rows = spark.read.schema(f"path string, version {VERSION}, batch string").parquet(f"{store}/versions")
    latest = rows.groupBy("path").agg(F.max(F.struct("version", "batch")).alias("latest"))
    return latest.select("path", "latest.*")


def merge_scripts(versions: DataFrame, store: str) -> None:
    """Merge script versions into the column catalog stored under ``store``.

    Each batch adds the columns of those scripts that are newer than what is
    stored, then the list of their versions, which makes them count. Stored
    rows are never rewritten; older or repeated versions add nothing, and a
    batch that fails half-way leaves no trace in the catalog.
    """
    spark, batch = versions.sparkSession, uuid.uuid4().hex
    spark.createDataFrame([], f"path string, version {VERSION}, batch string").write.mode("append").parquet(f"{store}/versions")
    stored = _current_batches(spark, store).select("path", F.col("version").alias("stored"))
    newer = latest_versions(versions).join(stored, "path", "left").where("stored IS NULL OR version > stored").drop("stored")
    newer = cut_lineage(newer, "newer_scripts")
    columns = ex.extract_columns(split_statements(clean_scripts(newer.where("text IS NOT NULL"))))
    columns.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{store}/columns")
    newer.select("path", "version", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{store}/versions")


def stored_columns(spark: SparkSession, store: str) -> DataFrame:
    """The columns of all current scripts, as stored."""
    columns = spark.read.parquet(f"{store}/columns")
    return columns.join(_current_batches(spark, store), ["path", "batch"], "left_semi").select(
        "path", "stmt_no", "position", "table_name", "column_name", "data_type", "is_primary_key", "expression")


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the columns of all scripts, merge the feed of changes, and return the stored result."""
    store = new_work_dir(spark, "column_catalog")
    merge_scripts(script_versions(spark, folder), store)
    merge_scripts(change_versions(spark, folder), store)
    return stored_columns(spark, store)


# ---------------------------------------------------------------- history


def definition_periods(versions: DataFrame) -> DataFrame:
    """The unbroken periods in which scripts defined each column in a certain way.

    A version holds from its time until the path's next one. Versions are
    numbered per path without their texts; successive numbers with the same
    definition make one period, which has no end if the last version is in it.
    """
    kept = versions.groupBy("path", "version.at").agg(F.max("version").alias("version"))
    in_time = Window.partitionBy("path").orderBy("at")
    spans = kept.select("path", "version", F.struct("path", "at", F.lead("at").over(in_time).alias("until"), F.row_number().over(in_time).alias("place")).alias("span"))
    texts = versions.where("text IS NOT NULL").dropDuplicates(["path", "version"]).join(spans, ["path", "version"])
    statements = split_statements(clean_scripts(texts, "span")).where(F.col("kind").isin(*ex.TABLE_KINDS))
    definition = ["table_name", "column_name", "data_type", "is_primary_key", "expression"]
    found = ex.extract_columns(cut_lineage(statements, "definitions")).select("path.*", *definition).distinct()
    definition = ["path", *definition]
    period = F.col("place") - F.row_number().over(Window.partitionBy(*definition).orderBy("place"))
    return (found.withColumn("period", period).groupBy(*definition, "period")
            .agg(F.min("at").alias("valid_from"), F.max_by("until", "place").alias("valid_to")).drop("period"))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each column of the scripts' tables was defined in a certain way, over all stored and changed versions."""
    return definition_periods(script_versions(spark, folder).unionByName(change_versions(spark, folder)))


# ---------------------------------------------------------------- overtaken definitions


def _definitions(scripts: DataFrame) -> DataFrame:
    """Each CREATE TABLE statement with its table (db, key), its set of columns and its place in time.

    ``place`` orders definitions from the latest to the earliest.
    """
    statements = cut_lineage(split_statements(clean_scripts(scripts)).where(F.col("kind").isin(*ex.TABLE_KINDS)), "definitions")
    pair = F.struct(F.lower("column_name").alias("name"), F.coalesce("data_type", F.lit("")).alias("type"))
    sets = ex.extract_columns(statements).groupBy("path", "stmt_no").agg(F.array_sort(F.collect_set(pair)).alias("columns"))
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("version.at")
    return (ex.extract_tables(statements).join(sets, ["path", "stmt_no"], "left").join(scripts.select("path", "version"), "path")
            .select("path", "stmt_no", "table_name", F.lower("database_name").alias("db"), F.lower("table_name").alias("key"),
                    F.coalesce("columns", F.array().cast("array<struct<name:string,type:string>>")).alias("columns"),
                    F.struct(age.alias("age"), "path", (-F.col("stmt_no")).alias("back")).alias("place")))


def stale_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Definitions of tables that a later script defines with other columns.

    Per table only two definitions matter: the latest, and the latest of those
    with other columns than that. So a table that thousands of scripts define
    is aggregated, not compared pair by pair.
    """
    found = cut_lineage(_definitions(current_scripts(spark, folder)), "definitions")
    by_set = found.groupBy("db", "key", "columns").agg(F.min("place").alias("place"))
    first = by_set.groupBy("db", "key").agg(F.min(F.struct("place", "columns")).alias("first"))
    same_table = F.col("s.db").eqNullSafe(F.col("f.db")) & (F.col("s.key") == F.col("f.key"))
    second = (by_set.alias("s").join(first.alias("f"), same_table).where("s.columns <> f.first.columns")
              .groupBy("s.db", "s.key", "f.first").agg(F.min(F.struct("s.place", "s.columns")).alias("second")))
    newest = first.alias("s").join(second.alias("f"), same_table).select("s.db", "s.key", "s.first", "f.second")
    newer = F.when(F.col("s.columns") == F.col("first.columns"), F.col("second")).otherwise(F.col("first"))
    pairs = found.alias("s").join(newest.alias("f"), same_table).select("s.*", newer.alias("newer")).where("newer.place.age < place.age")
    changed = F.concat(F.array_except("columns", "newer.columns"), F.array_except("newer.columns", "columns"))
    return pairs.select("path", "stmt_no", "table_name", F.col("newer.place.path").alias("newer_path"),
                        (-F.col("newer.place.back")).alias("newer_stmt_no"),
                        F.array_sort(F.array_distinct(F.transform(changed, lambda c: c["name"]))).alias("changed_columns"))


# ---------------------------------------------------------------- broken queries


def columns_used(statements: DataFrame) -> DataFrame:
    """(path, stmt_no, db, key, column): the distinct columns of tables that queries use, by lower-cased names.

    A column counts if it follows a table's name or alias and a dot or, in a
    statement that reads a single table, if a select-list item is its bare name.
    Such an item of a query over a derived table belongs to that instead.
    """
    s = ex.in_clauses(statements, *ex.QUERY_KINDS).select(
        "path", "stmt_no", F.lower("database_name").alias("db"), ex.tables_read(ex.pieces(*ex.TABLE_CLAUSES)).alias("tables"), ex.pieces("select").alias("items"),
        F.lower(st.unquote(st.mask_strings_and_comments(F.col("body")))).alias("text"))
    names = F.filter("tables", lambda t: t["name"].isNotNull())
    only = F.array_distinct(F.transform(names, lambda t: F.lower(t["name"])))
    dotted = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<![\w.])[a-z_]\w*\.[a-z_]\w*(?![\w.(])"), 0)), lambda x: F.split(x, r"\."))
    by_name = s.select("path", "stmt_no", "db", names.alias("tables"), F.explode(dotted).alias("use"))
    by_name = by_name.select("path", "stmt_no", "db", F.explode(F.filter("tables", lambda t: F.col("use")[0].isin(t["alias"], F.lower(t["name"])))).alias("table"), "use").select(
        "path", "stmt_no", "db", F.lower("table.name").alias("key"), F.col("use")[1].alias("column"))
    bare = F.filter("items", lambda x: F.exists("tables", lambda t: (t["query"] == x["query"]) & t["name"].isNotNull()))
    word = F.lower(st.unquote(F.regexp_extract("item.text", r"(?i)^([`\"\[]?(?!(?:null|true|false|current_\w+)\b)[a-z_]\w*[`\"\]]?)(?:\s+as\s.*)?$", 1)))
    alone = s.where(F.size(only) == 1).select("path", "stmt_no", "db", only[0].alias("key"), F.explode(bare).alias("item")).select("path", "stmt_no", "db", "key", word.alias("column")).where("column <> ''")
    return by_name.union(alone).distinct()


def broken_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that queries use although the newest definition of their table lacks them.

    A table is told by its name and the current database of the statement. Tables
    that no script defines are left out.
    """
    scripts = cut_lineage(current_scripts(spark, folder), "current_scripts")
    newest = _definitions(scripts).groupBy("db", "key").agg(F.min(F.struct("place", "columns")).alias("newest"))
    newest = newest.select(F.col("db").alias("in_db"), F.col("key").alias("table_key"), F.col("newest.place.path").alias("newest_path"), F.transform("newest.columns", lambda c: c["name"]).alias("columns"))
    used = columns_used(split_statements(clean_scripts(scripts)))
    found = used.join(newest, used.db.eqNullSafe(newest.in_db) & (used.key == newest.table_key))
    return found.where(~F.array_contains("columns", F.col("column"))).select("path", "stmt_no", "table_key", F.col("column").alias("column_key"), "newest_path")
