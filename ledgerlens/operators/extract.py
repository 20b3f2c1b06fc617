"""Catalog extraction: tables, columns, keys, joins and metrics of SQL statements.

Inputs are statement rows from :func:`ledgerlens.operators.scripts.split_statements`.
Every extractor is a per-statement projection: the statement is cut into the
pieces of its clauses (:mod:`ledgerlens.functions.clauses`), patterns read facts
from the pieces, and arrays are exploded into rows. No step
needs a shuffle, so extraction scales linearly with the corpus. Alias
resolution happens inside the statement row with higher-order
array functions, not with a join across statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as st
from ledgerlens.functions.clauses import clauses

TABLE_KINDS = ("create_table", "create_table_as")
QUERY_KINDS = ("select", "create_table_as")


def _table_name(body: Column) -> Column:
    return st.unquote(F.regexp_extract(body, st.TABLE_NAME, 1))


def _extract_all(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract_all(c, F.lit(pattern), idx)


def extract_tables(statements: DataFrame) -> DataFrame:
    """Every table a script creates, base or derived.

    Columns: path, stmt_no, database_name, table_name, purpose (the
    statement's comment), is_derived, source_tables (for CREATE TABLE ... AS,
    the distinct names after FROM or JOIN, ascending; else empty).
    """
    s = statements.filter(F.col("kind").isin(*TABLE_KINDS))
    derived = F.col("kind") == F.lit("create_table_as")
    masked = st.mask_strings_and_comments(F.col("body"))
    sources = F.array_sort(F.array_distinct(F.filter(
        F.transform(_extract_all(masked, st.SOURCE_TABLE, 1), st.unquote), lambda x: x != F.lit(""))))
    return s.select(
        "path", "stmt_no", "database_name", _table_name(F.col("body")).alias("table_name"),
        F.col("comment").alias("purpose"), derived.alias("is_derived"),
        F.when(derived, sources).otherwise(F.array().cast("array<string>")).alias("source_tables"))


def in_clauses(statements: DataFrame, *kinds: str) -> DataFrame:
    """Statements of the given kinds with the pieces of their clauses."""
    return statements.filter(F.col("kind").isin(*kinds)).withColumn("clauses", clauses(st.without_comments(F.col("body"))))


def pieces(*names: str) -> Column:
    """The pieces of the clauses so named."""
    return F.filter("clauses", lambda x: x["clause"].isin(*names))


def declared_columns(statements: DataFrame) -> DataFrame:
    """(path, stmt_no, table_name, items) of CREATE TABLE statements, items split at top-level commas."""
    s = in_clauses(statements, "create_table")
    return s.select("path", "stmt_no", _table_name(F.col("body")).alias("table_name"), F.transform(pieces("list"), lambda x: x["text"]).alias("items"))


def extract_columns(statements: DataFrame) -> DataFrame:
    """Declared columns of created tables, and derived columns of CREATE TABLE ... AS.

    Columns: path, stmt_no, table_name, position, column_name, data_type,
    is_primary_key, expression. Declared columns carry their upper-cased type
    (white space removed) and key flag; derived columns carry the select-list
    expression, a NULL type and no key flag.
    """
    decl = declared_columns(statements)
    pk_lists = F.transform(
        F.filter("items", lambda x: x.rlike(st.PRIMARY_KEY_CONSTRAINT)),
        lambda x: F.split(F.regexp_extract(x, st.PRIMARY_KEY_CONSTRAINT, 1), ","))
    pk_cols = F.transform(F.flatten(pk_lists), lambda c: F.lower(st.unquote(st.trim_ws(c))))
    d = decl.select("path", "stmt_no", "table_name", pk_cols.alias("pk_cols"),
                    F.posexplode(F.filter("items", lambda x: ~x.rlike(st.CONSTRAINT_ITEM))).alias("i", "item"))
    name = st.unquote(F.regexp_extract(F.col("item"), st.COLUMN_NAME, 1))
    dtype = F.upper(F.regexp_replace(F.regexp_extract(F.col("item"), st.COLUMN_TYPE, 1), r"\s", ""))
    declared = d.select(
        "path", "stmt_no", "table_name", (F.col("i") + 1).cast("int").alias("position"),
        name.alias("column_name"), st.blank_to_null(dtype).alias("data_type"),
        (F.col("item").rlike(st.INLINE_PRIMARY_KEY) | F.array_contains("pk_cols", F.lower(name))).alias(
            "is_primary_key"),
        F.lit(None).cast("string").alias("expression"))

    ctas = in_clauses(statements, "create_table_as").select(
        "path", "stmt_no", _table_name(F.col("body")).alias("table_name"),
        F.posexplode(F.transform(F.filter(pieces("select"), lambda x: x["query"] == 1), lambda x: x["text"])).alias("i", "item"))
    has_alias = F.col("item").rlike(st.ITEM_ALIAS)
    derived = ctas.select(
        "path", "stmt_no", "table_name", (F.col("i") + 1).cast("int").alias("position"),
        F.when(has_alias, st.unquote(F.regexp_extract("item", st.ITEM_ALIAS, 2)))
        .otherwise(F.regexp_extract("item", st.AFTER_LAST_DOT, 1)).alias("column_name"),
        F.lit(None).cast("string").alias("data_type"), F.lit(False).alias("is_primary_key"),
        F.when(has_alias, st.trim_ws(F.regexp_extract("item", st.ITEM_ALIAS, 1)))
        .otherwise(F.col("item")).alias("expression"))
    return declared.unionByName(derived)


def extract_foreign_keys(statements: DataFrame) -> DataFrame:
    """Declared foreign keys: FOREIGN KEY clauses and REFERENCES attached to a column.

    Columns: path, stmt_no, table_name, column_name, ref_table, ref_column.
    """
    d = declared_columns(statements).select("path", "stmt_no", "table_name", F.explode("items").alias("item"))
    item = F.col("item")
    is_fk = item.rlike(st.FOREIGN_KEY_CONSTRAINT)
    is_constraint = item.rlike(st.CONSTRAINT_ITEM)
    inline = ~is_constraint & item.rlike(st.INLINE_REFERENCE)
    col = F.when(is_fk, F.regexp_extract(item, st.FOREIGN_KEY_CONSTRAINT, 1)).otherwise(
        F.regexp_extract(item, st.COLUMN_NAME, 1))
    ref_t = F.when(is_fk, F.regexp_extract(item, st.FOREIGN_KEY_CONSTRAINT, 2)).otherwise(
        F.regexp_extract(item, st.INLINE_REFERENCE, 1))
    ref_c = F.when(is_fk, F.regexp_extract(item, st.FOREIGN_KEY_CONSTRAINT, 3)).otherwise(
        F.regexp_extract(item, st.INLINE_REFERENCE, 2))
    return d.filter(is_fk | inline).select(
        "path", "stmt_no", "table_name", st.unquote(col).alias("column_name"),
        st.unquote(ref_t).alias("ref_table"), st.unquote(ref_c).alias("ref_column"))


def _split_qualified(operand: Column) -> tuple[Column, Column]:
    q = st.blank_to_null(st.unquote(F.regexp_extract(operand, r"^(.*)\.[^.]*$", 1)))
    c = st.unquote(F.regexp_extract(operand, st.AFTER_LAST_DOT, 1))
    return q, c


TABLE_CLAUSES = ("from", "join", "left join", "right join", "full join")


def tables_read(references: Column) -> Column:
    """What each table reference of a FROM clause names: an array of structs query, name and alias.

    ``name`` is as written, null for derived tables; ``alias`` is lower-cased, and a table without one has ''.
    """
    def read(x: Column) -> Column:
        derived = x["text"].startswith("(")
        name = st.unquote(F.regexp_extract(x["text"], st.TABLE_REFERENCE, 1))
        alias = F.when(derived, F.regexp_extract(x["text"], st.DERIVED_ALIAS, 1)).otherwise(F.regexp_extract(x["text"], st.TABLE_REFERENCE, 2))
        return F.named_struct(F.lit("query"), x["query"], F.lit("name"), F.when(~derived, name), F.lit("alias"), F.lower(st.unquote(alias)))

    return F.transform(references, read)


def resolve_alias(tables: Column, query: Column, qualifier: Column) -> Column:
    """The table that ``qualifier`` is an alias of, in its own query first; a name that is no alias stays itself."""
    same = F.filter(tables, lambda x: (x["alias"] != "") & (x["alias"] == F.lower(qualifier)))
    hit = F.try_element_at(F.concat(F.filter(same, lambda x: x["query"] == query), same), F.lit(1))
    return F.when(hit.isNull(), qualifier).otherwise(hit["name"])


def extract_joins(statements: DataFrame) -> DataFrame:
    """Join conditions used by queries, one row per JOIN clause at any nesting depth.

    Columns: path, stmt_no, join_no, join_type (inner, left, right or full),
    condition (white space collapsed), left_table, left_column, right_table,
    right_column - the operands of the condition's first equality, with
    table aliases of the statement's FROM and JOIN clauses resolved to table
    names and derived-table aliases resolved to NULL.
    """
    s = in_clauses(statements, *QUERY_KINDS)
    joins = F.array_sort(F.transform(pieces(*TABLE_CLAUSES[1:]), lambda x: F.named_struct(F.lit("place"), x["place"], F.lit("query"), x["query"], F.lit("clause"), x["clause"])))
    j = s.select("path", "stmt_no", tables_read(pieces(*TABLE_CLAUSES)).alias("tables"), pieces("on").alias("conditions"), F.posexplode(joins).alias("i", "j"))
    text = F.try_element_at(F.filter("conditions", lambda x: x["place"] == F.col("j.place")), F.lit(1))["text"]
    side = F.regexp_extract(F.col("j.clause"), r"^(\w+) join", 1)
    j = j.select("path", "stmt_no", (F.col("i") + 1).cast("int").alias("join_no"), F.when(side == "", "inner").otherwise(side).alias("join_type"),
                 st.blank_to_null(st.collapse_ws(text)).alias("condition"), "tables", F.col("j.query").alias("query"))
    j = j.select("*", st.blank_to_null(F.regexp_extract("condition", st.EQUALITY, 1)).alias("lop"), st.blank_to_null(F.regexp_extract("condition", st.EQUALITY, 2)).alias("rop"))
    lq, lc = _split_qualified(F.col("lop"))
    rq, rc = _split_qualified(F.col("rop"))
    return j.select("path", "stmt_no", "join_no", "join_type", "condition",
                    resolve_alias(F.col("tables"), F.col("query"), lq).alias("left_table"), F.when(F.col("lop").isNotNull(), lc).alias("left_column"),
                    resolve_alias(F.col("tables"), F.col("query"), rq).alias("right_table"), F.when(F.col("rop").isNotNull(), rc).alias("right_column"))


def _metric_items(statements: DataFrame) -> DataFrame:
    """The statements of queries with i and item, exploded from their select-list items 'expression AS alias'."""
    s = in_clauses(statements, *QUERY_KINDS)
    return s.select("*", F.posexplode(F.filter(pieces("select"), lambda x: x["text"].rlike(st.ITEM_ALIAS))).alias("i", "item"))


def _metric_columns() -> list[Column]:
    expression = st.collapse_ws(F.regexp_extract("item.text", st.ITEM_ALIAS, 1))
    return [F.col("path"), F.col("stmt_no"), (F.col("i") + 1).cast("int").alias("item_no"), F.regexp_extract("item.text", st.ITEM_ALIAS, 2).alias("metric_name"),
            expression.alias("expression"), expression.rlike(st.AGGREGATE_CALL).alias("is_aggregate")]


def extract_metrics(statements: DataFrame) -> DataFrame:
    """Every 'expression AS alias' select item of queries, at any nesting depth.

    Columns: path, stmt_no, item_no (by position of AS), metric_name (as
    written, with any quotes), expression (white space collapsed), is_aggregate,
    description (the statement's comment). Table aliases, derived-table aliases
    and the AS of CREATE TABLE ... AS are not metrics.
    """
    return _metric_items(statements).select(*_metric_columns(), F.col("comment").alias("description"))


def metric_groupings(statements: DataFrame) -> DataFrame:
    """The GROUP BY items of the SELECT that computes each aggregate metric.

    Columns: path, stmt_no, item_no, metric_name, expression, group_by (an empty
    array without a GROUP BY clause). An item 'q.c' whose q is an alias in that
    SELECT names the table instead, so that renaming an alias changes nothing.
    """
    m = _metric_items(statements).select("*", F.filter(pieces("group by"), lambda x: x["query"] == F.col("item.query")).alias("groups"),
                                         F.filter(tables_read(pieces(*TABLE_CLAUSES)), lambda x: x["query"] == F.col("item.query")).alias("tables"))

    def named(x: Column) -> Column:
        text = st.collapse_ws(x["text"])
        qualifier, column = (F.regexp_extract(text, st.QUALIFIED, i) for i in (1, 2))
        table = resolve_alias(F.col("tables"), x["query"], st.unquote(qualifier))
        return F.when((qualifier != "") & table.isNotNull() & (table != st.unquote(qualifier)), F.concat(table, F.lit("."), column)).otherwise(text)

    return m.select(*_metric_columns(), F.transform("groups", named).alias("group_by")).where("is_aggregate").drop("is_aggregate")


def _column_name(item: Column) -> Column:
    return st.unquote(F.regexp_extract(item, st.COLUMN_NAME, 1))


def table_key_columns(statements: DataFrame) -> DataFrame:
    """(path, stmt_no, key_columns) for created tables.

    key_columns joins, in column order, the distinct names of primary-key
    and foreign-key columns with ', '; NULL when there are none. Computed
    inside each statement row.
    """
    decl = declared_columns(statements)
    items = F.col("items")
    pk_listed = F.flatten(F.transform(F.filter(items, lambda x: x.rlike(st.PRIMARY_KEY_CONSTRAINT)),
                                      lambda x: F.split(F.regexp_extract(x, st.PRIMARY_KEY_CONSTRAINT, 1), ",")))
    fk_listed = F.transform(F.filter(items, lambda x: x.rlike(st.FOREIGN_KEY_CONSTRAINT)),
                            lambda x: F.regexp_extract(x, st.FOREIGN_KEY_CONSTRAINT, 1))
    listed = F.transform(F.concat(pk_listed, fk_listed), lambda c: F.lower(st.unquote(st.trim_ws(c))))
    staged = decl.select("path", "stmt_no", items.alias("items"), listed.alias("listed"))
    keys = F.array_distinct(F.transform(
        F.filter("items", lambda x: ~x.rlike(st.CONSTRAINT_ITEM) & (x.rlike(st.INLINE_PRIMARY_KEY) | x.rlike(st.INLINE_REFERENCE)
                                                   | F.array_contains("listed", F.lower(_column_name(x))))),
        _column_name))
    return staged.select("path", "stmt_no", F.when(F.size(keys) > 0, F.array_join(keys, ", ")).alias("key_columns"))


def metric_sources(statements: DataFrame) -> DataFrame:
    """The tables each metric's query reads: one row per (metric item, table read).

    Columns: path, stmt_no, item_no, metric_name, table_name. Tables are the
    names after FROM or JOIN in the metric's statement, as written; derived
    tables in parentheses give none. Computed within each statement row.
    """
    items = _metric_items(statements)
    body = st.without_comments(F.col("body"))
    masked = st.mask_strings_and_comments(body)
    sources = F.array_distinct(F.filter(F.transform(_extract_all(masked, st.SOURCE_TABLE, 1), st.unquote),
                                        lambda x: x != F.lit("")))
    created = F.when(F.col("kind") == F.lit("create_table_as"), _table_name(body))
    sources = F.filter(sources, lambda x: created.isNull() | (x != created))
    return items.select(*_metric_columns(), F.explode(sources).alias("table_name")).drop("expression", "is_aggregate")
