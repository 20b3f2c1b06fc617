"""Cleaning and splitting SQL scripts.

Both steps are narrow transformations: a script row turns into its cleaned
text and then into statement rows inside the same task, so a corpus of any
size is processed without a shuffle. Statement numbering and the current
database are derived from arrays within the script row, not from a window
over all statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as st


def decode_rtf(text: Column) -> Column:
    """Plain text of an RTF document (see :data:`ledgerlens.functions.sqltext.RTF_TOKEN`)."""
    return F.regexp_replace(text, st.RTF_TOKEN, "$1$2")


def clean_text(text: Column) -> Column:
    """Drop a leading byte-order mark, then decode RTF; plain text passes unchanged."""
    no_bom = F.regexp_replace(text, "^" + st.BOM, "")
    return F.when(no_bom.startswith(F.lit("{\\rtf")), decode_rtf(no_bom)).otherwise(no_bom)


def clean_scripts(scripts: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, text_clean) for every script row."""
    return scripts.select(F.col(id_col).alias("path"), clean_text(F.col(text_col)).alias("text_clean"))


def _body_of(piece: Column) -> Column:
    return st.trim_ws(F.regexp_replace(piece, st.LEADING_COMMENTS, ""))


def _use_name(piece: Column) -> Column:
    return st.blank_to_null(F.regexp_extract(_body_of(piece), st.USE_NAME, 1))


def split_statements(cleaned: DataFrame) -> DataFrame:
    """One row per statement of each cleaned script.

    Columns: path, stmt_no (1-based), kind, database_name (set by the latest
    USE at or before the statement), comment (the '--' lines before the
    statement's first text, trimmed and joined by line feeds), body (the
    statement from that text on, trimmed, without the semicolon).
    """
    pieces = F.filter(F.regexp_extract_all(F.col("text_clean"), F.lit(st.STATEMENT), 0),
                      lambda p: F.length(_body_of(p)) > 0)
    staged = cleaned.select("path", pieces.alias("pieces"))
    uses = F.filter(F.transform("pieces", lambda p, i: F.named_struct(F.lit("i"), i, F.lit("name"), _use_name(p))),
                    lambda u: u["name"].isNotNull())
    exploded = staged.select("path", uses.alias("uses"), F.posexplode("pieces").alias("i", "piece"))
    lead = F.regexp_extract(F.col("piece"), st.LEADING_COMMENTS, 0)
    comments = F.regexp_extract_all(F.regexp_replace(lead, r"(--[^\n]*+)|/\*[\s\S]*?\*/", "$1"),
                                    F.lit(r"--([^\n]*)"), 1)
    comment = F.when(F.size(comments) > 0, F.array_join(F.transform(comments, st.trim_ws), "\n"))
    database = F.try_element_at(F.filter("uses", lambda u: u["i"] <= F.col("i")), F.lit(-1))["name"]
    body = _body_of(F.col("piece"))
    return exploded.select(
        "path", (F.col("i") + 1).cast("int").alias("stmt_no"), st.statement_kind(body).alias("kind"),
        database.alias("database_name"), comment.alias("comment"), body.alias("body"))
