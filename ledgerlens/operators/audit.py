"""Data-quality audits for tables whose keys are declared but not enforced.

A primary key is audited as "values that are NULL or held by more than one
row"; a foreign key as "non-NULL values that no parent row holds". Both are
plain aggregations and anti joins, pre-aggregated before any join so that a
hot key is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in two or more rows.

    Returns (key_value, n_rows, n_distinct_rows). The first pass reads only
    the key column and counts rows per key; only rows of the offending keys
    are read again whole to count their distinct versions, so the full rows
    of a clean table are never shuffled.
    """
    per_key = (df.groupBy(F.col(key).alias("key_value"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
               .filter(F.col("key_value").isNull() | (F.col("n_rows") > 1)))
    suspects = df.join(per_key, df[key].eqNullSafe(per_key["key_value"]), "left_semi")
    versions = (suspects.distinct().groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows")))
    return per_key.join(versions, per_key["key_value"].eqNullSafe(versions["key_value"])).select(
        per_key["key_value"], "n_rows", "n_distinct_rows")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of ``child[column]`` that no parent row holds, with their row counts."""
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("missing_value")).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_column).alias("missing_value")).filter(
        F.col("missing_value").isNotNull()).distinct()
    return counts.join(parents, "missing_value", "left_anti")


def over_length(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than their declared character limit.

    Returns (table_name, column_name, key_value, value_length), one row per
    distinct combination. ``length`` counts Unicode characters.
    """
    parts = []
    for column, limit in limits.items():
        parts.append(df.filter(F.length(column) > F.lit(limit)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).cast("bigint").alias("key_value"), F.length(column).cast("int").alias("value_length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Row, NULL and exact distinct counts for every column of ``df``.

    One aggregation computes all counts; Spark rewrites the several distinct
    counts into one expanded aggregation, so the table is scanned once.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_dist_{c}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("n_nulls"),
                     F.col(f"_dist_{c}").alias("n_distinct")) for c in df.columns]
    return wide.select(F.lit(table).alias("table_name"), F.col("_n").cast("bigint").alias("n_rows"),
                       F.inline(F.array(*rows))).select(
        "table_name", "column_name", "n_rows", F.col("n_nulls").cast("bigint").alias("n_nulls"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"))
