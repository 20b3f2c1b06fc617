"""Likely join keys, found in the data: columns whose values occur in columns of other tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OVERLAP = "table_name string, column_name string, ref_table string, ref_column string, found_share double, ref_uniqueness double"


def _overlap(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Overlap of (table, column) pairs that share a data type."""
    values = reduce(DataFrame.unionAll, (
        tables[table].select(F.lit(i).alias("source"), F.col(column).alias("value")).where("value IS NOT NULL") for i, (table, column) in enumerate(columns)))
    places = range(len(columns))
    rows = values.groupBy("value").agg(*(F.count_if(F.col("source") == i).alias(f"n{i}") for i in places))
    pairs = [(i, j) for i in places for j in places if columns[i][0] != columns[j][0]]
    held = [F.col(f"n{i}") > 0 for i in places]
    totals = rows.agg(*(F.sum(f"n{i}").alias(f"rows{i}") for i in places), *(F.count_if(held[i]).alias(f"values{i}") for i in places),
                      *(F.sum(F.when(held[j], F.col(f"n{i}"))).alias(f"found{i}_{j}") for i, j in pairs))
    found = [F.struct(*(F.lit(name).alias(f"name{k}") for k, name in enumerate(columns[i] + columns[j])),
                      F.try_divide(f"found{i}_{j}", f"rows{i}").alias("share"), F.try_divide(f"values{j}", f"rows{j}").alias("uniqueness")) for i, j in pairs]
    return totals.select(F.inline(F.array(*found))).toDF("table_name", "column_name", "ref_table", "ref_column", "found_share", "ref_uniqueness").where("found_share > 0")


def value_overlap(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of different tables that have the data type and at least one value in common.

    found_share is the share of the first column's non-null rows whose value
    occurs in the second, ref_uniqueness the second column's distinct values
    per non-null row; both are near 1 where the first is a foreign key of the
    second. Values compare exactly. They are counted per column in one grouping
    for each data type, so that columns are never joined with each other and a
    frequent value is summed before the shuffle.
    """
    by_type: dict[str, list[tuple[str, str]]] = {}
    for table, rows in tables.items():
        for column, kind in rows.dtypes:
            by_type.setdefault(kind, []).append((table, column))
    shared = [columns for columns in by_type.values() if len({table for table, _ in columns}) > 1]
    if not shared:
        return next(iter(tables.values())).sparkSession.createDataFrame([], OVERLAP)
    return reduce(DataFrame.unionAll, (_overlap(tables, columns) for columns in shared))
