"""Typed readers for the raw input tables.

Each table is one Parquet data set ``<folder>/<name>.parquet``. The reader
projects and casts to the declared schema, so later jobs see stable types and
Catalyst still prunes columns and pushes filters into the scan (a cast to the
stored type is removed by the optimizer).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the raw tables.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "products": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                 ("price", "decimal(10,2)"), ("stock_quantity", "int")],
    "customers": [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                  ("email", "string"), ("registration_date", "date")],
    "shop_orders": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                    ("total_amount", "decimal(10,2)"), ("status", "string")],
    "order_details": [("order_detail_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
                      ("quantity", "int"), ("unit_price", "decimal(10,2)")],
    "sql_scripts": [("path", "string"), ("text", "string"), ("modified_at", "timestamp_ntz")],
    "script_changes": [("change_id", "bigint"), ("path", "string"), ("text", "string"),
                       ("changed_at", "timestamp_ntz"), ("changed_by", "string")],
    "script_owners": [("rule_id", "bigint"), ("path_prefix", "string"), ("owner", "string"),
                      ("since", "timestamp_ntz")],
    "questions": [("question_id", "bigint"), ("question", "string"), ("asked_at", "timestamp_ntz"),
                  ("asked_by", "string")],
    "question_labels": [("question_id", "bigint"), ("intent", "string"), ("labeled_by", "string"),
                        ("labeled_at", "timestamp_ntz")],
    "model_replies": [("reply_id", "bigint"), ("question_id", "bigint"), ("model", "string"),
                      ("reply", "string"), ("error", "string"), ("created_at", "timestamp_ntz"),
                      ("latency_ms", "int")],
    "asset_lists": [("list_id", "bigint"), ("kind", "string"), ("names", "array<string>"),
                    ("updated_at", "timestamp_ntz")],
}


def ddl(name: str) -> str:
    """The schema of a raw table as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


@dataclass(frozen=True)
class Shop:
    """The four order tables, as raw DataFrames."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    details: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shop":
        return cls(
            products=read_table(spark, folder, "products"),
            customers=read_table(spark, folder, "customers"),
            orders=read_table(spark, folder, "shop_orders"),
            details=read_table(spark, folder, "order_details"),
        )
