"""Managed tables in the session catalog: databases, typed tables, loads.

Keys cannot be declared on Spark's file-based tables, so a load enforces
them itself: rows with a NULL key, an over-long string or a key shared by
differing rows go to a quarantine table with the reason; exact copies load
once. Tables are always addressed by qualified name, so the session's
current database is left as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def create_table(spark: SparkSession, name: str, columns_ddl: str) -> None:
    """Declare an empty typed Parquet table (key clauses are enforced by :func:`load_keyed`)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet")


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Cast and order ``df`` to the table's schema, then insert by position."""
    target = df.sparkSession.table(table).schema
    aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(table, overwrite=overwrite)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as table ``name`` (replacing it) and return the stored rows."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def classify_rows(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """Distinct rows of ``df`` with their copy count and a rejection reason (NULL when loadable).

    Rows are grouped whole (map-side combined), then versions are counted per
    key; a hot key is split by adaptive skew-join handling in the join back.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    versions = grouped.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_versions"))
    j = grouped.join(versions, grouped[key].eqNullSafe(versions["_k"])).drop("_k")
    too_long = [F.when(F.length(c) > F.lit(n), F.lit(f"{c} longer than {n} characters")) for c, n in limits.items()]
    reason = (F.when(F.col(key).isNull(), F.lit("null key"))
              .otherwise(F.coalesce(*too_long, F.when(F.col("_versions") > 1, F.lit("key held by differing rows")))
                         if too_long else F.when(F.col("_versions") > 1, F.lit("key held by differing rows"))))
    return j.withColumn("_reason", reason)


def load_keyed(df: DataFrame, table: str, key: str, limits: dict[str, int], quarantine: str,
               source_name: str) -> None:
    """Load ``df`` into ``table`` (replacing its rows), rejected rows into ``quarantine``."""
    classified = classify_rows(df, key, limits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        insert_rows(classified.filter(F.col("_reason").isNull()).select(*df.columns), table, overwrite=True)
        rejected = classified.filter(F.col("_reason").isNotNull()).select(
            F.lit(source_name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*df.columns)).alias("row_json"), F.col("_copies").cast("bigint").alias("n_copies"))
        rejected.write.insertInto(quarantine, overwrite=False)
    finally:
        classified.unpersist()


# Target tables of the shop database: (target, source table, key, column DDL, string limits).
SHOP_TARGETS = [
    ("Products", "products", "product_id",
     "product_id BIGINT, product_name VARCHAR(100), category VARCHAR(50), price DECIMAL(10,2), stock_quantity INT",
     {"product_name": 100, "category": 50}),
    ("Customers", "customers", "customer_id",
     "customer_id BIGINT, first_name VARCHAR(50), last_name VARCHAR(50), email VARCHAR(100), registration_date DATE",
     {"first_name": 50, "last_name": 50, "email": 100}),
    ("Orders", "shop_orders", "order_id",
     "order_id BIGINT, customer_id BIGINT, order_date DATE, total_amount DECIMAL(10,2), status VARCHAR(20)",
     {"status": 20}),
    ("OrderDetails", "order_details", "order_detail_id",
     "order_detail_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2)", {}),
]


def shop_database_build(spark: SparkSession, folder: str, database: str = "ECommerceDB") -> DataFrame:
    """Create the shop database and its four typed tables, load them, and report the load.

    Returns (table_name, rows_read, rows_loaded, rows_dropped, rows_rejected),
    computed from the stored tables. A rerun replaces the tables' rows.
    """
    create_database(spark, database)
    quarantine = f"`{database}`.Quarantine"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} "
              "(table_name STRING, reason STRING, row_json STRING, n_copies BIGINT) USING parquet")
    spark.sql(f"TRUNCATE TABLE {quarantine}")
    for target, source, key, ddl, limits in SHOP_TARGETS:
        name = f"`{database}`.{target}"
        create_table(spark, name, ddl)
        load_keyed(read_table(spark, folder, source), name, key, limits, quarantine, target)
    q = spark.table(quarantine)
    parts = []
    for target, source, _key, _ddl, _limits in SHOP_TARGETS:
        read = read_table(spark, folder, source).agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.table(f"`{database}`.{target}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        rejected = q.filter(F.col("table_name") == F.lit(target)).agg(
            F.coalesce(F.sum("n_copies"), F.lit(0)).alias("rows_rejected"))
        parts.append(read.select(F.lit(target).alias("table_name"), "rows_read",
                                 loaded.select("rows_loaded").scalar().alias("rows_loaded"),
                                 rejected.select("rows_rejected").scalar().alias("rows_rejected")))
    stats = reduce(lambda a, b: a.unionByName(b), parts)
    return stats.select("table_name", F.col("rows_read").cast("bigint"), F.col("rows_loaded").cast("bigint"),
                        (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected")).cast("bigint")
                        .alias("rows_dropped"), F.col("rows_rejected").cast("bigint"))
