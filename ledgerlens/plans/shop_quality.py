"""Data-quality reports over the shop tables: key audits, length limits,
column profiles, orphans and dates that contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.audit import check_foreign_key, check_primary_key, column_profile, over_length
from ledgerlens.operators.key_discovery import value_overlap
from ledgerlens.sources.tables import SCHEMAS, Shop, read_table

# Declared primary keys of the shop tables (table, key column).
PRIMARY_KEYS = [("products", "product_id"), ("customers", "customer_id"),
                ("shop_orders", "order_id"), ("order_details", "order_detail_id")]

# Declared foreign keys: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("shop_orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_details.order_id", "order_details", "order_id", "shop_orders", "order_id"),
    ("order_details.product_id", "order_details", "product_id", "products", "product_id"),
]

# Declared string lengths in characters, per table and column.
LENGTH_LIMITS = {
    "products": {"product_name": 100, "category": 50},
    "customers": {"first_name": 50, "last_name": 50, "email": 100},
    "shop_orders": {"status": 20},
}

SHOP_TABLES = ["products", "customers", "shop_orders", "order_details"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values of the four shop tables that are NULL or held by several rows."""
    parts = []
    for table, key in PRIMARY_KEYS:
        audit = check_primary_key(read_table(spark, folder, table), key)
        parts.append(audit.select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"),
                                  "n_rows", "n_distinct_rows"))
    return _union(parts)


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
        FROM (SELECT *, COUNT(*) AS c FROM {t} GROUP BY ALL) GROUP BY {k}
        HAVING {k} IS NULL OR SUM(c) > 1"""
    for t, k in PRIMARY_KEYS)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values that name no parent row, with the number of child rows holding them."""
    parts = []
    for name, child, column, parent, parent_column in FOREIGN_KEYS:
        orphans = check_foreign_key(read_table(spark, folder, child), column,
                                    read_table(spark, folder, parent), parent_column)
        parts.append(orphans.select(F.lit(name).alias("fk"), F.col("missing_value").cast("bigint"),
                                    F.col("n_rows").cast("bigint")))
    return _union(parts)


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS fk, {cc} AS missing_value, COUNT(*) AS n_rows FROM {c}
        WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
        GROUP BY {cc}"""
    for n, c, cc, p, pc in FOREIGN_KEYS)


def declared_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shop values longer than their declared column length."""
    parts = []
    for table, limits in LENGTH_LIMITS.items():
        df = read_table(spark, folder, table)
        parts.append(over_length(df, table, df.columns[0], limits))
    return _union(parts).distinct()


DECLARED_LENGTH_AUDIT_SQL = " UNION ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name,
               {'product_id' if t == 'products' else 'customer_id' if t == 'customers' else 'order_id'} AS key_value,
               length({c})::INTEGER AS value_length
        FROM {t} WHERE length({c}) > {n}"""
    for t, limits in LENGTH_LIMITS.items() for c, n in limits.items())


def shop_data_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and distinct counts for every column of the four shop tables."""
    return _union([column_profile(read_table(spark, folder, t), t) for t in SHOP_TABLES])


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids of shop_orders that no order line carries, with their row counts."""
    shop = Shop.load(spark, folder)
    counts = (shop.orders.filter(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    with_lines = shop.details.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return counts.join(with_lines, "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, COUNT(*) AS n_rows FROM shop_orders
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_details WHERE order_id IS NOT NULL)
GROUP BY order_id
"""


def orders_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders dated before their buyer registered, with the number of days early."""
    shop = Shop.load(spark, folder)
    o = (shop.orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
         .select("order_id", "customer_id", "order_date").distinct())
    c = (shop.customers.filter(F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull())
         .select("customer_id", "registration_date").distinct())
    j = o.join(c, "customer_id").filter(F.col("order_date") < F.col("registration_date"))
    return j.select("order_id", "customer_id", "order_date", "registration_date",
                    F.datediff("registration_date", "order_date").cast("int").alias("days_early"))


ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, c.registration_date,
       date_diff('day', o.order_date, c.registration_date)::INTEGER AS days_early
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date < c.registration_date
"""


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their line amounts."""
    shop = Shop.load(spark, folder)
    lines = (shop.details.filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_total"))
             .filter(F.col("lines_total").isNotNull()))
    heads = shop.orders.filter(F.col("order_id").isNotNull()).select("order_id", "total_amount").distinct()
    j = heads.join(lines, "order_id")
    j = j.filter(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))
    return j.select("order_id", "total_amount", F.col("lines_total").cast("decimal(31,2)").alias("lines_total"),
                    (F.col("total_amount") - F.col("lines_total")).cast("decimal(32,2)").alias("difference"))


ORDER_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT order_id, SUM(quantity * unit_price) AS lines_total FROM order_details GROUP BY order_id),
     h AS (SELECT DISTINCT order_id, total_amount FROM shop_orders)
SELECT h.order_id, h.total_amount, CAST(l.lines_total AS DECIMAL(31,2)) AS lines_total,
       CAST(h.total_amount - l.lines_total AS DECIMAL(32,2)) AS difference
FROM h JOIN l ON h.order_id = l.order_id
WHERE l.lines_total IS NOT NULL AND (h.total_amount IS NULL OR h.total_amount <> l.lines_total)
"""


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more distinct customers."""
    c = read_table(spark, folder, "customers")
    key = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    pairs = (c.select(key.alias("email_key"), "customer_id")
             .filter((F.col("email_key") != F.lit("")) & F.col("customer_id").isNotNull()).distinct())
    grouped = pairs.groupBy("email_key").agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"),
                                             F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return grouped.filter(F.col("n_customers") >= 2)


SHARED_EMAILS_SQL = """
SELECT email_key, COUNT(DISTINCT customer_id) AS n_customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id FROM customers)
WHERE email_key IS NOT NULL AND email_key <> '' AND customer_id IS NOT NULL
GROUP BY email_key HAVING COUNT(DISTINCT customer_id) >= 2
"""


def join_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of columns of different shop tables that share values: candidates for join keys that nobody declared."""
    return value_overlap({table: read_table(spark, folder, table) for table in SHOP_TABLES})


JOIN_KEY_DISCOVERY_SQL = "WITH value AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{column}' AS c, '{kind}' AS kind, CAST({column} AS VARCHAR) AS v FROM {table} WHERE {column} IS NOT NULL"
    for table in SHOP_TABLES for column, kind in SCHEMAS[table]) + """),
counted AS (SELECT t, c, kind, v, count(*) AS n FROM value GROUP BY ALL),
total AS (SELECT t, c, sum(n) AS n_rows, count(*) AS n_values FROM counted GROUP BY ALL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS ref_table, b.c AS ref_column,
       sum(a.n) / any_value(x.n_rows) AS found_share, any_value(y.n_values / y.n_rows) AS ref_uniqueness
FROM counted a JOIN counted b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t
JOIN total x ON (x.t, x.c) = (a.t, a.c) JOIN total y ON (y.t, y.c) = (b.t, b.c)
GROUP BY a.t, a.c, b.t, b.c
"""
