"""Why revenue by category and revenue by customer give different totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import line_amount
from ledgerlens.sources.tables import Shop


def _causes(rows: DataFrame, **causes: Column) -> DataFrame:
    """One row (cause, difference) per named expression: its sum over all rows, 0 if nothing applies."""
    sums = rows.agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias(cause) for cause, value in causes.items()))
    return sums.unpivot([], list(causes), "cause", "difference")


def _total(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """Per key: the number of rows and their total, nulls as 0."""
    return rows.groupBy(key).agg(F.count("*").alias("n"), F.coalesce(F.sum(value), F.lit(0)).cast("decimal(31,2)").alias("total"))


def total_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The differences, cause by cause, between total revenue by category and by customer.

    Revenue by category sums order lines over their products' rows, revenue by
    customer sums orders over their customers' rows. They differ by lines and
    orders that lack a counterpart or meet several, and by order totals that
    aren't the sum of the lines. The eight differences add up exactly to the
    first total minus the second. Null ids match nothing, null amounts are 0.
    Each side is summed per key before it is joined.
    """
    shop = Shop.load(spark, folder)
    worth = line_amount("quantity", "unit_price")
    copies = F.col("copies")

    def with_copies(totals: DataFrame, parents: DataFrame, key: str) -> DataFrame:
        return totals.join(parents.groupBy(key).agg(F.count("*").alias("copies")), key, "left")

    products = with_copies(_total(shop.details, "product_id", worth), shop.products, "product_id")
    customers = with_copies(_total(shop.orders, "customer_id", F.col("total_amount")), shop.customers, "customer_id")
    lines = _total(shop.details, "order_id", worth).select("order_id", F.col("total").alias("lines"))
    orders = _total(shop.orders, "order_id", F.col("total_amount")).select("order_id", F.col("n").alias("copies"), F.col("total").alias("orders"))
    both = lines.join(orders, "order_id", "full")
    total, gap = F.col("total"), F.col("lines") - F.col("orders")
    return reduce(DataFrame.unionByName, [
        _causes(products, product_missing=F.when(copies.isNull(), -total), product_repeated=F.when(copies > 1, total * (copies - 1))),
        _causes(both, order_missing=F.when(F.col("orders").isNull(), F.col("lines")), lines_missing=F.when(F.col("lines").isNull(), -F.col("orders")),
                total_differs=F.when(copies == 1, gap), order_repeated=F.when(copies > 1, gap)),
        _causes(customers, customer_missing=F.when(copies.isNull(), total), customer_repeated=F.when(copies > 1, -total * (copies - 1)))])


TOTAL_REVENUE_BRIDGE_SQL = """
WITH line AS (
    SELECT order_id, coalesce(quantity * unit_price, 0) AS worth,
           (SELECT count(*) FROM products p WHERE p.product_id = d.product_id) AS n_products,
           (SELECT count(*) FROM shop_orders o WHERE o.order_id = d.order_id) AS n_orders
    FROM order_details d),
placed AS (
    SELECT order_id, coalesce(total_amount, 0) AS worth,
           (SELECT count(*) FROM customers c WHERE c.customer_id = o.customer_id) AS n_customers,
           (SELECT count(*) FROM order_details d WHERE d.order_id = o.order_id) AS n_lines,
           (SELECT count(*) FROM shop_orders s WHERE s.order_id = o.order_id) AS n_orders
    FROM shop_orders o),
part AS (
    SELECT 'product_missing' AS cause, sum(-worth) AS difference FROM line WHERE n_products = 0
    UNION ALL SELECT 'product_repeated', sum(worth * (n_products - 1)) FROM line WHERE n_products > 1
    UNION ALL SELECT 'order_missing', sum(worth) FROM line WHERE n_orders = 0
    UNION ALL SELECT 'lines_missing', sum(-worth) FROM placed WHERE n_lines = 0
    UNION ALL SELECT 'total_differs', sum(worth) FROM line WHERE n_orders = 1
    UNION ALL SELECT 'total_differs', sum(-worth) FROM placed WHERE n_lines > 0 AND n_orders = 1
    UNION ALL SELECT 'order_repeated', sum(worth) FROM line WHERE n_orders > 1
    UNION ALL SELECT 'order_repeated', sum(-worth) FROM placed WHERE n_lines > 0 AND n_orders > 1
    UNION ALL SELECT 'customer_missing', sum(worth) FROM placed WHERE n_customers = 0
    UNION ALL SELECT 'customer_repeated', sum(-worth * (n_customers - 1)) FROM placed WHERE n_customers > 1)
SELECT cause, CAST(coalesce(sum(difference), 0) AS DECIMAL(38,2)) AS difference FROM part GROUP BY cause
"""
