"""Order analytics over the four shop tables.

The reports follow the analytic statements of a typical e-commerce script:
listings, joins that add names, revenue and unit roll-ups, top-k reports,
averages, percentages and the per-order summary. Rows are taken as stored:
repeated rows count each time and multiply joined rows; NULL ids match
nothing, because the raw tables enforce no keys.

Plan shape, chosen for very large line tables:

* Line-level measures are aggregated per join key *before* joining the
  product or customer dimension (eager aggregation). Map-side partial
  aggregation then shrinks the shuffle to one row per key per task, and a
  hot product or customer no longer concentrates rows in one join task.
* Joins carry no broadcast hints; adaptive execution broadcasts a side only
  when its measured size is under the broadcast threshold, and splits skewed
  partitions of sort-merge joins.
* Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
  per-partition top-k (TakeOrderedAndProject) instead of a global sort.

Each report has a DuckDB statement beside it (``*_SQL``) over views named
like the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import format_month, full_name, line_amount, percentage
from ledgerlens.sources.tables import Shop, read_table

# ---------------------------------------------------------------- listings


def product_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every product row with its category and list price, as stored."""
    return read_table(spark, folder, "products").select("product_id", "product_name", "category", "price")


PRODUCT_LIST_SQL = "SELECT product_id, product_name, category, price FROM products"


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with email and registration date, as stored."""
    return read_table(spark, folder, "customers").select(
        "customer_id", "first_name", "last_name", "email", "registration_date")


CUSTOMER_LIST_SQL = "SELECT customer_id, first_name, last_name, email, registration_date FROM customers"


def low_stock(spark: SparkSession, folder: str, below: int = 100) -> DataFrame:
    """Product rows whose stock is strictly below ``below`` (the filter reaches the scan)."""
    p = read_table(spark, folder, "products")
    return p.filter(F.col("stock_quantity") < F.lit(below)).select("product_id", "product_name", "stock_quantity")


LOW_STOCK_SQL = "SELECT product_id, product_name, stock_quantity FROM products WHERE stock_quantity < 100"

# ---------------------------------------------------------------- joins that add names


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's first and last name (inner join on customer_id)."""
    shop = Shop.load(spark, folder)
    c = shop.customers.select("customer_id", "first_name", "last_name")
    return shop.orders.join(c, "customer_id").select(
        "order_id", "first_name", "last_name", "order_date", "total_amount", "status")


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, c.first_name, c.last_name, o.order_date, o.total_amount, o.status
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""


def lines_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product name, quantity and the line's own price."""
    shop = Shop.load(spark, folder)
    p = shop.products.select("product_id", "product_name")
    return shop.details.join(p, "product_id").select("order_id", "product_name", "quantity", "unit_price")


LINES_WITH_PRODUCT_SQL = """
SELECT d.order_id, p.product_name, d.quantity, d.unit_price
FROM order_details d JOIN products p ON d.product_id = p.product_id
"""

# ---------------------------------------------------------------- revenue and units


def _line_revenue_per_product(details: DataFrame) -> DataFrame:
    """Exact sum of quantity x unit_price per product_id (NULL when no line has both)."""
    return (details.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum(line_amount("quantity", "unit_price")).alias("revenue")))


def _units_per_product(details: DataFrame) -> DataFrame:
    return (details.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total line revenue per category as stored, using each line's own price.

    Lines are summed per product first; each product row then contributes its
    product's total, which equals summing the joined rows.
    """
    shop = Shop.load(spark, folder)
    per_product = _line_revenue_per_product(shop.details)
    joined = per_product.join(shop.products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("revenue").cast("decimal(31,2)").alias("total_revenue")))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(d.quantity * d.unit_price) AS DECIMAL(31,2)) AS total_revenue
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.category
"""


def best_sellers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` (product_id, product_name) groups with the most units sold."""
    shop = Shop.load(spark, folder)
    units = _units_per_product(shop.details)
    joined = units.join(shop.products.select("product_id", "product_name"), "product_id")
    grouped = joined.groupBy("product_id", "product_name").agg(F.sum("units").cast("bigint").alias("total_sold"))
    return grouped.orderBy(F.desc_nulls_last("total_sold"), F.asc("product_id"),
                           F.asc_nulls_first("product_name")).limit(k)


BEST_SELLERS_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(d.quantity) AS BIGINT) AS total_sold
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_sold DESC NULLS LAST, p.product_id ASC, p.product_name ASC NULLS FIRST
LIMIT 3
"""


def top_category(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The ``k`` categories (as stored) with the most units ordered."""
    shop = Shop.load(spark, folder)
    units = _units_per_product(shop.details)
    joined = units.join(shop.products.select("product_id", "category"), "product_id")
    grouped = joined.groupBy("category").agg(F.sum("units").cast("bigint").alias("total_quantity"))
    return grouped.orderBy(F.desc_nulls_last("total_quantity"), F.asc_nulls_last("category")).limit(k)


TOP_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(d.quantity) AS BIGINT) AS total_quantity
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.category
ORDER BY total_quantity DESC NULLS LAST, p.category ASC NULLS LAST
LIMIT 1
"""


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per category (as stored) and order month.

    Lines meet the distinct (order_id, order_date) pairs first; the result is
    rolled up per (product_id, month) before the product join, so the product
    dimension joins an already small table.
    """
    shop = Shop.load(spark, folder)
    order_dates = shop.orders.filter(F.col("order_id").isNotNull()).select("order_id", "order_date").distinct()
    lines = shop.details.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    dated = lines.join(order_dates, "order_id")
    per_product = (dated.groupBy("product_id", format_month("order_date").alias("month"))
                   .agg(F.sum(line_amount("quantity", "unit_price")).alias("revenue")))
    joined = per_product.join(shop.products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category", "month")
            .agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue")))


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month,
       CAST(SUM(d.quantity * d.unit_price) AS DECIMAL(31,2)) AS revenue
FROM order_details d
JOIN products p ON d.product_id = p.product_id
JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders) o ON d.order_id = o.order_id
GROUP BY 1, 2
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of order totals per 'yyyy-MM' month of order_date, in month order."""
    o = read_table(spark, folder, "shop_orders")
    return (o.groupBy(format_month("order_date").alias("month"))
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("monthly_revenue"))
            .orderBy(F.asc_nulls_last("month")))


MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS monthly_revenue
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Order value per customer row group, customers without orders included, highest first."""
    shop = Shop.load(spark, folder)
    per_customer = (shop.orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("total_amount").alias("spent")))
    joined = shop.customers.select("customer_id", "first_name", "last_name").join(
        per_customer, "customer_id", "left")
    return (joined.groupBy("customer_id", "first_name", "last_name")
            .agg(F.sum("spent").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST
"""


def repeat_customers(spark: SparkSession, folder: str, more_than: int = 1) -> DataFrame:
    """Customer groups with more than ``more_than`` joined orders."""
    shop = Shop.load(spark, folder)
    per_customer = (shop.orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count("order_id").alias("n")))
    joined = shop.customers.select("customer_id", "first_name", "last_name").join(per_customer, "customer_id")
    return (joined.groupBy("customer_id", "first_name", "last_name")
            .agg(F.sum("n").cast("bigint").alias("order_count"))
            .filter(F.col("order_count") > F.lit(more_than)))


REPEAT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, COUNT(o.order_id) AS order_count
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING COUNT(o.order_id) > 1
"""

# ---------------------------------------------------------------- averages and ratios


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of non-NULL order totals over all order rows (exact sum / count, as double)."""
    o = read_table(spark, folder, "shop_orders")
    return o.agg(F.try_divide(F.sum("total_amount").cast("double"),
                              F.count("total_amount").cast("double")).alias("average_order_value"))


AVERAGE_ORDER_VALUE_SQL = "SELECT AVG(total_amount)::DOUBLE AS average_order_value FROM shop_orders"


def completed_percentage(spark: SparkSession, folder: str, status: str = "Completed") -> DataFrame:
    """Percentage of order rows whose status equals ``status`` exactly."""
    o = read_table(spark, folder, "shop_orders")
    return o.agg(percentage(F.count_if(F.col("status") == F.lit(status)), F.count(F.lit(1)))
                 .alias("completed_order_percentage"))


COMPLETED_PERCENTAGE_SQL = """
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE status = 'Completed') * 100.0 / COUNT(*) END::DOUBLE
       AS completed_order_percentage
FROM shop_orders
"""


def average_lines_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count of non-NULL product lines per order_id group of order_details."""
    d = read_table(spark, folder, "order_details")
    per_order = d.groupBy("order_id").agg(F.count("product_id").alias("n"))
    return per_order.agg(F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1)).cast("double"))
                         .alias("avg_products_per_order"))


AVERAGE_LINES_PER_ORDER_SQL = """
SELECT AVG(n)::DOUBLE AS avg_products_per_order
FROM (SELECT order_id, COUNT(product_id) AS n FROM order_details GROUP BY order_id)
"""


def days_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days from registration to the customer's lowest-numbered order.

    Every customers row pairs with every order row at the customer's lowest
    order_id. Instead of materialising those pairs, both sides are reduced to
    (count, sum of day numbers) per customer_id and the pair sums are formed
    algebraically. The first aggregation keys on (customer_id, order_id), so a
    customer with a huge number of orders is spread over many tasks.
    """
    shop = Shop.load(spark, folder)
    o = shop.orders.filter(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    day = F.unix_date("order_date").cast("bigint")
    per_order = o.groupBy("customer_id", "order_id").agg(
        F.count("order_date").alias("n_od"), F.sum(day).alias("s_od"))
    first = per_order.groupBy("customer_id").agg(
        F.min_by(F.struct("n_od", "s_od"), "order_id").alias("f"))
    rday = F.unix_date("registration_date").cast("bigint")
    regs = (shop.customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count("registration_date").alias("n_rd"), F.sum(rday).alias("s_rd")))
    j = first.join(regs, "customer_id")
    n_od, s_od = F.col("f.n_od"), F.coalesce(F.col("f.s_od"), F.lit(0))
    n_rd, s_rd = F.col("n_rd"), F.coalesce(F.col("s_rd"), F.lit(0))
    pairs = j.select((n_od * n_rd).alias("pairs"), (n_rd * s_od - n_od * s_rd).alias("diff"))
    return pairs.agg(F.try_divide(F.sum("diff").cast("double"), F.sum("pairs").cast("double"))
                     .alias("avg_days_till_first_order"))


DAYS_TO_FIRST_ORDER_SQL = """
WITH firsts AS (SELECT customer_id, MIN(order_id) AS first_id FROM shop_orders GROUP BY customer_id)
SELECT AVG(date_diff('day', c.registration_date, o.order_date))::DOUBLE AS avg_days_till_first_order
FROM customers c
JOIN firsts f ON c.customer_id = f.customer_id
JOIN shop_orders o ON o.customer_id = f.customer_id AND o.order_id = f.first_id
"""

# ---------------------------------------------------------------- buyers and summaries


def buyers_of_product(spark: SparkSession, folder: str, name: str = "Pocket Speaker") -> DataFrame:
    """Distinct (customer_id, first_name, last_name) of customers who bought a product named ``name``.

    Three semi joins walk from the matching products to lines, orders and
    customers; no join output is materialised, and the name filter reaches
    the products scan.
    """
    shop = Shop.load(spark, folder)
    prods = shop.products.filter(F.col("product_name") == F.lit(name)).select("product_id")
    lines = shop.details.join(prods, "product_id", "left_semi").select("order_id")
    orders = shop.orders.join(lines, "order_id", "left_semi").select("customer_id")
    return (shop.customers.join(orders, "customer_id", "left_semi")
            .select("customer_id", "first_name", "last_name").distinct())


BUYERS_OF_PRODUCT_SQL = """
SELECT DISTINCT c.customer_id, c.first_name, c.last_name
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_details d ON o.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
WHERE p.product_name = 'Pocket Speaker'
"""

SUMMARY_KEY = ["order_id", "customer_id", "customer_name", "order_date", "total_amount", "status"]


def summarize_orders(shop: Shop) -> DataFrame:
    """One row per distinct (order, buyer name, date, total, status) with line count and product list.

    Lines are joined to product names and rolled up per order_id first (count
    and list of names); the order-customer rows then join that roll-up on
    order_id. A repeated order or customer row repeats the order's lines, so
    counts add up and lists concatenate, exactly as the row-level join would.
    The final grouping keys start with order_id, so it reuses the join's
    partitioning without another shuffle.
    """
    names = shop.products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name")
    lines = (shop.details.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id").join(names, "product_id"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("product_name").alias("names"))
    buyers = (shop.orders.filter(F.col("customer_id").isNotNull())
              .join(shop.customers.select("customer_id", "first_name", "last_name"), "customer_id")
              .select("order_id", "customer_id", full_name("first_name", "last_name").alias("customer_name"),
                      "order_date", "total_amount", "status"))
    joined = buyers.join(per_order, "order_id")
    grouped = joined.groupBy(*SUMMARY_KEY).agg(
        F.sum("n").cast("bigint").alias("total_products"),
        F.flatten(F.collect_list("names")).alias("names"))
    return grouped.select(
        *SUMMARY_KEY, "total_products",
        F.when(F.size("names") > 0, F.array_join(F.array_sort("names"), ", ")).alias("products_list"))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order with buyer name, line count and sorted product list."""
    return summarize_orders(Shop.load(spark, folder))


ORDER_SUMMARY_SQL = """
SELECT o.order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       o.order_date, o.total_amount, o.status, COUNT(*) AS total_products,
       string_agg(p.product_name, ', ' ORDER BY p.product_name) AS products_list
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_details d ON o.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
GROUP BY 1, 2, 3, 4, 5, 6
"""


def order_summary_table(spark: SparkSession, folder: str, name: str = "OrderSummary") -> DataFrame:
    """Materialise the order summary as table ``name`` (replacing it) and return it as stored."""
    from ledgerlens.sources.store import create_table_as

    return create_table_as(summarize_orders(Shop.load(spark, folder)), name)


ORDER_SUMMARY_TABLE_SQL = ORDER_SUMMARY_SQL
