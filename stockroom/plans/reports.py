"""Relational reports over orders, the catalog and the stock ledger.

All joins follow one foreign key to one primary key.  Where a report
aggregates a fact table (order lines, the ledger), the facts are
pre-aggregated on the join key first, so the shuffle into the join carries
one row per key instead of one per fact, and hot keys (best-selling items,
busy buyers) are combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.tables import Shop

REVENUE = "decimal(31,2)"


def line_amount(price: str = "price", quantity: str = "quantity"):
    """Exact line value: decimal(10,2) times int gives decimal(21,2)."""
    return F.col(price) * F.col(quantity)


def orders_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its buyer's username and email; orders of unknown accounts drop out."""
    shop = Shop(spark, folder)
    users = shop.accounts.select("user_id", "username", "email")
    return (shop.shop_orders.join(users, "user_id")
            .select("order_id", "username", "email", "order_date", "total_amount", "status"))


def items_with_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every categorized product with category name, stock on hand, catalog price and size."""
    shop = Shop(spark, folder)
    cats = shop.categories.select("category_id", "category_name")
    return (shop.products.join(cats, "category_id")
            .select("item_id", "item_name", "category_name", "quantity", "price", "size"))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with buyer, product and category, newest orders first.

    Quantity and price are the line's own.  Sorted by order date descending
    (NULL dates last), ties by line id.
    """
    shop = Shop(spark, folder)
    lines = shop.order_lines
    orders = shop.shop_orders.select("order_id", "user_id", "order_date")
    # Hashed, not sorted: the orders of one buyer, or lines of one item, may be too many to sort in a task.
    users = shop.accounts.select("user_id", "username").hint("shuffle_hash")
    items = shop.products.select("item_id", "item_name", "category_id").hint("shuffle_hash")
    cats = shop.categories.select("category_id", "category_name")
    joined = (lines.join(orders.join(users, "user_id"), "order_id").join(items, "item_id").join(cats, "category_id"))
    return (joined.orderBy(F.col("order_date").desc_nulls_last(), F.col("order_item_id").asc())
            .select("username", "order_id", "order_date", "item_name", "category_name",
                    "quantity", "price"))


def inventory_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stock movements with recording user, product and category, newest first."""
    shop = Shop(spark, folder)
    # Hashed, not sorted: one user or item may have more movements than a task can sort.
    users = shop.accounts.select("user_id", F.col("username").alias("modified_by")).hint("shuffle_hash")
    items = shop.products.select("item_id", "item_name", "category_id").hint("shuffle_hash")
    cats = shop.categories.select("category_id", "category_name")
    joined = (shop.stock_moves.join(users, "user_id").join(items, "item_id")
              .join(cats, "category_id"))
    return (joined.orderBy(F.col("log_date").desc_nulls_last(), F.col("log_id").asc())
            .select("log_id", "modified_by", "item_name", "category_name", "change_amount",
                    "change_type", "log_date", "notes"))


def item_line_totals(lines: DataFrame) -> DataFrame:
    """Per item: number of lines, units and exact revenue (map-side combined)."""
    return lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: number of order lines (not units) and revenue at the lines' prices.

    Order headers are never consulted, so lines of cancelled or missing
    orders count; categories without lines get no row.
    """
    shop = Shop(spark, folder)
    per_item = item_line_totals(shop.order_lines)
    items = shop.products.select("item_id", "category_id")
    cats = shop.categories.select("category_id", "category_name")
    return (per_item.join(items, "item_id").join(cats, "category_id")
            .groupBy("category_id", "category_name")
            .agg(F.sum("lines").alias("total_items_sold"),
                 F.sum("revenue").cast(REVENUE).alias("total_revenue"))
            .select("category_name", "total_items_sold", "total_revenue"))


def top_items_per_category(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue products of each category (ties by item id)."""
    from pyspark.sql import Window
    shop = Shop(spark, folder)
    per_item = item_line_totals(shop.order_lines)
    items = shop.products.select("item_id", "item_name", "category_id")
    cats = shop.categories.select("category_id")
    ranked = per_item.join(items, "item_id").join(cats, "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("category_id", F.col("rank").cast("int").alias("rank"), "item_id", "item_name",
                    F.col("revenue").cast(REVENUE).alias("revenue")))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: orders, cancelled orders, total spend, first and last order date."""
    shop = Shop(spark, folder)
    per_user = shop.shop_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.lower(F.col("status")) == "cancelled", True)).alias("cancelled"),
        F.sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    users = shop.accounts.select("user_id", "username")
    return (per_user.join(users, "user_id")
            .select("user_id", "username", "orders", "cancelled",
                    F.col("spend").cast("decimal(20,2)").alias("spend"), "first_order", "last_order"))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, units and revenue per category, dated by the order."""
    shop = Shop(spark, folder)
    items = shop.products.filter(F.col("category_id").isNotNull()).select("item_id", "category_id")
    per_order = (shop.order_lines.join(items, "item_id")
                 .groupBy("order_id", "category_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                      F.sum(line_amount()).alias("revenue")))
    orders = (shop.shop_orders.filter(F.col("order_date").isNotNull())
              .select("order_id", F.trunc("order_date", "month").cast("date").alias("month")))
    return (per_order.join(orders, "order_id")
            .groupBy("category_id", "month")
            .agg(F.sum("lines").alias("lines"), F.sum("units").cast("long").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def low_stock_alert(spark: SparkSession, folder: str, start: str = "2024-12-01 00:00:00",
                    end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Products whose stock on hand is below the units sold in ``[start, end)``.

    Cancelled orders (ignoring case) do not count; a NULL status counts as sold.
    """
    shop = Shop(spark, folder)
    orders = (shop.shop_orders
              .filter((F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col("order_date") < F.lit(end).cast("timestamp_ntz")))
              .filter(F.col("status").isNull() | (F.lower(F.col("status")) != "cancelled"))
              .select("order_id"))
    sold = (shop.order_lines.select("order_id", "item_id", "quantity")
            .join(orders, "order_id", "left_semi")
            .groupBy("item_id").agg(F.sum("quantity").alias("units_sold")))
    return (shop.products.select("item_id", "item_name", "quantity").join(sold, "item_id")
            .filter(F.col("quantity") < F.col("units_sold"))
            .select("item_id", "item_name", "quantity", F.col("units_sold").cast("long")))


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Stock value at catalog price per category; uncategorized products form their own row."""
    shop = Shop(spark, folder)
    per_cat = shop.products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_amount("price", "quantity")).cast(REVENUE).alias("stock_value"))
    cats = shop.categories.select("category_id", "category_name")
    return (per_cat.join(cats, "category_id", "left")
            .select("category_id", "category_name", "items", "units", "stock_value"))


def item_price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with sales: line count, min/max/mean line price and the
    share of lines sold below the catalog price.

    Lines are first collapsed to (item, price) with a count, which keeps the
    join small even for best sellers.
    """
    shop = Shop(spark, folder)
    per_price = shop.order_lines.groupBy("item_id", "price").agg(F.count(F.lit(1)).alias("n"))
    items = shop.products.select("item_id", F.col("price").alias("catalog_price"))
    joined = per_price.join(items, "item_id")
    return (joined.groupBy("item_id", "catalog_price")
            .agg(F.sum("n").alias("lines"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.sum(F.col("price") * F.col("n")).alias("__sum"),
                 F.sum(F.when(F.col("price") < F.col("catalog_price"), F.col("n")).otherwise(0)).alias("__below"))
            .select("item_id", "catalog_price", "lines", "min_price", "max_price",
                    (F.col("__sum").cast("double") / F.col("lines")).alias("avg_price"),
                    (F.col("__below").cast("double") / F.col("lines")).alias("below_share")))


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum(line_amount()).alias("line_total"),
                                         F.count(F.lit(1)).alias("line_count"))


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their lines."""
    shop = Shop(spark, folder)
    totals = order_totals(shop.order_lines)
    joined = shop.shop_orders.select("order_id", "total_amount").join(totals, "order_id", "left")
    line_total = F.coalesce(F.col("line_total"), F.lit(0)).cast(REVENUE)
    out = joined.select("order_id", "total_amount", line_total.alias("line_total"),
                        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"))
    return (out.filter(F.col("total_amount") != F.col("line_total"))
            .withColumn("difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(32,2)")))


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# tables registered as views under their own names.

ORDERS_WITH_USERS_SQL = """
SELECT o.order_id, u.username, u.email, o.order_date, o.total_amount, o.status
FROM shop_orders o JOIN accounts u ON o.user_id = u.user_id
"""

ITEMS_WITH_CATEGORIES_SQL = """
SELECT i.item_id, i.item_name, c.category_name, i.quantity, i.price, i.size
FROM products i JOIN categories c ON i.category_id = c.category_id
"""

ORDER_DETAILS_SQL = """
SELECT u.username, o.order_id, o.order_date, i.item_name, c.category_name, l.quantity, l.price
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN accounts u ON o.user_id = u.user_id
JOIN products i ON l.item_id = i.item_id
JOIN categories c ON i.category_id = c.category_id
ORDER BY o.order_date DESC NULLS LAST, l.order_item_id
"""

INVENTORY_AUDIT_SQL = """
SELECT m.log_id, u.username AS modified_by, i.item_name, c.category_name, m.change_amount,
       m.change_type, m.log_date, m.notes
FROM stock_moves m
JOIN accounts u ON m.user_id = u.user_id
JOIN products i ON m.item_id = i.item_id
JOIN categories c ON i.category_id = c.category_id
ORDER BY m.log_date DESC NULLS LAST, m.log_id
"""

SALES_BY_CATEGORY_SQL = """
SELECT c.category_name, COUNT(*) AS total_items_sold,
       CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total_revenue
FROM categories c
JOIN products i ON c.category_id = i.category_id
JOIN order_lines l ON i.item_id = l.item_id
GROUP BY c.category_id, c.category_name
"""

TOP_ITEMS_PER_CATEGORY_SQL = """
WITH rev AS (
  SELECT i.category_id, i.item_id, i.item_name, SUM(l.price * l.quantity) AS revenue
  FROM order_lines l JOIN products i ON l.item_id = i.item_id
  JOIN categories c ON i.category_id = c.category_id
  GROUP BY i.category_id, i.item_id, i.item_name),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY revenue DESC, item_id) AS rnk FROM rev)
SELECT category_id, CAST(rnk AS INTEGER) AS rank, item_id, item_name,
       CAST(revenue AS DECIMAL(31,2)) AS revenue
FROM ranked WHERE rnk <= 3
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT a.user_id, a.username, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE lower(o.status) = 'cancelled') AS cancelled,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS spend,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM accounts a JOIN shop_orders o ON o.user_id = a.user_id
GROUP BY a.user_id, a.username
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT i.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS revenue
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products i ON l.item_id = i.item_id
WHERE o.order_date IS NOT NULL AND i.category_id IS NOT NULL
GROUP BY 1, 2
"""

LOW_STOCK_ALERT_SQL = """
WITH sold AS (
  SELECT l.item_id, SUM(l.quantity) AS units_sold
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_date >= TIMESTAMP '2024-12-01 00:00:00' AND o.order_date < TIMESTAMP '2025-01-01 00:00:00'
    AND (o.status IS NULL OR lower(o.status) <> 'cancelled')
  GROUP BY l.item_id)
SELECT p.item_id, p.item_name, p.quantity, CAST(s.units_sold AS BIGINT) AS units_sold
FROM products p JOIN sold s ON p.item_id = s.item_id
WHERE p.quantity < s.units_sold
"""

INVENTORY_VALUATION_SQL = """
SELECT p.category_id, c.category_name, COUNT(*) AS items, CAST(SUM(p.quantity) AS BIGINT) AS units,
       CAST(SUM(p.quantity * p.price) AS DECIMAL(31,2)) AS stock_value
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
GROUP BY p.category_id, c.category_name
"""

ITEM_PRICE_REALIZATION_SQL = """
SELECT p.item_id, p.price AS catalog_price, COUNT(*) AS lines, MIN(l.price) AS min_price,
       MAX(l.price) AS max_price, AVG(CAST(l.price AS DOUBLE)) AS avg_price,
       CAST(COUNT(*) FILTER (WHERE l.price < p.price) AS DOUBLE) / COUNT(*) AS below_share
FROM products p JOIN order_lines l ON l.item_id = p.item_id
GROUP BY p.item_id, p.price
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH t AS (
  SELECT o.order_id, o.total_amount,
         CAST(COALESCE(SUM(l.price * l.quantity), 0) AS DECIMAL(31,2)) AS line_total,
         COUNT(l.order_id) AS line_count
  FROM shop_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.order_id, o.total_amount)
SELECT order_id, total_amount, line_total, line_count,
       CAST(total_amount - line_total AS DECIMAL(32,2)) AS difference
FROM t WHERE total_amount <> line_total
"""


def item_days_of_cover(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """How many days each product's stock on hand lasts at its recent sales rate.

    The window is the last ``days`` days of order history, ending with the
    day of the latest order.  Units sold count lines of orders in the window
    that are not cancelled (ignoring case; a NULL status counts as sold).
    One row per product: stock on hand, units sold in the window, the daily
    rate, and days of cover (NULL without sales in the window).
    """
    shop = Shop(spark, folder)
    end = shop.shop_orders.select(F.date_add(F.to_date(F.max("order_date")), 1)).scalar()
    start = F.date_sub(end, days)
    orders = (shop.shop_orders
              .filter((F.to_date("order_date") >= start) & (F.to_date("order_date") < end))
              .filter(F.col("status").isNull() | (F.lower(F.col("status")) != "cancelled"))
              .select("order_id"))
    sold = (shop.order_lines.select("order_id", "item_id", "quantity").join(orders, "order_id", "left_semi")
            .groupBy("item_id").agg(F.sum("quantity").cast("long").alias("units_sold")))
    joined = shop.products.select("item_id", "item_name", "quantity").join(sold, "item_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("long")
    rate = units.cast("double") / F.lit(float(days))
    return joined.select("item_id", "item_name", "quantity", units.alias("units_sold"), rate.alias("daily_rate"),
                         F.when(rate > 0, F.col("quantity") / rate).alias("days_of_cover"))


ITEM_DAYS_OF_COVER_SQL = """
WITH w AS (SELECT CAST(MAX(order_date) AS DATE) + INTERVAL 1 DAY AS e FROM shop_orders),
o AS (SELECT order_id FROM shop_orders, w
      WHERE CAST(order_date AS DATE) >= CAST(w.e - INTERVAL 90 DAY AS DATE) AND CAST(order_date AS DATE) < CAST(w.e AS DATE)
        AND (status IS NULL OR lower(status) <> 'cancelled')),
s AS (SELECT item_id, SUM(quantity) AS u FROM order_lines WHERE order_id IN (SELECT order_id FROM o) GROUP BY item_id)
SELECT p.item_id, p.item_name, p.quantity, CAST(COALESCE(s.u, 0) AS BIGINT) AS units_sold,
       COALESCE(s.u, 0) / 90.0 AS daily_rate,
       CASE WHEN COALESCE(s.u, 0) > 0 THEN p.quantity / (s.u / 90.0) END AS days_of_cover
FROM products p LEFT JOIN s ON p.item_id = s.item_id
"""
