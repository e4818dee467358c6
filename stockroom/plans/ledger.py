"""Stock-ledger jobs: cleaning re-delivered rows and reports over the clean ledger.

The ledger receives some rows twice.  Exact copies collapse to one row; a
``log_id`` that arrived with different contents is quarantined and left out
of every report that reads the clean ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.text import canonical_choice
from stockroom.functions.time import seconds_between, wall_clock_micros
from stockroom.operators.dedupe import split_conflicts
from stockroom.operators.prefix import latest_before, running_sum
from stockroom.sources.schemas import CHANGE_TYPES
from stockroom.sources.tables import Shop
from stockroom.sources.warehouse import Output


def clean_ledger(moves: DataFrame) -> DataFrame:
    """The ledger with exact copies collapsed and conflicting ids removed."""
    clean, _ = split_conflicts(moves, "log_id")
    return clean


def dedupe_stock_moves(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ledger and a quarantine of ids with conflicting contents."""
    out = Output(spark, "dedupe_stock_moves", out_dir)
    clean, conflicts = split_conflicts(Shop(spark, folder).stock_moves, "log_id")
    out.write(conflicts, "quarantine")
    return out.write(clean, "stock_moves")


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock on hand against the net of its clean ledger rows."""
    shop = Shop(spark, folder)
    net = clean_ledger(shop.stock_moves).groupBy("item_id").agg(
        F.sum("change_amount").alias("ledger_net"), F.count(F.lit(1)).alias("ledger_rows"))
    joined = shop.products.select("item_id", "item_name", "quantity").join(net, "item_id", "left")
    ledger_net = F.coalesce(F.col("ledger_net"), F.lit(0)).cast("long")
    return joined.select(
        "item_id", "item_name", "quantity", ledger_net.alias("ledger_net"),
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
        (F.col("quantity").cast("long") - ledger_net).alias("difference"))


def running_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the running net change after each movement in time order.

    Late rows take their place by ``log_date``.  The running sum is computed
    over range partitions so a best-selling item is split across tasks.
    """
    moves = clean_ledger(Shop(spark, folder).stock_moves).filter(F.col("log_date").isNotNull())
    moves = moves.select("log_id", "item_id", "log_date", "change_amount")
    out = running_sum(moves, ["item_id"], [F.col("log_date"), F.col("log_id")], "change_amount", "balance")
    return out.select("log_id", "item_id", "log_date", "change_amount", "balance")


def normalized_change_type(c: str = "change_type"):
    return canonical_choice(c, CHANGE_TYPES)


def restock_before_each_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale in the clean ledger with the last restock of its item until then, and the seconds between.

    Of restocks at the same time, the one with the highest ``log_id`` counts.
    Sales before the item's first restock keep their row.
    """
    moves = clean_ledger(Shop(spark, folder).stock_moves).filter(F.col("log_date").isNotNull())
    kind = F.lower(F.trim("change_type"))
    sales = moves.filter(kind == "sale").select("log_id", "item_id", "log_date", "change_amount")
    restocks = moves.filter(kind == "restock").select("item_id", "log_date", "log_id")
    return latest_before(sales, restocks, ["item_id"], "log_date", "restock").select(
        *sales.columns, F.col("restock.log_id").alias("restock_id"), F.col("restock.log_date").alias("restock_date"),
        seconds_between("restock.log_date", "log_date").alias("waited_seconds"))


def daily_item_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily movement counts and units per item and normalized change type."""
    moves = clean_ledger(Shop(spark, folder).stock_moves).filter(F.col("log_date").isNotNull())
    return (moves.groupBy("item_id", F.to_date("log_date").alias("day"),
                          normalized_change_type().alias("change_type"))
            .agg(F.count(F.lit(1)).alias("moves"), F.sum("change_amount").cast("long").alias("units")))


def staff_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording user: movements booked, units in and out, active period."""
    shop = Shop(spark, folder)
    amt = F.col("change_amount")
    per_user = clean_ledger(shop.stock_moves).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("long").alias("units_in"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast("long").alias("units_out"),
        F.min("log_date").alias("first_move"), F.max("log_date").alias("last_move"))
    users = shop.accounts.select("user_id", "username")
    return (per_user.join(users, "user_id", "left")
            .select("user_id", "username", "moves", "units_in", "units_out", "first_move", "last_move"))


def unusual_stock_moves(spark: SparkSession, folder: str, times: int = 20) -> DataFrame:
    """Movements over ``times`` as large as is typical of their change type, often typing errors.

    Typical is the exact median size, found from the running count of rows per size.
    """
    moves = clean_ledger(Shop(spark, folder).stock_moves).select(
        "log_id", "item_id", "user_id", normalized_change_type().alias("change_type"), "change_amount", "log_date",
        F.abs(F.col("change_amount").cast("long")).alias("size"))
    sizes = moves.groupBy("change_type", "size").agg(F.count(F.lit(1)).alias("n"))
    upto = running_sum(sizes, ["change_type"], [F.col("size")], "n", "upto")
    totals = upto.groupBy("change_type").agg(F.max("upto").alias("total"))
    typical = (upto.join(totals, "change_type").filter(F.col("upto") * 2 >= F.col("total"))
               .groupBy("change_type").agg(F.min("size").alias("typical_size")))
    # One row per change type: sent to the ledger's rows, which would otherwise meet in one task per type.
    return (moves.join(F.broadcast(typical), "change_type").filter(F.col("size") > F.col("typical_size") * times)
            .select("log_id", "item_id", "user_id", "change_type", "change_amount", "log_date", "typical_size"))


def stock_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Units in stock and their value at catalog prices per category at the end of each month.

    Both are rebuilt from the clean ledger.  Each month's changes are summed
    per category first, so the running sums see one row per month.
    """
    shop = Shop(spark, folder)
    dated = clean_ledger(shop.stock_moves).filter(F.col("log_date").isNotNull())
    month_end = F.last_day("log_date")
    per_item = dated.groupBy("item_id", month_end.alias("month_end")).agg(F.sum("change_amount").alias("units"))
    products = shop.products.select("item_id", "category_id", "price")
    changes = (per_item.join(products, "item_id").groupBy("month_end", F.col("category_id").alias("__category"))
               .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("value")))
    month = F.trunc("log_date", "month")
    groups = (products.select("category_id").distinct()
              .withColumn("low", dated.select(F.min(month)).scalar()).withColumn("high", dated.select(F.max(month)).scalar())
              .select("category_id", F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
              .select("category_id", F.last_day("month").alias("month_end")))
    so_far = Window.partitionBy("category_id").orderBy("month_end")
    return (groups.join(changes.withColumnRenamed("month_end", "__month"),
                        (F.col("month_end") == F.col("__month")) & F.col("category_id").eqNullSafe(F.col("__category")), "left")
            .join(shop.categories.select(F.col("category_id").alias("__id"), "category_name"),
                  F.col("category_id") == F.col("__id"), "left")
            .select("month_end", "category_id", "category_name",
                    F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast("long").alias("units"),
                    F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("stock_value")))


def stock_age_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Which restocks the units on hand came from, if the oldest units leave first, and their value.

    Units that no known restock explains stand in a row without a restock.
    """
    shop = Shop(spark, folder)
    restocks = (clean_ledger(shop.stock_moves)
                .filter((normalized_change_type() == "Restock") & (F.col("change_amount") > 0) & F.col("log_date").isNotNull())
                .select("item_id", "log_id", "log_date", F.col("change_amount").cast("long").alias("restocked"),
                        (-wall_clock_micros("log_date")).alias("age"), (-F.col("log_id")).alias("tie")))
    upto = running_sum(restocks, ["item_id"], [F.col("age"), F.col("tie")], "restocked", "upto")
    stock = shop.products.filter(F.col("quantity") > 0).select("item_id", "quantity", "price")
    begun = F.col("upto") - F.col("restocked")
    used = (upto.join(stock, "item_id").filter(begun < F.col("quantity"))
            .withColumn("units", F.least(F.col("restocked"), F.col("quantity") - begun)))
    known = restocks.groupBy("item_id").agg(F.sum("restocked").alias("known"))
    rest = (stock.join(known, "item_id", "left").withColumn("units", F.col("quantity") - F.coalesce("known", F.lit(0)))
            .filter("units > 0").withColumn("log_id", F.lit(None).cast("long"))
            .withColumn("log_date", F.lit(None).cast("timestamp_ntz")))
    columns = ["item_id", "log_id", "log_date", F.col("units").cast("long").alias("units"),
               (F.col("units").cast("long") * F.col("price")).cast("decimal(31,2)").alias("stock_value")]
    return used.select(*columns).union(rest.select(*columns))


# Notes that book a sale for an order, with the order id in decimal.
BOOKING_NOTE = r"^(?:Order (0|[1-9][0-9]*) delivered|Sold via order (0|[1-9][0-9]*))\z"


def booked_order(notes: str = "notes"):
    """The order id a ledger note books, or NULL."""
    a = F.regexp_extract(F.col(notes), BOOKING_NOTE, 1)
    b = F.regexp_extract(F.col(notes), BOOKING_NOTE, 2)
    txt = F.when(a != "", a).when(b != "", b)
    # An id too large for a bigint cannot name an order, so it books nothing.
    return F.when(F.col(notes).rlike(BOOKING_NOTE), txt.try_cast("long"))


def sales_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders whose ordered units differ from the sale units booked for them."""
    shop = Shop(spark, folder)
    delivered = shop.shop_orders.filter(F.col("status") == "Delivered").select("order_id")
    ordered = (shop.order_lines.join(delivered, "order_id", "left_semi")
               .groupBy("order_id").agg(F.sum("quantity").alias("ordered")))
    booked = (clean_ledger(shop.stock_moves)
              .select(booked_order().alias("booked"), "change_amount")
              .filter(F.col("booked").isNotNull())
              .groupBy("booked").agg(F.sum("change_amount").alias("logged")))
    booked = booked.select(F.col("booked").alias("order_id"), "logged")
    joined = delivered.join(ordered, "order_id", "left").join(booked, "order_id", "left")
    out = joined.select("order_id",
                        F.coalesce(F.col("ordered"), F.lit(0)).cast("long").alias("ordered_units"),
                        (-F.coalesce(F.col("logged"), F.lit(0))).cast("long").alias("logged_units"))
    return out.filter(F.col("ordered_units") != F.col("logged_units"))


# Reference SQL (DuckDB dialect).

_CLEAN_LEDGER_SQL = """
WITH v AS (SELECT DISTINCT * FROM stock_moves),
clean AS (SELECT * FROM v WHERE log_id IN (SELECT log_id FROM v GROUP BY log_id HAVING COUNT(*) = 1))
"""

DEDUPE_STOCK_MOVES_SQL = _CLEAN_LEDGER_SQL + "SELECT * FROM clean"

STOCK_RECONCILIATION_SQL = _CLEAN_LEDGER_SQL + """
, net AS (SELECT item_id, SUM(change_amount) AS n, COUNT(*) AS r FROM clean GROUP BY item_id)
SELECT p.item_id, p.item_name, p.quantity, CAST(COALESCE(n, 0) AS BIGINT) AS ledger_net,
       COALESCE(r, 0) AS ledger_rows, CAST(p.quantity - COALESCE(n, 0) AS BIGINT) AS difference
FROM products p LEFT JOIN net ON p.item_id = net.item_id
"""

RUNNING_STOCK_BALANCE_SQL = _CLEAN_LEDGER_SQL + """
SELECT log_id, item_id, log_date, change_amount,
       CAST(SUM(change_amount) OVER (PARTITION BY item_id ORDER BY log_date, log_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM clean WHERE log_date IS NOT NULL
"""

DAILY_ITEM_MOVEMENTS_SQL = _CLEAN_LEDGER_SQL + """
SELECT item_id, CAST(log_date AS DATE) AS day,
       CASE lower(trim(change_type)) WHEN 'restock' THEN 'Restock' WHEN 'sale' THEN 'Sale'
            WHEN 'correction' THEN 'Correction' WHEN 'damage' THEN 'Damage' ELSE 'Other' END AS change_type,
       COUNT(*) AS moves, CAST(SUM(change_amount) AS BIGINT) AS units
FROM clean WHERE log_date IS NOT NULL GROUP BY 1, 2, 3
"""

STAFF_ACTIVITY_SUMMARY_SQL = _CLEAN_LEDGER_SQL + """
SELECT m.user_id, a.username, COUNT(*) AS moves,
       CAST(COALESCE(SUM(change_amount) FILTER (WHERE change_amount > 0), 0) AS BIGINT) AS units_in,
       CAST(COALESCE(SUM(-change_amount) FILTER (WHERE change_amount < 0), 0) AS BIGINT) AS units_out,
       MIN(log_date) AS first_move, MAX(log_date) AS last_move
FROM clean m LEFT JOIN accounts a ON m.user_id = a.user_id
GROUP BY m.user_id, a.username
"""

SALES_LEDGER_RECONCILIATION_SQL = _CLEAN_LEDGER_SQL + """
, booked AS (
  SELECT CASE WHEN regexp_full_match(notes, 'Order (0|[1-9][0-9]*) delivered')
              THEN regexp_extract(notes, '^Order (0|[1-9][0-9]*) delivered$', 1)
              WHEN regexp_full_match(notes, 'Sold via order (0|[1-9][0-9]*)')
              THEN regexp_extract(notes, '^Sold via order (0|[1-9][0-9]*)$', 1) END AS t, change_amount
  FROM clean),
b AS (SELECT CAST(NULLIF(t, '') AS DECIMAL(38,0)) AS order_id, SUM(change_amount) AS logged FROM booked
      WHERE NULLIF(t, '') IS NOT NULL GROUP BY 1),
d AS (SELECT order_id FROM shop_orders WHERE status = 'Delivered'),
o AS (SELECT l.order_id, SUM(quantity) AS ordered FROM order_lines l JOIN d ON l.order_id = d.order_id GROUP BY 1),
r AS (SELECT d.order_id, CAST(COALESCE(o.ordered, 0) AS BIGINT) AS ordered_units,
             CAST(-COALESCE(b.logged, 0) AS BIGINT) AS logged_units
      FROM d LEFT JOIN o ON d.order_id = o.order_id LEFT JOIN b ON d.order_id = b.order_id)
SELECT * FROM r WHERE ordered_units <> logged_units
"""

_CLEAN_SQL = """
WITH once AS (SELECT DISTINCT * FROM stock_moves),
clean AS (SELECT *, CASE lower(trim(change_type)) WHEN 'restock' THEN 'Restock' WHEN 'sale' THEN 'Sale'
                 WHEN 'correction' THEN 'Correction' WHEN 'damage' THEN 'Damage' ELSE 'Other' END AS kind
          FROM once WHERE log_id IN (SELECT log_id FROM once GROUP BY log_id HAVING COUNT(*) = 1))
"""

UNUSUAL_STOCK_MOVES_SQL = _CLEAN_SQL + """
, typical AS (SELECT kind, quantile_disc(abs(CAST(change_amount AS BIGINT)), 0.5) AS size FROM clean GROUP BY kind)
SELECT log_id, item_id, user_id, kind AS change_type, change_amount, log_date, size AS typical_size
FROM clean JOIN typical USING (kind) WHERE abs(CAST(change_amount AS BIGINT)) > 20 * size
"""

STOCK_VALUE_HISTORY_SQL = _CLEAN_SQL + """
, dated AS (SELECT * FROM clean WHERE log_date IS NOT NULL),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM (SELECT unnest(generate_series(date_trunc('month', MIN(log_date)), date_trunc('month', MAX(log_date)),
                                               INTERVAL 1 MONTH)) AS m FROM dated)),
groups AS (SELECT DISTINCT category_id FROM products)
SELECT month_end, g.category_id, c.category_name,
       CAST(COALESCE((SELECT SUM(d.change_amount) FROM dated d JOIN products p USING (item_id)
                      WHERE p.category_id IS NOT DISTINCT FROM g.category_id AND CAST(d.log_date AS DATE) <= month_end), 0) AS BIGINT) AS units,
       CAST(COALESCE((SELECT SUM(d.change_amount * p.price) FROM dated d JOIN products p USING (item_id)
                      WHERE p.category_id IS NOT DISTINCT FROM g.category_id AND CAST(d.log_date AS DATE) <= month_end), 0) AS DECIMAL(38,2)) AS stock_value
FROM months CROSS JOIN groups g LEFT JOIN categories c ON c.category_id = g.category_id
"""

STOCK_AGE_LAYERS_SQL = _CLEAN_SQL + """
, r AS (SELECT item_id, log_id, log_date, change_amount AS n,
               SUM(change_amount) OVER (PARTITION BY item_id ORDER BY log_date DESC, log_id DESC) AS upto
        FROM clean WHERE kind = 'Restock' AND change_amount > 0 AND log_date IS NOT NULL),
u AS (SELECT item_id, log_id, log_date, LEAST(n, quantity - upto + n) AS units, price
      FROM r JOIN products USING (item_id) WHERE quantity > 0 AND upto - n < quantity
      UNION ALL
      SELECT item_id, NULL, NULL, quantity - COALESCE((SELECT SUM(n) FROM r WHERE r.item_id = p.item_id), 0), price
      FROM products p WHERE quantity > 0)
SELECT item_id, log_id, log_date, CAST(units AS BIGINT) AS units, CAST(units * price AS DECIMAL(31,2)) AS stock_value
FROM u WHERE units > 0
"""

RESTOCK_BEFORE_EACH_SALE_SQL = _CLEAN_LEDGER_SQL + """
, l AS (SELECT * FROM clean WHERE log_date IS NOT NULL),
r AS (SELECT item_id, log_date, MAX(log_id) AS log_id FROM l WHERE LOWER(TRIM(change_type)) = 'restock' GROUP BY ALL)
SELECT s.log_id, s.item_id, s.log_date, s.change_amount, r.log_id AS restock_id, r.log_date AS restock_date,
       CAST(EPOCH(s.log_date) - EPOCH(r.log_date) AS BIGINT) AS waited_seconds
FROM (SELECT * FROM l WHERE LOWER(TRIM(change_type)) = 'sale') s
ASOF LEFT JOIN r ON s.item_id = r.item_id AND s.log_date >= r.log_date
"""
