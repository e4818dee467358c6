"""Sales analytics: sketches, co-purchase structure, trends, forecasts and a
cancellation model.

Approximate aggregates use Spark's mergeable sketches
(``approx_count_distinct`` is HyperLogLog++, ``percentile_approx`` a
Greenwald-Khanna summary), so each partition builds a small summary and only
summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import canonical_choice
from stockroom.operators.graph import shared_group_components
from stockroom.operators.identity import rank_rows
from stockroom.operators.prefix import running_sum
from stockroom.session import ensure_checkpoint_dir
from stockroom.sources.schemas import ORDER_STATUSES
from stockroom.sources.tables import Shop


def approx_distinct_buyers_per_category(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct buyers per category (HyperLogLog++)."""
    shop = Shop(spark, folder)
    items = shop.products.select("item_id", "category_id").join(
        shop.categories.select("category_id"), "category_id")
    order_cats = (shop.order_lines.select("order_id", "item_id").join(items, "item_id")
                  .select("order_id", "category_id").distinct())
    buyers = order_cats.join(shop.shop_orders.select("order_id", "user_id"), "order_id")
    return (buyers.groupBy("category_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers")))


def approx_order_total_quantiles(spark: SparkSession, folder: str, accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per normalized status."""
    orders = Shop(spark, folder).shop_orders
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(canonical_choice("status", ORDER_STATUSES).alias("status"))
            .agg(q.alias("q"))
            .select("status", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_items(spark: SparkSession, folder: str, share: float = 0.0045) -> DataFrame:
    """Products holding at least ``share`` of all order lines.

    Per-item counts are exact: they are combined map-side and the number of
    products is far below the number of lines, so an exact count costs no
    more than a sketch and has no error.
    """
    lines = Shop(spark, folder).order_lines
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= total * F.lit(share))
            .select("item_id", F.col("n").cast("double").alias("lines")))


def co_purchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of products linked by being bought in the same order."""
    edges = Shop(spark, folder).order_lines.select("item_id", "order_id")
    comp = shared_group_components(edges, "item_id", "order_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("item_id", "component", "size")


def frequently_bought_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products contained together in at least ``min_orders`` orders.

    Only products that are themselves in ``min_orders`` orders can be part of
    such a pair, so baskets are first pruned to those products; pairs are
    then formed within an order (an order holds a bounded number of lines)
    and counted with map-side combining.
    """
    baskets = Shop(spark, folder).order_lines.select("order_id", "item_id").distinct()
    frequent = (baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders).select("item_id"))
    # Checkpointed, so that Spark can split the best sellers' part of the join.
    ensure_checkpoint_dir(spark)
    frequent = frequent.checkpoint()
    pruned = baskets.join(frequent, "item_id", "left_semi")
    a = pruned.select("order_id", F.col("item_id").alias("item_a"))
    b = pruned.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").filter(F.col("item_a") < F.col("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def abc_item_classes(spark: SparkSession, folder: str, a: int = 80, b: int = 95) -> DataFrame:
    """All products by revenue: A until ``a`` percent of it is reached, B until ``b`` percent, then C."""
    shop = Shop(spark, folder)
    sold = shop.order_lines.groupBy("item_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("sold"))
    revenue = F.coalesce("sold", F.lit(0)).cast("decimal(31,2)")
    items = (shop.products.select("item_id", "item_name").join(sold, "item_id", "left")
             .select("item_id", "item_name", revenue.alias("revenue"), (-revenue).alias("lowest"), F.lit(1).alias("all")))
    ranked = rank_rows(items, ["lowest", "item_id"], "revenue_rank")
    summed = running_sum(ranked, ["all"], [F.col("revenue_rank")], "revenue", "upto")
    before = (F.col("upto") - F.col("revenue")).cast("decimal(38,2)")
    percent = before * 100
    total = items.select(F.sum("revenue")).scalar()
    return summed.select("item_id", "item_name", "revenue", F.col("revenue_rank").cast("long").alias("revenue_rank"),
                         before.alias("revenue_before"),
                         F.when(percent < total * a, "A").when(percent < total * b, "B").otherwise("C").alias("abc_class"))


def buyer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the buyers who first ordered in one month, how many ordered in each later month."""
    orders = Shop(spark, folder).shop_orders.filter(F.col("order_date").isNotNull())
    active = orders.select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "user_id").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "buyers", "cohort_size", (F.col("buyers") / F.col("cohort_size")).alias("retention"))


WEEK_ZERO = "2023-01-02"


def _sold_lines(shop: Shop) -> DataFrame:
    """Lines of existing, dated, not-cancelled orders, with the order date."""
    orders = (shop.shop_orders.filter(F.col("order_date").isNotNull())
              .filter(F.col("status").isNull() | (F.lower(F.col("status")) != "cancelled"))
              .select("order_id", "order_date"))
    return shop.order_lines.select("order_id", "item_id", "quantity").join(orders, "order_id")


def _ols(n, sx, sxx, sy, sxy):
    den = n * sxx - sx * sx
    slope = (n * sxy - sx * sy) / den
    return slope, (sy - slope * sx) / n


def item_sales_trend(spark: SparkSession, folder: str, min_weeks: int = 4) -> DataFrame:
    """Least-squares weekly sales line per product over its first to last sale week.

    Weeks without sales count as 0 units.  Zero weeks add nothing to the
    sums of y and x*y, and the sums of x and x^2 over a run of consecutive
    weeks have closed forms, so the fit needs no filler rows.
    """
    lines = _sold_lines(Shop(spark, folder))
    # WEEK_ZERO is a Monday, so whole weeks since it are Monday-to-Monday weeks.
    week = F.floor(F.datediff(F.to_date("order_date"), F.lit(WEEK_ZERO).cast("date")) / 7).cast("long")
    weekly = lines.groupBy("item_id", week.alias("x")).agg(F.sum("quantity").cast("double").alias("y"))
    per_item = (weekly.groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("sold_weeks"), F.min("x").alias("a"), F.max("x").alias("b"),
                     F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
                .filter(F.col("sold_weeks") >= min_weeks))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    n = b - a + 1
    sx = (a + b) * n / 2
    # sum of k^2 for k = a..b
    sxx = (b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) / 6
    slope, intercept = _ols(n, sx, sxx, F.col("sy"), F.col("sxy"))
    return per_item.select("item_id", n.cast("int").alias("weeks"), slope.alias("slope"),
                           intercept.alias("intercept"))


def item_demand_forecast(spark: SparkSession, folder: str, history_months: int = 12) -> DataFrame:
    """Forecast next month's units sold per product, to drive restocking.

    Monthly units (cancelled orders excluded) over the last ``history_months``
    months of order history are fitted with a least-squares line, months
    without sales counting as 0; the forecast is the line at the next month,
    floored at 0.  Every product of the catalog has one row; one without sales
    in the window forecasts 0.  The recent three-month mean is returned alongside.
    """
    shop = Shop(spark, folder)
    lines = _sold_lines(shop)
    month_no = (F.year("order_date") * 12 + F.month("order_date") - 1).cast("long")
    last = lines.select(F.max(month_no)).scalar()
    first = last - F.lit(history_months - 1)
    monthly = (lines.withColumn("m", month_no).filter(F.col("m") >= first)
               .groupBy("item_id", "m").agg(F.sum("quantity").cast("double").alias("y")))
    x = (F.col("m") - first).cast("double")
    n = float(history_months)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    per_item = monthly.groupBy("item_id").agg(
        F.sum("y").alias("sy"), F.sum(x * F.col("y")).alias("sxy"),
        F.sum(F.when(F.col("m") > last - 3, F.col("y")).otherwise(0.0)).alias("recent"))
    slope, intercept = _ols(F.lit(n), F.lit(sx), F.lit(sxx), F.col("sy"), F.col("sxy"))
    next_month = last + 1
    return (shop.products.select("item_id", "item_name", "quantity").join(per_item, "item_id", "left")
            .fillna(0.0, ["sy", "sxy", "recent"])
            .select("item_id", "item_name", F.col("quantity").alias("stock_on_hand"),
                    F.make_date((next_month / 12).cast("int"), (next_month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    F.greatest(intercept + slope * F.lit(n), F.lit(0.0)).alias("forecast_units"),
                    (F.col("recent") / 3).alias("recent_monthly_mean"),
                    slope.alias("trend_per_month")))


def order_features(shop: Shop) -> DataFrame:
    """Per order: amount, line shape, and the buyer's account traits."""
    lines = shop.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.countDistinct("item_id").alias("distinct_items"),
        F.sum(F.col("price") * F.col("quantity")).alias("line_total"))
    accounts = shop.accounts.select("user_id", F.lower(F.trim(F.col("role"))).alias("role"))
    orders = shop.shop_orders.join(lines, "order_id", "left").join(accounts, "user_id", "left")
    status = canonical_choice("status", ORDER_STATUSES)
    amount = F.col("total_amount").cast("double")
    line_total = F.coalesce(F.col("line_total").cast("double"), F.lit(0.0))
    return orders.select(
        "order_id", "user_id", status.alias("status"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.col("distinct_items"), F.lit(0)).cast("double").alias("distinct_items"),
        F.coalesce(F.abs(amount - line_total) > 0.005, F.lit(True)).cast("double").alias("total_mismatch"),
        F.coalesce(F.col("role") == "admin", F.lit(False)).cast("double").alias("admin_buyer"),
        F.col("role").isNull().cast("double").alias("unknown_buyer"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("month"),
        F.col("order_date").isNull().cast("double").alias("undated"))


FEATURES = ["log_amount", "lines", "units", "distinct_items", "total_mismatch", "admin_buyer",
            "unknown_buyer", "month", "undated"]


def order_cancellation_model(spark: SparkSession, folder: str, max_iter: int = 25) -> DataFrame:
    """Train a logistic regression on settled orders (Cancelled vs Delivered)
    and score open orders (Pending, Shipped) by cancellation risk.

    Features are computed once and checkpointed, so the optimizer's passes
    read them instead of re-running the joins.  The model standardizes
    features itself.  Returns one row per open order with its probability of
    cancellation and the model's area under the ROC curve on a held-out fifth
    of the settled orders (chosen by a hash of the order id, so the split is
    repeatable).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ensure_checkpoint_dir(spark)
    feats = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(order_features(Shop(spark, folder)))
    feats = feats.checkpoint()
    settled = (feats.filter(F.col("status").isin("Cancelled", "Delivered"))
               .withColumn("label", (F.col("status") == "Cancelled").cast("double")))
    held = F.abs(F.xxhash64("order_id")) % 5 == 0
    train, test = settled.filter(~held), settled.filter(held)
    model = LogisticRegression(maxIter=max_iter, regParam=0.01).fit(train)
    auc = BinaryClassificationEvaluator().evaluate(model.transform(test))
    scored = model.transform(feats.filter(F.col("status").isin("Pending", "Shipped")))
    return scored.select("order_id", "user_id", "status",
                         vector_to_array("probability")[1].alias("cancel_probability"),
                         F.lit(auc).alias("holdout_auc"))


# Reference SQL (DuckDB dialect) for the exact analytics.

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM order_lines)
SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

APPROX_TOP_ITEMS_SQL = """
SELECT item_id, CAST(COUNT(*) AS DOUBLE) AS lines FROM order_lines GROUP BY item_id
HAVING COUNT(*) >= 0.0045 * (SELECT COUNT(*) FROM order_lines)
"""

ABC_ITEM_CLASSES_SQL = """
WITH r AS (SELECT item_id, item_name,
                  CAST(COALESCE((SELECT SUM(l.price * l.quantity) FROM order_lines l WHERE l.item_id = p.item_id), 0)
                       AS DECIMAL(31,2)) AS revenue FROM products p),
k AS (SELECT *, ROW_NUMBER() OVER o AS revenue_rank, CAST(SUM(revenue) OVER o - revenue AS DECIMAL(38,2)) AS revenue_before,
             SUM(revenue) OVER () AS total FROM r WINDOW o AS (ORDER BY revenue DESC, item_id))
SELECT item_id, item_name, revenue, revenue_rank, revenue_before,
       CASE WHEN revenue_before * 100 < total * 80 THEN 'A' WHEN revenue_before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM k
"""

BUYER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT user_id, date_trunc('month', order_date) AS m, MIN(date_trunc('month', order_date)) OVER (PARTITION BY user_id) AS c
           FROM shop_orders WHERE order_date IS NOT NULL),
s AS (SELECT c, COUNT(DISTINCT user_id) AS n FROM a GROUP BY c)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       COUNT(DISTINCT user_id) AS buyers, n AS cohort_size, COUNT(DISTINCT user_id) / n AS retention
FROM a JOIN s USING (c) GROUP BY c, m, n
"""
