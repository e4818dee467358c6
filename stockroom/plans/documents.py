"""Document-collection jobs: lookups, reshaping and document updates.

Collections hold nested records whose fields may be missing (read as NULL).
References between documents are compared exactly.  Lookups against a
unique ``_id`` are joins (at most one match), order lines live in an
embedded array, and per-document array arithmetic uses higher-order
functions so it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.ids import long_to_hex_id
from stockroom.functions.time import wall_clock_as_utc
from stockroom.operators.changes import update_found
from stockroom.operators.lookups import embed_children, find_one, lookup_flat, lookup_nested
from stockroom.sources.schemas import ORDER_LINE_DOC
from stockroom.sources.tables import Shop
from stockroom.sources.warehouse import Output

REVENUE = "decimal(31,2)"
LINES_TYPE = T.ArrayType(ORDER_LINE_DOC)


def category_documents(categories: DataFrame) -> DataFrame:
    """Categories as documents: ``_id`` is the id written as 24 hex digits."""
    return categories.select(long_to_hex_id("category_id").alias("_id"), "category_name", "description")


def doc_orders_nested_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every order document with ``user``: the array of its matching account documents."""
    shop = Shop(spark, folder)
    return lookup_nested(shop.order_docs, shop.account_docs, "user_id", "_id", "user")


def doc_items_nested_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every product document with ``category``: the array of its matching category documents."""
    shop = Shop(spark, folder)
    return lookup_nested(shop.product_docs, category_documents(shop.categories),
                         "category_id", "_id", "category")


def doc_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents flattened with the buyer's username; unmatched orders drop out."""
    shop = Shop(spark, folder)
    orders = shop.order_docs.select("_id", "user_id", "order_date", "status", "total_amount")
    return (lookup_flat(orders, shop.account_docs, "user_id", "_id", {"username": "username"})
            .select("_id", "order_date", "status", "total_amount", "username"))


def doc_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Product documents flattened with their category name; unmatched products drop out."""
    shop = Shop(spark, folder)
    items = shop.product_docs.select("_id", "item_name", "price", "quantity", "category_id")
    return (lookup_flat(items, category_documents(shop.categories), "category_id", "_id",
                        {"category_name": "category_name"})
            .select("_id", "item_name", "price", "quantity", "category_name"))


def doc_inventory_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Movement documents flattened with the recording username and product name."""
    shop = Shop(spark, folder)
    moves = shop.move_docs.select("_id", "item_id", "user_id", "change_amount", "change_type", "timestamp")
    with_user = lookup_flat(moves, shop.account_docs, "user_id", "_id", {"username": "username"})
    with_item = lookup_flat(with_user, shop.product_docs, "item_id", "_id", {"item_name": "item_name"})
    return with_item.select("_id", "change_amount", "change_type", "timestamp", "username", "item_name")


def embedded_lines(order_docs: DataFrame) -> DataFrame:
    """One row per embedded order line, with its 1-based position."""
    return order_docs.select(F.col("_id").alias("order_key"),
                             F.posexplode("items").alias("__pos", "__line")).select(
        "order_key", (F.col("__pos") + 1).cast("int").alias("line_no"),
        F.col("__line.item_id").alias("item_id"), F.col("__line.qty").alias("qty"),
        F.col("__line.price").alias("price"))


def doc_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per category from the embedded order lines.

    Lines are combined per item before the product lookup, so best sellers
    never move as individual lines.
    """
    shop = Shop(spark, folder)
    lines = shop.order_docs.select(F.explode("items").alias("l")).select("l.item_id", "l.qty", "l.price")
    per_item = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
        F.sum(F.col("price") * F.col("qty")).alias("revenue"))
    products = shop.product_docs.select(F.col("_id").alias("item_id"), F.col("category_id").alias("cat"))
    cats = category_documents(shop.categories).select(F.col("_id").alias("cat"), "category_name")
    return (per_item.join(products, "item_id").join(cats, "cat")
            .groupBy("cat", "category_name")
            .agg(F.sum("lines").alias("lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"))
            .select("category_name", "lines", "units", "revenue"))


def doc_stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each product document's quantity against the net of its movement documents."""
    shop = Shop(spark, folder)
    net = shop.move_docs.groupBy("item_id").agg(F.sum("change_amount").alias("n"),
                                                F.count(F.lit(1)).alias("moves"))
    joined = shop.product_docs.select("_id", "item_name", "quantity").join(
        net, F.col("_id") == F.col("item_id"), "left")
    ledger_net = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("_id", "item_name", "quantity", ledger_net.alias("ledger_net"),
                         F.coalesce(F.col("moves"), F.lit(0)).cast("long").alias("moves"),
                         (F.coalesce(F.col("quantity"), F.lit(0)).cast("long") - ledger_net).alias("difference"))


def doc_users_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per account document: its order ids as a sorted array, their count and spend."""
    shop = Shop(spark, folder)
    per_user = (shop.order_docs.filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.sort_array(F.collect_list("_id")).alias("orders"),
                     F.sum("total_amount").alias("spend")))
    joined = shop.account_docs.select("_id", "username").join(
        per_user, F.col("_id") == F.col("user_id"), "left")
    orders = F.coalesce(F.col("orders"), F.array().cast("array<string>"))
    return joined.select("_id", "username", orders.alias("orders"),
                         F.size(orders).cast("int").alias("order_count"),
                         F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"))


def _line_total(items: str = "items"):
    """Exact sum of price times qty over an array; missing values add nothing."""
    zero = F.lit(0).cast(REVENUE)
    lines = F.coalesce(F.col(items), F.array().cast(LINES_TYPE))
    return F.aggregate(lines, zero,
                       lambda acc, x: (acc + F.coalesce(x["price"] * x["qty"], zero)).cast(REVENUE))


def order_docs_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents whose stored total is missing or differs from their lines."""
    docs = Shop(spark, folder).order_docs
    out = docs.select("_id", "total_amount", _line_total().alias("line_total"),
                      F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("line_count"))
    return out.filter(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("line_total")))


def flatten_order_docs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order documents as relational lines (one per array element, in order)
    plus a header table with one row per document."""
    docs = Shop(spark, folder).order_docs
    lines = embedded_lines(docs).withColumn(
        "line_amount", (F.col("price") * F.col("qty")).cast("decimal(21,2)"))
    out = Output(spark, "flatten_order_docs", out_dir)
    headers = docs.withColumn("line_count", F.coalesce(F.size("items"), F.lit(0))).drop("items")
    out.write(headers, "headers")
    return out.write(lines, "lines")


def build_order_docs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Relational orders and lines reshaped into order documents.

    Lines are grouped per order (an order holds a bounded number of lines),
    sorted by line id inside the array, and joined to the headers; orders
    without lines get an empty array.  Totals are never recomputed.
    """
    shop = Shop(spark, folder)
    lines = {"item_id": long_to_hex_id("item_id"), "qty": F.col("quantity"), "price": F.col("price")}
    nested = embed_children(shop.shop_orders, shop.order_lines, "order_id", "items", "order_item_id", lines)
    docs = nested.select(
        long_to_hex_id("order_id").alias("_id"), long_to_hex_id("user_id").alias("user_id"),
        wall_clock_as_utc("order_date").alias("order_date"), "status", "total_amount",
        F.col("items").cast(LINES_TYPE).alias("items"))
    return Output(spark, "build_order_docs", out_dir).write(docs, "order_docs")


def ship_first_order_doc(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per user, set status Shipped on exactly one order: the lowest ``_id``."""
    docs = Shop(spark, folder).order_docs
    firsts = find_one(docs, F.lit(True), per="user_id")
    report = (firsts.join(docs.select("_id", F.col("status").alias("old_status")), "_id")
              .select("user_id", "_id", "old_status", F.lit("Shipped").alias("status")))
    updated = update_found(docs, firsts, {"status": F.lit("Shipped")})
    out = Output(spark, "ship_first_order_doc", out_dir)
    result = out.write(report, "updated")
    out.write(updated, "order_docs")
    return result


def restock_low_product_docs(spark: SparkSession, folder: str, units: int = 50, below: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Add ``units`` to the first document (lowest ``_id``) of each product name
    that has a document with missing or low quantity; missing counts as 0."""
    docs = Shop(spark, folder).product_docs
    low = docs.filter(F.col("quantity").isNull() | (F.col("quantity") < below)).select("item_name").distinct()
    firsts = find_one(docs, F.lit(True), per="item_name").join(low, "item_name", "left_semi")
    restocked = (F.coalesce(F.col("quantity"), F.lit(0)) + F.lit(units)).cast("int")
    report = (firsts.join(docs.select("_id", F.col("quantity").alias("old_quantity"), restocked.alias("quantity")), "_id")
              .select("item_name", "_id", "old_quantity", "quantity"))
    updated = update_found(docs, firsts, {"quantity": restocked})
    out = Output(spark, "restock_low_product_docs", out_dir)
    result = out.write(report, "updated")
    out.write(updated, "product_docs")
    return result


class UnknownName(ValueError):
    """A name given to a document job matches no document."""


def purge_user_activity(spark: SparkSession, folder: str, names: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Remove every order and movement document of the named accounts, keeping the accounts.

    ``names`` is a one-column DataFrame of usernames; by default, the
    usernames of accounts whose role is exactly ``admin``.  Each name
    resolves to the account with the lowest ``_id`` of exactly that name; an
    unknown name fails the whole job before anything is written.
    """
    shop = Shop(spark, folder)
    accounts = shop.account_docs
    if names is None:
        names = accounts.filter(F.col("role") == "admin").select("username")
    names = names.select(F.col(names.columns[0]).alias("username")).filter(F.col("username").isNotNull()).distinct()
    resolved = find_one(accounts, F.lit(True), per="username")
    unknown = names.join(resolved, "username", "left_anti")
    if not unknown.isEmpty():
        raise UnknownName("unknown usernames: " + ", ".join(r[0] for r in unknown.limit(5).collect()))
    targets = names.join(resolved, "username")
    ids = targets.select(F.col("_id").alias("user_id"))
    orders, moves = shop.order_docs, shop.move_docs
    removed_orders = orders.join(ids, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_removed"))
    removed_moves = moves.join(ids, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("moves_removed"))
    report = (targets.join(removed_orders, targets["_id"] == removed_orders["user_id"], "left").drop("user_id")
              .join(removed_moves, targets["_id"] == removed_moves["user_id"], "left")
              .select("_id", "username",
                      F.coalesce(F.col("orders_removed"), F.lit(0)).cast("long").alias("orders_removed"),
                      F.coalesce(F.col("moves_removed"), F.lit(0)).cast("long").alias("moves_removed")))
    out = Output(spark, "purge_user_activity", out_dir)
    result = out.write(report, "purged")
    out.write(orders.join(ids, "user_id", "left_anti"), "order_docs")
    out.write(moves.join(ids, "user_id", "left_anti"), "move_docs")
    return result


# Reference SQL (DuckDB dialect).

DOC_ORDER_SUMMARY_SQL = """
SELECT o._id, o.order_date, o.status, o.total_amount, a.username
FROM order_docs o JOIN account_docs a ON o.user_id = a._id
"""

DOC_ITEM_CATALOG_SQL = """
SELECT p._id, p.item_name, p.price, p.quantity, c.category_name
FROM product_docs p JOIN categories c ON p.category_id = lpad(lower(hex(c.category_id)), 24, '0')
"""

DOC_INVENTORY_AUDIT_SQL = """
SELECT m._id, m.change_amount, m.change_type, m."timestamp", a.username, p.item_name
FROM move_docs m JOIN account_docs a ON m.user_id = a._id JOIN product_docs p ON m.item_id = p._id
"""

DOC_SALES_BY_CATEGORY_SQL = """
WITH l AS (SELECT unnest(items) AS x FROM order_docs)
SELECT c.category_name, COUNT(*) AS lines, CAST(COALESCE(SUM(x.qty), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(x.price * x.qty), 0) AS DECIMAL(31,2)) AS revenue
FROM l JOIN product_docs p ON x.item_id = p._id
JOIN categories c ON p.category_id = lpad(lower(hex(c.category_id)), 24, '0')
GROUP BY c.category_id, c.category_name
"""

DOC_STOCK_RECONCILIATION_SQL = """
WITH n AS (SELECT item_id, SUM(change_amount) AS s, COUNT(*) AS c FROM move_docs GROUP BY item_id)
SELECT p._id, p.item_name, p.quantity, CAST(COALESCE(n.s, 0) AS BIGINT) AS ledger_net,
       COALESCE(n.c, 0) AS moves, CAST(COALESCE(p.quantity, 0) - COALESCE(n.s, 0) AS BIGINT) AS difference
FROM product_docs p LEFT JOIN n ON n.item_id = p._id
"""

ORDER_DOCS_TOTAL_MISMATCH_SQL = """
WITH t AS (
  SELECT _id, total_amount,
         CAST(COALESCE((SELECT SUM(COALESCE(x.price * x.qty, 0)) FROM (SELECT unnest(items) AS x)), 0)
              AS DECIMAL(31,2)) AS line_total,
         CAST(COALESCE(len(items), 0) AS INTEGER) AS line_count
  FROM order_docs)
SELECT * FROM t WHERE total_amount IS NULL OR total_amount <> line_total
"""

SHIP_FIRST_ORDER_DOC_SQL = """
WITH f AS (SELECT user_id, MIN(_id) AS _id FROM order_docs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT f.user_id, f._id, o.status AS old_status, 'Shipped' AS status
FROM f JOIN order_docs o ON o._id = f._id
"""

RESTOCK_LOW_PRODUCT_DOCS_SQL = """
WITH n AS (SELECT DISTINCT item_name FROM product_docs
           WHERE item_name IS NOT NULL AND (quantity IS NULL OR quantity < 10)),
f AS (SELECT p.item_name, MIN(p._id) AS _id FROM product_docs p JOIN n ON p.item_name = n.item_name
      GROUP BY p.item_name)
SELECT f.item_name, f._id, p.quantity AS old_quantity, CAST(COALESCE(p.quantity, 0) + 50 AS INTEGER) AS quantity
FROM f JOIN product_docs p ON p._id = f._id
"""

PURGE_USER_ACTIVITY_SQL = """
WITH n AS (SELECT DISTINCT username FROM account_docs WHERE role = 'admin' AND username IS NOT NULL),
r AS (SELECT a.username, MIN(a._id) AS _id FROM account_docs a JOIN n ON a.username = n.username
      GROUP BY a.username)
SELECT r._id, r.username,
       (SELECT COUNT(*) FROM order_docs o WHERE o.user_id = r._id) AS orders_removed,
       (SELECT COUNT(*) FROM move_docs m WHERE m.user_id = r._id) AS moves_removed
FROM r
"""

FLATTEN_ORDER_DOCS_SQL = """
WITH e AS (SELECT _id, unnest(items) AS x, unnest(range(1, len(items) + 1)) AS line_no FROM order_docs)
SELECT _id AS order_key, CAST(line_no AS INTEGER) AS line_no, x.item_id, x.qty, x.price,
       CAST(x.price * x.qty AS DECIMAL(21,2)) AS line_amount
FROM e
"""

DOC_USERS_WITH_ORDERS_SQL = """
WITH g AS (SELECT user_id, list_sort(list(_id)) AS orders, SUM(total_amount) AS spend
           FROM order_docs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a._id, a.username, COALESCE(g.orders, []::VARCHAR[]) AS orders,
       CAST(COALESCE(len(g.orders), 0) AS INTEGER) AS order_count,
       CAST(COALESCE(g.spend, 0) AS DECIMAL(20,2)) AS spend
FROM account_docs a LEFT JOIN g ON g.user_id = a._id
"""


def doc_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken rule of the document collections, one row per violation.

    Unique indexes (exact comparison, missing values colliding) on account
    usernames and emails, product names and category names, and references that point to no
    document: orders and movements to accounts and products, embedded order
    lines to products, products to categories.  Columns as in the relational
    checks: ``(table_name, rule, column_name, row_key)`` with the document id.
    """
    from stockroom.plans.quality import check_unique_document

    shop = Shop(spark, folder)
    accounts = shop.account_docs.select(F.col("_id").alias("__ref"))
    products = shop.product_docs.select(F.col("_id").alias("__ref"))
    categories = category_documents(shop.categories).select(F.col("_id").alias("__ref"))

    def dangling(docs: DataFrame, table: str, column: str, ref_col, parents: DataFrame) -> DataFrame:
        refs = docs.select(F.col("_id"), ref_col.alias("__v")).filter(F.col("__v").isNotNull())
        return (refs.join(parents, refs["__v"] == parents["__ref"], "left_anti")
                .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                        F.lit(column).alias("column_name"), F.col("_id").alias("row_key")))

    line_items = shop.order_docs.select("_id", F.explode("items").alias("__l"))
    names = category_documents(shop.categories).select(F.col("_id").alias("row_key"), "category_name")
    repeated = names.groupBy("category_name").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    same_name = names["category_name"].eqNullSafe(repeated["category_name"])
    parts = [check_unique_document(spark, folder),
             names.join(repeated, same_name, "left_semi")
             .select(F.lit("categories").alias("table_name"), F.lit("unique").alias("rule"),
                     F.lit("category_name").alias("column_name"), "row_key"),
             dangling(shop.order_docs, "order_docs", "user_id", F.col("user_id"), accounts),
             dangling(line_items, "order_docs", "items.item_id", F.col("__l.item_id"), products),
             dangling(shop.move_docs, "move_docs", "user_id", F.col("user_id"), accounts),
             dangling(shop.move_docs, "move_docs", "item_id", F.col("item_id"), products),
             dangling(shop.product_docs, "product_docs", "category_id", F.col("category_id"), categories)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


DOC_INTEGRITY_AUDIT_SQL = """
WITH cats AS (SELECT lpad(lower(hex(category_id)), 24, '0') AS _id FROM categories),
lines AS (SELECT _id, unnest(items) AS l FROM order_docs)
""" + "SELECT * FROM (" + """
SELECT 'account_docs' AS table_name, 'unique' AS rule, 'username' AS column_name, d._id AS row_key
FROM account_docs d WHERE (SELECT COUNT(*) FROM account_docs e WHERE e.username IS NOT DISTINCT FROM d.username) > 1
UNION SELECT 'account_docs', 'unique', 'email', d._id
FROM account_docs d WHERE (SELECT COUNT(*) FROM account_docs e WHERE e.email IS NOT DISTINCT FROM d.email) > 1
UNION SELECT 'product_docs', 'unique', 'item_name', d._id
FROM product_docs d WHERE (SELECT COUNT(*) FROM product_docs e WHERE e.item_name IS NOT DISTINCT FROM d.item_name) > 1
UNION SELECT 'categories', 'unique', 'category_name', lpad(lower(hex(d.category_id)), 24, '0')
FROM categories d WHERE (SELECT COUNT(*) FROM categories e WHERE e.category_name IS NOT DISTINCT FROM d.category_name) > 1
UNION SELECT 'order_docs', 'foreign_key', 'user_id', _id FROM order_docs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT _id FROM account_docs)
UNION SELECT 'order_docs', 'foreign_key', 'items.item_id', _id FROM lines
WHERE l.item_id IS NOT NULL AND l.item_id NOT IN (SELECT _id FROM product_docs)
UNION SELECT 'move_docs', 'foreign_key', 'user_id', _id FROM move_docs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT _id FROM account_docs)
UNION SELECT 'move_docs', 'foreign_key', 'item_id', _id FROM move_docs
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT _id FROM product_docs)
UNION SELECT 'product_docs', 'foreign_key', 'category_id', _id FROM product_docs
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT _id FROM cats)
)"""
