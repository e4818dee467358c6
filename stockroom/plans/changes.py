"""Set-based changes to the relational shop: updates, deletes and workflows.

Each job computes the new versions of the tables it changes, writes them to
a fresh folder (never over its input), and returns a report of what changed.
Deletes follow the declared relationships: cascades remove dependants,
set-null clears references, and a restricting reference rejects the whole
delete before anything is written.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import folded, folded_eq
from stockroom.operators.changes import (RestrictViolation, apply_delete, delete_where, deleted_keys,
                                         plan_delete, scalar_lookup, update_where)
from stockroom.operators.identity import assign_ids, highest
from stockroom.session import stored
from stockroom.sources.tables import APPENDED_MOVES, LEDGER_SEQUENCE, Shop, table_path
from stockroom.sources.warehouse import Output, content_name


def _keep_sequence(shop: Shop, out: Output, mode: str = "errorifexists") -> None:
    """Save the highest ledger id issued so far, for jobs that append after rows are deleted."""
    top = shop.issued_log_ids().select(F.max("log_id").alias("highest_log_id"))
    out.write(top, LEDGER_SEQUENCE, mode=mode)


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def cancel_stale_orders(spark: SparkSession, folder: str, before: str = "2024-01-01 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Cancel every pending order (ignoring case and accents) placed before ``before``."""
    orders = Shop(spark, folder).shop_orders
    stale = folded_eq("status", "Pending") & (F.col("order_date") < _ts(before))
    updated = update_where(orders, stale, {"status": F.lit("Cancelled")})
    return Output(spark, "cancel_stale_orders", out_dir).write(updated, "shop_orders")


def delete_damage_moves(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Remove damage movements (ignoring case and accents); NULL types stay."""
    shop, out = Shop(spark, folder), Output(spark, "delete_damage_moves", out_dir)
    _keep_sequence(shop, out)
    return out.write(delete_where(shop.stock_moves, folded_eq("change_type", "Damage")), "stock_moves")


def _tables(shop: Shop, names: list[str]) -> dict[str, DataFrame]:
    return {n: getattr(shop, n) for n in names}


def delete_orders_of_username(spark: SparkSession, folder: str, username: str = "ledger_bot",
                              out_dir: str | None = None) -> DataFrame:
    """Delete the orders of the named user (ignoring case and accents), cascading
    to their lines.  An unknown name deletes nothing; an ambiguous one fails."""
    shop = Shop(spark, folder)
    tables = _tables(shop, ["accounts", "shop_orders", "order_lines", "products"])
    user = scalar_lookup(tables["accounts"], folded_eq("username", username), "user_id")
    orders = tables["shop_orders"].filter(F.col("user_id") == F.lit(user)).select("order_id")
    plan = plan_delete(tables, "shop_orders", orders)
    new = apply_delete(plan)
    out = Output(spark, "delete_orders_of_username", out_dir)
    report = out.write(deleted_keys(plan), "deleted")
    out.write(new["shop_orders"], "shop_orders")
    out.write(new["order_lines"], "order_lines")
    return report


def delete_users_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts without an email that never touched stock, with their
    orders and those orders' lines."""
    shop = Shop(spark, folder)
    tables = _tables(shop, ["accounts", "shop_orders", "order_lines", "stock_moves", "products"])
    targets = (tables["accounts"].filter(F.col("email").isNull())
               .join(tables["stock_moves"].select("user_id").distinct(), "user_id", "left_anti")
               .select("user_id"))
    plan = plan_delete(tables, "accounts", targets)
    new = apply_delete(plan)
    out = Output(spark, "delete_users_cascade", out_dir)
    report = out.write(deleted_keys(plan), "deleted")
    for name in ("accounts", "shop_orders", "order_lines"):
        out.write(new[name], name)
    return report


def delete_restrict_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Test deleting every account without an email as one operation.

    Returns the ledger rows that forbid it.  Only when there are none is the
    delete applied and the new tables written.
    """
    shop = Shop(spark, folder)
    tables = _tables(shop, ["accounts", "shop_orders", "order_lines", "stock_moves", "products"])
    proposed = tables["accounts"].filter(F.col("email").isNull()).select("user_id")
    blocking = tables["stock_moves"].join(proposed, "user_id", "left_semi").select("log_id", "user_id")
    if blocking.isEmpty():
        new = apply_delete(plan_delete(tables, "accounts", proposed))
        out = Output(spark, "delete_restrict_check", out_dir)
        for name in ("accounts", "shop_orders", "order_lines"):
            out.write(new[name], name)
    return blocking


def delete_categories_set_null(spark: SparkSession, folder: str,
                               names: tuple[str, ...] = ("Clearance", "Archive Stock"),
                               out_dir: str | None = None) -> DataFrame:
    """Delete the named categories; their products survive without a category."""
    shop = Shop(spark, folder)
    tables = _tables(shop, ["categories", "products", "order_lines", "stock_moves"])
    targets = tables["categories"].filter(F.col("category_name").isin(list(names))).select("category_id")
    changed = (tables["products"].join(targets, "category_id", "left_semi")
               .select("item_id", "item_name", F.col("category_id").alias("old_category_id")))
    new = apply_delete(plan_delete(tables, "categories", targets))
    out = Output(spark, "delete_categories_set_null", out_dir)
    out.write(new["categories"], "categories")
    out.write(new["products"], "products")
    return changed


def merge_duplicate_categories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge categories whose names are equal ignoring case and accents into
    the lowest id of each group, repointing their products."""
    shop = Shop(spark, folder)
    cats, products = shop.categories, shop.products
    keyed = cats.withColumn("__k", folded("category_name"))
    groups = (keyed.filter(F.col("__k").isNotNull()).groupBy("__k")
              .agg(F.min("category_id").alias("kept_id"), F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1))
    merged = (keyed.join(groups, "__k").filter(F.col("category_id") != F.col("kept_id"))
              .select("category_id", "category_name", "kept_id"))
    moved = (products.join(merged.select("category_id"), "category_id", "left_semi")
             .groupBy("category_id").agg(F.count(F.lit(1)).alias("products_moved")))
    report = (merged.join(moved, "category_id", "left")
              .select("category_id", "category_name", "kept_id",
                      F.coalesce(F.col("products_moved"), F.lit(0)).cast("long").alias("products_moved")))
    remap = merged.select("category_id", F.col("kept_id").alias("__to"))
    new_products = (products.join(remap, "category_id", "left")
                    .withColumn("category_id", F.coalesce(F.col("__to"), F.col("category_id")))
                    .select(*products.columns))
    out = Output(spark, "merge_duplicate_categories", out_dir)
    result = out.write(report, "merged")
    out.write(cats.join(merged.select("category_id"), "category_id", "left_anti"), "categories")
    out.write(new_products, "products")
    return result


def archive_old_moves(spark: SparkSession, folder: str, before: str = "2024-01-01 00:00:00",
                      out_dir: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Move ledger rows dated before ``before`` into a monthly archive.

    The archive lies in ``archive_dir``, by default under ``out_dir``, and
    serves many runs.  Each run adds a segment to the months of the rows that
    it archives, named after the ledger read (a new version has a new path) and
    the rows.  Running again after a stop leaves out what reached the archive
    already, copies counted, so each row is there once even if others have
    come in between.  The live ledger (NULL dates included) is written after
    the archive.
    """
    shop = Shop(spark, folder)
    moves = shop.stock_moves
    old = F.coalesce(F.col("log_date") < _ts(before), F.lit(False))
    out = Output(spark, "archive_old_moves", out_dir)
    archive = Output(spark, "archive_old_moves", archive_dir or out.path("archive"))
    ledger = sha256(f"{table_path(spark, folder, 'stock_moves')} {before}".encode()).hexdigest()[:16]
    mine = F.col("segment").startswith(ledger)
    waiting = moves.filter(old)
    layout = waiting.withColumns({"month": F.trunc("log_date", "month").cast("date"), "segment": F.lit("")}).schema
    if archive.has(""):
        waiting = waiting.exceptAll(archive.read("", layout).filter(mine).select(*moves.columns))
    # Written first: the archive that it was compared with is about to change.
    waiting = out.write(waiting, "archived_now", mode="overwrite")
    segment = F.lit(f"{ledger}-{content_name(waiting)}")
    archive.write_partitions(waiting.select("*", F.trunc("log_date", "month").cast("date").alias("month"), segment.alias("segment")),
                             "", ["month", "segment"])
    _keep_sequence(shop, out, mode="overwrite")
    out.write(moves.filter(~old), "stock_moves", mode="overwrite")
    return (archive.read("", layout).filter(mine).groupBy("month")
            .agg(F.count(F.lit(1)).alias("archived_rows"), F.sum("change_amount").cast("long").alias("units")))


def deliver_orders(spark: SparkSession, folder: str, actor: int = 1,
                   now: str = "2025-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Mark every Shipped order Delivered and book one negative Sale per line.

    New ledger ids continue after the highest existing ``log_id`` in
    (order_id, order_item_id) order.  Lines of missing products get no row and
    are reported.  Stock on hand is not changed.
    """
    shop = Shop(spark, folder)
    orders, lines = shop.shop_orders, shop.order_lines
    targets = orders.filter(F.col("status") == "Shipped").select("order_id")
    # Stored, as both the booked and the skipped lines are taken from them.
    target_lines = stored(lines.join(targets, "order_id", "left_semi"), "delivered_lines")
    items = shop.products.select("item_id")
    bookable = target_lines.join(items, "item_id", "left_semi")
    skipped = target_lines.join(items, "item_id", "left_anti")
    new_rows = assign_ids(bookable, [F.col("order_id"), F.col("order_item_id")], "log_id",
                          highest(shop.issued_log_ids(), "log_id"))
    new_rows = new_rows.select(
        "log_id", "item_id", F.lit(actor).cast("long").alias("user_id"),
        (-F.col("quantity")).alias("change_amount"), F.lit("Sale").alias("change_type"),
        _ts(now).alias("log_date"),
        F.concat(F.lit("Order "), F.col("order_id").cast("string"), F.lit(" delivered")).alias("notes"))
    out = Output(spark, "deliver_orders", out_dir)
    # The ledger grows by a new segment holding only the booked rows; the
    # existing ledger files are not copied.
    booked = out.write(new_rows, APPENDED_MOVES)
    out.write(skipped, "skipped_lines")
    out.write(update_where(orders, F.col("status") == "Shipped", {"status": F.lit("Delivered")}),
              "shop_orders")
    return booked


def reset_item_stock(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """For products with negative stock: delete all their ledger rows and set
    their stock to 0.  The highest issued ledger id is kept so later appends
    never reuse a deleted id."""
    shop = Shop(spark, folder)
    products, moves = shop.products, shop.stock_moves
    targets = products.filter(F.col("quantity") < 0).select("item_id", "item_name")
    removed = (moves.join(targets.select("item_id"), "item_id", "left_semi")
               .groupBy("item_id").agg(F.count(F.lit(1)).alias("removed_moves")))
    report = (targets.join(removed, "item_id", "left")
              .select("item_id", "item_name", F.lit(0).cast("int").alias("quantity"),
                      F.coalesce(F.col("removed_moves"), F.lit(0)).cast("long").alias("removed_moves")))
    out = Output(spark, "reset_item_stock", out_dir)
    result = out.write(report, "reset")
    _keep_sequence(shop, out)
    out.write(moves.join(targets.select("item_id"), "item_id", "left_anti"), "stock_moves")
    out.write(update_where(products, F.col("quantity") < 0, {"quantity": F.lit(0)}), "products")
    return result


__all__ = ["RestrictViolation"]


# Reference SQL (DuckDB dialect) for the changes whose result needs no collation.

DELETE_USERS_CASCADE_SQL = """
WITH t AS (SELECT user_id FROM accounts WHERE email IS NULL
           AND user_id NOT IN (SELECT user_id FROM stock_moves WHERE user_id IS NOT NULL)),
o AS (SELECT order_id FROM shop_orders WHERE user_id IN (SELECT user_id FROM t))
SELECT 'accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key FROM t
UNION SELECT 'shop_orders', CAST(order_id AS VARCHAR) FROM o
UNION SELECT 'order_lines', CAST(order_item_id AS VARCHAR) FROM order_lines
      WHERE order_id IN (SELECT order_id FROM o)
"""

DELETE_RESTRICT_CHECK_SQL = """
SELECT log_id, user_id FROM stock_moves
WHERE user_id IN (SELECT user_id FROM accounts WHERE email IS NULL)
"""

DELETE_CATEGORIES_SET_NULL_SQL = """
SELECT p.item_id, p.item_name, p.category_id AS old_category_id
FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE c.category_name IN ('Clearance', 'Archive Stock')
"""

ARCHIVE_OLD_MOVES_SQL = """
SELECT CAST(date_trunc('month', log_date) AS DATE) AS month, COUNT(*) AS archived_rows,
       CAST(SUM(change_amount) AS BIGINT) AS units
FROM stock_moves WHERE log_date < TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1
"""

DELIVER_ORDERS_SQL = """
SELECT (SELECT MAX(log_id) FROM stock_moves)
         + ROW_NUMBER() OVER (ORDER BY l.order_id, l.order_item_id) AS log_id,
       l.item_id, CAST(1 AS BIGINT) AS user_id, -l.quantity AS change_amount, 'Sale' AS change_type,
       TIMESTAMP '2025-01-01 00:00:00' AS log_date,
       'Order ' || CAST(l.order_id AS VARCHAR) || ' delivered' AS notes
FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Shipped')
  AND l.item_id IN (SELECT item_id FROM products)
"""

RESET_ITEM_STOCK_SQL = """
SELECT p.item_id, p.item_name, 0 AS quantity,
       (SELECT COUNT(*) FROM stock_moves m WHERE m.item_id = p.item_id) AS removed_moves
FROM products p WHERE p.quantity < 0
"""
