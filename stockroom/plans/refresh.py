"""Keep the sales report up to date from changed rows, without reading all order lines again.

Two tables are saved with each report: sales per item and sales per category.
A refresh adds changed order lines to the items' sales.  Items that moved to
another category take their saved sales with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.deltas import WEIGHT, join_changes, net_changes, refresh_sums, row_changes, sum_changes
from stockroom.plans import changes
from stockroom.plans.reports import line_amount
from stockroom.sources.schemas import RELATIONAL
from stockroom.sources.tables import Folders, Shop, table_path
from stockroom.sources.warehouse import Output

ITEM_SALES, CATEGORY_SALES = "sales_by_item", "sales_by_category"
CATEGORY = ["category_id", "category_name"]
MONEY_SUM = "decimal(38,2)"


def _placed(products: DataFrame, categories: DataFrame) -> DataFrame:
    return products.select("item_id", "category_id").join(categories.select(*CATEGORY), "category_id")


def save_category_sales(spark: SparkSession, folder: Folders, out_dir: str) -> DataFrame:
    """Work out the report from all order lines, and save it with what a refresh needs."""
    shop, out = Shop(spark, folder), Output(spark, "category_sales", out_dir)
    per_item = out.write(shop.order_lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).cast(MONEY_SUM).alias("revenue")), ITEM_SALES)
    return out.write(per_item.join(_placed(shop.products, shop.categories), "item_id").groupBy(*CATEGORY)
                     .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")), CATEGORY_SALES)


def write_changes(spark: SparkSession, before: Folders, after: Folders, out_dir: str) -> dict[str, DataFrame]:
    """Write the rows that were added to or removed from each table, as ``<table>`` with a signed ``weight``.

    Tables without a new version are not read.
    """
    old, new, out, found = Shop(spark, before), Shop(spark, after), Output(spark, "changes", out_dir), {}
    for name in RELATIONAL:
        if table_path(spark, before, name) != table_path(spark, after, name):
            found[name] = out.write(row_changes(getattr(old, name), getattr(new, name)), name)
        else:
            found[name] = getattr(new, name).filter(F.lit(False)).withColumn(WEIGHT, F.lit(0))
    return found


def refresh_category_sales(spark: SparkSession, saved_dir: str, before: Folders, changed: dict[str, DataFrame],
                           after: Folders, out_dir: str) -> DataFrame:
    """The report on the tables in ``after``, from the one saved for those in ``before`` and the changed rows.

    It is saved in ``out_dir`` for the next refresh.
    """
    saved, out = Output(spark, "category_sales", saved_dir), Output(spark, "category_sales", out_dir)
    old, new = Shop(spark, before), Shop(spark, after)
    sold = sum_changes(changed["order_lines"], ["item_id"], {"lines": F.lit(1), "revenue": line_amount()})
    placed = join_changes(old.products.select("item_id", "category_id"), net_changes(changed["products"], "item_id", "category_id"),
                          new.categories.select(*CATEGORY), net_changes(changed["categories"], *CATEGORY), "category_id")
    moved = saved.read(ITEM_SALES).join(placed, "item_id")
    moves = sum_changes(moved, CATEGORY, {"lines": F.col("lines"), "revenue": F.col("revenue")})
    sales = sold.join(_placed(new.products, new.categories), "item_id").select(*CATEGORY, "lines", "revenue")
    out.write(refresh_sums(saved.read(ITEM_SALES), sold, ["item_id"], "lines"), ITEM_SALES)
    return out.write(refresh_sums(saved.read(CATEGORY_SALES), sales.unionByName(moves), CATEGORY, "lines"), CATEGORY_SALES)


def refresh_sales_by_category(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sales per category before and after a user's orders went and categories were merged and deleted.

    The later report is refreshed from the rows that these jobs changed.  A
    category that one of the reports lacks shows 0 there.
    """
    out, versions = Output(spark, "refresh_sales_by_category", out_dir), [folder]
    before = save_category_sales(spark, folder, out.path("before"))
    for change in (changes.delete_orders_of_username, changes.merge_duplicate_categories, changes.delete_categories_set_null):
        change(spark, versions, out_dir=out.path(change.__name__))
        versions = [out.path(change.__name__), *versions]
    changed = write_changes(spark, folder, versions, out.path("changes"))
    after = refresh_category_sales(spark, out.path("before"), folder, changed, versions, out.path("after"))

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select("category_id", F.col("category_name").alias(f"name_{name}"), F.col("lines").alias(f"lines_{name}"),
                             F.col("revenue").alias(f"revenue_{name}"))

    def or_none(column: str, kind: str):
        return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)

    both = side(before, "before").join(side(after, "after"), "category_id", "full")
    return both.select("category_id", F.coalesce("name_after", "name_before").alias("category_name"),
                       or_none("lines_before", "long"), or_none("revenue_before", MONEY_SUM),
                       or_none("lines_after", "long"), or_none("revenue_after", MONEY_SUM))
