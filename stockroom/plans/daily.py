"""The shop's daily run: several changes in a row, each on the tables that the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import changes, ingest, reports
from stockroom.sources.warehouse import Output

CHANGES = (changes.deliver_orders, changes.delete_orders_of_username, changes.reset_item_stock, ingest.ingest_move_batch)


def daily_shop_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Deliver orders, delete a user's orders, reset impossible stock and take in new ledger lines.

    Returns the audit of the resulting ledger; order details and sales by
    category are written beside the changed tables.
    """
    out, versions = Output(spark, "daily_shop_run", out_dir), [folder]
    for change in CHANGES:
        change(spark, versions, out_dir=out.path(change.__name__))
        versions = [out.path(change.__name__), *versions]
    out.write(reports.order_details(spark, versions), "order_details")
    out.write(reports.sales_by_category(spark, versions), "sales_by_category")
    return reports.inventory_audit(spark, versions)
