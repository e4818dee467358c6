"""Physical plans: no Python in report plans, no Cartesian products, and
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom.plans import analytics, documents, layout, ledger, quality, reports
from stockroom.sources.warehouse import Output
from tests.conftest import data_dir, duck
from tests.helpers import same_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [reports.orders_with_users, reports.items_with_categories, reports.order_details,
           reports.inventory_audit, reports.sales_by_category, reports.top_items_per_category,
           reports.customer_order_summary, reports.monthly_category_revenue, reports.low_stock_alert,
           reports.inventory_valuation, reports.item_price_realization, reports.order_total_mismatch,
           ledger.stock_reconciliation, ledger.daily_item_movements, ledger.staff_activity_summary,
           ledger.sales_ledger_reconciliation, documents.doc_order_summary, documents.doc_sales_by_category,
           documents.doc_orders_nested_user, documents.order_docs_total_mismatch,
           quality.check_not_null, quality.check_unique, quality.check_domain, quality.check_foreign_key,
           analytics.frequently_bought_together, analytics.approx_distinct_buyers_per_category]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plan_stays_in_the_jvm(spark, small, job):
    text = plan_text(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(reports.sales_by_category(spark, small))
    assert "ReadSchema: struct<item_id:bigint,quantity:int,price:decimal(10,2)>" in text
    assert "customer" not in text


def test_date_filter_reaches_the_scan(spark, small):
    text = plan_text(reports.low_stock_alert(spark, small))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_history_lookup_is_pushed_into_clustered_files(spark, small, tmp_path):
    text = plan_text(layout.item_history(spark, small, out_dir=str(tmp_path / "h")))
    assert "PushedFilters: [In(item_id, [1,2,3,4,5])]" in text


def test_admin_orders_lookup_is_pushed(spark, small, tmp_path):
    text = plan_text(layout.orders_of_admins(spark, small, out_dir=str(tmp_path / "o")))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "user_id" in pushed


def test_running_balance_splits_groups_by_range_part(spark, small):
    text = plan_text(ledger.running_stock_balance(spark, small))
    assert "hashpartitioning(__part" in text


def test_admin_orders_match_a_plain_scan(spark, small, tmp_path):
    import unicodedata

    import pandas as pd

    def fold(v):
        return "".join(c for c in unicodedata.normalize("NFKD", v.casefold()) if not unicodedata.combining(c))

    accounts = pd.read_parquet(small + "/accounts.parquet")
    admins = {u for u, r in zip(accounts.user_id, accounts.role) if r is not None and fold(r) == "admin"}
    orders = pd.read_parquet(small + "/shop_orders.parquet")
    expected = sorted(int(o) for o, u in zip(orders.order_id, orders.user_id) if u in admins)
    got = sorted(r.order_id for r in layout.orders_of_admins(spark, small, out_dir=str(tmp_path / "a")).collect())
    assert got == expected and got


def test_item_history_comes_newest_first(spark, odd, tmp_path):
    got = layout.item_history(spark, odd, out_dir=str(tmp_path / "h")).collect()
    want = duck(odd, layout.ITEM_HISTORY_SQL)
    place = lambda r: (r[1], r[5], r[0])  # item, time, id
    assert [place(r) for r in got] == [place(r) for r in want]
    same_rows(got, want)


def test_order_details_come_newest_first(spark, odd):
    got = reports.order_details(spark, odd).collect()
    dates = [r.order_date for r in got]
    assert dates == sorted((d for d in dates if d), reverse=True) + [None] * dates.count(None)
    same_rows(got, duck(odd, reports.ORDER_DETAILS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lookups_by_user_and_date_read_few_files(spark, scale, tmp_path):
    folder = f"{data_dir()}/{scale}"
    same_rows(layout.orders_by_user_or_date(spark, folder, out_dir=str(tmp_path / "o")).collect(),
              duck(folder, layout.ORDERS_BY_USER_OR_DATE_SQL))
    # For each file, the least and greatest user and date that its statistics tell a reader.
    spans = []
    for path in (tmp_path / "o" / "shop_orders_by_user_and_date").glob("*.parquet"):
        group = pq.read_metadata(path).row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        spans.append([(c.min, c.max) if c.has_min_max else None for c in (columns["user_id"], columns["order_date"])])
    june, july = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    by_user = [user[0] <= 5 for user, _ in spans]
    by_date = [date is not None and date[0] < july and date[1] >= june for _, date in spans]
    for read in (by_user, by_date, [a and b for a, b in zip(by_user, by_date)]):
        assert sum(read) < len(spans) / 4


def test_orders_without_dates_or_rows(spark, make_shop, tmp_path):
    orders = [(1, 1, None, 5, "Pending"), (2, 1, dt.datetime(2024, 6, 30), 5, None), (3, 9, None, 5, "Pending")]
    for number, rows in enumerate((orders, [])):
        folder = make_shop(shop_orders=rows)
        same_rows(layout.orders_by_user_or_date(spark, folder, out_dir=str(tmp_path / f"o{number}")).collect(),
                  duck(folder, layout.ORDERS_BY_USER_OR_DATE_SQL))


def test_login_lookup_skips_parts_that_cannot_hold_a_value(spark, tmp_path):
    """Made-up names in random order, so that the least and greatest name of a part rule nothing out."""
    accounts = spark.range(40000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("username")).repartition(1)
    stored = layout.write_with_filters(accounts, Output(spark, "t", str(tmp_path)), "accounts", ["username"], part_bytes=1 << 18)
    names = [r.username for r in accounts.filter("id in (7, 30000)").collect()] + ["nobody"]
    found = layout.rows_with_values(stored, "username", spark.createDataFrame([(n,) for n in names], "name string"))
    assert {r["id"] for r in found.collect()} == {7, 30000}
    plan = found._jdf.queryExecution().executedPlan()
    read = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert 2 <= read < 40000 / 2
    spread = spark.range(layout.FEW_VALUES * 2).select(F.sha2(F.col("id").cast("string"), 256))
    assert layout.rows_with_values(stored, "username", spread).count() == layout.FEW_VALUES * 2


@pytest.mark.parametrize("few", [layout.FEW_VALUES, 1])
def test_accounts_found_by_login(spark, odd, tmp_path, monkeypatch, few):
    monkeypatch.setattr(layout, "FEW_VALUES", few)
    same_rows(layout.find_accounts_by_login(spark, odd, out_dir=str(tmp_path / "a")).collect(), duck(odd, layout.FIND_ACCOUNTS_BY_LOGIN_SQL))
