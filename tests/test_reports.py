"""Relational reports against their reference SQL, on generated and odd samples,
plus the hand-traced golden scenario of a three-item shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.plans import reports
from tests.conftest import duck
from tests.helpers import same_rows

CASES = [
    (reports.orders_with_users, reports.ORDERS_WITH_USERS_SQL),
    (reports.items_with_categories, reports.ITEMS_WITH_CATEGORIES_SQL),
    (reports.order_details, reports.ORDER_DETAILS_SQL),
    (reports.inventory_audit, reports.INVENTORY_AUDIT_SQL),
    (reports.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (reports.top_items_per_category, reports.TOP_ITEMS_PER_CATEGORY_SQL),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.monthly_category_revenue, reports.MONTHLY_CATEGORY_REVENUE_SQL),
    (reports.low_stock_alert, reports.LOW_STOCK_ALERT_SQL),
    (reports.inventory_valuation, reports.INVENTORY_VALUATION_SQL),
    (reports.item_price_realization, reports.ITEM_PRICE_REALIZATION_SQL),
    (reports.order_total_mismatch, reports.ORDER_TOTAL_MISMATCH_SQL),
    (reports.item_days_of_cover, reports.ITEM_DAYS_OF_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small, job, sql):
    same_rows(job(spark, small).collect(), duck(small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    same_rows(job(spark, odd).collect(), duck(odd, sql))


def test_sorted_reports_keep_their_order(spark, small):
    got = [tuple(r) for r in reports.inventory_audit(spark, small).collect()]
    keys = [(r[6] is None, -(r[6].timestamp()) if r[6] else 0, r[0]) for r in got]
    assert keys == sorted(keys)


T0 = dt.datetime(2024, 1, 1)


def seed():
    """A three-item shop: two orders, five ledger rows (names made up for the test)."""
    return dict(
        accounts=[(1, "admin", "admin@example.com", "h1", "admin"), (2, "buyer_a", "buyer_a@example.com", "h2", "user"),
                  (3, "buyer_b", "buyer_b@example.com", "h3", "user")],
        categories=[(1, "Electronics", None), (2, "Clothing", None), (3, "Books", None)],
        products=[(1, "Smartphone", 1, 50, Decimal("350000.00"), "Medium", None),
                  (2, "Jeans", 2, 100, Decimal("25000.00"), "Large", None),
                  (3, "Novel", 3, 200, Decimal("8500.00"), "Small", None)],
        shop_orders=[(1, 2, T0, Decimal("350000.00"), "Pending"), (2, 3, T0, Decimal("50000.00"), "Shipped")],
        order_lines=[(1, 1, 1, 1, Decimal("350000.00")), (2, 2, 2, 2, Decimal("25000.00"))],
        stock_moves=[(1, 1, 1, 50, "Restock", T0, "opening"), (2, 2, 1, 100, "Restock", T0, "opening"),
                     (3, 3, 1, 200, "Restock", T0, "opening"), (4, 1, 2, -1, "Sale", T0, "sold"),
                     (5, 2, 2, -2, "Sale", T0, "sold")],
    )


def test_golden_reports(spark, make_shop):
    folder = make_shop(**seed())
    assert sorted(map(tuple, reports.orders_with_users(spark, folder).collect())) == [
        (1, "buyer_a", "buyer_a@example.com", T0, Decimal("350000.00"), "Pending"),
        (2, "buyer_b", "buyer_b@example.com", T0, Decimal("50000.00"), "Shipped")]
    # Lines, not units; the line's price; no row for a category without sales.
    assert sorted(map(tuple, reports.sales_by_category(spark, folder).collect())) == [
        ("Clothing", 1, Decimal("50000.00")), ("Electronics", 1, Decimal("350000.00"))]


def test_sales_ignore_order_status_and_catalog_price(spark, make_shop):
    s = seed()
    s["shop_orders"][1] = (2, 3, T0, Decimal("50000.00"), "Cancelled")
    s["products"][1] = (2, "Jeans", 2, 100, Decimal("1.00"), "Large", None)
    folder = make_shop(**s)
    assert sorted(map(tuple, reports.sales_by_category(spark, folder).collect())) == [
        ("Clothing", 1, Decimal("50000.00")), ("Electronics", 1, Decimal("350000.00"))]


def test_uncategorized_items_leave_category_reports(spark, make_shop):
    s = seed()
    s["products"][1] = (2, "Jeans", None, 100, Decimal("25000.00"), "Large", None)
    folder = make_shop(**s)
    names = {r.item_name for r in reports.items_with_categories(spark, folder).collect()}
    assert names == {"Smartphone", "Novel"}
    valuation = {r.category_id: r.items for r in reports.inventory_valuation(spark, folder).collect()}
    assert valuation[None] == 1


@pytest.mark.parametrize("report", [reports.inventory_audit, reports.order_details])
def test_rows_of_one_user_or_item_are_not_sorted_to_join_them(spark, small, capsys, report):
    report(spark, small).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [user_id" in line or "Join [item_id" in line]
    assert len(joins) == 2 and all("ShuffledHashJoin" in line for line in joins)
