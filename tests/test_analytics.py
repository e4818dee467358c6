"""Analytics against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from stockroom.plans import analytics, ledger
from tests.conftest import duck
from tests.helpers import same_rows


def test_distinct_buyers_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in analytics.approx_distinct_buyers_per_category(spark, odd).collect()}
    exact = dict(duck(odd, """
        SELECT i.category_id, COUNT(DISTINCT o.user_id) FROM order_lines l
        JOIN products i ON l.item_id = i.item_id JOIN categories c ON c.category_id = i.category_id
        JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1"""))
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_two_percent(spark, odd):
    got = {r[0]: r[1:] for r in analytics.approx_order_total_quantiles(spark, odd).collect()}
    df = pd.read_parquet(odd + "/shop_orders.parquet")
    spelled = {"pending": "Pending", "shipped": "Shipped", "delivered": "Delivered", "cancelled": "Cancelled"}
    df["st"] = [spelled.get(s.strip().lower(), "Other") if s is not None else "Other" for s in df.status]
    assert set(got) == set(df.st)
    for st, g in df.groupby("st"):
        v = np.sort(g.total_amount.astype(float).values)
        for q, val in zip((0.5, 0.9, 0.99), got[st]):
            exact = v[max(math.ceil(q * len(v)), 1) - 1]
            assert abs(val - exact) <= 0.02 * abs(exact)


def test_heavy_hitters(spark, odd):
    got = {r[0]: r[1] for r in analytics.approx_top_items(spark, odd).collect()}
    rows = duck(odd, "SELECT item_id, COUNT(*), COUNT(*) / (SELECT COUNT(*) FROM order_lines) FROM order_lines GROUP BY 1")
    assert {i for i, _, s in rows if s >= 0.005} <= set(got)
    assert not {i for i, _, s in rows if s < 0.004} & set(got)
    counts = {i: n for i, n, _ in rows}
    assert all(abs(v - counts[k]) <= 0.01 * counts[k] for k, v in got.items())


def test_components_match_union_find(spark, odd):
    lines = pd.read_parquet(odd + "/order_lines.parquet")
    parent = {i: i for i in lines.item_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in lines.groupby("order_id"):
        items = list(g.item_id)
        for it in items[1:]:
            a, b = find(items[0]), find(it)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = sorted((i, min(m), len(m)) for m in groups.values() for i in m)
    assert sorted(tuple(r) for r in analytics.co_purchase_components(spark, odd).collect()) == expected


def test_components_of_a_chain(spark, make_shop):
    from decimal import Decimal
    one = Decimal("1.00")
    # Orders link 5-4, 4-3, 3-2 and 2-1: one component needing several rounds; 9 stands alone.
    lines = [(1, 1, 5, 1, one), (2, 1, 4, 1, one), (3, 2, 4, 1, one), (4, 2, 3, 1, one), (5, 3, 3, 1, one),
             (6, 3, 2, 1, one), (7, 4, 2, 1, one), (8, 4, 1, 1, one), (9, 5, 9, 1, one), (10, 5, 9, 1, one)]
    folder = make_shop(order_lines=lines)
    got = sorted(tuple(r) for r in analytics.co_purchase_components(spark, folder).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (9, 9, 1)]


def test_pairs_match_sql(spark, odd):
    got = sorted(tuple(r) for r in analytics.frequently_bought_together(spark, odd).collect())
    exact = sorted(duck(odd, """
        WITH b AS (SELECT DISTINCT order_id, item_id FROM order_lines)
        SELECT a.item_id, c.item_id, COUNT(*) FROM b a JOIN b c ON a.order_id = c.order_id AND a.item_id < c.item_id
        GROUP BY 1, 2 HAVING COUNT(*) >= 5"""))
    assert got == exact


def test_trend_matches_least_squares_with_zero_weeks(spark, odd):
    weekly = pd.DataFrame(duck(odd, """
        SELECT l.item_id, floor(datediff('day', DATE '2023-01-02', CAST(date_trunc('week', o.order_date) AS DATE)) / 7) AS x,
               SUM(quantity) AS y
        FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
        WHERE o.order_date IS NOT NULL AND (o.status IS NULL OR lower(o.status) <> 'cancelled') GROUP BY 1, 2"""),
        columns=["item", "x", "y"])
    got = {r.item_id: r for r in analytics.item_sales_trend(spark, odd).collect()}
    expected = 0
    for item, g in weekly.groupby("item"):
        if len(g) < 4:
            continue
        expected += 1
        lo, hi = int(g.x.min()), int(g.x.max())
        xs = np.arange(lo, hi + 1)
        ys = np.zeros(len(xs))
        for x, y in zip(g.x, g.y):
            ys[int(x) - lo] = float(y)
        slope, intercept = np.polyfit(xs, ys, 1)
        r = got[item]
        assert r.weeks == len(xs)
        assert math.isclose(r.slope, slope, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-9, abs_tol=1e-9)
    assert expected == len(got)


def test_forecast_has_every_product_and_follows_the_trend(spark, make_shop):
    """Made-up sales of one product that grow by one unit a month; another never sells."""
    import datetime as dt
    from decimal import Decimal
    price = Decimal("1.00")
    orders = [(m, 1, dt.datetime(2024, m, 5), price, "Delivered") for m in range(1, 13)]
    lines = [(m, m, 1, m, price) for m in range(1, 13)] + [(99, 12, 77, 5, price)]
    products = [(1, "Lamp", None, 3, price, "Small", None), (2, "Desk", None, 4, price, "Small", None)]
    got = {r.item_id: r for r in analytics.item_demand_forecast(
        spark, make_shop(products=products, shop_orders=orders, order_lines=lines)).collect()}
    assert got.keys() == {1, 2}
    assert math.isclose(got[1].forecast_units, 13) and math.isclose(got[1].recent_monthly_mean, 11)
    assert (got[2].forecast_units, got[2].recent_monthly_mean) == (0, 0)
    assert str(got[1].month) == "2025-01-01"


def test_cancellation_model_finds_a_planted_signal(spark, make_shop):
    """Made-up orders: the large ones are cancelled."""
    import datetime as dt
    from decimal import Decimal
    orders = []
    for k in range(400):
        large = k % 2 == 0
        status = ("Cancelled" if large else "Delivered") if k < 300 else "Pending"
        orders.append((k, 1, dt.datetime(2024, 1, 5), Decimal(9000 + k if large else 5 + k % 7), status))
    scored = analytics.order_cancellation_model(spark, make_shop(shop_orders=orders)).collect()
    assert len(scored) == 100 and scored[0].holdout_auc > 0.95
    assert all((r.cancel_probability > 0.5) == (r.order_id % 2 == 0) for r in scored)


@pytest.mark.parametrize("job,sql", [(analytics.abc_item_classes, analytics.ABC_ITEM_CLASSES_SQL),
                                     (analytics.buyer_retention_cohorts, analytics.BUYER_RETENTION_COHORTS_SQL),
                                     (ledger.unusual_stock_moves, ledger.UNUSUAL_STOCK_MOVES_SQL),
                                     (ledger.stock_value_history, ledger.STOCK_VALUE_HISTORY_SQL),
                                     (ledger.stock_age_layers, ledger.STOCK_AGE_LAYERS_SQL)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, small, job, sql):
    same_rows(job(spark, small).collect(), duck(small, sql))
