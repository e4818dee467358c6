"""A refreshed sales report equals one computed anew."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.plans import daily, refresh, reports
from stockroom.sources.schemas import RELATIONAL
from tests.conftest import write_table
from tests.helpers import same_rows


def refreshed(spark, before, after, tmp_path):
    refresh.save_category_sales(spark, before, str(tmp_path / "saved"))
    changed = refresh.write_changes(spark, before, after, str(tmp_path / "changes"))
    return refresh.refresh_category_sales(spark, str(tmp_path / "saved"), before, changed, after, str(tmp_path / "new"))


def same_report(spark, got, folder):
    same_rows(got.select("category_name", "lines", "revenue").collect(), reports.sales_by_category(spark, folder).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_random_changes(spark, make_shop, tmp_path, seed):
    """Made-up rows, some repeated, some pointing nowhere; each version changes a part of them."""
    rng = random.Random(seed)
    price = lambda: Decimal(rng.randrange(1, 999)) / 100
    tables = {
        "categories": [(i, f"category {i}", None) for i in range(6)],
        "products": [(i, f"item {i}", rng.choice([None, *range(8)]), 1, price(), None, None) for i in range(30)],
        "order_lines": [(i, i // 3, rng.choice([1, 1, rng.randrange(33)]), rng.randrange(-1, 9), price()) for i in range(200)],
    }
    tables["order_lines"] += tables["order_lines"][:20]
    before = make_shop(**tables)
    versions = [before]
    for step in range(2):
        tables["categories"] = [(i, rng.choice([name, f"renamed {i}"]), d) for i, name, d in tables["categories"] if rng.random() < 0.8]
        tables["products"] = [(i, n, rng.choice([c, c, rng.randrange(8)]), *rest) for i, n, c, *rest in tables["products"]]
        tables["order_lines"] = ([r for r in tables["order_lines"] if rng.random() < 0.9]
                                 + [(1000 * step + i, 1, rng.randrange(33), 2, price()) for i in range(500, 530)])
        folder = tmp_path / f"version{step}"
        folder.mkdir()
        for name, rows in tables.items():
            write_table(str(folder / f"{name}.parquet"), RELATIONAL[name].schema, rows)
        versions.insert(0, str(folder))
    same_report(spark, refreshed(spark, before, versions, tmp_path), versions)


def test_after_the_daily_run(spark, small, tmp_path):
    daily.daily_shop_run(spark, small, str(tmp_path / "run"))
    versions = [str(tmp_path / "run" / c.__name__) for c in reversed(daily.CHANGES)] + [small]
    same_report(spark, refreshed(spark, small, versions, tmp_path), versions)


def test_refreshed_report_can_be_refreshed(spark, small, tmp_path):
    got = refresh.refresh_sales_by_category(spark, small, str(tmp_path / "job"))
    assert got.dtypes == [("category_id", "bigint"), ("category_name", "string"), ("lines_before", "bigint"),
                          ("revenue_before", "decimal(38,2)"), ("lines_after", "bigint"), ("revenue_after", "decimal(38,2)")]
    changes = [c.__name__ for c in (refresh.changes.delete_orders_of_username, refresh.changes.merge_duplicate_categories,
                                    refresh.changes.delete_categories_set_null)]
    versions = [str(tmp_path / "job" / c) for c in reversed(changes)] + [small]
    after = got.filter("lines_after > 0").select("category_name", "lines_after", "revenue_after")
    same_rows(after.collect(), reports.sales_by_category(spark, versions).collect())
    before = got.filter("lines_before > 0").select("category_name", "lines_before", "revenue_before")
    same_rows(before.collect(), reports.sales_by_category(spark, small).collect())
    # Back to the first version, from what the job saved.
    changed = refresh.write_changes(spark, versions, small, str(tmp_path / "back"))
    assert changed["categories"].filter(F.col("weight") > 0).count()
    again = refresh.refresh_category_sales(spark, str(tmp_path / "job" / "after"), versions, changed, small, str(tmp_path / "again"))
    same_report(spark, again, small)
