"""Set-based changes: the relational golden scenario and referential edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.operators.changes import RestrictViolation, apply_delete, plan_delete
from stockroom.plans import changes
from stockroom.sources.tables import Shop
from tests.conftest import duck
from tests.helpers import same_rows
from tests.test_reports import T0, seed

SQL_CASES = [
    (changes.delete_users_cascade, changes.DELETE_USERS_CASCADE_SQL),
    (changes.delete_restrict_check, changes.DELETE_RESTRICT_CHECK_SQL),
    (changes.delete_categories_set_null, changes.DELETE_CATEGORIES_SET_NULL_SQL),
    (changes.archive_old_moves, changes.ARCHIVE_OLD_MOVES_SQL),
    (changes.deliver_orders, changes.DELIVER_ORDERS_SQL),
    (changes.reset_item_stock, changes.RESET_ITEM_STOCK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_change_matches_sql_on_odd_rows(spark, odd, job, sql, tmp_path):
    same_rows(job(spark, odd, out_dir=str(tmp_path / "out")).collect(), duck(odd, sql))


def test_deliver_books_one_sale_per_line(spark, make_shop, tmp_path):
    s = seed()
    s["shop_orders"][0] = (1, 2, T0, Decimal("350000.00"), "Shipped")
    s["order_lines"].append((3, 1, 99, 1, Decimal("1.00")))       # product 99 does not exist
    folder = make_shop(**s)
    out = str(tmp_path / "d")
    new = sorted(tuple(r) for r in changes.deliver_orders(spark, folder, now="2024-01-02 00:00:00", out_dir=out).collect())
    t1 = dt.datetime(2024, 1, 2)
    assert new == [(6, 1, 1, -1, "Sale", t1, "Order 1 delivered"), (7, 2, 1, -2, "Sale", t1, "Order 2 delivered")]
    orders = {r.order_id: r.status for r in spark.read.parquet(out + "/shop_orders").collect()}
    assert orders == {1: "Delivered", 2: "Delivered"}
    assert [r.item_id for r in spark.read.parquet(out + "/skipped_lines").collect()] == [99]
    assert spark.read.parquet(out + "/stock_moves_appended").count() == 2


def test_cancel_stale_orders_folds_case_and_accents(spark, make_shop, tmp_path):
    old, new = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)
    orders = [(1, 1, old, Decimal("1.00"), "pending"), (2, 1, old, Decimal("1.00"), "Pénding"),
              (3, 1, old, Decimal("1.00"), " Pending"), (4, 1, new, Decimal("1.00"), "Pending"),
              (5, 1, None, Decimal("1.00"), "Pending"), (6, 1, old, Decimal("1.00"), None)]
    folder = make_shop(shop_orders=orders)
    got = {r.order_id: r.status for r in changes.cancel_stale_orders(spark, folder, out_dir=str(tmp_path / "c")).collect()}
    assert got == {1: "Cancelled", 2: "Cancelled", 3: " Pending", 4: "Pending", 5: "Pending", 6: None}


def test_delete_keeps_rows_whose_condition_is_unknown(spark, make_shop, tmp_path):
    moves = [(1, 1, 1, -1, "Damage", None, None), (2, 1, 1, -1, "DAMAGE", None, None),
             (3, 1, 1, -1, None, None, None), (4, 1, 1, 1, "Restock", None, None)]
    folder = make_shop(stock_moves=moves)
    kept = sorted(r.log_id for r in changes.delete_damage_moves(spark, folder, out_dir=str(tmp_path / "x")).collect())
    assert kept == [3, 4]


def test_unknown_username_deletes_nothing(spark, make_shop, tmp_path):
    folder = make_shop(**seed())
    report = changes.delete_orders_of_username(spark, folder, username="nobody", out_dir=str(tmp_path / "u"))
    assert report.count() == 0
    assert spark.read.parquet(str(tmp_path / "u" / "shop_orders")).count() == 2


def test_ambiguous_username_fails(spark, make_shop, tmp_path):
    s = seed()
    s["accounts"].append((4, "Buyer_A", "x@example.com", "h", "user"))
    folder = make_shop(**s)
    with pytest.raises(ValueError):
        changes.delete_orders_of_username(spark, folder, username="buyer_a", out_dir=str(tmp_path / "v"))


def test_cascade_restrict_and_set_null(spark, make_shop):
    folder = make_shop(**seed())
    shop = Shop(spark, folder)
    tables = {n: getattr(shop, n) for n in ("accounts", "categories", "products", "shop_orders",
                                             "order_lines", "stock_moves")}
    # buyer_b has no ledger rows: user 3, order 2 and line 2 go.
    plan = plan_delete(tables, "accounts", spark.createDataFrame([(3,)], "user_id long"))
    new = apply_delete(plan)
    assert [r.order_id for r in new["shop_orders"].collect()] == [1]
    assert [r.order_item_id for r in new["order_lines"].collect()] == [1]
    # buyer_a recorded ledger rows: the whole delete is refused.
    both = spark.createDataFrame([(2,), (3,)], "user_id long")
    with pytest.raises(RestrictViolation) as err:
        apply_delete(plan_delete(tables, "accounts", both))
    assert sorted(r.log_id for r in err.value.blocking.collect()) == [4, 5]
    # Deleting a category keeps its products, without a category.
    new = apply_delete(plan_delete(tables, "categories", spark.createDataFrame([(2,)], "category_id long")))
    assert {r.item_id: r.category_id for r in new["products"].collect()} == {1: 1, 2: None, 3: 3}


def test_reset_item_stock(spark, make_shop, tmp_path):
    s = seed()
    s["products"][0] = (1, "Smartphone", 1, -3, Decimal("350000.00"), "Medium", None)
    folder = make_shop(**s)
    out = str(tmp_path / "r")
    assert [tuple(r) for r in changes.reset_item_stock(spark, folder, out_dir=out).collect()] == [(1, "Smartphone", 0, 2)]
    assert sorted(r.log_id for r in spark.read.parquet(out + "/stock_moves").collect()) == [2, 3, 5]
    assert spark.read.parquet(out + "/ledger_sequence").collect()[0][0] == 5


def test_merge_duplicate_categories(spark, make_shop, tmp_path):
    cats = [(1, "Café Supplies", None), (2, "cafe supplies", None), (3, "CAFE SUPPLIES ", None), (4, "Books", None)]
    products = [(1, "a", 2, 1, Decimal("1.00"), "Small", None), (2, "b", 2, 1, Decimal("1.00"), "Small", None),
                (3, "c", 3, 1, Decimal("1.00"), "Small", None)]
    folder = make_shop(categories=cats, products=products)
    out = str(tmp_path / "m")
    got = [tuple(r) for r in changes.merge_duplicate_categories(spark, folder, out_dir=out).collect()]
    assert got == [(2, "cafe supplies", 1, 2)]
    assert {r.item_id: r.category_id for r in spark.read.parquet(out + "/products").collect()} == {1: 1, 2: 1, 3: 3}


def test_archive_rerun_archives_nothing_twice(spark, odd, tmp_path):
    out = str(tmp_path / "a")
    first = sorted(tuple(r) for r in changes.archive_old_moves(spark, odd, out_dir=out).collect())
    again = sorted(tuple(r) for r in changes.archive_old_moves(spark, odd, out_dir=out).collect())
    assert first == again
    archived = spark.read.parquet(out + "/archive").count()
    live = spark.read.parquet(out + "/stock_moves").count()
    assert archived + live == spark.read.parquet(odd + "/stock_moves.parquet").count()


def test_delete_orders_of_a_user_cascades_to_lines(spark, make_shop, tmp_path):
    folder = make_shop(**seed())
    out = str(tmp_path / "d")
    report = sorted(tuple(r) for r in changes.delete_orders_of_username(
        spark, folder, username="BUYER_Á", out_dir=out).collect())
    assert report == [("order_lines", "1"), ("shop_orders", "1")]
    assert [r.order_id for r in spark.read.parquet(out + "/shop_orders").collect()] == [2]
    assert [r.order_item_id for r in spark.read.parquet(out + "/order_lines").collect()] == [2]


def test_late_rows_join_their_month_in_the_archive(spark, make_shop, tmp_path):
    december = dt.datetime(2023, 12, 5)
    moves = [(k, 1, 1, k, "Sale", december, None) for k in range(1, 6)] + [(6, 1, 1, 6, "Sale", dt.datetime(2024, 5, 1), None)]
    archive = str(tmp_path / "archive")

    def run(rows, out):
        changes.archive_old_moves(spark, make_shop(stock_moves=rows), out_dir=str(tmp_path / out), archive_dir=archive)
        return sorted(r.log_id for r in spark.read.parquet(archive).collect())

    late = [moves[-1], (7, 1, 1, 7, "Sale", december, None)]
    assert run(moves, "a") == [1, 2, 3, 4, 5]
    assert run(late, "b") == run(late, "b") == run(moves, "a") == [1, 2, 3, 4, 5, 7]


def test_archive_run_finishes_after_a_stop_and_a_late_row(spark, make_shop, tmp_path, monkeypatch):
    december = dt.datetime(2023, 12, 5)
    moves = [(k // 2, 1, 1, 1, "Sale", december, None) for k in range(10)] + [(6, 1, 1, 6, "Sale", dt.datetime(2024, 5, 1), None)]
    out = tmp_path / "a"

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(changes, "_keep_sequence", stop)
        with pytest.raises(KeyboardInterrupt):
            changes.archive_old_moves(spark, make_shop(stock_moves=moves), out_dir=str(out))
    assert (out / "archive").exists() and not (out / "stock_moves").exists()
    moves += [(7, 1, 1, 7, "Sale", december, None), moves[0]]
    report = changes.archive_old_moves(spark, make_shop(stock_moves=moves), out_dir=str(out)).collect()
    assert [(r.archived_rows, r.units) for r in report] == [(12, 18)]
    ids = [r.log_id for part in ("archive", "stock_moves") for r in spark.read.parquet(str(out / part)).collect()]
    assert sorted(ids) == sorted(m[0] for m in moves)


def test_deleted_ledger_ids_are_never_issued_again(spark, make_shop, tmp_path):
    s = seed()
    s["products"][1] = (2, "Jeans", 2, -1, Decimal("25000.00"), "Medium", None)
    folder, out = make_shop(**s), str(tmp_path / "r")
    top = max(m[0] for m in s["stock_moves"])
    s["stock_moves"][-1] = (top, 2, *s["stock_moves"][-1][2:])
    changes.reset_item_stock(spark, make_shop(**s), out_dir=out)
    assert top not in {r.log_id for r in Shop(spark, [out, folder]).stock_moves.collect()}
    booked = changes.deliver_orders(spark, [out, folder], out_dir=str(tmp_path / "d"))
    assert min(r.log_id for r in booked.collect()) == top + 1


def test_reports_read_what_jobs_wrote(spark, make_shop, tmp_path):
    from stockroom.plans import reports
    s = seed()
    s["shop_orders"][0] = (1, 2, dt.datetime(2023, 5, 1), Decimal("350000.00"), "Pending")
    folder, a, b = make_shop(**s), str(tmp_path / "a"), str(tmp_path / "b")
    changes.cancel_stale_orders(spark, folder, out_dir=a)
    changes.deliver_orders(spark, [a, folder], out_dir=b)
    assert {r.order_id: r.status for r in reports.orders_with_users(spark, [b, a, folder]).collect()} == {1: "Cancelled", 2: "Delivered"}
    assert reports.order_details(spark, [b, a, folder]).count() == 2
    assert Shop(spark, [b, a, folder]).stock_moves.count() == len(s["stock_moves"]) + 1


def test_daily_run_issues_each_id_once(spark, odd, tmp_path):
    from stockroom.plans.daily import daily_shop_run
    out = str(tmp_path / "run")
    audit = daily_shop_run(spark, odd, out_dir=out).collect()
    assert audit and {r[0] for r in spark.read.parquet(out + "/order_details").select("order_id").collect()}
    old = {r.log_id for r in spark.read.parquet(odd + "/stock_moves.parquet").collect()}
    new = [r.log_id for job in ("deliver_orders", "ingest_move_batch")
           for r in spark.read.parquet(f"{out}/{job}/stock_moves_appended").collect()]
    assert new and len(set(new)) == len(new) and not old & set(new)
    dates = [r.log_date for r in audit]
    assert dates == sorted((d for d in dates if d), reverse=True) + [None] * dates.count(None)


def test_few_deleted_keys_leave_the_tables_where_they_lie(spark, small):
    """The rows of a table aren't dealt out to find a few of them."""
    from stockroom.sources.tables import load_table
    tables = {name: load_table(spark, small, name) for name in ("shop_orders", "order_lines", "products")}
    order = tables["order_lines"].first().order_id
    plan = plan_delete(tables, "shop_orders", spark.createDataFrame([(order,), (order,), (None,)], "order_id long"))
    for name, rows in apply_delete(plan).items():
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        kept = tables[name].filter(f"order_id != {order}") if name != "products" else tables[name]
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, kept.collect()))


def test_lines_are_collected_once_for_all_outputs(spark, small, tmp_path, monkeypatch):
    """Delivered order lines, and checked ledger lines, are stored before they are split."""
    from stockroom.plans import ingest
    for job, module in ((changes.deliver_orders, changes), (ingest.ingest_move_batch, ingest)):
        kept, store = [], module.stored
        monkeypatch.setattr(module, "stored", lambda df, name, store=store, kept=kept: kept.append(name) or store(df, name))
        job(spark, small, out_dir=str(tmp_path / job.__name__))
        assert len(kept) == 1
