"""Ledger cleaning and ledger reports."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.plans import ledger
from tests.conftest import duck
from tests.helpers import same_rows

SQL_CASES = [
    (ledger.stock_reconciliation, ledger.STOCK_RECONCILIATION_SQL),
    (ledger.running_stock_balance, ledger.RUNNING_STOCK_BALANCE_SQL),
    (ledger.daily_item_movements, ledger.DAILY_ITEM_MOVEMENTS_SQL),
    (ledger.staff_activity_summary, ledger.STAFF_ACTIVITY_SUMMARY_SQL),
    (ledger.sales_ledger_reconciliation, ledger.SALES_LEDGER_RECONCILIATION_SQL),
    (ledger.restock_before_each_sale, ledger.RESTOCK_BEFORE_EACH_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_ledger_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    same_rows(job(spark, odd).collect(), duck(odd, sql))


D = dt.datetime(2024, 3, 1, 12, 0, 0)
MOVES = [
    (1, 1, 1, 5, "Restock", D, "a"),
    (1, 1, 1, 5, "Restock", D, "a"),          # exact copy: kept once
    (2, 1, 1, -1, "Sale", D, None),
    (2, 1, 1, -2, "Sale", D, None),           # same id, other amount: quarantined
    (3, 1, 2, 1, None, None, None),           # NULLs compare equal inside a copy
    (3, 1, 2, 1, None, None, None),
    (4, 2, 2, 7, " sale", D, "x"),
]


def test_dedupe_laws(spark, make_shop, tmp_path):
    folder = make_shop(stock_moves=MOVES)
    clean = ledger.dedupe_stock_moves(spark, folder, out_dir=str(tmp_path / "d"))
    got = sorted(tuple(r) for r in clean.collect())
    assert [r[0] for r in got] == [1, 3, 4]
    assert set(got) <= set(MOVES)
    quarantine = spark.read.parquet(str(tmp_path / "d" / "quarantine"))
    assert sorted(r.change_amount for r in quarantine.collect()) == [-2, -1]
    # Running the job on its own output changes nothing.
    again = make_shop(stock_moves=got)
    assert sorted(tuple(r) for r in ledger.dedupe_stock_moves(spark, again, out_dir=str(tmp_path / "e")).collect()) == got


def test_running_balance_splits_hot_items(spark, make_shop):
    # One hot item with many rows, late arrivals placed by time.
    moves = [(i, 1, 1, 1 if i % 3 else -1, "Sale", D + dt.timedelta(minutes=(i * 7) % 500), None)
             for i in range(1, 400)]
    folder = make_shop(stock_moves=moves)
    got = sorted(ledger.running_stock_balance(spark, folder).collect(), key=lambda r: (r.log_date, r.log_id))
    total = 0
    for r in got:
        total += r.change_amount
        assert r.balance == total
    assert got[-1].balance == sum(m[3] for m in moves)


def test_booking_notes(spark):
    df = spark.createDataFrame([("Order 12 delivered",), ("Sold via order 7",), ("Order 012 delivered",),
                                ("order 12 delivered",), ("Order 12 delivered ",), (None,),
                                ("Order 123456789012345678901 delivered",)], "notes string")
    got = [r.o for r in df.select(ledger.booked_order().alias("o")).collect()]
    assert got == [12, 7, None, None, None, None, None]


def test_usual_sizes_go_to_the_ledger(spark, small, capsys):
    """The ledger isn't dealt out by its few change types, however large it is."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ledger.unusual_stock_moves(spark, small).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "BroadcastHashJoin [change_type" in joins[0]
