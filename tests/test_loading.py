"""Loading keeps sound rows only, and accounts for all others."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from stockroom.plans import loading
from stockroom.plans.loading import LOAD_ORDER, load_json_orders, load_valid_shop_tables
from stockroom.plans.quality import integrity_audit
from stockroom.sources.schemas import RELATIONAL


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_kept_tables_hold_every_rule(spark, request, sample, tmp_path):
    folder, out = request.getfixturevalue(sample), str(tmp_path / "v")
    rejected = {name: set() for name in LOAD_ORDER}
    for r in load_valid_shop_tables(spark, folder, out_dir=out).collect():
        assert r.row_key not in rejected[r.table_name]
        rejected[r.table_name].add(r.row_key)
    assert integrity_audit(spark, out).count() == 0
    for name in LOAD_ORDER:
        keys = lambda path: [str(r[0]) for r in spark.read.parquet(path).select(RELATIONAL[name].key).collect()]
        kept = keys(f"{out}/{name}")
        assert len(kept) == len(set(kept)) and not set(kept) & rejected[name]
        assert set(kept) | rejected[name] == set(keys(f"{folder}/{name}.parquet"))


def test_rejection_spreads_to_dependants(spark, make_shop, tmp_path):
    """Made-up shop: account 2 repeats a name, and with it go its order and that order's line."""
    price = Decimal("1.00")
    folder = make_shop(
        accounts=[(1, "ann", "a@x", "h", "user"), (2, "ANN", "b@x", "h", "user")],
        categories=[(1, "Books", None), (2, "books", None)],
        products=[(1, "Novel", 2, 1, price, "Small", None)],
        shop_orders=[(1, 1, None, price, "Pending"), (2, 2, None, price, "Pending")],
        order_lines=[(1, 1, 1, 1, price), (2, 2, 1, 1, price), (3, 1, 9, 1, price)])
    got = sorted(tuple(r) for r in load_valid_shop_tables(spark, folder, out_dir=str(tmp_path / "v")).collect())
    assert got == [("accounts", "2", "own"), ("categories", "2", "own"), ("order_lines", "2", "parent"),
                   ("order_lines", "3", "parent"), ("shop_orders", "2", "parent")]
    assert [r.category_id for r in spark.read.parquet(str(tmp_path / "v" / "products")).collect()] == [None]


def test_json_orders_are_resolved_or_quarantined(spark, make_shop, tmp_path):
    """Made-up feed with one good line and one line for each fault."""
    folder = make_shop(account_docs=[("a2", "ann", None, None, None, None), ("a1", "ann", None, None, None, None)],
                       product_docs=[("p1", "Lamp", None, None, None, None, None)])
    lamp = {"item_name": "Lamp", "qty": 2, "price": 1.5}
    docs = [{"_id": "1", "username": "ann", "total_amount": 3.0, "items": [lamp]}, {"_id": "2", "items": []},
            {"_id": "3", "username": "Ann"}, {"_id": "4", "username": "ann", "items": [lamp, {"qty": 1}]},
            {"_id": "5", "username": "ann", "items": [{"item_name": "lamp"}]}, {"username": "ann"}]
    feed = tmp_path / "feed.jsonl"
    feed.write_text("\n".join(map(json.dumps, docs)) + '\n{"_id": "7", "username": "ann"')
    out = str(tmp_path / "o")
    got = [(r["_id"], r.user_id, [tuple(x) for x in r["items"]]) for r in load_json_orders(spark, folder, str(feed), out_dir=out).collect()]
    assert got == [("1", "a1", [("p1", 2, Decimal("1.50"))])]
    reasons = sorted(r.reasons[0] for r in spark.read.parquet(out + "/quarantine").collect())
    assert reasons == ["item without a name", "no _id", "no username", "not valid JSON", "unknown item", "unknown username"]


def test_tables_are_dealt_out_once(spark, capsys):
    """Rows are compared, judged and split after one exchange; a key with several rows is rejected, and a missing one."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "d")], "id long, name string")
    judged = loading._judged(rows, "id", spark.createDataFrame([(3, "parent")], "id long, reason string"))
    judged.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert {tuple(r) for r in judged.collect()} == {(1, "a", None), (2, "a", "own"), (2, "b", "own"), (3, "c", "parent"), (None, "d", "own")}
