"""Generic operators on small hand-built tables (the edge cases that tell a
right implementation from a wrong one)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.operators.graph import connected_components
from stockroom.operators.changes import apply_defaults, scalar_lookup, update_first
from stockroom.operators.identity import assign_document_ids, assign_ids, highest
from stockroom.operators.lookups import embed_children, find_one, lookup_flat, lookup_nested, unwind
from stockroom.sources.schemas import ACCOUNTS, STOCK_MOVES
from stockroom.sources.tables import Shop
from tests.test_reports import seed


@pytest.fixture
def shop(spark, make_shop):
    s = Shop(spark, make_shop(**seed()))
    return {n: getattr(s, n) for n in ("accounts", "categories", "products", "shop_orders",
                                       "order_lines", "stock_moves")}


def test_defaults_fill_only_omitted_columns(spark):
    # Made-up sign-ups: one omits the role, one gives NULL explicitly.
    omitted = spark.createDataFrame([("c", "c@x", "h")], "username string, email string, password_hash string")
    explicit = spark.createDataFrame([("d", "d@x", "h", None)],
                                     "username string, email string, password_hash string, role string")
    assert apply_defaults(omitted, ACCOUNTS).first().role == "user"
    assert apply_defaults(explicit, ACCOUNTS).first().role is None
    moves = spark.createDataFrame([(1, 1, 5, "Restock")], "item_id long, user_id long, change_amount int, change_type string")
    assert apply_defaults(moves, STOCK_MOVES, "2024-01-02 00:00:00").first().log_date == dt.datetime(2024, 1, 2)


def test_scalar_lookup(spark, shop):
    users = shop["accounts"]
    assert scalar_lookup(users, F.col("username") == "admin", "user_id") == 1
    assert scalar_lookup(users, F.col("username") == "nobody", "user_id") is None
    with pytest.raises(ValueError):
        scalar_lookup(users, F.col("role") == "user", "user_id")


def h(n):
    return format(n, "024x")


def test_update_first_changes_only_the_lowest_id(spark):
    docs = spark.createDataFrame([(h(1), h(7), "Pending", 5), (h(2), h(7), "Pending", None), (h(3), h(8), "Pending", 1)],
                                 "_id string, user_id string, status string, quantity int")
    shipped = update_first(docs, F.col("user_id") == h(7), {"status": F.lit("Shipped")})
    assert [r.status for r in shipped.orderBy("_id").collect()] == ["Shipped", "Pending", "Pending"]
    per_user = update_first(docs, F.lit(True), {"status": F.lit("Shipped")}, per="user_id")
    assert [r.status for r in per_user.orderBy("_id").collect()] == ["Shipped", "Pending", "Shipped"]
    restocked = update_first(docs, F.col("_id") == h(2), {"quantity": F.coalesce(F.col("quantity"), F.lit(0)) + 50})
    assert [r.quantity for r in restocked.orderBy("_id").collect()] == [5, 50, 1]


def test_find_one_and_lookups(spark):
    orders = spark.createDataFrame([(h(2), h(9)), (h(1), h(5)), (h(3), None)], "_id string, user_id string")
    users = spark.createDataFrame([(h(5), "ann")], "_id string, username string")
    assert find_one(orders, F.col("user_id").isNotNull()).first()["_id"] == h(1)
    nested = {r["_id"]: r["user"] for r in lookup_nested(orders, users, "user_id", "_id", "user").collect()}
    assert nested == {h(1): [(h(5), "ann")], h(2): [], h(3): []}
    flat = lookup_flat(orders, users, "user_id", "_id", {"username": "username"}).collect()
    assert [(r["_id"], r.username) for r in flat] == [(h(1), "ann")]
    # Nesting then unwinding equals the flat lookup.
    unwound = unwind(lookup_nested(orders, users, "user_id", "_id", "user"), "user").collect()
    assert [(r["_id"], r.user.username) for r in unwound] == [(h(1), "ann")]


def test_embed_then_unwind_returns_the_lines(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    lines = spark.createDataFrame([(12, 1, 7, 1), (11, 1, 8, 2), (13, 3, 9, 1)],
                                  "order_item_id long, order_id long, item_id long, quantity int")
    docs = embed_children(orders, lines, "order_id", "items", "order_item_id",
                          {"item_id": "item_id", "qty": "quantity"})
    got = {r.order_id: [(e.item_id, e.qty) for e in r["items"]] for r in docs.collect()}
    assert got == {1: [(8, 2), (7, 1)], 2: []}
    assert unwind(docs, "items").count() == 2


def test_ids_continue_and_ignore_partitioning(spark):
    rows = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("line_no"))
    existing = spark.createDataFrame([(h(41),), (h(7),)], "_id string")
    for parts in (1, 7):
        ids = assign_document_ids(rows.repartition(parts), ["line_no"], existing)
        got = sorted((r.line_no, int(r["_id"], 16)) for r in ids.collect())
        assert got == [(i, 42 + i) for i in range(1000)]
    numbered = assign_ids(rows, ["line_no"], "log_id", highest(spark.createDataFrame([(10,)], "log_id long"), "log_id"))
    assert sorted(r.log_id for r in numbered.collect()) == list(range(11, 1011))


def test_components_of_chains_that_take_many_steps(spark):
    chain = spark.range(3000).selectExpr("id - id % 1000 + (id * 7) % 1000 as a", "id - id % 1000 + (id * 7 + 7) % 1000 as b")
    got = {(r.component, r["count"]) for r in connected_components(chain, "a", "b").groupBy("component").count().collect()}
    assert got == {(0, 1000), (1000, 1000), (2000, 1000)}
