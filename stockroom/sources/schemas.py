"""Declared schemas and rules of the shop.

Each relational table lists its columns and types, its generated primary key
(always the first column), required columns, unique columns, allowed values,
length limits and foreign keys.  The checks, loaders and referential deletes
are all driven from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Allowed values of the four enumerated columns, in their canonical spelling.
ROLES = ("admin", "user")
SIZES = ("Small", "Medium", "Large")
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
CHANGE_TYPES = ("Restock", "Sale", "Correction", "Damage")

# Upper bound, in UTF-8 bytes, of a free-text column.
TEXT_BYTES = 65535


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    domains: dict = field(default_factory=dict)
    char_limits: dict = field(default_factory=dict)
    byte_limits: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


CATEGORIES = TableSpec(
    "categories",
    (("category_id", T.LongType()), ("category_name", T.StringType()),
     ("description", T.StringType())),
    required=("category_name",),
    unique=("category_name",),
    char_limits={"category_name": 100},
    byte_limits={"description": TEXT_BYTES},
)

ACCOUNTS = TableSpec(
    "accounts",
    (("user_id", T.LongType()), ("username", T.StringType()), ("email", T.StringType()),
     ("password_hash", T.StringType()), ("role", T.StringType())),
    required=("username", "email", "password_hash", "role"),
    unique=("username", "email"),
    domains={"role": ROLES},
    char_limits={"username": 50, "email": 100, "password_hash": 255, "role": 20},
    defaults={"role": "user"},
)

PRODUCTS = TableSpec(
    "products",
    (("item_id", T.LongType()), ("item_name", T.StringType()), ("category_id", T.LongType()),
     ("quantity", T.IntegerType()), ("price", MONEY), ("size", T.StringType()),
     ("description", T.StringType())),
    required=("item_name", "quantity", "price", "size"),
    unique=("item_name",),
    domains={"size": SIZES},
    char_limits={"item_name": 100, "size": 10},
    byte_limits={"description": TEXT_BYTES},
    foreign_keys=(ForeignKey("category_id", "categories", "category_id", "set_null"),),
    defaults={"quantity": 0},
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    (("order_id", T.LongType()), ("user_id", T.LongType()), ("order_date", T.TimestampNTZType()),
     ("total_amount", MONEY), ("status", T.StringType())),
    required=("user_id", "total_amount", "status"),
    domains={"status": ORDER_STATUSES},
    char_limits={"status": 20},
    foreign_keys=(ForeignKey("user_id", "accounts", "user_id", "cascade"),),
    defaults={"status": "Pending"},
)

ORDER_LINES = TableSpec(
    "order_lines",
    (("order_item_id", T.LongType()), ("order_id", T.LongType()), ("item_id", T.LongType()),
     ("quantity", T.IntegerType()), ("price", MONEY)),
    required=("order_id", "item_id", "quantity", "price"),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id", "cascade"),
                  ForeignKey("item_id", "products", "item_id", "cascade")),
)

STOCK_MOVES = TableSpec(
    "stock_moves",
    (("log_id", T.LongType()), ("item_id", T.LongType()), ("user_id", T.LongType()),
     ("change_amount", T.IntegerType()), ("change_type", T.StringType()),
     ("log_date", T.TimestampNTZType()), ("notes", T.StringType())),
    required=("item_id", "user_id", "change_amount", "change_type"),
    domains={"change_type": CHANGE_TYPES},
    char_limits={"change_type": 20},
    byte_limits={"notes": TEXT_BYTES},
    foreign_keys=(ForeignKey("item_id", "products", "item_id", "restrict"),
                  ForeignKey("user_id", "accounts", "user_id", "restrict")),
)

RELATIONAL = {s.name: s for s in
              (CATEGORIES, ACCOUNTS, PRODUCTS, SHOP_ORDERS, ORDER_LINES, STOCK_MOVES)}

# Raw batches arrive as text; only the positions are typed.
MOVE_BATCH = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("batch_no", T.LongType()),
    T.StructField("item_name", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("change_amount", T.StringType()), T.StructField("change_type", T.StringType()),
    T.StructField("log_date", T.StringType()), T.StructField("notes", T.StringType()),
])
ACCOUNT_BATCH = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("batch_no", T.LongType()),
    T.StructField("username", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("password_hash", T.StringType()), T.StructField("role", T.StringType()),
])

# Document collections: every field but _id may be missing.
ORDER_LINE_DOC = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("qty", T.IntegerType()),
    T.StructField("price", MONEY),
])
ACCOUNT_DOCS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("password_hash", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("created_at", T.TimestampType()),
])
PRODUCT_DOCS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("item_name", T.StringType()),
    T.StructField("category_id", T.StringType()), T.StructField("price", MONEY),
    T.StructField("size", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("description", T.StringType()),
])
ORDER_DOCS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("order_date", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("items", T.ArrayType(ORDER_LINE_DOC)),
])
MOVE_DOCS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("change_amount", T.IntegerType()),
    T.StructField("change_type", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

DOCUMENTS = {"account_docs": ACCOUNT_DOCS, "product_docs": PRODUCT_DOCS,
             "order_docs": ORDER_DOCS, "move_docs": MOVE_DOCS}
BATCHES = {"move_batch": MOVE_BATCH, "account_batch": ACCOUNT_BATCH}
