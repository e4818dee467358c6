"""Loading raw tables and feeds so that only sound rows get in, with the others set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.text import folded
from stockroom.operators.checks import check_domain, check_not_null, check_type_bounds
from stockroom.session import ensure_checkpoint_dir, stored
from stockroom.sources.schemas import MONEY, ORDER_DOCS, RELATIONAL, TableSpec
from stockroom.sources.tables import Shop
from stockroom.sources.warehouse import Output

# Parents come before the tables that refer to them.
LOAD_ORDER = ("categories", "accounts", "products", "shop_orders", "order_lines", "stock_moves")

JSON_ORDER = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("order_date", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("item_name", T.StringType()), T.StructField("qty", T.IntegerType()), T.StructField("price", MONEY)]))),
    T.StructField("_malformed", T.StringType()),
])


def _own_faults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of rows that break a rule by themselves, or repeat a unique value of a lower key."""
    key = spec.key
    found = [bad.select(F.col("row_key").cast("long").alias(key))
             for check in (check_not_null, check_domain, check_type_bounds) if (bad := check(rows, spec)) is not None]
    for column in spec.unique:
        values = rows.filter(F.col(column).isNotNull()).select(key, folded(column).alias("value"))
        first = values.groupBy("value").agg(F.min(key).alias("first"))
        found.append(values.join(first, "value").filter(F.col(key) > F.col("first")).select(key))
    return reduce(DataFrame.union, found)


def _judged(rows: DataFrame, key: str, faults: DataFrame) -> DataFrame:
    """Every different row with the ``reason`` to reject it, if any.

    Reasons are those of ``faults`` for its key, and ``own`` if the key is
    missing or has several different rows.  Rows are dealt out by key once.
    """
    different = rows.repartition(key).dropDuplicates(rows.columns)
    variants = F.count(F.lit(1)).over(Window.partitionBy(key))
    # "own" comes before "parent".
    reasons = faults.groupBy(key).agg(F.min("reason").alias("reason"))
    return (different.withColumn("__variants", variants).join(reasons, key, "left")
            .withColumn("reason", F.when(F.col(key).isNull() | (F.col("__variants") > 1), "own").otherwise(F.col("reason")))
            .select(*rows.columns, "reason"))


def load_valid_shop_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the six tables without the rows that break a rule or depend on one that does.

    Returns one row per rejected key, with the reason ``own`` or ``parent``;
    the rejected rows themselves are written to ``quarantine_<table>``.  A
    product whose category is missing or rejected stays, without a category.
    """
    shop, out = Shop(spark, folder), Output(spark, "load_valid_shop_tables", out_dir)
    kept: dict[str, DataFrame] = {}
    reports = []
    for name in LOAD_ORDER:
        spec = RELATIONAL[name]
        rows = getattr(shop, name)
        faults = _own_faults(rows, spec).withColumn("reason", F.lit("own"))
        parents = {link: kept[link.parent].select(F.col(link.parent_column).alias(link.column)) for link in spec.foreign_keys}
        for link, known in parents.items():
            if link.on_delete != "set_null":
                orphans = rows.filter(F.col(link.column).isNotNull()).join(known.hint("shuffle_hash"), link.column, "left_anti")
                faults = faults.union(orphans.select(spec.key, F.lit("parent")))
        judged = stored(_judged(rows, spec.key, faults), "load_valid_shop_tables")
        sound, bad = judged.filter("reason is null").drop("reason"), judged.filter("reason is not null")
        for link, known in parents.items():
            if link.on_delete == "set_null":
                sound = (sound.join(known.withColumn("__known", F.lit(True)), link.column, "left")
                         .withColumn(link.column, F.when(F.col("__known"), F.col(link.column))).select(*rows.columns))
        kept[name] = out.write(sound, name)
        out.write(bad, f"quarantine_{name}")
        rejected = out.write(bad.select(spec.key, "reason").distinct(), f"rejected_{name}")
        reports.append(rejected.select(F.lit(name).alias("table_name"), F.col(spec.key).cast("string").alias("row_key"), "reason"))
    return reduce(DataFrame.union, reports)


def load_json_orders(spark: SparkSession, folder: str, feed: str, out_dir: str | None = None) -> DataFrame:
    """Order documents from the JSON Lines files at ``feed``, with names resolved to document ids.

    A name stands for the lowest ``_id`` that has exactly this name.  A line
    is rejected whole, and quarantined as received with its reasons, if it is
    not valid JSON, lacks its ``_id`` or a name, or has an unknown name.
    """
    ensure_checkpoint_dir(spark)
    shop, out = Shop(spark, folder), Output(spark, "load_json_orders", out_dir)

    def ids(documents: DataFrame, name: str, found: str) -> DataFrame:
        return documents.filter(F.col(name).isNotNull()).groupBy(name).agg(F.min("_id").alias(found))

    parsed = F.from_json("value", JSON_ORDER, {"columnNameOfCorruptRecord": "_malformed"})
    lines = spark.read.text(feed).withColumn("line", F.xxhash64("value")).withColumn("doc", parsed)
    lines = lines.select("value", "line", "doc.*").dropDuplicates(["line"])
    elements = (lines.select("line", F.posexplode("items").alias("place", "item")).select("line", "place", "item.*")
                .join(ids(shop.product_docs, "item_name", "item_id"), "item_name", "left"))
    resolved = elements.groupBy("line").agg(
        F.array_sort(F.collect_list(F.struct("place", "item_id", "qty", "price"))).alias("resolved"),
        F.max(F.col("item_name").isNull()).alias("unnamed"),
        F.max(F.col("item_name").isNotNull() & F.col("item_id").isNull()).alias("unknown"))
    joined = lines.join(resolved, "line", "left").join(ids(shop.account_docs, "username", "user_id"), "username", "left")
    sound = F.col("_malformed").isNull()
    reasons = {"not valid JSON": ~sound, "no _id": sound & F.col("_id").isNull(),
               "no username": sound & F.col("username").isNull(),
               "unknown username": F.col("username").isNotNull() & F.col("user_id").isNull(),
               "item without a name": F.col("unnamed"), "unknown item": F.col("unknown")}
    flags = F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(reason)) for reason, bad in reasons.items()])
    checked = joined.withColumn("reasons", F.array_compact(flags)).checkpoint()
    out.write(checked.filter(F.size("reasons") > 0).select("value", "reasons"), "quarantine")
    items = F.transform("resolved", lambda x: F.struct(x["item_id"].alias("item_id"), x["qty"].alias("qty"), x["price"].alias("price")))
    empty = F.when(F.col("items").isNotNull(), F.array().cast(ORDER_DOCS["items"].dataType))
    accepted = checked.filter(F.size("reasons") == 0).withColumn("items", F.coalesce(items, empty))
    return out.write(accepted.select(*ORDER_DOCS.names), "order_docs")
