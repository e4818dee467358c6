"""Storage layouts for fast keyed lookups.

Instead of B-tree indexes, tables are written range partitioned and sorted
on the lookup key, so every Parquet file and row group covers a narrow key
range and its min/max statistics let a filtered read skip the rest.  For
lookups by either of several keys, rows are sorted along a space-filling
curve through both of them, so that each file covers a narrow range of each.  Where
only exact values are looked up, Bloom filters tell which parts can't hold them.
"""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import folded_eq
from stockroom.functions.time import wall_clock_micros
from stockroom.sources.tables import Shop
from stockroom.sources.warehouse import Output

# Rows per file in a clustered layout: files stay small enough for their
# row-group statistics to skip most of a table on a keyed read.
RECORDS_PER_FILE = 5_000_000
# Values looked up at once with the help of Bloom filters; more of them would hit most parts of a table anyway.
FEW_VALUES = 1000
# Files along a curve: with fewer, a lookup by one of two keys would read a large part of them.
CURVE_FILES = 128
# Each key is cut into this power of two ranges with about equally many rows.
CURVE_BITS = 10


def write_clustered(df: DataFrame, out: Output, name: str, order: list[Column],
                    partitions: int | None = None, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write ``df`` range partitioned and sorted by ``order``, so that a hot key spans several files."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    laid = ranged.sortWithinPartitions(*order)
    path = out.path(name)
    laid.write.option("maxRecordsPerFile", records_per_file).parquet(path)
    return spark.read.parquet(path)


def _along_curve(x: Column, y: Column) -> Column:
    """How far along the Hilbert curve a point of the square of ``2 ** CURVE_BITS`` by as many points lies."""
    def quarter(at: Column, side: Column) -> Column:
        right, upper = at["x"].bitwiseAND(side) > 0, at["y"].bitwiseAND(side) > 0
        passed = F.when(upper, F.when(right, 2).otherwise(1)).otherwise(F.when(right, 3).otherwise(0))
        # The curve runs through the lower quarters turned: their axes change places, to the right mirrored as well.
        last = F.lit((1 << CURVE_BITS) - 1)
        turned_x = F.when(upper, at["x"]).when(right, last - at["y"]).otherwise(at["y"])
        turned_y = F.when(upper, at["y"]).when(right, last - at["x"]).otherwise(at["x"])
        return F.struct(turned_x.alias("x"), turned_y.alias("y"), (at["along"] + passed * side * side).alias("along"))

    sides = F.array(*[F.lit(1 << bit).cast("long") for bit in reversed(range(CURVE_BITS))])
    return F.aggregate(sides, F.struct(x.alias("x"), y.alias("y"), F.lit(0).cast("long").alias("along")), quarter)["along"]


def write_along_curve(df: DataFrame, out: Output, name: str, first: Column, second: Column, order: list[str],
                      files: int | None = None) -> DataFrame:
    """Write ``df`` sorted along a space-filling curve, so that a filter on either of two keys skips most files.

    The keys are numbers; NULL comes after all of them.  Rows at the same
    place of the curve are sorted by ``order``, so hot keys span several files.
    """
    spark, ranges, spots = df.sparkSession, 1 << CURVE_BITS, []
    placed = df.withColumns({"__first": first.cast("double"), "__second": second.cast("double")})
    bounds = placed.approxQuantile(["__first", "__second"], [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    for key, own in zip(("__first", "__second"), bounds):
        splits = [-inf, *sorted(set(own) or {0.0}), inf]
        placed = Bucketizer(splits=splits, inputCol=key, outputCol=f"{key}_range", handleInvalid="keep").transform(placed)
        # NULL has a range of its own, the last one.  Few different values are spread over the whole side.
        spots.append(F.floor(F.col(f"{key}_range") * (ranges / len(splits))).cast("long"))
    files = files or max(CURVE_FILES, -(-df.count() // RECORDS_PER_FILE))
    path = out.path(name)
    (placed.withColumn("__place", _along_curve(*spots)).repartitionByRange(files, "__place", *order)
     .sortWithinPartitions("__place", *order).select(*df.columns)
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).parquet(path))
    return spark.read.parquet(path)


def orders_by_user_or_date(spark: SparkSession, folder: str, users: tuple[int, ...] = (1, 2, 3, 4, 5),
                           since: str = "2024-06-01 00:00:00", before: str = "2024-07-01 00:00:00",
                           out_dir: str | None = None) -> DataFrame:
    """Orders of some users, orders of a span of time, and those that are both, from one copy of the orders.

    ``lookup`` says which of the three (``user``, ``date`` or ``both``) found the order.
    """
    out, orders = Output(spark, "orders_by_user_or_date", out_dir), Shop(spark, folder).shop_orders
    stored = write_along_curve(orders, out, "shop_orders_by_user_and_date",
                               F.col("user_id"), wall_clock_micros("order_date"),
                               ["user_id", "order_date", "order_id"])
    by_user = F.col("user_id").isin(list(users))
    by_date = (F.col("order_date") >= F.lit(since).cast("timestamp_ntz")) & (F.col("order_date") < F.lit(before).cast("timestamp_ntz"))
    found = [stored.filter(where).select(F.lit(lookup).alias("lookup"), "order_id", "user_id", "order_date", "total_amount", "status")
             for lookup, where in (("user", by_user), ("date", by_date), ("both", by_user & by_date))]
    return reduce(DataFrame.unionByName, found)


def orders_of_admins(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All orders of accounts whose role is admin (ignoring case and accents),
    read from orders stored clustered by user."""
    shop = Shop(spark, folder)
    out = Output(spark, "orders_of_admins", out_dir)
    by_user = write_clustered(shop.shop_orders, out, "shop_orders_by_user",
                              [F.col("user_id"), F.col("order_id")])
    admins = shop.accounts.filter(folded_eq("role", "admin")).select("user_id")
    return by_user.join(admins, "user_id", "left_semi").select(
        "order_id", "user_id", "order_date", "total_amount", "status")


def item_history(spark: SparkSession, folder: str, items: tuple[int, ...] = (1, 2, 3, 4, 5),
                 out_dir: str | None = None) -> DataFrame:
    """Stock movements of the given items, newest first, from a ledger stored
    clustered by item and time."""
    shop = Shop(spark, folder)
    out = Output(spark, "item_history", out_dir)
    newest_first = [F.col("item_id"), F.col("log_date").desc_nulls_last(), F.col("log_id").desc()]
    by_item = write_clustered(shop.stock_moves, out, "stock_moves_by_item", newest_first)
    return by_item.filter(F.col("item_id").isin(list(items))).orderBy(*newest_first)


def write_with_filters(df: DataFrame, out: Output, name: str, columns: list[str], part_bytes: int = 32 << 20) -> DataFrame:
    """Write ``df`` with Bloom filters for ``columns`` in every part of about ``part_bytes``."""
    writer = df.write.option("parquet.block.size", part_bytes)
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(out.path(name))
    return df.sparkSession.read.parquet(out.path(name))


def rows_with_values(stored: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of a stored table whose ``column`` equals one of ``values`` (one column, without repeats).

    Few values are handed to the reader, which then skips the parts that can't hold them.
    """
    few = [r[0] for r in values.limit(FEW_VALUES + 1).collect()]
    if len(few) > FEW_VALUES:
        return stored.join(values.toDF(column), column, "left_semi").select(*stored.columns)
    # Comparisons reach the files' filters in any number, a list of values only up to ten.
    tests = [F.col(column) == value for value in few] or [F.lit(False)]
    while len(tests) > 1:
        tests = [reduce(Column.__or__, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return stored.filter(tests[0])


def find_accounts_by_login(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The accounts that have the exact username or email of an incoming sign-up line, or both."""
    shop, out = Shop(spark, folder), Output(spark, "find_accounts_by_login", out_dir)
    accounts = write_with_filters(shop.accounts, out, "accounts_by_login", ["username", "email"])
    lines, found = shop.account_batch.select("line_no", "username", "email"), []
    for column in ("username", "email"):
        wanted = lines.filter(F.col(column).isNotNull())
        rows = rows_with_values(accounts.select("user_id", column), column, wanted.select(column).distinct())
        found.append(wanted.select("line_no", column).join(rows, column).select("line_no", "user_id", F.lit(column).alias("column")))
    both = found[0].unionByName(found[1]).groupBy("line_no", "user_id").agg(F.min("column").alias("least"), F.max("column").alias("most"))
    return both.select("line_no", "user_id", F.when(F.col("least") == F.col("most"), F.col("least")).otherwise("both").alias("matched_by"))


# Reference SQL (DuckDB dialect).

ITEM_HISTORY_SQL = """
SELECT log_id, item_id, user_id, change_amount, change_type, log_date, notes
FROM stock_moves WHERE item_id BETWEEN 1 AND 5
ORDER BY item_id, log_date DESC NULLS LAST, log_id DESC
"""

ORDERS_BY_USER_OR_DATE_SQL = """
SELECT lookup, order_id, user_id, order_date, total_amount, status FROM shop_orders, (VALUES ('user'), ('date'), ('both')) l (lookup)
WHERE (lookup = 'date' OR user_id BETWEEN 1 AND 5)
  AND (lookup = 'user' OR (order_date >= TIMESTAMP '2024-06-01 00:00:00' AND order_date < TIMESTAMP '2024-07-01 00:00:00'))
"""

FIND_ACCOUNTS_BY_LOGIN_SQL = """
SELECT DISTINCT line_no, user_id, CASE WHEN l.username = a.username AND l.email = a.email THEN 'both'
                                       WHEN l.username = a.username THEN 'username' ELSE 'email' END AS matched_by
FROM account_batch l JOIN accounts a ON l.username = a.username OR l.email = a.email
"""
