"""Orders whose time runs out, watched as streams of orders and ledger rows.

An order should have a sale booked in the ledger within 30 days.  Spark joins
each order with its bookings and keeps it until the latest time seen in either
stream passes its deadline.  If no booking came until then, a pending order is
cancelled and a delivered one is reported.

Both streams are expected in time order, give or take ``late``.  Results are
written by micro-batch with partition overwrite, so one that is replayed after
a stop replaces what it wrote: each order appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.time import wall_clock_as_utc
from stockroom.sources.schemas import SHOP_ORDERS, STOCK_MOVES
from stockroom.sources.tables import read_table_stream
from stockroom.sources.warehouse import Output

DAYS = 30
DAY = 86_400_000_000
BATCH = "batch_id"
#: Times are whole seconds: rows of the latest one may still come, and orders that ran out before it are settled.
LATE = "999 milliseconds"
CANCELLED, ALERTS = "cancelled_orders", "delivery_alerts"
#: Orders and bookings that wait may outgrow memory; the later stream tells the time; days have 24 hours.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.session.timeZone": "UTC",
}

#: The sales that book an order carry its number in their notes.
BOOKING = r"^(?:Order (0|[1-9][0-9]*) delivered|Sold via order (0|[1-9][0-9]*))\z"


def overdue_orders(orders: DataFrame, moves: DataFrame, late: str = LATE, days: int = DAYS) -> DataFrame:
    """Pending and delivered orders without a booking ``days`` days after they were placed, as a stream.

    Rows without a time are ignored.  Every other row, whatever it is about, tells how late it is.
    The query must be started with ``SETTINGS``.
    """
    number = F.coalesce(*[F.nullif(F.regexp_extract("notes", BOOKING, i), F.lit("")) for i in (1, 2)]).try_cast("long")
    orders = (orders.select("order_id", "status", wall_clock_as_utc("order_date").alias("ordered"))
              .filter(F.col("ordered").isNotNull()).withWatermark("ordered", late))
    booked = (moves.select(number.alias("number"), wall_clock_as_utc("log_date").alias("booked"))
              .filter(F.col("booked").isNotNull()).withWatermark("booked", late))
    # The conditions name the time, or Spark would test them before it has looked at the row's time.
    orders = orders.filter(F.when(F.col("ordered").isNotNull(), F.col("order_id").isNotNull() & F.col("status").isin("Pending", "Delivered")))
    booked = (booked.filter(F.when(F.col("booked").isNotNull(), F.col("number").isNotNull()))
              .select(F.coalesce("number", F.lit(0)).alias("number"), "booked"))
    in_time = F.col("booked").between(F.col("ordered"), F.col("ordered") + F.expr(f"INTERVAL '{days}' DAY"))
    return (orders.join(booked, (F.col("order_id") == F.col("number")) & in_time, "left")
            .filter(F.col("booked").isNull()).select("order_id", "status", F.unix_micros("ordered").alias("ordered")))


def start_order_deadlines(spark: SparkSession, folder: str, out_dir: str, every: str | None = "1 minute",
                          late: str = LATE, files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the orders and the ledger landing under ``folder``; progress is kept in ``out_dir``/_checkpoint."""
    out = Output(spark, "stream_order_deadlines", out_dir)
    orders, moves = (read_table_stream(spark, folder, spec.name, spec.schema, files_per_trigger) for spec in (SHOP_ORDERS, STOCK_MOVES))

    def handle(found: DataFrame, batch_id: int) -> None:
        deadline = F.timestamp_add("MICROSECOND", F.col("ordered") + DAYS * DAY, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        # An order that arrived more than once counts once.
        found = found.groupBy("order_id").agg(F.min(F.struct("ordered", "status")).alias("first")).select("order_id", "first.*")
        found = found.select("order_id", "status", deadline.alias("deadline"), F.lit(batch_id).alias(BATCH)).persist()
        cancelled = found.filter("status = 'Pending'").withColumn("status", F.lit("Cancelled"))
        out.write_partitions(cancelled, CANCELLED, [BATCH])
        out.write_partitions(found.filter("status = 'Delivered'"), ALERTS, [BATCH])
        found.unpersist()

    # A query keeps the settings that it was started with.
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        writer = (overdue_orders(orders, moves, late).writeStream.foreachBatch(handle).outputMode("append")
                  .option("checkpointLocation", out.path("_checkpoint")))
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stream_order_deadlines(spark: SparkSession, folder: str, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Orders whose 30 days ran out without a booked sale: ``cancelled`` if pending, ``reported`` if delivered."""
    out = Output(spark, "stream_order_deadlines", out_dir)
    start_order_deadlines(spark, folder, out.root, None, files_per_trigger=files_per_trigger).awaitTermination()
    schema = f"order_id long, status string, deadline timestamp_ntz, {BATCH} int"
    found = [out.read(name, schema).select("order_id", F.lit(action).alias("action"), "deadline")
             for name, action in ((CANCELLED, "cancelled"), (ALERTS, "reported"))]
    return found[0].unionByName(found[1])


# Reference SQL (DuckDB dialect).

STREAM_ORDER_DEADLINES_SQL = """
WITH booked AS (SELECT CAST(regexp_extract(notes, '^(Order |Sold via order )(0|[1-9][0-9]*)( delivered)?$', 2) AS BIGINT) AS order_id, log_date
                FROM stock_moves WHERE regexp_full_match(notes, 'Order (0|[1-9][0-9]*) delivered|Sold via order (0|[1-9][0-9]*)'))
SELECT order_id, CASE status WHEN 'Pending' THEN 'cancelled' ELSE 'reported' END AS action, order_date + INTERVAL 30 DAY AS deadline
FROM shop_orders o
WHERE status IN ('Pending', 'Delivered')
  AND order_date + INTERVAL 30 DAY < (SELECT GREATEST((SELECT MAX(order_date) FROM shop_orders), (SELECT MAX(log_date) FROM stock_moves)))
  AND NOT EXISTS (SELECT 1 FROM booked b WHERE b.order_id = o.order_id AND b.log_date BETWEEN o.order_date AND o.order_date + INTERVAL 30 DAY)
"""
