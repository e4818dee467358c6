"""Running totals that stay balanced when one group holds most rows.

A window partitioned by the group sends each group to one task, so a hot
item would be summed by a single core.  Here the rows are range partitioned
on (group, order...), which splits a hot group across many partitions.  Each
partition computes its local running value; per-partition group totals (a
table of about one row per partition and group boundary) are combined into
offsets, which are added back.  The ranged data is checkpointed once because
range bounds are sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import ensure_checkpoint_dir

_PART = "__part"


def _ranged(df: DataFrame, keys: list[str], order: list[Column | str], partitions: int | None):
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    # Without an explicit count, adaptive execution merges small neighbouring ranges.
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = ranged.withColumn(_PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], value: str,
                out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over this row and all earlier rows of its group.

    Sums of decimals are exact decimals, all others longs.
    """
    ranged = _ranged(df, keys, order, partitions)
    local_w = (Window.partitionBy(_PART, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.sum(value).over(local_w))
    totals = ranged.groupBy(_PART, *keys).agg(F.sum(value).alias("__tot"))
    prev_w = (Window.partitionBy(*keys).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_PART, *keys,
                            F.coalesce(F.sum("__tot").over(prev_w), F.lit(0)).alias("__off"))
    total = F.col("__local") + F.col("__off")
    return (local.join(offsets, [_PART, *keys])
                 .withColumn(out, total if isinstance(df.schema[value].dataType, T.DecimalType) else total.cast("long"))
                 .drop(_PART, "__local", "__off"))


def running_max_before(df: DataFrame, order: list[Column | str], value: str, out: str,
                       start: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the largest non-NULL ``value`` among all rows strictly before
    this one in ``order`` (a total order), starting from ``start``."""
    ranged = _ranged(df, [], order, partitions)
    local_w = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value).over(local_w))
    totals = ranged.groupBy(_PART).agg(F.max(value).alias("__tot"))
    # One row per partition: bounded, so a global window and a broadcast are cheap.
    prev_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.max("__tot").over(prev_w).alias("__off"))
    parts = [F.col("__local"), F.col("__off")]
    if start is not None:
        parts.append(start)
    return (local.join(F.broadcast(offsets), _PART)
                 .withColumn(out, F.greatest(*parts))
                 .drop(_PART, "__local", "__off"))


def running_max(df: DataFrame, keys: list[str], order: list[Column | str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the largest non-NULL ``value`` among this row and all earlier rows of its group."""
    ranged = _ranged(df, keys, order, partitions)
    local_w = (Window.partitionBy(_PART, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.max(value).over(local_w))
    totals = ranged.groupBy(_PART, *keys).agg(F.max(value).alias("__tot"))
    prev_w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *keys, F.max("__tot").over(prev_w).alias("__off"))
    return (local.join(offsets, [_PART, *keys]).withColumn(out, F.greatest("__local", "__off"))
            .drop(_PART, "__local", "__off"))


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], time: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the latest event with the row's ``keys`` at or before its ``time``, as a struct, or NULL.

    Events have ``keys``, ``time`` and further columns, the first of which
    decide between events of one time: the greatest wins.  Both sides are
    sorted by time together, and groups of any size are split by time.
    """
    event = F.struct(time, *[c for c in events.columns if c not in (*keys, time)])
    kind = events.select(event.alias("e")).schema["e"].dataType
    sides = (events.select(*keys, time, F.lit(None).cast(rows.schema).alias("__row"), event.alias("__event"))
             .unionByName(rows.select(*keys, time, F.struct("*").alias("__row"), F.lit(None).cast(kind).alias("__event"))))
    # Events come before the rows of the same time.
    found = running_max(sides.withColumn("__is_row", F.col("__row").isNotNull()), keys, [time, "__is_row"], "__event", out, partitions)
    return found.filter("__is_row").select("__row.*", out)
