"""Consecutive ids in a repeatable total order, without a one-task window.

A global ``row_number()`` runs in a single task.  Instead the rows are range
partitioned on the ordering, each partition is sorted, and a row's rank is
its position in its partition plus the number of rows in all earlier
partitions.  Range bounds are sampled, so the partitioned data is
checkpointed once (to the session's shared checkpoint folder) before it is
counted and numbered; both passes then see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

_PART = "__part"
_POS = "__pos"


def rank_rows(df: DataFrame, order: list[Column | str], out: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, adaptive execution merges small neighbouring
    # ranges; merged ranges are still contiguous, so the numbering holds.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper bits.
    ranged = ranged.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33))
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so the window and broadcast are cheap.
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (ranged.join(F.broadcast(offsets), _PART)
                  .withColumn(out, F.col("__off") + F.col(_POS) + F.lit(1))
                  .drop(_PART, _POS, "__off"))


def assign_ids(df: DataFrame, order: list[Column | str], out: str, after: Column) -> DataFrame:
    """Number rows ``after + rank`` in ``order``; ``after`` is a scalar column
    (for example the highest id already issued)."""
    ranked = rank_rows(df, order, "__rank")
    return ranked.withColumn(out, (after + F.col("__rank")).cast("long")).drop("__rank")


def highest(df: DataFrame, column: str, default: int = 0) -> Column:
    """The largest value of ``column`` as a scalar subquery (``default`` when empty)."""
    return df.select(F.coalesce(F.max(column), F.lit(default)).cast("long")).scalar()


def assign_document_ids(df: DataFrame, order: list[Column | str], existing: DataFrame,
                        out: str = "_id") -> DataFrame:
    """Give rows 24-hex-digit document ids continuing after the largest
    ``_id`` of ``existing``, in ``order``."""
    from stockroom.functions.ids import hex_id_to_number, number_to_hex_id

    top = existing.select(F.coalesce(F.max(hex_id_to_number("_id")),
                                     F.lit(0).cast("decimal(38,0)"))).scalar()
    ranked = rank_rows(df, order, "__rank")
    return ranked.withColumn(out, number_to_hex_id(top + F.col("__rank"))).drop("__rank")
