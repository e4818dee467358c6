"""Re-delivered rows: collapse exact copies, set aside conflicting keys.

Rows are hash partitioned on the key once.  Exact copies are removed by a
distinct over all columns and the number of distinct variants per key is
counted; both steps reuse the key partitioning, so the whole job is one
shuffle.  Copies are rare, so the lost map-side combine costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for tables with few copies.

    Rows are dealt out before they are compared.  A task then holds its share
    of them, and not all the different rows of a large input file.
    """
    return df.repartition(*df.columns).distinct()


def split_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, conflicts)``.

    ``clean`` holds each key whose rows are all identical (NULLs equal), once.
    ``conflicts`` holds every distinct variant of the keys whose rows differ.
    """
    cols = df.columns
    variants = df.repartition(key).dropDuplicates(cols)
    counted = variants.withColumn("__variants", F.count(F.lit(1)).over(Window.partitionBy(key)))
    clean = counted.filter(F.col("__variants") == 1).select(*cols)
    conflicts = counted.filter(F.col("__variants") > 1).select(*cols)
    return clean, conflicts
