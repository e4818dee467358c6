"""What changed between two versions of a table, and what that does to joins and sums.

Changes are rows with a signed ``weight``: how many more copies of the row
the later version holds.  A join of two tables changes by the changed rows of
one side joined with the other side, and sums change by the weighted values
of the changed rows, so a saved result can be brought up to date from the
changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"


def net_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """The changes of a projection to ``columns``; rows that only changed elsewhere cancel out."""
    return (changes.groupBy(*columns).agg(F.sum(WEIGHT).cast("int").alias(WEIGHT)).filter(F.col(WEIGHT) != 0))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that differ between two versions of a table, copies counted."""
    signed = before.withColumn(WEIGHT, F.lit(-1)).unionByName(after.withColumn(WEIGHT, F.lit(1)))
    return net_changes(signed, *before.columns)


def join_changes(left_before: DataFrame, left_changes: DataFrame, right_after: DataFrame, right_changes: DataFrame,
                 on: str | list[str]) -> DataFrame:
    """The changes of the inner join of two tables that both changed."""
    return left_changes.join(right_after, on).unionByName(left_before.join(right_changes, on))


def sum_changes(changes: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """By how much each group's sums change."""
    return changes.groupBy(*keys).agg(*[F.sum(v * F.col(WEIGHT)).alias(name) for name, v in values.items()])


def refresh_sums(saved: DataFrame, changes: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """Saved sums plus their changes; groups whose count ``rows`` falls to 0 go."""
    sums = [F.sum(c).cast(saved.schema[c].dataType).alias(c) for c in saved.columns if c not in keys]
    return (saved.unionByName(changes.select(*saved.columns)).groupBy(*keys).agg(*sums)
            .filter(F.col(rows) != 0).select(*saved.columns))
