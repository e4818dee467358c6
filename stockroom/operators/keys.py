"""Find the smallest sets of columns that tell all rows of a table apart.

Column sets are tried by size, and none that contains a smaller key.  Most
sets repeat their values within a few rows: a sample rules them out.  Only the
others are tested on the whole table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.dedupe import distinct_rows
from stockroom.session import stored

COLUMNS = 3
#: Rows of the sample, on average.
SAMPLE = 100_000
#: Values that one task compares, on average.
SHARE = 1_000_000


def _text(field: T.StructField) -> Column:
    """The value as text, different for different values."""
    column = F.col(field.name)
    return (F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column).cast("string")


def _repeated(rows: DataFrame, count: int, sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The column sets in which two of the ``count`` rows agree."""
    if not sets:
        return set()
    values = [F.struct(F.lit(i).alias("number"), F.array(*[_text(rows.schema[c]) for c in own]).alias("own")) for i, own in enumerate(sets)]
    # Most values differ, so they are dealt out before they are counted: no task holds those of a whole input file.
    dealt = rows.select(F.explode(F.array(*values)).alias("v")).select("v.*").repartition(1 + count * len(sets) // SHARE, "number", "own")
    twice = dealt.groupBy("number", "own").count().filter("count > 1")
    return {sets[r["number"]] for r in twice.select("number").distinct().collect()}


def minimal_keys(table: DataFrame, most: int = COLUMNS, sample: int = SAMPLE) -> list[tuple[str, ...]]:
    """The keys of up to ``most`` columns, without those that contain another one; names are in order.

    A key has no NULL, and no two different rows have the same values in it.
    Exact copies of a row count once.  Columns with lists, maps or structs
    are never part of a key.  A table without rows has no keys.
    """
    rows = stored(distinct_rows(table), "keys")
    plain = [f.name for f in rows.schema if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    count, *filled = rows.select(F.count(F.lit(1)), *[F.count(c) for c in plain]).first()
    columns = sorted(c for c, n in zip(plain, filled) if n == count)
    some = rows if count <= sample else rows.sample(sample / count, seed=1)
    found: list[tuple[str, ...]] = []
    for size in range(1, most + 1 if count else 1):
        sets = [s for s in combinations(columns, size) if not any(set(key) <= set(s) for key in found)]
        repeated = _repeated(some, min(count, sample), sets)
        if some is not rows:
            repeated |= _repeated(rows, count, [s for s in sets if s not in repeated])
        found += [s for s in sets if s not in repeated]
    return found
