"""Integrity rules as whole-table data-quality jobs.

Each check returns violations as four string columns
``(table_name, rule, column_name, row_key)`` where ``row_key`` is the row's
primary key as decimal text.  A check never fails a job; it reports.  Exact
copies of a row report once, because the output is de-duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import char_count, folded, folded_in, utf8_bytes
from stockroom.sources.schemas import RELATIONAL, TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flagged(df: DataFrame, spec: TableSpec, rule: str, flags: dict[str, Column]) -> DataFrame | None:
    """One scan: an array of the failing column names per row, exploded."""
    if not flags:
        return None
    names = F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()])
    failing = F.filter(names, lambda x: x.isNotNull())
    return (df.select(F.col(spec.key).cast("string").alias("row_key"),
                      F.explode(failing).alias("column_name"))
              .select(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"),
                      "column_name", "row_key"))


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    return _flagged(df, spec, "not_null", {c: F.col(c).isNull() for c in spec.required})


def check_domain(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Values outside the allowed list, compared ignoring case and accents; NULL passes."""
    return _flagged(df, spec, "domain",
                    {c: F.col(c).isNotNull() & ~folded_in(c, vals) for c, vals in spec.domains.items()})


def check_type_bounds(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Text longer than its declared limit (characters, or UTF-8 bytes for free text)."""
    flags = {c: char_count(c) > n for c, n in spec.char_limits.items()}
    flags.update({c: utf8_bytes(c) > n for c, n in spec.byte_limits.items()})
    return _flagged(df, spec, "type_bounds", flags)


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by more than one row, and one row for any NULL key."""
    key = spec.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = counts.filter(F.col(key).isNull() | (F.col("__n") > 1))
    return bad.select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                      F.lit(key).alias("column_name"), F.col(key).cast("string").alias("row_key"))


def check_unique(df: DataFrame, spec: TableSpec, exact: bool = False) -> DataFrame | None:
    """Rows whose unique value collides with another row's.

    Relational values collide when equal ignoring case and accents and NULLs
    never collide; with ``exact=True`` (document indexes) values must be
    exactly equal and missing values collide with each other.
    """
    parts = []
    for c in spec.unique:
        k = F.col(c) if exact else folded(c)
        keyed = df.select(F.col(spec.key).cast("string").alias("row_key"), k.alias("__k"))
        missing = keyed.filter(F.col("__k").isNull())
        keyed = keyed.filter(F.col("__k").isNotNull())
        # Partial counts per value, then a semi join back to the rows; adaptive
        # execution broadcasts the colliding values when they are few.
        colliding = (keyed.groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
                     .filter(F.col("__n") > 1).select("__k"))
        members = keyed.join(colliding, keyed["__k"] == colliding["__k"], "left_semi")
        if exact:
            # All missing values are equal: counting them needs no join.
            members = members.union(missing.filter(missing.select(F.count(F.lit(1))).scalar() > 1))
        parts.append(members.select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("rule"),
                                    F.lit(c).alias("column_name"), "row_key"))
    return _union(parts) if parts else None


def check_foreign_key(tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame | None:
    """Non-NULL references that match no parent key."""
    parts = []
    for fk in spec.foreign_keys:
        child = tables[spec.name]
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        orphans = child.filter(F.col(fk.column).isNotNull()).join(parent, fk.column, "left_anti")
        parts.append(orphans.select(F.lit(spec.name).alias("table_name"),
                                    F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"),
                                    F.col(spec.key).cast("string").alias("row_key")))
    return _union(parts) if parts else None


def _per_table(tables: dict[str, DataFrame], fn) -> DataFrame:
    parts = [p for name, df in tables.items() if (p := fn(df, RELATIONAL[name])) is not None]
    return _union(parts).distinct()


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _per_table(tables, check_not_null)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _per_table(tables, check_primary_key)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _per_table({n: d for n, d in tables.items() if RELATIONAL[n].unique}, check_unique)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _per_table({n: d for n, d in tables.items() if RELATIONAL[n].domains}, check_domain)


def type_bound_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _per_table({n: d for n, d in tables.items()
                       if RELATIONAL[n].char_limits or RELATIONAL[n].byte_limits}, check_type_bounds)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [p for name in tables if RELATIONAL[name].foreign_keys
             and (p := check_foreign_key(tables, RELATIONAL[name])) is not None]
    return _union(parts).distinct()


def row_level_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, domain and length rules of all tables, one scan per table."""
    parts = []
    for name, df in tables.items():
        spec = RELATIONAL[name]
        flags = []
        for rule, cond in (("not_null", {c: F.col(c).isNull() for c in spec.required}),
                           ("domain", {c: F.col(c).isNotNull() & ~folded_in(c, v)
                                       for c, v in spec.domains.items()}),
                           ("type_bounds", {**{c: char_count(c) > n for c, n in spec.char_limits.items()},
                                            **{c: utf8_bytes(c) > n for c, n in spec.byte_limits.items()}})):
            flags += [F.when(cnd, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                      for c, cnd in cond.items()]
        if not flags:
            continue
        failing = F.filter(F.array(*flags), lambda x: x.isNotNull())
        parts.append(df.select(F.col(spec.key).cast("string").alias("row_key"),
                               F.explode(failing).alias("__v"))
                     .select(F.lit(name).alias("table_name"), "__v.rule", "__v.column_name", "row_key"))
    return _union(parts)


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule, without repeated rows."""
    parts = [row_level_violations(tables),
             _union([check_primary_key(df, RELATIONAL[n]) for n, df in tables.items()]),
             _union([p for n, df in tables.items() if RELATIONAL[n].unique
                     and (p := check_unique(df, RELATIONAL[n])) is not None]),
             _union([p for n in tables if RELATIONAL[n].foreign_keys
                     and (p := check_foreign_key(tables, RELATIONAL[n])) is not None])]
    return _union(parts).distinct()
