"""Set-based updates and deletes that honour the declared relationships.

Tables are immutable DataFrames, so a change returns new DataFrames.  A
delete first computes every affected key (following cascades through the
declared foreign keys), tests every restricting reference, and only then
builds the new tables with anti joins.  Keys always stay in DataFrames; the
driver only walks the handful of declared relationships.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.lookups import find_one
from stockroom.session import stored
from stockroom.sources.schemas import RELATIONAL, TableSpec


def update_where(df: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """``UPDATE … SET … WHERE``: rows whose condition is NULL do not match."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE … WHERE``: rows whose condition is NULL stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


class RestrictViolation(Exception):
    """A delete was rejected because other rows still reference its targets."""

    def __init__(self, message: str, blocking: DataFrame):
        super().__init__(message)
        self.blocking = blocking


@dataclass
class DeletePlan:
    """The outcome of a referential delete, before anything is written."""

    deleted: dict[str, DataFrame]       # table -> deleted rows
    tables: dict[str, DataFrame]        # table -> table after the delete
    blocking: dict[str, DataFrame]      # child table -> rows that restrict the delete


def _children(table: str, specs: dict[str, TableSpec]):
    for spec in specs.values():
        for fk in spec.foreign_keys:
            if fk.parent == table:
                yield spec, fk


def plan_delete(tables: dict[str, DataFrame], table: str, targets: DataFrame,
                specs: dict[str, TableSpec] = RELATIONAL) -> DeletePlan:
    """Delete the rows of ``table`` whose key is in ``targets`` (one column,
    named like the key), following ON DELETE rules transitively.

    Cascades remove dependent rows, set-null clears references, and a
    restricting reference from a row that is not itself deleted blocks the
    whole delete (reported in ``blocking``; nothing is applied by the caller).
    The keys are stored: each is looked for once, and where there are few,
    Spark sends them to the tables instead of dealing out the tables' rows.
    """
    doomed: dict[str, DataFrame] = {}
    doomed_keys: dict[str, DataFrame] = {}
    pending = [(table, targets.select(specs[table].key).distinct())]
    set_null: list[tuple[str, str, DataFrame]] = []
    while pending:
        name, keys = pending.pop()
        key, keys = specs[name].key, stored(keys, "deleted_keys")
        doomed_keys[name] = keys if name not in doomed_keys else doomed_keys[name].union(keys)
        rows = tables[name].join(keys, key, "left_semi")
        doomed[name] = rows if name not in doomed else doomed[name].unionByName(rows)
        for spec, fk in _children(name, specs):
            parent_keys = keys.select(F.col(key).alias(fk.column))
            if fk.on_delete == "cascade":
                child_keys = (tables[spec.name].join(parent_keys, fk.column, "left_semi")
                              .select(spec.key))
                pending.append((spec.name, child_keys))
            elif fk.on_delete == "set_null":
                set_null.append((spec.name, fk.column, parent_keys))
            else:
                set_null.append((spec.name, "__restrict__" + fk.column, parent_keys))
    blocking: dict[str, DataFrame] = {}
    new_tables = dict(tables)
    for name, keys in doomed_keys.items():
        new_tables[name] = tables[name].join(keys, specs[name].key, "left_anti")
    for name, column, parent_keys in set_null:
        if column.startswith("__restrict__"):
            column = column[len("__restrict__"):]
            refs = new_tables[name].join(parent_keys.distinct(), column, "left_semi")
            blocking[name] = refs if name not in blocking else blocking[name].unionByName(refs)
            continue
        hits = parent_keys.distinct().withColumn("__hit", F.lit(True))
        cur = new_tables[name]
        new_tables[name] = (cur.join(hits, column, "left")
                            .withColumn(column, F.when(F.col("__hit"), F.lit(None).cast(cur.schema[column].dataType))
                                        .otherwise(F.col(column)))
                            .select(*cur.columns))
    return DeletePlan(doomed, new_tables, blocking)


def apply_delete(plan: DeletePlan) -> dict[str, DataFrame]:
    """The new tables, or :class:`RestrictViolation` if any reference restricts."""
    for name, rows in plan.blocking.items():
        if not rows.isEmpty():
            raise RestrictViolation(f"delete is restricted by rows of {name}", rows)
    return plan.tables


def deleted_keys(plan: DeletePlan, specs: dict[str, TableSpec] = RELATIONAL) -> DataFrame:
    """``(table_name, row_key)`` of every deleted row, key as decimal text."""
    parts = [rows.select(F.lit(name).alias("table_name"),
                         F.col(specs[name].key).cast("string").alias("row_key"))
             for name, rows in plan.deleted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def apply_defaults(df: DataFrame, spec: TableSpec, now: str | None = None, not_given: Column | None = None) -> DataFrame:
    """Fill the declared defaults into columns the rows do not carry.

    Only omitted columns are filled: an explicit NULL stays NULL, unless
    ``not_given`` says that it stands for an omitted value in this row.  Omitted
    date columns (order and ledger dates) take ``now``, read once per call so
    retries see the same value.
    """
    fills = {}
    for name, dtype in spec.columns[1:]:
        if name in df.columns:
            if not_given is not None and name in spec.defaults:
                fills[name] = F.when(F.col(name).isNull() & not_given, F.lit(spec.defaults[name]).cast(dtype)).otherwise(F.col(name))
            continue
        if name in spec.defaults:
            fills[name] = F.lit(spec.defaults[name]).cast(dtype)
        elif dtype.typeName() == "timestamp_ntz" and now is not None:
            fills[name] = F.lit(now).cast(dtype)
        else:
            fills[name] = F.lit(None).cast(dtype)
    return df.withColumns(fills) if fills else df


def scalar_lookup(df: DataFrame, where: Column, column: str):
    """An uncorrelated scalar subquery: the single matching value, None when no
    row matches, and an error when several do."""
    rows = df.filter(where).select(column).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"more than one row matches for {column}")
    return rows[0][0] if rows else None


def update_found(docs: DataFrame, found: DataFrame, values: dict[str, Column], key: str = "_id") -> DataFrame:
    """Change the documents whose ``key`` is in ``found``.  ``values`` may refer
    to the current fields, as an increment does."""
    joined = docs.join(found.select(key, F.lit(True).alias("__hit")), key, "left")
    return (joined.withColumns({c: F.when(F.col("__hit"), v).otherwise(F.col(c)) for c, v in values.items()})
            .select(*docs.columns))


def update_first(docs: DataFrame, where: Column, values: dict[str, Column], key: str = "_id",
                 per: str | None = None) -> DataFrame:
    """``updateOne``: change at most one matching document, the one with the
    lowest ``key`` (per value of ``per`` when given)."""
    return update_found(docs, find_one(docs, where, key, per), values, key)
