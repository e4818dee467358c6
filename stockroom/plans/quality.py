"""Data-quality jobs: the declared shop rules checked over whole tables.

Every job returns violations as ``(table_name, rule, column_name, row_key)``.
Row-level rules (required values, allowed values, lengths) are evaluated in
one scan per table; key rules need one aggregation per key column; foreign
keys are anti joins against the parent keys.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import char_count, is_exact_datetime_text, is_int32_text, utf8_bytes
from stockroom.operators import checks
from stockroom.operators.keys import minimal_keys
from stockroom.sources.schemas import BATCHES, DOCUMENTS, RELATIONAL, TEXT_BYTES, TableSpec
from stockroom.sources.tables import Shop, load_batch, load_documents, load_table
from stockroom.sources.warehouse import Output

TABLES_AT_ONCE = 4


def relational_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: load_table(spark, folder, n) for n in (names or RELATIONAL)}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required values in the six relational tables."""
    return checks.not_null_violations(relational_tables(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values, and one row per table holding a NULL key."""
    return checks.primary_key_violations(relational_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose name or email collides with another row's, ignoring case and accents."""
    return checks.unique_violations(relational_tables(spark, folder, ["accounts", "categories", "products"]))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Role, size, order status and change type outside their allowed values."""
    return checks.domain_violations(
        relational_tables(spark, folder, ["accounts", "products", "shop_orders", "stock_moves"]))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """References to parent rows that do not exist, along the six relationships."""
    return checks.foreign_key_violations(relational_tables(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text longer than its declared column length."""
    return checks.type_bound_violations(
        relational_tables(spark, folder, ["categories", "accounts", "products", "shop_orders", "stock_moves"]))


def find_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of one to three columns that identify a row, for every table, batch and collection."""
    shop, names = Shop(spark, folder), (*RELATIONAL, *BATCHES, *DOCUMENTS)
    # Most steps are short: tables are examined side by side.
    with ThreadPool(TABLES_AT_ONCE) as pool:
        keys = pool.map(lambda name: minimal_keys(getattr(shop, name)), names)
    return spark.createDataFrame([(name, ",".join(key)) for name, own in zip(names, keys) for key in own],
                                 "table_name string, key_columns string")


# Unique indexes of the document collections: exact comparison, and missing
# values collide with each other.
DOCUMENT_INDEXES = {"account_docs": ("username", "email"), "product_docs": ("item_name",)}


def check_unique_document(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that break a collection's unique index."""
    parts = []
    for name, fields in DOCUMENT_INDEXES.items():
        docs = load_documents(spark, folder, name)
        spec = TableSpec(name, tuple((f.name, f.dataType) for f in docs.schema.fields), unique=fields)
        parts.append(checks.check_unique(docs, spec, exact=True))
    return parts[0].unionByName(parts[1]).distinct()


def _batch_flags(df: DataFrame, table: str, flags: dict) -> DataFrame:
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(col)) for col, cond in flags.items()])
    return (df.select(F.col("line_no").cast("string").alias("row_key"),
                      F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))
              .select(F.lit(table).alias("table_name"), F.lit("type_bounds").alias("rule"),
                      "column_name", "row_key"))


MOVE_BATCH_LIMITS = {"item_name": 100, "username": 50, "change_type": 20}
ACCOUNT_BATCH_LIMITS = {"username": 50, "email": 100, "password_hash": 255, "role": 20}


def move_batch_type_flags() -> dict:
    flags = {"change_amount": F.col("change_amount").isNotNull() & ~is_int32_text("change_amount"),
             "log_date": F.col("log_date").isNotNull() & ~is_exact_datetime_text("log_date")}
    flags.update({c: char_count(c) > n for c, n in MOVE_BATCH_LIMITS.items()})
    flags["notes"] = utf8_bytes("notes") > TEXT_BYTES
    return flags


def check_batch_types(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batch values that would not fit their declared column types."""
    moves = _batch_flags(load_batch(spark, folder, "move_batch"), "move_batch", move_batch_type_flags())
    accounts = _batch_flags(load_batch(spark, folder, "account_batch"), "account_batch",
                            {c: char_count(c) > n for c, n in ACCOUNT_BATCH_LIMITS.items()})
    return moves.unionByName(accounts).distinct()


def integrity_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every violation of the declared rules across the six tables, written as a
    table together with a count of violating rows per table and rule."""
    out = Output(spark, "integrity_audit", out_dir)
    violations = out.write(checks.all_violations(relational_tables(spark, folder)), "violations")
    counts = (violations.groupBy("table_name", "rule")
              .agg(F.countDistinct("row_key").alias("violating_rows"),
                   F.count(F.lit(1)).alias("violations")))
    out.write(counts.coalesce(1), "counts")
    return violations


# Reference SQL (DuckDB dialect) for the checks that need no collation.

def _union_sql(parts: list[str]) -> str:
    return "\nUNION\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for spec in RELATIONAL.values():
        for c in spec.required:
            parts.append(f"SELECT '{spec.name}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"CAST({spec.key} AS VARCHAR) AS row_key FROM {spec.name} WHERE {c} IS NULL")
    return _union_sql(parts)


def _primary_key_sql() -> str:
    return _union_sql([
        f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, '{s.key}' AS column_name, "
        f"CAST({s.key} AS VARCHAR) AS row_key FROM {s.name} GROUP BY {s.key} "
        f"HAVING {s.key} IS NULL OR COUNT(*) > 1" for s in RELATIONAL.values()])


def _foreign_key_sql() -> str:
    return _union_sql([
        f"SELECT '{s.name}' AS table_name, 'foreign_key' AS rule, '{fk.column}' AS column_name, "
        f"CAST(c.{s.key} AS VARCHAR) AS row_key FROM {s.name} c WHERE c.{fk.column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
        for s in RELATIONAL.values() for fk in s.foreign_keys])


def _type_bounds_sql() -> str:
    parts = []
    for s in RELATIONAL.values():
        for c, n in s.char_limits.items():
            parts.append(f"SELECT '{s.name}' AS table_name, 'type_bounds' AS rule, '{c}' AS column_name, "
                         f"CAST({s.key} AS VARCHAR) AS row_key FROM {s.name} WHERE length({c}) > {n}")
        for c, n in s.byte_limits.items():
            parts.append(f"SELECT '{s.name}' AS table_name, 'type_bounds' AS rule, '{c}' AS column_name, "
                         f"CAST({s.key} AS VARCHAR) AS row_key FROM {s.name} WHERE octet_length(encode({c})) > {n}")
    return _union_sql(parts)


def _unique_document_sql() -> str:
    parts = []
    for name, fields in DOCUMENT_INDEXES.items():
        for f in fields:
            parts.append(
                f"SELECT '{name}' AS table_name, 'unique' AS rule, '{f}' AS column_name, d._id AS row_key "
                f"FROM {name} d WHERE (SELECT COUNT(*) FROM {name} e WHERE e.{f} IS NOT DISTINCT FROM d.{f}) > 1")
    return _union_sql(parts)


def _batch_types_sql() -> str:
    ts_ok = ("(regexp_full_match(log_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
             "AND strftime(try_strptime(log_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = log_date)")
    int_ok = ("(regexp_full_match(trim(change_amount), '[+-]?[0-9]+') AND "
              "TRY_CAST(trim(change_amount) AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647 AND "
              "length(ltrim(ltrim(trim(change_amount), '+-'), '0')) <= 10)")
    parts = [
        f"SELECT 'move_batch' AS table_name, 'type_bounds' AS rule, 'change_amount' AS column_name, "
        f"CAST(line_no AS VARCHAR) AS row_key FROM move_batch WHERE change_amount IS NOT NULL AND NOT COALESCE({int_ok}, false)",
        f"SELECT 'move_batch', 'type_bounds', 'log_date', CAST(line_no AS VARCHAR) FROM move_batch "
        f"WHERE log_date IS NOT NULL AND NOT COALESCE({ts_ok}, false)",
        "SELECT 'move_batch', 'type_bounds', 'notes', CAST(line_no AS VARCHAR) FROM move_batch "
        "WHERE octet_length(encode(notes)) > 65535"]
    for c, n in MOVE_BATCH_LIMITS.items():
        parts.append(f"SELECT 'move_batch', 'type_bounds', '{c}', CAST(line_no AS VARCHAR) FROM move_batch WHERE length({c}) > {n}")
    for c, n in ACCOUNT_BATCH_LIMITS.items():
        parts.append(f"SELECT 'account_batch', 'type_bounds', '{c}', CAST(line_no AS VARCHAR) FROM account_batch WHERE length({c}) > {n}")
    return _union_sql(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_TYPE_BOUNDS_SQL = _type_bounds_sql()
CHECK_UNIQUE_DOCUMENT_SQL = _unique_document_sql()
CHECK_BATCH_TYPES_SQL = _batch_types_sql()
