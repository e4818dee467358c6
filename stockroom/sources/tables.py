"""Load the shop's tables from a folder of Parquet files.

A table is presented under its declared schema: columns are selected by name
and cast to the declared type, so extra stored columns are never read and
Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import join_path, kind_of
from stockroom.sources import schemas


#: One folder of tables, or several, newest first: each table is read from the first that has it.
Folders = str | Sequence[str]
#: Ledger rows added to an existing ledger, and the highest ledger id issued before rows were deleted.
APPENDED_MOVES, LEDGER_SEQUENCE = "stock_moves_appended", "ledger_sequence"


def _each(folders: Folders) -> Sequence[str]:
    return [folders] if isinstance(folders, str) else folders


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """The path of a table in one folder: ``<name>.parquet`` or, as jobs write it, ``<name>``."""
    paths = (join_path(folder, f"{name}.parquet"), join_path(folder, name))
    return next((p for p in paths if kind_of(spark, p)), None)


def table_path(spark: SparkSession, folders: Folders, name: str) -> str:
    found = (find_table(spark, folder, name) for folder in _each(folders))
    return next((p for p in found if p), join_path(_each(folders)[-1], f"{name}.parquet"))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table: the files of the folder ``<name>.parquet``, or every file of that name under ``folder``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = join_path(folder, f"{name}.parquet")
    if kind_of(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types.

    A column the data lacks is added as NULL of its type (a missing field).
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def load_table(spark: SparkSession, folder: Folders, name: str) -> DataFrame:
    """One of the six relational tables under its declared schema."""
    return read_parquet(spark, table_path(spark, folder, name), schemas.RELATIONAL[name].schema)


def load_documents(spark: SparkSession, folder: Folders, name: str) -> DataFrame:
    """A document collection; missing fields read as NULL."""
    return read_parquet(spark, table_path(spark, folder, name), schemas.DOCUMENTS[name])


def load_batch(spark: SparkSession, folder: Folders, name: str) -> DataFrame:
    """A raw batch with its declared text schema (nothing typed but positions)."""
    return read_parquet(spark, table_path(spark, folder, name), schemas.BATCHES[name])


def load_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Documents from JSON Lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


class Shop:
    """Lazy access to every table of one shop.

    The tables lie in one folder, or in several: what jobs wrote, newest
    first, and then what they read.  Ledger rows that jobs appended count as
    part of the ledger.
    """

    def __init__(self, spark: SparkSession, folder: Folders):
        self.spark = spark
        self.folder = folder

    @property
    def stock_moves(self) -> DataFrame:
        moves = load_table(self.spark, self.folder, "stock_moves")
        for folder in _each(self.folder):
            if path := find_table(self.spark, folder, APPENDED_MOVES):
                moves = moves.unionByName(self.spark.read.schema(moves.schema).parquet(path).select(*moves.columns))
            if find_table(self.spark, folder, "stock_moves"):
                break
        return moves

    def issued_log_ids(self) -> DataFrame:
        """``log_id`` of all ledger rows, and the highest ones issued before jobs deleted rows."""
        ids = self.stock_moves.select("log_id")
        for folder in _each(self.folder):
            if path := find_table(self.spark, folder, LEDGER_SEQUENCE):
                ids = ids.union(self.spark.read.parquet(path).select("highest_log_id"))
        return ids

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RELATIONAL:
            return load_table(self.spark, self.folder, name)
        if name in schemas.DOCUMENTS:
            return load_documents(self.spark, self.folder, name)
        if name in schemas.BATCHES:
            return load_batch(self.spark, self.folder, name)
        raise AttributeError(name)
