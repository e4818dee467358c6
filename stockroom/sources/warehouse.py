"""Writing job results as Parquet tables.

Tables are never overwritten in place: a change writes a new version to a
fresh folder, because overwriting a path that the same plan reads deletes the
input before it is read.  Appends to a ledger are written as named segments,
so replaying the same append rewrites the same segment instead of adding it
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import join_path, kind_of, new_run_dir


def content_name(rows: DataFrame) -> str:
    """A name made from the rows' content alone.

    A segment named so is replaced, not added again, when the same rows are
    written once more.
    """
    count, total = rows.select(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()
    return f"n{count}-h{total or 0}"


class Output:
    """The folder one job run writes its tables into."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, job)

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back from storage."""
        path = self.path(name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def write_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` (idempotent on replay)."""
        path = self.path(name)
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .parquet(path))
        return self.spark.read.schema(df.schema).parquet(path)

    def has(self, name: str) -> bool:
        """Whether table ``name`` has been written with any rows (or, if partitioned, any partition)."""
        path = self.path(name)
        if not kind_of(self.spark, path):
            return False
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = at.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(at)
        return any(f.getPath().getName()[0] not in "_." for f in files)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read table ``name``; with ``schema``, an empty partitioned table reads as empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))
