"""Shared fixtures: one local Spark session, the sample folders, small shops."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from stockroom.session import build_session
from stockroom.sources import schemas


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not _configured_checkpoint_dir():
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="stockroom-test-", dir="/tmp")
    session = build_session("local[4]", app="stockroom-tests", shuffle_partitions=4, extra=extra)
    yield session


def _configured_checkpoint_dir() -> str | None:
    from pyspark import SparkConf
    return SparkConf().get("spark.checkpoint.dir", None)


@pytest.fixture(scope="session")
def small():
    """The smallest generated sample."""
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small sample with NULLs, repeated rows and repeated keys, when present."""
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample beside the scale folders")
    return path


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB over every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


ALL_SCHEMAS = {**{n: s.schema for n, s in schemas.RELATIONAL.items()}, **schemas.DOCUMENTS, **schemas.BATCHES}


def arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.ArrayType):
        return pa.list_(arrow_type(t.elementType))
    if isinstance(t, T.StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in t.fields])
    raise TypeError(t)


def write_table(path: str, schema: T.StructType, rows: list[tuple]) -> None:
    """Write rows (tuples in schema order) as one Parquet file."""
    fields = [(f.name, arrow_type(f.dataType)) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    arrays = []
    for (name, typ), values in zip(fields, cols):
        if isinstance(typ, pa.StructType) or isinstance(typ, pa.ListType):
            values = [_as_dicts(v, typ) for v in values]
        arrays.append(pa.array(list(values), type=typ))
    pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), path)


def _as_dicts(value, typ):
    if value is None:
        return None
    if isinstance(typ, pa.ListType):
        return [_as_dicts(v, typ.value_type) for v in value]
    if isinstance(typ, pa.StructType):
        if isinstance(value, dict):
            return value
        return {typ.field(i).name: _as_dicts(v, typ.field(i).type) for i, v in enumerate(value)}
    return value


@pytest.fixture
def make_shop(tmp_path):
    """Write small tables (name -> list of tuples) as a shop folder; tables
    not given are written empty."""

    def make(**tables):
        folder = tmp_path / "shop"
        folder.mkdir(exist_ok=True)
        for name, schema in ALL_SCHEMAS.items():
            write_table(str(folder / f"{name}.parquet"), schema, tables.get(name, []))
        return str(folder)

    return make
