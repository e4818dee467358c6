"""Link vectors of the same label whose cosine similarity is 0.93 or more.

Vectors are projected onto many random directions.  Two similar vectors lie
close together in most of these projections, two others in few.  So each
projection is sorted, a window is laid around every vector, and the windows
in which a pair meets are counted.  The count that a pair must reach is the
largest one that a pair at the threshold still reaches with the target
probability; pairs that reach it are compared exactly.

Counting takes place within cells: vectors with close values in the first few
projections of a table.  More vectors make for finer cells and for more
tables, each with other projections, so that a pair at the threshold shares a
cell of some table with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.links import classes, links_in_groups
from stockroom.session import ensure_checkpoint_dir, join_path

SIMILARITY = 0.93
RECALL = 0.9995
#: Projections whose windows are counted.
WINDOWS = 32
#: Half a window and a cell's side, in distances of a pair at the threshold.
HALF_WINDOW, CELL_SIDE = 1.5, 4.0
PART_ROWS = 512


def least_count(recall: float = RECALL) -> int:
    """Of WINDOWS windows, how many a pair at the threshold shares with this probability."""
    one = 2 * NormalDist().cdf(HALF_WINDOW) - 1
    below, least = 0.0, 0
    while below + (now := math.comb(WINDOWS, least) * one ** least * (1 - one) ** (WINDOWS - least)) <= 1 - recall:
        below, least = below + now, least + 1
    return least


def cells_for(group_rows: int, similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """``(sides, tables)`` with which the fewest copies of vectors are compared.

    ``sides`` projections make a cell.  Without any, one table whose only
    cell is the whole label is complete.
    """
    distance = math.sqrt(2 - 2 * similarity)
    near = 1 - math.sqrt(2 / math.pi) / CELL_SIDE
    far = min(0.9, CELL_SIDE * distance / (2 * math.sqrt(math.pi)))
    best = (math.inf, 0, 1)
    for sides in range(24):
        tables = 1 if not sides else math.ceil(math.log(1 - recall) / math.log(1 - near ** sides))
        best = min(best, (tables * max(1.0, group_rows * far ** sides / PART_ROWS), sides, tables))
    return best[1:]


def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([dimensions, seed]).standard_normal((dimensions, count))


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_numbers(units: np.ndarray, sides: int, tables: int, similarity: float) -> np.ndarray:
    """For each vector its cell in every table."""
    if not sides:
        return np.zeros((len(units), tables), np.int64)
    side = CELL_SIDE * math.sqrt(2 - 2 * similarity)
    shift = np.random.default_rng(sides).random(sides * tables)
    at = np.floor(units @ _directions(units.shape[1], sides * tables, 1) / side + shift).astype(np.int64)
    out = np.zeros((len(units), tables), np.int64)
    for k in range(sides):
        out = out * 1_000_003 + at[:, k::sides]
    return out


def _with_cells(batches: Iterator[pa.RecordBatch], sides: int, tables: int,
                similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            cells = _cell_numbers(_units(rows["embedding"]), sides, tables, similarity)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * tables
            yield rows.append_column("cells", pa.ListArray.from_arrays(ends, pa.array(cells.ravel())))


def shared_windows(units: np.ndarray, similarity: float) -> np.ndarray:
    """For each pair, in how many sorted projections the second lies in the first's window."""
    half = HALF_WINDOW * math.sqrt(2 - 2 * similarity)
    count = np.zeros((len(units), len(units)), np.uint8)
    for value in (units @ _directions(units.shape[1], WINDOWS, 2)).T:
        order = np.argsort(value, kind="stable")
        place = np.empty(len(order), np.int16)
        place[order] = np.arange(len(order))
        low = np.searchsorted(value[order], value - half, "left").astype(np.int16)
        high = np.searchsorted(value[order], value + half, "right").astype(np.int16)
        count += (place >= low[:, None]) & (place < high[:, None])
    return count


def _similar(rows: pa.Table, sides: int, tables: int, similarity: float, least: int) -> np.ndarray:
    units = _units(rows["embedding"])
    linked = shared_windows(units, similarity) >= least
    linked |= linked.T
    linked &= units @ units.T >= similarity
    table = rows["table"][0].as_py()
    if table:
        # A pair counts in the first table in which it shares a cell.
        a, b = np.nonzero(linked)
        cells = _cell_numbers(units, sides, tables, similarity)[:, :table]
        for t in range(table):
            again = cells[a, t] == cells[b, t]
            linked[a[again], b[again]] = False
    return linked


def vector_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      label_column: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """``(id, n_links, component_id)``, one row for each row of ``vectors``.

    Two vectors are linked if they have the same label and length and at
    least this cosine, computed in double precision.  A vector that is NULL,
    empty or zero, holds a NULL or an infinite or undefined number, or has no
    label is linked to nothing.  ``n_links`` counts the other vectors linked
    directly, copies included; ``component_id`` is the smallest id reachable,
    the vector's own if it has no links.  A row without an id gets a NULL
    component and no links.  Other columns aren't read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("embedding"),
                             F.col(label_column).alias("label"))
    sound = ("id is not null and label is not null and exists(embedding, x -> x != 0) "
             "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    keyed = vectors.withColumn("node", F.when(F.expr(sound), F.xxhash64("label", "embedding")))
    nodes = (keyed.filter("node is not null").groupBy("node", "label", "embedding")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sides, tables = cells_for(largest, similarity)
    least = least_count()
    schema = nodes.select("node", "copies", "label", "embedding").schema.add("cells", T.ArrayType(T.LongType()))
    placed = (nodes.select("node", "copies", "label", "embedding")
              .mapInArrow(lambda batches: _with_cells(batches, sides, tables, similarity), schema)
              .select("node", "copies", "embedding", "label", F.posexplode("cells").alias("table", "cell"))
              .withColumn("group", F.xxhash64("label", F.size("embedding"), "table", "cell")).drop("label", "cell"))
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").checkpoint()
    links = links_in_groups(placed.join(sizes, "group"),
                            lambda rows: _similar(rows, sides, tables, similarity, least), PART_ROWS).checkpoint()
    known = classes(nodes.select("node", "id", "copies"), links).checkpoint()
    found = keyed.select("id", "node").join(known, "node", "left")
    has_id = F.col("id").isNotNull()
    return found.select("id", F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                        F.when(has_id, F.coalesce("class_id", "id")).alias("component_id"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every stored vector, and whether it is the one of its component to keep."""
    vectors = spark.read.parquet(join_path(folder, "embeddings.parquet"))
    found = vector_duplicates(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
