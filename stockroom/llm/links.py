"""Comparing the rows of a group with each other without ever emitting pairs.

A group is cut into parts of a few dozen rows, and every two parts (and every
part with itself) meet in one block.  So each pair of a group is looked at
exactly once, a group of any size spreads over all tasks, and a task holds
one block at a time.  Blocks return one row per linked row: how many rows it
is linked to, and one row it is connected to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.graph import connected_components

#: Rows that one part of a group holds on average, unless told otherwise.
PART_ROWS = 64

#: Takes the rows of a block; returns a symmetric matrix telling which are linked.
FindLinks = Callable[[pa.Table], np.ndarray]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` rows by the links ``a[i]``-``b[i]``."""
    at = np.arange(n)
    while True:
        low = np.minimum(at[a], at[b])
        new = at.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == at).all():
            return at
        at = new


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows with equal ``block``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        if held and len(key) and held[-1]["block"][0].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low and held:
                yield pa.Table.from_batches(held)
                held = []
            if high > low:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _links_of_blocks(batches: Iterator[pa.RecordBatch], find: FindLinks) -> Iterator[pa.RecordBatch]:
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def ready() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*out)]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "n_links", "root"])

    for rows in blocks(batches):
        node, one_each = np.unique(rows["node"].to_numpy(), return_index=True)
        if len(node) < 2:
            continue
        if len(node) < len(rows):
            rows = rows.take(one_each)
        node, side = rows["node"].to_numpy(), rows["side"].to_numpy()
        linked = find(rows)
        np.fill_diagonal(linked, False)
        # Between two parts only pairs across them count: each part meets itself elsewhere.
        linked &= (side[:, None] != side[None, :]) | (side == 2)
        a, b = np.nonzero(linked)
        some = np.flatnonzero(linked.any(1))
        if len(some):
            n_links = linked @ rows["copies"].to_numpy()
            out.append((node[some], n_links[some], node[roots(len(node), a, b)[some]]))
        if len(out) >= 1000:
            yield ready()
    if out:
        yield ready()


def links_in_groups(rows: DataFrame, find: FindLinks, part_rows: int = PART_ROWS) -> DataFrame:
    """``(node, n_links, root)``, one row or more per linked node.

    ``rows`` has ``node`` (long), ``copies`` (long, how many originals the
    node stands for), ``group`` (long), ``size`` (rows in the group) and what
    ``find`` needs.  A repeated row counts once.  A node's links are the sum of its ``n_links``; its links
    connect it to the same nodes as its ``root``s do.
    """
    parts = F.greatest(F.ceil(F.col("size") / part_rows), F.lit(1)).cast("int")
    spread = (rows.withColumn("__parts", parts)
              .withColumn("__part", F.pmod(F.xxhash64("node", F.lit(11)), F.col("__parts")).cast("int"))
              .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))))
    low, high = F.least("__part", "__other"), F.greatest("__part", "__other")
    side = F.when(low == high, 2).when(F.col("__part") == low, 0).otherwise(1)
    met = (spread.withColumn("block", F.xxhash64("group", low, high)).withColumn("side", side)
           .drop("__parts", "__part", "__other", "group", "size"))
    return (met.repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda batches: _links_of_blocks(batches, find), "node long, n_links long, root long"))


def classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, class_id, n_links)`` for every node.

    ``nodes`` has ``node``, ``id`` (the smallest of its originals) and
    ``copies``; ``links`` comes from :func:`links_in_groups`.  ``class_id`` is
    the smallest id reachable over links, and ``n_links`` counts originals.
    """
    reached = connected_components(links, "node", "root").withColumnRenamed("vertex", "node")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = (nodes.join(reached, "node", "left").join(counts, "node", "left")
             .select("node", "id", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint())
    smallest = known.groupBy("component").agg(F.min("id").alias("class_id")).checkpoint()
    return known.join(smallest, "component").select("node", "class_id", "n_links")
