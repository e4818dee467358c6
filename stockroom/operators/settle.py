"""Insert rows in order where each may collide with one before it, without going through all of them one by one.

A row is inserted unless an inserted row before it holds one of its values,
and the first row of a batch that isn't inserted ends the batch.  Rows that
hold all their values first are settled together, then those that collide with
them.  Two such rounds leave only chains of collisions, rarely any.  Each
group of rows linked by such chains is then replayed in order, side by side
with the other groups, so the length of a chain doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.graph import connected_components
from stockroom.session import ensure_checkpoint_dir

ROUNDS = 2
INSERTED, REFUSED, OPEN = "inserted", "refused", "open"


def _round(state: DataFrame, keys: DataFrame) -> DataFrame:
    """Settle the rows that hold all their values first, and those that collide with rows inserted before."""
    live = keys.join(state, "line_no").filter(F.col("state") != REFUSED)
    holders = live.groupBy("kind", "key").agg(
        F.min("line_no").alias("first_live"), F.min(F.when(F.col("state") == INSERTED, F.col("line_no"))).alias("first_in"))
    per_line = keys.join(holders, ["kind", "key"]).groupBy("line_no").agg(
        F.max(F.coalesce(F.col("first_in") < F.col("line_no"), F.lit(False))).alias("blocked"),
        F.min(F.col("first_live") == F.col("line_no")).alias("clear"))
    lines = state.join(per_line, "line_no", "left").withColumns(
        {"blocked": F.coalesce("blocked", F.lit(False)), "clear": F.coalesce("clear", F.lit(True))})
    open_ = F.col("state") == OPEN
    per_batch = lines.groupBy("batch_no").agg(
        F.min(F.when((F.col("state") == REFUSED) | (open_ & F.col("blocked")), F.col("line_no"))).alias("stop"),
        F.min(F.when(open_ & ~F.col("blocked") & ~F.col("clear"), F.col("line_no"))).alias("pending"))
    return lines.join(per_batch, "batch_no").select(
        "line_no", "batch_no",
        F.when(~open_, F.col("state")).when(F.coalesce(F.col("line_no") >= F.col("stop"), F.lit(False)), REFUSED)
        .when(F.col("clear") & F.coalesce(F.col("line_no") < F.col("pending"), F.lit(True)), INSERTED).otherwise(OPEN).alias("state"))


def _replayed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through rows sorted by group and line; only the values taken in the current group are remembered."""
    group, taken, stopped = None, set(), set()
    for part in rows:
        states = []
        for row in part.itertuples():
            if row.component != group:
                group, taken, stopped = row.component, set(), set()
            if row.blocked or row.batch_no in stopped or not taken.isdisjoint(row.values):
                stopped.add(row.batch_no)
                states.append(REFUSED)
            else:
                taken.update(row.values)
                states.append(INSERTED)
        yield pd.DataFrame({"line_no": part["line_no"], "batch_no": part["batch_no"], "state": states})


def _replay(state: DataFrame, keys: DataFrame) -> DataFrame:
    """Settle all open rows."""
    open_ = state.filter(F.col("state") == OPEN)
    inserted = state.filter(F.col("state") == INSERTED).select("line_no")
    taken = keys.join(inserted, "line_no", "left_semi").select("kind", "key").distinct().withColumn("taken", F.lit(True))
    held = keys.join(open_.select("line_no"), "line_no", "left_semi")
    # A value is named by the first open row that holds it.
    first = held.groupBy("kind", "key").agg(F.min("line_no").alias("holder"))
    held = held.join(first, ["kind", "key"]).join(taken, ["kind", "key"], "left").checkpoint()
    begins = open_.groupBy("batch_no").agg(F.min("line_no").alias("holder"))
    links = held.select("line_no", "holder").union(open_.join(begins, "batch_no").select("line_no", "holder"))
    groups = connected_components(links, "line_no", "holder").withColumnRenamed("vertex", "line_no")
    values = held.groupBy("line_no").agg(
        F.collect_list(F.concat_ws(":", "kind", "holder")).alias("values"), F.max(F.coalesce("taken", F.lit(False))).alias("blocked"))
    rows = (open_.drop("state").join(groups, "line_no").join(values, "line_no", "left")
            .withColumns({"values": F.coalesce("values", F.array().cast("array<string>")), "blocked": F.coalesce("blocked", F.lit(False))}))
    replayed = (rows.repartition("component").sortWithinPartitions("component", "line_no")
                .mapInPandas(_replayed, "line_no long, batch_no long, state string"))
    return state.filter(F.col("state") != OPEN).unionByName(replayed)


def insert_in_order(lines: DataFrame, keys: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """``(line_no, batch_no, state)``: ``inserted`` or ``refused`` for every row of ``lines`` (``line_no``, ``batch_no``).

    ``keys`` (``line_no``, ``kind``, ``key``) are the values that no two
    inserted rows may share.  Rows in ``refused`` (``line_no``) are refused
    whatever comes before them.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    state = lines.select("line_no", "batch_no", F.lit(OPEN).alias("state"))
    if refused is not None:
        stops = lines.join(refused, "line_no", "left_semi").groupBy("batch_no").agg(F.min("line_no").alias("stop"))
        state = state.join(stops, "batch_no", "left").select(
            "line_no", "batch_no", F.when(F.col("line_no") >= F.col("stop"), REFUSED).otherwise(OPEN).alias("state"))
    state = state.checkpoint()
    for _ in range(ROUNDS):
        state = _round(state, keys).checkpoint()
        if state.filter(F.col("state") == OPEN).isEmpty():
            return state
    return _replay(state, keys).checkpoint()
