"""Connected components, in a number of steps that grows with the logarithm of the graph.

Each step points every vertex to its smallest neighbour, follows those
pointers once more, and then replaces both ends of every edge by what they
point to.  "Smallest" compares scrambled ids, so a long chain with ascending
ids shrinks as fast as any other graph.  Every step is made of aggregations
with map-side combining and of joins between written tables, which adaptive
execution can split where one vertex has very many edges.  Tables are written
rather than checkpointed, since Spark's size estimate of a checkpoint builds on
those before it and would grow beyond all memory over ten steps of joins.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir, stored


def _scramble(c: Column) -> Column:
    """A one-to-one mapping of longs to places in no order: the lower half decides what is added to the upper one."""
    return c.bitwiseXOR(F.shiftleft(F.xxhash64(c.bitwiseAND(0xFFFFFFFF)), 32))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(vertex, component)`` for every end of an edge; component is the smallest vertex reachable.

    ``a`` and ``b`` name the two long columns holding an edge's ends.  An
    edge with a NULL end is ignored; an edge from a vertex to itself only
    makes that vertex known.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    run = partial(stored, job="components")
    ends = run(edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
               .select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")))
    placed = run(ends.select("a").union(ends.select("b")).distinct()
                 .select(F.col("a").alias("vertex"), _scramble(F.col("a")).alias("at")))
    links = ends.select(_scramble(F.col("a")).alias("a"), _scramble(F.col("b")).alias("b")).filter("a != b")
    links = run(links.union(links.select(F.col("b"), F.col("a"))).distinct())
    while not links.isEmpty():
        to = run(links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")))
        onward = to.select(F.col("a").alias("to"), F.col("to").alias("next"))
        to = run(to.join(onward, "to").select("a", F.col("next").alias("to")))
        placed = run(placed.join(to.withColumnRenamed("a", "at"), "at", "left")
                     .select("vertex", F.coalesce("to", "at").alias("at")))
        links = run(links.join(to, "a").select("b", F.col("to").alias("new_a"))
                    .join(to.withColumnRenamed("a", "b"), "b")
                    .select(F.col("new_a").alias("a"), F.col("to").alias("b"))
                    .filter("a != b").distinct())
    smallest = run(placed.groupBy("at").agg(F.min("vertex").alias("component")))
    return placed.join(smallest, "at").select("vertex", "component")


def shared_group_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """``(member, component)`` of members (say items) linked by sharing a group (say an order).

    Each member is linked to the smallest member of its groups, so a group
    costs as many edges as it has members, not their square.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(member, group).filter(F.col(member).isNotNull() & F.col(group).isNotNull()).distinct()
    edges = edges.checkpoint()
    smallest = edges.groupBy(group).agg(F.min(member).alias("__smallest")).checkpoint()
    stars = edges.join(smallest, group).select(member, "__smallest")
    return connected_components(stars, member, "__smallest").withColumnRenamed("vertex", member)
