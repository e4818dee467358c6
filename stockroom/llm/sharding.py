"""Shuffle rows uniformly into shards whose sizes differ by one row at most.

Giving each row a random shard would leave the sizes to chance.  Here the
numbers come first: how many rows each input partition sends to each shard
is one draw of the table of such counts that a perfect shuffle would show,
a multivariate hypergeometric one.  Each partition then deals its counts to
its own rows at random, the rows are exchanged, and every shard is put into
random order.  Any order of all rows is equally likely.

The table is never written down.  Partitions are halved again and again, and
a seed for each half tells how many rows of each shard fall to it.  So every
task finds its own counts in a few steps, and a task that runs again finds
the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir, join_path

SHARDS = 24
#: Rows of a shard that one task puts in order, on average: a shard of any size spreads over many tasks.
PIECE_ROWS = 1 << 16
#: numpy draws from fewer rows than this.
NUMPY_ROWS = 10 ** 9
KEY_BITS = 62

#: A range of partitions, and the rows of each shard that they hold together.
Part = tuple[int, int, np.ndarray]


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``good + bad`` rows, are good ones."""
    if good + bad < NUMPY_ROWS:
        return int(rng.hypergeometric(good, bad, drawn))
    total = good + bad
    mean = drawn * (good / total)
    spread = 12 * (mean * (bad / total) * ((total - drawn) / total)) ** 0.5 + 12
    low, high = max(0, drawn - bad, int(mean - spread)), min(good, drawn, int(mean + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def deal(rng: np.random.Generator, places: np.ndarray, drawn: int) -> np.ndarray:
    """How many of each shard's ``places`` fall to ``drawn`` rows."""
    out, rest = np.zeros(len(places), np.int64), int(places.sum())
    for shard, own in enumerate(places.tolist()):
        rest -= own
        out[shard] = hypergeometric(rng, own, rest, drawn)
        drawn -= int(out[shard])
    return out


def halves(part: Part, before: np.ndarray, seed: int) -> tuple[Part, Part]:
    """Split a range of partitions; ``before[p]`` counts the rows of all partitions before ``p``."""
    low, high, places = part
    middle = (low + high) // 2
    left = deal(np.random.default_rng([seed, low, high]), places, int(before[middle] - before[low]))
    return (low, middle, left), (middle, high, places - left)


def counts_of(partition: int, start: Part, before: np.ndarray, seed: int) -> np.ndarray:
    """How many rows a partition sends to each shard."""
    while start[1] - start[0] > 1:
        left, right = halves(start, before, seed)
        start = left if partition < left[1] else right
    return start[2]


def _dealt(partitions: Iterator[pa.Array], starts: list[Part], before: np.ndarray, seed: int) -> Iterator[pa.Array]:
    """The shard and a random sort key for each row of one partition."""
    left = rng = None
    for column in partitions:
        if left is None and len(column):
            partition = column[0].as_py()
            start = next(s for s in starts if s[0] <= partition < s[1])
            left, rng = counts_of(partition, start, before, seed), np.random.default_rng([seed, partition])
        shard = key = np.zeros(0, np.int64)
        if len(column):
            here = deal(rng, left, len(column))
            left = left - here
            shard = rng.permutation(np.repeat(np.arange(len(left)), here))
            key = rng.integers(1 << KEY_BITS, size=len(column))
        yield pa.StructArray.from_arrays([pa.array(shard, pa.int32()), pa.array(key, pa.int64())], ["shard", "key"])
    if left is not None and left.any():
        raise RuntimeError("A partition has fewer rows than were counted before")


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 7, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``rows`` with two more columns: ``shard``, from 0 to ``shards - 1``, and ``slot``, the place in it from 0 on.

    Shard sizes differ by one row at most; with fewer rows than shards, some
    shards stay empty.  Every row is placed by itself, whatever it holds, so
    NULLs, equal rows and hot keys don't matter.  Columns named ``shard`` or
    ``slot`` are replaced.  The same partitions and seed give the same result.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # The partitions must hold the same rows, in the same order, when they are counted and when they are dealt.
    fixed = rows.select(F.struct(*columns).alias("row")).checkpoint().withColumn("partition", F.spark_partition_id())
    sizes = {r["partition"]: r["count"] for r in fixed.groupBy("partition").count().collect()}
    before = np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)])]).astype(np.int64)
    total = int(before[-1])
    waiting, starts = [(0, len(before) - 1, np.array([(total + shards - 1 - s) // shards for s in range(shards)]))], []
    while waiting:
        part = waiting.pop()
        if part[1] - part[0] > 1 and part[2].sum() >= NUMPY_ROWS:
            waiting += halves(part, before, seed)
        else:
            starts.append(part)
    sent = spark.sparkContext.broadcast((starts, before))

    def dealt(partitions: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _dealt(partitions, *sent.value, seed)

    place = F.arrow_udf(dealt, "struct<shard: int, key: long>").asNondeterministic()
    # A shard is ordered in pieces, each with its own range of keys.
    pieces = 1 + total // (shards * piece_rows)
    piece = F.floor(F.col("key") / F.lit((1 << KEY_BITS) / pieces)).cast("int")
    out = (fixed.withColumn("place", place("partition")).select("row", "place.*").withColumn("piece", piece))
    counts = out.groupBy("shard", "piece").count()
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "piece").orderBy("key")
    return (out.withColumn("within", F.row_number().over(within)).join(first, ["shard", "piece"])
            .select("row.*", "shard", (F.col("first") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every stored document, with its stored size and its text's checksum.

    ``law`` names what the shards have in common: ``rows``, equal counts.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
