"""Order a corpus for training so that each source follows its own weight over time.

A source's weight changes along a line through given points.  Integrated over
training time, the weights tell how many words the mix takes of each source.
A source's documents stand in a fixed shuffled order and are repeated when it
must give more words than it has; each copy begins after a known number of
its source's words, and the time by which the schedule has asked for that many
is the copy's place in training.  Sorting by place, range by range, gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.identity import rank_rows
from stockroom.operators.prefix import running_sum
from stockroom.session import join_path, stored

#: Words the mix takes, as a share of all words there are.
SHARE = 1.5
#: How often the mix may take a document.
REPEATS = 2
#: Average weights of the sources in order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: For each of these, its weight at the start and at the end, in averages: light sources lead, heavy ones follow.
SLOPES = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))

_WORD = r"[^\x20\x09-\x0D]+"


def _source_key(source: str) -> Column:
    """A source's name, or an empty string for NULL, so that it can be joined."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target``: by weight, but at most ``repeats`` times the size; the excess is shared out again."""
    full = F.col("source_size") * F.lit(float(repeats))
    rate = 0.0
    while True:
        over = F.col("weight") * F.lit(rate) >= full
        total, capped, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, full).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        new = (share * (total or 0) - capped) / weight if weight else rate
        if not weight or new <= rate * (1 + 1e-12):
            break
        rate = new
    # Without open sources the rate is that at which the last one filled up.
    asked = full if total and not weight else F.least(F.col("weight") * F.lit(rate), full)
    return sources.withColumn("target", F.when(F.col("weight") > 0, asked).otherwise(0.0))


def _time_of(part: Column) -> Column:
    """When the schedule ``points`` (weights at equal distances in time) has asked for this part of its total."""
    def within(s: Column) -> Column:
        a, b, rest = s["a"], s["b"], s["rest"]
        steps = F.size("points") - 1
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * rest * steps, F.lit(0.0)))
        along = F.coalesce(F.try_divide(2 * rest, a + root), F.lit(0.0))
        return F.least((s["at"] + F.least(along * steps, F.lit(1.0))) / steps, F.lit(1.0))

    asked = part * F.element_at("asked", -1)
    at = F.least(F.size(F.filter("asked", lambda x: x <= asked)), F.size("points") - 1) - 1
    step = F.transform(F.array(at), lambda i: F.struct(
        i.alias("at"), F.get("points", i).alias("a"), F.get("points", i + 1).alias("b"),
        (asked - F.get("asked", i)).alias("rest")))
    return F.transform(step, within)[0]


def mix_by_schedule(docs: DataFrame, schedule: DataFrame, share: float = SHARE, repeats: int = REPEATS,
                    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(id, source, size, source_size, target, places)``, one row for each row of ``docs``.

    ``schedule`` has one row per source: ``source`` and ``points``, two or
    more weights at equal distances from the start to the end of training.  A
    source that it lacks isn't taken.  ``places`` holds the time, from 0 to 1,
    of each copy that the mix takes; it is empty for a document left out.  A
    document is taken whole or not at all, so a source misses its target by
    half a document at most.  Texts without words (NULL too) have size 0;
    NULL is a source of its own.  Repeated rows are documents of their own.
    """
    sized = stored(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        _source_key(source_column).alias("source_key"),
        F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "mix")
    steps = F.size("points") - 1
    areas = F.transform(F.sequence(F.lit(1), steps), lambda i: (F.get("points", i - 1) + F.get("points", i)) / 2 / steps)
    sums = F.aggregate(areas, F.array(F.lit(0.0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    plans = schedule.select(_source_key("source").alias("source_key"), "points", sums.alias("asked"))
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = stored(sizes.join(plans, "source_key", "left")
                     .withColumn("weight", F.coalesce(F.element_at("asked", -1), F.lit(0.0))), "mix")
    sources = stored(_targets(sources, share, repeats).drop("weight"), "mix")
    shuffled = sized.withColumn("shuffle", F.xxhash64("id", F.lit(97)))
    summed = running_sum(shuffled, ["source_key"], ["shuffle", "id", "size"], "size", "upto")
    placed = summed.join(sources, "source_key")
    # Copy k of a document begins after k times its source and all documents before it.
    begin = F.col("upto") - F.col("size")
    copies = F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)),
                      lambda k: k * F.col("source_size") + begin + F.col("size") / 2 < F.col("target"))
    places = F.transform(copies, lambda k: _time_of((k * F.col("source_size") + begin) / F.col("target")))
    return placed.select("id", "source", "size", "source_size", "target", places.alias("places"))


def training_order(mixed: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per copy that a mix takes, sorted by its ``place``."""
    return mixed.withColumn("place", F.explode("places")).drop("places").orderBy("place", id_column)


def default_schedule(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1, over and over, for the sources in code-point order, NULL last."""
    names = docs.select(F.col("source").cast("string").alias("source")).distinct()
    ranked = rank_rows(names, [F.col("source").asc_nulls_last()], "rank")
    lines = F.array(*[F.array(*[F.lit(w * x) for x in slope]) for w, slope in zip(WEIGHTS, SLOPES)])
    return ranked.select("source", F.get(lines, F.pmod(F.col("rank") - 1, F.lit(len(WEIGHTS))).cast("int")).alias("points"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the default mix takes of every stored document, in training order."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    mixed = mix_by_schedule(docs, default_schedule(docs))
    return (mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * F.size("places")).alias("taken"), F.get("places", F.lit(0)).alias("place"))
            .orderBy(F.col("place").asc_nulls_last(), "doc_id"))
