"""Find the known names that are one or two typing errors away from a given one.

Two names at distance 1 or 2 become equal when up to two letters are left out
of each.  So every name is filed under all texts that it gives with up to two
letters left out, and only names filed under the same text are compared.
This also holds for the first letters of two names alone, which bounds the
number of texts for long names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTANCE = 2
#: Letters are left out only among the first ones: 301 texts for each name at most.
FIRST = 24


def _one_left_out(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _filed(names: DataFrame, out: str) -> DataFrame:
    """Each different name with checksums of what is left of it."""
    first = F.substring("name", 1, FIRST)
    texts = names.select("name", F.array_distinct(_one_left_out(first)).alias("one"), first.alias("first")).select(
        "name", F.array_union(F.concat(F.array("first"), "one"), F.flatten(F.transform("one", _one_left_out))).alias("texts"))
    return texts.select(F.col("name").alias(out), F.explode(F.array_distinct(F.transform("texts", lambda text: F.xxhash64(text)))).alias("left"))


def similar_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``(name, known, distance)`` for all names of ``wanted`` and ``known`` at most two errors apart.

    Both have one column, ``name``.  An error is a letter too many, too few
    or wrong; case counts.  NULL is like nothing.
    """
    wanted, known = (names.filter(F.col("name").isNotNull()).distinct() for names in (wanted, known))
    # A short list of names is filed under hundreds of times as many texts: too many to send to every executor.
    pairs = _filed(wanted, "name").join(_filed(known, "known").hint("merge"), "left").select("name", "known").filter(
        F.abs(F.length("name") - F.length("known")) <= DISTANCE).distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known", DISTANCE)).filter("distance >= 0")
