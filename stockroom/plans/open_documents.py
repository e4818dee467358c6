"""Documents whose fields and types are unknown or changing: load them as they are, and see what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom.session import stored
from stockroom.sources.warehouse import Output

#: Depths of nesting that one pass over the documents counts.
DEPTHS = 4


def _kind(value: Column) -> Column:
    """The JSON type of a VARIANT."""
    kinds = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    names = F.create_map(*[F.lit(text) for pair in kinds.items() for text in pair])
    # The type of an object or array goes on with what it holds: OBJECT<a: BIGINT>.
    return F.coalesce(F.try_element_at(names, F.substring_index(F.schema_of_variant(value), "<", 1)), F.lit("number"))


def _within(held: Column) -> Column:
    """What an object or array holds, each part with its path."""
    def part(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"), _kind(value).alias("type"))

    path, value = held["path"], held["value"]
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(
        F.transform(fields, lambda x: part(F.when(path == "", x["key"]).otherwise(F.concat(path, F.lit("."), x["key"])), x["value"])),
        F.transform(elements, lambda x: part(F.concat(path, F.lit("[]")), x)))


def _names(held: DataFrame, depths: range) -> DataFrame:
    """What ``held`` objects and arrays hold at ``depths``, as (collection, names, held): one name per value."""
    level = held.select("collection", F.array().cast("array<string>").alias("names"), "held")
    for depth in depths:
        level = level.select("collection", "names", F.flatten(F.transform("held", _within)).alias("parts"))
        # Types have no blanks: the second one ends the type.
        own = F.transform("parts", lambda x: F.concat(F.lit(f"{depth} "), x["type"], F.lit(" "), x["path"]))
        level = level.select("collection", F.concat("names", own).alias("names"),
                             F.filter("parts", lambda x: x["type"].isin("object", "array")).alias("held"))
    return level


def field_types(documents: DataFrame) -> DataFrame:
    """Which types each field of ``documents`` (``collection``, ``doc``) holds, and how often.

    A field is named by its path: ``items[]`` stands for the elements of
    ``items``, ``items[].qty`` for a field of theirs.  One pass counts
    ``DEPTHS`` depths of nesting; only deeper documents need another.  A
    document is counted where it lies, so only totals move between tasks.
    """
    found, first = [], 1
    held = documents.select("collection", F.array(F.struct(F.lit("").alias("path"), F.col("doc").alias("value"))).alias("held"))
    while True:
        level = _names(held, range(first, first + DEPTHS))
        once = F.transform(F.array_distinct("names"), lambda name: F.struct(name.alias("name"), F.lit(1).alias("documents"), F.lit(0).alias("values")))
        each = F.transform("names", lambda name: F.struct(name.alias("name"), F.lit(0).alias("documents"), F.lit(1).alias("values")))
        totals = (level.select("collection", F.inline(F.concat(once, each))).groupBy("collection", "name")
                  .agg(F.sum("documents").alias("documents"), F.sum("values").alias("values")))
        depth, kind = F.substring_index("name", " ", 1), F.substring_index(F.substring_index("name", " ", 2), " ", -1)
        start = F.length(F.substring_index("name", " ", 2)) + 2
        # Kept, as they also tell whether anything lies deeper.
        totals = stored(totals.select("collection", F.substring("name", start, F.length("name")).alias("path"), kind.alias("type"),
                                      "documents", "values", depth.cast("int").alias("depth")), "field_types")
        found.append(totals.drop("depth"))
        first += DEPTHS
        if totals.filter((F.col("depth") == first - 1) & F.col("type").isin("object", "array")).isEmpty():
            return reduce(DataFrame.unionByName, found)
        held = level.select("collection", "held").filter(F.size("held") > 0)


def profile_document_fields(spark: SparkSession, feed: str, out_dir: str | None = None) -> DataFrame:
    """Load the JSON Lines at ``feed``, each with a ``collection`` and a ``doc``, and count their fields by type.

    No schema is declared or guessed: ``doc`` is stored as VARIANT, which
    keeps every value with its type.  Lines that aren't such an object are
    quarantined as received; the feed is read again only if there are any.
    """
    out = Output(spark, "profile_document_fields", out_dir)
    lines = spark.read.text(feed).withColumn("line", F.try_parse_json("value"))
    lines = lines.select("value", F.try_variant_get("line", "$.collection", "string").alias("collection"),
                         F.try_variant_get("line", "$.doc", "variant").alias("doc"))
    sound = F.col("collection").isNotNull() & F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    seen = Observation()
    documents = out.write(lines.observe(seen, F.count_if(~sound).alias("bad")).filter(sound)
                          .select("collection", F.monotonically_increasing_id().alias("number"), "doc"), "documents")
    bad = lines.filter(~sound) if seen.get["bad"] else lines.limit(0)
    out.write(bad.select("value"), "quarantine")
    return field_types(documents)
