"""Join all documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest.  Each text has a signature in every
tree; sorted, the signatures of a tree form a trie, in which texts with a
common prefix stand below one node.  A text is matched by its whole signatures
first.  Then its prefixes are shortened, each time in the tree where that adds
the fewest texts for what it gains, until a pair at the threshold is found with
the target probability.  So widespread boilerplate, which crowds some nodes,
is met in few trees.  Candidates are then compared exactly.

Texts with the same words in the same order are compared once, for all of
their documents.  Candidates are compared in blocks (:mod:`stockroom.llm.links`),
so thousands of near copies neither meet in one task nor turn into pairs.
Texts that many nodes connect are compared all with each other where that is
less work than to compare them node by node; in a long chain of loosely similar
texts it isn't.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.links import classes, links_in_groups
from stockroom.llm.words import Words, mixed, shingles, slices, words
from stockroom.operators.graph import connected_components
from stockroom.session import ensure_checkpoint_dir, join_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
RECALL = 0.995
#: Prefixes may be this much shorter, or longer, than if all trees used the same length.
SHORTER, LONGER = 1, 3
#: Up to so many texts below a node don't make it crowded.  A text's few partners must not sway where it looks for them.
CROWD = 1000
#: Bytes of a signature for each of its levels.
LEVEL_BYTES = 2
#: Shingles compared at once: bounds the memory of a block of long texts.
COLUMNS = 1 << 14


def even_depth(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix by which ``trees`` tries find a pair of this similarity often enough."""
    depth = 1
    while depth < 32 and 1 - (1 - similarity ** (depth + 1)) ** trees >= recall:
        depth += 1
    return depth


def depths_for(similarity: float, trees: int = TREES, recall: float = RECALL) -> range:
    """The lengths that a matched prefix may have; the last one is a whole signature."""
    even = even_depth(similarity, trees, recall)
    return range(max(1, even - SHORTER), even + LONGER + 1)


def text_keys(found: Words) -> np.ndarray:
    """A hash of each text's words in order."""
    place = np.arange(len(found.hash)) - np.repeat(found.first[:-1], np.diff(found.first))
    placed = mixed(found.hash ^ mixed(place.astype(np.uint64)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed)])
    return mixed(total[found.first[1:]] - total[found.first[:-1]])


def _signatures_of(found: Words, size: int, trees: int, levels: int) -> np.ndarray:
    """For each text with words its signature in every tree."""
    text, shingle = shingles(found, size)
    have, first = np.unique(text, return_index=True)
    out = np.zeros((len(have), trees, levels), ">u2")
    if not len(have):
        return out
    value = (shingle >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(5).integers(1 << 31, size=(trees, levels, 2), dtype=np.uint32)
    for tree in range(trees):
        for level, (times, plus) in enumerate(factors[tree]):
            least = np.minimum.reduceat(value * (times * np.uint32(2) + np.uint32(1)) + plus, first)
            out[:, tree, level] = mixed(least.astype(np.uint64)) & np.uint64(0xFFFF)
    return out


def _signed(batches: Iterator[pa.RecordBatch], size: int, trees: int, levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for piece in slices(batch.column(1)):
            found = words(piece)
            empty = np.diff(found.first) == 0
            keys = pa.array(text_keys(found).view(np.int64), mask=empty)
            ends = np.concatenate([[0], np.cumsum(~empty)]).astype(np.int32) * np.int32(trees * levels * LEVEL_BYTES)
            raw = _signatures_of(found, size, trees, levels).tobytes()
            signatures = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays([ids.slice(piece.first, len(piece)), keys, signatures],
                                             ["id", "text_key", "signatures"])


def _with_company(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Sorted signatures without those that share no prefix with the one before or after.

    The first and last of a batch stay, since their neighbours aren't seen.
    """
    for batch in batches:
        tree = batch["tree"].to_numpy()
        prefix = np.array([s[:shortest * LEVEL_BYTES] for s in batch["signature"].to_pylist()], object)
        same = (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1])
        yield batch.filter(pa.array(np.r_[True, same] | np.r_[same, True])) if len(batch) else batch


def chosen_depths(sizes: np.ndarray, depths: range, similarity: float, recall: float) -> np.ndarray:
    """For each text and tree how long a prefix to match.

    ``sizes[i, t, k]`` says how many texts share text ``i``'s prefix of length
    ``depths[k]`` in tree ``t``.  Where no node is crowded, all trees are
    shortened evenly.
    """
    gain = np.array([-math.log1p(-similarity ** d) for d in depths])
    rows, trees, last = np.arange(len(sizes)), np.arange(sizes.shape[1]), len(depths) - 1
    cost = np.maximum(sizes - CROWD, 0) + 0.5 ** np.asarray(depths, float)
    at = np.full(sizes.shape[:2], last)
    while (open_ := gain[at].sum(1) < -math.log1p(-recall)).any():
        up = np.maximum(at - 1, 0)
        added = cost[rows[:, None], trees, up] - cost[rows[:, None], trees, at]
        worth = np.divide(gain[up] - gain[at], added, out=np.full(at.shape, -1.0), where=at > 0)
        best = worth.argmax(1)
        go = open_ & (worth[rows, best] > 0)
        if not go.any():
            break
        at[rows[go], best[go]] -= 1
    return np.asarray(depths)[at]


def _matched_nodes(batches: Iterator[pa.RecordBatch], trees: int, depths: range, similarity: float,
                   recall: float) -> Iterator[pa.RecordBatch]:
    """The nodes below which each text looks for others."""
    for batch in batches:
        shared = batch["shared"]
        text = np.repeat(np.arange(len(batch)), shared.value_lengths().to_numpy())
        tree, depth, size, node = (shared.flatten().field(k).to_numpy() for k in range(4))
        sizes = np.ones((len(batch), trees, len(depths)), np.int64)
        sizes[text, tree, depth - depths[0]] = size
        matched = chosen_depths(sizes, depths, similarity, recall)[text, tree] == depth
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(node[matched]))], ["node"])


def forest_nodes(texts: DataFrame, similarity: float, trees: int, recall: float) -> DataFrame:
    """``(text_key, tree, node)``: in each tree the widest node in which a text is to be compared, if any.

    ``texts`` has ``text_key`` and ``signatures``.
    """
    depths = depths_for(similarity, trees, recall)
    width = depths[-1] * LEVEL_BYTES
    one: list[Column] = [F.substring("signatures", t * width + 1, width) for t in range(trees)]
    tries = (texts.select("text_key", F.posexplode(F.array(*one)).alias("tree", "signature"))
             .repartitionByRange("tree", "signature", "text_key").sortWithinPartitions("tree", "signature")
             .mapInArrow(lambda batches: _with_company(batches, depths[0]),
                         "text_key long, tree int, signature binary").checkpoint())
    prefixes = [F.struct(F.lit(d).alias("depth"),
                         F.xxhash64("tree", F.substring("signature", 1, d * LEVEL_BYTES)).alias("node")) for d in depths]
    below = tries.select("text_key", "tree", F.inline(F.array(*prefixes)))
    sizes = below.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    below = below.join(sizes, "node").checkpoint()
    matched = (below.groupBy("text_key").agg(F.collect_list(F.struct("tree", "depth", "size", "node")).alias("shared"))
               .mapInArrow(lambda batches: _matched_nodes(batches, trees, depths, similarity, recall), "node long")
               .distinct())
    return below.join(matched, "node").groupBy("text_key", "tree").agg(F.min_by("node", "depth").alias("node"))


def comparison_groups(nodes: DataFrame) -> DataFrame:
    """``(text_key, places)`` with the groups in which each text is compared.

    A place has ``group``, ``size`` (texts in the group) and ``earlier``: a
    pair that shares one of these groups is compared there.  Texts connected by
    nodes form one group, unless comparing them node by node is less work.
    """
    nodes = nodes.checkpoint()
    known = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("text_key").alias("tied_to"))
    tied = nodes.join(known, "node").checkpoint()
    reached = connected_components(tied, "text_key", "tied_to").withColumnRenamed("vertex", "text_key")
    listed = (tied.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("tree", "node", "size"))).alias("nodes"),
                                           F.sum("size").alias("work"))
              .join(reached, "text_key").checkpoint())
    whole = (listed.groupBy("component").agg(F.count(F.lit(1)).alias("texts"), F.sum("work").alias("work")).checkpoint())
    one_group = F.array(F.struct(F.col("component").alias("group"), F.col("texts").alias("size"),
                                 F.array().cast("array<long>").alias("earlier")))
    by_node = F.transform("nodes", lambda x, i: F.struct(x["node"].alias("group"), x["size"].alias("size"),
                                                         F.slice("nodes.node", F.lit(1), i).alias("earlier")))
    return (listed.drop("work").join(whole, "component")
            .select("text_key", F.when(F.col("texts") * F.col("texts") <= F.col("work"), one_group)
                    .otherwise(by_node).alias("places")))


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct shingles; a row whose text isn't the awaited one goes."""
    for batch in batches:
        rest = batch.select(["text_key", "copies", "places"])
        for piece in slices(batch["text"]):
            found = words(piece)
            text, shingle = shingles(found, size)
            awaited = rest["text_key"].to_numpy()[piece.first:piece.first + len(piece)]
            right = np.flatnonzero(text_keys(found).view(np.int64) == awaited)
            cuts = np.searchsorted(text, np.arange(len(piece) + 1))
            sets = [np.unique(shingle[cuts[i]:cuts[i + 1]]).tobytes() for i in right]
            own = rest.take(pa.array(right + piece.first))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sets, pa.binary())],
                                             ["node", "copies", "places", "shingles"])


def similar(rows: pa.Table, similarity: float) -> np.ndarray:
    """Which rows' shingle sets have at least this Jaccard similarity."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        has = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)), np.float32)
        has[row[some], column[some] - low] = 1
        common += has @ has.T
    return common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9


def _compared_earlier(rows: pa.Table) -> np.ndarray:
    """Which rows also share a group that comes before this one."""
    earlier = rows["earlier"].combine_chunks()
    has = np.zeros((len(rows), 0), np.float32)
    if len(earlier.flatten()):
        groups, column = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
        has = np.zeros((len(rows), len(groups)), np.float32)
        has[np.repeat(np.arange(len(rows)), earlier.value_lengths().to_numpy()), column] = 1
    return has @ has.T > 0


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``(id, class_id, n_links)``, one row for each row of ``docs``.

    ``class_id`` is the smallest id that can be reached over links, a
    document's own if it has none.  ``n_links`` counts the other documents
    linked directly, copies included.  Ids are longs.  Texts without a word
    (NULL and empty ones too) are linked to nothing.  A row without an id is
    returned with a NULL class and no links, and is compared with nothing.
    Repeated rows count as copies of each other.  Other columns aren't read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    levels = depths_for(similarity, trees, recall)[-1]
    signed = docs.mapInArrow(lambda batches: _signed(batches, shingle_words, trees, levels),
                             "id long, text_key long, signatures binary").checkpoint()
    texts = (signed.filter("id is not null and text_key is not null").groupBy("text_key")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("signatures").alias("signatures"))
             .checkpoint())
    members = (comparison_groups(forest_nodes(texts, similarity, trees, recall))
               .join(texts.drop("signatures"), "text_key").select("id", "text_key", "copies", "places").checkpoint())
    sets = (docs.join(members, "id")
            .mapInArrow(lambda batches: _shingle_sets(batches, shingle_words),
                        T.StructType([T.StructField("node", T.LongType()), members.schema["copies"],
                                      members.schema["places"], T.StructField("shingles", T.BinaryType())]))
            .select("node", "copies", "shingles", F.inline("places")))
    links = links_in_groups(sets, lambda rows: similar(rows, similarity) & ~_compared_earlier(rows)).checkpoint()
    known = (classes(texts.select(F.col("text_key").alias("node"), "id", "copies"), links)
             .withColumnRenamed("node", "text_key").checkpoint())
    found = signed.select("id", "text_key").join(known, "text_key", "left")
    has_id = F.col("id").isNotNull()
    return found.select("id", F.when(has_id, F.coalesce("class_id", "id")).alias("class_id"),
                        F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    Rows with equal ids and texts are one document; equal ids with different
    texts are different ones.  Texts without a word all stay.
    """
    keyed = docs.withColumn("__key", F.xxhash64(id_column, text_column))
    found = near_duplicates(keyed, "__key", text_column, **how)
    first = found.filter("id = class_id").select(F.col("id").alias("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every stored document."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
