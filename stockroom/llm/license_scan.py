"""Find license phrases and notices in every text by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a template matches a
block that holds enough of its distinct words.  A template's words are sorted
by how often they occur in the whole corpus, rarest first.  A matching block
must then hold one of the template's first words (prefix filter), enough words
that occur in templates at all (length filter), and enough of them from the
first common one on (positional filter); only blocks that pass are compared.
A phrase is a template whose words must all be there and stand in a row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.words import Words, slices, word_hashes, words
from stockroom.session import join_path

MATCHES = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("phrase", T.BooleanType()),
    T.StructField("word", T.LongType()), T.StructField("share", T.DoubleType())]))
#: Words of a block, and from one block's begin to the next, for templates of up to STRIDE words.
BLOCK, STRIDE = 64, 32


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: The share of the template's distinct words that a block must hold; None for a phrase.
    containment: float | None = None
    #: Phrases that tell the license from similar ones: each must stand in the block as it is.
    names: tuple[str, ...] = ()


PHRASES = (Template("mit", "mit license"), Template("apache", "apache license"),
           Template("gpl", "general public license"))
# Terms that Creative Commons licenses add to attribution, and the GNU licenses with their versions.
CC_TERMS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
GNU_LICENSES = (("AGPL-3.0", "Affero General", "3"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))


def _creative_commons(terms: str) -> Iterator[Template]:
    """A license by its short and its long name."""
    long = "-".join(["Attribution", *(CC_TERMS[t] for t in terms.split("-")[1:])])
    yield Template(f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0", 0.85, (f"CC {terms} 4.0",))
    yield Template(f"CC-{terms}-4.0", f"Licensed under a Creative Commons {long} 4.0 International License", 0.85, (f"Commons {long} 4.0",))


# Sentences by which works name their license, under its SPDX identifier; BSD licenses share theirs.
NOTICES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", 0.85, ("Apache License, Version 2.0",)),
    Template("BSD", "Redistribution and use in source and binary forms, with or without modification, "
                    "are permitted provided that the following conditions are met", 0.85),
    *(t for terms in CC_LICENSES for t in _creative_commons(terms)),
    *(Template(label, f"This work is licensed under the GNU {kind} Public License, version {version}", 0.85,
               (f"GNU {kind} Public License, version {version}",)) for label, kind, version in GNU_LICENSES),
    Template("MIT", "Released under the MIT License", 0.85, ("MIT License",)),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", 0.85,
             ("Mozilla Public License",)),
)
# What license texts and file headers grant, for works that don't name their license.
PERMISSIONS = (
    Template("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                        "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                        "reproduce, display, distribute, execute, and transmit the Software", 0.85),
    *(Template(label, f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
                      f"published by the Free Software Foundation, either version {version} of the License", 1.0,
               (f"GNU {kind} Public License as published", f"version {version} of the License"))
      for label, kind, version in GNU_LICENSES),
    Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                    "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                    "copies", 0.85),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                    "furnished to do so, subject to the following conditions", 0.85),
    Template("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
                     "applications, and to alter it and redistribute it freely, subject to the following restrictions", 0.85),
)


def _places(block: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where a phrase stands in a block, both as ranks."""
    there = np.ones(max(0, len(block) - len(phrase) + 1), bool)
    for at, word in enumerate(phrase):
        there &= block[at:at + len(there)] == word
    return np.flatnonzero(there)


class _Index:
    """Templates by the words that their prefix filter looks for, for blocks of two strides."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[int, int], stride: int):
        self.templates, self.stride = templates, stride
        orders = [[int(h) for h in word_hashes(t.text)] for t in templates]
        names = [[[int(h) for h in word_hashes(name)] for name in t.names] for t in templates]
        ranked = sorted({h for o in orders + sum(names, []) for h in o}, key=lambda h: (frequency.get(h, 0), h))
        place = {h: k for k, h in enumerate(ranked)}
        self.known = np.array(sorted(ranked), np.uint64)
        self.rank = np.array([place[int(h)] for h in self.known])
        self.phrases = [[place[h] for h in o] for o in orders]
        self.names = [[[place[h] for h in name] for name in own] for own in names]
        self.sets = [sorted(set(p)) for p in self.phrases]
        self.least = [math.ceil((t.containment or 1) * len(s) - 1e-9) for t, s in zip(templates, self.sets)]
        self.prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (s, least) in enumerate(zip(self.sets, self.least)):
            for i, word in enumerate(s[:len(s) - least + 1]):
                self.prefixes[word].append((k, i))
        self.looked_for = np.isin(np.arange(len(ranked)), list(self.prefixes))

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's rank among the templates' words, -1 for all others."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.rank[at], -1)

    def matches(self, block: np.ndarray) -> Iterator[tuple[int, float]]:
        """Templates that a block of ranks holds enough of, and how much."""
        have = np.unique(block[block >= 0]).tolist()
        own, done = set(have), set()
        for j, word in enumerate(have):
            for k, i in self.prefixes.get(word, ()):
                least, size = self.least[k], len(self.sets[k])
                if k in done or len(have) < least or min(size - i, len(have) - j) < least:
                    continue
                done.add(k)
                common = sum(w in own for w in self.sets[k])
                if common >= least and all(len(_places(block, name)) for name in self.names[k]):
                    yield k, common / size


def _word_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(known), np.int64)
    for batch in batches:
        for piece in slices(batch.column(0)):
            hashes = words(piece).hash
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            total += np.bincount(at[known[at] == hashes], minlength=len(known))
    yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "n"])


def _find(found: Words, index: _Index, out: list[dict]) -> None:
    """Add the matches of an index to those of each text."""
    stride, label = index.stride, [t.label for t in index.templates]
    rank = index.ranks(found.hash)
    hits = np.flatnonzero((rank >= 0) & index.looked_for[rank])
    text = found.text[hits]
    number = (hits - found.first[text]) // stride
    # A word stands in the block that begins at its stride and in the one before.
    pairs = np.concatenate([np.stack([text, number], 1), np.stack([text, np.maximum(number - 1, 0)], 1)])
    for i, b in np.unique(pairs, axis=0).tolist():
        begin = int(found.first[i]) + b * stride
        block = rank[begin:min(begin + BLOCK * stride // STRIDE, int(found.first[i + 1]))]
        for k, share in index.matches(block):
            if index.templates[k].containment is not None:
                out[i][b * stride, stride, k] = (label[k], False, b * stride, share)
                continue
            for at in _places(block, index.phrases[k]).tolist():
                out[i][b * stride + at, stride, k] = (label[k], True, b * stride + at, 1.0)


def _scan(batches: Iterator[pa.RecordBatch], indexes: list[_Index]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())]))
    for batch in batches:
        for piece in slices(batch["text"]):
            found = words(piece)
            out: list[dict] = [{} for _ in range(len(piece))]
            for index in indexes:
                _find(found, index, out)
            names = ("label", "phrase", "word", "share")
            matches = [[dict(zip(names, m)) for _, m in sorted(o.items())] for o in out]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(piece.first, len(piece)),
                                              pa.array(np.diff(found.first)), pa.array(matches, kind)],
                                             ["id", "n_words", "matches"])


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + PERMISSIONS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, matches)``, one row for each row of ``docs``.

    ``matches`` has the ``label`` of each template found, in order, whether it
    is a ``phrase``, the number of the ``word`` (from 0) at which the phrase
    or the matching block begins, and the ``share`` of the template's distinct
    words found there.  Templates of more than STRIDE words are looked for in
    blocks twice as long as the longest.  A NULL or empty text has no words and
    no matches; repeated rows are scanned each time.
    """
    lengths = [len(word_hashes(t.text)) for t in templates]
    if not all(lengths):
        raise ValueError("a template needs a word")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = np.unique(np.concatenate([word_hashes(t.text) for t in templates]))
    counts = (docs.select("text").mapInArrow(lambda batches: _word_counts(batches, known), "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per word of the templates
    frequency = {r.word % (1 << 64): r.n for r in counts}
    short = tuple(t for t, n in zip(templates, lengths) if n <= STRIDE)
    long = tuple(t for t, n in zip(templates, lengths) if n > STRIDE)
    indexes = [_Index(some, frequency, stride) for some, stride in ((short, STRIDE), (long, max(lengths))) if some]
    schema = docs.select("id").schema.add("n_words", T.LongType()).add("matches", MATCHES)
    return docs.mapInArrow(lambda batches: _scan(batches, indexes), schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every stored document, and where the phrases stand in it."""
    found = scan_licenses(spark.read.parquet(join_path(folder, "documents.parquet")))
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"), F.array_max(phrases["word"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"))
