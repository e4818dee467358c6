"""Count the tokens of every text under a unigram vocabulary.

A text is cut into pre-tokens, and each of them into the pieces of a
vocabulary with the lowest total cost.  The pre-tokens of many texts, sorted,
are the paths of a trie from first to last: neighbours share the nodes of
their common beginning.  The forward score of a node, the lowest cost of its
path, is computed once, and a pre-token's token count is read off its end.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import join_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are cut into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A cost counts in units of 1 / COST nats above the lowest BITS bits, which count tokens.
COST, BITS = 1_000_000, 32
#: Characters of texts whose pre-tokens share one trie, and pre-tokens whose counts are remembered.
TRIE_CHARS, REMEMBERED = 8 << 20, 2_000_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """The cost of each piece of a rank file (a piece in base 64 and its rank on each line).

    Such files give no probabilities.  Those of Zipf's law are taken, under
    which a piece's frequency falls in proportion to its rank; single bytes
    stand first in no order of frequency and share one rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return {piece: round(COST * math.log(max(rank, 256))) for piece, rank in ranks.items()}


class Counter:
    """Counts tokens under a vocabulary that holds every single byte."""

    def __init__(self, costs: dict[bytes, int]):
        # Of two ways at the same cost, the one with fewer tokens is lower.
        self.steps = {piece: (cost << BITS) + 1 for piece, cost in costs.items()}
        self.longest = max(map(len, costs))
        self.split = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, int] = {}

    def add(self, pre_tokens: Iterable[str]) -> None:
        """Walk the trie of these pre-tokens and store the count at the end of each."""
        steps, longest, last, forward = self.steps.get, self.longest, b"", [0]
        for word, token in sorted((t.encode("utf-8", "surrogatepass"), t) for t in pre_tokens):
            shared = len(os.path.commonprefix((last, word)))
            del forward[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                forward.append(min(forward[begin] + step for begin in range(max(0, end - longest), end)
                                   if (step := steps(word[begin:end]))))
            self.known[token] = forward[-1] & ((1 << BITS) - 1)
            last = word

    def counts(self, texts: pa.Array) -> pa.Array:
        out: list[int] = []
        at = 0
        lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        while at < len(texts):
            to, size = at + 1, lengths[at]
            while to < len(texts) and size + lengths[to] <= TRIE_CHARS:
                size += lengths[to]
                to += 1
            split = [self.split(t or "") for t in texts.slice(at, to - at).to_pylist()]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.add(set().union(*split) - self.known.keys())
            out += [sum(map(self.known.__getitem__, tokens)) for tokens in split]
            at = to
        return pa.array(out, pa.int64())


def count_tokens(docs: DataFrame, costs: dict[bytes, int], text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text; a column of that name is replaced.

    ``costs`` gives each piece of the vocabulary its cost, the negative
    logarithm of its probability times COST, and must have all single bytes.
    NULL and empty texts have no tokens.
    """
    if missing := [b for b in range(256) if bytes([b]) not in costs]:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    sent = docs.sparkSession.sparkContext.broadcast(costs)
    made: list[Counter] = []

    def counts(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Counter(sent.value))
        return made[0].counts(texts)

    return docs.withColumn(count_column, F.arrow_udf(counts, "long")(F.col(text_column)))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every stored document.

    ``vocabulary`` is the path of a rank file, by default VOCABULARY in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    costs = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    return count_tokens(docs, costs).drop("text")
