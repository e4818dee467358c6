"""Document lookups: nest matching documents as an array, or flatten the match.

Every lookup in the shop matches a reference to a unique ``_id``, so at most
one document matches.  The nesting lookup is therefore a left join whose
match is wrapped in a one-element array (or an empty one), with no
``collect_list`` and no group held in memory; the flattening lookup is a
plain inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_nested(docs: DataFrame, other: DataFrame, local: str, foreign: str,
                  as_: str) -> DataFrame:
    """Every document of ``docs`` plus ``as_`` = array of the ``other``
    documents whose unique ``foreign`` field equals ``local``; ``[]`` if none."""
    fields = other.columns
    nested = other.select(F.col(foreign).alias("__fk"), F.struct(*fields).alias("__doc"))
    joined = docs.join(nested, docs[local] == nested["__fk"], "left")
    arr = F.filter(F.array(F.col("__doc")), lambda d: d.isNotNull())
    return joined.select(*[docs[c] for c in docs.columns], arr.alias(as_))


def lookup_flat(docs: DataFrame, other: DataFrame, local: str, foreign: str,
                fields: dict[str, str]) -> DataFrame:
    """Lookup then unwind: one row per match, unmatched documents drop out.

    ``fields`` maps output names to fields of ``other``.
    """
    picked = other.select(F.col(foreign).alias("__fk"),
                          *[F.col(src).alias(dst) for dst, src in fields.items()])
    return docs.join(picked, docs[local] == picked["__fk"], "inner").drop("__fk")


def unwind(docs: DataFrame, path: str, as_: str | None = None, position: str | None = None) -> DataFrame:
    """One row per array element; NULL and empty arrays drop out."""
    as_ = as_ or path
    others = [c for c in docs.columns if c != path]
    if position:
        return docs.select(*others, F.posexplode(path).alias(position, as_))
    return docs.select(*others, F.explode(path).alias(as_))


def find_one(docs: DataFrame, where: Column, key: str = "_id", per: str | None = None) -> DataFrame:
    """``findOne``: the lowest ``key`` of all matching documents, or no row.

    With ``per``, that of each of its values, beside the value; NULL has none.
    """
    docs = docs.filter(F.coalesce(where, F.lit(False)))
    if per is None:
        return docs.agg(F.min(key).alias(key)).filter(F.col(key).isNotNull())
    return docs.filter(F.col(per).isNotNull()).groupBy(per).agg(F.min(key).alias(key))


def embed_children(parent: DataFrame, child: DataFrame, key: str, as_: str, order_by: str,
                   fields: dict[str, object]) -> DataFrame:
    """Every parent row with ``as_`` = array of its children's ``fields``
    (name -> column), ordered by ``order_by``; ``[]`` when it has none.

    Children are grouped per parent key first (a parent holds a bounded
    number of children, such as the lines of one order), then joined once.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(n) for n, v in fields.items()]
    nested = (child.groupBy(F.col(key))
              .agg(F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("__o"), *cols))).alias("__c")))
    arr = F.transform("__c", lambda e: F.struct(*[e[n].alias(n) for n in fields]))
    out = parent.join(nested, key, "left")
    element = nested.schema["__c"].dataType.elementType
    empty = F.array().cast(T.ArrayType(T.StructType([f for f in element.fields if f.name != "__o"])))
    return out.select(*[F.col(c) for c in parent.columns], F.coalesce(arr, empty).alias(as_))
