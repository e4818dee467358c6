"""Document ids: 24 lower-case hex digits, read as and written from numbers.

A 24-digit id holds 96 bits, more than a ``bigint``.  Ids are therefore read
in three 32-bit pieces into ``decimal(38,0)`` and written back the same way,
so every id round-trips exactly with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_P32 = 4294967296  # 2**32


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_id_to_number(c: Column | str) -> Column:
    """Read a hex id as a ``decimal(38,0)`` number; NULL stays NULL."""
    s = F.lpad(F.lower(_c(c)), 24, "0")
    parts = [F.conv(F.substring(s, 1 + 8 * i, 8), 16, 10).cast(_WIDE) for i in range(3)]
    hi, mid, lo = parts
    return ((hi * F.lit(_P32).cast(_WIDE) + mid) * F.lit(_P32).cast(_WIDE) + lo).cast(_WIDE)


def number_to_hex_id(c: Column | str) -> Column:
    """Write a non-negative number (integer or ``decimal(38,0)``) as 24 lower-case hex digits."""
    n = _c(c).cast(_WIDE)
    p = F.lit(_P32).cast(_WIDE)
    # Remove the remainder before dividing, so every quotient is exact (a
    # decimal division would otherwise round to its result scale).
    lo = F.pmod(n, p)
    q1 = ((n - lo) / p).cast(_WIDE)
    mid = F.pmod(q1, p)
    hi = ((q1 - mid) / p).cast(_WIDE)
    pieces = [F.lpad(F.lower(F.hex(x.cast("bigint"))), 8, "0") for x in (hi, mid, lo)]
    return F.when(n.isNotNull(), F.concat(*pieces))


def long_to_hex_id(c: Column | str) -> Column:
    """Write a bigint id as 24 lower-case hex digits (zero-padded)."""
    return F.lpad(F.lower(F.hex(_c(c))), 24, "0")
