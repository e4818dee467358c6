"""Text comparison and normalization expressions.

Names, emails and enumerated values are compared at primary strength of the
Unicode root collation: case and accents are ignored, blanks and punctuation
count.  Spark's ``UNICODE_CI_AI`` collation is exactly that comparison, and
it stays inside Catalyst: joins and groupings on a collated column hash a
collation key, so no Python is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMARY = "UNICODE_CI_AI"


def folded(c: Column | str) -> Column:
    """The value under primary-strength comparison (case and accents ignored)."""
    return F.collate(F.col(c) if isinstance(c, str) else c, PRIMARY)


def folded_in(c: Column | str, values: Iterable[str]) -> Column:
    """True when ``c`` equals one of ``values`` ignoring case and accents; NULL stays NULL.

    Exact equality implies equality ignoring case and accents, so the cheap
    exact test runs first and the collation is consulted only for the rest.
    """
    values = list(values)
    raw = F.col(c) if isinstance(c, str) else c
    return raw.isin(values) | folded(raw).isin([F.collate(F.lit(v), PRIMARY) for v in values])


def folded_eq(c: Column | str, value: str) -> Column:
    """True when ``c`` equals ``value`` ignoring case and accents; NULL stays NULL."""
    raw = F.col(c) if isinstance(c, str) else c
    return (raw == F.lit(value)) | (folded(raw) == F.collate(F.lit(value), PRIMARY))


def canonical_choice(c: Column | str, choices: Iterable[str], other: str = "Other") -> Column:
    """Trim and compare ignoring case; give the matching canonical spelling, else ``other``.

    NULL maps to ``other`` too.
    """
    key = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    out = None
    for choice in choices:
        cond = key == F.lit(choice.lower())
        out = F.when(cond, F.lit(choice)) if out is None else out.when(cond, F.lit(choice))
    return out.otherwise(F.lit(other))


def utf8_bytes(c: Column | str) -> Column:
    return F.octet_length(F.col(c) if isinstance(c, str) else c)


def char_count(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)


def is_int32_text(c: Column | str) -> Column:
    """True when, after trimming blanks, the text is an optionally signed run of
    decimal digits within 32-bit integer range.  NULL gives NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_extract(t, r"^[+-]?0*([0-9]*)\z", 1)
    shaped = t.rlike(r"^[+-]?[0-9]+\z")
    # Leading zeros are dropped before the range test; 10 significant digits
    # may still overflow, so compare as a wide decimal.
    fits = (F.length(digits) <= 10) & t.try_cast("decimal(38,0)").between(-2147483648, 2147483647)
    return shaped & fits


def int32_from_text(c: Column | str) -> Column:
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(is_int32_text(t), t.try_cast("decimal(38,0)").cast("int"))


_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _calendar_date(s: Column) -> Column:
    """The date part of ``YYYY-MM-DD ...`` when it is a real calendar date."""
    text = F.substring(s, 1, 10)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(F.date_format(day, "yyyy-MM-dd") == text, day)


def is_exact_datetime_text(c: Column | str) -> Column:
    """True when the text is a valid calendar time written exactly
    ``YYYY-MM-DD HH:MM:SS``.  NULL gives NULL.

    Dates are checked by parsing and writing back (which rules out rolled-over
    days such as February 30); the time of day by its digits, so the result
    never depends on the session time zone.
    """
    s = F.col(c) if isinstance(c, str) else c
    return s.rlike(_DATETIME_SHAPE) & _calendar_date(s).isNotNull()


def datetime_from_text(c: Column | str) -> Column:
    """The wall-clock time written as ``YYYY-MM-DD HH:MM:SS``, or NULL."""
    s = F.col(c) if isinstance(c, str) else c
    day = _calendar_date(s)
    hh, mi, ss = (F.substring(s, i, 2).cast("int") for i in (12, 15, 18))
    return F.when(is_exact_datetime_text(s),
                  F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mi, ss))
