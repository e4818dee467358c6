"""Replace personal numbers, dates, addresses and secrets by keyed pseudonyms of the same format.

A Feistel network permutes all values of a format under a secret key: equal
values get equal pseudonyms in every document, different values different
ones, and whoever holds the key can turn them back.  Card numbers keep the
state of their check digit, IP addresses and dates stay valid ones.  All of it
is made of column expressions.
"""

from __future__ import annotations

import secrets
import calendar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import join_path

# What is looked for, in this order at each place.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}(?![0-9A-Za-z])"
DATE = (r"(?<![\d/-])\d{4}(?:-\d\d-|/\d\d?/)\d\d?(?![\d/-])"
        r"|(?<![\d.])\d\d?\.\d\d?\.\d{4}(?!\d)|(?<![\d/])\d\d?/\d\d?/\d{4}(?![\d/])")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
PHONE = (r"(?<!\d)\+\d{1,3}(?:[ .-]?\(\d{2,4}\))?(?:[ .-]?\d{2,4}){2,5}(?!\d)"
         r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])")
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?\d{4}){2,7}(?: ?\d{1,3})?(?![0-9A-Za-z])"
# Neither the digits after a decimal point nor the end of a UUID.
NUMBER = r"(?<!\d)(?<!\d[.,])(?<![0-9a-f]{4}-)(?<![0-9a-f]{4}-[0-9a-f]{1,3})\d(?:[ -]?\d){12,18}(?!\d)"
VALUE = "|".join((EMAIL, SECRET, DATE, ADDRESS, IBAN, PHONE, NUMBER))

KEY_SETTING = "spark.stockroom.pseudonymKey"
ROUNDS = 8
#: Dates are permuted within 400 years from this one on.
FIRST_YEAR, YEARS = 1800, 400
#: Days 1 to 12 of all months are permuted among themselves, and so are the later ones: 88,497 = 9 x 9,833.
EARLY_RADIXES, LATE_RADIXES = (144, YEARS), (9, 9833)
#: Of the days after the 12th in a common year, how many come before each month; 29 February is numbered after them.
_LATE_BEFORE = (0, 19, 35, 54, 72, 91, 109, 128, 147, 165, 184, 202)
_LATE_DAYS = 221
_LEAP_YEARS = [y for y in range(FIRST_YEAR, FIRST_YEAR + YEARS) if calendar.isleap(y)]


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once."""
    return F.transform(F.array(value), then)[0]


def permuted(values: Column, radixes: Column, key: str, kind: str, back: bool = False) -> Column:
    """Permute arrays of ints, element i being below ``radixes[i]``.

    In each round, one half of the array is shifted by amounts that depend on
    the key, the kind of value and the other half.  ``back`` undoes it.
    """
    def one_round(state: Column, number: Column) -> Column:
        half = F.floor(F.size(state) / 2).cast("int")
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.size(state).cast("string"),
                                    F.array_join(other.cast("array<string>"), ",")), 256)

        def shifted(hexes: Column) -> Column:
            def shift(x: Column, i: Column) -> Column:
                by = F.conv(F.substring(hexes, i % 21 * 3 + 1, F.lit(3)), 16, 10).cast("int")
                radix = F.get(radixes, i)
                return F.when((i < half) == first, F.pmod(x - by if back else x + by, radix)).otherwise(x)
            return F.transform(state, shift)

        return _let(digest, shifted)

    order = F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if back else range(ROUNDS))])
    return F.aggregate(order, values, one_round)


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.substring(value, i, F.lit(1)))


def _check_digit(digits: Column) -> Column:
    """The Luhn digit that completes an array of digits."""
    n = F.size(digits)
    doubled = F.transform(digits, lambda d, i: F.when((n - i) % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10))


def _respelt(value: Column, moves, alphabets: tuple[str, ...], key: str, kind: str, back: bool,
             checked: bool = False) -> Column:
    """Permute the characters of ``alphabets`` that stand where ``moves(place)``, each within its alphabet.

    Capitals stay capitals.  With ``checked``, the last digit follows the
    others: right check digits become right ones, wrong ones stay as wrong.
    """
    def coded(c: Column, place: Column) -> Column:
        code, radix = F.lit(-1), F.lit(0)
        for letters in alphabets:
            at = F.position(F.lower(c), F.lit(letters)) - 1
            code, radix = F.when(at >= 0, at).otherwise(code), F.when(at >= 0, len(letters)).otherwise(radix)
        return F.struct(place.alias("place"), code.alias("code"), radix.alias("radix"))

    def new_codes(moved: Column) -> Column:
        codes, radixes = moved["code"], moved["radix"]
        if not checked:
            return permuted(codes, radixes, key, kind, back)
        body = F.slice(codes, F.lit(1), F.size(codes) - 1)
        off = F.element_at(codes, -1) - _check_digit(body)
        return _let(permuted(body, radixes, key, kind, back),
                    lambda new: F.concat(new, F.array(F.pmod(_check_digit(new) + off, F.lit(10)))))

    def spelt(characters: Column, both: Column) -> Column:
        def one(c: Column, place: Column) -> Column:
            def letter(at: Column) -> Column:
                out = c
                for letters in alphabets:
                    new = F.substring(F.lit(letters), F.get(both["new"], at - 1) + 1, F.lit(1))
                    out = F.when(F.get(both["moved"]["radix"], at - 1) == len(letters), new).otherwise(out)
                return F.when(at == 0, c).when(c != F.lower(c), F.upper(out)).otherwise(out)
            return _let(F.array_position(both["moved"]["place"], place).cast("int"), letter)
        return F.array_join(F.transform(characters, one), "")

    def build(characters: Column) -> Column:
        moved = F.filter(F.transform(characters, coded), lambda x: (x["code"] >= 0) & moves(x["place"]))
        both = _let(moved, lambda m: F.struct(m.alias("moved"), new_codes(m).alias("new")))
        return _let(both, lambda b: spelt(characters, b))

    return _let(_characters(value), build)


def _address(value: Column, key: str, back: bool) -> Column:
    """Another IPv4 address; what isn't one stays."""
    parts = F.split(value, r"\.")
    valid = F.forall(parts, lambda p: p.rlike("^(0|[1-9][0-9]{0,2})$") & (p.cast("int") < 256))
    new = permuted(parts.cast("array<int>"), F.array(*[F.lit(256)] * 4), key, "address", back)
    return F.when(valid, F.array_join(new.cast("array<string>"), ".")).otherwise(value)


def _moved_day(day: Column, key: str, back: bool) -> Column:
    """Another date as yyyy-MM-dd; one up to the 12th of its month becomes such a one, a later one a later one."""
    year, month, number = F.year(day) - FIRST_YEAR, F.month(day) - 1, F.dayofmonth(day)
    ints = lambda values: F.array(*[F.lit(v) for v in values])
    spelt = lambda y, m, d: F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    early = _let(permuted(F.array((number - 1) * 12 + month, year), ints(EARLY_RADIXES), key, "early date", back),
                 lambda n: spelt(n[1] + FIRST_YEAR, n[0] % 12 + 1, F.floor(n[0] / 12) + 1))
    low = LATE_RADIXES[0]
    late = (F.when((month == 1) & (number == 29),
                   _LATE_DAYS * YEARS + F.array_position(ints(_LEAP_YEARS), F.year(day)) - 1)
            .otherwise(year * _LATE_DAYS + F.get(ints(_LATE_BEFORE), month) + number - 13).cast("int"))

    def late_day(n: Column) -> Column:
        in_year = n % _LATE_DAYS
        new_month = F.size(F.filter(ints(_LATE_BEFORE), lambda before: before <= in_year))
        return (F.when(n >= _LATE_DAYS * YEARS, spelt(F.get(ints(_LEAP_YEARS), n - _LATE_DAYS * YEARS), F.lit(2), F.lit(29)))
                .otherwise(spelt(F.floor(n / _LATE_DAYS) + FIRST_YEAR, new_month,
                                 in_year - F.get(ints(_LATE_BEFORE), new_month - 1) + 13)))

    new = _let(late, lambda n: permuted(F.array(n % low, F.floor(n / low).cast("int")), ints(LATE_RADIXES),
                                        key, "late date", back))
    return F.when(number <= 12, early).otherwise(_let(_let(new, lambda n: n[0] + n[1] * low), late_day))


def _date(value: Column, key: str, back: bool) -> Column:
    """Another day in the same notation; a day that doesn't exist, or lies outside the 400 years, stays.

    Dates with slashes are read month first if their second number is over 12,
    otherwise day first.  As no date crosses the 12th of a month, one that can
    be read both ways becomes another such one, and all can be turned back,
    though a zero before a day or month may be missing then.
    """
    year_first, month_first = value.rlike(r"^\d{4}"), value.rlike(r"^\d\d?/(?:1[3-9]|[2-9]\d)/")
    mark = F.regexp_extract(value, r"\D", 0)
    # Single digits stand without a zero.
    short = value.rlike(r"(?:^|\D)\d(?:\D|$)")

    def renewed(parts: Column) -> Column:
        two = lambda i: F.lpad(F.get(parts, F.lit(i)), 2, "0")
        iso = (F.when(year_first, F.concat_ws("-", F.get(parts, F.lit(0)), two(1), two(2)))
               .when(month_first, F.concat_ws("-", F.get(parts, F.lit(2)), two(0), two(1)))
               .otherwise(F.concat_ws("-", F.get(parts, F.lit(2)), two(1), two(0))))

        def spelt(new: Column) -> Column:
            year, month, day = (F.substring(new, F.lit(at), F.lit(n)) for at, n in ((1, 4), (6, 2), (9, 2)))
            month, day = (F.when(short, F.regexp_replace(x, "^0", "")).otherwise(x) for x in (month, day))
            joined = lambda *own: F.concat(own[0], mark, own[1], mark, own[2])
            return (F.when(year_first, joined(year, month, day)).when(month_first, joined(month, day, year))
                    .otherwise(joined(day, month, year)))

        def moved(day: Column) -> Column:
            return F.when(F.year(day).between(FIRST_YEAR, FIRST_YEAR + YEARS - 1),
                          _let(_moved_day(day, key, back), spelt)).otherwise(value)

        return _let(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), moved)

    return _let(F.split(value, r"\D"), renewed)


def _iban(value: Column, key: str, back: bool) -> Column:
    """Another account of the same country; right check digits become right ones, wrong ones stay as wrong."""
    def check(iban: Column) -> Column:
        """The check digits that belong to an account, as a number."""
        letters = F.transform(_characters(F.substring(iban, 1, 2)), lambda c: (F.ascii(c) - 55).cast("string"))
        digits = _characters(F.concat(F.regexp_replace(F.substring(iban, F.lit(5), F.length(iban)), " ", ""), F.array_join(letters, ""), F.lit("00")))
        return 98 - F.aggregate(digits, F.lit(0), lambda rest, d: (rest * 10 + d.cast("int")) % 97)

    off = F.pmod(F.substring(value, 3, 2).cast("int") - check(value), F.lit(100))
    new = _respelt(value, lambda place: place > 3, ("0123456789",), key, "iban", back)
    return _let(new, lambda n: F.concat(F.substring(n, 1, 2), F.lpad(F.pmod(check(n) + off, F.lit(100)).cast("string"), 2, "0"),
                                        F.substring(n, F.lit(5), F.length(n))))


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value that VALUE matches; ``back`` gives the value of a pseudonym."""
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    everywhere = lambda place: F.lit(True)
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0))
    name = F.position(F.lit("@"), value) - 1
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(name > 0, _respelt(value, lambda place: place < name, (digits, letters), key, "email", back))
            .when(whole(SECRET), _respelt(value, everywhere, (digits + "abcdef",), key, "secret", back))
            .when(whole(DATE), _date(value, key, back))
            .when(whole(ADDRESS), _address(value, key, back))
            .when(whole(IBAN), _iban(value, key, back))
            .when(whole(PHONE), _respelt(value, lambda place: place >= country, (digits,), key, "phone", back))
            .otherwise(_respelt(value, everywhere, (digits,), key, "number", back, checked=True)))


def pseudonymized(text: Column, key: str, back: bool = False) -> Column:
    """A text with every value replaced by its pseudonym; NULL stays NULL."""
    between, found = F.split(text, VALUE, -1), F.regexp_extract_all(text, F.lit(VALUE), F.lit(0))
    new = _let(found, lambda f: F.transform(f, lambda v: pseudonym(v, key, back)))
    joined = _let(new, lambda n: F.array_join(
        F.transform(between, lambda b, i: F.concat(F.when(i == 0, "").otherwise(F.get(n, i - 1)), b)), ""))
    # Every value has a digit or an @; most texts have neither and are left as they are.
    return F.when(text.rlike("[0-9@]|[a-fA-F]{32}"), joined).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the values in its texts replaced; all rows and other columns stay.

    E-mail addresses (before the @), hexadecimal secrets, dates, IPv4
    addresses, IBANs, phone numbers (after the country code) and numbers of 13 to 19
    digits, such as those of cards, are replaced.  What only looks like a date
    or an address stays.  Equal values get equal pseudonyms under one ``key``,
    whatever stands between a number's digits.
    """
    return docs.withColumn(text_column, pseudonymized(F.col(text_column), key))


def session_key(spark: SparkSession) -> str:
    """The secret key that the session's KEY_SETTING holds.

    Where it is unset, the session gets a random one, so nobody can reverse the
    pseudonyms; equal values then stay linked within this session only.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with its text free of personal values, and how many were replaced."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    values = F.when(F.col("text").rlike("[0-9@]|[a-fA-F]{32}"), F.regexp_count("text", F.lit(VALUE))).otherwise(0)
    return pseudonymize(docs.withColumn("n_values", values.cast("long")), session_key(spark))
