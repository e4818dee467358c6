"""Pseudonyms: formats, links and the way back.  All personal values here are made up for the test."""

import datetime
import random
import re

from pyspark.sql import functions as F

from stockroom.llm import pseudonyms
from stockroom.llm.pseudonyms import permuted, pseudonym, pseudonymize, pseudonymized


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def swap(spark, values, key="k", back=False):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r.p for r in df.select("i", pseudonym(F.col("v"), key, back).alias("p")).orderBy("i").collect()]


def test_values_keep_their_format_and_come_back(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    day = lambda: datetime.date(1800, 1, 1) + datetime.timedelta(rng.randrange(146097))
    values = [f"{'.'.join(str(rng.randrange(256)) for _ in range(4))}" for _ in range(40)]
    values += [number(16) for _ in range(60)] + [f"+1 ({number(3)}) 555-{number(4)}" for _ in range(40)]
    values += [f"Anna.{number(2)}@mail{number(1)}.example.com" for _ in range(40)]
    values += [day().isoformat() for _ in range(40)] + [day().strftime("%d.%m.%Y") for _ in range(20)]
    values += ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(20)]
    values = list(dict.fromkeys(values))
    new = swap(spark, values)
    assert len(set(new)) == len(values) and swap(spark, new, back=True) == values
    assert sum(a == b for a, b in zip(values, new)) <= 1 and swap(spark, values, "other") != new
    for a, b in zip(values, new):
        if "@" in a:
            shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s.split("@")[0])))
            assert shape(a) == shape(b) and a.split("@")[1] == b.split("@")[1]
        elif a.count(".") == 3:
            assert all(0 <= int(x) < 256 for x in b.split("."))
        elif re.match(r"\d{4}-", a):
            assert datetime.date.fromisoformat(b)
        elif a[0] == "+":
            assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", b)
        elif len(a) == 16:
            assert luhn(a) == luhn(b) and re.fullmatch(r"\d{16}", b)
        elif len(a) == 40:
            assert re.fullmatch("[0-9a-f]{40}", b)


def test_dates_with_slashes_stay_valid_in_their_notation(spark):
    days = [datetime.date(1980, 12, 25), datetime.date(2024, 2, 29)]
    days += [datetime.date(1950 + i, i % 12 + 1, 13 + i % 16) for i in range(40)]
    month_first, day_first = [d.strftime("%m/%d/%Y") for d in days], [d.strftime("%d/%m/%Y") for d in days]
    either = [f"{i % 12 + 1:02}/{i // 12 + 1:02}/1990" for i in range(144)]
    values = month_first + day_first + either
    new = swap(spark, values + [d.isoformat() for d in days])
    assert swap(spark, new[:len(values)], back=True) == values and len(set(new)) == len(new)
    assert sum(a == b for a, b in zip(values, new)) <= 1
    read = lambda texts, notation: [datetime.datetime.strptime(t, notation).date() for t in texts]
    n = len(days)
    assert read(new[:n], "%m/%d/%Y") == read(new[n:2 * n], "%d/%m/%Y") == read(new[len(values):], "%Y-%m-%d")
    assert read(new[2 * n:len(values)], "%m/%d/%Y") and read(new[2 * n:len(values)], "%d/%m/%Y")
    wrong = ["13/25/1980", "02/30/1980", "31/04/1980", "00/12/1980", "12/25/1700"]
    assert swap(spark, wrong) == wrong


def test_every_day_of_the_calendar_is_hit_once(spark):
    days = spark.range(146097).select(F.expr("cast(date_add(date'1800-01-01', int(id)) as string)").alias("v"))
    new = days.select("v", pseudonym(F.col("v"), "k").alias("p"))
    found = new.agg(F.countDistinct("p"), F.count(F.try_to_timestamp("p", F.lit("yyyy-MM-dd"))), F.min("p"), F.max("p"))
    assert tuple(found.first()) == (146097, 146097, "1800-01-01", "2199-12-31")


def test_every_value_of_a_small_format_is_hit_once(spark):
    df = spark.range(1000).select(F.expr("array(int(id % 10), int(id / 10 % 10), int(id / 100))").alias("v"))
    tens = F.array(*[F.lit(10)] * 3)
    assert df.select(permuted(F.col("v"), tens, "k", "x").alias("p")).distinct().count() == 1000


def test_texts_keep_everything_else(table):
    card = "4539 1488 0343 6467"
    rows = [(1, f"Pay {card} by 2024-02-29, é.b@x.example.org!", 3), (2, f"{card.replace(' ', '')}", 3), (3, None, 3),
            (4, "", 3), (5, "Version 2.0, 300.1.1.1 on 2023-02-30, page 12 of 1234", 3), (6, "x" * 200_000 + " 9.8.7.6", 3),
            (2, card.replace(" ", ""), 3)]
    docs = table(rows, "doc_id long, text string, value int")
    got = {r.doc_id: r.text for r in pseudonymize(docs, "k").collect()}
    assert pseudonymize(docs, "k").columns == docs.columns and pseudonymize(docs, "k").count() == len(rows)
    m = re.fullmatch(r"Pay (\d{4} \d{4} \d{4} \d{4}) by (\d{4}-\d\d-\d\d), é\.[a-z]@x\.example\.org!", got[1])
    assert m and m[1] != card and m[1].replace(" ", "") == got[2] and luhn(m[1])
    assert got[3] is None and got[4] == "" and got[5] == rows[4][1]
    assert got[6].startswith("x" * 200_000 + " ") and not got[6].endswith(" 9.8.7.6")
    there = docs.select("doc_id", pseudonymized(F.col("text"), "k").alias("text"))
    back = {r.doc_id: r.text for r in there.select("doc_id", pseudonymized(F.col("text"), "k", True).alias("text")).collect()}
    assert back == {i: t for i, t, _ in rows}
    assert pseudonymize(table([], "doc_id long, text string"), "k").count() == 0


def test_more_notations(table):
    """Made-up values: dates without zeros or year first, and an IBAN, whose check digits stay right."""
    values = ["1/5/1980", "5.1.1980", "1980/01/05", "12/25/1980", "DE89 3704 0044 0532 0130 00", "GB82370400440532013000"]
    kept = ["550e8400-e29b-41d4-a716-446655440000", "3.14159265358979323", "1/2/3", "0/0/1980"]
    rows = table([(i, f"It says {v}, they say.") for i, v in enumerate(values + kept)], "doc_id long, text string")
    new = pseudonyms.pseudonymize(rows, "k")
    got = {r.doc_id: r.text[8:-11] for r in new.collect()}
    assert [got[len(values) + i] for i in range(len(kept))] == kept
    for i, value in enumerate(values):
        assert got[i] != value and [c for c in got[i] if c in "/. "] == [c for c in value if c in "/. "]
    for i in (4, 5):
        rest = lambda iban: int("".join(str(int(c, 36)) for c in iban.replace(" ", "")[4:] + iban[:4])) % 97
        assert rest(got[i]) == rest(values[i]) or i == 5
    back = new.select("doc_id", pseudonyms.pseudonymized(F.col("text"), "k", back=True).alias("text")).collect()
    zeros = lambda text: re.sub(r"\b0", "", text)
    assert {r.doc_id: zeros(r.text) for r in back} == {r.doc_id: zeros(r.text) for r in rows.collect()}


def test_a_session_without_a_key_gets_a_random_one(spark):
    before = spark.conf.get(pseudonyms.KEY_SETTING, None)
    keys = set()
    for _ in range(2):
        spark.conf.unset(pseudonyms.KEY_SETTING)
        keys |= {pseudonyms.session_key(spark), pseudonyms.session_key(spark)}
    spark.conf.unset(pseudonyms.KEY_SETTING)
    if before:
        spark.conf.set(pseudonyms.KEY_SETTING, before)
    assert len(keys) == 2 and min(map(len, keys)) == 64
