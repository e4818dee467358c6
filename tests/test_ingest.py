"""Batch ingestion against straightforward sequential replays of the same rules."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from stockroom.plans import ingest


def fold(s):
    """Case- and accent-insensitive key (close to primary collation strength)."""
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s.casefold()) if not unicodedata.combining(c))


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def replay_account_batches(folder):
    batch = read(folder, "account_batch").sort_values("line_no")
    accounts = read(folder, "accounts")
    names = {fold(x) for x in accounts.username if x is not None}
    emails = {fold(x) for x in accounts.email if x is not None}
    out, next_id = [], int(accounts.user_id.max())
    for _, g in batch.groupby("batch_no", sort=True):
        bn, be = [fold(x) for x in g.username], [fold(x) for x in g.email]
        ok = True
        for r in g.itertuples():
            u, e = fold(r.username), fold(r.email)
            ok &= not (r.username is None or len(r.username) > 50 or u in names or bn.count(u) > 1)
            ok &= not (r.email is None or len(r.email) > 100 or e in emails or be.count(e) > 1)
            ok &= not (r.password_hash is None or len(r.password_hash) > 255)
            ok &= r.role is None or fold(r.role) in ("admin", "user")
        if ok:
            for r in g.itertuples():
                next_id += 1
                out.append((next_id, r.username, r.email, r.password_hash, r.role or "user"))
                names.add(fold(r.username))
                emails.add(fold(r.email))
    return sorted(out)


def replay_document_inserts(folder):
    batch = read(folder, "account_batch").sort_values("line_no")
    docs = read(folder, "account_docs")
    users, emails = set(docs.username), set(docs.email)   # None stands for a missing value
    top = max(int(x, 16) for x in docs["_id"])
    out = []
    for _, g in batch.groupby("batch_no", sort=True):
        for r in g.itertuples():
            if r.username in users or r.email in emails:
                break
            users.add(r.username)
            emails.add(r.email)
            top += 1
            out.append((format(top, "024x"), r.username, r.email, r.password_hash, r.role))
    return sorted(out)


def replay_move_batches(folder, now=dt.datetime(2025, 1, 1)):
    lines = read(folder, "move_batch").sort_values("line_no")
    items, users = defaultdict(list), defaultdict(list)
    for r in read(folder, "products").itertuples():
        items[fold(r.item_name)].append(r.item_id)
    for r in read(folder, "accounts").itertuples():
        if r.username is not None:
            users[fold(r.username)].append(r.user_id)

    def amount(s):
        if s is None or not re.fullmatch(r"[+-]?[0-9]+", s.strip()):
            return None
        v = int(s.strip())
        return v if -2**31 <= v < 2**31 else None

    def when(s):
        if s is None:
            return now
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    accepted = []
    for _, g in lines.groupby("batch_no", sort=True):
        rows, ok = [], True
        for r in g.itertuples():
            it = items.get(fold(r.item_name), []) if r.item_name is not None else []
            us = users.get(fold(r.username), []) if r.username is not None else []
            a, d = amount(r.change_amount), when(r.log_date)
            typ_ok = r.change_type is not None and fold(r.change_type) in ("restock", "sale", "correction", "damage")
            notes_ok = r.notes is None or len(r.notes.encode()) <= 65535
            ok &= len(it) == 1 and len(us) == 1 and a is not None and d is not None and typ_ok and notes_ok
            rows.append((r.line_no, it[0] if it else None, us[0] if us else None, a, r.change_type, d, r.notes))
        if ok:
            accepted += rows
    top = int(read(folder, "stock_moves").log_id.max())
    return [(top + i + 1,) + r[1:] for i, r in enumerate(sorted(accepted))]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_account_batches_match_sequential_replay(spark, folder, tmp_path):
    got = sorted(tuple(r) for r in ingest.ingest_account_batch(spark, folder, out_dir=str(tmp_path / "a")).collect())
    assert got == replay_account_batches(folder)


def test_document_inserts_match_sequential_replay(spark, folder, tmp_path):
    got = sorted(tuple(r)[:5] for r in ingest.insert_account_docs(spark, folder, out_dir=str(tmp_path / "d")).collect())
    assert got == replay_document_inserts(folder)


def test_move_batches_match_sequential_replay(spark, folder, tmp_path):
    got = sorted(tuple(r) for r in ingest.ingest_move_batch(spark, folder, out_dir=str(tmp_path / "m")).collect())
    assert got == replay_move_batches(folder)


def test_move_batch_rerun_appends_nothing_twice(spark, odd, tmp_path):
    out = str(tmp_path / "m")
    first = sorted(tuple(r) for r in ingest.ingest_move_batch(spark, odd, out_dir=out).collect())
    second = sorted(tuple(r) for r in ingest.ingest_move_batch(spark, odd, out_dir=out).collect())
    assert first == second and first
    assert spark.read.parquet(out + "/stock_moves_appended").count() == len(first)


def test_ids_do_not_depend_on_partitioning(spark, small):
    base = sorted(tuple(r) for r in ingest.assign_ledger_ids(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in ingest.assign_ledger_ids(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again
    top = int(read(small, "stock_moves").log_id.max())
    lines = sorted(read(small, "move_batch").line_no)
    assert [r[2] for r in base] == [top + i + 1 for i in range(len(lines))]
    assert [r[0] for r in base] == lines


def test_account_doc_ids_continue_after_the_largest(spark, small):
    got = sorted(tuple(r) for r in ingest.assign_account_doc_ids(spark, small).collect())
    top = max(int(x, 16) for x in read(small, "account_docs")["_id"])
    assert [int(r[1], 16) for r in got] == [top + i + 1 for i in range(len(got))]
    assert all(len(r[1]) == 24 and r[1] == r[1].lower() for r in got)


def test_name_resolution(spark, make_shop):
    from decimal import Decimal
    # Made-up catalog with a name held twice up to case.
    products = [(1, "Lamp", None, 1, Decimal("1.00"), "Small", None), (2, "LAMP", None, 1, Decimal("1.00"), "Small", None),
                (3, "Désk", None, 1, Decimal("1.00"), "Small", None)]
    accounts = [(1, "ann", "a@x", "h", "user")]
    lines = [(1, 1, "lamp", "ANN", "1", "Sale", None, None), (2, 1, "desk", "ann ", "1", "Sale", None, None),
             (3, 1, None, None, "1", "Sale", None, None)]
    folder = make_shop(products=products, accounts=accounts, move_batch=lines)
    got = sorted(tuple(r) for r in ingest.resolve_batch_names(spark, folder).collect())
    assert got == [(1, None, "many", 1, "one"), (2, 3, "one", None, "none"), (3, None, "none", None, "none")]


def test_lines_keep_their_ids_when_submitted_again(spark, make_shop, tmp_path):
    """Made-up batches: the first is run again after the second has landed."""
    from decimal import Decimal
    base = {"products": [(1, "Lamp", None, 1, Decimal("1.00"), "Small", None)], "accounts": [(1, "ann", "a@x", "h", "user")],
            "stock_moves": [(10, 1, 1, 5, "Restock", None, None)]}
    line = lambda n, batch: (n, batch, "Lamp", "ann", "1", "Sale", None, None)
    out = str(tmp_path / "m")
    ids = lambda batch: sorted(r.log_id for r in ingest.ingest_move_batch(
        spark, make_shop(**base, move_batch=batch), out_dir=out).collect())
    first, second = [line(1, 1), line(2, 1)], [line(3, 2)]
    assert (ids(first), ids(second), ids(first)) == ([11, 12], [13], [11, 12])


def test_only_bad_lines_of_a_sign_up_batch_get_reasons(spark, make_shop, tmp_path):
    """Made-up sign-ups: batch 2 repeats a name of batch 1 and brings a good line too."""
    lines = [(1, 1, "bob", "b@x", "h", None), (2, 2, "BOB", "c@x", "h", None), (3, 2, "cat", "d@x", "h", None),
             (4, 3, None, "e@x", "h", "user"), (5, 3, "dan", "f@x", "h", "user")]
    out = str(tmp_path / "a")
    got = ingest.ingest_account_batch(spark, make_shop(accounts=[(7, "ann", "a@x", "h", "user")], account_batch=lines), out_dir=out)
    assert [tuple(r) for r in got.collect()] == [(8, "bob", "b@x", "h", "user")]
    bad = {r.line_no: r.reasons for r in spark.read.parquet(out + "/quarantine").collect()}
    assert bad == {2: ["collides with an earlier accepted batch"], 3: [], 4: ["username missing"], 5: []}


def test_values_ending_in_a_line_break_are_refused(spark):
    from stockroom.functions.text import is_exact_datetime_text, is_int32_text
    rows = spark.createDataFrame([("5", "2024-01-01 00:00:00"), ("5\n", "2024-01-01 00:00:00\n")], "n string, t string")
    assert [tuple(r) for r in rows.select(is_int32_text("n"), is_exact_datetime_text("t")).collect()] == [(True, True), (False, False)]


def replay_account_changes(folder):
    accounts = [[r.user_id, r.username, r.email, r.password_hash, r.role, None] for r in read(folder, "accounts").itertuples()]
    rejected = []
    for r in read(folder, "account_batch").sort_values("line_no").itertuples():
        named = [a for a in accounts if r.username is not None and fold(a[1]) == fold(r.username)]
        good = r.username is not None and (r.role is None or fold(r.role) in ("admin", "user"))
        if good and named:
            for a in named:
                a[4:] = [a[4] if r.role is None else r.role, a[5] or "updated"]
        elif good and None not in (r.email, r.password_hash) and len(r.username) <= 50 and len(r.email) <= 100 and (
                len(r.password_hash) <= 255 and fold(r.email) not in {fold(a[2]) for a in accounts}):
            accounts.append([max(a[0] for a in accounts) + 1, r.username, r.email, r.password_hash, r.role or "user", "inserted"])
        else:
            rejected.append(r.line_no)
    return accounts, rejected


def test_account_changes_match_sequential_replay(spark, folder, tmp_path):
    got = ingest.apply_account_changes(spark, folder, out_dir=str(tmp_path / "c")).collect()
    accounts, rejected = replay_account_changes(folder)
    assert sorted(map(tuple, got), key=repr) == sorted((tuple(a) for a in accounts if a[5]), key=repr) and got
    quarantine = spark.read.parquet(str(tmp_path / "c" / "quarantine")).collect()
    assert sorted(r.line_no for r in quarantine) == sorted(rejected) and all(r.reasons for r in quarantine)
    stored = spark.read.parquet(str(tmp_path / "c" / "accounts")).collect()
    assert sorted(map(tuple, stored), key=repr) == sorted((tuple(a[:5]) for a in accounts), key=repr)
