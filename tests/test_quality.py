"""Integrity checks: reference SQL on samples, and hand-made rule breakers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockroom.plans import quality
from tests.conftest import duck
from tests.helpers import same_rows

SQL_CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (quality.check_type_bounds, quality.CHECK_TYPE_BOUNDS_SQL),
    (quality.check_unique_document, quality.CHECK_UNIQUE_DOCUMENT_SQL),
    (quality.check_batch_types, quality.CHECK_BATCH_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_check_matches_sql_on_odd_rows(spark, odd, job, sql):
    same_rows(job(spark, odd).collect(), duck(odd, sql))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up accounts and products that break rules on purpose.
ACCOUNTS = [
    (1, "admin", "a@example.com", "h", "admin"),
    (2, "ADMIN", "b@example.com", "h", "Admin"),       # same name ignoring case; role passes
    (3, "José", "c@example.com", "h", "manager"),      # role outside the list
    (4, "jose", "C@EXAMPLE.COM", "h", None),           # collides with 3 ignoring accents and case
    (5, "x" * 51, None, "h", "user"),                  # too long, missing email
    (6, "x" * 50, "d@example.com", "h", " user"),      # exactly the limit; blank counts in the role
]
PRODUCTS = [
    (1, "Lamp", 1, 5, Decimal("1.00"), "XL", None),
    (2, "lamp ", 99, 5, Decimal("1.00"), "small", None),  # trailing blank: no collision
    (3, "Desk", None, 5, Decimal("1.00"), None, None),   # NULL category and size
]


def test_hand_made_violations(spark, make_shop):
    folder = make_shop(accounts=ACCOUNTS, products=PRODUCTS, categories=[(1, "Home", None)])
    assert rows(quality.check_unique(spark, folder)) == [
        ("accounts", "unique", "email", "3"), ("accounts", "unique", "email", "4"),
        ("accounts", "unique", "username", "1"), ("accounts", "unique", "username", "2"),
        ("accounts", "unique", "username", "3"), ("accounts", "unique", "username", "4")]
    assert rows(quality.check_domain(spark, folder)) == [
        ("accounts", "domain", "role", "3"), ("accounts", "domain", "role", "6"),
        ("products", "domain", "size", "1")]
    assert rows(quality.check_type_bounds(spark, folder)) == [("accounts", "type_bounds", "username", "5")]
    assert rows(quality.check_foreign_key(spark, folder)) == [("products", "foreign_key", "category_id", "2")]
    assert ("accounts", "not_null", "email", "5") in rows(quality.check_not_null(spark, folder))
    assert ("accounts", "not_null", "role", "4") in rows(quality.check_not_null(spark, folder))


def test_integrity_audit_is_the_union_of_the_checks(spark, odd, tmp_path):
    audit = rows(quality.integrity_audit(spark, odd, out_dir=str(tmp_path / "audit")))
    union = set()
    for job in (quality.check_not_null, quality.check_primary_key, quality.check_unique,
                quality.check_domain, quality.check_foreign_key, quality.check_type_bounds):
        union |= set(rows(job(spark, odd)))
    assert audit == sorted(union)
    assert spark.read.parquet(str(tmp_path / "audit" / "counts")).count() > 0


def test_clean_shop_has_no_violations(spark, make_shop, tmp_path):
    folder = make_shop(accounts=[(1, "a", "a@x", "h", "user")], categories=[(1, "Home", None)],
                       products=[(1, "Lamp", 1, 1, Decimal("1.00"), "Small", None)])
    assert quality.integrity_audit(spark, folder, out_dir=str(tmp_path / "a")).count() == 0


def test_batch_type_rules(spark, make_shop):
    # Made-up raw ledger lines with malformed amounts and dates.
    lines = [(1, 1, "Lamp", "a", " 7 ", "Sale", "2024-02-29 10:00:00", None),
             (2, 1, "Lamp", "a", "+5", "Sale", "2023-02-29 10:00:00", None),
             (3, 1, "Lamp", "a", "1e2", "Sale", "2024-01-01T10:00:00", None),
             (4, 1, "Lamp", "a", "2147483648", "Sale", "2024-01-01", None),
             (5, 1, "Lamp", "a", "-2147483648", "Sale", None, None),
             (6, 1, "Lamp", "a", "", "Sale", "", None),
             (7, 1, "Lamp", "a", None, "Sale", "2024-13-01 00:00:00", None)]
    folder = make_shop(move_batch=lines)
    bad = {(r.column_name, r.row_key) for r in quality.check_batch_types(spark, folder).collect()}
    assert bad == {("log_date", "2"), ("change_amount", "3"), ("log_date", "3"), ("change_amount", "4"),
                   ("log_date", "4"), ("change_amount", "6"), ("log_date", "6"), ("log_date", "7")}
