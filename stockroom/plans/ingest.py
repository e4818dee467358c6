"""Ingesting raw batches: typing checks, name resolution, numbering, appends.

Raw batches arrive as text.  Ledger batches are checked line by line against
the catalog and the accounts; a batch with any bad line is rejected whole and
quarantined with each bad line's reasons.  Accepted lines get consecutive
ids after the highest id already issued, in line order, computed with range
partitions rather than a one-task window.

Sign-up batches depend on each other: a batch is checked against accounts
plus every batch accepted before it, and a document insert against every
document inserted before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.text import (char_count, datetime_from_text, folded, folded_in,
                                      int32_from_text, is_exact_datetime_text, is_int32_text, utf8_bytes)
from stockroom.operators.changes import apply_defaults
from stockroom.operators.identity import assign_document_ids, assign_ids, highest
from stockroom.operators.settle import INSERTED, REFUSED, insert_in_order
from stockroom.operators.spelling import similar_names
from stockroom.session import ensure_checkpoint_dir, stored
from stockroom.sources.schemas import ACCOUNTS, CHANGE_TYPES, ROLES, TEXT_BYTES
from stockroom.sources.tables import APPENDED_MOVES, Shop
from stockroom.sources.warehouse import Output, content_name

LEDGER_COLUMNS = ["log_id", "item_id", "user_id", "change_amount", "change_type", "log_date", "notes"]


def assign_ledger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number every incoming ledger line after the highest ledger id, by line_no."""
    shop = Shop(spark, folder)
    batch = shop.move_batch.select("line_no", "batch_no")
    return assign_ids(batch, [F.col("line_no")], "log_id", highest(shop.issued_log_ids(), "log_id"))


def assign_account_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Give incoming account lines document ids continuing after the largest ``_id``."""
    shop = Shop(spark, folder)
    return assign_document_ids(shop.account_batch.select("line_no"), [F.col("line_no")], shop.account_docs)


def name_matches(lines: DataFrame, column: str, ref: DataFrame, ref_name: str, ref_id: str,
                 id_out: str, match_out: str) -> DataFrame:
    """Resolve ``column`` against ``ref_name`` ignoring case and accents.

    Adds ``id_out`` (the id when exactly one row matches) and ``match_out``
    ('one', 'none' or 'many').  The reference side is first reduced to one
    row per folded name, so a name held by many rows cannot skew the join.
    """
    names = (ref.filter(F.col(ref_name).isNotNull())
             .groupBy(folded(ref_name).alias("__k"))
             .agg(F.count(F.lit(1)).alias("__n"), F.min(ref_id).alias("__id")))
    joined = lines.join(names, folded(lines[column]) == names["__k"], "left")
    return (joined.withColumn(match_out, F.when(F.col("__n").isNull(), "none")
                              .when(F.col("__n") == 1, "one").otherwise("many"))
            .withColumn(id_out, F.when(F.col("__n") == 1, F.col("__id")))
            .drop("__k", "__n", "__id"))


def resolve_batch_names(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the product and account names of incoming ledger lines, flagging misses."""
    shop = Shop(spark, folder)
    lines = shop.move_batch.select("line_no", "item_name", "username")
    lines = name_matches(lines, "item_name", shop.products, "item_name", "item_id", "item_id", "item_match")
    lines = name_matches(lines, "username", shop.accounts, "username", "user_id", "user_id", "user_match")
    return lines.select("line_no", "item_id", "item_match", "user_id", "user_match")


def suggest_names(names: DataFrame, ref: DataFrame, ref_name: str, ref_id: str) -> DataFrame:
    """For each ``name`` that ``ref`` doesn't have, the rows whose names are closest to it, at most two errors away.

    Case doesn't count, accents and blanks do.  Returns (name, row_id, suggestion, distance).
    """
    missing = (name_matches(names.filter(F.col("name").isNotNull()).distinct(), "name", ref, ref_name, ref_id, "id", "match")
               .filter("match = 'none'").select("name", F.lower("name").alias("lower")))
    rows = ref.select(F.col(ref_id).alias("row_id"), F.col(ref_name).alias("suggestion"), F.lower(ref_name).alias("known"))
    near = similar_names(missing.select(F.col("lower").alias("name")), rows.select(F.col("known").alias("name")))
    closest = (near.withColumn("least", F.min("distance").over(Window.partitionBy("name"))).filter("distance = least")
               .select(F.col("name").alias("lower"), "known", "distance"))
    return missing.join(closest, "lower").join(rows, "known").select("name", "row_id", "suggestion", "distance")


def suggest_batch_names(spark: SparkSession, folder: str) -> DataFrame:
    """What unknown product and account names in incoming ledger lines probably mean."""
    shop = Shop(spark, folder)
    found = [suggest_names(shop.move_batch.select(F.col(column).alias("name")), getattr(shop, table), name, key)
             .select(F.lit(table).alias("table_name"), "name", "row_id", "suggestion", "distance")
             for column, table, name, key in (("item_name", "products", "item_name", "item_id"),
                                              ("username", "accounts", "username", "user_id"))]
    return found[0].unionByName(found[1])


def _reasons(flags: dict[str, Column]) -> Column:
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in flags.items()])
    return F.filter(arr, lambda x: x.isNotNull())


def validate_move_lines(lines: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve names and attach ``reasons``: why each ledger line is bad (empty if good)."""
    lines = name_matches(lines, "item_name", products, "item_name", "item_id", "item_id", "item_match")
    lines = name_matches(lines, "username", accounts, "username", "user_id", "user_id", "user_match")
    flags = {
        "unknown or ambiguous item": F.col("item_match") != "one",
        "unknown or ambiguous user": F.col("user_match") != "one",
        "change_amount is not a 32-bit integer": ~F.coalesce(is_int32_text("change_amount"), F.lit(False)),
        "change_type not allowed": F.col("change_type").isNull() | ~folded_in("change_type", CHANGE_TYPES),
        "log_date is not YYYY-MM-DD HH:MM:SS": F.col("log_date").isNotNull() & ~is_exact_datetime_text("log_date"),
        "notes too long": utf8_bytes("notes") > TEXT_BYTES,
    }
    return lines.withColumn("reasons", _reasons(flags))


def split_batches(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted lines, lines of rejected batches)``: one bad line rejects its batch."""
    bad = checked.filter(F.size("reasons") > 0).select("batch_no").distinct()
    return checked.join(bad, "batch_no", "left_anti"), checked.join(bad, "batch_no", "left_semi")


def ingest_move_batch(spark: SparkSession, folder: str, now: str = "2025-01-01 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    """Validate raw ledger batches and append the accepted movements.

    Appends land in one segment folder per submitted set of lines, named
    after its content.  Lines submitted again keep the segment, and so the
    ids, that they have; batches appended with other lines are skipped.
    """
    shop = Shop(spark, folder)
    out = Output(spark, "ingest_move_batch", out_dir)
    raw = shop.move_batch
    segment = content_name(raw)
    mine = raw.select("batch_no").distinct()
    if out.has(f"{APPENDED_MOVES}/segment={segment}"):
        return out.read(APPENDED_MOVES).join(mine, "batch_no", "left_semi").select(*LEDGER_COLUMNS)
    # Stored, as both the accepted and the rejected lines are taken from them.
    accepted, rejected = split_batches(stored(validate_move_lines(raw, shop.products, shop.accounts), "checked_moves"))
    issued = shop.issued_log_ids()
    if out.has(APPENDED_MOVES):
        done = out.read(APPENDED_MOVES)
        accepted = accepted.join(done.select("batch_no").distinct(), "batch_no", "left_anti")
        issued = issued.union(done.select("log_id"))
    rows = assign_ids(accepted, [F.col("line_no")], "log_id", highest(issued, "log_id"))
    rows = rows.select(
        "log_id", "item_id", "user_id", int32_from_text("change_amount").alias("change_amount"),
        "change_type", F.coalesce(datetime_from_text("log_date"), F.lit(now).cast("timestamp_ntz")).alias("log_date"),
        "notes", "batch_no", "line_no", F.lit(segment).alias("segment"))
    # The segment comes last: where it exists, the run that wrote it was complete.
    out.write_partitions(rejected.select("batch_no", "line_no", "item_name", "username", "change_amount",
                                         "change_type", "log_date", "notes", "reasons",
                                         F.lit(segment).alias("segment")),
                         "quarantine", ["segment"])
    appended = out.write_partitions(rows, APPENDED_MOVES, ["segment"])
    return appended.join(mine, "batch_no", "left_semi").select(*LEDGER_COLUMNS)


def _in_batch_repeats(lines: DataFrame, column: str) -> DataFrame:
    """Lines whose folded ``column`` equals another line's in the same batch."""
    k = folded(column)
    dup = (lines.filter(F.col(column).isNotNull()).groupBy("batch_no", k.alias("__k"))
           .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1))
    return lines.join(dup, (lines["batch_no"] == dup["batch_no"]) & (folded(lines[column]) == dup["__k"]),
                      "left_semi").select("line_no")


def validate_account_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach ``reasons`` for the rules a sign-up line breaks on its own or
    against existing accounts and its own batch."""
    taken_names = accounts.filter(F.col("username").isNotNull()).select(folded("username").alias("__k")).distinct()
    taken_emails = accounts.filter(F.col("email").isNotNull()).select(folded("email").alias("__k")).distinct()
    name_taken = lines.join(taken_names, folded(lines["username"]) == taken_names["__k"], "left_semi").select("line_no")
    email_taken = lines.join(taken_emails, folded(lines["email"]) == taken_emails["__k"], "left_semi").select("line_no")
    marks = {"username taken": name_taken, "email taken": email_taken,
             "username repeated in batch": _in_batch_repeats(lines, "username"),
             "email repeated in batch": _in_batch_repeats(lines, "email")}
    out = lines
    for reason, hits in marks.items():
        out = out.join(hits.withColumn(reason, F.lit(True)), "line_no", "left")
    flags = {
        "username missing": F.col("username").isNull(),
        "username too long": char_count("username") > 50,
        "username taken": F.col("username taken"),
        "username repeated in batch": F.col("username repeated in batch"),
        "email missing": F.col("email").isNull(),
        "email too long": char_count("email") > 100,
        "email taken": F.col("email taken"),
        "email repeated in batch": F.col("email repeated in batch"),
        "password_hash missing": F.col("password_hash").isNull(),
        "password_hash too long": char_count("password_hash") > 255,
        "role not allowed": F.col("role").isNotNull() & ~folded_in("role", ROLES),
    }
    return out.withColumn("reasons", _reasons(flags)).select(*lines.columns, "reasons")


def ingest_account_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate sign-up batches in batch order and append the accepted accounts.

    A batch is rejected whole if any line breaks a rule, including a name or
    email equal (ignoring case and accents) to one in an earlier accepted
    batch.  Accepted lines are numbered after the highest user id, by line_no.
    """
    shop = Shop(spark, folder)
    lines = shop.account_batch
    ensure_checkpoint_dir(spark)
    checked = validate_account_lines(lines, shop.accounts).checkpoint()
    static_bad = checked.filter(F.size("reasons") > 0).select("batch_no").distinct()
    candidates = checked.join(static_bad, "batch_no", "left_anti")
    keys = (candidates.select("batch_no", "line_no", F.lit("username").alias("kind"), folded("username").alias("key"))
            .union(candidates.select("batch_no", "line_no", F.lit("email"), folded("email"))))
    # A batch is accepted whole or not at all: it takes part as a single line.
    batches = candidates.select("batch_no", F.col("batch_no").alias("line_no")).distinct()
    settled = (insert_in_order(batches, keys.select(F.col("batch_no").alias("line_no"), "kind", "key"))
               .select("batch_no", (F.col("state") == INSERTED).alias("accepted")))
    accepted = candidates.join(settled.filter("accepted"), "batch_no", "left_semi")
    rows = assign_ids(accepted, [F.col("line_no")], "user_id", highest(shop.accounts, "user_id"))
    # A batch has no other way to leave a role out.
    rows = apply_defaults(rows.select(*ACCOUNTS.column_names), ACCOUNTS, not_given=F.lit(True))
    # Of a batch rejected for a collision, only the colliding lines are bad.
    refused = settled.filter(~F.col("accepted")).select("batch_no")
    taken = (keys.join(settled.filter("accepted"), "batch_no", "left_semi").groupBy("kind", "key")
             .agg(F.min("batch_no").alias("__first")))
    colliding = (keys.join(refused, "batch_no", "left_semi").join(taken, ["kind", "key"])
                 .filter(F.col("__first") < F.col("batch_no")).select("line_no", F.lit(True).alias("__hit")).distinct())
    late = (candidates.join(refused, "batch_no", "left_semi").join(colliding, "line_no", "left")
            .withColumn("reasons", _reasons({"collides with an earlier accepted batch": F.col("__hit")}))
            .select(*checked.columns))
    quarantine = checked.join(static_bad, "batch_no", "left_semi").unionByName(late)
    out = Output(spark, "ingest_account_batch", out_dir)
    result = out.write(rows, "appended")
    out.write(quarantine, "quarantine")
    # The new version of the accounts table: every existing row plus the appended ones.
    out.write(shop.accounts.unionByName(result), "accounts")
    return result


def apply_account_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply lines one after another: each sets the role of the accounts with its username, or adds an account.

    Names, emails and roles are compared ignoring case and accents.  A line
    without a role changes nothing, and adds an account with the default one.
    A line that names no account and can't be added is rejected, as is one
    with an unknown role.  Returns the accounts named by other lines; the new
    version of all accounts is written, and rejected lines are quarantined.
    """
    shop, out = Shop(spark, folder), Output(spark, "apply_account_changes", out_dir)
    ensure_checkpoint_dir(spark)
    accounts = shop.accounts
    names = accounts.filter("username is not null").select(folded("username").alias("name")).distinct().withColumn("known", F.lit(True))
    emails = accounts.filter("email is not null").select(folded("email").alias("mail")).distinct().withColumn("taken", F.lit(True))
    lines = shop.account_batch.drop("batch_no").withColumns({"name": folded("username"), "mail": folded("email")})
    lines = (lines.join(names, "name", "left").join(emails, "mail", "left")
             .withColumn("sound", F.col("name").isNotNull() & (F.col("role").isNull() | folded_in("role", ROLES))).checkpoint())
    faults = {"email missing": F.col("email").isNull(), "password_hash missing": F.col("password_hash").isNull(),
              "username too long": char_count("username") > 50, "email too long": char_count("email") > 100,
              "password_hash too long": char_count("password_hash") > 255, "email taken": F.col("taken")}
    unknown = lines.filter(F.col("sound") & F.col("known").isNull()).withColumn("reasons", _reasons(faults))
    # Of the lines that could add an account, the first with its name and its email does.
    able = unknown.filter(F.size("reasons") == 0)
    keys = (able.select("line_no", F.lit("username").alias("kind"), F.col("name").alias("key"))
            .union(able.select("line_no", F.lit("email"), "mail")))
    added = insert_in_order(able.select("line_no", F.col("line_no").alias("batch_no")), keys).filter(F.col("state") == INSERTED)
    new = assign_ids(able.join(added.select("line_no"), "line_no", "left_semi"), ["line_no"], "user_id", highest(accounts, "user_id")).checkpoint()
    begins = new.select("name", F.col("line_no").alias("added_by"))
    # Later lines with the name of a new account change it.
    placed = unknown.join(begins, "name", "left").withColumn("applied", F.coalesce(F.col("line_no") >= F.col("added_by"), F.lit(False)))
    applied = lines.filter("sound and known").select("name", "line_no", "role").unionByName(
        placed.filter("applied").select("name", "line_no", "role"))
    given = F.when(F.col("role").isNotNull(), F.struct("line_no", "role"))
    last = applied.groupBy("name").agg(F.max(given)["role"].alias("last_role")).withColumn("named", F.lit(True))
    every = (accounts.withColumn("change", F.lit("updated"))
             .unionByName(apply_defaults(new.select(*ACCOUNTS.column_names), ACCOUNTS, not_given=F.lit(True)).withColumn("change", F.lit("inserted")))
             .withColumn("name", folded("username")).join(last, "name", "left").withColumn("role", F.coalesce("last_role", "role")))
    result = out.write(every.filter("named").select(*ACCOUNTS.column_names, "change"), "changed")
    out.write(every.select(*ACCOUNTS.column_names), "accounts")
    wrong = _reasons({"username missing": F.col("name").isNull(), "role not allowed": ~folded_in("role", ROLES)})
    late = F.when(F.size("reasons") == 0, F.array(F.lit("email taken by an earlier line"))).otherwise(F.col("reasons"))
    raw = ["line_no", "username", "email", "password_hash", "role"]
    out.write(lines.filter(~F.col("sound")).select(*raw, wrong.alias("reasons"))
              .unionByName(placed.filter(~F.col("applied")).select(*raw, late.alias("reasons"))), "quarantine")
    return result


def insert_account_docs(spark: SparkSession, folder: str, created_at: str = "2025-01-01 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Insert sign-up batches as account documents under the unique indexes on
    username and email (exact comparison; missing values collide), keeping
    each batch's lines before its first duplicate."""
    shop = Shop(spark, folder)
    lines, docs = shop.account_batch, shop.account_docs
    null_key = F.lit("")  # missing values share one key of their own kind

    def doc_keys(df: DataFrame, ident: str) -> DataFrame:
        parts = []
        for field in ("username", "email"):
            kind = F.when(F.col(field).isNull(), F.lit(field + ":missing")).otherwise(F.lit(field))
            parts.append(df.select(F.col(ident), kind.alias("kind"),
                                   F.coalesce(F.col(field), null_key).alias("key")))
        return parts[0].unionByName(parts[1])

    keys = doc_keys(lines, "line_no")
    existing = doc_keys(docs, "_id").select("kind", "key").distinct()
    stoppers = keys.join(existing, ["kind", "key"], "left_semi").select("line_no").distinct()
    settled = insert_in_order(lines, keys, stoppers)
    inserted = lines.join(settled.filter(F.col("state") == INSERTED), ["line_no", "batch_no"], "left_semi")
    created = F.to_timestamp(F.lit(created_at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    rows = assign_document_ids(inserted, [F.col("line_no")], docs).select(
        "_id", "username", "email", "password_hash", "role", created.alias("created_at"))
    # Per batch: the line that stopped it (if any) and how many lines after it were never tried.
    report = (settled.groupBy("batch_no")
              .agg(F.min(F.when(F.col("state") == REFUSED, F.col("line_no"))).alias("first_rejected_line"),
                   F.count(F.when(F.col("state") == REFUSED, True)).alias("__x"))
              .select("batch_no", "first_rejected_line",
                      F.greatest(F.col("__x") - 1, F.lit(0)).alias("lines_not_attempted")))
    out = Output(spark, "insert_account_docs", out_dir)
    result = out.write(rows, "inserted")
    out.write(report, "batch_report")
    out.write(docs.unionByName(result), "account_docs")
    return result


# Reference SQL (DuckDB dialect).

ASSIGN_LEDGER_IDS_SQL = """
SELECT line_no, batch_no, (SELECT MAX(log_id) FROM stock_moves) + ROW_NUMBER() OVER (ORDER BY line_no) AS log_id
FROM move_batch
"""
