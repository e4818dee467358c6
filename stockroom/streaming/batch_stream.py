"""Continuous ingestion of raw ledger lines.

Raw lines are read as a stream; each micro-batch is checked by the same rules
as the batch job (a batch_no with any bad line is rejected whole), and the
accepted lines are numbered after the highest id issued so far: the ledger's
own ids plus every row appended by earlier micro-batches.  Writes are keyed
by micro-batch id with partition overwrite, so a replay after a crash
rewrites the same rows with the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.text import datetime_from_text, int32_from_text
from stockroom.functions.time import utc_wall_clock
from stockroom.operators.identity import assign_ids, highest
from stockroom.plans.ingest import validate_move_lines, split_batches
from stockroom.sources.schemas import MOVE_BATCH
from stockroom.sources.tables import APPENDED_MOVES, Shop, read_table_stream
from stockroom.sources.warehouse import Output

LEDGER_COLUMNS = ["log_id", "item_id", "user_id", "change_amount", "change_type", "log_date", "notes"]
BATCH = "batch_id"


def read_batch_stream(spark: SparkSession, folder: str, name: str = "move_batch",
                      files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, folder, name, MOVE_BATCH, files_per_trigger)


def ingest_handler(shop: Shop, out: Output, schemas: dict):
    """Per micro-batch: validate, number after every id issued so far, append.

    Lines carry the time they were ``received``, which stands in for missing dates.
    """
    products, accounts = shop.products, shop.accounts
    base_ledger = shop.issued_log_ids()

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_move_lines(batch, products, accounts)
        accepted, rejected = split_batches(checked)
        issued = base_ledger
        if out.has(APPENDED_MOVES):
            issued = issued.union(out.read(APPENDED_MOVES).filter(F.col(BATCH) < batch_id).select("log_id"))
        rows = assign_ids(accepted, [F.col("line_no")], "log_id", highest(issued, "log_id"))
        rows = rows.select(
            "log_id", "item_id", "user_id", int32_from_text("change_amount").alias("change_amount"),
            "change_type",
            F.coalesce(datetime_from_text("log_date"), F.col("received")).alias("log_date"),
            "notes", F.lit(batch_id).alias(BATCH))
        schemas[APPENDED_MOVES] = rows.schema
        out.write_partitions(rows, APPENDED_MOVES, [BATCH])
        out.write_partitions(rejected.drop("received").withColumn(BATCH, F.lit(batch_id)), "quarantine", [BATCH])

    return handle


def start_ingest_moves(spark: SparkSession, folder: str, out_dir: str, source: str | None = None,
                       now: str | None = None, every: str | None = "1 minute",
                       files_per_trigger: int | None = None, schemas: dict | None = None) -> StreamingQuery:
    """Continuously ingest raw ledger lines landing under ``source`` into
    ``out_dir``/stock_moves_appended, checkpointing progress in ``out_dir``/_checkpoint.

    ``now`` stands in for missing dates; by default the time of the
    micro-batch, which a replay after a crash restores.
    """
    shop = Shop(spark, folder)
    out = Output(spark, "stream_ingest_moves", out_dir)
    received = F.lit(now).cast("timestamp_ntz") if now else F.date_trunc("second", utc_wall_clock(F.current_timestamp()))
    writer = (read_batch_stream(spark, source or folder, files_per_trigger=files_per_trigger)
              .withColumn("received", received.cast("timestamp_ntz"))
              .writeStream.foreachBatch(ingest_handler(shop, out, schemas if schemas is not None else {}))
              .option("checkpointLocation", out.path("_checkpoint")))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_moves(spark: SparkSession, folder: str, now: str = "2025-01-01 00:00:00",
                        out_dir: str | None = None, source: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Validate, resolve, number and append raw ledger lines read as a stream.

    ``source`` is the folder holding the raw line files (default ``folder``);
    products, accounts and the ledger are read from ``folder``.
    """
    out = Output(spark, "stream_ingest_moves", out_dir)
    schemas: dict = {}
    start_ingest_moves(spark, folder, out.root, source, now, None, files_per_trigger, schemas).awaitTermination()
    return out.read(APPENDED_MOVES, schemas.get(APPENDED_MOVES)).select(*LEDGER_COLUMNS)
