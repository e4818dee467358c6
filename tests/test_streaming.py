"""Streaming jobs: final results, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from stockroom.plans import ingest
from stockroom.streaming import batch_stream
from tests.helpers import same_rows


def _write_slices(src: str, name: str, cuts: list[int], dst):
    """Cut ``<src>/<name>.parquet`` at the given row positions into files
    ``<dst>/pN/<name>.parquet``; returns the slices in order."""
    table = pq.read_table(f"{src}/{name}.parquet")
    bounds = [0, *cuts, table.num_rows]
    slices = []
    for i in range(len(bounds) - 1):
        slices.append((dst / f"p{i}", table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return slices


def _land(slice_):
    folder, table = slice_
    folder.mkdir(parents=True)
    pq.write_table(table, str(folder / "stock_moves.parquet"))


def test_ingest_stream_survives_a_restart(spark, odd, tmp_path):
    """Raw lines landing in two parts (whole batches each) give the batch job's rows."""
    table = pq.read_table(f"{odd}/move_batch.parquet").sort_by("line_no")
    batches = table.column("batch_no").to_pylist()
    cut = batches.index(batches[len(batches) // 2])
    src = tmp_path / "lines"
    out = str(tmp_path / "ingest")
    for i, part in enumerate((table.slice(0, cut), table.slice(cut))):
        (src / f"p{i}").mkdir(parents=True)
        pq.write_table(part, str(src / f"p{i}" / "move_batch.parquet"))
        got = batch_stream.stream_ingest_moves(spark, odd, out_dir=out, source=str(src)).collect()
    same_rows(got, ingest.ingest_move_batch(spark, odd, out_dir=str(tmp_path / "b")).collect())


def test_stream_ingest_equals_batch_ingest(spark, odd, tmp_path):
    streamed = batch_stream.stream_ingest_moves(spark, odd, out_dir=str(tmp_path / "s")).collect()
    batched = ingest.ingest_move_batch(spark, odd, out_dir=str(tmp_path / "b")).collect()
    same_rows(streamed, batched)
