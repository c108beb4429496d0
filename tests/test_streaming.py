"""Streams restart from their checkpoint without losing or repeating rows.

Each test lands a table in pieces: part of it, a run, the rest, a second run
from the same checkpoint (and a third run with nothing new).  The final output
must equal the batch job over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import same_rows
from oddsboard.sources.payloads import outcome_rows
from oddsboard.sources.tables import read_table
from oddsboard.streaming.ingest import (
    start_quote_ingest,
)
from oddsboard.streaming.refresh import read_boards, snapshot_boards, start_board_refresh


def _land(df, folder, n_files):
    df.repartition(n_files).write.mode("append").parquet(folder)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_keeps_no_batch_in_memory(spark, sf001, scratch, monkeypatch):
    payloads = read_table(spark, sf001, "odds_payloads")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    _land(payloads, src, 2)
    kept = []
    monkeypatch.setattr(type(payloads), "persist", lambda df, *level: kept.append(df) or df)
    start_quote_ingest(spark, src, out, ckpt).awaitTermination()
    assert kept == []


def test_board_refresh_keeps_newest_and_ignores_older(spark, sf001, scratch):
    manifest = read_table(spark, sf001, "snapshot_manifest")
    payloads = read_table(spark, sf001, "odds_payloads")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    cut = manifest.agg(F.percentile_approx("snapshot_ts", 0.5)).first()[0]
    _land(manifest.where(F.col("snapshot_ts") <= F.lit(cut)), src, 2)
    start_board_refresh(spark, src, lambda: payloads, out, ckpt).awaitTermination()
    _land(manifest.where(F.col("snapshot_ts") > F.lit(cut)), src, 2)
    start_board_refresh(spark, src, lambda: payloads, out, ckpt).awaitTermination()
    # An old batch publishing late changes nothing.
    _land(manifest.orderBy("snapshot_ts").limit(3), src, 1)
    start_board_refresh(spark, src, lambda: payloads, out, ckpt).awaitTermination()
    newest = manifest.groupBy("sport_key").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    want = snapshot_boards(payloads, newest)
    assert same_rows(_rows(read_boards(spark, out)), _rows(want.select(*read_boards(spark, out).columns))) is None
