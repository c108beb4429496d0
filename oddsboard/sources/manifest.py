"""Snapshot manifest: one row per landed (snapshot, sport) batch file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.time import EASTERN


def snapshot_freshness(manifest: DataFrame) -> DataFrame:
    """Per sport: newest snapshot, when it was last written (UTC and an Eastern label), batch count."""
    newest = F.max(F.struct("snapshot_ts", "written_at"))
    return manifest.groupBy("sport_key").agg(
        newest.alias("n"), F.count_distinct("path").alias("n_batches")
    ).select(
        "sport_key",
        F.col("n.snapshot_ts").alias("snapshot_ts"),
        F.col("n.written_at").alias("updated_at"),
        F.concat(
            F.date_format(F.from_utc_timestamp(F.col("n.written_at"), EASTERN), "yyyy-MM-dd HH:mm:ss"), F.lit(" ET")
        ).alias("label"),
        "n_batches",
    )


def latest_snapshot_per_sport(manifest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per sport, the newest snapshot known at ``as_of``: its distinct paths and first write time.

    Batches written after ``as_of`` are invisible, so an older snapshot landing
    late never replaces a newer one that was already known.
    """
    known = manifest.where(F.col("written_at") <= F.lit(as_of))
    per_snapshot = known.groupBy("sport_key", "snapshot_ts").agg(
        F.count_distinct("path").alias("n_paths"), F.min("written_at").alias("first_written_at")
    )
    newest = F.max_by(F.struct("snapshot_ts", "n_paths", "first_written_at"), F.col("snapshot_ts"))
    return per_snapshot.groupBy("sport_key").agg(newest.alias("s")).select("sport_key", "s.*")
