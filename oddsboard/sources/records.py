"""Records of what readers set aside, kept next to their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.session import work_dir


def _table(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), "records", name)


def add_record(rows: DataFrame, name: str) -> None:
    """Append ``rows`` to the record ``name``, with the time of the run in recorded_at."""
    rows.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(_table(rows.sparkSession, name))


def read_record(spark: SparkSession, name: str) -> DataFrame:
    """Everything in the record ``name``; runs differ in recorded_at."""
    return spark.read.parquet(_table(spark, name))
