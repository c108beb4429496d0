"""Scan a landed table from a data folder with its explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsboard.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Parquet scan of ``name`` with its declared schema (filters and columns push down)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
