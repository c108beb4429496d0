"""Streaming ingest of landed odds payloads and stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.plans.landing import valid_price
from oddsboard.sources.pages import union_sources
from oddsboard.sources.payloads import outcome_rows, quarantined_payloads
from oddsboard.sources.schemas import TABLES

STREAM_QUOTE_COLUMNS = [
    "payload_id",
    "event_id",
    "snapshot_ts",
    "book_pos",
    "market_pos",
    "outcome_pos",
    "book_key",
    "market_key",
    "name",
    "description",
    "price",
    "point",
]


def _batch_writer(out: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each output reads the batch's files anew: kept in memory, nested rows take many times their size.
        for name, frame in build(batch).items():
            frame.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    return write


def file_stream(spark: SparkSession, table: str, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """A parquet file stream of one landed table: what matches ``pattern`` in ``folder``, files or folders of files.

    A batch takes all files that have landed, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(TABLES[table]).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces a plain name is a pattern too; Spark takes any other path for a folder.
    return reader.parquet(f"{folder}/{{{pattern}}}")


def start_quote_ingest(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Stream payload files into ``out/quotes`` and ``out/quarantine``; returns the running query.

    Quotes are the outcomes with a price outside (-100, 100); failed and empty
    payloads go to quarantine.  Late payloads are ordinary rows.
    """
    stream = file_stream(spark, "odds_payloads", folder, pattern, files_per_batch)

    def build(batch: DataFrame):
        quotes = outcome_rows(batch, keep_null_price=True).where(valid_price()).select(*STREAM_QUOTE_COLUMNS)
        return {"quotes": quotes, "quarantine": quarantined_payloads(batch)}

    writer = stream.writeStream.foreachBatch(_batch_writer(out, build)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_output(spark: SparkSession, out: str, name: str, columns) -> DataFrame:
    """All rows written so far by a stream's batches (the batch-id folder is dropped)."""
    return spark.read.option("basePath", f"{out}/{name}").parquet(f"{out}/{name}/batch_id=*").select(*columns)


def start_page_ingest(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Stream stored pages into ``out/page_quotes``: the union of every layout's quotes."""
    stream = file_stream(spark, "book_pages", folder, pattern, files_per_batch)

    def build(batch: DataFrame):
        return {"page_quotes": union_sources(batch)}

    writer = stream.writeStream.foreachBatch(_batch_writer(out, build)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PAGE_QUOTE_COLUMNS = ["page_id", "position", "book", "player", "bet_type", "odds", "fetched_at"]
