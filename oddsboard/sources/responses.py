"""Stored name-matcher responses: a CSV table wrapped in a code fence, in free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import strip_ws
from oddsboard.sources.boards import csv_fields

FENCE = "```"
CSV_FENCE = "```csv"


def fenced_content(text: Column) -> Column:
    """The table text: after the first '```csv' (else the first '```') up to the next fence, trimmed."""
    after_csv = F.substring(text, F.instr(text, CSV_FENCE) + len(CSV_FENCE), 1 << 30)
    after_any = F.substring(text, F.instr(text, FENCE) + len(FENCE), 1 << 30)
    body = (
        F.when(F.instr(text, CSV_FENCE) > 0, F.substring_index(after_csv, FENCE, 1))
        .when(F.instr(text, FENCE) > 0, F.substring_index(after_any, FENCE, 1))
        .otherwise(text)
    )
    return strip_ws(body)


def response_tables(responses: DataFrame) -> DataFrame:
    """Per response: trimmed ``header`` and data ``rows`` (arrays of raw cells), blank lines skipped."""
    lines = F.filter(F.split(fenced_content(F.col("text")), "\r?\n"), lambda l: strip_ws(l) != "")
    return responses.select(
        "response_id",
        "requested_at",
        F.transform(csv_fields(F.get(lines, F.lit(0))), lambda h: strip_ws(h)).alias("header"),
        F.slice(lines, 2, 1 << 30).alias("rows"),
    )


def response_rows(responses: DataFrame) -> DataFrame:
    """One row per data row of every readable response: header and trimmed cells aligned."""
    tables = response_tables(responses).where(F.size("header") >= 2)
    exploded = tables.select("response_id", "header", F.posexplode("rows").alias("pos", "line"))
    # Split each line once before aligning its fields with the header.
    parsed = exploded.select("response_id", "pos", "header", csv_fields(F.col("line")).alias("fields"))
    return parsed.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "header",
        F.transform("header", lambda h, i: strip_ws(F.get(F.col("fields"), i))).alias("cells"),
    )


def parse_fenced_csv(responses: DataFrame) -> DataFrame:
    """Long trimmed cells: (response_id, row_no, column, value); short rows give null cells."""
    rows = response_rows(responses)
    return rows.select(
        "response_id",
        "row_no",
        F.inline(F.arrays_zip(F.col("header").alias("column"), F.col("cells").alias("value"))),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose table has fewer than two header columns (for example an apology)."""
    return (
        response_tables(responses)
        .where(F.coalesce(F.size("header"), F.lit(0)) < 2)
        .select("response_id", "requested_at", F.lit("fewer than two columns").alias("reason"))
    )
