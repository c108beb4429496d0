"""Stored board CSV files: parsed inside each file's row, with no shuffle.

A board body is a headed CSV (comma separator, double-quote quoting, ``\\n`` line
ends).  Each file is one row of ``board_files``; lines and cells are split with
native string functions, so a board never leaves the task that read it.  Quoted
cells may hold commas and doubled quotes; a quoted line break is not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after its separating comma: a quoted run (doubled quotes inside) or
# anything up to the next comma.  The line is read with a comma put in front, so every
# field, even an empty first one, is matched together with the comma before it.
CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, removing quoting."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda v: F.when(
            v.startswith('"') & v.endswith('"') & (F.length(v) >= 2),
            F.replace(F.substring(v, 2, F.length(v) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(v),
    )


def _lines(body: Column) -> Column:
    lines = F.split(body, "\n")
    # Trailing empty lines are ignored.
    last = F.aggregate(
        F.sequence(F.lit(1), F.size(lines)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(lines, i) != "", i).otherwise(acc),
    )
    return F.slice(lines, 1, F.greatest(last, F.lit(1)))


def board_rows(board_files: DataFrame) -> DataFrame:
    """One row per data row of every board: ``header`` and ``cells`` arrays of equal length.

    ``row_no`` counts data rows from 1; missing trailing cells are null and cells
    beyond the header width are dropped.
    """
    with_lines = board_files.select("board_id", "profile", "written_at", _lines(F.col("body")).alias("lines"))
    with_header = with_lines.select(
        "board_id",
        "profile",
        "written_at",
        csv_fields(F.element_at("lines", 1)).alias("header"),
        F.slice("lines", 2, 1 << 30).alias("data"),
    )
    exploded = with_header.select(
        "board_id", "profile", "written_at", "header", F.posexplode("data").alias("pos", "line")
    )
    # Each line is split once, in its own projection; aligning the fields with the
    # header then reads that array instead of splitting the line again per column.
    parsed = exploded.select(
        "board_id", "profile", "written_at", "pos", "header", csv_fields(F.col("line")).alias("fields")
    )
    cells = F.transform("header", lambda h, i: F.get(F.col("fields"), i))
    return parsed.select(
        "board_id",
        "profile",
        "written_at",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "header",
        cells.alias("cells"),
    )


def kept_column(header: Column) -> Column:
    """A column is kept unless its header is empty or an unnamed index column."""
    return header.isNotNull() & (header != "") & ~header.startswith("Unnamed")


def read_board(board_files: DataFrame) -> DataFrame:
    """Long non-empty cells of every board: (board_id, profile, row_no, column, value)."""
    rows = board_rows(board_files)
    pairs = F.arrays_zip(F.col("header").alias("column"), F.col("cells").alias("value"))
    return (
        rows.select("board_id", "profile", "row_no", F.inline(pairs))
        .where(kept_column(F.col("column")) & F.col("value").isNotNull() & (F.col("value") != ""))
    )


def cell(name: str) -> Column:
    """The cell of column ``name`` in a board row (null when the board has no such column)."""
    return F.get(F.col("cells"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)


def board_problems(board_files: DataFrame) -> DataFrame:
    """Boards that cannot be read as boards: no body, no data rows, or no key columns."""
    lines = _lines(F.col("body"))
    header = csv_fields(F.element_at(lines, 1))
    has_keys = (
        F.when(F.col("profile").isin("nfl", "nba"), F.array_contains(header, "event") & F.array_contains(header, "player"))
        .when(F.col("profile").isin("cfb", "cfb_v1"), F.array_contains(header, "game") & F.array_contains(header, "bet_type"))
        .when(F.col("profile") == "mlb", F.array_contains(header, "player"))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "empty body")
        .when(F.size(lines) < 2, "no data rows")
        .when(~has_keys, "missing key columns")
    )
    return board_files.select("board_id", "profile", reason.alias("reason")).where(F.col("reason").isNotNull())
