"""Stored boards as bets: book quotes per row, metrics, filters, facets and rescoring.

Every board row carries its own quote list (one entry per book column with a
number), so the per-row metrics are projections with no shuffle; only per-board
outputs (facets, ranks within a board) group by ``board_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsboard.functions.odds import decimal_odds
from oddsboard.functions.text import strip_ws
from oddsboard.operators.consensus import american_ratio, best_of, others_of
from oddsboard.sources.boards import board_rows, cell, kept_column

PROPS_KEYS = ["event", "player", "group", "threshold"]
LINES_KEYS = ["game", "kickoff_et", "bet_type", "selection", "opponent", "line"]
HOME_RUN_KEYS = ["normalized_player", "bet_type", "player"]
# Metric columns a stored board may carry next to its books.
METRIC_COLUMNS = [
    "n_books",
    "best_book",
    "best_odds",
    "best_decimal",
    "avg_other",
    "avg_other_decimal",
    "value_ratio",
    "value_flag",
    "value",
    "value_book",
    "value_odds",
    "GPT Value",
]
ODDS_SUFFIX = "_Odds"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DEFAULT_MIN_BOOKS = {"nfl": 4, "nba": 4, "cfb": 3, "cfb_v1": 3, "mlb": 3}


def is_book_column(header: Column, profile: Column) -> Column:
    """Book columns by layout: props and ``cfb`` by exclusion, the others by the '_Odds' suffix."""
    not_fixed_props = ~header.isin(PROPS_KEYS + METRIC_COLUMNS)
    not_fixed_lines = ~header.isin(LINES_KEYS + METRIC_COLUMNS)
    return kept_column(header) & (
        F.when(profile.isin("nfl", "nba"), not_fixed_props)
        .when(profile == "cfb", not_fixed_lines)
        .when(profile.isin("cfb_v1", "mlb"), header.endswith(ODDS_SUFFIX) & (F.length(header) > len(ODDS_SUFFIX)))
        .otherwise(F.lit(False))
    )


def parse_price(text: Column) -> Column:
    """A cell read as a number and truncated toward zero; non-numbers give null."""
    return F.when(text.rlike(NUMBER), strip_ws(text).try_cast("double").try_cast("int"))


def _row_quotes(header: Column, cells: Column, profile: Column) -> Column:
    zipped = F.arrays_zip(header.alias("h"), cells.alias("v"))
    entries = F.transform(
        zipped,
        lambda z, i: F.struct(
            F.when(profile.isin("cfb_v1", "mlb"), F.substring(z["h"], 1, F.length(z["h"]) - len(ODDS_SUFFIX)))
            .otherwise(z["h"])
            .alias("book"),
            parse_price(z["v"]).alias("price"),
            decimal_odds(parse_price(z["v"])).alias("dec"),
            i.alias("col_pos"),
            is_book_column(z["h"], profile).alias("is_book"),
        ),
    )
    kept = F.filter(entries, lambda q: q["is_book"] & q["price"].isNotNull() & (q["price"] != 0))
    return F.array_sort(
        F.transform(kept, lambda q: F.struct(q["book"], q["price"], q["dec"], q["col_pos"].alias("arrival")))
    )


def board_bets(board_files: DataFrame, profiles: Sequence[str] | None = None) -> DataFrame:
    """Board rows with their key cells and a ``quotes`` list sorted by book."""
    files = board_files if profiles is None else board_files.where(F.col("profile").isin(list(profiles)))
    rows = board_rows(files)
    p = F.col("profile")
    event = F.when(p.isin("nfl", "nba"), cell("event")).otherwise(cell("game"))
    group = F.when(p.isin("nfl", "nba"), cell("group")).otherwise(strip_ws(cell("bet_type")))
    return rows.select(
        "board_id",
        "profile",
        "written_at",
        "row_no",
        "header",
        "cells",
        event.alias("event"),
        group.alias("group"),
        _row_quotes(F.col("header"), F.col("cells"), p).alias("quotes"),
    ).withColumn("n_books", F.size("quotes"))


def unpivot_board(board_files: DataFrame) -> DataFrame:
    """One quote per (board, row, book) whose cell is a non-zero number."""
    bets = board_bets(board_files)
    return bets.select("board_id", "row_no", "profile", F.inline_outer("quotes")).where(F.col("book").isNotNull()).select(
        "board_id", "row_no", "book", "price", "profile"
    )


def with_metrics(bets: DataFrame) -> DataFrame:
    """Best book (highest decimal, code-point-first on ties), avg_other and value_ratio per row."""
    best = best_of(F.col("quotes"), "book")
    b = bets.withColumn("_best", F.when(F.size("quotes") > 0, best))
    others = others_of(F.col("quotes"), F.col("_best"))
    total = F.aggregate(others, F.lit(0.0), lambda acc, q: acc + q["dec"])
    avg_other = F.when(F.size(others) > 0, total / F.size(others))
    return b.withColumns(
        {
            "best_book": F.col("_best.book"),
            "best_odds": F.col("_best.price"),
            "best_decimal": F.col("_best.dec"),
            "avg_other": avg_other,
        }
    ).withColumn("value_ratio", F.try_divide(F.col("best_decimal"), F.col("avg_other")))


def attach_metrics(board_files: DataFrame) -> DataFrame:
    """Per-row metrics for every data row of every board, rows without quotes included."""
    return with_metrics(board_bets(board_files)).select(
        "board_id",
        "row_no",
        F.col("n_books").cast("int").alias("n_books"),
        "best_book",
        "best_odds",
        "best_decimal",
        "avg_other",
        "value_ratio",
    )


def filter_board(
    bets: DataFrame, event: str | None = None, group: str | None = None, best_book: str | None = None
) -> DataFrame:
    """Optional exact-equality filters on event, group and winning book, combined with AND."""
    out = bets if "best_book" in bets.columns else with_metrics(bets)
    for col, value in (("event", event), ("group", group), ("best_book", best_book)):
        if value is not None:
            out = out.where(F.col(col) == F.lit(value))
    return out


def book_has_best(quotes: Column, book: str) -> Column:
    top = F.array_max(F.transform(quotes, lambda q: q["dec"]))
    return F.exists(quotes, lambda q: (q["book"] == F.lit(book)) & (q["dec"] == top))


def filter_book_has_best(bets: DataFrame, book: str) -> DataFrame:
    """Keep bets where ``book`` quotes the highest decimal odds, ties included."""
    top = F.array_max(F.transform("quotes", lambda q: q["dec"]))
    return (
        bets.where(book_has_best(F.col("quotes"), book))
        .withColumn("best_decimal", top)
        .withColumn("n_tied", F.size(F.filter("quotes", lambda q: q["dec"] == top)).cast("int"))
    )


def profile_min_books(n: int | None) -> Column:
    """The coverage threshold: ``n`` when given, else the profile's default."""
    if n is not None:
        return F.lit(n)
    lookup = F.create_map(*[F.lit(x) for kv in DEFAULT_MIN_BOOKS.items() for x in kv])
    return F.try_element_at(lookup, F.col("profile"))


def filter_min_books(bets: DataFrame, n: int | None = None) -> DataFrame:
    """Keep bets quoted by at least ``n`` books (default 4 for props, 3 otherwise)."""
    return bets.where(F.col("n_books") >= profile_min_books(n))


FLAG_CUTOFFS = {"cfb_v1": 1.02, "mlb": 1.10}


def flag_ratio(bets: DataFrame) -> DataFrame:
    """``ratio`` and ``flag``: decimal-odds ratio for ``cfb_v1``, raw American ratio for ``mlb``."""
    best = best_of(F.col("quotes"), "book")
    others = others_of(F.col("quotes"), best)
    total = F.aggregate(others, F.lit(0.0), lambda acc, q: acc + q["dec"])
    dec_ratio = F.when(F.size(others) > 0, best["dec"] / (total / F.size(others)))
    ratio = F.when(F.col("n_books") < 2, F.lit(None).cast("double")).when(
        F.col("profile") == "mlb", american_ratio(F.col("quotes"))
    ).otherwise(dec_ratio)
    cutoff = F.when(F.col("profile") == "mlb", F.lit(FLAG_CUTOFFS["mlb"])).otherwise(F.lit(FLAG_CUTOFFS["cfb_v1"]))
    return bets.withColumn("ratio", ratio).withColumn("flag", F.coalesce(F.col("ratio") >= cutoff, F.lit(False)))


def rescore(bets: DataFrame, books: Sequence[str] | None = None) -> DataFrame:
    """Best offer, coverage and ratio over the chosen books, ranking by American odds.

    Ties in price go to the book whose column comes first in the file header.
    """
    q = F.col("quotes")
    if books is not None:
        chosen = F.array(*[F.lit(b) for b in books]) if books else F.array().cast("array<string>")
        q = F.filter(q, lambda x: F.array_contains(chosen, x["book"]))
    out = bets.withColumn("kept", q).withColumn("n_books", F.size("kept"))
    best = F.aggregate(
        "kept",
        F.element_at("kept", 1),
        lambda b, x: F.when(
            (x["price"] > b["price"]) | ((x["price"] == b["price"]) & (x["arrival"] < b["arrival"])), x
        ).otherwise(b),
    )
    out = out.withColumn("_best", F.when(F.col("n_books") > 0, best))
    others = others_of(F.col("kept"), F.col("_best"))
    total = F.aggregate(others, F.lit(0.0), lambda acc, x: acc + x["dec"])
    avg = F.when((F.col("n_books") >= 2) & (F.size(others) > 0), total / F.size(others))
    return out.withColumns(
        {
            "best_book": F.col("_best.book"),
            "best_odds": F.col("_best.price"),
            "best_decimal": F.col("_best.dec"),
            "avg_other_decimal": avg,
        }
    ).withColumn("value_ratio", F.try_divide(F.col("best_decimal"), F.col("avg_other_decimal")))


def rescore_board(board_files: DataFrame, books: Sequence[str] | None = None) -> DataFrame:
    """Rescored ``cfb`` board rows with at least one kept quote."""
    out = rescore(board_bets(board_files, ["cfb"]), books).where(F.col("n_books") > 0)
    return out.select(
        "board_id",
        "row_no",
        F.col("n_books").cast("int").alias("n_books"),
        "best_book",
        "best_odds",
        "best_decimal",
        "avg_other_decimal",
        "value_ratio",
    )


def board_facets(board_files: DataFrame) -> DataFrame:
    """Sorted distinct events, bet types and books of each board, numbered from 1."""
    from oddsboard.operators.game_lines import classify_rows

    bets = with_metrics(board_bets(board_files))
    classified = classify_rows(bets.withColumns({"bet_type": cell("bet_type"), "selection": cell("selection"), "line": cell("line")}))
    bet_type = F.when(F.col("profile") == "cfb", F.col("market")).otherwise(F.col("group"))
    kept_cfb_columns = F.filter(
        F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("v")),
        lambda z: is_book_column(z["h"], F.col("profile")) & z["v"].isNotNull() & (z["v"] != ""),
    )
    books = F.when(F.col("profile") == "cfb", F.transform(kept_cfb_columns, lambda z: z["h"])).otherwise(
        F.array(F.col("best_book"))
    )
    facets = F.array(
        F.struct(F.lit("event").alias("facet"), F.array(F.col("event")).alias("values")),
        F.struct(F.lit("bet_type").alias("facet"), F.array(bet_type).alias("values")),
        F.struct(F.lit("book").alias("facet"), books.alias("values")),
    )
    long = (
        classified.select("board_id", F.inline(facets))
        .select("board_id", "facet", F.explode("values").alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )
    w = Window.partitionBy("board_id", "facet").orderBy("value")
    return long.withColumn("ord", F.row_number().over(w).cast("int")).select("board_id", "facet", "ord", "value")
