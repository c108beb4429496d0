"""Stored board CSVs: parsing, unpivoting, metrics, tiers and display text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import table_frame
from oddsboard.functions.text import trim_decimals
from oddsboard.operators.board_ops import attach_metrics, unpivot_board
from oddsboard.sources.boards import csv_fields, read_board

W = dt.datetime(2026, 10, 1)


def test_csv_fields_keep_leading_empty_and_quoted_commas(spark):
    df = spark.createDataFrame([(",event,player",), ('a,"b,c",,"d""e"',), (",,x",)], "l string")
    got = [r[0] for r in df.select(csv_fields(F.col("l"))).collect()]
    assert got == [["", "event", "player"], ["a", "b,c", "", 'd"e'], ["", "", "x"]]


def test_read_board_drops_index_and_blank_columns(spark):
    body = ",event,player,group,threshold,Alpha,Blank,Beta\n0,E,P,Points,25,900.0,,-110\n1,E,Q,Points,30,,,\n\n"
    boards = table_frame(spark, "board_files", [(7, "nba", W, body)])
    cells = {(r["row_no"], r["column"]): r["value"] for r in read_board(boards).collect()}
    assert (1, "Alpha") in cells and cells[(1, "Alpha")] == "900.0"
    assert not any(c in ("", "Blank") for _, c in cells)
    quotes = sorted((r["row_no"], r["book"], r["price"]) for r in unpivot_board(boards).collect())
    assert quotes == [(1, "Alpha", 900), (1, "Beta", -110)]
    metrics = {r["row_no"]: r for r in attach_metrics(boards).collect()}
    assert metrics[2]["n_books"] == 0 and metrics[2]["best_book"] is None
    assert metrics[1]["best_book"] == "Alpha" and metrics[1]["value_ratio"] == pytest.approx(10.0 / (1 + 100 / 110))


def test_trimmed_ratio_text(spark):
    df = spark.createDataFrame([(1.2,), (1.23456,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(trim_decimals(F.col("x"), 3)).collect()] == ["1.2", "1.235", "2", ""]
