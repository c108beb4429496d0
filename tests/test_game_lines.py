"""Stored college boards: classification, opposite-side pairing, pair margin removal and paired EV."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import table_frame
from oddsboard.functions.odds import american_from_prob

HEADER = "game,kickoff_et,bet_type,selection,opponent,line,Alpha,Beta,Gamma"


def _board(spark, lines, board_id=1, profile="cfb"):
    body = "\n".join([HEADER, *lines]) + "\n\n"
    return table_frame(spark, "board_files", [(board_id, profile, dt.datetime(2026, 10, 1), body)])


def test_probability_to_odds(spark):
    df = spark.createDataFrame([(0.5,), (0.25,), (0.8,)], "p double")
    got = [r[0] for r in df.select(american_from_prob(F.col("p"))).collect()]
    assert got == pytest.approx([100.0, 300.0, -400.0])
