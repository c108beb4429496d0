"""Odds arithmetic, best offer, value ratio and curve margin removal on small invented quotes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import payload, payload_frame
from oddsboard.functions.odds import decimal_odds, fair_odds_by_curve, fair_prob, implied_prob
from oddsboard.operators.consensus import bet_quotes, with_best_and_ratio
from oddsboard.operators.quotes import PROP_BET, first_per_book, prop_quotes
from oddsboard.sources.payloads import outcome_rows


def test_decimal_and_implied(spark):
    df = spark.createDataFrame([(150.0,), (-150.0,), (100.0,), (-100.0,), (0.0,), (None,)], "o double")
    rows = df.select(decimal_odds("o").alias("d"), implied_prob("o").alias("p")).collect()
    assert rows[0]["d"] == pytest.approx(2.5) and rows[0]["p"] == pytest.approx(0.4)
    assert rows[1]["d"] == pytest.approx(1 + 100 / 150) and rows[1]["p"] == pytest.approx(0.6)
    assert rows[2]["d"] == rows[3]["d"] == 2.0
    assert rows[4]["d"] is None and rows[5]["d"] is None


@pytest.mark.parametrize(
    "price,fair",
    [(100, 116.3), (500, 647.5), (-110, -91.707), (-1000, -540.0)],
)
def test_curve_examples(spark, price, fair):
    df = spark.createDataFrame([(float(price),)], "o double")
    got = df.select(fair_odds_by_curve(F.col("o"), F.lit(0.0), F.lit(0.13), F.lit(0.00033)).alias("f")).first()["f"]
    assert got == pytest.approx(fair, abs=1e-3)


def test_fair_prob_of_zero_is_zero(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (-300.0,)], "f double")
    assert [r[0] for r in df.select(fair_prob("f")).collect()] == [0.0, 0.5, 0.75]


def _bets(spark, prices, names=None):
    """One prop bet quoted by one book per price, books named in code-point order."""
    names = names or [f"Book{chr(65 + i)}" for i in range(len(prices))]
    books = [
        (n.lower(), n, [("player_points_alternate", [("Over", "Made Up Player", float(p), 24.5)])])
        for n, p in zip(names, prices)
    ]
    rows = outcome_rows(payload_frame(spark, [payload(1, "e1", books, sport="basketball_nba")]))
    quotes = first_per_book(prop_quotes(rows), PROP_BET)
    return with_best_and_ratio(bet_quotes(quotes, PROP_BET), tie="book")


def test_value_ratio_example(spark):
    # Prices 105, 115, 115, -105 in book order: the second book wins the tie and the ratio is 1.048375.
    row = _bets(spark, [105, 115, 115, -105]).first()
    assert row["best_book"] == "BookB"
    assert row["value_ratio"] == pytest.approx(1.048375, abs=1e-6)
    assert row["value_pct"] == pytest.approx(4.8375, abs=1e-4)


def test_even_money_ties_and_single_book(spark):
    row = _bets(spark, [-100, 100], names=["Zeta", "Alpha"]).first()
    assert row["best_book"] == "Alpha" and row["best_decimal"] == 2.0
    single = _bets(spark, [120]).first()
    assert single["avg_other"] is None and single["value_ratio"] is None and single["best_decimal"] == 2.2


def test_first_quote_wins_and_zero_or_null_prices_drop(spark):
    books = [
        ("alpha", "Alpha", [("player_points_alternate", [("Over", "P One", 120.0, 24.5), ("Over", "P One", 300.0, 24.5)])]),
        ("beta", "Beta", [("player_points_alternate", [("Over", "P One", 0.0, 24.5), ("Over", "P One", None, 24.5)])]),
    ]
    late = [("alpha", "Alpha", [("player_points_alternate", [("Over", "P One", 500.0, 24.5)])])]
    rows = outcome_rows(payload_frame(spark, [payload(1, "e1", books), payload(2, "e1", late)]))
    quotes = first_per_book(prop_quotes(rows), PROP_BET).collect()
    assert [(q["book"], q["price"]) for q in quotes] == [("Alpha", 120)]
