"""Quotes: one price per bet and book, chosen by arrival or by payout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.names import non_empty, props_name
from oddsboard.functions.odds import decimal_odds, implied_prob, usable_price
from oddsboard.sources.payloads import PAYLOAD_KEYS

#: How the keys of prop markets start.
PROP_MARKETS = "player_"
PROP_BET = ["snapshot_ts", "event_id", "market_key", "player", "name", "point"]


def arrival(df: DataFrame) -> Column:
    """Payload order of an outcome: earlier payload, then earlier book, market, outcome."""
    if "seq" in df.columns:
        return F.struct(F.col("seq"))
    return F.struct(*[F.col(c) for c in PAYLOAD_KEYS])


def prop_player(description: Column, name: Column) -> Column:
    """First non-empty of description and name, else 'Unknown' (not trimmed)."""
    return F.coalesce(non_empty(description), non_empty(name), F.lit("Unknown"))


def prop_quotes(outcomes: DataFrame) -> DataFrame:
    """Usable prop outcomes (``player_`` markets) with player and props book name."""
    return (
        outcomes.where(F.col("market_key").startswith(PROP_MARKETS) & usable_price(F.col("price")))
        .withColumn("player", prop_player(F.col("description"), F.col("name")))
        .withColumn("book", props_name(F.col("book_title"), F.col("book_key")))
    )


def first_per_book(quotes: DataFrame, bet: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Keep the first-arriving quote per (bet, book); repeats collapse to that row.

    Quotes whose bets each lie in one partition, as ``by_snapshot`` leaves them, need no exchange.
    Quotes numbered by ``seq`` are grouped without a sort, as only numbers are aggregated.
    """
    order = F.col("seq") if "seq" in quotes.columns else arrival(quotes)
    picked = [F.min_by(c, order).alias(c) for c in ("price", *carry)]
    first = quotes.groupBy(*bet, "book").agg(*picked, F.min(order).alias("_order"))
    return first.withColumn("price", F.col("price").cast("int"))


def first_quote_per_book(outcomes: DataFrame) -> DataFrame:
    """First-arriving prop quote per bet and book within each snapshot.

    ``outcomes`` are flattened rows carrying ``snapshot_ts`` (and ``seq`` when the
    dense arrival number is wanted in the output).
    """
    quotes = prop_quotes(outcomes)
    carry = ["seq"] if "seq" in outcomes.columns else []
    return first_per_book(quotes, PROP_BET, carry).drop("_order")


def price_quotes(outcomes: DataFrame) -> DataFrame:
    """Decimal odds and implied probability of every outcome with a non-zero price."""
    return outcomes.where(usable_price(F.col("price"))).select(
        *PAYLOAD_KEYS,
        "price",
        decimal_odds(F.col("price")).alias("decimal_odds"),
        implied_prob(F.col("price")).alias("implied_prob"),
    )


def best_per_book(
    quotes: DataFrame,
    bet: Sequence[str],
    score: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep each book's best quote per bet by ``score`` (higher wins), earlier quote on ties.

    ``first_order`` is the earliest arrival of any quote in the group, used when a
    later rule breaks ties by first arrival.
    """
    order = arrival(quotes)
    picked = F.min_by(
        F.struct(F.col("price"), order.alias("order"), *[F.col(c) for c in carry]),
        F.struct((-score).alias("s"), order.alias("o")),
    )
    return (
        quotes.repartition(*bet)
        .groupBy(*bet, "book")
        .agg(picked.alias("q"), F.min(order).alias("first_order"))
        .select(
            *bet,
            "book",
            F.col("q.price").alias("price"),
            F.col("q.order").alias("order"),
            *[F.col(f"q.{c}").alias(c) for c in carry],
            "first_order",
        )
    )
