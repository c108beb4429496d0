"""Event listings: one current row per event, with a parsed UTC start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.time import parse_iso_instant

LISTING_COLUMNS = ["event_id", "sport_key", "commence_time", "home_team", "away_team", "listed_at"]


def with_parsed_start(listings: DataFrame) -> DataFrame:
    """Add ``commence``: the listing's start when it is ISO-8601 text with a zone."""
    return listings.withColumn("commence", parse_iso_instant(F.col("commence_time")))


def read_events(listings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Current row per event among listings fetched at or before ``as_of``.

    The newest listing wins (greatest ``listed_at``, then greatest parsed start);
    a listing whose start does not parse still counts as newest and yields a null
    ``commence``.  ``n_listings`` counts distinct listing rows, so exact repeats
    count once.  One shuffle on ``event_id`` with map-side partial aggregation;
    an event has a handful of listings, so no group grows with the data.
    """
    rows = listings if as_of is None else listings.where(F.col("listed_at") <= F.lit(as_of))
    rows = with_parsed_start(rows)
    newest = F.max_by(
        F.struct("sport_key", "commence", "home_team", "away_team", "listed_at"),
        F.struct("listed_at", "commence"),
    )
    return (
        rows.groupBy("event_id")
        .agg(
            newest.alias("cur"),
            F.count_distinct(F.struct(*LISTING_COLUMNS)).cast("int").alias("n_listings"),
        )
        .select(
            "event_id",
            "cur.sport_key",
            "cur.commence",
            "cur.home_team",
            "cur.away_team",
            "cur.listed_at",
            "n_listings",
        )
    )


def unparsed_start_count(listings: DataFrame) -> DataFrame:
    """Quality figure: listings (distinct rows) whose start text does not parse, per sport."""
    return (
        with_parsed_start(listings.dropDuplicates(LISTING_COLUMNS))
        .groupBy("sport_key")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(F.col("commence").isNull()).alias("n_unparsed"),
        )
    )
