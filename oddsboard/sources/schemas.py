"""Explicit schemas of the landed tables.

Every reader applies these instead of trusting whatever a file carries, so a
producer that drifts fails loudly at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

OUTCOME = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("point", T.DoubleType()),
    ]
)

MARKET = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("outcomes", T.ArrayType(OUTCOME)),
    ]
)

BOOKMAKER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("markets", T.ArrayType(MARKET)),
    ]
)

TABLES: dict[str, T.StructType] = {
    "sport_events": T.StructType(
        [
            T.StructField("event_id", T.StringType()),
            T.StructField("sport_key", T.StringType()),
            T.StructField("commence_time", T.StringType()),
            T.StructField("home_team", T.StringType()),
            T.StructField("away_team", T.StringType()),
            T.StructField("listed_at", T.TimestampType()),
        ]
    ),
    "odds_payloads": T.StructType(
        [
            T.StructField("payload_id", T.LongType()),
            T.StructField("event_id", T.StringType()),
            T.StructField("sport_key", T.StringType()),
            T.StructField("snapshot_ts", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("bookmakers", T.ArrayType(BOOKMAKER)),
        ]
    ),
    "snapshot_manifest": T.StructType(
        [
            T.StructField("snapshot_ts", T.TimestampType()),
            T.StructField("sport_key", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
        ]
    ),
    "book_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("book", T.StringType()),
            T.StructField("layout", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("text", T.StringType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "match_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "board_files": T.StructType(
        [
            T.StructField("board_id", T.LongType()),
            T.StructField("profile", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "curve_docs": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("published_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "threshold_ladders": T.StructType(
        [
            T.StructField("market_key", T.StringType()),
            T.StructField("sport_key", T.StringType()),
            T.StructField("stat_group", T.StringType()),
            T.StructField("rungs", T.ArrayType(T.IntegerType())),
        ]
    ),
    "name_aliases": T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("alias", T.StringType()),
            T.StructField("canonical", T.StringType()),
        ]
    ),
    "feed_quotes": T.StructType(
        [
            T.StructField("quote_id", T.LongType()),
            T.StructField("event_id", T.StringType()),
            T.StructField("snapshot_ts", T.TimestampType()),
            T.StructField("book", T.StringType()),
            T.StructField("market", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("price", T.DoubleType()),
        ]
    ),
}
