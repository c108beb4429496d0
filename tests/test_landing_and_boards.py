"""Reruns of the landing job, bad values that must not stop a job, and one row per stored bet."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from conftest import T0, payload, payload_frame, table_frame
from oddsboard import jobs
from oddsboard.sources.payloads import outcome_rows
from oddsboard.sources.records import read_record
from oddsboard.sources.responses import parse_fenced_csv, rejected_responses
from oddsboard.sources.tables import read_table


def _payloads(spark, ids):
    books = [("one", "One", [("player_points", [("Over", "Made Up", 110.0, 10.5)])])]
    return payload_frame(spark, [payload(i, "e", books, snapshot=T0 + dt.timedelta(days=i)) for i in ids])


def test_empty_response_is_set_aside(spark):
    fence = "```csv\n"
    texts = [(1, T0, f"{fence}```"), (2, T0, f"{fence}a,b\n1,2\n```"), (3, T0, "")]
    responses = table_frame(spark, "match_responses", texts)
    assert {r["response_id"] for r in parse_fenced_csv(responses).collect()} == {2}
    assert {r["response_id"] for r in rejected_responses(responses).collect()} == {1, 3}


def _recorded(spark, name):
    rows = read_record(spark, name)
    newest = rows.agg(F.max("recorded_at")).first()[0]  # other tests record too
    return rows.where(F.col("recorded_at") == newest).collect()


def test_readers_record_what_they_set_aside(spark, scratch):
    listed = [("e1", "nba", "soon", "Home", "Away", T0), ("e2", "nba", "2026-10-05T17:00:00Z", "Home", "Away", T0)]
    answers = [(1, T0, "I can't do that."), (2, T0, "```csv\nName,Odds\nMade Up,100\n```")]
    table_frame(spark, "sport_events", listed).write.parquet(f"{scratch}/sport_events.parquet")
    table_frame(spark, "match_responses", answers).write.parquet(f"{scratch}/match_responses.parquet")
    made = [payload(1, "e1", None, status=500), payload(2, "e1", []), payload(3, "e1", [("one", "One", [])])]
    payload_frame(spark, made).write.parquet(f"{scratch}/odds_payloads.parquet")
    assert jobs.read_events(spark, scratch).count() == 2
    assert jobs.read_odds(spark, scratch).count() == 3
    assert jobs.parse_fenced_csv(spark, scratch).count() == 2
    assert [(r["n_listings"], r["n_unparsed"]) for r in _recorded(spark, "unparsed_starts")] == [(2, 1)]
    assert sorted((r["payload_id"], r["reason"]) for r in _recorded(spark, "quarantined_payloads")) == [(1, "failed"), (2, "empty")]
    assert [r["response_id"] for r in _recorded(spark, "rejected_responses")] == [1]
