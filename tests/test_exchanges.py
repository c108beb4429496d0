"""What moves between machines: nested payloads, not the many outcomes in them."""

from __future__ import annotations

import os
import re

import pytest

from conftest import rows_of_spark, same_rows
from oddsboard import jobs
from oddsboard.sources.schemas import TABLES
from oddsboard.sources.tables import read_table


def _exchanged_by(df) -> list[str]:
    """The keys of every exchange that comes after outcomes have been flattened."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan[: plan.index("Generate")])


@pytest.mark.parametrize(
    "job",
    ["book_coverage", "closing_line_value", "price_leaders", "book_price_report", "implied_player_lines", "first_quote_per_book", "arbitrage_board", "implied_ev", "best_offer", "devig_by_curve", "value_ratio", "pivot_books"],
)
def test_bets_are_compared_where_their_payload_is(spark, sf001, job):
    keys = _exchanged_by(getattr(jobs, job)(spark, sf001))
    assert not [k for k in keys if re.search(r"\b(name|player|description|bet)#", k)]


@pytest.mark.parametrize("job", ["value_bet_lifetimes", "price_leaders", "game_consensus_lines", "book_price_report", "implied_player_lines", "first_quote_per_book", "arbitrage_board", "implied_ev", "best_offer", "value_ratio", "devig_by_curve", "pivot_books"])
def test_partitions_of_nested_payloads_are_not_merged(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


@pytest.mark.parametrize("job", ["price_leaders", "best_offer", "game_consensus_lines", "book_price_report", "arbitrage_board", "first_quote_per_book", "value_ratio", "devig_by_curve", "pivot_books", "implied_player_lines", "implied_ev"])
def test_quotes_are_grouped_without_a_sort(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r" HashAggregate\(keys=\[[^\]]*\bbook#\d+\], functions=\[(max|min_by)\(price#", plan)


def test_consensus_lines_move_game_markets_only(spark, sf001):
    plan = jobs.game_consensus_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanged = plan[plan.rindex("REPARTITION_BY_NUM") :]
    assert "spreads" in exchanged and "totals" in exchanged


def test_prices_are_not_stored_between_steps(spark, sf001, monkeypatch):
    def stored(df):
        raise AssertionError("stored a table of all prices")

    for module in ("landing", "market_history"):
        monkeypatch.setattr(f"oddsboard.plans.{module}.materialize", stored, raising=False)
    assert jobs.value_bet_lifetimes(spark, sf001).count() > 0
    assert jobs.quote_history_merge(spark, f"{sf001}/.").count() > 0  # a folder without a history


def test_curves_are_fitted_where_their_payload_is(spark, sf001):
    from oddsboard.operators import curve_fit

    payloads = read_table(spark, sf001, "odds_payloads").repartition("payload_id")
    assert _exchanged_by(curve_fit.two_sided_quotes(jobs.payloads.outcome_rows(payloads))) == []


@pytest.mark.parametrize("job, table", [("page_quotes_stream", "book_pages"), ("quote_stream_ingest", "odds_payloads"), ("refresh_board_stream", "snapshot_manifest")])
def test_streams_read_tables_of_several_files(spark, sf001, scratch, job, table):
    for name in {table, "odds_payloads"}:
        read_table(spark, sf001, name).select(*TABLES[name].names).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got, want = (rows_of_spark(getattr(jobs, job)(spark, base)) for base in (scratch, sf001))
    assert want and same_rows(got, want) is None


@pytest.mark.parametrize("job", ["implied_ev", "value_ratio"])
def test_computed_arrays_are_built_once(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "filter(" in plan and "size(filter(" not in plan and "size(transform(" not in plan


@pytest.mark.parametrize("job", ["implied_ev", "value_ratio", "pivot_books"])
def test_bets_are_gathered_by_a_number_first(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r" ObjectHashAggregate\(keys=\[_groupingexpression#\d+L, ", plan)
