"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the landed tables as ``<name>.parquet``.  Jobs use these
defaults; call ``oddsboard.plans`` and ``oddsboard.operators`` directly for others:

* slate time ``as_of``: the newest landing of a usable payload of the sport for a
  game that starts later that local day (New York; UTC for the older college
  board), i.e. the last moment the sport had a slate with fresh odds;
* manifest time ``as_of``: the newest manifest write;
* excluded books: the prop producers' list for props, none for game lines;
* profile-dependent operators run each sport with its own profile
  (football ``nfl``, basketball ``nba``, college ``cfb``, baseball ``mlb``).

Slate boards are also published as wide headed CSV files under
``<working folder>/published/<job name>`` (books as columns in code-point order);
props and home-run boards keep the previous file when a slate yields no quotes,
college boards do so only on days without games and else write a header-only file.

Readers record what they set aside in the table ``<working folder>/records/<name>``, with
the time of the run: ``unparsed_starts``, ``quarantined_payloads`` and ``rejected_responses``.

Streaming jobs run their stream to completion (``availableNow``) into a fresh
folder under the session's working folder and return what they published.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.functions.names import cfb_name
from oddsboard.functions.odds import decimal_odds
from oddsboard.functions.text import shortest_number
from oddsboard.operators import board_ops, consensus, display, markets, quotes, slates, thresholds, vig
from oddsboard.operators.curve_fit import fit_vig_curves as fit_curves
from oddsboard.operators.entities import resolve_entities as resolve
from oddsboard.operators.game_lines import normalize_game_lines as normalize_lines
from oddsboard.plans import comparisons, curve_backtest, feeds, home_runs, landing, lines, market_history, props, publishing, stored
from oddsboard.plans.slates import default_slate_time
from oddsboard.session import materialize, scratch_path, work_dir
from oddsboard.sources import boards, curves, listings, manifest, pages, payloads, responses
from oddsboard.sources.records import add_record
from oddsboard.sources.tables import read_table

SPORT_PROFILES = {
    "americanfootball_nfl": "nfl",
    "basketball_nba": "nba",
    "americanfootball_ncaaf": "cfb",
    "baseball_mlb": "mlb",
}


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _manifest_time(m: DataFrame):
    return m.agg(F.max("written_at").alias("t")).first()["t"]


def _outcomes(spark, base, with_seq=False) -> DataFrame:
    p = _t(spark, base, "odds_payloads")
    return payloads.numbered_outcomes(p) if with_seq else payloads.outcome_rows(p)


# ----------------------------------------------------------------- flagship


def props_ev_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Props quoted by at least four books per snapshot, ranked by curve-based EV."""
    return props.props_ev_leaders(_t(spark, base, "odds_payloads"), _t(spark, base, "curve_docs"))


# ----------------------------------------------------------------- boards from feeds


def _publish(spark, name, board, keys, metrics, metrics_first=False, keep_previous=True, books=None) -> DataFrame:
    """Checkpoint a slate board, publish it as CSV and return it without its quote lists."""
    from oddsboard.sources.sinks import publish_board

    board = materialize(board)
    path = os.path.join(work_dir(spark), "published", name)
    publish_board(board, path, keys, metrics, metrics_first, books, keep_previous_when_empty=keep_previous)
    return board.drop("quotes")


def football_props_board(spark: SparkSession, base: str) -> DataFrame:
    """Football props board from the default slate time through the coming Monday."""
    p, ev = _t(spark, base, "odds_payloads"), _t(spark, base, "sport_events")
    board = props.football_props_board(
        ev, p, _t(spark, base, "threshold_ladders"), default_slate_time(p, ev, "americanfootball_nfl"), keep_quotes=True
    )
    return _publish(spark, "football_props_board", board, props.PROP_BOARD_KEY, props.PROP_BOARD_METRICS)


def basketball_props_board(spark: SparkSession, base: str) -> DataFrame:
    """Basketball props board for the Eastern day of the default slate time."""
    p, ev = _t(spark, base, "odds_payloads"), _t(spark, base, "sport_events")
    board = props.basketball_props_board(
        ev, p, _t(spark, base, "threshold_ladders"), default_slate_time(p, ev, "basketball_nba"), keep_quotes=True
    )
    return _publish(spark, "basketball_props_board", board, props.PROP_BOARD_KEY, props.PROP_BOARD_METRICS)


LINE_BOARD_KEYS = ["event_id", "game", "kickoff_et", "bet_type", "selection", "opponent", "line"]


def game_lines_board(spark: SparkSession, base: str) -> DataFrame:
    """College game-line board for the Eastern day of the default slate time."""
    p, ev = _t(spark, base, "odds_payloads"), _t(spark, base, "sport_events")
    as_of = default_slate_time(p, ev, "americanfootball_ncaaf")
    board = lines.game_lines_board(ev, p, as_of, keep_quotes=True)
    metrics = ["n_books", "best_book", "best_odds", "best_decimal", "avg_other_decimal"]
    no_games = lines.line_slate(ev, as_of).isEmpty()  # games without quotes give a header-only board
    return _publish(spark, "game_lines_board", board, LINE_BOARD_KEYS, metrics, metrics_first=True, keep_previous=no_games)


def game_lines_board_v1(spark: SparkSession, base: str) -> DataFrame:
    """Older college board (spreads, totals, 1.02 flag) for the UTC day of the default slate time."""
    p, ev = _t(spark, base, "odds_payloads"), _t(spark, base, "sport_events")
    as_of = default_slate_time(p, ev, "americanfootball_ncaaf", "UTC")
    board = lines.game_lines_board_v1(ev, p, as_of, keep_quotes=True)
    metrics = ["n_books", "best_book", "best_odds", "best_decimal", "avg_other_decimal", "value_ratio", "value_flag"]
    slate = lines.line_slate(ev, as_of, "UTC")
    books = lines.slate_books(p, slate, as_of)
    return _publish(
        spark, "game_lines_board_v1", board, LINE_BOARD_KEYS, metrics, keep_previous=slate.isEmpty(), books=books
    )


def home_run_board(spark: SparkSession, base: str) -> DataFrame:
    """Home-run board for the Eastern day of the default slate time."""
    p, ev = _t(spark, base, "odds_payloads"), _t(spark, base, "sport_events")
    board = home_runs.home_run_board(ev, p, default_slate_time(p, ev, "baseball_mlb"), keep_quotes=True)
    metrics = ["n_books", "best_book", "best_odds", "value", "value_flag"]
    return _publish(spark, "home_run_board", board, ["player", "bet_type"], metrics)


def published_board_files(spark: SparkSession, base: str) -> DataFrame:
    """Publish every slate board at each midnight in turn and read back the files that are left."""
    out = scratch_path(spark, "published_files")
    tables = [_t(spark, base, name) for name in ("sport_events", "odds_payloads", "threshold_ladders")]
    publishing.publish_boards(*tables, out)
    return publishing.read_published(spark, out)


# ----------------------------------------------------------------- comparisons of prices


def closing_line_value(spark: SparkSession, base: str) -> DataFrame:
    """Best price of each bet at each snapshot before its game, against the closing price."""
    return comparisons.closing_line_value(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def arbitrage_board(spark: SparkSession, base: str) -> DataFrame:
    """Opposite bets that together cost less than they pay, with the profit and the stakes."""
    return comparisons.arbitrage_board(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def book_price_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each book has the best price, and its margin, per sport and market."""
    return comparisons.book_price_report(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def unified_name_board(spark: SparkSession, base: str) -> DataFrame:
    """Best price and value ratio per bet of the books' own feeds, names unified."""
    return feeds.unified_name_board(
        _t(spark, base, "feed_quotes"), _t(spark, base, "name_aliases"), _t(spark, base, "sport_events")
    )


def value_bet_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """How long each value bet stayed open, and whether it was corrected or withdrawn."""
    return market_history.value_bet_lifetimes(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def price_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Which books move their prices first and which ones follow, per sport."""
    return market_history.price_leaders(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def game_consensus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Consensus spread, total and home win probability per game and snapshot, with their moves."""
    return market_history.game_consensus_lines(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"))


def implied_player_lines(spark: SparkSession, base: str) -> DataFrame:
    """The line of each player that all books' Over prices together make an even chance."""
    return market_history.implied_player_lines(devig_by_curve(spark, base))


def margin_curve_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Error of every published margin curve on the two-sided props of each book."""
    return curve_backtest.margin_curve_backtest(_first_quotes(spark, base), _t(spark, base, "curve_docs"))


# ----------------------------------------------------------------- boards from stored files


def props_ev_board(spark: SparkSession, base: str) -> DataFrame:
    """Stored props boards ranked by curve-based EV (at least four books)."""
    return stored.props_ev_board(_t(spark, base, "board_files"), _t(spark, base, "curve_docs"))


def game_lines_ev_board(spark: SparkSession, base: str) -> DataFrame:
    """Stored college boards ranked by pair-first EV (at least three books)."""
    return stored.game_lines_ev_board(_t(spark, base, "board_files"))


# ----------------------------------------------------------------- pages and matcher responses


def page_quotes_board(spark: SparkSession, base: str) -> DataFrame:
    """Home-run board per fetch day from stored pages, names unified across books."""
    return home_runs.page_quotes_board(_t(spark, base, "book_pages"), _t(spark, base, "name_aliases"))


def extract_anchored_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Home-run quotes of anchored-text pages."""
    return pages.extract_quotes(_t(spark, base, "book_pages"), "anchored").select(
        F.col("page_id"), F.col("position").alias("line_no"), "book", "player", "odds"
    )


def extract_adjacent_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Home-run quotes of adjacent-text pages."""
    return pages.extract_quotes(_t(spark, base, "book_pages"), "adjacent").select(
        F.col("page_id"), F.col("position").alias("line_no"), "book", "player", "odds"
    )


def extract_markup_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Over-0.5 home-run prices of markup pages."""
    return pages.extract_quotes(_t(spark, base, "book_pages"), "markup").select(
        F.col("page_id"), F.col("position").alias("block_no"), "book", "player", "odds"
    )


def extract_game_links(spark: SparkSession, base: str) -> DataFrame:
    """Absolute game-page addresses linked from index pages."""
    return pages.extract_game_links(_t(spark, base, "book_pages"))


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Quotes of every page layout in one raw quote table."""
    return pages.union_sources(_t(spark, base, "book_pages")).drop("fetched_at")


def resolve_entities(spark: SparkSession, base: str) -> DataFrame:
    """Raw page quotes with canonical player, bet type and book."""
    raw = materialize(pages.union_sources(_t(spark, base, "book_pages")))
    return resolve(raw, _t(spark, base, "name_aliases")).select(
        "page_id", "position", "book", "raw_player", "canonical_player", "bet_type", "odds"
    )


def page_book_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Extracted quotes, pages and players per book and fetch day."""
    return home_runs.page_book_coverage(_t(spark, base, "book_pages"))


def parse_fenced_csv(spark: SparkSession, base: str) -> DataFrame:
    """Long trimmed cells of the matcher responses' fenced tables; responses without a table are recorded."""
    answers = _t(spark, base, "match_responses")
    add_record(responses.rejected_responses(answers), "rejected_responses")
    return responses.parse_fenced_csv(answers)


def matched_value_board(spark: SparkSession, base: str) -> DataFrame:
    """Matched response rows scored on raw American odds with the 1.10 flag."""
    return home_runs.matched_value_board(_t(spark, base, "match_responses"))


# ----------------------------------------------------------------- landing and sources


def odds_landing_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The validated long quote table of every usable outcome, with the event start.

    It is written with its quarantine under ``<working folder>/landing``,
    partitioned by sport and snapshot date; a rerun replaces the table, so it holds
    the rows of the last input only.  The rows read back are returned.
    """
    out = os.path.join(work_dir(spark), "landing")
    return landing.write_landing(_t(spark, base, "sport_events"), _t(spark, base, "odds_payloads"), out)


def landing_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-sport validation counts of the landed odds."""
    return landing.landing_quality_report(_t(spark, base, "odds_payloads"), _t(spark, base, "sport_events"))


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """Current row per event over all listings; listings without a readable start are counted per sport."""
    listed = _t(spark, base, "sport_events")
    add_record(listings.unparsed_start_count(listed), "unparsed_starts")
    return listings.read_events(listed)


def read_odds(spark: SparkSession, base: str) -> DataFrame:
    """Every payload with its status and counts; failed and empty ones are recorded with the reason."""
    landed = _t(spark, base, "odds_payloads")
    add_record(payloads.quarantined_payloads(landed), "quarantined_payloads")
    return payloads.read_odds(landed)


def flatten_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One row per outcome with a price, numbered in payload order."""
    return payloads.flatten_outcomes(_t(spark, base, "odds_payloads"))


def read_board(spark: SparkSession, base: str) -> DataFrame:
    """Long non-empty cells of every stored board."""
    return boards.read_board(_t(spark, base, "board_files"))


def read_vig_curves(spark: SparkSession, base: str) -> DataFrame:
    """One row per book of every curve document, with the built-in fallback."""
    return curves.read_vig_curves(_t(spark, base, "curve_docs"))


def snapshot_freshness(spark: SparkSession, base: str) -> DataFrame:
    """When each sport's newest snapshot batch was last written."""
    return manifest.snapshot_freshness(_t(spark, base, "snapshot_manifest"))


def latest_snapshot_per_sport(spark: SparkSession, base: str) -> DataFrame:
    """Newest complete snapshot per sport as known at the newest manifest write."""
    m = _t(spark, base, "snapshot_manifest")
    return manifest.latest_snapshot_per_sport(m, _manifest_time(m))


def write_board(spark: SparkSession, base: str) -> DataFrame:
    """Write every stored board's numeric book cells as a wide CSV per board, then read them back."""
    from oddsboard.sources.sinks import write_and_read_boards

    return write_and_read_boards(_t(spark, base, "board_files"), scratch_path(spark, "boards"))


def fit_vig_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per-book margin curves fitted on two-sided markets, shrunk toward the pooled fit."""
    # Both sides of a market are in one payload, so nested payloads are exchanged and not their outcomes.
    return fit_curves(payloads.outcome_rows(_t(spark, base, "odds_payloads").repartition("payload_id")))


# ----------------------------------------------------------------- streaming


def quote_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the payloads into the validated quote table and return it."""
    from oddsboard.streaming.ingest import STREAM_QUOTE_COLUMNS, read_stream_output, start_quote_ingest

    out = scratch_path(spark, "streams", "quotes")
    q = start_quote_ingest(spark, base, f"{out}/data", f"{out}/checkpoint", "odds_payloads.parquet")
    q.awaitTermination()
    return read_stream_output(spark, f"{out}/data", "quotes", STREAM_QUOTE_COLUMNS)


def page_quotes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream stored pages into the raw page quote table and return it."""
    from oddsboard.streaming.ingest import PAGE_QUOTE_COLUMNS, read_stream_output, start_page_ingest

    out = scratch_path(spark, "streams", "pages")
    q = start_page_ingest(spark, base, f"{out}/data", f"{out}/checkpoint", "book_pages.parquet")
    q.awaitTermination()
    return read_stream_output(spark, f"{out}/data", "page_quotes", PAGE_QUOTE_COLUMNS)


def refresh_board_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the manifest, publishing each sport's board for its newest snapshot."""
    from oddsboard.streaming.refresh import read_boards, start_board_refresh

    out = scratch_path(spark, "streams", "boards")
    q = start_board_refresh(
        spark, base, lambda: _t(spark, base, "odds_payloads"), f"{out}/data", f"{out}/checkpoint", "snapshot_manifest.parquet"
    )
    q.awaitTermination()
    return read_boards(spark, f"{out}/data")


def quote_history_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge every landed quote into the history table of its data folder and return the current view."""
    landed = landing.landed_quotes(_t(spark, base, "sport_events"), payloads.by_snapshot(_t(spark, base, "odds_payloads")))
    table = os.path.join(work_dir(spark), "quote_history", hashlib.sha256(base.encode()).hexdigest()[:16])
    return landing.quote_history_view(landing.update_quote_history(landed, table)).select(
        *landing.QUOTE_KEY, "price", "first_seen", "last_seen", "n_snapshots"
    )


# ----------------------------------------------------------------- slates and joins


def slate_for_day(spark: SparkSession, base: str) -> DataFrame:
    """Every sport's Eastern-day slate at its default slate time."""
    ev = _t(spark, base, "sport_events")
    p = _t(spark, base, "odds_payloads")
    parts = [
        slates.slate_for_day(ev, t, sport_key=s)
        for s in SPORT_PROFILES
        if (t := default_slate_time(p, ev, s)) is not None
    ]
    return _union(parts, slates.slate_for_day(ev, _epoch(), sport_key="none"))


def slate_through_monday(spark: SparkSession, base: str) -> DataFrame:
    """Every sport's events from its default slate time through the coming Monday night."""
    ev = _t(spark, base, "sport_events")
    p = _t(spark, base, "odds_payloads")
    parts = [
        slates.slate_through_monday(ev, t, sport_key=s)
        for s in SPORT_PROFILES
        if (t := default_slate_time(p, ev, s)) is not None
    ]
    return _union(parts, slates.slate_through_monday(ev, _epoch(), sport_key="none"))


def _epoch():
    import datetime as dt

    return dt.datetime(1970, 1, 1)


def _union(parts, empty):
    out = empty
    for part in parts:
        out = out.unionByName(part)
    return out


def attach_events(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of listed events with teams, game label and Eastern kickoff."""
    ev = listings.read_events(_t(spark, base, "sport_events"))
    return slates.attach_events(_outcomes(spark, base), ev).select(
        *payloads.PAYLOAD_KEYS, "event_id", "home_team", "away_team", "game", "kickoff_et"
    )


def _by_sport(outcomes: DataFrame, fn) -> DataFrame:
    parts = [fn(outcomes.where(F.col("sport_key") == s), prof) for s, prof in SPORT_PROFILES.items()]
    return _union(parts[1:], parts[0])


def select_markets(spark: SparkSession, base: str) -> DataFrame:
    """Each sport's outcomes of its profile's markets, labelled with their group."""
    lad = _t(spark, base, "threshold_ladders")
    out = _by_sport(_outcomes(spark, base), lambda o, prof: markets.select_markets(o, prof, lad))
    return out.select(*payloads.PAYLOAD_KEYS, "market_key", "group")


def select_prop_legs(spark: SparkSession, base: str) -> DataFrame:
    """Each prop sport's outcomes on the side its profile prices."""
    lad = _t(spark, base, "threshold_ladders")
    o = _outcomes(spark, base)
    parts = [
        markets.select_prop_legs(o.where(F.col("sport_key") == s), prof, lad)
        for s, prof in SPORT_PROFILES.items()
        if prof in ("nfl", "nba", "mlb")
    ]
    return _union(parts[1:], parts[0]).select(*payloads.PAYLOAD_KEYS, "market_key", "name", "point")


def resolve_players(spark: SparkSession, base: str) -> DataFrame:
    """Player of each player-market outcome by its sport's rule."""
    o = _outcomes(spark, base).where(
        F.col("market_key").startswith("player_") | F.col("market_key").startswith("batter_")
    )
    mlb = markets.resolve_players(o.where(F.col("sport_key") == "baseball_mlb"), "mlb")
    rest = markets.resolve_players(o.where(F.col("sport_key") != "baseball_mlb"), "nfl")
    return rest.unionByName(mlb).select(*payloads.PAYLOAD_KEYS, "player")


def exclude_books(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes without the prop producers' excluded book titles."""
    return markets.exclude_books(_outcomes(spark, base), props.PROP_EXCLUDED_BOOKS, "title").select(
        *payloads.PAYLOAD_KEYS, "book_key", "book_title"
    )


def canonical_books(spark: SparkSession, base: str) -> DataFrame:
    """Display names of every feed book for the three board layouts."""
    return markets.canonical_books(_t(spark, base, "odds_payloads"))


def normalize_game_lines(spark: SparkSession, base: str) -> DataFrame:
    """College game-line outcomes as bet type, selection, line and opponent."""
    ev = listings.read_events(_t(spark, base, "sport_events"))
    o = slates.attach_events(_outcomes(spark, base), ev)
    return normalize_lines(markets.select_markets(o, "cfb"), "cfb").select(
        *payloads.PAYLOAD_KEYS, "event_id", "bet_type", "selection", "opponent", "line", "price"
    )


def snap_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Football ladder thresholds of every football prop outcome."""
    o = _outcomes(spark, base).where(F.col("sport_key") == "americanfootball_nfl")
    return thresholds.snap_thresholds(o, _t(spark, base, "threshold_ladders")).select(
        *payloads.PAYLOAD_KEYS, "stat_group", "threshold"
    )


def match_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Basketball ladder targets of every basketball prop outcome."""
    o = _outcomes(spark, base).where(F.col("sport_key") == "basketball_nba")
    return thresholds.match_thresholds(o, _t(spark, base, "threshold_ladders")).select(
        *payloads.PAYLOAD_KEYS, "stat_group", "threshold"
    )


def attach_vig_curves(spark: SparkSession, base: str) -> DataFrame:
    """Curve coefficients of every props book from the newest curve document."""
    books = markets.canonical_books(_t(spark, base, "odds_payloads")).select(F.col("props_name").alias("book")).distinct()
    cs = curves.choose_curve_doc(_t(spark, base, "curve_docs"))
    return vig.attach_vig_curves(books, cs).select("book", "a", "b", "c", "curve_source")


# ----------------------------------------------------------------- quotes and per-bet metrics


def _first_quotes(spark, base, with_seq=False) -> DataFrame:
    landed = _t(spark, base, "odds_payloads")
    outcomes = payloads.numbered_outcomes(landed) if with_seq else payloads.arriving_outcomes(landed, quotes.PROP_MARKETS)
    return quotes.first_per_book(quotes.prop_quotes(outcomes), quotes.PROP_BET, ["seq"] if with_seq else [])


def first_quote_per_book(spark: SparkSession, base: str) -> DataFrame:
    """First prop quote per bet, book and snapshot, with its arrival number."""
    return _first_quotes(spark, base, True).select(*quotes.PROP_BET, "book", "price", "seq")


LINE_BET = ["snapshot_ts", "event_id", "bet_type", "selection", "line"]


def _best_line_quotes(spark, base, with_seq=False) -> DataFrame:
    ev = listings.read_events(_t(spark, base, "sport_events"))
    o = slates.attach_events(_outcomes(spark, base, with_seq), ev)
    norm = normalize_lines(markets.select_markets(o, "cfb"), "cfb")
    q = norm.withColumn("book", cfb_name(F.col("book_key")))
    q = q.withColumn("price", F.col("price").cast("int")).where(F.col("price") != 0)
    return quotes.best_per_book(q, LINE_BET, decimal_odds(F.col("price")))


def best_quote_per_book(spark: SparkSession, base: str) -> DataFrame:
    """Best college game-line quote per bet, book and snapshot, with arrival numbers."""
    best = _best_line_quotes(spark, base, True)
    return best.select(*LINE_BET, "book", "price", F.col("order.seq").alias("seq"), F.col("first_order.seq").alias("first_seq"))


def _prop_bets(spark, base, tie="book") -> DataFrame:
    q = _first_quotes(spark, base)
    return consensus.with_best_and_ratio(consensus.bet_quotes(q, quotes.PROP_BET), tie=tie)


def pivot_books(spark: SparkSession, base: str) -> DataFrame:
    """Each prop bet's books in code-point order and their prices."""
    bets = consensus.pivot_prices(consensus.bet_quotes(_first_quotes(spark, base), quotes.PROP_BET))
    return bets.select(*quotes.PROP_BET, "books", "prices", F.col("n_books").cast("int").alias("n_books"))


def best_offer(spark: SparkSession, base: str) -> DataFrame:
    """Best book, American and decimal odds per prop bet (ties to the first book)."""
    return _prop_bets(spark, base).select(*quotes.PROP_BET, "best_book", "best_odds", "best_decimal")


def value_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Best decimal price against the mean of the other books, per prop bet."""
    return _prop_bets(spark, base).select(*quotes.PROP_BET, "best_decimal", "avg_other", "value_ratio", "value_pct")


def american_value_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Home-run raw American-odds ratio per snapshot and player."""
    return home_runs.american_value_ratio(_outcomes(spark, base))


def book_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Books quoting each prop bet and each college game-line bet."""
    props_q = _first_quotes(spark, base)
    prop_bet = F.concat_ws(
        "|",
        *[F.coalesce(F.col(c), F.lit("")) for c in ("event_id", "market_key", "player", "name")],
        F.coalesce(shortest_number(F.col("point")), F.lit("")),
    )
    # The event is part of the text, but named by itself it lets quotes stay where they are.
    prop_rows = props_q.groupBy("snapshot_ts", "event_id", prop_bet.alias("bet")).agg(F.count_distinct("book").alias("n_books"))
    line_q = _best_line_quotes(spark, base)
    line_bet = F.concat_ws(
        "|",
        *[F.coalesce(F.col(c), F.lit("")) for c in ("event_id", "bet_type", "selection")],
        F.coalesce(shortest_number(F.col("line")), F.lit("")),
    )
    line_rows = line_q.groupBy("snapshot_ts", "event_id", line_bet.alias("bet")).agg(F.count_distinct("book").alias("n_books"))
    return (
        prop_rows.withColumn("kind", F.lit("prop"))
        .unionByName(line_rows.withColumn("kind", F.lit("line")))
        .select("kind", "snapshot_ts", "bet", F.col("n_books").cast("int").alias("n_books"))
    )


def implied_ev(spark: SparkSession, base: str) -> DataFrame:
    """Curve-based EV of every prop bet's best price."""
    bets = props.prop_bets(_t(spark, base, "odds_payloads"), _t(spark, base, "curve_docs"))
    return bets.select(*quotes.PROP_BET, "best_book", "best_decimal", "p_consensus", "ev_pct")


def price_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Decimal odds and implied probability of every usable outcome."""
    return quotes.price_quotes(_outcomes(spark, base))


def devig_by_curve(spark: SparkSession, base: str) -> DataFrame:
    """Fair odds of every first prop quote under its book's curve."""
    cs = curves.choose_curve_doc(_t(spark, base, "curve_docs"))
    out = vig.devig_by_curve(_first_quotes(spark, base), cs)
    return out.select(
        *quotes.PROP_BET, "book", "price", "fair_odds", "fair_prob", "curve_source", "curve_out_of_range"
    )


# ----------------------------------------------------------------- stored-board operators


def unpivot_board(spark: SparkSession, base: str) -> DataFrame:
    """One quote per stored board row and book."""
    return board_ops.unpivot_board(_t(spark, base, "board_files"))


def attach_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-row metrics of every stored board row."""
    return board_ops.attach_metrics(_t(spark, base, "board_files"))


def filter_board(spark: SparkSession, base: str) -> DataFrame:
    """Stored board rows with event, group and winning book (no filter given)."""
    bets = board_ops.with_metrics(board_ops.board_bets(_t(spark, base, "board_files")))
    return board_ops.filter_board(bets).select("board_id", "row_no", "event", "group", "best_book")


def _first_board_book(bets: DataFrame) -> str | None:
    row = bets.select(F.explode(F.transform("quotes", lambda q: q["book"])).alias("b")).agg(F.min("b")).first()
    return row[0] if row else None


def filter_book_has_best(spark: SparkSession, base: str) -> DataFrame:
    """Stored bets where the code-point-first quoting book has the best price, ties included."""
    bets = board_ops.board_bets(_t(spark, base, "board_files"))
    book = _first_board_book(bets)
    if book is None:
        return bets.select("board_id", "row_no", F.lit(None).cast("double").alias("best_decimal"), F.lit(0).alias("n_tied")).limit(0)
    return board_ops.filter_book_has_best(bets, book).select("board_id", "row_no", "best_decimal", "n_tied")


def filter_min_books(spark: SparkSession, base: str) -> DataFrame:
    """Stored bets with the profile's minimum number of books."""
    bets = board_ops.board_bets(_t(spark, base, "board_files"))
    return board_ops.filter_min_books(bets).select("board_id", "row_no", F.col("n_books").cast("int").alias("n_books"))


def flag_value(spark: SparkSession, base: str) -> DataFrame:
    """Value ratio and flag of stored ``cfb_v1`` and ``mlb`` rows."""
    return stored.flag_value_job(_t(spark, base, "board_files"))


def board_facets(spark: SparkSession, base: str) -> DataFrame:
    """Filter-menu values of every stored board."""
    return board_ops.board_facets(_t(spark, base, "board_files"))


def rescore_board(spark: SparkSession, base: str) -> DataFrame:
    """Stored college boards rescored over all books by American odds."""
    return board_ops.rescore_board(_t(spark, base, "board_files"))


def classify_markets(spark: SparkSession, base: str) -> DataFrame:
    """Market, side and pairing key of stored college board rows."""
    rows = stored.classified_bets(_t(spark, base, "board_files"), ["cfb", "cfb_v1"])
    return rows.select("board_id", "row_no", "market", "side", "line_num", "pair_key")


def pair_opposite_sides(spark: SparkSession, base: str) -> DataFrame:
    """Each stored college quote's partner on the opposite side."""
    return stored.pair_opposite_sides_job(_t(spark, base, "board_files"))


def devig_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Pair-based fair odds of every stored college quote."""
    return stored.devig_by_pair_job(_t(spark, base, "board_files"))


def value_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Shading tiers of stored boards' value ratios."""
    return stored.value_tiers_job(_t(spark, base, "board_files"))


def format_board(spark: SparkSession, base: str) -> DataFrame:
    """Display text of stored props board rows."""
    return stored.format_board_job(_t(spark, base, "board_files"))


def format_game_lines(spark: SparkSession, base: str) -> DataFrame:
    """Display text of stored college board rows, prices of all books."""
    rows = stored.classified_bets(_t(spark, base, "board_files"), ["cfb", "cfb_v1"])
    return display.format_game_lines(rows.withColumn("kickoff_et", boards.cell("kickoff_et")))


def page_value_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Shading tiers of matched home-run bets, poor values marked."""
    return display.page_value_tiers(home_runs.matched_value_board(_t(spark, base, "match_responses")))


def ev_value_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Shading of the expected return of every row of both stored EV boards."""
    props_rows, lines_rows = props_ev_board(spark, base), game_lines_ev_board(spark, base)
    both = props_rows.unionByName(lines_rows, allowMissingColumns=True)
    keys = ["board_id", "event", "player", "stat_group", "threshold"]
    return both.select(*keys, F.col("row_no").cast("int").alias("row_no"), "ev_pct", display.return_intensity(F.col("ev_pct")).alias("intensity"))


def rank_board(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every stored board ranked by value ratio."""
    rows = board_ops.with_metrics(board_ops.board_bets(_t(spark, base, "board_files")))
    return display.rank_board(rows)


def order_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Display order of stored game-line and home-run board rows."""
    return stored.order_by_key_job(_t(spark, base, "board_files"))


def top_k_value_bets(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-value bets of each stored board with at least four books."""
    rows = board_ops.with_metrics(board_ops.board_bets(_t(spark, base, "board_files")))
    return display.top_k_value_bets(rows, k=10, min_books=4)


