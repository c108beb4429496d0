"""Market, leg, player and book selection on flattened outcomes, per profile.

Profiles: ``nfl`` and ``nba`` (player props on threshold ladders), ``cfb`` and
``cfb_v1`` (college game lines), ``mlb`` (home-run props).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.names import cfb_name, column_name, props_name
from oddsboard.functions.text import strip_ws
from oddsboard.operators.quotes import prop_player

PROFILE_SPORT = {
    "nfl": "americanfootball_nfl",
    "nba": "basketball_nba",
    "cfb": "americanfootball_ncaaf",
    "cfb_v1": "americanfootball_ncaaf",
    "mlb": "baseball_mlb",
}

# Game-line market keys and the bet type each one gives.
GAME_LINE_MARKETS = {"spreads": "Spread", "totals": "Total", "h2h": "Moneyline"}
# Home-run market keys; every one of them is the same bet.
HOME_RUN_MARKETS = ["batter_home_runs", "batter_home_runs_alternate"]
HOME_RUN_BET = "To Hit 1+ HR"

# Yes/no prop markets and the threshold label their yes leg gets.
YES_MARKETS = {"player_anytime_td": "Anytime", "player_double_double": "Yes"}


def profile_markets(profile: str) -> dict[str, str]:
    """Fixed market-to-group maps of the game-line and home-run profiles."""
    if profile == "cfb":
        return dict(GAME_LINE_MARKETS)
    if profile == "cfb_v1":
        return {k: v for k, v in GAME_LINE_MARKETS.items() if k != "h2h"}
    if profile == "mlb":
        return {k: HOME_RUN_BET for k in HOME_RUN_MARKETS}
    raise ValueError(f"profile {profile!r} takes its markets from the ladder table")


def select_markets(outcomes: DataFrame, profile: str, ladders: DataFrame | None = None) -> DataFrame:
    """Keep the profile's markets (exact keys) and add ``group``.

    Prop profiles take markets and stat groups from the ladder table (small and
    fixed, so broadcast); the others use fixed maps.
    """
    if profile in ("nfl", "nba"):
        if ladders is None:
            raise ValueError("prop profiles need the threshold ladder table")
        groups = ladders.where(F.col("sport_key") == PROFILE_SPORT[profile]).select(
            "market_key", F.col("stat_group").alias("group")
        )
        return outcomes.join(F.broadcast(groups), "market_key", "inner")
    mapping = profile_markets(profile)
    lookup = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return outcomes.where(F.col("market_key").isin(list(mapping))).withColumn(
        "group", F.try_element_at(lookup, F.col("market_key"))
    )


def _norm(c: Column) -> Column:
    return F.lower(strip_ws(c))


def prop_leg_rule(profile: str, is_ladder: Column | None = None) -> Column:
    """Predicate of the legs a profile prices (case and surrounding space ignored).

    ``is_ladder`` tells whether the row's market has rungs (after joining the
    ladder table); home runs need no ladder.
    """
    name, desc = _norm(F.col("name")), _norm(F.col("description"))
    mk = F.col("market_key")
    if profile == "nfl":
        return ((mk == "player_anytime_td") & (name == "yes")) | (is_ladder & F.col("point").isNotNull())
    if profile == "nba":
        over = F.when(F.coalesce(name, F.lit("")) == "", desc.contains("over")).otherwise(name.contains("over"))
        return ((mk == "player_double_double") & (name == "yes")) | (is_ladder & F.coalesce(over, F.lit(False)))
    if profile == "mlb":
        return mk.isin(HOME_RUN_MARKETS) & (name == "over") & (F.col("point") == 0.5)
    raise ValueError(f"no prop legs for profile {profile!r}")


def select_prop_legs(outcomes: DataFrame, profile: str, ladders: DataFrame | None = None) -> DataFrame:
    """Keep the side of each prop outcome the profile prices; other markets drop.

    Prop profiles look their markets up in the (broadcast) ladder table; rows
    keep their own columns only.
    """
    if profile == "mlb":
        return outcomes.where(F.coalesce(prop_leg_rule(profile), F.lit(False)))
    if ladders is None:
        raise ValueError("prop profiles need the threshold ladder table")
    rules = F.broadcast(
        ladders.where(F.col("sport_key") == PROFILE_SPORT[profile]).select(
            "market_key", F.col("rungs").isNotNull().alias("_is_ladder")
        )
    )
    kept = outcomes.join(rules, "market_key", "inner").where(
        F.coalesce(prop_leg_rule(profile, F.col("_is_ladder")), F.lit(False))
    )
    return kept.select(*outcomes.columns)


def home_run_player(description: Column) -> Column:
    """Trimmed description; blank gives null."""
    p = strip_ws(description)
    return F.when(p != "", p)


def resolve_players(outcomes: DataFrame, profile: str) -> DataFrame:
    """Add ``player``: description, else name, else 'Unknown' for props; trimmed description for ``mlb``."""
    if profile == "mlb":
        return outcomes.withColumn("player", home_run_player(F.col("description"))).where(
            F.col("player").isNotNull()
        )
    return outcomes.withColumn("player", prop_player(F.col("description"), F.col("name")))


def exclude_books(outcomes: DataFrame, excluded: Sequence[str], on: str = "title") -> DataFrame:
    """Drop rows whose book matches a listed name exactly: raw title, or the college name."""
    if not excluded:
        return outcomes
    names = list(excluded)
    if on == "title":
        hit = F.col("book_title").isin(names) & (F.col("book_title") != "")
    elif on == "canonical":
        hit = cfb_name(F.col("book_key")).isin(names)
    else:
        raise ValueError("on must be 'title' or 'canonical'")
    return outcomes.where(~F.coalesce(hit, F.lit(False)))


def book_pairs(payloads: DataFrame) -> DataFrame:
    """Distinct (book_key, book_title) pairs of the payloads, without exploding markets."""
    pairs = F.transform(
        F.coalesce(F.col("bookmakers"), F.array()),
        lambda b: F.struct(b["key"].alias("book_key"), b["title"].alias("book_title")),
    )
    return payloads.select(F.inline(pairs)).distinct()


def canonical_books(payloads: DataFrame) -> DataFrame:
    """Each feed book's display names for the props, game-line and odds-column layouts."""
    return book_pairs(payloads).select(
        "book_key",
        "book_title",
        props_name(F.col("book_title"), F.col("book_key")).alias("props_name"),
        cfb_name(F.col("book_key")).alias("cfb_name"),
        column_name(F.col("book_key")).alias("column_name"),
    )
