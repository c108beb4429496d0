"""Margin-curve fitting against a brute-force least squares, and name resolution across books."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from conftest import payload, payload_frame, table_frame
from oddsboard.operators.curve_fit import fit_vig_curves, two_sided_quotes
from oddsboard.operators.entities import resolve_entities
from oddsboard.operators.quotes import PROP_BET, first_per_book, prop_quotes
from oddsboard.sources.payloads import outcome_rows
from oddsboard.sources.tables import read_table


def test_fit_equals_least_squares(spark, sf001):
    outcomes = outcome_rows(read_table(spark, sf001, "odds_payloads"))
    quotes = two_sided_quotes(outcomes).toPandas()
    fitted = {r["book"]: r for r in fit_vig_curves(outcomes, prior=0.0).collect()}
    assert "_pooled" in fitted
    for book, grp in list(quotes.groupby("book"))[:5] + [("_pooled", quotes)]:
        c, b, a = np.polyfit(grp["m"].to_numpy(float), grp["vig"].to_numpy(float), 2)
        row = fitted[book]
        assert row["n"] == len(grp)
        assert row["a"] == pytest.approx(a, rel=1e-6, abs=1e-6)
        assert row["b"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert row["c"] == pytest.approx(c, rel=1e-6, abs=1e-12)


def test_shrinkage_moves_toward_pool(spark, sf001):
    outcomes = outcome_rows(read_table(spark, sf001, "odds_payloads"))
    raw = {r["book"]: r for r in fit_vig_curves(outcomes, prior=0.0).collect()}
    shrunk = {r["book"]: r for r in fit_vig_curves(outcomes, prior=1000.0).collect()}
    pool = raw["_pooled"]
    for book, r in raw.items():
        if book == "_pooled":
            continue
        w = r["n"] / (r["n"] + 1000.0)
        assert shrunk[book]["b"] == pytest.approx(w * r["b"] + (1 - w) * pool["b"], rel=1e-9)
        assert shrunk[book]["lambda"] == pytest.approx(1000.0 / r["n"])


def test_names_and_bet_types_merge_across_books(spark):
    # Made-up players and sites.
    quotes = spark.createDataFrame(
        [
            (1, 0, "Siteone", "José Ramírez Jr.", "1+ HR", 450),
            (2, 0, "Sitetwo", "jose ramirez", "to hit 1+ HR", 500),
            (3, 0, "Sitethree", "J. Ramirez", "O 0.5 HR", 480),
            (3, 1, "Sitethree", "Jose Ramirez", "O 0.5 HR", 470),
            (4, 0, "Siteone", "Made Up Other", "1+ HR", 900),
        ],
        "page_id long, position int, book string, player string, bet_type string, odds int",
    )
    aliases = table_frame(spark, "name_aliases", [("player", "J. Ramirez", "Jose Ramirez"), ("book", "siteone", "Site One")])
    out = {(r["page_id"], r["position"]): r for r in resolve_entities(quotes, aliases).collect()}
    names = {out[k]["canonical_player"] for k in [(1, 0), (2, 0), (3, 0), (3, 1)]}
    assert names == {"Jose Ramirez"}
    assert out[(4, 0)]["canonical_player"] == "Made Up Other"
    assert {r["bet_type"] for r in out.values()} == {"To Hit 1+ HR"}
    assert out[(1, 0)]["book"] == "Site One" and out[(2, 0)]["book"] == "Sitetwo"


def test_only_misspellings_merge(spark):
    # Made-up players; the first two pairs only share initials and surnames or similar surnames.
    names = ["Joanto Lofe Sr.", "Jonijo Lofe", "Maël Ankuan-Savi II", "Merren Savi Jr.", "Torben Kalmarin", "Torben Kalmarin", "Torben Kalmarim"]
    quotes = spark.createDataFrame(
        [(i, 0, "Siteone", name, "1+ HR", 450) for i, name in enumerate(names)],
        "page_id long, position int, book string, player string, bet_type string, odds int",
    )
    out = {r["page_id"]: r["canonical_player"] for r in resolve_entities(quotes, table_frame(spark, "name_aliases", [])).collect()}
    assert [out[i] for i in range(7)] == [*names[:4], *["Torben Kalmarin"] * 3]


def test_a_frequent_name_two_letters_off_hides_no_right_name(spark):
    # Made-up players.
    names = ["Fan Smith", *["Dan Smith"] * 2, *["Ann Smith"] * 3]
    quotes = spark.createDataFrame(
        [(i, 0, "Siteone", name, "1+ HR", 450) for i, name in enumerate(names)],
        "page_id long, position int, book string, player string, bet_type string, odds int",
    )
    out = {r["page_id"]: r["canonical_player"] for r in resolve_entities(quotes, table_frame(spark, "name_aliases", [])).collect()}
    assert [out[i] for i in range(6)] == ["Dan Smith", *names[1:]]


def _resolved(spark, pages: dict[int, list[str]]) -> dict[int, list[str]]:
    """Canonical names of each page's players, in the order given."""
    rows = [(page, i, f"Site{page % 3}", name, "1+ HR", 450) for page, names in pages.items() for i, name in enumerate(names)]
    quotes = spark.createDataFrame(rows, "page_id long, position int, book string, player string, bet_type string, odds int")
    found = resolve_entities(quotes, table_frame(spark, "name_aliases", [])).collect()
    by_place = {(r["page_id"], r["position"]): r["canonical_player"] for r in found}
    return {page: [by_place[page, i] for i in range(len(names))] for page, names in pages.items()}


def test_two_names_on_a_page_are_two_players(spark):
    # Made-up players.  Josh and Jose share page 1; Jos is one letter off both; Al Roy and Al Ray are short.
    pages = {
        1: ["Josh Ramirez", "Jose Ramirez", "Luis Made", "Luis Made Jr."],
        2: ["Jose Ramirez", "Luis Made Jr."], 3: ["Jose Ramirez", "Luis Made"], 4: ["Jos Ramirez"], 5: ["Josee Ramirez", "Al Roy"],
        6: ["Al Roy"], 7: ["Al Ray"],
    }
    out = _resolved(spark, pages)
    assert out[1] == pages[1] and out[2] == pages[2] and out[3] == pages[3]
    assert out[4] == ["Jose Ramirez"] and out[5] == ["Jose Ramirez", "Al Roy"] and out[7] == ["Al Roy"]


def test_two_players_never_merge_through_a_third_name(spark):
    # Made-up players: page 1 lists two names that are each one letter off the name of pages 2 to 4.
    pages = {1: ["Dan Smithe", "Dana Smith"], 2: ["Dan Smith"], 3: ["Dan Smith"], 4: ["Dan Smith"], 5: ["Dana Smith"], 6: ["Dann Smith"]}
    out = _resolved(spark, pages)
    assert out == pages | {1: ["Dan Smithe", "Dan Smith"], 5: ["Dan Smith"], 6: ["Dan Smith"]}


def test_no_page_has_one_player_twice(spark):
    # Made-up names of a few letters, so that most are close to others.
    draw = random.Random(3)
    pages = {p: sorted({"".join(draw.choices("ab", k=draw.randint(3, 5))) for _ in range(draw.randint(1, 4))}) for p in range(60)}
    out = _resolved(spark, pages)
    assert all(len(set(names)) == len(names) for names in out.values())
    assert sum(a != b for p in pages for a, b in zip(pages[p], out[p])) > 0


def test_margins_of_a_near_even_market(spark):
    sides = [("Over", "Made Up", -105.0, 10.5), ("Under", "Made Up", -115.0, 10.5)]
    rows = [payload(1, "e", [("one", "One", [("player_points", sides)])])]
    outcomes = outcome_rows(payload_frame(spark, rows))
    margins = {r["m"]: r["vig"] for r in two_sided_quotes(outcomes).collect()}
    # Fair probabilities are 0.48918 and 0.51082, so the fair odds are -95.76 and -104.43.
    assert margins[105.0] == pytest.approx(9.242, abs=1e-3)
    assert margins[115.0] == pytest.approx(10.571, abs=1e-3)
    # Two quotes fit no curve of three numbers; the job ends all the same.
    assert {r["book"] for r in fit_vig_curves(outcomes).collect()} == {"One", "_pooled"}
