"""Odds arithmetic as native Spark expressions (no Python in the pricing path).

American odds ``o``: +150 wins 150 per 100 staked, -150 stakes 150 to win 100.
Decimal odds are the total return per unit staked.  A price of 0 is not a price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in margin curve used when no curve file can be read: (a, b, c).
BUILTIN_CURVE = (0.0, 0.13, 0.00033)
# Fixed college game-line curve: (a, b, c).
COLLEGE_CURVE = (-33.854, 0.3313, 0.0001)
# The margin is never taken below this share of the odds magnitude.
VIG_FLOOR = 0.10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_odds(o: Column | str) -> Column:
    """1 + o/100 for positive odds, 1 + 100/|o| for negative ones, null otherwise."""
    o = _col(o)
    return F.when(o > 0, 1 + o / 100.0).when(o < 0, 1 + 100.0 / F.abs(o))


def implied_prob(o: Column | str) -> Column:
    """100/(o+100) for positive odds, |o|/(|o|+100) for negative ones, null otherwise."""
    o = _col(o)
    return F.when(o > 0, 100.0 / (o + 100.0)).when(o < 0, F.abs(o) / (F.abs(o) + 100.0))


def fair_prob(f: Column | str) -> Column:
    """Probability of fair odds ``f``; zero fair odds give probability 0."""
    f = _col(f)
    return (
        F.when(f > 0, 100.0 / (f + 100.0))
        .when(f < 0, F.abs(f) / (F.abs(f) + 100.0))
        .when(f == 0, F.lit(0.0))
    )


def curve_vig(o: Column | str, a: Column, b: Column, c: Column) -> Column:
    """Quadratic margin in the odds magnitude, floored at ten percent of it."""
    m = F.abs(_col(o))
    return F.greatest(a + b * m + c * m * m, F.lit(VIG_FLOOR) * m)


def fair_odds_by_curve(o: Column | str, a: Column, b: Column, c: Column) -> Column:
    """Fair odds after removing the curve margin: m + vig for o >= 0, -(m - vig) below."""
    o = _col(o)
    m = F.abs(o)
    vig = curve_vig(o, a, b, c)
    return F.when(o >= 0, m + vig).otherwise(-(m - vig))


def curve_out_of_range(o: Column | str, a: Column, b: Column, c: Column) -> Column:
    """True when a favourite's margin pushes its fair odds past even money."""
    o = _col(o)
    return (o < 0) & ((F.abs(o) - curve_vig(o, a, b, c)) < 100)


def american_from_prob(p: Column) -> Column:
    """American odds of probability ``p``: +100 at one half, 100/p - 100 below, -100p/(1-p) above."""
    return (
        F.when(F.abs(p - 0.5) <= 1e-9, F.lit(100.0))
        .when(p < 0.5, 100.0 / p - 100.0)
        .otherwise(-100.0 * p / (1.0 - p))
    )


def usable_price(o: Column | str) -> Column:
    """A price is usable when present and non-zero."""
    o = _col(o)
    return o.isNotNull() & (o != 0)
