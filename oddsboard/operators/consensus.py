"""Per-bet consensus metrics over one quote per book.

A bet has at most one quote per book, so its quote list is bounded by the number
of books in the market; collecting it per bet keeps every metric in one
aggregation stage with no join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.odds import decimal_odds

TIE_RULES = ("book", "seq")


def _mean(arr: Column, field: str) -> Column:
    """Mean of ``field``, null if ``arr`` is empty; one pass, so that a computed ``arr`` is built once."""
    begin = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
    return F.aggregate(
        arr,
        begin,
        lambda acc, q: F.struct((acc["total"] + q[field]).alias("total"), (acc["n"] + 1).alias("n")),
        lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]),
    )


def bet_quotes(
    quotes: DataFrame, bet: Sequence[str], extra: Sequence[str] = (), order_col: str | None = None
) -> DataFrame:
    """Gather each bet's quotes, sorted by book, with decimal odds; adds ``n_books``.

    ``quotes`` holds one row per (bet, book) with an integer ``price``; the
    ``order_col`` column (arrival, default ``_order`` when present) is carried as
    ``arrival`` for the 'seq' tie rule.
    """
    if order_col is None and "_order" in quotes.columns:
        order_col = "_order"
    fields = [
        F.col("book"),
        F.col("price"),
        decimal_odds(F.col("price")).alias("dec"),
        *[F.col(c) for c in extra],
    ]
    if order_col:
        fields.append(F.col(order_col).alias("arrival"))
    # Spark sorts rows by their keys to gather lists; with a number first, few comparisons read the texts.
    gathered = quotes.groupBy(F.xxhash64(*bet).alias("_hash"), *bet).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("quotes"))
    return gathered.drop("_hash").withColumn("n_books", F.size("quotes"))


def best_of(quotes: Column, tie: str = "book") -> Column:
    """The winning quote: highest decimal odds; ties go to the code-point-first book
    (``tie='book'``) or to the earliest arrival (``tie='seq'``)."""
    if tie not in TIE_RULES:
        raise ValueError(f"tie must be one of {TIE_RULES}")
    if tie == "book":
        # The list is sorted by book, so the first maximum is the first book.
        return F.aggregate(
            quotes,
            F.element_at(quotes, 1),
            lambda best, q: F.when(q["dec"] > best["dec"], q).otherwise(best),
        )
    return F.aggregate(
        quotes,
        F.element_at(quotes, 1),
        lambda best, q: F.when(
            (q["dec"] > best["dec"]) | ((q["dec"] == best["dec"]) & (q["arrival"] < best["arrival"])), q
        ).otherwise(best),
    )


def others_of(quotes: Column, best: Column) -> Column:
    """Every quote but the single winner (books tied with it stay)."""
    return F.filter(quotes, lambda q: q["book"] != best["book"])


def with_best_and_ratio(bets: DataFrame, tie: str = "book") -> DataFrame:
    """Add best_book, best_odds, best_decimal, avg_other, value_ratio and value_pct.

    ``avg_other`` is the mean decimal odds of the other books; all three ratio
    columns are null for a single book.
    """
    best = best_of(F.col("quotes"), tie)
    out = bets.withColumn("_best", best)
    others = others_of(F.col("quotes"), F.col("_best"))
    avg_other = _mean(others, "dec")
    return (
        out.withColumns(
            {
                "best_book": F.col("_best.book"),
                "best_odds": F.col("_best.price"),
                "best_decimal": F.col("_best.dec"),
                "avg_other": avg_other,
            }
        )
        .withColumn("value_ratio", F.try_divide(F.col("best_decimal"), F.col("avg_other")))
        .withColumn("value_pct", (F.col("value_ratio") - 1) * 100)
    )


def with_implied_ev(bets: DataFrame) -> DataFrame:
    """Add p_consensus and ev_pct from the others' ``fair_prob`` (finite and above 0).

    Requires ``_best`` from ``with_best_and_ratio`` and ``fair_prob`` in the quotes.
    """
    others = others_of(F.col("quotes"), F.col("_best"))
    usable = F.filter(
        others,
        lambda q: q["fair_prob"].isNotNull()
        & (q["fair_prob"] > 0)
        & (q["fair_prob"] < float("inf"))
        & ~F.isnan(q["fair_prob"]),
    )
    return bets.withColumn("p_consensus", _mean(usable, "fair_prob")).withColumn(
        "ev_pct", (F.col("best_decimal") * F.col("p_consensus") - 1) * 100
    )


def american_ratio(quotes: Column) -> Column:
    """max / mean of the other prices on raw American odds; null for one book or a zero mean."""
    n = F.size(quotes)
    total = F.aggregate(quotes, F.lit(0).cast("bigint"), lambda acc, q: acc + q["price"])
    top = F.array_max(F.transform(quotes, lambda q: q["price"]))
    mean_other = (total - top) / (n - 1)
    return F.when((n > 1) & (mean_other != 0), top / mean_other)


def pivot_prices(bets: DataFrame) -> DataFrame:
    """Books (code-point order) and a book-to-price map per bet."""
    return bets.withColumns(
        {
            "books": F.transform("quotes", lambda q: q["book"]),
            "prices": F.map_from_entries(F.transform("quotes", lambda q: F.struct(q["book"], q["price"]))),
        }
    )
