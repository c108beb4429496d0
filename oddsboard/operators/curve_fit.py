"""Fit per-book margin curves from two-sided markets, shrunk toward a pooled curve.

For every two-sided market of a book (Over/Under at one line, two teams of a
spread or moneyline), the margin-free probability of each side is its implied
probability over the pair's total.  Converting it back to odds gives the margin
each quote carried, in odds units: ``vig = f - m`` for an underdog quoted at
``+m`` and ``vig = m - |f|`` for a favourite at ``-m``.  A least-squares fit of
``vig = a + b·m + c·m²`` comes from nine sums per book (the normal equations),
so the fit is one aggregation with partial aggregation, and a book's curve is
pulled toward the pooled curve with weight ``prior / (n + prior)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.names import props_name
from oddsboard.functions.odds import implied_prob

DEFAULT_PRIOR = 1000.0
POOLED = "_pooled"


def two_sided_quotes(outcomes: DataFrame) -> DataFrame:
    """Quotes of markets with exactly two sides, with the margin each one carried.

    A side pair is two outcomes of one book's market in one payload that share
    the description (player) and the absolute line.
    """
    valid = outcomes.where(F.col("price").isNotNull() & (F.abs(F.col("price")) >= 100))
    side_key = [
        "payload_id",
        "book_pos",
        "market_pos",
        F.coalesce(F.col("description"), F.lit("")).alias("_desc"),
        F.abs(F.col("point")).alias("_line"),
    ]
    pairs = (
        valid.groupBy(*side_key)
        .agg(
            F.collect_list(F.struct("price", "name")).alias("sides"),
            F.first(props_name(F.col("book_title"), F.col("book_key"))).alias("book"),
        )
        .where((F.size("sides") == 2) & (F.col("sides")[0]["name"] != F.col("sides")[1]["name"]))
    )
    p1 = implied_prob(F.col("sides")[0]["price"])
    p2 = implied_prob(F.col("sides")[1]["price"])
    both = pairs.select(
        "book",
        F.inline(
            F.array(
                F.struct(F.col("sides")[0]["price"].alias("o"), (p1 / (p1 + p2)).alias("p")),
                F.struct(F.col("sides")[1]["price"].alias("o"), (p2 / (p1 + p2)).alias("p")),
            )
        ),
    )
    m = F.abs(F.col("o"))
    # The fair odds keep the sign of the quote, also where a near-even favourite is below one half.
    odds_against = 100 * (1 - F.col("p")) / F.col("p")
    odds_on = 100 * F.col("p") / (1 - F.col("p"))
    vig = F.when(F.col("o") > 0, odds_against - m).otherwise(m - odds_on)
    return both.where((F.col("p") > 0) & (F.col("p") < 1)).select("book", m.alias("m"), vig.alias("vig"))


def _solve(s: dict[str, Column]) -> tuple[Column, Column, Column]:
    """Solve the 3x3 normal equations of vig = a + b m + c m^2 by Cramer's rule; null if there is no single solution."""
    n, s1, s2, s3, s4 = s["n"], s["m"], s["m2"], s["m3"], s["m4"]
    t0, t1, t2 = s["v"], s["vm"], s["vm2"]

    def det(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    d = det(n, s1, s2, s1, s2, s3, s2, s3, s4)
    a = F.try_divide(det(t0, s1, s2, t1, s2, s3, t2, s3, s4), d)
    b = F.try_divide(det(n, t0, s2, s1, t1, s3, s2, t2, s4), d)
    c = F.try_divide(det(n, s1, t0, s1, s2, t1, s2, s3, t2), d)
    return a, b, c


def _sums(df: DataFrame, by: list[str]) -> DataFrame:
    m, v = F.col("m"), F.col("vig")
    return df.groupBy(*by).agg(
        F.count("*").cast("double").alias("n"),
        F.sum(m).alias("m"),
        F.sum(m * m).alias("m2"),
        F.sum(m * m * m).alias("m3"),
        F.sum(m * m * m * m).alias("m4"),
        F.sum(v).alias("v"),
        F.sum(v * m).alias("vm"),
        F.sum(v * m * m).alias("vm2"),
    )


def fit_vig_curves(outcomes: DataFrame, prior: float = DEFAULT_PRIOR) -> DataFrame:
    """One curve per book plus the pooled curve: book, a, b, c, n, lambda, source.

    ``lambda`` is the shrinkage strength relative to the book's sample
    (``prior / n``); a book with no solvable fit takes the pooled curve.
    """
    from oddsboard.session import materialize

    quotes = two_sided_quotes(outcomes)
    names = ["n", "m", "m2", "m3", "m4", "v", "vm", "vm2"]
    # One row of sums per book, computed once; the pool's sums are their totals.
    per_book = materialize(_sums(quotes, ["book"]))
    pooled = per_book.agg(*[F.sum(k).alias(k) for k in names]).withColumn("book", F.lit(POOLED))
    pa, pb, pc = _solve({k: F.col(k) for k in names})
    # The pooled fit is one row of three numbers; it is read back as scalars.
    pooled_fit = pooled.select(pa.alias("a"), pb.alias("b"), pc.alias("c"), F.col("n").cast("bigint").alias("n")).first()
    if pooled_fit is None:
        return outcomes.sparkSession.createDataFrame(
            [], "book string, a double, b double, c double, n bigint, lambda double, source string"
        )
    pool = {k: F.lit(pooled_fit[k]).cast("double") for k in ("a", "b", "c")}
    ba, bb, bc = _solve({k: F.col(k) for k in names})
    books = per_book.select("book", ba.alias("ba"), bb.alias("bb"), bc.alias("bc"), "n")
    w = F.col("n") / (F.col("n") + F.lit(prior))

    def shrink(own: str, pooled_value: Column) -> Column:
        return F.when(F.isnan(F.col(own)) | F.col(own).isNull(), pooled_value).otherwise(
            w * F.col(own) + (1 - w) * pooled_value
        )

    fitted_books = books.select(
        "book",
        shrink("ba", pool["a"]).alias("a"),
        shrink("bb", pool["b"]).alias("b"),
        shrink("bc", pool["c"]).alias("c"),
        F.col("n").cast("bigint").alias("n"),
        (F.lit(prior) / F.col("n")).alias("lambda"),
        F.lit("book").alias("source"),
    )
    pooled_row = pooled.select(
        F.lit(POOLED).alias("book"),
        pool["a"].alias("a"),
        pool["b"].alias("b"),
        pool["c"].alias("c"),
        F.col("n").cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("lambda"),
        F.lit("pooled").alias("source"),
    )
    return fitted_books.unionByName(pooled_row)


def curves_document(curves: DataFrame) -> DataFrame:
    """The fitted curves as one JSON document (book title to coefficients), ready to publish."""
    entry = F.struct("a", "b", "c", "n", "lambda")
    return curves.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("book", entry)))).alias("body"))
