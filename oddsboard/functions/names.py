"""Book display names for the three board layouts, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(c: Column) -> Column:
    """Null for null or empty text, else the text."""
    return F.when(c.isNotNull() & (F.length(c) > 0), c)


def title_case_runs(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Everything that is not a letter (``_``, ``.``, digits, spaces) separates runs and
    is kept, the way Python's ``str.title`` treats words.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                p.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
            ).otherwise(p),
        ),
        "",
    )


def props_name(title: Column, key: Column) -> Column:
    """First non-empty of title, key and 'Book', with every space removed."""
    return F.replace(F.coalesce(non_empty(title), non_empty(key), F.lit("Book")), F.lit(" "), F.lit(""))


def cfb_name(key: Column) -> Column:
    """Lower-cased key, title-cased per letter run; 'Williamhill_Us' reads 'Caesars'."""
    name = title_case_runs(F.lower(key))
    return F.when(name == "Williamhill_Us", F.lit("Caesars")).otherwise(name)


def column_name(key: Column) -> Column:
    """Key with '_' read as a space, title-cased, spaces removed, then '_Odds'."""
    spaced = F.replace(key, F.lit("_"), F.lit(" "))
    return F.concat(F.replace(title_case_runs(spaced), F.lit(" "), F.lit("")), F.lit("_Odds"))
