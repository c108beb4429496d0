"""Entity resolution: one canonical player name and bet type across books.

Curated aliases are applied, names are folded to a key (case, accents, punctuation,
generational suffixes), and a name that differs from a more frequent one by a single
letter is taken for a misspelling of it.  Two names are that close only if they are
equal after one letter is left out of either, so close names are found by joining on
those shortened forms, never by comparing all names.

A page lists a player under one name, so two names on one page are two players.  What is
only guessed here, that a suffix doesn't matter or that a name is misspelt, never brings
them together, neither directly nor through a third name.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import strip_ws
from oddsboard.session import materialize

# Generational suffixes that do not tell two players apart in feeds.
NAME_SUFFIXES = ["jr", "sr", "ii", "iii", "iv", "v"]
HOME_RUN_BET = "To Hit 1+ HR"


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0 to U+024F) and their base letters, derived by decomposition."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()


def full_name_key(name: Column) -> Column:
    """Folded name: lower case, no accents, letters and digits only, single spaces."""
    folded = F.translate(F.lower(strip_ws(name)), _ACCENTS_FROM, _ACCENTS_TO)
    return strip_ws(F.regexp_replace(F.regexp_replace(folded, r"[^a-z0-9\s]+", " "), r"\s+", " "))


def name_key(name: Column) -> Column:
    """Folded name without a generational suffix."""
    pattern = r"\s(" + "|".join(NAME_SUFFIXES) + r")$"
    return strip_ws(F.regexp_replace(full_name_key(name), pattern, ""))


def close_names(names: DataFrame) -> DataFrame:
    """(player_key, n, right) of all names one letter off a more frequent one; right is (n, player_key)."""
    key = F.col("player_key")
    shortened = F.transform(
        F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))
    )
    forms = names.where(key != "").select(
        "player_key", "n", F.explode(F.array_distinct(F.concat(F.array(key), shortened))).alias("form")
    )
    # Every name that shares a form is compared: the most frequent of them may be two letters off.
    others = forms.select("form", F.struct("n", "player_key").alias("right"))
    return (
        forms.join(others, "form")
        .where((F.col("right.n") > F.col("n")) & (F.levenshtein("player_key", F.col("right.player_key")) == 1))
        .select("player_key", "n", "right")
        .distinct()
    )


def _listed_together(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Those of ``pairs`` (player_key, right_key) that some page lists both; ``listed`` has page_id and player_key."""
    right = listed.select("page_id", F.col("player_key").alias("right_key"))
    return pairs.join(listed, "player_key").join(right, ["page_id", "right_key"], "left_semi").select(*pairs.columns).distinct()


def misspellings(names: DataFrame, known: DataFrame, listed: DataFrame) -> DataFrame:
    """(player_key, right_key) of the names that are a misspelling of another.

    ``names`` has player_key and n, how often it occurs; ``known`` holds the keys of curated
    names, which are never changed; ``listed`` the names of each page (page_id, player_key).
    A misspelling is one letter off and rarer than the right name, which is no misspelling
    itself.  Of several right names that no page lists beside it, the most frequent is taken.

    Misspellings of one name may stand on one page as well, so they are two players and only
    one can be the right name's: they are accepted one by one, the most frequent first, unless
    a page lists one beside an accepted one.  A name has no more misspellings than its letters
    allow, so this list per right name does not grow with the data.
    """
    close = close_names(names).withColumn("right_key", F.col("right.player_key")).join(known, "player_key", "left_anti")
    close = materialize(close)
    apart = _listed_together(close.select("player_key", "right_key"), listed)
    chosen = (
        close.join(apart, ["player_key", "right_key"], "left_anti")
        .groupBy("player_key", "n")
        .agg(F.max("right").alias("right"))
        .select("player_key", "n", F.col("right.player_key").alias("right_key"))
    )
    chosen = chosen.join(chosen.select(F.col("player_key").alias("right_key")), "right_key", "left_anti")
    chosen = materialize(chosen.select("player_key", "n", "right_key"))

    on_page = listed.join(chosen, "player_key").groupBy("page_id", "right_key").agg(F.collect_set("player_key").alias("keys"))
    rivals = (
        on_page.where(F.size("keys") > 1)
        .select("right_key", F.array_sort("keys").alias("keys"))
        .distinct()
        .select("right_key", "keys", F.explode("keys").alias("player_key"))
        .groupBy("right_key", "player_key")
        .agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("rivals"))
    )
    none = F.array().cast("array<string>")
    ranked = chosen.join(rivals, ["right_key", "player_key"], "left").select(
        "right_key", F.struct((-F.col("n")).alias("n"), "player_key", F.coalesce("rivals", none).alias("rivals")).alias("wrong")
    )
    accepted = F.aggregate(
        F.array_sort(F.collect_list("wrong")),
        none,
        lambda done, wrong: F.when(F.arrays_overlap(done, wrong["rivals"]), done).otherwise(F.array_append(done, wrong["player_key"])),
    )
    return ranked.groupBy("right_key").agg(accepted.alias("keys")).select(F.explode("keys").alias("player_key"), "right_key")


def canonical_aliases(aliases: DataFrame, kind: str) -> DataFrame:
    """Alias table of one kind keyed by folded alias; an alias with two canonical
    names takes the one listed most often, ties to the smaller name."""
    k = aliases.where(F.col("kind") == kind).select(
        name_key(F.col("alias")).alias("akey") if kind != "book" else F.lower(F.col("alias")).alias("akey"),
        "canonical",
    )
    counted = k.groupBy("akey", "canonical").agg(F.count("*").alias("n"))
    return counted.groupBy("akey").agg(
        F.min_by("canonical", F.struct((-F.col("n")).alias("n"), F.col("canonical"))).alias("canonical")
    )


def bet_type_rule(bet_type: Column) -> Column:
    """Home-run bet spellings ('1+ HR', 'to hit 1+ HR', 'O 0.5 HR') as one bet type."""
    b = F.lower(strip_ws(bet_type))
    return F.when(b.rlike(r"(^|\s)(1\+|o 0\.5|over 0\.5|anytime)(\s|$)") & b.rlike(r"\bhr\b|home run"), F.lit(HOME_RUN_BET))


def resolve_entities(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``canonical_player``, canonical ``bet_type`` and canonical ``book`` to raw quotes.

    ``quotes`` need page_id, player, bet_type and book.  Every name takes its most frequent spelling.
    """
    players = canonical_aliases(aliases, "player").withColumnRenamed("canonical", "alias_player")
    bets = canonical_aliases(aliases, "bet_type").withColumnRenamed("canonical", "alias_bet")
    books = canonical_aliases(aliases, "book").withColumnRenamed("canonical", "alias_book")
    q = (
        quotes.withColumn("raw_player", F.col("player"))
        .withColumn("pkey", name_key(F.col("player")))
        .join(players, F.col("pkey") == players["akey"], "left")
        .drop("akey")
        .withColumn("named", F.coalesce(F.col("alias_player"), strip_ws(F.col("player"))))
        .withColumns({"full_key": full_name_key(F.col("named")), "short_key": name_key(F.col("named"))})
    )
    # Where a page lists father and son, the suffix tells them apart everywhere.
    families = (
        q.groupBy("page_id", "short_key").agg((F.count_distinct("full_key") > 1).alias("family")).where("family").select("short_key", "family").distinct()
    )
    q = q.join(families, "short_key", "left").withColumn("player_key", F.when(F.col("family"), F.col("full_key")).otherwise(F.col("short_key")))
    q = q.join(bets, name_key(F.col("bet_type")) == bets["akey"], "left").drop("akey")
    q = q.join(books, F.lower(F.col("book")) == books["akey"], "left").drop("akey")
    spellings = q.groupBy("player_key", "named").agg(F.count("*").alias("n"), F.max(F.length("named")).alias("len"))
    canonical = spellings.groupBy("player_key").agg(
        F.sum("n").alias("n"),
        F.min_by(
            "named", F.struct((-F.col("n")).alias("n"), (-F.col("len")).alias("len"), F.col("named"))
        ).alias("canonical_player"),
    )
    known = players.select(name_key(F.col("alias_player")).alias("player_key"))
    canonical = materialize(canonical)
    listed = q.select("page_id", "player_key").distinct()
    wrong = misspellings(canonical.select("player_key", "n"), known, listed)
    right = canonical.select(F.col("player_key").alias("right_key"), "canonical_player")
    names = (
        canonical.select("player_key")
        .join(wrong, "player_key", "left")
        .withColumn("right_key", F.coalesce("right_key", "player_key"))
        .join(right, "right_key")
        .drop("right_key")
    )
    out = q.join(names, "player_key", "left")
    return out.select(
        *[c for c in quotes.columns if c not in ("bet_type", "book")],
        F.coalesce(F.col("alias_book"), F.col("book")).alias("book"),
        F.coalesce(F.col("alias_bet"), bet_type_rule(F.col("bet_type")), strip_ws(F.col("bet_type"))).alias("bet_type"),
        F.col("raw_player"),
        F.coalesce(F.col("canonical_player"), F.col("named")).alias("canonical_player"),
    )
