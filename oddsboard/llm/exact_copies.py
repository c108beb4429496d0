"""Exact copies by deterministic block naming.

A text is cut into fixed-size blocks.  The distinct blocks are sorted and numbered, so
equal blocks get equal integer names and different blocks different ones.  Adjacent names
are paired, the distinct pairs are numbered in turn, and so on until every text is down to
one name.  Two texts have the same name after the same number of steps exactly when they
are equal: no fingerprint has to be trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.frames import SPACE, documents, only_kept, saved

#: Characters of a block.  Most texts are one block; only longer ones need the pairing.
BLOCK_CHARS = 4096


def _keyed(blocks: DataFrame, seed: int) -> DataFrame:
    return blocks.withColumns({"a": F.xxhash64("block"), "b": F.xxhash64(F.lit(seed), "block")})


def block_names(blocks: DataFrame, seed: int) -> DataFrame:
    """Number the distinct values of ``block``: (a, b, name), where (a, b) is a 128-bit key of the block.

    The key only finds a block's name without moving its text again.  Whether it tells all
    blocks apart is counted here, over the whole text of the blocks; if it does not, this fails
    and the caller takes another seed.
    """
    distinct = _keyed(blocks, seed).groupBy("a", "b", "block").agg(F.count("*").alias("uses"))
    names = saved(
        distinct.sortWithinPartitions("block").select("a", "b", F.monotonically_increasing_id().alias("name")), "names"
    )
    if names.groupBy("a", "b").count().where("count > 1").take(1):
        raise ValueError(f"two blocks share a key under seed {seed}; choose another seed")
    return names


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): row, doc_id, raw_hash, text_sha256, level, name.

    Texts are compared after each run of white space became one space; null counts as
    empty.  (level, name) is the text's identity.  ``row`` numbers the rows, as ids may be
    null or repeated; ``raw_hash`` is a hash of the text before white space was replaced.
    """
    normal = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("raw_hash"),
        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ").alias("normal"),
    )
    cut = normal.withColumn("blocks", F.regexp_extract_all("normal", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = cut.withColumn("blocks", F.when(F.size("blocks") == 0, F.array(F.lit(""))).otherwise(F.col("blocks")))
    keys = F.transform("blocks", lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(seed), x).alias("b")))
    rows = saved(
        cut.select("row", "doc_id", "raw_hash", F.sha2("normal", 256).alias("text_sha256"), keys.alias("keys")), "rows"
    )
    names = block_names(cut.select(F.explode("blocks").alias("block")), seed)

    parts = rows.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("at", "key"))
    named = saved(
        parts.withColumns({"a": F.col("key.a"), "b": F.col("key.b")})
        .join(names, ["a", "b"])
        .select("row", "parts", "at", "name"),
        "level",
    )
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 1
    finished, level = [named.where("parts = 1").select("row", F.lit(0).alias("level"), "name")], 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        pairs = (
            named.where("parts > 1")
            .groupBy("row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.floor(F.col("at") / 2).alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = saved(pairs, "pairs")
        numbered = saved(
            pairs.select("left", "right")
            .distinct()
            .sortWithinPartitions("left", "right")
            .withColumn("name", F.monotonically_increasing_id()),
            "names",
        )
        named = saved(pairs.join(numbered, ["left", "right"]).select("row", "parts", "at", "name"), "level")
        finished.append(named.where("parts = 1").select("row", F.lit(level).alias("level"), "name"))
    return rows.drop("keys").join(reduce(DataFrame.unionAll, finished), "row")


def find_copies(docs: DataFrame, **options) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per row of ``docs``: doc_id, keep_id (doc_id of the row that stays: the
    smallest, null last), group_size, kept, text_sha256, raw_hash.  Of repeated rows with one
    doc_id and one text, one is kept.  Null and empty texts are equal to each other; a text
    of white space only is equal to a single space.
    """
    found = saved(identities(docs, **options), "identities")
    groups = found.groupBy("level", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return found.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "raw_hash",
    )


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts."""
    return only_kept(docs, find_copies(docs, **options))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document of the corpus, and the row that stays."""
    return find_copies(documents(spark, folder))
