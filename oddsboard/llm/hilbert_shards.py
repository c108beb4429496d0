"""Shards along a Hilbert curve through the documents' metadata.

Source, language and length are each cut into equally filled ranges.  The cell a document
falls in has a place on a Hilbert curve, which visits neighbouring cells one after the
other.  Cutting the curve into runs of equally many documents gives shards that are narrow in every
dimension at once, so a reader with a filter on any of them can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oddsboard.llm.frames import documents, running_totals, saved

SHARDS = 40
#: Bits per dimension: 2^BITS ranges each.
BITS = 5
#: Bytes a document takes besides its text.
ROW_BYTES = 16


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of the points whose coordinates are ``cells``, each below 2^bits.

    The coordinates are turned, from the highest bit down, into the frame of the subcube that
    the curve is in, and their Gray code is undone; the bits of the result are interleaved.
    """
    x = [np.asarray(c, np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ flips) >> level) & 1)
    return index


def size_bounds(docs: DataFrame, column: str, bits: int = BITS) -> list[int]:
    """Upper bounds of the equally filled ranges of a number, over all rows: below 2^bits numbers."""
    steps = [i / 2**bits for i in range(1, 2**bits)]
    return sorted(set(docs.agg(F.percentile_approx(column, steps, 10_000)).first()[0] or []))


def name_bounds(docs: DataFrame, column: str, bits: int = BITS) -> list[str]:
    """First values of the equally filled ranges of a string, but for the lowest: below 2^bits strings.

    The distinct values are counted and ranked whole, so names that start alike are told apart.
    """
    counts = docs.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    ranked = saved(running_totals(counts, [F.col(column)], {"before": F.col("n")}), "ranked")
    rows = ranked.agg(F.sum("n")).first()[0] or 1
    cell = F.expr(f"before * {2**bits} div {rows}")
    firsts = ranked.groupBy(cell.alias("cell")).agg(F.min(column).alias("first")).collect()  # 2^bits rows at most
    return sorted((r["first"] for r in firsts), key=str.encode)[1:]


def _cell(value: Column, bounds: list, kind: str) -> Column:
    """Range of ``value``: the number of bounds up to it (names) or below it (numbers); nulls are in the lowest."""
    passed = (lambda b: b <= value) if kind == "string" else (lambda b: b < value)
    known = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{kind}>")
    return F.coalesce(F.size(F.filter(known, passed)), F.lit(0))


@F.pandas_udf(LongType())
def _curve(source: pd.Series, lang: pd.Series, size: pd.Series, bits: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index([source.to_numpy(), lang.to_numpy(), size.to_numpy()], int(bits.iloc[0]) if len(bits) else 1))


def _place(rows: DataFrame, shards: int, bits: int) -> DataFrame:
    """``place`` for rows that have a number of their own in the column row, which is returned too."""
    narrow = saved(
        rows.select(
            "row",
            "doc_id",
            "source",
            "lang",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        ),
        "metadata",
    )
    cells = [_cell(F.col(name), name_bounds(narrow, name, bits), "string") for name in ("source", "lang")]
    cells.append(_cell(F.col("size"), size_bounds(narrow, "size", bits), "long"))
    placed = narrow.withColumn("curve", _curve(*cells, F.lit(bits)))
    order = [F.col("curve"), F.col("text_crc32"), F.col("doc_id"), F.col("row")]
    n = max(1, narrow.count())
    return (
        running_totals(placed, order, {"rows_before": F.lit(1)})
        .withColumn("shard", F.expr(f"cast(rows_before * {shards} div {n} as int)"))
        # The first row of shard k is the first whose number is k * n / shards or more.
        .withColumn("slot", F.expr(f"rows_before - (cast(shard as long) * {n} + {shards - 1}) div {shards}"))
        .select("row", "doc_id", "source", "lang", "size", "text_crc32", "curve", "shard", "slot")
    )


def place(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, source, lang) into a shard.

    Returns doc_id, source, lang, size (UTF-8 bytes of the text and ROW_BYTES), text_crc32,
    curve (place of its cell), shard and slot (place in the shard, from 0).  The numbers of
    rows of two shards differ by one at most.  Null texts are empty; null metadata is in the
    lowest range.  Equal texts with equal metadata are neighbours.  Repeated rows get slots of
    their own.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "lang", "text")
    return _place(numbered, shards, bits).drop("row")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, bits: int = BITS) -> None:
    """Write the whole rows of ``docs`` to one folder per shard, ``path/shard=<k>``, as ``place`` puts them.

    A shard is a run of the curve, so its files span few sources, languages and lengths, and the
    least and greatest values that Parquet keeps let a reader skip the others.  Within a shard rows
    stand in the order of their slots.  A column of ``docs`` named shard is left out, as the folder
    has that name.  ``path`` must not exist yet.
    """
    whole = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "whole")
    found = _place(whole.select("row", "doc.doc_id", "doc.source", "doc.lang", "doc.text"), shards, bits)
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "shard"]
    (
        whole.join(found.select("row", "shard", "slot"), "row")
        .repartitionByRange(shards, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select(*columns, "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of the corpus; the law is equal numbers of rows."""
    return place(documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
