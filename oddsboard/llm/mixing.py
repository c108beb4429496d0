"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over training time.  The integral of its share of the
schedule is its cumulative demand in words; inverting that curve at a document's running
total gives the moment at which the document is due.  Sorting by that moment gives the
training order.  A source that is asked for more than it holds is read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.llm.frames import WORD, documents, running_totals, saved

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is read at most so often.
MAX_EPOCHS = 3
#: Relative tilt of the shares over time: positive sources fade in, negative ones fade out.
TILTS = (0.0, 0.5, -0.5)


def _cycle(values: tuple[float, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (index % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source: its weight's share of all words, at most ``max_epochs`` times its size.

    ``sizes`` has one row per source: (source, source_size).  What a full source cannot
    take goes to the others by weight.  With the sources in the order in which they fill
    up, ``level`` is the words per unit of weight if exactly the earlier ones are full; it
    rises while sources are full and falls afterwards, so its maximum is the final level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    before_name = by_name.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy(F.col("room") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.partitionBy()
    return (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("words_before", F.coalesce(F.sum("source_size").over(before_name), F.lit(0)))
        .withColumn("weight", _cycle(weights, F.col("rank")))
        .withColumn("room", F.col("source_size") * float(max_epochs))
        .withColumn(
            "level",
            (F.sum("source_size").over(all_sources) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
            / (F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn("target", F.least("room", F.max("level").over(all_sources) * F.col("weight")))
        .select("source", "source_size", "rank", "words_before", "target")
    )


def due_moment(share: Column, tilt: Column) -> Column:
    """The moment in [0, 1] by which a source has been asked for ``share`` of its target.

    A source's weight at moment t is proportional to 1 + tilt * (2t - 1); its integral is
    (1 - tilt) * t + tilt * t^2, and this is the inverse of that.
    """
    start = 1 - tilt
    return F.when(share <= 0, 0.0).otherwise(2 * share / (start + F.sqrt(start * start + 4 * tilt * share)))


def mix(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, tilts=TILTS, seed: int = 17) -> DataFrame:
    """Decide how often and when each document is read.

    Needs (doc_id, text, source).  Returns one row per input row: doc_id, source, size (in
    words), source_size, target, taken (words read, repeats counted), copies, and moments,
    the training position in [0, 1] of each copy.  Within a source, documents come in an
    order drawn from ``seed``; a copy is taken when more than half of it is within the
    target, so a source misses its target by half a document at most.

    Null or empty texts have size 0 and are never taken.  A null source is a source of its
    own, last in the order.  Repeated rows are separate documents.  Other columns are not used.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    order = [F.col("source").isNull(), F.col("source"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = saved(running_totals(sized, order, {"words_before_doc": F.col("size")}), "placed")
    sources = saved(
        source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs), "sources"
    ).withColumnRenamed("source", "__source")
    joined = placed.join(sources, F.col("source").eqNullSafe(F.col("__source")))
    offset = F.col("words_before_doc") - F.col("words_before")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda e: e * F.col("source_size") + offset)
    taken_starts = F.when(
        F.col("size") > 0, F.filter(starts, lambda x: x + F.col("size") / 2 <= F.col("target"))
    ).otherwise(F.array().cast("array<bigint>"))
    return (
        joined.withColumn("starts", taken_starts)
        .withColumn("copies", F.size("starts"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            F.transform("starts", lambda x: due_moment(x / F.col("target"), _cycle(tilts, F.col("rank")))).alias(
                "moments"
            ),
        )
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every copy the mix takes as a row of its own, sorted by training position.

    All columns of ``docs`` are kept.  Rows that share doc_id and source are read equally
    often, as the one of them that is read most.
    """
    plan = (
        mix(docs, **options)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("__doc"), F.col("source").alias("__source"))
        .agg(F.max_by("moments", "copies").alias("__moments"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & F.col("source").eqNullSafe(F.col("__source"))
    copies = docs.join(plan, same).select(*docs.columns, F.explode("__moments").alias("__moment"))
    return copies.sort("__moment", "doc_id").select(*docs.columns)


def with_position(ordered: DataFrame) -> DataFrame:
    """Add position, which numbers the training order from 0, to ``ordered``.

    ``ordered`` is the written result of ``training_order``, read back.  Spark writes the rows in
    order into files whose names are numbered, but reads the files in any order.  The rows of a
    table that isn't read from files directly are numbered as they come, with gaps.
    """
    try:
        ordered.select("_metadata.row_index")
    except AnalysisException:
        return ordered.select(F.monotonically_increasing_id().alias("position"), *ordered.columns)
    file = F.col("_metadata.file_name")
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)")]
    earlier = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    files = ordered.groupBy(file.alias("file")).agg(F.count("*").alias("rows"))
    starts = files.select(F.col("file").alias("__file"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__start"))
    placed = ordered.select("*", file.alias("__name"), F.col("_metadata.row_index").alias("__row"))
    # One row per file, so the broadcast side is bounded by their number.
    joined = placed.join(F.broadcast(starts), F.col("__name") == F.col("__file"))
    return joined.select((F.col("__start") + F.col("__row")).alias("position"), *ordered.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when the mix reads each document of the corpus, first reads first."""
    return mix(documents(spark, folder)).sort(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")
