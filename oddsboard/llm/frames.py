"""Shared pieces of the corpus operators: reading, written intermediates, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.session import work_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_MADE: dict[str, list[str]] = {}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a task, not the steps before it, and
    values such as generated row numbers stay fixed for all later readers.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.schema(df.schema).parquet(path)


def made(spark: SparkSession) -> int:
    """Number of intermediates this application has written and not released; a mark for ``release``."""
    return len(_MADE.get(spark.sparkContext.applicationId, []))


def release(spark: SparkSession, since: int = 0, until: int | None = None) -> None:
    """Remove the intermediates this application wrote, once results are written.

    With marks, only those after ``since`` and up to ``until`` go.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = _MADE.get(spark.sparkContext.applicationId, [])
    for path in paths[since:until]:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    del paths[since:until]


def running_totals(df: DataFrame, order: list[Column], measures: dict[str, Column]) -> DataFrame:
    """Add, for each ``name: measure``, the sum of the measure over all earlier rows.

    The rows are range-partitioned by ``order``, so no key and no order value has to fit
    one task; only one total per partition is summed in a single place.  Give ``order``
    a unique last column, or equal rows keep an arbitrary (but fixed) order.
    """
    values = {f"__m_{name}": measure.cast("long") for name, measure in measures.items()}
    order_names = [f"__o{i}" for i in range(len(order))]
    ranged = (
        df.withColumns(values | dict(zip(order_names, order)))
        .repartitionByRange(*order_names)
        .withColumn("__part", F.spark_partition_id())
    )
    ranged = saved(ranged, "ranged")
    earlier_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("__part")
        .agg(*[F.sum(v).alias(v) for v in values])
        .select("__part", *[F.coalesce(F.sum(v).over(earlier_parts), F.lit(0)).alias(f"{v}_before") for v in values])
    )
    earlier_rows = (
        Window.partitionBy("__part").orderBy(*order_names).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.withColumns({f"{v}_within": F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)) for v in values})
    # One row per range partition, so the broadcast side is bounded by their number.
    joined = within.join(F.broadcast(offsets), "__part")
    return joined.select(
        *df.columns, *[(F.col(f"__m_{n}_before") + F.col(f"__m_{n}_within")).alias(n) for n in measures]
    )


def only_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``verdicts`` (doc_id, raw_hash, kept) keeps.

    Rows are found by doc_id and the hash of their text; of rows that repeat both, one stays.
    """
    kept = verdicts.where("kept").select(F.col("doc_id").alias("__doc"), F.col("raw_hash").alias("__hash"))
    keyed = docs.withColumns({"__id": F.col("doc_id"), "__text": F.xxhash64("text")})
    same = F.col("__id").eqNullSafe(F.col("__doc")) & (F.col("__text") == F.col("__hash"))
    nth = F.row_number().over(Window.partitionBy("__id", "__text").orderBy("__id"))
    matched = keyed.join(kept, same, "left_semi").withColumn("__nth", nth)
    return matched.where("__nth = 1").select(*docs.columns)
