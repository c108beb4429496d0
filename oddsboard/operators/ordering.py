"""Total orders over a whole table without funnelling it through one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Number the rows 1..N in ``order`` (which must be total) across all partitions.

    A global ``row_number()`` window would move every row into one task.  Instead the
    rows are range-sorted, the sorted result is checkpointed (so partition
    boundaries are fixed and lineage is cut), each partition's row count is taken
    (one small row per partition), and every row gets its partition's offset plus
    its position inside the partition.  The output stays sorted by ``order``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    part = F.spark_partition_id()
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumns(
        {"__part": part, "__nth": F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)}
    )
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__part")
        .agg(F.count("*").alias("n"))
        .select("__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    )
    # One narrow row per partition, so the broadcast side is bounded by their number.
    return placed.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__before") + F.col("__nth") + 1).alias(name)
    )


def earlier_total(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """(key, name): for each row of ``df``, whose keys are unique, the sum of ``value`` over all smaller keys.

    Each range partition sums its own rows; only one total per partition is summed in one place.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(key).select(key, value, F.spark_partition_id().alias("__part")).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)

    def total(window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    parts = ordered.groupBy("__part").agg(F.sum(value).alias(value)).select("__part", total(before.orderBy("__part")).alias("__before"))
    within = ordered.withColumn("__within", total(before.partitionBy("__part").orderBy(key)))
    # One narrow row per partition, so the broadcast side is bounded by their number.
    return within.join(F.broadcast(parts), "__part").select(key, (F.col("__before") + F.col("__within")).alias(name))
