"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group (by default a language), in key order, are the leaves of a tree.  Every
``FAN`` neighbouring nodes are hashed into a node above them, up to one top per group; the tops,
in the order of their groups, are the leaves of a last tree whose top is the root.

The manifest is content-addressed: its records say of a digest which digests it was made of.
Proofs come from the records alone.  Requests descend from the root, the digits of a leaf's rank
naming the child to take, and collect the children they pass by; read from the last step to the
first, these are the proof.  Requests travel as one until their ways part, so the work of a step
is the number of nodes on its level, and no digest is asked for by more than ``FAN`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.llm.frames import saved

#: Children of a node.
FAN = 8
#: The columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values, each with its UTF-8 length before it, so that none can run into the next."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """``leaves``: the given rows with tree, rank, size (leaves of the tree) and digest.

    ``records``: level, digest, children.  ``tops``: tree and digest of each group.  ``root`` has
    one row (digest), or none for an empty dataset.
    """

    leaves: DataFrame
    records: DataFrame
    tops: DataFrame
    root: DataFrame
    depth: int
    top_depth: int


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add tree (number of the group, null first), rank (in the group, from 0) and size (rows of the group).

    The rows are range-partitioned, so a group of any size is spread over many tasks.  What a
    single place sums has one row per range partition and group.
    """
    ranged = saved(rows.repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id()), "ranged")
    of_group = Window.partitionBy("__group")
    counts = (
        ranged.groupBy(F.col("__part").alias("__of"), F.col(group).alias("__group"))
        .agg(F.count("*").alias("n"))
        .select(
            "__of",
            "__group",
            F.sum("n").over(of_group).alias("size"),
            (F.sum("n").over(of_group.orderBy("__of")) - F.col("n")).alias("before"),
            (F.dense_rank().over(Window.orderBy(F.col("__group").asc_nulls_first())) - 1).cast("long").alias("tree"),
        )
    )
    within = F.row_number().over(Window.partitionBy("__part", group).orderBy(*order)) - 1
    same = (F.col("__part") == F.col("__of")) & F.col(group).eqNullSafe(F.col("__group"))
    numbered = ranged.withColumn("rank", within.cast("long")).join(counts, same)
    return numbered.withColumn("rank", F.col("rank") + F.col("before")).drop("__part", "__of", "__group", "before")


def _levels(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while FAN**levels < size:
        levels += 1
    return levels


def _grow(leaves: DataFrame, depth: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of each level above ``leaves`` (tree, rank, size, digest), and tops (tree, digest)."""
    records, nodes = [], leaves.select("tree", "rank", "size", "digest")
    tops = nodes.where("size = 1")
    for level in range(1, depth + 1):
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        above = (
            nodes.where(F.col("size") > FAN ** (level - 1))
            .groupBy("tree", "size", F.expr(f"rank div {FAN}").alias("above"))
            .agg(children.alias("children"))
            .select("tree", F.col("above").alias("rank"), "size", F.sha2(F.array_join("children", ""), 256).alias("digest"), "children")
        )
        above = saved(above.withColumn("level", F.lit(level)), "nodes")
        records.append(above.select("level", "digest", "children"))
        nodes = above.drop("children", "level")
        tops = tops.unionByName(nodes.where(F.col("size").between(FAN ** (level - 1) + 1, FAN**level)))
    return records, tops.select("tree", "digest")


def build(
    docs: DataFrame,
    group: str = "lang",
    key: str = "doc_id",
    fields: tuple[str, ...] = FIELDS,
    keep: tuple[str, ...] = (),
) -> Manifest:
    """The manifest of ``docs``; its leaves keep the columns ``key`` and ``keep``.

    Every row is a leaf.  Null values differ from empty ones, and a null group comes first.  Rows
    with the same key are ordered by their digest; equal rows follow each other.
    """
    rows = docs.select(
        F.col(group).alias("__tree"), F.col(key), *keep, leaf_digest(*[F.col(f) for f in fields]).alias("digest")
    )
    leaves = saved(_ranked(rows, "__tree", [key, "digest"]).drop("__tree"), "leaves")
    widest = leaves.agg(F.max("size"), F.max("tree")).first()
    depth, top_depth = _levels(widest[0] or 0), _levels((widest[1] or 0) + 1)
    records, tops = _grow(leaves, depth)
    tops = saved(tops, "tops")
    groups = F.lit((widest[1] or 0) + 1)
    upper = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), groups.alias("size"), "digest")
    upper_records, root = _grow(upper, top_depth)
    above = [r.withColumn("level", F.col("level") + depth) for r in upper_records]
    none = docs.sparkSession.createDataFrame([], "level int, digest string, children array<string>")
    store = reduce(DataFrame.unionByName, [*records, *above], none)
    return Manifest(leaves, store, tops, root.select("digest"), depth, top_depth)


def _descend(at: DataFrame, requests: DataFrame, records: DataFrame, level: int) -> DataFrame:
    """Lead the ``requests`` (tree, rank, ...) of one level from the nodes ``at`` (tree, rank, digest, path) above them.

    Each takes the child that its last digit names and puts the others, as those before and those
    after it, at the head of its path.
    """
    # Equal rows can give equal records.
    children = records.where(F.col("level") == level).groupBy("digest").agg(F.first("children").alias("children"))
    opened = at.join(children, "digest").drop("digest").withColumnRenamed("rank", "__above")
    digit = (F.col("rank") % FAN).cast("int")
    passed = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice("children", digit + 2, F.lit(FAN)), "").alias("after"),
    )
    return (
        requests.withColumn("__above", F.expr(f"rank div {FAN}"))
        .join(opened, ["tree", "__above"])
        .withColumns({"digest": F.get("children", digit), "path": F.concat(F.array(passed), F.col("path"))})
        .drop("children", "__above")
    )


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Proofs of the leaves asked for: some rows of ``manifest.leaves``, by default all.

    Returns their columns with top (digest of the group's tree), root and path: for each level,
    from the leaf up, the digests (hex, joined) before and after the node that leads to the leaf.
    """
    asked = (manifest.leaves if requests is None else requests).drop("digest")
    ways = saved(asked.groupBy("tree", "size", F.expr(f"rank div {FAN}").alias("rank")).agg(F.lit(1).alias("one")).drop("one"), "ways")
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = manifest.root.select(F.lit(0).alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("root"), none.alias("path"))

    trees, at = ways.select(F.col("tree").alias("rank")).distinct(), root
    for level in range(manifest.top_depth, 0, -1):
        step = trees.select(F.lit(0).alias("tree"), F.expr(f"rank div {FAN ** (level - 1)}").alias("rank")).distinct()
        at = _descend(at, step, manifest.records, manifest.depth + level)
    # The leaves of the upper tree are the tops of the others.
    at = at.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("top"), "root", "path")

    lone = asked.where("size = 1").join(at.drop("rank"), "tree")
    for level in range(manifest.depth, 1, -1):
        # Trees of fewer levels join in at their own height.
        deep = FAN ** (level - 1)
        step = ways.where(F.col("size") > deep).select("tree", F.expr(f"rank div {deep // FAN}").alias("rank")).distinct()
        waiting = at.join(ways.where(F.col("size") <= deep).select("tree").distinct(), "tree", "left_semi")
        at = saved(_descend(at, step, manifest.records, level).unionByName(waiting), "requests")
    if manifest.depth:
        lone = lone.unionByName(_descend(at, asked.where("size > 1"), manifest.records, 1))
    return lone


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one string (hex), level by level from the leaf up."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")
