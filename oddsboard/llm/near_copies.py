"""Near copies: a similarity join of shingle sets by chosen paths.

Sets that share many tokens are likely to share a token drawn at random from each with the
same dice.  Every run sends each set down a path: at each step it draws one of its tokens,
with dice that depend on the path so far, and goes on with the sets that drew the same one.
Buckets that are small enough are compared by brute force; larger ones are split further.
Runs are repeated until a pair at the threshold is found with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.components import components
from oddsboard.llm.frames import documents, only_kept, saved
from oddsboard.llm.shingles import mixed, shingle_sets

THRESHOLD = 0.8
RECALL = 0.995
#: Steps of a path at most, and the bucket size from which a bucket is split further.
STEPS = 4
BUCKET = 200


def runs_for(recall: float, threshold: float, steps: int) -> int:
    """Runs after which a pair at ``threshold`` shared a bucket with probability ``recall``, even at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**steps))


def chosen_paths(sets: list[np.ndarray], runs: int, steps: int) -> np.ndarray:
    """The path of every (non-empty) set after each step of each run: an array (set, run, step)."""
    sizes = np.array([len(s) for s in sets])
    tokens, first = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    paths = np.empty((len(sets), runs, steps), np.uint64)
    for run in range(runs):
        path = np.full(len(sets), mixed(np.array([run + 1], np.uint64))[0])
        for step in range(steps):
            dice = np.repeat(path, sizes)
            dice ^= tokens
            dice *= np.uint64(0xBF58476D1CE4E5B9)
            dice ^= dice >> np.uint64(31)
            dice *= np.uint64(0x94D049BB133111EB)
            # The dice are a bijection of the token, so the smallest throw names the token drawn.
            path = mixed(np.minimum.reduceat(dice, first) + path)
            paths[:, run, step] = path
    return paths


def _sketch(runs: int, steps: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, at = [], 0
            for tokens in shingle_sets(batch.column("text")):
                some.append(tokens)
                if len(some) >= 500 or at + len(some) == batch.num_rows:
                    yield _sketched(batch.slice(at, len(some)), some, runs, steps)
                    at, some = at + len(some), []

    return sketch


def _sketched(batch: pa.RecordBatch, sets: list[np.ndarray], runs: int, steps: int) -> pa.RecordBatch:
    full = [i for i, s in enumerate(sets) if len(s)]
    ids: list = [None] * len(sets)
    paths: list = [None] * len(sets)
    if full:
        found = chosen_paths([sets[i] for i in full], runs, steps).reshape(len(full), -1).view(np.int64)
        for i, row in zip(full, found):
            other = mixed(sets[i] + np.uint64(1))
            ids[i] = np.array([sets[i].sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()
            paths[i] = row
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), batch.column("doc_id"), batch.column("raw_hash"), pa.array(ids, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
        ["row", "doc_id", "raw_hash", "set_id", "paths"],
    )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "tokens"])


def shared(lists: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each two of the lists (of distinct values) have in common."""
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, column, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = count > 1
    column, owner = (np.cumsum(common) - 1)[column][common[column]], owner[common[column]]
    total = np.zeros((len(lists), len(lists)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(common.sum()), width):
        begin, end = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(lists), min(width, int(common.sum()) - low)), np.float32)
        has[owner[begin:end], column[begin:end] - low] = 1
        total += has @ has.T
    return total


def linked_in_bucket(path, cells, nodes, weights, paths, sets, threshold) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the sets of one bucket (or of two of its cells) with each other.

    Returns the nodes with links, the weight of their links, and the smallest node they are
    connected with here.  A pair that shares several buckets counts in the first of them only.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    common = shared(sets).astype(np.float64)
    similar = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
    np.fill_diagonal(similar, False)
    if len(np.unique(cells)) > 1:
        similar &= cells[:, None] != cells[None, :]
    if similar.any():
        earlier = [p[p < path] for p in paths]
        if sum(len(p) for p in earlier):
            similar &= shared(earlier) == 0
    linked = similar.any(axis=1)
    lowest = nodes.copy()
    while linked.any():
        near = np.where(similar, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        closer = np.minimum(lowest, near)
        if (closer == lowest).all():
            break
        lowest = closer
    return nodes[linked], (similar @ weights)[linked], lowest[linked]


def _compare(threshold: float):
    key = ["path", "cell_a", "cell_b"]

    def bucket(rows: pa.Table) -> pa.RecordBatch:
        nodes, index = np.unique(rows["node"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(index))
        nodes, weights, lowest = linked_in_bucket(
            rows["path"][0].as_py(),
            rows["cell"].to_numpy(),
            nodes,
            rows["weight"].to_numpy().astype(np.float64),
            [np.array(p, np.int64) for p in rows["leaves"].to_pylist()],
            [np.frombuffer(s, np.uint64) for s in rows["tokens"].to_pylist()],
            threshold,
        )
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(weights.astype(np.int64)), pa.array(lowest)], ["node", "links", "lowest"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the rows of the last bucket seen, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            columns = [table[k].to_numpy() for k in key]
            changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            edges = [0, *(np.flatnonzero(changed) + 1).tolist()]
            for begin, end in zip(edges[:-1], edges[1:]):
                yield bucket(table.slice(begin, end - begin))
            rest = table.slice(edges[-1])
        if rest is not None and rest.num_rows:
            yield bucket(rest)

    return compare


def leaves(sets: DataFrame, runs: int, steps: int, limit: int) -> DataFrame:
    """(node, path, size) of the buckets each set ends in, without buckets of one.

    A bucket of more than ``limit`` sets is split by the next step while there is one.  Of
    buckets that hold the same sets in several runs, one stays.
    """
    each_run = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * steps + 1, steps)
    )
    active, found = sets.select("node", F.explode(each_run).alias("steps")), None
    for step in range(steps):
        at = F.get("steps", F.lit(step))
        sizes = active.groupBy(at.alias("path")).agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
        )
        sizes = saved(sizes.where("size > 1"), "sizes")
        placed = saved(active.withColumn("path", at).join(sizes, "path"), "placed")
        small = placed if step == steps - 1 else placed.where(F.col("size") <= limit)
        found = small.drop("steps") if found is None else found.unionAll(small.drop("steps"))
        active = placed.where(F.col("size") > limit).select("node", "steps")
        if step < steps - 1 and active.isEmpty():
            break
    once = found.groupBy("members", "size").agg(F.min("path").alias("path"))
    return found.join(once.select("path"), "path", "left_semi").select("node", "path", "size")


def near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, steps: int = STEPS, bucket: int = BUCKET
) -> DataFrame:
    """Classes of near copies among the texts of ``docs`` (doc_id, text).

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of
    ``threshold`` or more.  Returns one row per row of ``docs``: doc_id, class_id (the smallest
    doc_id that links lead to), n_links (other rows it is linked with, copies included),
    class_size, kept (one row of each class) and raw_hash.

    Texts of one to four words are one shingle.  Null texts and texts without words are
    linked with nothing.  Texts with equal sets are compared once and counted as often as
    they occur.  The work inside a group of texts that are all similar but different grows
    with its square, as its links do; it is dealt to many tasks and no pair is ever written.
    """
    runs = runs_for(recall, threshold, steps)
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("raw_hash"), "text"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(
        numbered.mapInArrow(
            _sketch(runs, steps), f"row long, doc_id {id_type}, raw_hash long, set_id binary, paths array<long>"
        ),
        "sketches",
    )
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("weight"),
        F.min(F.struct("doc_id", "raw_hash")).alias("first"),
        F.first("paths").alias("paths"),
    )
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    ends = saved(leaves(sets, runs, steps, bucket), "leaves")

    # Only sets that met another one are shingled again, from their texts.
    met = ends.groupBy("node").agg(F.collect_list("path").alias("leaves")).join(sets.drop("paths"), "node")
    met = saved(met.select("node", "weight", "leaves", "first.*"), "met")
    wanted = met.select("node", F.col("doc_id").alias("__doc"), F.col("raw_hash").alias("__hash"))
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__hash"))
    )
    tokens = saved(texts.select("node", "text").mapInArrow(_shingled, "node long, tokens binary"), "tokens")

    cells = F.ceil(F.col("size") / bucket).cast("int")
    cell = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    dealt = (
        ends.withColumn("cells", cells)
        .withColumn("cell", cell)
        .select("node", "path", "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"))
        .withColumns({"cell_a": F.least("cell", "other"), "cell_b": F.greatest("cell", "other")})
        .join(met.select("node", "weight", "leaves"), "node")
        .join(tokens, "node")
        .repartition("path", "cell_a", "cell_b")
        .sortWithinPartitions("path", "cell_a", "cell_b")
        .select("path", "cell_a", "cell_b", "cell", "node", "weight", "leaves", "tokens")
    )
    links = saved(dealt.mapInArrow(_compare(threshold), "node long, links long, lowest long"), "links")
    labels = components(links.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        sets.select("set_id", "node", "weight")
        .join(labels, "node", "left")
        .join(counts, "node", "left")
        .select(
            "set_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        )
    )
    placed = saved(
        rows.drop("paths")
        .join(classes, "set_id", "left")
        .withColumn("component", F.coalesce("component", -1 - F.col("row"))),
        "classes",
    )
    firsts = placed.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("class_size"),
    )
    return placed.join(firsts, "component").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "raw_hash",
    )


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs``, all columns, with one row of each class of near copies."""
    return only_kept(docs, near_copies(docs, **options))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies and the number of links of every document of the corpus."""
    return near_copies(documents(spark, folder))
