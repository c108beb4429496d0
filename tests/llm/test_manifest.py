"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from corpora import no_docs, odd_docs, odd_rows
from oddsboard.llm import manifest

NAMES = ("doc_id", "text", "source", "lang", "n_chars")


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: dict) -> str:
    return _digest(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf the digests before and after its node on every level."""
    paths: list[list] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + manifest.FAN, len(nodes))) for s in range(0, len(nodes), manifest.FAN)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)))
        nodes, below = [_digest(*[nodes[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], paths


def _wanted(rows: list[dict]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in order:
        groups[group].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"], _leaf(r)))
        trees.append(_tree([_leaf(r) for r in groups[group]]))
    root, upper = _tree([top for top, _ in trees])
    return [
        (row["doc_id"], _leaf(row), top, root, path + above)
        for group, (top, paths), above in zip(order, trees, upper)
        for row, path in zip(groups[group], paths)
    ]


def _found(proofs) -> list[tuple]:
    return [(r["doc_id"], r["digest"], r["top"], r["root"], [tuple(s) for s in r["path"]]) for r in proofs.collect()]


def _key(row: tuple) -> tuple:
    return row[0] is not None, row


def test_proofs_of_all_rows(spark, odd_docs, no_docs, odd_rows):
    rows = [dict(zip(NAMES, r)) for r in odd_rows]
    assert sorted(_found(manifest.prove(manifest.build(odd_docs))), key=_key) == sorted(_wanted(rows), key=_key)
    assert manifest.prove(manifest.build(no_docs)).count() == 0

    # Trees of different heights, one of a single leaf, and more groups than one node holds.
    rows = [dict(zip(NAMES, (i, f"text {i}", "s", lang, 1))) for i, lang in enumerate(["é"] * 70 + ["a"] * 9 + [None] * 8 + list("bcdefghij"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    built = manifest.build(docs, keep=("text",))
    proofs = manifest.prove(built)
    assert sorted(_found(proofs)) == sorted(_wanted(rows))
    some = manifest.prove(built, built.leaves.where("doc_id % 13 = 0"))
    assert sorted(_found(some)) == sorted(w for w in _wanted(rows) if w[0] % 13 == 0)

    changed = manifest.leaf_digest(*[F.lit("x") if f == "doc_id" else F.lit(None) for f in manifest.FIELDS])
    folded = proofs.select(
        (manifest.fold(F.col("digest"), F.col("path")) == F.col("root")).alias("same"),
        (manifest.fold(changed, F.col("path")) == F.col("root")).alias("other"),
    )
    assert {tuple(r) for r in folded.collect()} == {(True, False)}
