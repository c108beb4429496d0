"""Document quality from the text itself and from the site it comes from.

A linear classifier gives each text a probability of being good.  Sites and their sections
add what is known of their other documents: a section is shrunk towards its site and a site
towards the corpus, the more so the fewer documents it has (empirical Bayes: how strongly is
read off the differences between groups).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.frames import documents, saved
from oddsboard.llm.shingles import slices, text_bytes, word_hashes

#: Labelled texts the classifier is fitted on, at most; which ones, a hash of doc_id decides.
TRAINING_ROWS = 4000
#: Hashed three-byte sequences that the classifier knows; one more feature tells how words repeat.
SEQUENCES = 2048
FEATURES = SEQUENCES + 1
#: Documents at or above this probability are kept.
KEEP = 0.5


def _sequences(raw: np.ndarray) -> np.ndarray:
    """The feature of every three-byte sequence of ``raw``; two trailing bytes count with blanks."""
    padded = np.concatenate([raw, np.full(2, 32, np.uint8)]).astype(np.uint32)
    code = padded[:-2] | (padded[1:-1] << np.uint32(8)) | (padded[2:] << np.uint32(16))
    return ((code * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)


def _repeats(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each text's words that equal the word before."""
    words, bounds = word_hashes(raw, starts)
    same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])
    first, last = bounds[:-1], bounds[1:]
    return np.maximum(0, same[last] - same[np.minimum(first + 1, last)]) / np.maximum(1, last - first)


def frequencies(column: pa.Array) -> Iterator[np.ndarray]:
    """The features of every text: the share of each sequence, and of repeated words."""
    for first, last in slices(column):
        raw, starts = text_bytes(column.slice(first, last - first))
        found = _sequences(raw)
        for begin, end, repeats in zip(starts[:-1], starts[1:], _repeats(raw, starts)):
            counts = np.bincount(found[begin:end], minlength=SEQUENCES)
            yield np.append(counts / max(1, end - begin), repeats).astype(np.float32)


def fit(x: np.ndarray, good: np.ndarray, ridge: float = 1e-3, rounds: int = 200) -> np.ndarray:
    """Logistic regression on square roots' scale-free inputs: weights per feature, then the constant.

    Both classes weigh the same in the fit; the constant is then moved to their real shares.
    """
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    inputs = np.hstack([x * scale, np.ones((len(x), 1))]).astype(np.float32)
    share = np.clip(good.mean(), 0.01, 0.99)
    weight = np.where(good == 1, 0.5 / share, 0.5 / (1 - share)) / len(good)
    w, step = np.zeros(inputs.shape[1]), 4 / (np.square(inputs).sum(1).max() + ridge)
    look, momentum = w.copy(), 1.0
    for _ in range(rounds):  # accelerated gradient descent
        p = 1 / (1 + np.exp(-np.clip(inputs @ look.astype(np.float32), -30, 30)))
        slope = (weight * (p - good)).astype(np.float32) @ inputs + ridge * np.append(look[:-1], 0)
        new = look - step * slope
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        look, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    w[:-1] *= scale
    w[-1] += np.log(share / (1 - share))
    return w


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` labelled texts (labels: doc_id, quality 0 or 1; nulls are left out)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([f.tobytes() for f in frequencies(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), x], ["quality", "x"])

    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` narrow rows at most
    table = texts.select("quality", "text").mapInArrow(features, "quality int, x binary").limit(rows).toArrow()
    if not table.num_rows:
        return np.zeros(FEATURES + 1)
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(x, table["quality"].to_numpy())


def _log_odds(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def _groups(scored: DataFrame, keys: list[str], base: float) -> tuple[DataFrame, float]:
    """Documents and summed probabilities per group, and the documents that the prior is worth.

    If groups differ no more than chance would have it, the prior outweighs any group.
    """
    groups = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("p").alias("sum"), F.sum(F.col("p") * F.col("p")).alias("squares"))
    groups = saved(groups, "groups")
    n, mean = F.col("n"), F.col("sum") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(n * (mean - base) * (mean - base)).alias("between"),
        F.sum(F.col("squares") - n * mean * mean).alias("within"),
        F.sum(n * n).alias("n2"),
    ).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return groups, 1e6
    noise = row["within"] / (row["n"] - row["groups"])
    spread = (row["between"] - (row["groups"] - 1) * noise) / max(row["n"] - row["n2"] / row["n"], 1e-9)
    return groups, min(1e6, noise / spread) if spread > 0 else 1e6


def site_quality(docs: DataFrame, weights: np.ndarray, site: str = "source", section: str = "lang") -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text, and the columns of site and section).

    Returns doc_id, text_quality (from the text alone), site_quality (what the other documents
    of its section and site suggest), quality (both together) and kept.  Null texts are empty
    and get the classifier's constant; a null site or section is a group of its own; repeated
    rows count as documents of their own.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, scores = batch.column("text"), []
            for first, last in slices(column):
                raw, starts = text_bytes(column.slice(first, last - first))
                sums = np.concatenate([[0], np.cumsum(weights[:SEQUENCES][_sequences(raw)])])[starts]
                score = np.diff(sums) / np.maximum(1, np.diff(starts))
                scores.append(score + weights[SEQUENCES] * _repeats(raw, starts) + weights[-1])
            p = 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30))) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "site", "section")], pa.array(p)], ["doc_id", "site", "section", "p"])

    kind = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", site, section)}
    scored = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), "text").mapInArrow(
        score, f"doc_id {kind['doc_id']}, site {kind[site]}, section {kind[section]}, p double"
    )
    scored = saved(scored, "scored")
    base = scored.agg(F.avg("p")).first()[0] or 0.5
    sites, site_prior = _groups(scored, ["site"], base)
    sections, section_prior = _groups(scored, ["site", "section"], base)

    def named(groups: DataFrame, prefix: str) -> DataFrame:
        return groups.drop("squares").select(*[F.col(c).alias(f"{prefix}_{c}") for c in groups.columns if c != "squares"])

    def same(prefix: str, keys: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}_{k}")) for k in keys])

    joined = scored.join(named(sites, "a"), same("a", ["site"])).join(named(sections, "b"), same("b", ["site", "section"]))
    # A document's own probability is taken out of its groups, so that it doesn't count twice.
    of_site = (F.col("a_sum") - F.col("p") + site_prior * base) / (F.col("a_n") - 1 + site_prior)
    of_section = (F.col("b_sum") - F.col("p") + section_prior * of_site) / (F.col("b_n") - 1 + section_prior)
    together = _log_odds(F.col("p")) + _log_odds(F.col("around")) - _log_odds(F.lit(base))
    return (
        joined.withColumn("around", of_section)
        .withColumn("quality", 1 / (1 + F.exp(-together)))
        .select("doc_id", F.col("p").alias("text_quality"), F.col("around").alias("site_quality"), "quality", (F.col("quality") >= KEEP).alias("kept"))
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the corpus, by a classifier fitted on its labels; the site is its source."""
    docs = documents(spark, folder)
    return site_quality(docs, fit_classifier(docs, spark.read.parquet(f"{folder}/labels.parquet")))
