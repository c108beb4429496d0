"""Quality rules, copies, near copies, mixing and site quality against brute-force versions."""

from __future__ import annotations

import glob
import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpora import no_docs, odd_docs, odd_rows
from oddsboard.llm import exact_copies, hilbert_shards, mixing, near_copies, quality_rules, site_quality
from oddsboard.llm.components import components
from oddsboard.llm.frames import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _repeated(text: str) -> int:
    found = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(found) - 4):
        places[tuple(found[i : i + 5])].append(i)
    return len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)})


def test_quality_signals(odd_docs, no_docs, odd_rows):
    rows = quality_rules.judge(odd_docs).collect()
    want = Counter((r[0], len(WORD.findall(r[1] or "")), _repeated(r[1] or "")) for r in odd_rows)
    assert Counter((r["doc_id"], r["n_words"], r["n_repeat_words"]) for r in rows) == want
    assert quality_rules.judge(no_docs).count() == 0
    assert quality_rules.clean(odd_docs).columns == odd_docs.columns


def test_frequent_lines_go_and_depleted_documents_too(spark):
    note = "this made up notice stands below every text of the site you read"
    own = " ".join(f"word{i}" for i in range(20))
    rows = [(i, f"{own} {i}\n{note}", "a") for i in range(30)] + [(99, f"{note}\nx", "a"), (100, note, "b")]
    rows = [(i, t.replace("word0", f"start{i}"), s) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in quality_rules.clean(docs).collect()}
    assert set(out) == {*range(30), 100}
    assert note not in out[3] and out[100] == note


def test_a_frequent_line_may_be_the_longest_and_copied(spark):
    note = "this made up notice is much longer than anything else that stands in the texts of the site you read"
    texts = [f"{note}\nown{i} text" for i in range(30)] + [f"{note}\ncopied text"] * 100
    texts += [f"{' '.join(f'word{i}x{j}' for j in range(12))}\n{note}" for i in range(5)]
    copied = "\n".join(" ".join(f"copy{i}x{j}" for j in range(12)) for i in range(3))
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate([*texts, *[copied] * 50])], "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in quality_rules.clean(docs).collect()}
    assert set(out) == set(range(130, 185))
    assert not any(note in text for text in out.values()) and out[184] == copied


def test_copies_of_another_text_do_not_protect_a_frequent_line(spark):
    note = "this made up notice stands below every text of the site you read"
    texts = [f"{' '.join(f'word{i}x{j}' for j in range(12))}" + f"\n{note}" * (i < 40) for i in range(140)]
    copied = " ".join(f"copy{j}" for j in range(12))
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate([*texts, *[copied] * 9000])], "doc_id long, text string, source string")
    assert quality_rules.clean(docs).where(F.contains("text", F.lit(note))).count() == 0
    assert quality_rules.clean(docs).count() == 9140


def test_copies(odd_docs, no_docs, odd_rows):
    rows = exact_copies.find_copies(odd_docs, block_chars=16).collect()
    groups = defaultdict(list)
    for r in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = Counter((i, min(ids, key=lambda x: (x is None, x)), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    assert exact_copies.without_copies(odd_docs).count() == len(groups)
    assert exact_copies.find_copies(no_docs).count() == 0


def _links(texts: dict) -> set:
    sets = {}
    for i, text in texts.items():
        found = WORD.findall(text or "")
        sets[i] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()

    def near(a: set, b: set) -> bool:
        return bool(a and b) and len(a & b) >= 0.8 * len(a | b)

    return {p for p in itertools.combinations(sets, 2) if near(sets[p[0]], sets[p[1]])}


def test_near_copies(odd_docs, no_docs, odd_rows):
    rows = near_copies.near_copies(odd_docs).collect()
    links = Counter(x for pair in _links({n: r[1] for n, r in enumerate(odd_rows)}) for x in pair)
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == Counter((r[0], links[n]) for n, r in enumerate(odd_rows))
    assert near_copies.near_copies(no_docs).count() == 0
    assert near_copies.without_near_copies(odd_docs).columns == odd_docs.columns


def test_a_large_group_of_near_copies_is_dealt_out(spark):
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_copies.near_copies(docs, bucket=20).collect()
    links = Counter(x for pair in _links(texts) for x in pair)
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: links[i] for i in texts}
    assert {r["class_id"] for r in rows} == {0} and sum(r["kept"] for r in rows) == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(3, 5), (5, 4), (4, 4)]
    found = {tuple(r) for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 10) for i in range(10, 41)} | {(i, 3) for i in (3, 4, 5)}


def test_mixing_meets_its_targets(spark, odd_docs, no_docs):
    sizes = {None: 50, "a": 4000, "b": 100, "c": 3000}
    rows = [(n * 10_000 + i, "x " * 5, s) for n, (s, size) in enumerate(sizes.items()) for i in range(size // 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(docs).groupBy("source").agg(F.sum("taken"), F.first("target"), F.max("copies")).collect()
    # b and the null source are full at three times their size; a and c share the rest 5 to 1.
    level = (7150 - 300 - 150) / 6
    want = {"a": 5 * level, "b": 300, "c": level, None: 150}
    for source, taken, target, copies in out:
        assert target == pytest.approx(want[source]) and abs(taken - target) <= 5 and copies <= 3
    assert mixing.mix(odd_docs).count() == 17 and mixing.mix(no_docs).count() == 0
    assert mixing.training_order(odd_docs).columns == odd_docs.columns


def test_due_moment_inverts_the_schedule(spark):
    moments = spark.createDataFrame([(t / 10, tilt) for t in range(1, 11) for tilt in (-0.5, 0.0, 0.5)], "t double, tilt double")
    demand = (1 - F.col("tilt")) * F.col("t") + F.col("tilt") * F.col("t") * F.col("t")
    for r in moments.withColumn("back", mixing.due_moment(demand, F.col("tilt"))).collect():
        assert r["back"] == pytest.approx(r["t"])


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    index = hilbert_shards.hilbert_index(list(points.T), 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even(odd_docs, no_docs):
    slots = defaultdict(list)
    for r in hilbert_shards.place(odd_docs, shards=4).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [4, 4, 4, 5]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards.place(no_docs).count() == 0


def test_shard_files_are_narrow_in_source(spark, tmp_path, no_docs):
    # Sources that start alike; one holds a third of all rows.
    names = [f"https://www.example.com/{i:02}" for i in range(20)] + [None]
    rows = [(i, "x" * (i * 37 % 900), names[i % 21 if i % 3 else 7], "en" if i % 2 else "de", i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    hilbert_shards.write_shards(docs, f"{tmp_path}/shards", shards=16)
    back = spark.read.parquet(f"{tmp_path}/shards")
    columns = ["doc_id", "text", "source", "lang"]
    assert Counter(map(tuple, back.select(*columns).collect())) == Counter(r[:4] for r in rows)
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect()) == [250] * 16
    spans = []
    for file in glob.glob(f"{tmp_path}/shards/*/*.parquet"):
        source = pq.read_table(file, columns=["source"]).column("source").drop_null().to_pylist()
        spans += [(min(source), max(source))] if source else []
    read = [sum(low <= name <= high for low, high in spans) for name in names[:-1]]
    assert np.mean(read) < len(spans) / 2 and max(read) < len(spans), read
    hilbert_shards.write_shards(no_docs, f"{tmp_path}/none")


def test_site_quality_on_texts_it_was_not_fitted_on(spark, odd_docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    weights = site_quality.fit_classifier(docs, labels.where(half))
    judged = site_quality.site_quality(docs, weights).select("doc_id", "kept").join(labels.where(~half), "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in judged]) > 0.95
    assert site_quality.site_quality(odd_docs, weights).count() == 17
    assert site_quality.site_quality(no_docs, weights).count() == 0
