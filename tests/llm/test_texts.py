"""Token ids, token files, secrets and surrogates: exact round trips and brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpora import no_docs, odd_docs, odd_rows
from oddsboard.llm import bpe, secrets, surrogates, token_files
from oddsboard.llm.frames import made


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoders_agree_with_the_library(library):
    draw = random.Random(5)
    alphabet = [*" \n\t\r aAbBeE'stréñ1234#*$   \x1c\x85ß中文😀", "<|endoftext|>", "  ", " the", "ing"]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 50))) for _ in range(4000)] + ["a" * 3000, " " * 50]
    description = bpe.tokenizer_description()
    for encoder in (bpe.PrefixEncoder(description), token_files.LibraryEncoder(description)):
        assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [_ids(library, t) for t in texts]


def test_token_digests(odd_docs, no_docs, odd_rows, library):
    def row(doc_id, text):
        ids = _ids(library, text)
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        return doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()

    got = bpe.token_digests(odd_docs).drop("ids").collect()
    assert Counter(map(tuple, got)) == Counter(row(r[0], r[1]) for r in odd_rows)
    assert bpe.token_digests(no_docs).count() == 0


def test_pipeline_ends_with_token_ids_in_training_order(spark, library, scratch):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 7), f"s{i % 3}", "en") for i in range(400)], "doc_id long, text string, source string, lang string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    mixed.write.option("maxRecordsPerFile", 37).parquet(f"{scratch}/mixed")
    got = corpus_pipeline.to_tokens(spark, spark.read.parquet(f"{scratch}/mixed"), "").collect()
    want = [(r["doc_id"], np.array(_ids(library, r["text"]), "<u4").tobytes()) for r in mixed.collect()]
    assert [(r["doc_id"], bytes(r["ids"])) for r in sorted(got, key=lambda r: r["position"])] == want
    assert len({r["position"] for r in got}) == len(want)


def test_whole_pipeline(spark, odd_docs, no_docs, odd_rows, library, scratch):
    columns = ["doc_id", "text", "source", "lang", "n_chars"]
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.select(*columns).write.parquet(f"{scratch}/{name}/documents.parquet")
    before = made(spark)
    rows = sorted(corpus_pipeline.run(spark, f"{scratch}/odd").collect(), key=lambda r: r["position"])
    assert made(spark) == before + 1  # only the result is left
    texts = {r[0]: r[1] for r in odd_rows}
    assert rows and [r["position"] for r in rows] == list(range(len(rows)))
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == _ids(library, texts[r["doc_id"]]) for r in rows)
    assert {r["doc_id"] for r in rows} <= {0, 1, 2, 8, 9, 10, 12, 13, 14, None}
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_grammar_round_trip():
    draw = np.random.default_rng(1)
    ids = np.concatenate([draw.integers(0, 4, 3000), np.full(500, 2), draw.integers(0, 900, 500)])
    last = np.zeros(len(ids), bool)
    last[[99, 100, 2999, len(ids) - 1]] = True
    symbols, ends, rules = token_files.compress(ids, last, 1000)
    assert len(symbols) < len(ids) / 2 and ends.sum() == 4
    assert (token_files.expand(symbols, rules, 1000) == ids).all()
    lengths = token_files.rule_lengths(rules, 1000)
    assert [len(token_files.expand(np.array([1000 + i]), rules, 1000)) for i in range(len(rules))] == lengths.tolist()


def test_rare_repeats_are_compressed_in_large_shards():
    draw = np.random.default_rng(2)
    passage = draw.integers(0, 50_000, 1000)
    ids = np.concatenate([x for _ in range(6) for x in (draw.integers(0, 50_000, 30_000), passage)])
    last = np.zeros(len(ids), bool)
    last[-1] = True
    symbols, _, rules = token_files.compress(ids, last, 50_000)
    assert len(symbols) < len(ids) - 5900
    assert (token_files.expand(symbols, rules, 50_000) == ids).all()


def test_packed_symbols():
    for width in (8, 17, 32):
        for count in (0, 1, 7, 1000):
            symbols = np.random.default_rng(count).integers(0, 1 << width, count)
            data = token_files.packed(symbols, width)
            assert len(data) == -(-count * width // 8) and (token_files.unpacked(data, width) == symbols).all()


def test_token_files(spark, odd_docs, no_docs, odd_rows, library, scratch):
    token_files.write_token_files(odd_docs, f"{scratch}/ids", shard_ids=500)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    want = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0]))
    start = 0
    for got, (doc_id, text, *_) in zip(rows, want, strict=True):
        ids = np.array([*_ids(library, text), 0], "<u4").tobytes()
        assert (got["doc_id"], got["start"], zlib.crc32(got["ids"])) == (doc_id, start, zlib.crc32(ids))
        start += len(ids) // 4
    token_files.write_token_files(no_docs, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _known(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_known_secrets(spark, odd_docs, no_docs):
    # Made-up fragments of credentials, put together at random.
    parts = ["password", "Token", "apikey", "=", ": ", '"', " ", "secret", "AKIA", "ABCDEFGH1234", "deadbeef01234567", "é😀", "\n"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [kind for kind, _ in secrets.FORMS]
    for r in secrets.find_secrets(docs).collect():
        assert [(s["start"], kinds.index(s["kind"]), s["end"]) for s in r["known"]] == _known(texts[r["doc_id"]])
    assert secrets.find_secrets(odd_docs).count() == 17 and secrets.find_secrets(no_docs).count() == 0


def test_random_strings_are_told_from_names(spark):
    # Made-up keys, and names as they stand in addresses.
    draw = random.Random(8)
    keys = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=44)) for _ in range(50)]
    names = ["-".join(draw.choices(["section", "introduction", "the", "model", "part2", "page10"], k=6)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(f"see {x} there" for x in keys + names)), "doc_id long, text string")
    found = [r["doc_id"] for r in secrets.find_secrets(docs).collect() if r["random"]]
    assert sum(i < 50 for i in found) >= 48 and sum(i >= 50 for i in found) <= 1


@pytest.mark.parametrize("letters, least", [
    ("0123456789abcdef", 0.8),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.6),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 0.8),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.9),
])
def test_short_keys_of_every_encoding_are_found(spark, letters, least):
    # Made-up keys of 20 to 31 characters, one to five ordinary names.
    draw = random.Random(11)
    parts = ["get", "Response", "section", "_model_", "internal", "heit", "lich", "-version2-", "Handler", "user", "tion", "9"]
    keys = ["".join(draw.choices(letters, k=20 + i % 12)) for i in range(240)]
    names = ["".join(draw.choices(parts, k=8)) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(f"see {x} there" for x in keys + names)), "doc_id long, text string")
    found = [r["doc_id"] for r in secrets.find_secrets(docs).collect() if r["random"]]
    assert sum(i < 240 for i in found) >= least * 240 and sum(i >= 240 for i in found) <= 0.02 * len(found)


def test_digests_of_secrets(spark, tmp_path):
    # Made-up credentials.
    texts = ["password=abcdefgh12 AKIA" + "AB12" * 4, "deadbeef" * 5 + " token: " + "0123abcd" * 4, "é secret=short", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kinds = ["assign", "access", "hex"]
    for r in secrets.secrets_of_documents(spark, str(tmp_path)).collect():
        want = _known(texts[r["doc_id"]] or "")
        base = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in want)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in want) for i in range(3)]
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and r["spans"] == base


def test_surrogates(spark, odd_docs, no_docs):
    # Made-up people, addresses and numbers.
    texts = [
        "Mr. John Smith and Mr John Smith met Frau Müller; call 777-555-1234 or +1 (777) 555-1234, Господин Иван Петров",
        "mail Ann.Lee@mail.example.com or ann.lee@mail.example.com, card 4000 1234 5678 9017, host 10.1.2.3",
        "mail ann.leo@mail.example.com",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in sorted(surrogates.replace_personal_data(docs, b"key").collect())]
    for old, new in zip(texts, out):
        assert [x[2] for x in surrogates.detect(old)] == [x[2] for x in surrogates.detect(new)]
        assert not {x[3] for x in surrogates.detect(old)} & {x[3] for x in surrogates.detect(new)}
    first, second = surrogates.detect(out[0]), surrogates.detect(out[1])
    assert first[0][3] == first[1][3] and first[3][3] == first[4][3] and second[0][3] == second[1][3]
    assert first[0][3].startswith("m latin") and first[5][3].startswith("m cyrillic")
    assert surrogates.detect(out[2])[0][3] != second[0][3]
    same = surrogates.replace_personal_data(odd_docs, b"key")
    assert Counter(r["text"] for r in same.collect()) == Counter(r["text"] for r in odd_docs.collect())
    assert surrogates.replace_personal_data(no_docs, b"key").count() == 0


def test_whole_names_and_their_other_mentions(spark):
    # Made-up people.
    texts = [
        "Mrs Anna Maria Lopez met Mr J. Smith, Herr Dr. Ludwig van Hoven and Mr John Smith's son. John Smith left; Smith and Anna stayed.",
        "Mr Smith wrote to Mrs Smith.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second = [r["text"] for r in sorted(surrogates.replace_personal_data(docs, b"key").collect())]
    assert not re.search("Anna|Maria|Lopez|Smith|John|Ludwig|Hoven| J\\.", first + second)
    smith = re.match(r"Mr (\S+) wrote to Mrs (\S+)\.$", second)
    assert smith[1] == smith[2] and first.count(smith[1]) == 4
    form = r"Mrs (\S+) \S+ \S+ met Mr [A-Z]\. \S+, Herr Dr\. \S+ van \S+ and Mr (\S+ \S+)'s son\. (\S+ \S+) left; \S+ and (\S+) stayed\.$"
    parts = re.match(form, first)
    assert parts[1] == parts[4] and parts[2] == parts[3]


def test_any_text_with_names_can_be_rewritten(spark):
    # Made-up sentences, some with letters that change their length in lower case.
    texts = ["Ms K I love you", "Mr A B came", "so Mr İ. Yılmaz came", "Herr Dr. 's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in sorted(surrogates.replace_personal_data(docs, b"key").collect())]
    assert out[0].endswith(" I love you") and "Yılmaz" not in out[2] and out[3] == texts[3]
    parts = [*surrogates.TITLES, *"Dr. K I J. İ. İ Smith O'Neil-Smith III van de Müller Иван 王 Γιώργος love 's - \n . ß ǅ x1 12".split(" ")]
    draw = random.Random(9)
    for _ in range(5000):
        text = "".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randint(1, 9)))
        for start, end, kind, value in surrogates.detect(text):
            surrogates.written_like(kind, text[start:end], surrogates.surrogate(b"key", kind, value))


def test_phone_numbers_of_other_countries():
    # Made-up numbers; each pair is one number.
    for pair in [("01 23 45 67 89", "+33 1 23 45 67 89"), ("030 1234567", "+49 30 1234567"), ("(030) 1234567", "+49301234567")]:
        found = [surrogates.detect(f"call {x}, please") for x in pair]
        assert [[(s, e, kind) for s, e, kind, _ in f] for f in found] == [[(5, 5 + len(x), "phone")] for x in pair]
        assert found[0][0][3] == found[1][0][3]
    assert not surrogates.detect("in 03 2024 or 05-2023, page 12 34")


def test_colliding_surrogates_are_drawn_again(spark):
    # So many two-letter families that the first draws must collide with some.
    values = [("name", f"m latin made{i}") for i in range(3000)]
    again = surrogates.redrawn(spark.createDataFrame(values, "kind string, value string"), b"key").collect()
    attempts = {r["value"]: r["attempt"] for r in again}
    drawn = [surrogates.surrogate(b"key", kind, value, attempts.get(value, 0)) for kind, value in values]
    assert attempts and len(set(drawn)) == len(values)
