"""Sequences of documents: whole pieces, no overlap, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpora import no_docs, odd_docs, odd_rows
from oddsboard.llm import packing


def _placed(counts: dict[int, int], capacity: int) -> int:
    """Number of sequences, once every piece is seen to lie in one without gaps or overlap."""
    lengths = np.repeat(sorted(counts), [counts[k] for k in sorted(counts)])
    sequence, offset = packing.lay_out(counts, capacity).places(np.arange(len(lengths)), lengths)
    filled: dict[int, int] = defaultdict(int)
    for s, o, length in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist())):
        assert filled[s] == o
        filled[s] += length
    assert max(filled.values(), default=0) <= capacity and sorted(filled) == list(range(len(filled)))
    return len(filled)


def _best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best fit needs, longest pieces first, one piece after the other."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(gap, i) for i, gap in enumerate(room) if gap >= length]
        if fitting:
            room[min(fitting)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_layouts_are_gapless_and_as_good_as_best_fit():
    draw = random.Random(4)
    ours = plain = 0
    for _ in range(1500):
        capacity = draw.randint(1, 60)
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 60))]
        ours += _placed(Counter(lengths), capacity)
        plain += _best_fit(lengths, capacity)
    assert ours <= plain * 1.005


def test_layout_does_not_grow_with_the_number_of_documents():
    counts = {length: 10**9 + length for length in range(1, 2049)}
    assert len(packing.lay_out(counts).first) < 50_000


def test_pack(odd_docs, no_docs, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(odd_docs, capacity=500)
    pieces: dict = defaultdict(list)
    sequences: dict = defaultdict(dict)
    for r in packed.collect():
        assert r["length"] == len(r["ids"]) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"])
        pieces[r["doc_id"], r["piece"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]][r["offset"]] = bytes(r["ids"])
    want = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start, piece = 0, 0
        while start < len(ids):
            stop = start + ((len(ids) - start - 1) % 500 + 1 if piece == 0 else 500)
            want[doc_id, piece, start, ids[start:stop].tobytes()] += 1
            start, piece = stop, piece + 1
    assert Counter((*key, *part) for key, parts in pieces.items() for part in parts) == want
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert joined == {s: b"".join(parts[o] for o in sorted(parts)) for s, parts in sequences.items()}
    assert max(map(len, joined.values())) <= 2000
    assert packing.pack(no_docs).count() == 0
