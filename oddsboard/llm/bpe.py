"""Byte-level BPE by dynamic programming over prefixes, and its inverse.

Every prefix of a word has exactly one encoding, so it has exactly one last token.  That
token is the one that ends the prefix, and goes with the last token of what is left of it;
following those links back from the end of the word gives the ids.  Two tokens go together
if no merge would have joined pieces across the seam before each side was complete.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.frames import documents

#: How texts are split into words before merging; white space is Unicode's.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space that no white space precedes always starts a word, or a run of white space.
SEAM = re.compile(r" (?<!\s )")
#: Marks that end a word of the split when they follow its letters, and are one word together.
MARKS = ".,;:!?"
#: Encoded pieces kept per worker, and their longest length; the store starts afresh when it is full.
KEPT_PIECES, KEPT_CHARS = 500_000, 60


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(described: dict) -> list[bytes]:
    """The bytes that each id stands for."""
    bytes_of, vocabulary = byte_characters(), described["model"]["vocab"]
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    text_of = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, number in vocabulary.items():
        text_of[number] = bytes(bytes_of[c] for c in token)
    for token, number in special.items():
        text_of[number] = token.encode()
    return text_of


class _Unsure(Exception):
    """A piece that may go on after the space behind it."""


class PieceStore(dict):
    """Ids (as little-endian bytes) of " " + piece, for the pieces that a text has between seams.

    No word of the split crosses a seam, so pieces can be encoded on their own.
    """

    def __init__(self, encoder: WordEncoder, kept: int):
        self.encoder, self.kept = encoder, kept

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _Unsure
        letters = piece.rstrip(MARKS)
        if not (letters.isascii() and letters.isalpha()):
            ids = self.encoder.split_and_encode(" " + piece)
        elif len(letters) < len(piece):
            return self[letters] + self.encoder.other_words(piece[len(letters) :])
        else:
            ids = self.encoder.word(" " + piece)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= self.kept:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        encode, (first, *rest) = self.encoder.split_and_encode, text.split(" ")
        try:  # every space is a seam, as in most texts
            if first[-1:].isspace():
                raise _Unsure
            return encode(first) + b"".join(map(self.__getitem__, rest))
        except _Unsure:  # only the last piece between seams can end in white space
            first, *rest = SEAM.split(text)
            last = " " + rest.pop() if rest else ""
            return b"".join([encode(first), *map(self.__getitem__, rest), encode(last)])


class WordEncoder:
    """Encodes texts word by word; ``word`` gives the ids of one word of the split."""

    def __init__(self, special: dict[str, int], kept: int = KEPT_PIECES):
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces = PieceStore(self, kept)
        self.other_words = lru_cache(50_000)(self.word)

    def word(self, word: str) -> bytes:
        """Ids of one word, as little-endian 32-bit integers."""
        raise NotImplementedError

    def forget(self) -> None:
        """Drop the kept pieces; the vocabulary stays."""
        self.pieces.clear()
        self.other_words.cache_clear()

    def split_and_encode(self, text: str) -> bytes:
        words = SPLIT.findall(text)
        if len(words) == 1:
            return self.word(text)
        pieces, out = self.pieces, []
        for word in words:
            if word[0] == " " and len(word) > 1 and not word[-1].isspace():
                out.append(pieces[word[1:]])
            else:
                out.append(self.other_words(word))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; special tokens in it are recognised."""
        if not self.specials or not self.specials.search(text):
            return self.pieces.ids(text)
        parts = self.specials.split(text)
        return b"".join(
            np.array([self.special[p]], "<u4").tobytes() if i % 2 else self.pieces.ids(p) for i, p in enumerate(parts)
        )


class PrefixEncoder(WordEncoder):
    """Encoder of one vocabulary file (the JSON of a byte-level BPE tokenizer)."""

    def __init__(self, description: str):
        described = json.loads(description)
        vocabulary = described["model"]["vocab"]
        super().__init__({t["content"]: t["id"] for t in described["added_tokens"]})
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}  # token: (left, right, rank)
        reachable = {number for token, number in vocabulary.items() if len(token) == 1}
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank_of_pair[pair] = rank
            if whole not in self.made_from and reachable.issuperset(pair) and not self._joined_before(*pair, rank):
                self.made_from[whole] = (*pair, rank)
                reachable.add(whole)
        text_of = token_bytes(described)
        self.endings = ahocorasick.Automaton()
        for number in reachable:
            token = text_of[number].decode("latin-1")
            self.endings.add_word(token, (len(token), number))
        self.endings.make_automaton()
        self.fits = lru_cache(250_000)(lambda a, b: not self._joined_before(a, b, len(self.rank_of_pair)))

    def _joined_before(self, a: int, b: int, limit: int) -> bool:
        """Whether a merge of rank below ``limit`` joins the end of ``a`` with the start of ``b``.

        While ``a`` is being built, its last piece is in turn each token down its right edge;
        a piece is there until the merge that absorbs it.  Of equal merges the left one is first.
        """
        last, until_a = a, limit
        while True:
            first, until_b = b, limit
            while True:
                rank = self.rank_of_pair.get((last, first), limit)
                if rank < until_a and (rank < until_b or rank == until_b < limit):
                    return True
                if first not in self.made_from:
                    break
                first, _, until_b = self.made_from[first]
            if last not in self.made_from:
                return False
            _, last, until_a = self.made_from[last]

    def forget(self) -> None:
        super().forget()
        self.fits.cache_clear()

    def word(self, word: str) -> bytes:
        raw, fits = word.encode().decode("latin-1"), self.fits
        last_token, length_of = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        for end, (length, token) in self.endings.iter(raw):
            end += 1
            if last_token[end] < 0:
                before = end - length
                if before == 0 or (last_token[before] >= 0 and fits(last_token[before], token)):
                    last_token[end], length_of[end] = token, length
        ids, at = [], len(raw)
        while at:
            ids.append(last_token[at])
            at -= length_of[at]
        return pack(f"<{len(ids)}I", *ids[::-1])


class Decoder:
    """Turns ids back into text; much smaller than an encoder."""

    def __init__(self, description: str):
        self.text_of = token_bytes(json.loads(description))

    def decode(self, ids: bytes) -> str:
        """The text of ids written by ``encode``; bytes that are no text become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def forget(self) -> None:
        """Nothing but the vocabulary is kept."""


@lru_cache(2)
def _coder(kind: type, description: str) -> PrefixEncoder | Decoder:
    return kind(description)


def tokenizer_description(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _map_texts(df: DataFrame, description: str, steps: list[tuple[str, str, type]], keep: list[str]) -> DataFrame:
    """Add a column for each step (source, target, coder), all in one worker; of the others, return ``keep``."""
    shared = df.sparkSession.sparkContext.broadcast(description)  # a vocabulary file, a few MB at most

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [_coder(coder, shared.value) for *_, coder in steps]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns = {name: part.column(name) for name in part.schema.names}
                for (source, target, coder), one in zip(steps, coders):
                    act, kind = (one.decode, pa.string()) if coder is Decoder else (one.encode, pa.binary())
                    columns[target] = pa.array(map(act, columns[source].to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)
        for one in coders:  # a worker waits for its next task without the texts of this one
            one.forget()

    made = [f"`{target}` {'string' if coder is Decoder else 'binary'}" for _, target, coder in steps]
    names = [*keep, *[target for _, target, _ in steps]]
    return df.mapInArrow(convert, ", ".join([*[f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep], *made]))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text); ids are little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Repeated rows are encoded each.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _map_texts(texts, tokenizer_description(tokenizer), [("text", "ids", PrefixEncoder)], ["doc_id"])


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the text that its column ids stands for in place of ids."""
    keep = [c for c in encoded.columns if c != "ids"]
    return _map_texts(encoded, tokenizer_description(tokenizer), [("ids", "text", Decoder)], keep)


def token_digests(docs: DataFrame, tokenizer: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode and decode every text: the columns ``keep``, n_tokens, ids_sha256, decoded_sha256 and ids."""
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("__text"))
    steps = [("__text", "ids", PrefixEncoder), ("ids", "decoded", Decoder)]
    return _map_texts(texts, tokenizer_description(tokenizer), steps, list(keep)).select(
        *keep,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the token ids of every document of the corpus, and of the text they decode to."""
    return token_digests(documents(spark, folder)).drop("ids")
