"""Token ids on disk, compressed with a grammar (Re-Pair) and open to random access.

The ids of many documents, in ascending doc_id order, form a shard.  In each shard, pairs of
neighbouring symbols that occur often are replaced by new symbols, again and again.  A shard
keeps its rules, the number of ids each symbol stands for, and the number of symbols of each
document, so one document can be expanded without the others.

A file set is a Parquet folder with one row per shard, so Spark commits, retries and reads
it like any table.  Columns: part and shard (their order is the order of the documents),
start (ids of the part before this shard), doc_ids, symbol_counts (per document), width
(bits per symbol), symbols, first_rule (the lowest new symbol), rules (left and right
symbol of each new symbol) and lengths (ids that each new symbol stands for).  All numbers
in binary columns are little-endian and unsigned, of 32 bits except in ``symbols`` and
``rules``, which hold ``width`` bits for each symbol, the lowest bit first.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.llm.bpe import WordEncoder, byte_characters, tokenizer_description
from oddsboard.llm.frames import documents
from oddsboard.session import work_dir

#: Ids of a shard; a longer document is a shard of its own.
SHARD_IDS = 1_000_000
#: A pair is replaced if a shard has it at least so often, whatever the shard's size.
FREQUENT = 4
#: Encoded pieces kept per worker, about 200 bytes each; the library's model itself is small.
KEPT_PIECES = 1_000_000
#: The id that ends every document.
END = 0


class LibraryEncoder(WordEncoder):
    """The BPE model of the tokenizers library, asked once for each word that a worker sees."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(description)
        super().__init__({t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}, KEPT_PIECES)
        self.model, self.size = tokenizer.model, tokenizer.get_vocab_size(with_added_tokens=True)
        self.characters = {byte: character for character, byte in byte_characters().items()}

    def word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():  # all but the space stand for themselves
            characters = word.replace(" ", self.characters[32])
        else:
            characters = word.encode().decode("latin-1").translate(self.characters)
        ids = [token.id for token in self.model.tokenize(characters)]
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(2)
def library_encoder(description: str) -> LibraryEncoder:
    return LibraryEncoder(description)


def compress(symbols: np.ndarray, last: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is left: (symbols, last, rules).

    ``last`` marks the last symbol of each document; no pair crosses it.  Rule i, a row
    (left, right), defines symbol ``first_rule`` + i.  All frequent pairs of a pass are
    replaced at once, from the left where they overlap.
    """
    rules: list[np.ndarray] = []
    made = 0
    while len(symbols) > 1:
        left, right = symbols[:-1].astype(np.uint64), symbols[1:].astype(np.uint64)
        pairs = (left << np.uint64(32)) | right
        # A coarse count per hash bounds each pair's count, so only a few pairs need sorting.
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
        often = np.bincount(slot, minlength=1 << 18)[slot] >= FREQUENT
        often &= ~last[:-1]
        places = np.flatnonzero(often)
        found, index, count = np.unique(pairs[places], return_inverse=True, return_counts=True)
        chosen = count >= FREQUENT
        if not chosen.any():
            break
        number = np.cumsum(chosen) - 1
        keep = chosen[index]
        places, new = places[keep], number[index[keep]]
        # In a run of overlapping places, every other one is taken.
        fresh = np.concatenate([[True], np.diff(places) > 1])
        begin = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
        taken = (np.arange(len(places)) - begin) % 2 == 0
        places, new = places[taken], new[taken]
        symbols = symbols.copy()
        symbols[places] = first_rule + made + new
        stays = np.ones(len(symbols), bool)
        stays[places + 1] = False
        last = last.copy()
        last[places] |= last[places + 1]
        symbols, last = symbols[stays], last[stays]
        rules.append(np.stack([found[chosen] >> np.uint64(32), found[chosen] & np.uint64(0xFFFFFFFF)], 1))
        made += int(chosen.sum())
    return symbols, last, np.concatenate(rules).astype(np.uint32) if rules else np.zeros((0, 2), np.uint32)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each new symbol stands for; a rule only uses symbols made before it."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first_rule else lengths[s - first_rule] for s in pair))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.uint32)
    while len(rules) and (new := symbols >= first_rule).any():
        at = np.cumsum(np.concatenate([[0], np.where(new, 2, 1)]))
        out = np.empty(at[-1], np.uint32)
        out[at[:-1]] = np.where(new, 0, symbols)
        pair = rules[symbols[new] - first_rule]
        out[at[:-1][new]], out[at[:-1][new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def packed(symbols: np.ndarray, width: int) -> bytes:
    """``symbols`` with ``width`` bits each, from 8 to 32."""
    bits = np.unpackbits(symbols.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The symbols that ``packed`` wrote."""
    count = len(data) * 8 // width
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(-1, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


_SHARDS = (
    "part int, shard int, start long, n_ids long, doc_ids array<long>, symbol_counts binary, width int, "
    "symbols binary, first_rule long, rules binary, lengths binary"
)


def _shard(part: int, shard: int, start: int, doc_ids: list, texts: list[bytes], first_rule: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
    ends = np.cumsum([len(t) // 4 for t in texts])
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    symbols, last, rules = compress(ids, last, first_rule)
    counts = np.diff(np.flatnonzero(last), prepend=-1)
    width = max(8, (first_rule + len(rules)).bit_length())
    row = {
        "part": part,
        "shard": shard,
        "start": start,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "symbol_counts": counts.astype("<u4").tobytes(),
        "width": width,
        "symbols": packed(symbols, width),
        "first_rule": first_rule,
        "rules": packed(rules, width),
        "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
    }
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("symbol_counts", pa.binary()), ("width", pa.int32())]
        + [("symbols", pa.binary()), ("first_rule", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary())]
    )
    return pa.RecordBatch.from_pylist([row], schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, shard_ids: int = SHARD_IDS) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to a new folder ``path``.

    The end id 0 follows each document; null texts are empty, so they are the end id only.
    Documents are in ascending doc_id order, null first; repeated rows follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_description(tokenizer))  # a few MB at most

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(shared.value), TaskContext.get().partitionId()
        first_rule = encoder.size
        end = np.array([END], "<u4").tobytes()
        shard, start, held, doc_ids, texts = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                encoded = map(encoder.encode, rows.column("text").to_pylist())
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= shard_ids:
                        yield _shard(part, shard, start, doc_ids, texts, first_rule)
                        shard, start, held, doc_ids, texts = shard + 1, start + held, 0, [], []
        if texts:
            yield _shard(part, shard, start, doc_ids, texts, first_rule)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, _SHARDS).write.parquet(path)


def _documents_of(shard: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, start, ids) of every document of a shard."""
    rules = unpacked(shard["rules"], shard["width"]).reshape(-1, 2)
    first_rule, lengths = shard["first_rule"], np.frombuffer(shard["lengths"], "<u4")
    symbols = unpacked(shard["symbols"], shard["width"]).astype(np.int64)
    ids = expand(symbols, rules, first_rule)
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first_rule] = lengths[symbols[symbols >= first_rule] - first_rule]
    ends = np.cumsum(sizes)[np.cumsum(np.frombuffer(shard["symbol_counts"], "<u4").astype(np.int64)) - 1]
    begin = 0
    for doc_id, end in zip(shard["doc_ids"], ends.tolist()):
        yield doc_id, shard["start"] + begin, ids[begin:end]
        begin = end


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before it), ids."""
    files = spark.read.schema(_SHARDS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        files.groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                shard = batch.slice(at, 1).to_pylist()[0]
                doc_ids, starts, ids = zip(*_documents_of(shard))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array([shard["before"] + s for s in starts], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    # One row per partition that was written, so the broadcast side is bounded by their number.
    return files.join(F.broadcast(parts), "part").mapInArrow(read, "doc_id long, start long, ids binary")


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return place, length and checksum of each document."""
    path = f"{work_dir(spark)}/corpus/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, folder), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
