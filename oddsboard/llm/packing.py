"""Packing documents into training sequences of a fixed length.

A document above a third of a sequence shares it with one other such document at most.  These
are matched first, the longest with the longest that fits beside it.  The others then go, longest
first, each into the tightest gap that holds it.

Which document of a length goes where makes no difference, so the packing is worked out on the
number of documents per length: one number per token of a sequence, however many documents there
are.  Alike sequences are filled together, as runs of consecutive sequence numbers.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm.bpe import tokenizer_description
from oddsboard.llm.frames import documents, running_totals, saved
from oddsboard.llm.token_files import END, library_encoder

#: Tokens of a sequence.
CAPACITY = 2048


@dataclass
class Layout:
    """Where the pieces go: entry i holds for pieces ``first[i]`` and up, in ascending order of length.

    ``each[i]`` of them lie side by side in a sequence, the first at ``offset[i]``.
    """

    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def places(self, piece: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their numbers and lengths."""
        entry = np.searchsorted(self.first, piece, "right") - 1
        nth = piece - self.first[entry]
        return self.sequence[entry] + nth // self.each[entry], self.offset[entry] + nth % self.each[entry] * length


def lay_out(counts: dict[int, int], capacity: int = CAPACITY) -> Layout:
    """Pack ``counts[length]`` pieces of each length, none above ``capacity``, into few sequences."""
    left, at = dict(counts), {}
    total = 0
    for length in sorted(counts):
        at[length] = total
        total += counts[length]
    entries: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, number)
    sequences = 0

    def put(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        entries.append((at[length], sequence, each, offset))
        at[length] += number
        left[length] -= number

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        beside = bisect_left(large, capacity - longest + 1) - 1
        partner = large[beside] if beside >= 0 else 0
        if partner == longest and left[longest] == 1:
            partner = large[beside - 1] if beside > 0 else 0
        if partner == longest:
            number = left[longest] // 2
            put(longest, 2 * number, sequences, 2, 0)
        else:
            number = min(left[longest], left[partner]) if partner else left[longest]
            put(longest, number, sequences, 1, 0)
            if partner:
                put(partner, number, sequences, 1, longest)
        gaps[capacity - longest - partner].append((sequences, number))
        sequences += number
        large = [length for length in large if left[length]]

    open_gaps = sorted(gap for gap in gaps if gap)
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            tightest = bisect_left(open_gaps, length)
            if tightest == len(open_gaps):
                each = capacity // length
                fresh = -(-left[length] // each)
                gaps[capacity].append((sequences, fresh))
                insort(open_gaps, capacity)
                sequences += fresh
            gap = open_gaps[tightest]
            first, number = gaps[gap].pop()
            # A sequence that has taken a piece is the tightest for the next, until it is full.
            each = min(gap // length, left[length])
            taken = min(number, left[length] // each)
            put(length, taken * each, first, each, capacity - gap)
            if number > taken:
                gaps[gap].append((first + taken, number - taken))
            if not gaps[gap]:
                open_gaps.pop(tightest)
            rest = gap - each * length
            if rest:
                if not gaps[rest]:
                    insort(open_gaps, rest)
                gaps[rest].append((first, taken))
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return Layout(*columns)


def pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), each document with its end id, in pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit integers).  Only
    documents above ``capacity`` are cut; their first piece takes what full pieces leave.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_description(tokenizer))  # a few MB at most
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, out = batch.slice(at, 500), []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                    ids = encoder.encode(text) + end
                    n = len(ids) // 4
                    starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                        out.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the columns of ``pieces``, ids_crc32, sequence_id (from 0, without
    gaps) and offset (tokens before it in its sequence).  Null and empty texts are their end id
    only.  Repeated rows are packed each.  Other columns of ``docs`` are not used.
    """
    cut = saved(
        pieces(docs, tokenizer, capacity).withColumns(
            {"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()}
        ),
        "pieces",
    )
    counts = cut.groupBy("length").count().collect()  # one row per length, so ``capacity`` at most
    layout = lay_out({r["length"]: r["count"] for r in counts}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def places(number: pd.Series, length: pd.Series) -> pd.DataFrame:
        sequence, offset = layout.places(number.to_numpy(), length.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    order = [F.col(c) for c in ("length", "ids_crc32", "doc_id", "piece", "row")]
    numbered = running_totals(cut.drop("ids", "start"), order, {"number": F.lit(1)})
    placed = numbered.select("row", places("number", "length").alias("place")).select("row", "place.*")
    return cut.join(placed, "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences that ``pack`` made: sequence_id, doc_ids and ids, its pieces one after the other."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    none = F.lit("").cast("binary")
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.aggregate("parts", none, lambda joined, part: F.concat(joined, part["ids"])).alias("ids"),
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document of the corpus."""
    return pack(documents(spark, folder)).drop("ids")
