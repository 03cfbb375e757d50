"""Packing of documents into training sequences of a fixed number of tokens.

The bins depend only on how many pieces there are of each length, and there
are at most as many lengths as a sequence has tokens.  So the driver plans
with that histogram alone: it fills one bin and repeats it while the pieces
last.  Spark then numbers the pieces of each length and looks up the place of
each number.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.llm.storage import stored
from braise.llm.vocabularies import byte_level_encoding, read_vocabulary

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Run:
    """Pieces of one length with numbers from ``first`` on: ``per_bin`` in each of the bins from ``bin`` on, at ``offset``."""

    length: int
    first: int
    bin: int
    per_bin: int
    offset: int


def _best_two(counts: np.ndarray, above: int, gap: int) -> tuple[int, int] | None:
    """The two lengths left in ``counts`` with the largest sum over ``above`` and up to ``gap``."""
    sizes = np.flatnonzero(counts)
    sizes = sizes[sizes < gap]
    if not len(sizes):
        return None
    other = np.searchsorted(sizes, gap - sizes, side="right") - 1
    # A length that is left once only cannot be taken twice.
    other -= (other >= 0) & (sizes[other] == sizes) & (counts[sizes] < 2)
    sums = np.where(other >= 0, sizes + sizes[other], 0)
    best = int(np.argmax(sums))
    return (int(sizes[best]), int(sizes[other[best]])) if sums[best] > above else None


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Best-two-fit over a histogram of lengths.

    A bin takes the longest piece that fits until none does.  Then its
    shortest piece gives way to two others if they fill the gap better.  The
    finished bin is repeated as often as its pieces are there.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    runs, numbered, bins = [], Counter(), 0
    while counts.any():
        left, free, taken = counts.copy(), capacity, []
        while len(fits := np.flatnonzero(left[:free + 1])):
            taken.append(int(fits[-1]))
            left[taken[-1]] -= 1
            free -= taken[-1]
        if free:
            shortest = taken[-1]
            if two := _best_two(left, shortest, free + shortest):
                taken[-1:] = two
        uses, offset = Counter(taken), 0
        times = min(int(counts[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            runs.append(Run(length, numbered[length], bins, n, offset))
            numbered[length] += n * times
            counts[length] -= n * times
            offset += n * length
        bins += times
    return runs


def _numbered(items: DataFrame, order: list[str]) -> DataFrame:
    """``items`` with ``number``, which counts the items of each length from 0.

    A length can hold a large share of all items.  So they are numbered within
    small groups by a hash, and the groups' sizes give each group its start.
    """
    total = items.count()
    groups = max(1, total // max(1000, math.isqrt(total)))
    items = items.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (items.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    return (items.join(starts, ["length", "_group"])
            .withColumn("number", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_group", "_start"))


def assign_bins(items: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """``items`` with the ``sequence_id`` and ``offset`` of their place in bins of ``capacity``.

    ``items`` has a ``length`` of 1 to ``capacity`` in every row; the columns
    in ``order`` number items of equal length.  Ties, also of repeated rows,
    get places of their own in any order.  It is read more than once, so pass
    a stored table.
    """
    histogram = {row["length"]: row["count"] for row in items.groupBy("length").count().collect()}
    by_length: dict[int, list[Run]] = {}
    for run in plan_bins(histogram, capacity):
        by_length.setdefault(run.length, []).append(run)
    table = {length: np.array([(r.first, r.bin, r.per_bin, r.offset) for r in runs]) for length, runs in by_length.items()}

    columns = items.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                runs = table[int(length)]
                first, bin_, per_bin, start = runs[np.searchsorted(runs[:, 0], numbers[at], side="right") - 1].T
                sequence[at] = bin_ + (numbers[at] - first) // per_bin
                offset[at] = start + (numbers[at] - first) % per_bin * length
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names=[*columns, "sequence_id", "offset"])

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in items.dtypes), "sequence_id long", "offset long"])
    return _numbered(items, order).mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document's token ids, closed by ``end_id``.

    Only a document longer than ``capacity`` is cut.  Its first piece takes
    the remainder, so all others are full.  A null text is empty and gives one
    piece of the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(encode, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048) -> DataFrame:
    """The place of every document's pieces in as few sequences of ``capacity`` tokens as best-two-fit finds."""
    return assign_bins(stored(token_pieces(docs, tokenizer, capacity), "pieces"), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))
