"""Token ids written to binary shards in the order in which training reads them.

A keyed permutation gives every sequence its slot, so the order is random but
needs no sort by random numbers and can be worked out again from the key.  A
shard holds a range of slots as records of one size: a reader that stops at a
slot resumes by seeking to it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.llm.storage import new_folder, stored
from braise.llm.vocabularies import byte_level_encoding, read_vocabulary

ROUNDS = 4
SEQUENCE_SCHEMA = "slot long, shard string, position long, n_tokens long, ids_crc32 long, doc_ids array<long>"


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each of ``numbers`` in a permutation of 0 to ``n`` - 1 that ``key`` selects.

    A Feistel network permutes the next larger power of four.  Results
    outside the range go through it again until they fall inside.
    """
    half = max(1, -(-(max(n, 2) - 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    out = np.array(numbers, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + (i + 1) * 0xBF58476D1CE4E5B9) % 2**64)) \
                * np.uint64(0x94D049BB133111EB)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(64 - half))
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer: bytes, length: int,
               end_id: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Sequences of ``length`` ids, cut from a task's documents one after the other, and their documents.  The last may be shorter."""
    encoding = byte_level_encoding(tokenizer)
    held, size, docs = [], 0, []
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            held.append(np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id))
            size += len(held[-1])
            docs.append(doc_id)
            if size >= length:
                ids = np.concatenate(held)
                for at in range(0, size - length + 1, length):
                    yield ids[at:at + length], docs
                    docs = [doc_id]
                held, size = [ids[size - size % length:]], size % length
                docs = [doc_id] if size else []
    if size:
        yield np.concatenate(held), docs


def write_in_training_order(docs: DataFrame, tokenizer: bytes, folder: str, key: int, length: int = 2048,
                            per_shard: int = 4096, end_id: int = 0) -> DataFrame:
    """Write all documents to shards below ``folder`` and return where each sequence lies.

    Documents are closed by ``end_id`` and joined; a null text gives the end
    id alone.  An id takes two bytes, or four if the vocabulary needs them,
    and a short sequence is filled up with the end id.  The documents are
    encoded twice, first to count the sequences, so that their ids are moved
    only once.  ``docs`` must give the same partitions each time it is read.
    A task that runs again writes new files, and only the returned ones count.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    width = "<u2" if byte_level_encoding(tokenizer).n_vocab <= 1 << 16 else "<u4"
    stride = length * np.dtype(width).itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, tokens = byte_level_encoding(tokenizer), 0
        for batch in batches:
            tokens += sum(len(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all")) + 1 for t in batch.column("text"))
        yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "n": -(-tokens // length)}])

    counts = {row["task"]: row["n"] for row in docs.mapInArrow(count, "task long, n long").collect()}
    starts = dict(zip(sorted(counts), np.cumsum([0, *(counts[t] for t in sorted(counts))]).tolist()))
    total = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows, number = TaskContext.get().partitionId(), [], 0
        pack = zstandard.ZstdCompressor(level=1)

        def emit(first: int) -> pa.RecordBatch:
            slots = permuted(np.arange(first, first + len(rows)), total, key)
            ids, sizes, members = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots // per_shard), pa.array(slots), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(members, pa.list_(pa.int64()))], names=["number", "slot", "n_tokens", "ids", "doc_ids"])

        for ids, members in _sequences(batches, tokenizer, length, end_id):
            rows.append((pack.compress(ids.astype(width).tobytes()), len(ids), members))
            number += 1
            if len(rows) == 512:
                yield emit(starts[task] + number - len(rows))
                rows = []
        if rows:
            yield emit(starts[task] + number - len(rows))
        if number != counts.get(task, 0):
            raise RuntimeError("the documents were read in other partitions than before")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        filler, unpack = np.array([end_id], width).tobytes(), zstandard.ZstdDecompressor()
        out, name, current = None, "", None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["number"] != current:
                    if out:
                        out.close()
                    current, name = row["number"], f"shard-{row['number']:08d}-{uuid.uuid4().hex}.bin"
                    out = target.open_output_stream(f"{root}/{name}", compression=None)
                ids = unpack.decompress(row["ids"])
                out.write(ids + filler * (length - row["n_tokens"]))
                rows.append({"slot": row["slot"], "shard": f"{folder}/{name}", "position": row["slot"] % per_shard * stride,
                             "n_tokens": row["n_tokens"], "ids_crc32": zlib.crc32(ids), "doc_ids": row["doc_ids"]})
            kinds = [("slot", pa.int64()), ("shard", pa.string()), ("position", pa.int64()), ("n_tokens", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))
        if out:
            out.close()

    placed = docs.mapInArrow(place, "number long, slot long, n_tokens long, ids binary, doc_ids array<long>")
    return stored(placed.repartition("number").sortWithinPartitions("slot").mapInArrow(write, SEQUENCE_SCHEMA), "sequences")


def documents_in_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to shards in the shared folder, and the slot, place and documents of each sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return write_in_training_order(docs, read_vocabulary("byte_bpe_50k.json"), new_folder(spark, "shards"), key=1)
