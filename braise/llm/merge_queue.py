"""Byte-pair encoding with a priority queue of merges over a linked list of symbols, and its decoding.

A tokenizer file's special strings are cut out of a text first.  The rest is
split into words, and each word's bytes are merged pair by pair, the earliest
rule first.  A word of ``n`` bytes takes ``O(n log n)`` steps, so an unbroken
run of letters of any length is fine.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.llm.vocabularies import byte_letters, read_vocabulary

#: What counts as white space, spelled out because libraries differ in it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level tokenizers split a text into runs of white space and runs of other characters, with one space before them ...
RUN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"
#: ... and these into words of letters, of digits and of other characters.
WORD = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++|[^\p{L}\p{N}]++"
#: Runs and words whose ids a worker remembers, and the longest of them, which bounds its memory.
REMEMBERED = 150_000
REMEMBERED_LENGTH = 40


class MergeQueue:
    """The vocabulary and merge rules of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the tokenizer file is not plain byte-level BPE")
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
                        for token, i in (vocab | self.special).items()}
        self.byte_ids = [vocab[letter] for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.runs, self.words = re.compile(RUN), regex.compile(WORD)
        self.known_runs, self.known_words = lru_cache(REMEMBERED)(self._split_run), lru_cache(REMEMBERED)(self.merge)

    def merge(self, word: str) -> bytes:
        """The token ids of one word, packed as little-endian 32-bit integers.

        ``rank_at`` holds the current rank of the pair that starts at each
        symbol.  A queue entry with another rank is stale and skipped.
        """
        ids = [self.byte_ids[b] for b in word.encode()]
        size = len(ids)
        ranks, merged = self.ranks.get, self.merged
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank_at = [*map(ranks, zip(ids, ids[1:])), None]
        queue = [rank * size + at for at, rank in enumerate(rank_at) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, at = divmod(heapq.heappop(queue), size)
            if rank_at[at] != rank:
                continue
            gone, left = after[at], before[at]
            ids[at], ids[gone], rank_at[gone] = merged[rank], None, None
            after[at] = right = after[gone]
            rank_at[at] = None
            if right < size:
                before[right] = at
                if (new := ranks((ids[at], ids[right]))) is not None:
                    rank_at[at] = new
                    heapq.heappush(queue, new * size + at)
            if left >= 0:
                rank_at[left] = new = ranks((ids[left], ids[at]))
                if new is not None:
                    heapq.heappush(queue, new * size + left)
        left = [i for i in ids if i is not None]
        return struct.pack(f"<{len(left)}I", *left)

    def _split_run(self, run: str) -> bytes:
        merge = self.known_words if len(run) <= REMEMBERED_LENGTH else self.merge
        return b"".join(map(merge, self.words.findall(run)))

    def _run_ids(self, run: str) -> bytes:
        return self.known_runs(run) if len(run) <= REMEMBERED_LENGTH else self._split_run(run)

    def encode(self, text: str) -> bytes:
        """The packed token ids of ``text``; special strings inside it become their own ids."""
        return b"".join(
            struct.pack("<I", self.special[part]) if part in self.special else b"".join(map(self._run_ids, self.runs.findall(part)))
            for part in (self.specials.split(text) if self.specials else [text]))

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def merge_queue(tokenizer_json: bytes) -> MergeQueue:
    return MergeQueue(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``: its text's token ids as little-endian 32-bit integers.

    A null text is empty and has no ids.  Repeated rows are encoded each;
    other columns are ignored, and an empty table gives an empty one.  With
    ``decoded``, the ids are decoded again at once, as column ``text``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = merge_queue(tokenizer)
        for batch in batches:
            ids = [queue.encode(text.as_py() or "") for text in batch.column("text")]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(queue.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, f"{schema}, text string" if decoded else schema)


def decode_ids(ids: Column, tokenizer: bytes) -> Column:
    """The text of packed token ``ids``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        queue = merge_queue(tokenizer)
        return packed.map(lambda ids: queue.decode(ids or b""))

    return decode(ids)


def round_trip_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded text."""
    tokenizer = read_vocabulary("byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
