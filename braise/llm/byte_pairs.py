"""Byte-level BPE with Spark's higher-order functions.

Each task lists the different words of a chunk of documents as arrays of their
bytes.  Built-in functions fold the vocabulary's ranked merges over every
listed word, and the documents' ids are then put together from those of their
words.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from braise.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary

#: Places in the rank map before shifts, and groups of its keys: two primes, so that two keys of one group never share a cell.
CELLS, GROUPS = 524_287, 65_521
#: Bits that hold a rank, and a place within a word.
RANK_BITS, PLACE_BITS = 20, 10
#: A fold copies its word with every merge, so a run of more bytes without a break is left to the library.
LONGEST_FOLDED = 1 << PLACE_BITS
#: Bytes of text whose words are listed together.
CHUNK_BYTES = 64 << 20


class PairRanks:
    """A literal map from two neighbouring tokens to the rank of the token that they merge into.

    Pairs lie in one flat array.  Each group of pairs is shifted so that no
    two meet, and a lookup reads a single cell.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = max(ranks.values()) + 1
        if self.tokens ** 2 > CELLS * GROUPS:
            raise ValueError(f"a vocabulary of {self.tokens} tokens is too large for the rank map")
        groups: dict[int, list[tuple[int, int]]] = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                a, b = ranks.get(token[:at]), ranks.get(token[at:])
                if a is not None and b is not None:
                    key = a * self.tokens + b
                    groups.setdefault(key % GROUPS, []).append((key, rank))
        cells: list[int | None] = [None] * (2 * CELLS)
        shifts, last = [0] * GROUPS, 0
        for group, pairs in sorted(groups.items(), key=lambda item: -len(item[1])):
            places = [key % CELLS for key, _ in pairs]
            shift = next(s for s in range(CELLS) if all(cells[p + s] is None for p in places))
            shifts[group], last = shift, max(last, shift)
            for place, (key, rank) in zip(places, pairs):
                cells[place + shift] = key << RANK_BITS | rank
        self._cells, self._shifts = (F.from_json(F.lit(json.dumps(x)), "array<bigint>") for x in (cells[:CELLS + last], shifts))

    def lookup(self, key: Column) -> Column:
        """The rank of the pair ``key``; null or a number of more than RANK_BITS bits if it does not merge."""
        cell = F.get(self._cells, key % CELLS + F.get(self._shifts, key % GROUPS))
        return cell.bitwiseXOR(key * (1 << RANK_BITS))


def merge_word(word: Column, pairs: PairRanks) -> Column:
    """The token ids of ``word``, an array of the ids of its bytes, or of one id if the whole word is a token.

    Each step of the fold merges the pair of neighbours with the lowest rank,
    the leftmost of equals, as long as there is one.  Other words end as two
    tokens at least, so they take two steps less than they have bytes.
    """

    def step(tokens: Column, _: Column) -> Column:
        keys = F.transform(tokens, lambda token, at: token * pairs.tokens + F.get(tokens, at + 1))
        best = F.array_min(F.transform(keys, lambda key, at: pairs.lookup(key) * LONGEST_FOLDED + at))

        def merge(found: Column) -> Column:
            at, rank = found.bitwiseAND(LONGEST_FOLDED - 1), F.shiftright(found, PLACE_BITS)
            merged = F.transform(tokens, lambda token, i: F.when(i == at, rank).when(i != at + 1, token))
            return F.when(found < 1 << RANK_BITS + PLACE_BITS, F.array_compact(merged)).otherwise(tokens)

        # A transform of one element works the best pair out once.
        return F.get(F.transform(F.array(best), merge), F.lit(0))

    return F.aggregate(F.slice(word, 3, LONGEST_FOLDED), word, step)


def _encode(docs: DataFrame, vocabulary: bytes, describe: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """``doc_id`` and what ``describe`` makes of the token ids of every row of ``docs``, as the columns of ``schema``."""
    ranks = parse_ranks(vocabulary)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        byte_ids = [ranks[bytes([b])] for b in range(256)]
        known: dict[str, int] = {}
        doc_ids, uses, size = [], [], 0

        def start_of(word: str) -> list[int]:
            """The ids of a word's bytes; a word that is a token itself needs no merging."""
            data = word.encode()
            if (whole := ranks.get(data)) is not None:
                return [whole]
            return library.encode_ordinary(word) if len(data) > LONGEST_FOLDED else [byte_ids[b] for b in data]

        def emit() -> pa.RecordBatch:
            words = [start_of(w) for w in known]
            ends = np.cumsum([0, *map(len, words)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.fromiter(chain.from_iterable(words), np.int64, ends[-1])))
            return pa.RecordBatch.from_arrays(
                [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([uses], pa.list_(pa.binary())),
                 pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), lists)], names=["doc_ids", "uses", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = split.findall(text.as_py() or "")
                uses.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint32, len(found)).tobytes())
                doc_ids.append(doc_id)
                size += len(text.as_py() or "")
                if size >= CHUNK_BYTES:
                    yield emit()
                    known.clear()
                    doc_ids, uses, size = [], [], 0
        if doc_ids:
            yield emit()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(doc_ids: Iterator[pa.Scalar], rows: list[tuple]) -> pa.RecordBatch:
            keys = pa.array([doc_id.as_py() for doc_id in islice(doc_ids, len(rows))], pa.int64())
            columns = zip(*rows) if rows else [[]] * (len(types) - 1)
            return pa.RecordBatch.from_arrays([keys, *map(pa.array, columns, types.types[1:])], names=types.names)

        for batch in batches:
            for doc_ids, uses, tokens in zip(*(batch.column(c) for c in ("doc_ids", "uses", "tokens"))):
                lists = tokens.values
                ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype(np.int32)
                starts, sizes = ends[:-1].astype(np.int64), np.diff(ends).astype(np.int64)
                doc_ids, out = iter(doc_ids.values), []
                for use in uses.values:
                    use = np.frombuffer(use.as_py(), np.uint32)
                    n = sizes[use]
                    # Each id's place: where its word's ids start, and its number within the word.
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    out.append(describe(ids[np.repeat(starts[use], n) + within]))
                    if len(out) == 256:
                        yield emit(doc_ids, out)
                        out = []
                yield emit(doc_ids, out)

    pairs = PairRanks(ranks)
    schema = f"doc_id long, {schema}"
    types = to_arrow_schema(StructType.fromDDL(schema))
    chunks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        list_words, "doc_ids array<long>, uses array<binary>, words array<array<long>>")
    merged = chunks.select("doc_ids", "uses", F.transform("words", lambda w: merge_word(w, pairs)).alias("tokens"))
    return merged.mapInArrow(put_together, schema)


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row of ``docs``.

    Null and empty texts have no ids, repeated rows are encoded each, other
    columns are ignored, and an empty table gives an empty one.
    """
    return _encode(docs, vocabulary, lambda ids: (ids,), "ids array<int>")


def binary_pieces(vocabulary: bytes) -> list[bytes]:
    """The bytes of every token, by id."""
    ranks = parse_ranks(vocabulary)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pieces


def decode_ids(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that ``ids`` stand for; null ids give none."""
    pieces = binary_pieces(vocabulary)

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: b"".join(map(pieces.__getitem__, () if ids is None else ids.tolist())))

    return decode(ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes that they decode to."""
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken")
    pieces = binary_pieces(vocabulary)
    numerals = [str(i) for i in range(len(pieces))]

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        """Taken where the ids are put together, so that neither they nor the decoded text are moved."""
        listed = ids.tolist()
        return (len(listed), sha256(" ".join(map(numerals.__getitem__, listed)).encode()).hexdigest(),
                sha256(b"".join(map(pieces.__getitem__, listed))).hexdigest())

    return _encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, digests,
                   "n_tokens long, ids_sha256 string, decoded_sha256 string")
