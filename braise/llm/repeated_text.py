"""Removal of long strings that occur more than once in a corpus, found with distributed suffix arrays.

Every string of ``LENGTH`` bytes is filed under the smallest hash among its
``GRAM``-byte parts.  Equal strings share it, so each file can be sorted on
its own.  Neighbouring strings of a document often share it and travel as one
piece of text.  Files with a single piece hold no repeats, and pieces that
are equal as a whole are kept once.  What is left goes into suffix arrays,
where equal strings are neighbours.  A file that is too large for one array,
such as that of a phrase in thousands of different surroundings, is split
down to its strings, which are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.llm.shingles import range_hashes
from braise.llm.storage import StoredTable, stored
from braise.llm.suffix_arrays import repeated_starts

LENGTH = 200
GRAM = 64
#: Bytes sorted in one suffix array, unless one file alone is larger.
BLOCK = 1 << 20
#: Different pieces of one file, of up to 336 bytes each, that are sorted together; the strings of larger files are counted.
FILE_PIECES = 2048


def _files(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each string of LENGTH bytes in ``data`` the smallest hash of its parts, and whether a new piece starts there.

    A piece ends where the first part with that hash does, so no string occurs twice in it.
    """
    starts = np.arange(len(data) - GRAM + 1)
    hashes = low = range_hashes(data, starts, starts + GRAM)
    width, parts = 1, LENGTH - GRAM + 1
    while 2 * width <= parts:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = parts - width
    low = np.minimum(low[:len(low) - rest], low[rest:])
    fresh = np.r_[True, (low[1:] != low[:-1]) | (hashes[:len(low) - 1] == low[:-1])]
    return low.view(np.int64), fresh


def _pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """File, content hash, first string and number of strings of each piece of ``data``."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    files, fresh = _files(data)
    cuts = np.flatnonzero(fresh)
    sizes = np.diff(np.r_[cuts, len(files)])
    return files[cuts], range_hashes(data, cuts, cuts + sizes + LENGTH - 1).view(np.int64), cuts, sizes


def _all_pieces(texts: DataFrame) -> DataFrame:

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pieces(text.as_py().encode()) for text in batch.column("text")]
            rows = np.repeat(batch.column("row").to_numpy(), [len(p[0]) for p in found])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, *columns)],
                                             names=["row", "file", "content", "first", "n"])

    return texts.mapInArrow(cut, "row long, file long, content long, first long, n long")


def _read_pieces(wanted: DataFrame, hashed: bool) -> DataFrame:
    """The text of each of the ``pieces`` of the rows of ``wanted``, or the hashes of its strings."""
    column, kind, arrow = ("hashes", "array<long>", pa.list_(pa.int64())) if hashed else ("piece", "binary", pa.binary())

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text, pieces in zip(*(batch.column(c) for c in ("row", "text", "pieces"))):
                row, data = row.as_py(), text.as_py().encode()
                for p in pieces.as_py():
                    piece = data[p["first"]:p["first"] + p["n"] + LENGTH - 1]
                    if hashed:
                        at = np.arange(p["n"])
                        piece = range_hashes(piece, at, at + LENGTH).view(np.int64)
                    rows.append((p["file"], row, p["first"], p["n"], p["once"], piece))
            kinds = [pa.int64()] * 4 + [pa.bool_(), arrow]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["file", "row", "first", "n", "once", column])

    return wanted.mapInArrow(take, f"file long, row long, first long, n long, once boolean, {column} {kind}")


def _counted_repeats(wanted: DataFrame) -> DataFrame:
    """Ranges (row, start, end) around the repeated strings of each piece that occurs once as a whole.

    Strings of one piece overlap, so the range from its first to its last
    repeated string covers the same bytes as these strings do.
    """

    pieces = StoredTable(_read_pieces(wanted, hashed=True), "strings")
    strings = pieces.rows.select("file", "row", "first", "once", F.posexplode("hashes").alias("at", "string"))
    often = StoredTable(strings.groupBy("file", "string").count().where("count > 1").select("file", "string"), "often")
    ranges = stored(strings.where("once").join(often.rows, ["file", "string"]).groupBy("row", "first")
                    .agg(F.min("at").alias("low"), F.max("at").alias("high"))
                    .select("row", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + 1).alias("end")),
                    "counted")
    pieces.drop()
    often.drop()
    return ranges


def _sorted_repeats(pieces: DataFrame) -> DataFrame:
    """Ranges (row, start, end) of string starts that are repeated, for pieces that occur once as a whole."""

    def search(block: list[dict]) -> pa.RecordBatch:
        offsets = np.cumsum([0] + [len(p["piece"]) for p in block])
        own = [np.arange(p["n"]) for p in block]
        starts = np.concatenate([at + o for at, o in zip(own, offsets)])
        repeated = repeated_starts(b"".join(p["piece"] for p in block), starts, LENGTH)
        row = np.repeat([p["row"] for p in block], [len(at) for at in own])
        at = np.concatenate([at + p["first"] for at, p in zip(own, block)])
        keep = repeated & np.repeat([p["once"] for p in block], [len(at) for at in own])
        row, at = row[keep], at[keep]
        cuts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else np.zeros(0, np.int64)
        ends = np.r_[cuts[1:], len(at)] - 1 if len(at) else cuts
        return pa.RecordBatch.from_arrays([pa.array(row[cuts], pa.int64()), pa.array(at[cuts]), pa.array(at[ends] + 1)],
                                          names=["row", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = [], 0, None
        for batch in batches:
            for p in batch.to_pylist():
                if size >= BLOCK and p["file"] != last:
                    yield search(block)
                    block, size = [], 0
                last = p["file"]
                block.append(p)
                size += len(p["piece"])
        if block:
            yield search(block)

    return (pieces.repartition("file").sortWithinPartitions("file")
            .mapInArrow(sort, "row long, start long, end long"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges (row, start, end) of string starts that cover all repeated strings in ``texts`` (row, text), and no other bytes."""
    files = (_all_pieces(texts).groupBy("file")
             .agg(F.count("*").alias("pieces"), F.min("content").alias("a"), F.max("content").alias("b"))
             .where("pieces > 1").select("file", (F.col("a") != F.col("b")).alias("mixed")))
    shared = StoredTable(_all_pieces(texts).join(files, "file"), "pieces")
    mixed = shared.rows.where("mixed")
    contents = StoredTable(mixed.groupBy("file", "content")
                           .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "n")).alias("piece")), "contents")
    large = StoredTable(contents.rows.groupBy("file").count().where(F.col("count") > FILE_PIECES).select("file"), "large")

    def wanted(pieces: DataFrame) -> DataFrame:
        of_rows = (pieces.groupBy(F.col("piece.row").alias("row"))
                   .agg(F.collect_list(F.struct("file", "piece.first", "piece.n", (F.col("copies") == 1).alias("once"))).alias("pieces")))
        return texts.join(of_rows, "row").select("row", "text", "pieces")

    found = _sorted_repeats(_read_pieces(wanted(contents.rows.join(large.rows, "file", "left_anti")), hashed=False))
    if not large.rows.isEmpty():
        found = found.union(_counted_repeats(wanted(contents.rows.join(large.rows, "file", "left_semi"))))
    copies = mixed.join(contents.rows.where("copies > 1").select("file", "content"), ["file", "content"])
    whole = shared.rows.where("not mixed").select("row", "first", "n").union(copies.select("row", "first", "n"))
    ranges = stored(whole.select("row", F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("end")).union(found),
                    "repeats")
    shared.drop()
    contents.drop()
    large.drop()
    return ranges


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The row without its text as struct ``document``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row of ``docs``.

    A byte is removed if a string of 200 bytes around it also starts
    elsewhere, in any document.  Strings are judged on the whole input, so no
    copy stays.  A null text is empty.  Repeated rows are copies of each other.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), others.alias("document"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ranges = (repeated_ranges(texts.select("row", "text")).distinct()
              .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for r in found.as_py() or ():
                    edges[r["start"]] += 1
                    edges[r["end"] + LENGTH - 1] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
                kept.append(data[~gone].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["document", "n_bytes", "spans", "kept"])

    kind = texts.schema["document"].dataType.simpleString()
    return (texts.join(ranges, "row", "left").select("document", "text", "ranges")
            .mapInArrow(remove, f"document {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``, and ``n_chars`` counted again if there is such a column.

    A character that is cut in part goes whole.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = remove_repeats(docs).withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated text, and the digest of what stays without it."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("document.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
