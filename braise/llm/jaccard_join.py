"""Size-aware similarity join of documents over their sets of word shingles.

Two sets can only be similar if they share one of their rarest shingles, and
also two of a slightly longer list of them.  Small (light) sets are looked up
by every pair of shingles in that list, large (heavy) sets by scanning the
inverted list of each shingle.  The boundary is the size at which both cost
the same.  Equal sets are joined once, whatever their number.

A list longer than a few sets is not paired out: its members are compared
with a pivot, and only members that then still lie in different components
are compared with each other, the nearest first.

Texts are moved and compared only for pairs that pass a test on sketches.  A
sketch has a bit for each hash value, which says whether an odd number of the
set's shingles have it.  Two sets differ in at least as many shingles as their
sketches do in bits, so the test loses no link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.llm.components import connected_components
from braise.llm.id_sets import among
from braise.llm.shingles import shingle_set
from braise.llm.storage import StoredTable, stored

#: Shingles that a task collects before it looks for frequent ones.
CHUNK = 4_000_000
#: A shingle is counted from so many sets of a chunk on.  Chunks are small next to the table, so a high bound would
#: miss shingles that are frequent in the table but thinly spread.
FREQUENT = 2
#: At most so many of the most frequent shingles are known to every task; they only decide an order, so results don't
#: depend on them.
KNOWN_FREQUENT = 250_000
#: Members of a list that are compared with each other at once; longer lists are compared with pivots first.
SMALL_LIST = 6
#: Members that share a part of a frequent shingle's list.
LIST_PART = 4096
#: Nearest members that a set outside its list's largest component is compared with before all others.
NEAREST = 4
#: Pairs of sketches that are compared at once.
SKETCH_PAIRS = 50_000


@dataclass
class Plan:
    """What all tasks must agree on to find the same keys for similar sets."""

    percent: int = 80
    boundary: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def common(self, size: int) -> int:
        """Shingles that a similar set must share with one of ``size``."""
        return -(-self.percent * size // 100)

    def _weights(self, values: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(values), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, values), len(self.frequent) - 1)
        return np.where(self.frequent[at] == values, self.counts[at], 0)

    def keys(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys under which a set is looked up, and in how many parts each key's list is kept."""
        size, weights = len(values), self._weights(values)
        order = np.argsort(weights, kind="stable")
        rare = size - self.common(size) + 1
        keys, parts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if size * 100 >= self.percent * self.boundary:  # it may meet a heavy set
            keys = values[order[:rare]]
            parts = 1 + weights[order[:rare]] // LIST_PART
        if size <= self.boundary and self.common(size) >= 2:
            i, j = np.triu_indices(min(size, rare + 1), 1)
            pairs = (values[order[i]].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                     ^ values[order[j]].view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)
            keys = np.concatenate([keys, pairs])
            parts = np.concatenate([parts, 1 + np.minimum(weights[order[i]], weights[order[j]]) // LIST_PART])
        return keys, parts


def _plan(docs: DataFrame, percent: int) -> Plan:
    """Frequent shingles and the boundary between light and heavy sets, from one pass over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held or [np.zeros(0, np.int64)]), return_counts=True)
            often = counts >= FREQUENT
            # The row without a shingle holds the totals from which the mean length of a list follows.
            return pa.RecordBatch.from_arrays(
                [pa.array([None, *values[often].tolist()], pa.int64()), pa.array([int(counts.sum()), *counts[often].tolist()]),
                 pa.array([len(values)] + [0] * int(often.sum()))], names=["shingle", "n", "different"])

        for batch in batches:
            for text in batch.column("text"):
                held.append(shingle_set(text.as_py()))
                size += len(held[-1])
                if size >= CHUNK:
                    yield flush()
                    held, size = [], 0
        yield flush()

    counted = StoredTable(docs.select("text").mapInArrow(count, "shingle long, n long, different long"), "frequent")
    totals = counted.rows.where("shingle is null").agg(F.sum("n"), F.sum("different")).first()
    often = StoredTable(counted.rows.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent")
    counted.drop()
    # The lowest count from which on no more than the allowed number of shingles are left.
    by_count = often.rows.groupBy(F.least("n", F.lit(KNOWN_FREQUENT)).alias("n")).count().orderBy(F.desc("n")).collect()
    known, least = 0, KNOWN_FREQUENT + 1
    for row in by_count:
        known += row["count"]
        if known > KNOWN_FREQUENT:
            break
        least = row["n"]
    top = often.rows.where(F.col("n") >= least).toArrow().sort_by("shingle")
    often.drop()
    plan = Plan(percent, 0, top.column("shingle").to_numpy(), top.column("n").to_numpy())
    mean_list = (totals[0] or 0) / max(1, totals[1] or 0)
    size = 1
    while True:  # as long as all pairs of the rarest shingles are no more than the sets in their lists
        rare = size - plan.common(size) + 1
        if rare * (rare + 1) / 2 > max(1.0, rare) * (1 + mean_list):
            return plan
        plan.boundary, size = size, size + 1


def sketch(values: np.ndarray) -> bytes:
    """For each of two to four times as many hash values as the set has shingles, whether an odd number of them have it."""
    bits = max(64, 1 << (2 * len(values) - 1).bit_length()) if len(values) else 64
    return np.packbits(np.bincount(values & (bits - 1), minlength=bits) & 1, bitorder="little").tobytes()


def differing_bits(sketches: Sequence[bytes], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many bits the sketches at ``i`` and ``j`` differ: never more than the shingles in which their sets differ."""
    lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    shorter, differing = np.minimum(lengths[i], lengths[j]), np.zeros(len(i), np.int64)
    for length in np.unique(shorter).tolist():
        at = np.flatnonzero(shorter == length)
        used = np.unique(np.concatenate([i[at], j[at]]))
        # The parts of a longer sketch add up to the shorter one of the same set.
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[u], np.uint64).reshape(-1, length // 8), axis=0)
                           for u in used.tolist()])
        step = max(1, SKETCH_PAIRS * 64 // length)
        for start in range(0, len(at), step):
            some = at[start:start + step]
            apart = folded[np.searchsorted(used, i[some])] ^ folded[np.searchsorted(used, j[some])]
            differing[some] = np.bitwise_count(apart).sum(axis=1)
    return differing


def _may_be_similar(differing: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return (100 + percent) * differing <= (100 - percent) * (size + other)


def _signatures(docs: DataFrame, plan: Plan) -> DataFrame:
    """For every document the size, digest and sketch of its set, and the keys under which it is looked up, with the parts of each key's list."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                values = shingle_set(text.as_py())
                keys, parts = plan.keys(values)
                rows.append((len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest(), sketch(values), keys, parts))
            sizes, digests, sketches, keys, parts = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "sketch", "keys", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, sketch binary, keys array<long>, parts array<long>")


def _pair_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) from sorted inverted lists, and the members (key, a, size) of lists that are not paired out.

    ``b`` is null for members.
    """

    def pairs_of(docs: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
        """Members are sorted by size.  In a long list each meets the pivot of its range of sizes."""
        if len(docs) <= SMALL_LIST:
            i, j = np.triu_indices(len(docs), 1)
        else:
            pivots, i = [0], np.zeros(len(docs), np.int64)
            for at in range(1, len(docs)):
                if 100 * sizes[pivots[-1]] < percent * sizes[at]:
                    pivots.append(at)
                i[at] = pivots[-1]
            j = np.arange(len(docs))
        close = (i != j) & (100 * sizes[i] >= percent * sizes[j])
        return list(zip(docs[i[close]].tolist(), docs[j[close]].tolist()))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "part", "parts", "size", "doc_id"]
        held = np.zeros((5, 0), np.int64)

        def emit(rows: np.ndarray) -> pa.RecordBatch:
            key, part, parts, size, doc = rows
            first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
            last = np.r_[first[1:], len(key)]
            found: set[tuple[int, int]] = set()
            members = []
            for start, end in zip(first.tolist(), last.tolist()):
                if end - start > 1:
                    found.update(pairs_of(doc[start:end], size[start:end]))
                if end - start > SMALL_LIST or parts[start] > 1:
                    members.append(np.arange(start, end))
            at = np.concatenate(members) if members else np.zeros(0, np.int64)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array([None] * len(a) + key[at].tolist(), pa.int64()), pa.array([*a, *doc[at].tolist()], pa.int64()),
                 pa.array([*b] + [None] * len(at), pa.int64()), pa.array([0] * len(a) + size[at].tolist(), pa.int64())],
                names=["key", "a", "b", "size"])

        for batch in batches:
            held = np.concatenate([held, [batch.column(n).to_numpy() for n in names]], axis=1)
            if held.shape[1] < 50_000:
                continue
            # The last list may go on in the next batch.
            open_from = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1]))
            if len(open_from):
                cut = int(open_from[-1]) + 1
                yield emit(held[:, :cut])
                held = held[:, cut:]
        if held.shape[1]:
            yield emit(held)

    return (entries.repartition("key", "part").sortWithinPartitions("key", "part", "size", "doc_id")
            .mapInArrow(pair, "key long, a long, b long, size long"))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches don't rule out that the sets are similar."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("sketch_a").to_pylist() + batch.column("sketch_b").to_pylist()
            i = np.arange(batch.num_rows)
            near = _may_be_similar(differing_bits(both, i, i + batch.num_rows), batch.column("size_a").to_numpy(),
                                   batch.column("size_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    first, second = (sketches.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                     F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
            .mapInArrow(test, "a long, b long").distinct())


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sets are similar, compared shingle by shingle."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = StoredTable(among(docs.select("doc_id", "text"), "doc_id", wanted), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, of_last = [], None, np.zeros(0, np.int64)
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                if (a := a.as_py()) != last:
                    last, of_last = a, shingle_set(a)
                other = shingle_set(b.as_py())
                both = len(np.intersect1d(of_last, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(of_last) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.rows.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.rows.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    links = stored(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
                   .mapInArrow(compare, "a long, b long"), "similar")
    texts.drop()
    return links


def _open_pairs(members: DataFrame, components: DataFrame, sketches: DataFrame, percent: int,
                nearest: int | None = None) -> DataFrame:
    """Pairs of members of one list that lie in different components and whose sketches don't rule them out.

    Only members outside the list's largest component look for partners, so a
    large group of copies is not paired with itself.  With ``nearest``, each
    takes only so many, those whose sketches differ least.
    """
    placed = (members.join(components, members["a"] == components["node"], "left")
              .select("key", "a", "size", F.coalesce("component", "a").alias("component")))
    shares = placed.groupBy("key", "component").count()
    largest = (shares.groupBy("key").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("top.component").alias("largest")))
    mixed = (placed.join(largest, "key").join(sketches.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size"), "sketch"),
                                              ["a", "size"])
             .select("key", "a", "size", "component", (F.col("component") != F.col("largest")).cast("long").alias("outside"), "sketch"))

    def partners(rows: np.ndarray, held: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, doc, size, component, outside = rows
        seekers = np.flatnonzero(outside)
        step = max(1, SKETCH_PAIRS * 16 // len(doc))
        for start in range(0, len(seekers), step):
            some = seekers[start:start + step]
            fits = ((component[some, None] != component) & (100 * np.minimum(size[some, None], size)
                                                            >= percent * np.maximum(size[some, None], size)))
            i, j = np.nonzero(fits)
            i = some[i]
            differing = differing_bits(held, i, j)
            near = _may_be_similar(differing, size[i], size[j], percent)
            i, j, differing = i[near], j[near], differing[near]
            if nearest is not None and len(i):
                order = np.lexsort((doc[j], differing, i))
                i, j = i[order], j[order]
                first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
                rank = np.arange(len(i)) - np.repeat(first, np.diff(np.r_[first, len(i)]))
                i, j = i[rank < nearest], j[rank < nearest]
            yield np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "a", "size", "component", "outside"]
        parts, held, key = [], [], None

        def emit() -> Iterator[pa.RecordBatch]:
            for a, b in partners(np.concatenate(parts, axis=1), held):
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            rows, sketches_ = np.array([batch.column(n).to_numpy() for n in names]), batch.column("sketch").to_pylist()
            first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if batch.num_rows else []
            for start, end in zip(first, np.r_[first[1:], batch.num_rows].astype(int)):
                if parts and rows[0, start] != key:
                    yield from emit()
                    parts, held = [], []
                key = rows[0, start]
                parts.append(rows[:, start:end])
                held += sketches_[start:end]
        if parts:
            yield from emit()

    return mixed.repartition("key").sortWithinPartitions("key").mapInArrow(pair, "a long, b long").where("a != b").distinct()


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link if their sets of five-word shingles share ``percent``
    of their union.  The component is the smallest doc_id reachable over
    links, the document's own included.  Null and empty texts have no
    shingles and no links.  Ids must be unique; repeated rows of one id are
    each returned with the component that any of them belongs to.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = StoredTable(_signatures(docs, _plan(docs, percent)), "signatures")
    small = signed.rows.select("doc_id", "n_shingles", "digest")
    classes = (small.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    copies = (small.where("n_shingles > 0").join(classes.where("n > 1"), "digest").where("doc_id != first")
              .select("doc_id", "first"))
    copies = StoredTable(copies, "copies")
    entries = (among(signed.rows.where("doc_id is not null"), "doc_id", copies.rows.select("doc_id"), inside=False)
               .select("doc_id", F.col("n_shingles").alias("size"), F.inline(F.arrays_zip("keys", "parts")).alias("key", "parts"))
               .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")))
    lists = StoredTable(_pair_lists(entries, percent), "pairs")
    sketches = signed.rows.where("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "sketch")
    pairs = StoredTable(_plausible(lists.rows.where("b is not null and a != b").select("a", "b").distinct(), sketches, percent),
                        "pairs")
    links = _similar(docs, pairs.rows, percent)
    found = links.union(copies.rows.toDF("a", "b"))
    components = connected_components(found)
    members = lists.rows.where("b is null").select("key", "a", "size").distinct()
    tested = pairs.rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    # Most groups close over the nearest members, which leaves few pairs for the second search.
    for nearest in (NEAREST, None):
        rest = StoredTable(_open_pairs(members, components, sketches, percent, nearest).join(tested, ["a", "b"], "left_anti"),
                           "pairs")
        if not rest.rows.isEmpty():
            more = _similar(docs, rest.rows, percent)
            components = connected_components(components.toDF("a", "b").union(more))
        rest.drop()
    pairs.drop()
    lists.drop()
    result = stored(small.join(components, small["doc_id"] == components["node"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "similar")
    signed.drop()
    copies.drop()
    return result


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Ids may repeat or be null; a null id comes last.  Texts without words
    have no near duplicates, so of these only rows that repeat an id with the
    same text are dropped.
    """
    # Row numbers are written down, as they could differ if they were computed again.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("content"),
                                  F.struct(*(docs[c] for c in docs.columns)).alias("document")), "numbered")
    groups = similar_documents(numbered.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")), percent)
    worded = F.col("n_shingles") > 0
    first = (numbered.select("row", "content", F.col("document.doc_id").alias("id"))
             .join(groups.withColumnRenamed("doc_id", "row"), "row")
             .groupBy(worded, F.when(worded, F.col("component_id")).otherwise(F.col("content")))
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row"))
    return among(numbered, "row", first).select("document.*")
