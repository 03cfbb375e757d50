"""Merkle manifests: one digest for a whole table, and for every row the proof that ties it to that digest.

Rows of one group (such as a language) form a tree in key order, and the
groups' roots form a tree of their own.  A parent is the SHA-256 of up to
``FANOUT`` children.  While a parent is hashed, the state before each child is
kept.  So a changed child costs a resumed hash over itself and the siblings to
its right, never the whole run.

A tree of any size is built in blocks of ``BLOCK`` neighbours, each of which
fits one task.  The blocks' digests are the nodes of the next, 4,096 times
smaller step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from braise.llm.storage import stored

FANOUT = 8
#: Levels of a tree that one block covers, and the nodes at the bottom of a block.
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS

PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and itself; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class MidstateTree:
    """The levels of digests above ``nodes``, with the hash state before each child of each parent."""

    def __init__(self, nodes: list[str], height: int):
        self.levels, self.states = [[n.encode() for n in nodes]], []
        for _ in range(height):
            parents, states = [], []
            for start in range(0, len(self.levels[-1]), FANOUT):
                state = hashlib.sha256()
                for child in self.levels[-1][start:start + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands left and right of node ``at`` and of each of its ancestors in their runs."""
        for level in self.levels[:-1]:
            start = at - at % FANOUT
            yield b"".join(level[start:at]), b"".join(level[at + 1:start + FANOUT])
            at //= FANOUT

    def fold(self, at: int, replacement: bytes) -> bytes:
        """The top digest if node ``at`` were ``replacement``."""
        for level, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update(replacement)
            state.update(b"".join(level[at + 1:at - at % FANOUT + FANOUT]))
            replacement, at = state.hexdigest().encode(), at // FANOUT
        return replacement


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` by ``order``, counted from 0, and the ``height`` of their block.

    The rows are dealt out by ranges of their keys.  Each range is numbered on
    its own and starts after the rows of the ranges before it, so a tree that
    holds most rows is spread over all tasks.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "manifest")
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("tree", "range").count()
    size = F.sum("count").over(in_tree)
    starts = sizes.select("tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                          sum((size > FANOUT ** k).cast("int") for k in range(BLOCK_LEVELS)).alias("height"))
    within = Window.partitionBy("tree", "range").orderBy(*order)
    return (ranged.join(starts, ["tree", "range"])
            .withColumn("at", F.col("start") + F.row_number().over(within) - 1)
            .drop("range", "start"))


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _block_tops(nodes: DataFrame) -> DataFrame:
    """The top digest of every block of ``nodes`` (tree, at, digest, height)."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = MidstateTree(block["digest"].to_pylist(), block["height"][0].as_py())
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "digest": [tree.levels[-1][0].decode()]})

    return _by_block(nodes).groupBy("tree", "block").applyInArrow(top, "tree string, block long, digest string")


def _node_paths(nodes: DataFrame) -> DataFrame:
    """``root`` and ``path`` (the siblings at every level, from the bottom up) of every node (tree, at, digest, height)."""
    tops = stored(_block_tops(nodes), "manifest")
    above = _block_paths(tops)

    def paths(block: pa.Table, over: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = MidstateTree(block["digest"].to_pylist(), block["height"][0].as_py())
        upper = over["path"][0].as_py()
        found = [[{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] + upper for i in range(len(block))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["tree"], "at": block["at"], "root": over["root"].to_pylist() * len(block),
                         "path": pa.array(found, kind)})

    return (_by_block(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(paths, f"tree string, at long, root string, path {PATH}"))


def _block_paths(tops: DataFrame) -> DataFrame:
    """``root`` and ``path`` of every block, given the blocks' digests."""
    if tops.where("block > 0").isEmpty():
        return tops.select("tree", "block", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    sizes = tops.groupBy("tree").agg(F.max("block").alias("last"))
    height = sum((F.col("last") >= FANOUT ** k).cast("int") for k in range(BLOCK_LEVELS))
    nodes = tops.join(sizes, "tree").select("tree", F.col("block").alias("at"), "digest", height.alias("height"))
    return _node_paths(nodes).withColumnRenamed("at", "block")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check every row's claimed digest against it.

    ``rows`` has ``tree`` (a string that is never null and orders the groups),
    ``doc_id``, ``leaf`` (the row's digest) and ``claimed`` (the digest of what
    is to be checked).  Each row returns with its group's ``subroot``, the
    table's ``root``, the digest of its proof, the ``folded_root`` that its
    claimed digest leads to, and whether this is the root (``verified``).
    Rows of equal id are ordered by their leaf, so repeated rows count each.
    An empty table has no manifest and gives no rows.
    """
    leaves = stored(_ranked(rows.select("tree", "doc_id", "leaf", "claimed"), ["doc_id", "leaf"]), "manifest")
    blocks = stored(_block_paths(stored(_block_tops(leaves.withColumnRenamed("leaf", "digest")), "manifest")), "manifest")
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    groups = stored(_ranked(subroots, ["name"]), "manifest")
    top = _node_paths(groups).join(groups.select("at", "name"), "at")
    above = blocks.join(top.select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("path").alias("top_path")), "tree")
    above = above.select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "top_path").alias("path"))

    def check(block: pa.Table, over: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = MidstateTree(block["leaf"].to_pylist(), block["height"][0].as_py())
        root, upper = over["root"][0].as_py(), [(s["left"].encode(), s["right"].encode()) for s in over["path"][0].as_py()]
        states, rest = [(hashlib.sha256(left), right) for left, right in upper], b"".join(map(b"".join, upper))
        proofs, folded = [], []
        for at, claimed in enumerate(block["claimed"].to_pylist()):
            digest = tree.fold(at, claimed.encode())
            for state, right in states:
                state = state.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
            proofs.append(hashlib.sha256(b"".join(map(b"".join, tree.siblings(at))) + rest).hexdigest())
        return pa.table({"doc_id": block["doc_id"], "leaf": block["leaf"], "subroot": over["subroot"].to_pylist() * len(block),
                         "root": [root] * len(block), "proof_sha256": proofs, "folded_root": folded,
                         "verified": [f == root for f in folded]})

    kind = dict(rows.dtypes)["doc_id"]
    return (_by_block(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"))
