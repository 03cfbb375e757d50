"""Manifests against a tree built level by level, for one block and for several."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from braise.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _climb(levels, at, digest):
    """The siblings of a node on its way up, and the top that ``digest`` in its place leads to."""
    siblings = []
    for level in levels[:-1]:
        run = level[at - at % 8:at - at % 8 + 8]
        siblings += run[:at % 8] + run[at % 8 + 1:]
        digest, at = _hash(*run[:at % 8], digest, *run[at % 8 + 1:]), at // 8
    return siblings, digest


@pytest.mark.parametrize("block_levels", [manifest.BLOCK_LEVELS, 1])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** block_levels)
    langs = ["en"] * 600 + ["fr"] * 8 + ["é"] * 9 + [None] * 3 + ["zz"] + [f"l{i}" for i in range(7)]
    texts = {i: None if i % 50 == 0 else "" if i % 31 == 0 else f"Text {i} " * (i % 4) + "É" for i in range(len(langs))}
    texts[5] = "Long " * 200_000
    rows = [(i, texts[i], lang) for i, lang in enumerate(langs)]
    trees = {}
    for i, text, lang in rows:
        trees.setdefault("" if lang is None else "=" + lang, []).append((i, _hash(_field(i), _field(text), _field(lang))))
    order = sorted(trees, key=str.encode)
    built = {t: _levels([leaf for _, leaf in trees[t]]) for t in order}
    top = _levels([built[t][-1][0] for t in order])
    expected = {}
    for place, t in enumerate(order):
        for at, (i, leaf) in enumerate(trees[t]):
            changed = texts[i].replace("T", "t") if texts[i] and zlib.crc32(str(i).encode()) % 3 == 0 else texts[i]
            claimed = _hash(_field(i), _field(changed), _field(langs[i]))
            below, subroot = _climb(built[t], at, claimed)
            above, root = _climb(top, place, subroot)
            expected[i] = (leaf, built[t][-1][0], top[-1][0], _hash(*below, *above), root, claimed == leaf)

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    fields = F.col("doc_id"), F.col("text"), F.col("lang")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", "T", "t")).otherwise(F.col("text"))
    found = manifest.prove_rows(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", manifest.row_digest(*fields).alias("leaf"),
        manifest.row_digest(fields[0], changed, fields[2]).alias("claimed"), F.lit(1).alias("root"))).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_manifest_of_repeated_rows_and_of_none(spark):
    leaf = "a" * 64
    schema = "tree string, doc_id long, leaf string, claimed string"
    one = manifest.prove_rows(spark.createDataFrame([("", None, leaf, leaf)], schema)).collect()
    assert [(r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in one] == [(leaf, leaf, _hash(), True)]
    twice = manifest.prove_rows(spark.createDataFrame([("", 1, leaf, leaf)] * 2, schema)).collect()
    assert [(r["root"], r["proof_sha256"]) for r in twice] == [(_hash(leaf, leaf), _hash(leaf))] * 2
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0
