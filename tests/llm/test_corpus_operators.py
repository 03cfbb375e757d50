"""Corpus operators against brute force, round trips and small rows with nulls, repeats and clashing columns."""

import hashlib
import itertools
import random
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken

from braise.llm import (byte_pairs, fingerprints, jaccard_join, packing, quality_rules, repeated_text, token_counts, toxicity,
                        training_order, warc)
from braise.llm.components import connected_components
from braise.llm.frequent_keys import with_value
from braise.llm.id_sets import among
from braise.llm.suffix_arrays import suffix_array
from braise.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary

DOCS = "doc_id long, text string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near and exact copies, a shared passage, a periodic text and odd rows."""
    rng = random.Random(5)
    base = _words(rng, 120)
    near = [base.replace(w, "zz", 1) for w in base.split()[10:100:30]]
    passage = _words(rng, 60)
    shared = [f"{_words(rng, 30)} {passage} {_words(rng, 30)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "one two", "one two", "ä" * 150, "ha " * 200, "Ünï çødé 🙂 don't  stop\n\n", "x" * 3000]
    return [base, base, *near, *shared, *odd, *(_words(rng, rng.randint(1, 200)) for _ in range(15))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3).persist()


def _shingles(text):
    words = (text or "").lower().encode().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), 256).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for r in group:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert len({r["sequence_id"] for r in rows}) <= 1.2 * sum(r["length"] for r in rows) / 256 + 1


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_sketches_never_differ_in_more_bits_than_their_sets_in_shingles():
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 5, 30, 31, 33, 400, 500, 5000):
        values = np.unique(rng.integers(-2**63, 2**63 - 1, size))
        sets += [values, values[size // 10:], np.union1d(values[size // 3:], rng.integers(-2**63, 2**63 - 1, size // 3))]
    i, j = np.triu_indices(len(sets))
    bits = jaccard_join.differing_bits([jaccard_join.sketch(values) for values in sets], i, j)
    shingles = np.array([len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j)])
    assert (bits <= shingles).all()
    assert (bits[i == j] == 0).all()
    sizes = np.array([len(values) for values in sets])
    total = sizes[i] + sizes[j]
    different = (np.minimum(sizes[i], sizes[j]) >= 0.8 * np.maximum(sizes[i], sizes[j])) & (4 * shingles >= total) & (total > 50)
    assert different.any() and (9 * bits > total)[different].all()


def test_shingles_spread_thinly_over_many_tasks_are_known_as_frequent(spark):
    rng = random.Random(8)
    texts = [f"{_words(rng, 9)} the same five words here" for _ in range(48)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(12)
    common = jaccard_join.shingle_set("the same five words here")
    assert np.isin(common, jaccard_join._plan(docs, 80).frequent).all()


def test_near_duplicates_with_a_very_common_template_are_found(spark):
    """Made-up texts: a template in 4,200 pages of their own, and 24 pairs of near copies that consist of it for the most part."""
    rng = random.Random(7)
    template = _words(rng, 89)
    pages = [f"{template} {_words(rng, 60)}" for _ in range(4200)]
    for _ in range(24):
        first = f"{template} {_words(rng, 15)}"
        pages += [first, f"{first} {_words(rng, 8)}"]
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(pages)), DOCS))
    group = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert [group[i] == group[i + 1] for i in range(4200, len(pages), 2)] == [True] * 24


def test_rows_with_null_and_repeated_ids_keep_one_text_each(spark):
    """Made-up texts; each is longer than the strings that count as repeated."""
    rng = random.Random(8)
    a, b, c, d, e = (_words(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (3, e), (5, e), (8, ""), (8, ""), (9, ""), (None, None)]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3))
    expected = {(None, a), (None, b), (7, c), (7, d), (3, e), (8, ""), (9, "")}
    for found, empty in ((kept, None), (repeated_text.without_repeats(kept), "")):
        found = [tuple(r) for r in found.collect()]
        assert len(found) == 8 and set(found) == expected | {(None, empty)}


@pytest.mark.parametrize("known_bitmaps", [100, 0])
def test_rows_are_chosen_by_ids_of_any_size(spark, known_bitmaps):
    values = [None, 0, 1, -1, -32768, -32769, 32768, 32769, 7, 8, 9, 1 << 40, (1 << 63) - 1, -(1 << 63)]
    wanted = [None, 0, -1, -32769, 32768, 8, 1 << 40, (1 << 63) - 1, 55]
    rows = spark.createDataFrame([(v, str(v)) for v in values * 2], "id long, text string")
    ids = spark.createDataFrame([(v,) for v in wanted], "id long")
    for inside in (True, False):
        got = among(rows, "id", ids, known_bitmaps, inside).collect()
        assert sorted(r["text"] for r in got) == sorted(str(v) for v in values * 2 if (v is not None and v in wanted) == inside)


def test_texts_are_not_shuffled_to_drop_near_duplicates(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for more documents than a broadcast takes
    try:
        plan = jaccard_join.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in plan


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert all(found[i] == 0 for i in range(1, 41)) and found[101] == 100


def test_byte_pairs_equal_the_library_and_decode(docs, texts):
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(vocabulary), special_tokens={})
    encoded = byte_pairs.encode_documents(docs, vocabulary)
    rows = encoded.select("doc_id", "ids", byte_pairs.decode_ids(encoded["ids"], vocabulary).alias("bytes")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["bytes"]) == text.encode()
    assert byte_pairs.encode_documents(docs.where("doc_id < 0"), vocabulary).count() == 0


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        symbols = rng.integers(1, 4, rng.integers(0, 40))
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_suffix_array_sorts_a_block_of_several_megabytes():
    symbols = np.random.default_rng(2).integers(1, 3, 3_500_000)
    order = suffix_array(symbols)
    rank = np.zeros(len(symbols) + 1, np.int64)
    rank[order] = np.arange(1, len(symbols) + 1)
    assert len(np.unique(order)) == len(symbols)
    assert (np.diff(symbols[order] * len(rank) + rank[order + 1]) > 0).all()


def test_repeats_around_a_very_common_phrase_are_cut(spark):
    """Made-up texts: one phrase in 14,000 different surroundings, and every hundredth text shares its first half with the next."""
    rng = random.Random(6)
    phrase = "".join(rng.choices("abcdefgh ", k=150))
    sides = [["".join(rng.choices("abcdefgh ", k=100)) for _ in range(2)] for _ in range(14_000)]
    for i in range(0, len(sides), 100):
        sides[i + 1][0] = sides[i][0]
    docs = spark.createDataFrame([(i, a + phrase + b) for i, (a, b) in enumerate(sides)], DOCS)
    found = {r["document"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in repeated_text.remove_repeats(docs).collect()}
    for i in range(0, len(sides), 100):
        same = next(k for k in range(100) if sides[i][1][k] != sides[i + 1][1][k])
        assert found[i] == found[i + 1] == [(0, 250 + same)]
    assert all(spans == [] for i, spans in found.items() if i % 100 > 1)


@pytest.mark.parametrize("file_pieces", [repeated_text.FILE_PIECES, 1])
def test_repeated_text_matches_all_windows(docs, texts, monkeypatch, file_pieces):
    monkeypatch.setattr(repeated_text, "FILE_PIECES", file_pieces)
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, i in ((d, i) for d in range(len(data)) for i in range(len(data[d]) - 199)):
        seen.setdefault(data[d][i:i + 200], []).append((d, i))
    gone = [bytearray(len(d)) for d in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i:i + 200] = b"\1" * 200
    for r in repeated_text.remove_repeats(docs).collect():
        d = r["document"]["doc_id"]
        assert bytes(r["kept"]) == bytes(b for b, g in zip(data[d], gone[d]) if not g)
        assert len(r["spans"]) == len(bytes(gone[d]).replace(b"\0", b" ").split())


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a/", "<p>x</p>"), (2, "http://b/", "<p>x</p>"), (3, None, None), (4, "u v", ""), (5, "http://c/", "é" * 5000)]
    folder = tempfile.mkdtemp(prefix="braise-warc-", dir="/tmp")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), warc.base32_sha1(payload))


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(w if i % 4 else "the" for i, w in enumerate(_words(random.Random(2), 120).split()))
    rows = [(1, prose, 0.5), (2, "# " + prose.replace(" ", " ## "), 0.5), (3, None, 0.5), (4, "a b c a b c\n\nx\nx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, symbol_ratio double")
    found = {r["document"]["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert [found[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (found[4]["n_words"], found[4]["n_repeat_words"], found[4]["n_dup_lines"], found[4]["word_chars"]) == (8, 6, 1, 8)
    assert quality_rules.drop_low_quality(docs).collect() == [docs.first()]


def test_token_counts_fill_and_reuse_the_cache(spark, docs, texts):
    model = read_vocabulary("piece_bpe_32k.model")
    cache = tempfile.mkdtemp(prefix="braise-cache-", dir="/tmp") + "/counts"
    first = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model, cache).collect()}
    stored = spark.read.parquet(cache).count()
    again = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model, cache).collect()}
    pieces = token_counts.sentence_pieces(model)
    assert first == again == {i: len(pieces.encode(t or "")) for i, t in enumerate(texts)}
    assert stored == spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_frequent_and_rare_keys_get_their_values(spark):
    keys = [b"hot"] * 3000 + [b"%d" % i for i in range(1500)] + [b"lost", None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key binary").repartition(4)
    values = spark.createDataFrame([(k, len(k)) for k in {*keys} - {None, b"lost"}] + [(b"unused", 0)], "key binary, size int")
    found = {r["id"]: r["size"] for r in with_value(rows, values, "key", "size").collect()}
    assert found == {i: None if k in (None, b"lost") else len(k) for i, k in enumerate(keys)}


def test_shards_hold_every_token_in_permuted_order(spark, docs, texts):
    n = 1000
    assert sorted(training_order.permuted(np.arange(n), n, 3).tolist()) == list(range(n))
    folder = tempfile.mkdtemp(prefix="braise-shards-", dir="/tmp")
    rows = training_order.write_in_training_order(docs, read_vocabulary("byte_bpe_50k.json"), folder, 3, 64, 8).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    for r in rows:
        with open(r["shard"], "rb") as shard:
            shard.seek(r["position"])
            assert zlib.crc32(shard.read(128)[:2 * r["n_tokens"]]) == r["ids_crc32"]
    assert {d for r in rows for d in r["doc_ids"]} == set(range(len(texts)))


def test_toxicity_separates_held_out_texts(spark):
    """The insults are made-up words."""
    rng = random.Random(3)
    insults = ["blorgface", "snurkhead", "gritwit", "vompling"]
    label = [i % 3 == 0 for i in range(900)]
    texts = [" ".join(rng.choice(insults) if y and rng.random() < 0.1 else w for w in _words(rng, 80).split()) for y in label]
    model = toxicity.fit_toxicity(texts[:600], [int(y) for y in label[:600]], 0.33)
    rows = spark.createDataFrame([*((i, t) for i, t in enumerate(texts) if i >= 600), (-1, None), (-2, "")], DOCS)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == label[i] for i in range(600, 900)]) > 0.95
    assert scores[-1] == scores[-2] < 0.7
    assert toxicity.drop_toxic(rows, model).count() == sum(s < 0.7 for s in scores.values())
    assert toxicity.fit_toxicity(["a"], [0], 0.1).weights == ()


def test_fingerprints_estimate_overlap(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = _shingles(text), _shingles(after)
        assert abs(rows[i]["near_next"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.35


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_join.similar_documents(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert packing.pack_documents(empty, read_vocabulary("byte_bpe_50k.json")).count() == 0
    assert fingerprints.fingerprint_documents(empty).count() == 0
    assert byte_pairs.encode_documents(empty, read_vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_merged_fingerprints_equal_that_of_the_joined_text(spark):
    """Made-up texts in two parts that overlap by four words, so that the whole has no other shingles than the parts."""
    rng = random.Random(9)
    rows = []
    for first, second in ((6, 8), (20, 30), (300, 400), (40, 2000), (1500, 1500)):
        words = _words(rng, first + second).split()
        rows.append((" ".join(words[:first + 4]), " ".join(words[first:]), " ".join(words)))
    rows.append(("", rows[2][0], rows[2][0]))
    found = spark.createDataFrame(rows, "a string, b string, whole string")
    for name in ("a", "b", "whole"):
        found = fingerprints.with_fingerprint(found, found[name], f"of_{name}")
    for r in found.select(fingerprints.merge(found["of_a"], found["of_b"]).alias("merged"), "of_whole").collect():
        assert r["merged"] == r["of_whole"]
