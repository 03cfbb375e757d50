"""Byte-pair encoding by priority queue against the library that the tokenizer file belongs to."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from braise.llm import merge_queue
from braise.llm.vocabularies import read_vocabulary

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


def test_every_character_is_split_as_by_the_library(library):
    queue = merge_queue.MergeQueue(read_vocabulary(FILE))
    for code in (*range(0x3100), *range(0xA000, 0xAC00), *range(0x1F300, 0x1F700)):
        text = "a{0}b{0}{0} 1{0}  {0}".format(chr(code))
        assert np.frombuffer(queue.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_round_trip_equals_the_library(spark, library):
    texts = [None, "", " ", "  \n\n x\n ", "don't  stop, it's 12345", "<|endoftext|> a<|endoftext|><|endoftext|>", "Ünï çødé 🙂\r\n\x1c\x85",
             "same", "same", "abcdefgh" * 40_000, "x" * 5000, "　 。" * 9]
    tokenizer = read_vocabulary(FILE)
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary").repartition(3)
    encoded = merge_queue.encode_documents(docs, tokenizer)
    rows = {r["doc_id"]: r for r in encoded.withColumn("text", merge_queue.decode_ids(F.col("ids"), tokenizer)).collect()}
    again = {r["doc_id"]: r["text"] for r in merge_queue.encode_documents(docs, tokenizer, decoded=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["text"] == again[i] == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert merge_queue.encode_documents(docs.limit(0), tokenizer).count() == 0


def test_broken_characters_are_replaced_as_by_the_library(library):
    ids = library.encode("🙂é", add_special_tokens=False).ids
    queue = merge_queue.MergeQueue(read_vocabulary(FILE))
    for part in (ids[:1], ids[1:], ids[:-1], ids[::-1]):
        assert queue.decode(np.array(part, "<u4").tobytes()) == library.decode(part, skip_special_tokens=False)
