"""Token counts of texts, kept in a cache that is keyed by digests of the content and of the tokenizer.

A text is encoded once per tokenizer version, however many documents hold it
and however often the corpus is counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.llm.frequent_keys import with_value
from braise.llm.storage import exists, new_folder
from braise.llm.vocabularies import read_vocabulary, sentence_pieces

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
#: Texts encoded at a time, which bounds the ids that a worker holds.
ENCODE_ROWS = 64


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts stored for one tokenizer version; runs that appended the same text at once count as one."""
    if exists(spark, cache):
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    else:
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: bytes, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, by a sentencepiece ``model``.

    Texts whose content is not in the ``cache`` folder yet are encoded once
    each and appended to it.  A null text counts as empty, with no tokens.
    Repeated rows each get their own result row; other columns are ignored.
    """
    spark, tokenizer = docs.sparkSession, hashlib.sha256(model).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentence_pieces(model)
        for batch in batches:
            counts: list[int] = []
            for start in range(0, batch.num_rows, ENCODE_ROWS):
                counts += map(len, pieces.encode(batch.column("text").slice(start, ENCODE_ROWS).to_pylist(), num_threads=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokenizer] * len(counts)), batch.column("content"), pa.array(counts, pa.int64())],
                names=["tokenizer", "content", "n_tokens"])

    misses = (keyed.groupBy("content").agg(F.first("text").alias("text"))
              .join(_cached(spark, cache, tokenizer), "content", "left_anti"))
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    sizes = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return with_value(sizes, _cached(spark, cache, tokenizer), "content", "n_tokens").drop("content")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    Each call starts a cache of its own in the shared folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, read_vocabulary("piece_bpe_32k.model"), new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
