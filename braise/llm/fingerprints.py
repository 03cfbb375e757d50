"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The size of a fingerprint follows that of its document, so a short document
can be looked for inside a long one, and the fingerprint of joined texts
follows from theirs.  Where the fraction leaves too few hashes, the smallest
ones are kept, so short texts stay comparable.  All steps are built-in
functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.llm.quality_rules import split_words

#: Hashes run from 0 to 2^63; those below this bound are always kept: one in 16.
BOUND = 2**59
#: Texts that keep fewer hashes below the bound keep this many of their smallest, or all.
LEAST = 32
WIDTH = 5
#: Documents that are brought into order together, unless that made more groups than MOST_GROUPS.
ORDER_GROUP = 2048
MOST_GROUPS = 1_000_000


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that holds the sorted hashes kept of ``text``, which must not be null."""
    words, hashes = f"_words_{name}", f"_hashes_{name}"
    last = F.greatest(F.size(words) - WIDTH, F.lit(0))
    shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH))), 1)
    below = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < BOUND)))
    return (docs.withColumn(words, split_words(F.lower(text)))
            .withColumn(hashes, F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), shingle))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn(name, below)
            .withColumn(name, F.when(F.size(name) >= LEAST, F.col(name))
                        .otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST)))
            .drop(words, hashes))


def _complete_to(sketch: Column) -> Column:
    """The hash up to which a fingerprint holds every hash of its document."""
    return F.when(F.size(sketch) < LEAST, F.lit(2**63 - 1)).otherwise(F.greatest(F.array_max(sketch), F.lit(BOUND - 1)))


def _overlap(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both fingerprints and of their intersection, up to where both are complete."""
    end = F.least(_complete_to(a), _complete_to(b))
    within = lambda sketch: F.size(F.filter(sketch, lambda h: h <= end))
    return within(a), within(b), F.size(F.filter(F.array_intersect(a, b), lambda h: h <= end))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two documents have in common; 1 for equal fingerprints."""
    of_a, of_b, both = _overlap(a, b)
    return F.when(a == b, 1.0).when(of_a + of_b == 0, 0.0).otherwise(both / (of_a + of_b - both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second one holds too."""
    of_a, _, both = _overlap(a, b)
    return F.when(a == b, 1.0).when(of_a == 0, 0.0).otherwise(both / of_a)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of the shingles of two documents together, cut by the same rule as theirs."""
    both = F.sort_array(F.array_union(a, b))
    below = F.filter(both, lambda h: h < BOUND)
    return F.when(F.size(below) >= LEAST, below).otherwise(F.slice(both, 1, LEAST))


def as_text(sketch: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` of the document that follows by descending doc_id.

    The first document follows the last.  Null ids come last, and equal ids
    are ordered by a hash of their text.  Documents are ordered in groups of
    neighbouring ids, each with a copy of the row that the next group begins with.
    """
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    together = max(ORDER_GROUP, -(-ends["n"] // MOST_GROUPS))
    width = max(1, -(-(high - low + 2) * together // max(1, ends["n"])))
    placed = (docs.withColumn("_place", F.coalesce("doc_id", F.lit(low - 1)))
              .withColumn("_group", F.floor((F.col("_place") - (low - 1)) / width)))
    heads = placed.groupBy("_group").agg(F.max("_place").alias("_place"))
    # One row for each group of ids: the group that needs this group's first row as its end.
    above = F.lead("_group").over(Window.orderBy("_group"))
    lowest = F.min("_group").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, 0))
    heads = heads.select("_place", F.coalesce(above, lowest).alias("_ends"))
    # At most MOST_GROUPS rows, so every task can hold them and the texts are moved once only.
    groups = (placed.join(F.broadcast(heads), "_place", "left")
              .withColumn("_in", F.explode(F.array_compact(F.array(
                  F.struct(F.lit(0).alias("copy"), F.col("_group").alias("group")),
                  F.when(F.col("_ends").isNotNull(), F.struct(F.lit(1).alias("copy"), F.col("_ends").alias("group"))))))))
    order = Window.partitionBy("_in.group").orderBy("_in.copy", F.desc("_place"), F.xxhash64("text"))
    return (groups.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_in.copy = 0")
            .select(*docs.columns, "next"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next document's are.

    The edited copy has its last third replaced by the beginning of the next
    document by descending doc_id.  A null text is empty.  Texts without
    words have an empty fingerprint, which is like itself only.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_next(with_fingerprint(texts, "text", "sketch"), ["text", "sketch"])
    length = F.char_length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = (ordered.withColumn("edited", F.concat(F.substring("text", F.lit(1), length - replaced),
                                                    F.substring("next.text", F.lit(1), replaced)))
              .select("doc_id", length.cast("long").alias("n_chars"), "edited", "sketch", F.col("next.sketch").alias("next_sketch")))
    return with_fingerprint(edited, "edited", "edited_sketch").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
