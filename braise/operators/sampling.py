"""Exact, reproducible sampling by key hash.

Rows are ordered by ``xxhash64(seed, keys)`` (compared as unsigned, keys
break ties), and a sample of size ``k`` is the ``k`` smallest rows in that
order.  The order depends only on the keys and the seed, so the chosen rows
do not change with the partitioning.

The cut-off row is found without sorting the table: rows are counted per
hash prefix (at most 65,536 counts per round reach the driver), whole
prefixes below the cut-off are taken, and only the prefix that straddles it
is refined, 16 more bits at a time, until it is small enough to rank.  The
result is a single threshold, so membership is a plain predicate
``(hash, keys) <= threshold`` that needs no join back to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGN_BIT = -(1 << 63)
PREFIX_BITS = 16
RANK_LIMIT = 1_000_000


def order_key(keys: Sequence[str], seed: int) -> Column:
    """Seeded key hash with the sign bit flipped, so signed order is the unsigned hash order."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseXOR(F.lit(SIGN_BIT))


def _order_struct(keys: Sequence[str], seed: int) -> Column:
    return F.struct(order_key(keys, seed).alias("h"), *[F.col(k).alias(k) for k in keys])


def smallest_threshold(df: DataFrame, k: int, keys: Sequence[str], seed: int) -> tuple | None:
    """The ``k``-th smallest ``(hash, keys...)`` of ``df``; None when ``k`` is 0.

    Raises ``ValueError`` when ``df`` has fewer than ``k`` rows.
    """
    if k <= 0:
        return None
    keys = list(keys)
    h = order_key(keys, seed)
    cur = df.select(h.alias("__h"), *keys)
    remaining = k
    # Unsigned bucket of the flipped key: shift the signed key back to unsigned first.
    unsigned = F.col("__h").bitwiseXOR(F.lit(SIGN_BIT))
    shift = 64
    while True:
        shift -= PREFIX_BITS
        bucket = F.shiftrightunsigned(unsigned, shift)
        counts = sorted((r["b"], r["n"]) for r in cur.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
                        .collect())
        total = sum(n for _, n in counts)
        if total < remaining:
            raise ValueError(f"need {remaining} more rows, only {total} available")
        below = 0
        for b, n in counts:
            if below + n >= remaining:
                cut, size = b, n
                break
            below += n
        remaining -= below
        cur = cur.where(bucket == F.lit(cut))
        if size <= RANK_LIMIT or shift <= PREFIX_BITS:
            break
    w = Window.partitionBy(F.shiftrightunsigned(unsigned, shift)).orderBy("__h", *keys)
    row = cur.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == remaining).first()
    return (row["__h"], *[row[c] for c in keys])


def within_threshold(threshold: tuple | None, keys: Sequence[str], seed: int, types: dict) -> Column:
    """Predicate true for rows at or below a threshold from :func:`smallest_threshold`."""
    if threshold is None:
        return F.lit(False)
    lit = F.struct(F.lit(threshold[0]).cast("long").alias("h"),
                   *[F.lit(v).cast(types[c]).alias(c) for c, v in zip(keys, threshold[1:])])
    return _order_struct(keys, seed) <= lit


def undersample(df: DataFrame, label: str, keys: Sequence[str], ratio: int = 20, seed: int = 42) -> DataFrame:
    """Every positive row and exactly ``ratio`` negatives per positive, drawn without replacement.

    Fails when there are fewer negatives than needed.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    by_class = {r[label]: r["n"] for r in counts}
    positives = by_class.get(1, 0)
    need = ratio * positives
    negatives = df.where(F.col(label) == 0)
    if by_class.get(0, 0) < need:
        raise ValueError(f"{need} negatives needed for {positives} positives, only {by_class.get(0, 0)} exist")
    types = {c: df.schema[c].dataType for c in keys}
    thr = smallest_threshold(negatives, need, keys, seed)
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & within_threshold(thr, keys, seed, types)))


def round_half_up(x: float) -> int:
    return int(x + 0.5)


def stratified_flag(df: DataFrame, label: str, keys: Sequence[str], fraction: float = 0.15,
                    seed: int = 42) -> Column:
    """Column true for exactly ``round(fraction * n_c)`` rows of every class ``c``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    types = {c: df.schema[c].dataType for c in keys}
    flag = F.lit(False)
    for r in counts:
        c, n = r[label], r["n"]
        k = round_half_up(fraction * n)
        cls = F.col(label).isNull() if c is None else F.col(label) == F.lit(c)
        thr = smallest_threshold(df.where(cls), k, keys, seed)
        flag = F.when(cls, within_threshold(thr, keys, seed, types)).otherwise(flag)
    return flag


def seeded_shuffle(df: DataFrame, keys: Sequence[str], seed: int = 42, col: str = "shuffle_key") -> DataFrame:
    """Add a reproducible random order key; sort by it where an order is needed."""
    return df.withColumn(col, order_key(keys, seed))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: its size, the balanced weight n / (2 n_c) and the ratio weight."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(0))
    total = F.sum("rows").over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(w)
    return per.select(
        F.col(label), "rows",
        (total / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 0, F.lit(1.0)).otherwise(F.when(pos > 0, neg / pos)).alias("ratio_weight"))


def weight_column(df: DataFrame, label: str, scheme: str = "balanced", col: str = "weight") -> DataFrame:
    """Add per-row class weights; the class counts are one small aggregate."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if scheme == "balanced":
        weights = {c: n / (2.0 * m) for c, m in counts.items()}
    elif scheme == "ratio":
        weights = {0: 1.0, 1: counts.get(0, 0) / counts[1] if counts.get(1) else None}
    else:
        raise ValueError(f"unknown weighting scheme {scheme}")
    expr = F.lit(None).cast("double")
    for c, v in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(expr)
    return df.withColumn(col, expr)
