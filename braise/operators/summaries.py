"""Small table-level operators: unions, distinct keys, value counts, missing-value counts and previews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """Append tables; by name (columns matched by name) or by position.  Repeats are kept."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return reduce((lambda a, b: a.unionByName(b)) if by_name else (lambda a, b: a.union(b)), dfs)


def distinct_cells(df: DataFrame, keys: Sequence[str] = ("LAMBX", "LAMBY")) -> DataFrame:
    """Distinct key combinations; the de-duplication combines rows on the map side first."""
    return df.select(*keys).distinct()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value of ``col``, NULL included as its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def missing_report(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, rows missing any of ``cols`` (NULL, or NaN for floating columns), and their share."""
    missing = F.lit(False)
    for c in cols:
        floating = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        missing = missing | F.col(c).isNull() | (F.isnan(F.col(c)) if floating else F.lit(False))
    out = (df.groupBy(*by) if by else df.groupBy()).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"))
    return out.withColumn("share", F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")))


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n that keeps ``n`` rows per task before merging)."""
    return (df.orderBy(*order) if order else df).limit(n)
