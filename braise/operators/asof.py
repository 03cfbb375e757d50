"""As-of (backward) join and the key-by-year spine it fills.

Spark has no as-of join in the DataFrame API.  Here the right side, already
reduced to one row per key and time, is packed into a struct and unioned
with the left rows.  Within each key, rows are ordered by time with right
rows before left rows of the same time, and every left row takes the last
non-NULL struct seen so far.  This is one shuffle by key and one sort, and
it never multiplies rows the way a range join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_spine(df: DataFrame, keys: Sequence[str], first: int, last: int, year_col: str = "ANNEE") -> DataFrame:
    """Every distinct key of ``df`` crossed with the years ``first..last``.

    The years are generated per key with ``explode(sequence())``, which needs
    no join.
    """
    located = F.lit(True)
    for k in keys:
        located = located & F.col(k).isNotNull()
    return (df.select(*keys).where(located)
            .distinct()
            .withColumn(year_col, F.explode(F.sequence(F.lit(first), F.lit(last)))))


def asof_backward(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
                  payload: Sequence[str], struct_col: str = "__asof") -> DataFrame:
    """Attach to each left row the payload of the latest right row with time <= the left time.

    ``right`` must hold at most one row per ``by`` key and ``right_on`` time.
    Left rows without an earlier right row get NULL payload columns.  The
    payload is carried as one struct, so values of two right rows never mix.
    """
    by = list(by)
    lt = left.select(*left.columns, F.col(left_on).alias("__t"), F.lit(1).alias("__side"))
    rt = right.select(*by, F.col(right_on).alias("__t"), F.lit(0).alias("__side"),
                      F.struct(*[F.col(c) for c in payload]).alias(struct_col))
    lt = lt.withColumn(struct_col, F.lit(None).cast(rt.schema[struct_col].dataType))
    # Left columns not on the right side are NULL on right rows.
    for c in left.columns:
        if c not in by:
            rt = rt.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    rt = rt.select(*lt.columns)
    both = lt.unionByName(rt)
    w = (Window.partitionBy(*by).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.withColumn(struct_col, F.last(struct_col, ignorenulls=True).over(w))
    out = filled.where(F.col("__side") == 1).drop("__t", "__side")
    return out.select(*left.columns, *[F.col(f"{struct_col}.{c}").alias(c) for c in payload])
