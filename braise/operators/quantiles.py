"""Exact and approximate order statistics of many columns at once.

Exact medians are found by selection, not by gathering a column: while a
column holds more than ``rank_limit`` candidate values, ``percentile_approx``
brackets the wanted rank (its rank error is at most n / accuracy) and one
exact count of the values below the bracket keeps the rank exact; each
round shrinks the candidates by a factor of about accuracy / 4.  Once small
enough, the candidates of all columns are ranked together in a window
partitioned by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
RANK_LIMIT = 2_000_000


def long_format(df: DataFrame, cols: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (feature, value) rows, dropping NULL and NaN values."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    out = df.select(F.explode(pairs).alias("__p")).select(f"__p.{name}", f"__p.{value}")
    return out.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def _bracket(values: DataFrame, col: str, rank: int, n: int) -> tuple[float, float]:
    slack = 2.0 * n / ACCURACY + 1
    lo_p = max(0.0, (rank - slack) / n)
    hi_p = min(1.0, (rank + slack) / n)
    lo, hi = values.agg(F.percentile_approx(col, [lo_p, hi_p], ACCURACY)).first()[0]
    return lo, hi


def kth_values(df: DataFrame, cols: Sequence[str], ranks: dict[str, list[int]], counts: dict[str, int],
               rank_limit: int = RANK_LIMIT) -> dict[tuple[str, int], float]:
    """Exact ``k``-th smallest non-NULL value (1-based) of each column for the listed ranks.

    ``counts`` holds the number of non-NULL values of each column.
    """
    found: dict[tuple[str, int], float] = {}
    small: list[tuple[str, int, object, int]] = []  # column, rank, candidate filter, values below it
    for c in cols:
        base = df.select(F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
        for k in ranks.get(c, []):
            cond, below = None, 0
            cand = base
            n = counts[c]
            settled = False
            while n > rank_limit:
                lo, hi = _bracket(cand, "v", k - below, n)
                if lo == hi:
                    found[(c, k)] = lo
                    settled = True
                    break
                step = (F.col("v") > lo) & (F.col("v") < hi)
                stats = cand.agg(F.count_if(F.col("v") < lo).alias("lt"), F.count_if(F.col("v") == lo).alias("lo"),
                                 F.count_if(step).alias("mid")).first()
                below += stats["lt"] + stats["lo"]
                # The ends are settled here, so what is left always shrinks, however often they repeat.
                if k <= below or k > below + stats["mid"]:
                    found[(c, k)] = lo if k <= below else hi
                    settled = True
                    break
                cond = step if cond is None else cond & step
                cand = base.where(cond)
                n = stats["mid"]
            if not settled:
                small.append((c, k, cond, below))
    if not small:
        return found
    # Columns ranked whole share one scan: unpivot, rank per column, keep the wanted ranks.
    whole = [(c, k) for c, k, cond, below in small if below == 0 and cond is None]
    if whole:
        wanted = {}
        for c, k in whole:
            wanted.setdefault(c, []).append(k)
        lookup = F.create_map(*[x for c, ks in wanted.items() for x in (F.lit(c), F.array(*[F.lit(k) for k in ks]))])
        ranked = long_format(df, list(wanted), "feature", "v").withColumn(
            "__r", F.row_number().over(Window.partitionBy("feature").orderBy("v")))
        for r in ranked.where(F.array_contains(F.element_at(lookup, F.col("feature")), F.col("__r"))).collect():
            found[(r["feature"], r["__r"])] = r["v"]
    parts = []
    for c, k, cond, below in small:
        if cond is None:
            continue
        part = (df.select(F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
                .where(cond).select(F.lit(c).alias("feature"), F.lit(k - below).alias("want"),
                                    F.lit(k).alias("k"), "v"))
        parts.append(part)
    if not parts:
        return found
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    w = Window.partitionBy("feature", "k").orderBy("v")
    picked = (allc.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == F.col("want"))
              .select("feature", "k", "v").collect())
    for r in picked:
        found[(r["feature"], r["k"])] = r["v"]
    return found


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, int]]:
    """Median of the non-NULL values of each column (mean of the two middle ones), with the count."""
    counts_row = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).alias(c)
                          for c in cols]).first()
    ranks = {}
    for c in cols:
        n = counts_row[c]
        if n:
            ranks[c] = sorted({(n + 1) // 2, n // 2 + 1})
    vals = kth_values(df, cols, ranks, {c: counts_row[c] for c in cols})
    out = {}
    for c in cols:
        n = counts_row[c]
        if not n:
            out[c] = (None, 0)
        elif n % 2:
            out[c] = (vals[(c, (n + 1) // 2)], n)
        else:
            out[c] = ((vals[(c, n // 2)] + vals[(c, n // 2 + 1)]) / 2.0, n)
    return out


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY,
                     by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles per column (and group) from mergeable sketches.

    The rank error is at most n / ``accuracy``; each group keeps a sketch of
    bounded size, so the cost does not grow with the number of rows per group.
    """
    aggs = [F.percentile_approx(F.col(c), list(probs), accuracy).alias(c) for c in cols]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    qs = F.array(*[F.lit(float(p)) for p in probs])
    zipped = F.arrays_zip(qs.alias("q"), *[F.coalesce(F.col(c), F.array_repeat(F.lit(None).cast("double"),
                                                                                 len(probs))).alias(c)
                                           for c in cols])
    return grouped.select(*by, F.explode(zipped).alias("__z")).select(*by, "__z.*")
