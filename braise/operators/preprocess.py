"""Feature preprocessing fitted on one frame and applied to another.

Every step learns a few constants per column with distributed aggregates
(means, deviations, exact medians by selection, category counts) and
applies them as column expressions.  Only the constants reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from braise.operators.quantiles import exact_medians

# Above this many categories in one column, encodings are applied with a join
# instead of an inline lookup map.
INLINE_CATEGORIES = 50_000


def median_values(fit_on: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the exact median of the non-NULL values (0 when all are NULL) and the NULL count."""
    meds = exact_medians(fit_on, cols)
    missing = fit_on.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    rows = [(c, float(meds[c][0]) if meds[c][0] is not None else 0.0, int(missing[c])) for c in cols]
    return fit_on.sparkSession.createDataFrame(rows, "feature string, median double, missing_rows long")


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Fill missing numbers with the column median learned on ``fit_on`` (0 for an all-missing column)."""
    meds = exact_medians(fit_on, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(meds[c][0] if meds[c][0] is not None else 0.0))
                           for c in cols})


def mode_values(fit_on: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the most frequent non-NULL value (ties to the smallest) and its count.

    Counts are one distributed aggregation over (column, value); the winner
    per column is a second small aggregation, so no column's values are
    gathered in one place.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (fit_on.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency")))
    top = counts.groupBy("feature").agg(F.max("frequency").alias("frequency"))
    best = (counts.join(top, ["feature", "frequency"])
            .groupBy("feature").agg(F.min("value").alias("mode"), F.first("frequency").alias("frequency")))
    names = fit_on.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return (names.join(best, "feature", "left")
            .select("feature", "mode", F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency")))


def impute_mode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    modes = {r["feature"]: r["mode"] for r in mode_values(fit_on, cols).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols})


def standardization_values(fit_on: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: mean and population deviation of the non-NULL values (a deviation of 0 becomes 1)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s"), F.count(x).alias(f"{c}__n")]
    wide = fit_on.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__m`, `{c}__s`, `{c}__n`" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {parts}) as (feature, mean, scale, count)")
    return long.withColumn("scale", F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame, prefix: str = "") -> DataFrame:
    """(x - mean) / scale with constants learned on ``fit_on``."""
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in standardization_values(fit_on, cols).collect()}
    return df.withColumns({
        f"{prefix}{c}": (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in cols})


def fill_scaled(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Fill gaps of scaled columns with their median on ``fit_on``, or 0 when it is all missing."""
    meds = exact_medians(fit_on, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(meds[c][0] if meds[c][0] is not None else 0.0))
                           for c in cols})


def category_codes(fit_on: DataFrame, cols: Sequence[str], include_null: bool = False) -> DataFrame:
    """Per column and distinct value: its code 0..k-1 in sorted order (code point order).

    With ``include_null``, a NULL seen in ``fit_on`` takes the last code.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in cols])
    values = fit_on.select(F.explode(pairs).alias("p")).select("p.*")
    if not include_null:
        values = values.where(F.col("category").isNotNull())
    distinct = values.distinct()
    w = Window.partitionBy("feature").orderBy(F.col("category").asc_nulls_last())
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _lookup(df: DataFrame, col: str, mapping: list[tuple], out: str, default) -> DataFrame:
    """Map ``col`` through (value, code) pairs; values not listed get ``default``."""
    non_null = [(v, k) for v, k in mapping if v is not None]
    null_code = next((k for v, k in mapping if v is None), None)
    if len(non_null) <= INLINE_CATEGORIES:
        if non_null:
            m = F.create_map(*[x for v, k in non_null for x in (F.lit(v), F.lit(k))])
            hit = F.try_element_at(m, F.col(col).cast("string"))
        else:
            hit = F.lit(None).cast("int")
        null_value = F.lit(null_code if null_code is not None else default)
        return df.withColumn(out, F.when(F.col(col).isNull(), null_value)
                             .otherwise(F.coalesce(hit, F.lit(default))).cast("int"))
    spark = df.sparkSession
    table = spark.createDataFrame(non_null, "__v string, __code int")
    joined = df.join(table, F.col(col).cast("string") == F.col("__v"), "left")
    null_value = F.lit(null_code if null_code is not None else default)
    return joined.withColumn(out, F.when(F.col(col).isNull(), null_value)
                             .otherwise(F.coalesce("__code", F.lit(default))).cast("int")).drop("__v", "__code")


def ordinal_encode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Replace each category by its sorted code learned on ``fit_on``; unseen and NULL become -1."""
    codes = category_codes(fit_on, cols).collect()
    out = df
    for c in cols:
        mapping = [(r["category"], r["code"]) for r in codes if r["feature"] == c]
        out = _lookup(out, c, mapping, c, -1)
    return out


def one_hot_encode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> tuple[DataFrame, list[str]]:
    """One indicator column per category seen in ``fit_on`` (NULL its own, last); unseen gives all zeros."""
    codes = category_codes(fit_on, cols, include_null=True).collect()
    out, names = df, []
    for c in cols:
        mapping = sorted([(r["category"], r["code"]) for r in codes if r["feature"] == c], key=lambda t: t[1])
        idx = f"__{c}_slot"
        out = _lookup(out, c, mapping, idx, -1)
        for v, k in mapping:
            name = f"{c}={'NULL' if v is None else v}"
            out = out.withColumn(name, (F.col(idx) == F.lit(k)).cast("double"))
            names.append(name)
        out = out.drop(idx)
    return out, names
