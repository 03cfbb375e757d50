"""Weather stage: from two gridded deliveries to the daily per-cell feature panel.

Plan shape: both scans are cut to the period by a pushed-down filter and
unioned; NaN becomes NULL; the rows are then shuffled once, by cell; there
exact repeats collapse in a ``distinct``, and one sort by (cell, DATE) serves
both the count of versions per cell-day (which quarantines conflicting
cell-days) and every rolling feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.functions.calendar import date_parts_int, season_encoding
from braise.functions.text import nan_to_null
from braise.operators import windows as W
from braise.operators.filters import filter_date_range
from braise.plans.defaults import CELL, PANEL_COLUMNS, PERIOD_END, PERIOD_START
from braise.runtime import written
from braise.sources.readers import read_raw
from braise.sources.schemas import WEATHER_KEYS, WEATHER_MEASURES
from braise.sources.sinks import sink_csv, sink_parquet

WEATHER_COLUMNS = WEATHER_KEYS + WEATHER_MEASURES


def read_weather(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The historical and recent deliveries, read with the declared schema."""
    return read_raw(spark, root, "weather_hist"), read_raw(spark, root, "weather_recent")


def extract_period(hist: DataFrame, recent: DataFrame, start: int = PERIOD_START, end: int = PERIOD_END) -> DataFrame:
    """Append both deliveries cut to ``start..end``; repeats are kept as delivered."""
    return (filter_date_range(hist.select(*WEATHER_COLUMNS), "DATE", start, end)
            .unionByName(filter_date_range(recent.select(*WEATHER_COLUMNS), "DATE", start, end)))


def _versioned_cell_days(hist: DataFrame, recent: DataFrame, start: int, end: int) -> DataFrame:
    rows = extract_period(hist, recent, start, end)
    rows = rows.select(*WEATHER_KEYS, *[nan_to_null(c).alias(c) for c in WEATHER_MEASURES])
    rows = rows.repartition(*CELL).distinct()
    per_day = Window.partitionBy(*CELL, "DATE")
    return rows.withColumn("__versions", F.count(F.lit(1)).over(per_day))


def quarantined_cell_days(hist: DataFrame, recent: DataFrame, start: int = PERIOD_START,
                          end: int = PERIOD_END) -> DataFrame:
    """Every distinct version of the cell-days delivered with differing values."""
    v = _versioned_cell_days(hist, recent, start, end)
    return v.where(F.col("__versions") > 1).withColumnRenamed("__versions", "versions")


def feature_panel(hist: DataFrame, recent: DataFrame, start: int = PERIOD_START, end: int = PERIOD_END) -> DataFrame:
    """The 35-column daily panel: one row per cell-day in the period that is not quarantined."""
    rows = _versioned_cell_days(hist, recent, start, end).where(F.col("__versions") == 1).drop("__versions")
    k, o = CELL, "DATE"
    feats = {
        "PLUIE_7J": W.rolling_sum("PRELIQ", k, o, 7),
        "PLUIE_30J": W.rolling_sum("PRELIQ", k, o, 30),
        "T_MOY_7J": W.rolling_mean("T", k, o, 7),
        "T_MAX_7J": W.rolling_max("T", k, o, 7),
        "HU_MOY_7J": W.rolling_mean("HU", k, o, 7),
        "FF_MAX_7J": W.rolling_max("FF", k, o, 7),
        "ETP_7J": W.rolling_sum("ETP", k, o, 7),
        "BILAN_HYDRO_7J": W.rolling_sum("PE", k, o, 7),
        "SWI_DIFF_7J": W.lag_difference("SWI", k, o, 7),
        "JOURS_SANS_PLUIE_30J": W.rolling_dry_days("PRELIQ", k, o, 30),
    }
    out = W.add_window_features(rows, feats)
    out = date_parts_int(out, "DATE")
    out = out.withColumns({"MOIS_NUM": F.col("MOIS"), "YEAR_KEY": (F.col("ANNEE") * 1000).cast("int")})
    out = season_encoding(out)
    return out.select(*PANEL_COLUMNS)


def panel_cells(panel: DataFrame) -> DataFrame:
    """Distinct cells of a panel; unused window columns are pruned from the plan."""
    return panel.select(*CELL).distinct()


def delivered_panel_cells(hist: DataFrame, recent: DataFrame, start: int = PERIOD_START,
                          end: int = PERIOD_END) -> DataFrame:
    """The cells of :func:`feature_panel`, without building the panel.

    A cell is in the panel when one of its cell-days in the period was
    delivered in a single version.  That holds for every cell-day with a
    single row, so rows are counted first, and measures are compared only in
    cells without such a day.
    """
    rows = extract_period(hist, recent, start, end)
    counted = rows.groupBy(*WEATHER_KEYS).count().groupBy(*CELL).agg(F.min("count").alias("least"))
    counted = written(counted, "cells")
    repeated = rows.join(counted.where("least > 1").select(*CELL), CELL)
    return counted.where("least = 1").select(*CELL).unionByName(_single_version_cells(repeated))


def _single_version_cells(rows: DataFrame) -> DataFrame:
    """Cells with a day on which every measure is missing in all rows (NaN counts as missing) or has one value in all.

    These are plain counts and extremes, which need no sort and combine before the shuffle.
    """
    rows = rows.select(*WEATHER_KEYS, *(nan_to_null(c).alias(c) for c in WEATHER_MEASURES))
    extremes = [f(c).alias(f"{c}_{f.__name__}") for c in WEATHER_MEASURES for f in (F.count, F.min, F.max)]
    one_version = F.lit(True)
    for c in WEATHER_MEASURES:
        present = (F.col(f"{c}_count") == F.col("rows")) & (F.col(f"{c}_min") == F.col(f"{c}_max"))
        one_version &= (F.col(f"{c}_count") == 0) | present
    per_day = rows.groupBy(*WEATHER_KEYS).agg(F.count(F.lit(1)).alias("rows"), *extremes)
    return per_day.where(one_version).select(*CELL).distinct()


def rows_per_year(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Rows per year in each delivery and in total, repeats included."""
    h = hist.select((F.col("DATE") / 10000).cast("int").alias("year"), F.lit(1).alias("h"), F.lit(0).alias("r"))
    r = recent.select((F.col("DATE") / 10000).cast("int").alias("year"), F.lit(0).alias("h"), F.lit(1).alias("r"))
    return (h.unionByName(r).groupBy("year")
            .agg(F.sum("h").cast("long").alias("hist_rows"), F.sum("r").cast("long").alias("recent_rows"))
            .withColumn("rows", F.col("hist_rows") + F.col("recent_rows")))


def duplicate_audit(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Cell-days delivered more than once, with the number of distinct versions.

    Versions compare all 18 columns with NULL equal to NULL and NaN equal to
    NaN (Spark's grouping already treats both that way).
    """
    rows = hist.select(*WEATHER_COLUMNS).unionByName(recent.select(*WEATHER_COLUMNS))
    versions = rows.groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*WEATHER_KEYS)
            .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("distinct_versions") > 1))


def gap_report(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Runs of missing calendar days between consecutive present days of each cell."""
    days = (hist.select(*WEATHER_KEYS).unionByName(recent.select(*WEATHER_KEYS)).distinct()
            .withColumn("__d", F.to_date(F.col("DATE").cast("string"), "yyyyMMdd")))
    w = Window.partitionBy(*CELL).orderBy("__d")
    nxt = days.withColumn("__next", F.lead("__d").over(w))
    gaps = nxt.where(F.datediff("__next", "__d") > 1)
    start = F.date_add("__d", 1)
    end = F.date_sub("__next", 1)

    def as_int(c):
        return F.date_format(c, "yyyyMMdd").cast("int")

    return gaps.select(*CELL, as_int(start).alias("gap_start"), as_int(end).alias("gap_end"),
                       (F.datediff("__next", "__d") - 1).cast("int").alias("missing_days"))


# --- jobs over a folder of raw tables ---------------------------------------------------------


def weather_period_extract(spark: SparkSession, root: str) -> DataFrame:
    """Both deliveries cut to 2015-2024 and appended, as the first hand-off."""
    hist, recent = read_weather(spark, root)
    return extract_period(hist, recent)


def weather_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-cell weather features for 2015-2024."""
    return feature_panel(*read_weather(spark, root))


def weather_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Cell-days of 2015-2024 delivered with conflicting values: every distinct version, kept out of the panel."""
    return quarantined_cell_days(*read_weather(spark, root)).select(
        *WEATHER_COLUMNS, F.col("versions").cast("long").alias("versions"))


def weather_rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    return rows_per_year(*read_weather(spark, root))


def weather_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_audit(*read_weather(spark, root))


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return gap_report(*read_weather(spark, root))


def write_period_extract(spark: SparkSession, root: str, out: str) -> dict:
    """Write the period extract as ';' text and report row counts in total and per year."""
    extract = weather_period_extract(spark, root)
    folder = sink_csv(extract, out)
    written = spark.read.csv(folder, header=True, sep=";", inferSchema=False)
    per_year = (written.groupBy((F.col("DATE").cast("int") / 10000).cast("int").alias("year"))
                .count().orderBy("year").collect())
    return {"path": folder, "rows": sum(r["count"] for r in per_year),
            "rows_per_year": {r["year"]: r["count"] for r in per_year}}


def write_feature_panel(spark: SparkSession, root: str, out: str, quarantine_out: str) -> dict:
    """Write the panel and the quarantined cell-days as Parquet; a rerun writes the same rows."""
    hist, recent = read_weather(spark, root)
    q = sink_parquet(quarantined_cell_days(hist, recent), quarantine_out)
    p = sink_parquet(feature_panel(hist, recent), out, partition_by=["ANNEE"])
    return {"panel": p, "quarantine": q}
