"""The modelling table: one row per weather cell-day with yearly vegetation and a 0/1 fire label.

Plan shape: the vegetation and the labels are gathered to one row per cell,
with an entry for each year and each fire day.  So both join the panel on the
cell alone, by which the panel is partitioned already, and its rows are
shuffled once in all.  Both are left joins on a unique cell: no row is added
or lost.  The result is written by year, so later jobs read only the columns
and years that they ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from braise.plans.defaults import (CELL, PANEL_COLUMNS, SEASON_FIRST_MONTH, SEASON_LAST_MONTH,
                                   TRAINING_COLUMNS, VEGETATION_PAYLOAD)
from braise.plans.fires import daily_labels, fire_labels, located_fires
from braise.plans.vegetation import cell_centres, plot_statistics, vegetation_table
from braise.plans.weather import delivered_panel_cells, feature_panel, read_weather
from braise.runtime import session_table, written
from braise.sources.exports import read_export
from braise.sources.readers import read_raw, scan_parquet, table_path
from braise.sources.schemas import EXPORT_FORMATS, RAW_SCHEMAS
from braise.sources.sinks import sink_parquet


def join_training(panel: DataFrame, vegetation: DataFrame, labels: DataFrame) -> DataFrame:
    """Panel rows with the vegetation of their cell-year and the label of their cell-day.

    A cell has at most one entry for each year and each day of the panel.
    """
    surveys = vegetation.groupBy(*CELL).agg(F.map_from_entries(
        F.collect_list(F.struct("ANNEE", F.struct(*VEGETATION_PAYLOAD)))).alias("__surveys"))
    fire_days = labels.groupBy(*CELL).agg(F.collect_set(
        F.col("ANNEE") * 10000 + F.col("MOIS") * 100 + F.col("JOUR")).alias("__fire_days"))
    survey = F.try_element_at("__surveys", F.col("ANNEE"))
    fire = F.coalesce(F.array_contains("__fire_days", F.col("DATE")), F.lit(False))
    return (panel.select(*PANEL_COLUMNS).join(surveys, CELL, "left").join(fire_days, CELL, "left")
            .select(*PANEL_COLUMNS, *(survey[c].alias(c) for c in VEGETATION_PAYLOAD), fire.cast("int").alias("INCENDIE")))


def join_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Panel, vegetation, labels and the training table from the raw tables, given by name."""
    weather = raw["weather_hist"], raw["weather_recent"]
    centres = written(cell_centres(delivered_panel_cells(*weather)), "cells")
    panel = feature_panel(*weather)
    vegetation = written(vegetation_table(plot_statistics(raw["tree_measures"], raw["plot_sites"]), centres), "vegetation")
    labels = written(daily_labels(located_fires(raw["fire_alerts"], raw["town_centres"], centres)), "labels")
    return {"panel": panel, "vegetation": vegetation, "labels": labels,
            "training": join_training(panel, vegetation, labels)}


def build_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Panel, vegetation, labels and the training table over one folder of raw tables."""
    return join_tables({name: read_raw(spark, root, name) for name in RAW_SCHEMAS})


def stored_by_year(training: DataFrame) -> DataFrame:
    """The table written once to the shared folder, so that filters on years and choices of columns reach its files."""
    return written(training, "training", partition_by=["ANNEE"])


def season(df: DataFrame) -> DataFrame:
    return df.where(F.col("MOIS").between(SEASON_FIRST_MONTH, SEASON_LAST_MONTH))


def balance_by_year(training: DataFrame) -> DataFrame:
    """Rows, fires and positive rate per year."""
    return (training.groupBy("ANNEE")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("INCENDIE") == 1).alias("positives"))
            .withColumn("negatives", F.col("rows") - F.col("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("rows")))


def monthly_climatology(training: DataFrame) -> DataFrame:
    """Fire-day rate per calendar month, with the fire-season flag."""
    return (training.groupBy("MOIS")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("INCENDIE") == 1).alias("fire_days"))
            .withColumn("fire_rate", F.col("fire_days") / F.col("rows"))
            .withColumn("in_season", F.col("MOIS").between(SEASON_FIRST_MONTH, SEASON_LAST_MONTH)))


CONDITION_FEATURES = ["T_MOY_7J", "T_MAX_7J", "HU_MOY_7J", "FF_MAX_7J", "PLUIE_30J", "JOURS_SANS_PLUIE_30J", "SWI"]


def weather_conditions(training: DataFrame) -> DataFrame:
    """Mean weather features on fire days and on other days of the fire season."""
    return (season(training).groupBy("INCENDIE")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in CONDITION_FEATURES]))


DRYNESS_FEATURES = ["T_MOY_7J", "HU_MOY_7J", "PLUIE_30J", "JOURS_SANS_PLUIE_30J", "SWI"]


def dryness_by_cell_year(training: DataFrame, features=DRYNESS_FEATURES) -> DataFrame:
    """Per cell and year: fire-season days, fire days, and mean dryness over all and over fire days.

    One aggregation whose partial step runs before the shuffle, so each task
    sends at most one row per cell-year it holds.
    """
    fire = F.col("INCENDIE") == 1
    aggs = [F.count(F.lit(1)).alias("season_days"), F.count_if(fire).alias("fire_days")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in features]
    aggs += [F.avg(F.when(fire, F.col(c).cast("double"))).alias(f"fire_day_mean_{c}") for c in features]
    return season(training).groupBy(*CELL, "ANNEE").agg(*aggs)


def finite_audit(df: DataFrame) -> DataFrame:
    """Per numeric column: NULLs, NaNs, infinities and the largest finite magnitude."""
    numeric = [f for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                                          T.ByteType, T.DecimalType))]
    aggs = []
    for f in numeric:
        c = F.col(f.name)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        d = c.cast("double")
        nan = F.isnan(d) if floating else F.lit(False)
        inf = (d == F.lit(float("inf"))) | (d == F.lit(float("-inf"))) if floating else F.lit(False)
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 F.count_if(F.coalesce(nan, F.lit(False))).alias(f"{f.name}__nans"),
                 F.count_if(F.coalesce(inf, F.lit(False))).alias(f"{f.name}__inf"),
                 F.max(F.when(~nan & ~inf, F.abs(d))).alias(f"{f.name}__max")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{f.name}', `{f.name}__nulls`, `{f.name}__nans`, `{f.name}__inf`, `{f.name}__max`"
                      for f in numeric)
    return wide.selectExpr(f"stack({len(numeric)}, {parts}) as (feature, nulls, nans, infinities, max_abs)")


def coverage(panel_cells_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells, fire years, implied cell-days and label rows, with the implied positive rate.

    Both inputs are stacked and reduced in a single aggregation.
    """
    stacked = (panel_cells_df.select(F.lit(True).alias("__cell"), F.lit(None).cast("int").alias("ANNEE"))
               .unionByName(labels.select(F.lit(False).alias("__cell"), F.col("ANNEE").cast("int"))))
    out = stacked.agg(F.count_if("__cell").alias("cells"), F.min("ANNEE").alias("first_year"),
                      F.max("ANNEE").alias("last_year"), F.count_if(~F.col("__cell")).alias("label_rows"))
    days = ((F.col("last_year") - F.col("first_year") + 1) * 365).cast("long")
    out = out.withColumn("days", days).withColumn("cell_days", F.col("cells") * F.col("days"))
    return out.select("cells", F.col("first_year").cast("int"), F.col("last_year").cast("int"), "days",
                      "cell_days", "label_rows",
                      F.try_divide(F.col("label_rows"), F.col("cell_days")).alias("positive_rate"))


def shapes(spark: SparkSession, root: str, names=tuple(RAW_SCHEMAS)) -> DataFrame:
    """Row and column counts of every raw input table, as stored."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(root, name))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a folder of raw tables ---------------------------------------------------------


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table per cell-day, built once per session and kept by year for the jobs that reuse it."""
    return session_table(spark, "braise_training", root, lambda: stored_by_year(build_tables(spark, root)["training"]))


def training_table_from_exports(spark: SparkSession, exports: str, towns: str) -> DataFrame:
    """The modelling table from text exports, ``<exports>/<table>.csv`` each, and the Parquet table of town centres.

    The fire export has three lines of its own above its header.  A missing export fails the job.
    """
    raw = {name: read_export(spark, f"{exports.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], **EXPORT_FORMATS.get(name, {}))
           for name in RAW_SCHEMAS if name != "town_centres"}
    raw["town_centres"] = scan_parquet(spark, towns, schema=RAW_SCHEMAS["town_centres"])
    return stored_by_year(join_tables(raw)["training"])


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return balance_by_year(training_table(spark, root))


def monthly_fire_climatology(spark: SparkSession, root: str) -> DataFrame:
    return monthly_climatology(training_table(spark, root))


def fire_weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    return weather_conditions(training_table(spark, root))


def cell_year_fire_weather(spark: SparkSession, root: str) -> DataFrame:
    """Fire days next to the mean fire-season dryness of each cell-year."""
    return dryness_by_cell_year(training_table(spark, root))


def feature_finite_audit(spark: SparkSession, root: str) -> DataFrame:
    return finite_audit(training_table(spark, root))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(delivered_panel_cells(*read_weather(spark, root)), fire_labels(spark, root))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return shapes(spark, root)


def write_training_table(spark: SparkSession, root: str, out: str) -> dict:
    """Write the training table partitioned by year; report rows, positives and the positive rate."""
    folder = sink_parquet(training_table(spark, root), out, partition_by=["ANNEE"])
    r = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_if(F.col("INCENDIE") == 1).alias("positives")).first()
    return {"path": folder, "rows": r["rows"], "positives": r["positives"],
            "positive_rate": r["positives"] / r["rows"] if r["rows"] else None}
