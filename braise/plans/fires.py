"""Fire stage: incident records to labelled cell-days.

Plan shape: exact repeats collapse first, the small town table is joined by
stripped code (Spark broadcasts it when its measured size allows), the
cleaning rules are plain filters, longitude and latitude are projected with
column arithmetic, each fire takes its nearest cell, and the fires reduce to
one row per cell and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.functions.calendar import parse_local_timestamp
from braise.functions.lambert import reproject_lonlat
from braise.functions.text import strip_ws
from braise.operators.filters import excluded_codes
from braise.operators.spatial import nearest_cell
from braise.plans.defaults import CELL, LABEL_COLUMNS, OVERSEAS_DEPARTMENTS
from braise.plans.vegetation import cell_centres_l93, panel_centres
from braise.sources.readers import read_raw
from braise.sources.schemas import FIRE_COLUMNS
from braise.sources.sinks import sink_csv, sink_parquet

ALERT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def geocode(fires: DataFrame, towns: DataFrame) -> DataFrame:
    """Every fire with the centre of each town sharing its stripped code.

    A code listed twice gives two rows; a fire without a match keeps NULL
    coordinates; a NULL code matches nothing.
    """
    f = fires.select(*FIRE_COLUMNS).withColumn("code_insee", strip_ws("code_insee"))
    t = towns.select(strip_ws("code_insee").alias("__code"), "latitude_centre", "longitude_centre")
    out = f.join(t, f["code_insee"] == t["__code"], "left").drop("__code")
    return out.select(*FIRE_COLUMNS, "latitude_centre", "longitude_centre")


def unique_fires(fires: DataFrame) -> DataFrame:
    """Fire rows with exact repeats counted once."""
    return fires.select(*FIRE_COLUMNS).distinct()


CLEANING_RULES = [
    ("overseas", lambda: excluded_codes("departement", OVERSEAS_DEPARTMENTS)),
    ("no_coordinates", lambda: F.col("latitude_centre").isNull() | F.col("longitude_centre").isNull()),
    ("no_alert_time", lambda: F.col("date_premiere_alerte").isNull()),
]


def clean_fires(geocoded: DataFrame) -> DataFrame:
    """Apply the cleaning rules in order and parse the alert time (bad text fails the job)."""
    out = geocoded
    for _, removes in CLEANING_RULES:
        out = out.where(~removes())
    return out.withColumn("alert", parse_local_timestamp("date_premiere_alerte", ALERT_FORMAT, "alert time"))


def filter_audit(geocoded: DataFrame) -> DataFrame:
    """Rows reaching, removed by and left after each cleaning rule, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n0")]
    reached = F.lit(True)
    for i, (_, removes) in enumerate(CLEANING_RULES, start=1):
        reached = reached & ~F.coalesce(removes(), F.lit(False))
        aggs.append(F.count_if(reached).alias(f"n{i}"))
    wide = geocoded.agg(*aggs)
    parts = ", ".join(f"{i}, '{name}', n{i - 1}, n{i - 1} - n{i}, n{i}"
                      for i, (name, _) in enumerate(CLEANING_RULES, start=1))
    return wide.selectExpr(f"stack({len(CLEANING_RULES)}, {parts}) as (step, rule, before, removed, after)") \
        .select(F.col("step").cast("int"), "rule", F.col("before").cast("long"),
                F.col("removed").cast("long"), F.col("after").cast("long"))


def located_fires(fires: DataFrame, towns: DataFrame, centres: DataFrame) -> DataFrame:
    """Cleaned fires with Lambert-93 coordinates and their nearest cell."""
    clean = clean_fires(geocode(unique_fires(fires), towns))
    projected = reproject_lonlat(clean, "longitude_centre", "latitude_centre")
    return nearest_cell(projected, centres, "X_L93", "Y_L93")


def daily_labels(located: DataFrame) -> DataFrame:
    """One row per cell and alert day with the count of fires, the burnt area and INCENDIE = 1."""
    days = located.where(F.col("LAMBX").isNotNull()).select(
        *CELL, F.year("alert").alias("ANNEE"), F.month("alert").alias("MOIS"),
        F.dayofmonth("alert").alias("JOUR"), "numero", "surface_parcourue_m2")
    out = days.groupBy(*CELL, "ANNEE", "MOIS", "JOUR").agg(
        F.count("numero").alias("NB_INCENDIES"),
        F.coalesce(F.sum("surface_parcourue_m2"), F.lit(0.0)).alias("SURFACE_TOTALE_M2"))
    return out.withColumn("INCENDIE", F.lit(1)).select(*LABEL_COLUMNS)


def nearest_cell_of_fires(fires: DataFrame, towns: DataFrame, centres: DataFrame) -> DataFrame:
    """Geocoded fires with both coordinates, repeats counted once, with their nearest cell."""
    g = geocode(unique_fires(fires), towns).where(
        F.col("latitude_centre").isNotNull() & F.col("longitude_centre").isNotNull())
    projected = reproject_lonlat(g, "longitude_centre", "latitude_centre")
    snapped = nearest_cell(projected, centres, "X_L93", "Y_L93")
    return snapped.select("numero", "latitude_centre", "longitude_centre", *CELL, "DIST_MAILLE_M")


def location_missing(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows and those left without coordinates, per department."""
    miss = F.col("latitude_centre").isNull() | F.col("longitude_centre").isNull()
    return (geocoded.groupBy("departement")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(miss).alias("missing"))
            .withColumn("share", F.col("missing") / F.col("rows")))


def town_projection(towns: DataFrame) -> DataFrame:
    """Town centres with stripped codes and Lambert-93 coordinates."""
    t = towns.select(strip_ws("code_insee").alias("code_insee"), "latitude_centre", "longitude_centre")
    return reproject_lonlat(t, "longitude_centre", "latitude_centre")


def cell_history(labels: DataFrame) -> DataFrame:
    """Fire days, fires and burnt area per cell and year."""
    return labels.groupBy(*CELL, "ANNEE").agg(
        F.count(F.lit(1)).alias("fire_days"),
        F.sum("NB_INCENDIES").cast("long").alias("fires"),
        F.sum("SURFACE_TOTALE_M2").alias("burnt_m2"))


# --- jobs over a folder of raw tables ---------------------------------------------------------


def _fires_towns(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, root, "fire_alerts"), read_raw(spark, root, "town_centres")


def fire_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Fire records with the coordinates of their town centre."""
    return geocode(*_fires_towns(spark, root))


def fire_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cell-days with a fire."""
    fires, towns = _fires_towns(spark, root)
    return daily_labels(located_fires(fires, towns, panel_centres(spark, root)))


def fire_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    fires, towns = _fires_towns(spark, root)
    return filter_audit(geocode(unique_fires(fires), towns))


def fire_location_missing(spark: SparkSession, root: str) -> DataFrame:
    return location_missing(fire_geocode(spark, root))


def fire_nearest_cell(spark: SparkSession, root: str) -> DataFrame:
    """Nearest weather cell of every geocoded fire record."""
    fires, towns = _fires_towns(spark, root)
    return nearest_cell_of_fires(fires, towns, cell_centres_l93(spark, root))


def town_centres_l93(spark: SparkSession, root: str) -> DataFrame:
    return town_projection(read_raw(spark, root, "town_centres"))


def cell_fire_history(spark: SparkSession, root: str) -> DataFrame:
    return cell_history(fire_labels(spark, root))


def write_geocoded(spark: SparkSession, root: str, out: str) -> dict:
    """Write the geocoded fires as ';' UTF-8 text; report rows around the join and fires not located."""
    fires, towns = _fires_towns(spark, root)
    g = geocode(fires, towns)
    folder = sink_csv(g, out)
    counts = g.agg(F.count(F.lit(1)).alias("after"),
                   F.count_if(F.col("latitude_centre").isNull() | F.col("longitude_centre").isNull())
                   .alias("missing")).first()
    return {"path": folder, "rows_before": fires.count(), "rows_after": counts["after"],
            "without_coordinates": counts["missing"]}


def write_labels(spark: SparkSession, root: str, out: str) -> dict:
    """Write the labels; report rows removed per rule and the fire-to-cell distances."""
    fires, towns = _fires_towns(spark, root)
    centres = panel_centres(spark, root)
    audit = [r.asDict() for r in filter_audit(geocode(unique_fires(fires), towns)).orderBy("step").collect()]
    located = located_fires(fires, towns, centres)
    dist = located.agg(F.avg("DIST_MAILLE_M").alias("mean"), F.max("DIST_MAILLE_M").alias("max")).first()
    folder = sink_parquet(daily_labels(located), out)
    return {"path": folder, "filter_audit": audit, "mean_distance_m": dist["mean"], "max_distance_m": dist["max"]}
