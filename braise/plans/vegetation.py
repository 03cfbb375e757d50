"""Forest-survey stage: trees to plot statistics, plots to cells, cells to yearly vegetation.

Plan shape: the trees of each visit reduce to one row where they are read.
Only trees of plots that may hold exact repeats are shuffled, once, by plot,
to drop the repeats first.  So visit rows, far fewer than the trees, meet the
plots, the cells and the as-of fill.  Cell centres are reprojected once per
distinct cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.functions.lambert import reproject_lambert2e_to_l93
from braise.functions.text import (digits_number, is_plain_decimal, parse_plain_decimal, parse_required_int,
                                   strip_ws)
from braise.llm.id_sets import among
from braise.operators.asof import asof_backward, year_spine
from braise.operators.spatial import nearest_cell
from braise.runtime import written
from braise.plans.defaults import (CELL, SITE_COLUMNS, SPINE_FIRST_YEAR, SPINE_LAST_YEAR,
                                   TREE_STAT_COLUMNS, VEGETATION_COLUMNS, VEGETATION_PAYLOAD)
from braise.plans.weather import delivered_panel_cells, read_weather
from braise.sources.readers import read_raw
from braise.sources.schemas import TREE_COLUMNS, TREE_HEALTH
from braise.sources.sinks import sink_parquet

CONIFER_FROM = 51
TREE_MEASURES = ["V", "HTOT", "AGE", "C13"]
#: Plots are told apart by so many hash values when repeats are looked for; plots that share one are searched together.
PLOT_SLOTS = 1 << 25


def tree_flags(trees: DataFrame, health_cols=TREE_HEALTH) -> DataFrame:
    """Typed tree rows with the species number and the status and health flags."""
    health = [c for c in health_cols if c in trees.columns]
    problem = F.lit(False)
    for c in health:
        problem = problem | F.col(c).isNotNull()
    species = digits_number("ESPAR")
    return trees.select(
        parse_required_int("CAMPAGNE", "CAMPAGNE").alias("CAMPAGNE"),
        F.col("IDP"), F.col("A"), F.col("ESPAR"), F.col("VEGET"),
        *[parse_plain_decimal(c).alias(c) for c in TREE_MEASURES],
        species.alias("species"),
        F.coalesce(species >= F.lit(CONIFER_FROM), F.lit(False)).alias("conifer"),
        F.col("VEGET").isNotNull().alias("known"),
        F.coalesce(strip_ws("VEGET") == F.lit("0"), F.lit(False)).alias("alive"),
        problem.alias("problem"),
    )


def unique_trees(trees: DataFrame) -> DataFrame:
    """Tree rows with exact repeats counted once."""
    return trees.select(*[c for c in TREE_COLUMNS if c in trees.columns]).distinct()


def _visit_statistics(flags: DataFrame, *more: Column) -> DataFrame:
    agg = flags.groupBy("CAMPAGNE", "IDP").agg(
        F.count("A").alias("nb_arbres"),
        F.count_if("known").alias("nb_arbres_renseignes"),
        F.count_if("alive").alias("nb_vivants"),
        F.avg(F.col("conifer").cast("double")).alias("pct_resineux"),
        F.coalesce(F.sum("V"), F.lit(0.0)).alias("volume_total"),
        F.avg("HTOT").alias("hauteur_moyenne"),
        F.avg("AGE").alias("age_moyen"),
        F.avg(F.col("problem").cast("double")).alias("pct_probleme_sanitaire"),
        *more,
    )
    return agg.withColumn(
        "pct_mortalite",
        F.when(F.col("nb_arbres_renseignes") > 0,
               F.lit(1.0) - F.col("nb_vivants") / F.col("nb_arbres_renseignes")))


def _may_repeat() -> Column:
    """Whether a visit may hold a tree twice: false only if its rows differ in their tree numbers or, without one, in a hash.

    Every number sets one of 256 bits and every hash one of 64.  Bits combine before the shuffle.
    """
    number = F.expr("pmod(try_cast(A as int), 256)")
    place = F.coalesce(number, F.lit(256) + F.pmod(F.hash("ESPAR", "VEGET", *TREE_MEASURES), F.lit(64)))
    bits = [F.bit_or(F.when(F.floor(place / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)))
            for i in range(5)]
    return F.count(F.lit(1)) > sum((F.coalesce(F.bit_count(b), F.lit(0)) for b in bits), F.lit(0))


def tree_statistics(trees: DataFrame) -> DataFrame:
    """One row of stand statistics per plot visit (CAMPAGNE, IDP) that has trees, with exact repeats counted once.

    Trees are summed where they are read.  Those of plots with a visit that may hold repeats are read again and dealt
    by plot, which serves both the search for repeats and the statistics, so few trees are moved, and only once.
    """
    plot = F.pmod(F.xxhash64("IDP"), F.lit(PLOT_SLOTS)).alias("__plot")
    visits = written(_visit_statistics(tree_flags(trees), _may_repeat().alias("__doubtful")).select("*", plot), "visits")
    doubtful = visits.where("__doubtful").select("__plot").distinct()
    settled = among(visits, "__plot", doubtful, inside=False).drop("__plot", "__doubtful")
    searched = among(trees.select("*", plot), "__plot", doubtful).drop("__plot")
    return settled.unionByName(_visit_statistics(tree_flags(unique_trees(searched.repartition("IDP")))))


def parse_plots(plots: DataFrame) -> DataFrame:
    """Plot visits with an integer campaign and numeric Lambert-93 coordinates."""
    return plots.select(
        parse_required_int("CAMPAGNE", "CAMPAGNE").alias("CAMPAGNE"), F.col("IDP"),
        parse_plain_decimal("XL").alias("XL"), parse_plain_decimal("YL").alias("YL"),
        *[F.col(c) for c in SITE_COLUMNS if c not in ("XL", "YL")])


def plot_statistics(trees: DataFrame, plots: DataFrame) -> DataFrame:
    """Tree statistics of each visit with its site attributes; visits without trees drop out."""
    stats = tree_statistics(trees)
    out = stats.join(parse_plots(plots), ["CAMPAGNE", "IDP"], "left")
    return out.select("CAMPAGNE", "IDP", *TREE_STAT_COLUMNS, *SITE_COLUMNS)


def cell_centres(cells: DataFrame) -> DataFrame:
    """Lambert-93 centres of grid cells named in Lambert II extended hectometres."""
    return reproject_lambert2e_to_l93(cells.select(*CELL), "LAMBX", "LAMBY", scale=100.0)


def weather_cells(hist: DataFrame, recent: DataFrame) -> DataFrame:
    """Distinct cells of both deliveries, all dates."""
    return hist.select(*CELL).unionByName(recent.select(*CELL)).distinct()


def plots_to_cells(plots: DataFrame, centres: DataFrame) -> DataFrame:
    """Each located plot visit with its nearest cell and the distance in metres."""
    located = parse_plots(plots).where(F.col("XL").isNotNull() & F.col("YL").isNotNull())
    return nearest_cell(located.select("CAMPAGNE", "IDP", "XL", "YL"), centres, "XL", "YL")


def standing_visits(stats: DataFrame, centres: DataFrame) -> DataFrame:
    """Per cell and campaign, the visit that stands for the cell: the greatest IDP as text."""
    located = stats.where(F.col("XL").isNotNull() & F.col("YL").isNotNull())
    snapped = nearest_cell(located, centres, "XL", "YL")
    w = Window.partitionBy(*CELL, "CAMPAGNE").orderBy(F.col("IDP").desc())
    return snapped.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def vegetation_table(stats: DataFrame, centres: DataFrame, first: int = SPINE_FIRST_YEAR,
                     last: int = SPINE_LAST_YEAR, with_campaign: bool = False) -> DataFrame:
    """One row per cell owning a visit and year, holding the latest standing survey up to that year."""
    visits = standing_visits(stats, centres)
    spine = year_spine(visits, CELL, first, last)
    payload = VEGETATION_PAYLOAD + (["CAMPAGNE"] if with_campaign else [])
    out = asof_backward(spine, visits, CELL, "ANNEE", "CAMPAGNE", payload)
    cols = VEGETATION_COLUMNS + (["CAMPAGNE"] if with_campaign else [])
    return out.select(*cols)


def species_counts(trees: DataFrame) -> DataFrame:
    """Trees, living trees and volume per campaign and species number."""
    t = tree_flags(unique_trees(trees))
    return (t.groupBy("CAMPAGNE", "species")
            .agg(F.count(F.lit(1)).alias("trees"), F.count_if("alive").alias("alive"),
                 F.coalesce(F.sum("V"), F.lit(0.0)).alias("volume"))
            .withColumn("conifer", F.coalesce(F.col("species") >= F.lit(CONIFER_FROM), F.lit(False)))
            .select("CAMPAGNE", "species", "trees", "alive", "conifer", "volume"))


def status_counts(trees: DataFrame) -> DataFrame:
    """Frequency of each raw status code, NULL included, with its reading."""
    return (trees.groupBy("VEGET").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("known", F.col("VEGET").isNotNull())
            .withColumn("alive", F.coalesce(strip_ws("VEGET") == F.lit("0"), F.lit(False))))


def measure_parse_audit(trees: DataFrame, cols=("V", "HTOT", "AGE", "C13", "CAMPAGNE")) -> DataFrame:
    """Per measure column: missing values and present values that are not plain decimals."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
                 F.count_if(F.col(c).isNotNull() & ~is_plain_decimal(c)).alias(f"{c}__unreadable")]
    wide = trees.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__unreadable`" for c in cols)
    long = wide.selectExpr("rows", f"stack({len(cols)}, {stack}) as (feature, missing, unreadable)")
    return long.select("feature", "rows", "missing", "unreadable",
                       (F.col("rows") - F.col("missing") - F.col("unreadable")).alias("readable"))


# --- jobs over a folder of raw tables ---------------------------------------------------------


def panel_centres(spark: SparkSession, root: str) -> DataFrame:
    """Lambert-93 centres of the cells of the weather panel, computed once per job."""
    return written(cell_centres(delivered_panel_cells(*read_weather(spark, root))), "cells")


def plot_tree_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Stand statistics and site attributes per plot visit."""
    return plot_statistics(read_raw(spark, root, "tree_measures"), read_raw(spark, root, "plot_sites"))


def vegetation_by_cell_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly vegetation per weather cell, 2015-2024, from the nearest plots."""
    stats = plot_tree_statistics(spark, root)
    return vegetation_table(stats, panel_centres(spark, root))


def vegetation_survey_age(spark: SparkSession, root: str) -> DataFrame:
    """Which campaign stands for each cell-year, and how old it is."""
    stats = plot_tree_statistics(spark, root)
    veg = vegetation_table(stats, panel_centres(spark, root), with_campaign=True)
    return veg.select(*CELL, "ANNEE", "IDP", F.col("CAMPAGNE").alias("survey_campaign"),
                      (F.col("ANNEE") - F.col("CAMPAGNE")).cast("int").alias("survey_age"))


def vegetation_survey_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Cell-years per year, and those without any survey yet."""
    veg = vegetation_by_cell_year(spark, root)
    years = spark.range(SPINE_FIRST_YEAR, SPINE_LAST_YEAR + 1).select(F.col("id").cast("int").alias("ANNEE"))
    counts = veg.groupBy("ANNEE").agg(F.count(F.lit(1)).alias("cell_years"),
                                      F.count_if(F.col("IDP").isNull()).alias("without_survey"))
    return (years.join(counts, "ANNEE", "left")
            .select("ANNEE", F.coalesce("cell_years", F.lit(0)).cast("long").alias("cell_years"),
                    F.coalesce("without_survey", F.lit(0)).cast("long").alias("without_survey")))


def cell_centres_l93(spark: SparkSession, root: str) -> DataFrame:
    """Lambert-93 centre of every weather cell of both deliveries."""
    return written(cell_centres(weather_cells(*read_weather(spark, root))), "cells")


def plot_nearest_cell(spark: SparkSession, root: str) -> DataFrame:
    """Nearest weather cell of every located plot visit."""
    centres = cell_centres_l93(spark, root)
    return plots_to_cells(read_raw(spark, root, "plot_sites"), centres).select(
        "CAMPAGNE", "IDP", *CELL, "DIST_MAILLE_M")


def species_tree_counts(spark: SparkSession, root: str) -> DataFrame:
    return species_counts(read_raw(spark, root, "tree_measures"))


def tree_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(read_raw(spark, root, "tree_measures"))


def tree_measure_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return measure_parse_audit(read_raw(spark, root, "tree_measures"))


def write_vegetation(spark: SparkSession, root: str, out: str) -> dict:
    """Write the vegetation table; report cell-years without a survey and plot-to-cell distances."""
    stats = plot_tree_statistics(spark, root)
    centres = panel_centres(spark, root)
    veg = vegetation_table(stats, centres)
    folder = sink_parquet(veg, out)
    written = spark.read.parquet(folder)
    gaps = written.agg(F.count_if(F.col("IDP").isNull()).alias("n")).first()["n"]
    located = stats.where(F.col("XL").isNotNull() & F.col("YL").isNotNull())
    dist = nearest_cell(located, centres, "XL", "YL").agg(
        F.avg("DIST_MAILLE_M").alias("mean"), F.max("DIST_MAILLE_M").alias("max")).first()
    return {"path": folder, "cell_years_without_survey": gaps, "mean_distance_m": dist["mean"],
            "max_distance_m": dist["max"]}

