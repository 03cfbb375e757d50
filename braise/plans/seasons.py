"""The logistic fire model season by season: each model knows only the years before its season.

Every year is summarised once, by its counts, means, deviations and distinct
survey values.  The summaries of the earlier years are then merged for each
season.  So a later year can never change an earlier season's model, and all
models are fitted together in the same passes over the rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.operators.evaluation import apply_threshold, cumulative_counts
from braise.operators.growing_logistic import Scaled, fit_growing
from braise.plans.defaults import (CELL, LOGISTIC_FEATURES, PERIOD_END, PERIOD_START, SEASON_FIRST_MONTH, SEASON_LAST_MONTH,
                                   THRESHOLD, VEGETATION_INPUTS, WEATHER_INPUTS)
from braise.plans.training import season, training_table
from braise.plans.vegetation import panel_centres, plot_tree_statistics, vegetation_table
from braise.plans.weather import feature_panel, read_weather
from braise.runtime import materialize, shared_base, source_digest
from braise.sources.sinks import read_table, sink_parquet

LABEL = "INCENDIE"
MODEL_SCHEMA = ("season int, features array<string>, medians array<double>, means array<double>, scales array<double>, "
                "coefficients array<double>, intercept double")


@dataclass
class SeasonModel:
    """A fitted model with all that it needs to read raw inputs; lists follow ``features``."""

    season: int
    features: list[str]
    medians: list[float]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float


def complete_rows(training: DataFrame) -> DataFrame:
    """The fire-season rows with every weather and calendar input, as numbers."""
    rows = season(training).dropna(subset=WEATHER_INPUTS + [LABEL])
    return rows.select("ANNEE", LABEL, *(F.col(c).cast("double").alias(c) for c in LOGISTIC_FEATURES))


def earlier_medians(rows: DataFrame, seasons: list[int]) -> dict[int, dict[str, float]]:
    """The median of each survey input over all years before each season; inputs without any value are left out.

    A survey value holds for a cell and year, so counting values per year
    leaves few rows, and only these are repeated for the later seasons.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in VEGETATION_INPUTS)))
    values = (rows.select("ANNEE", pairs.alias("pair")).select("ANNEE", "pair.*").where("value is not null")
              .groupBy("ANNEE", "feature", "value").count())
    later = F.filter(F.array(*map(F.lit, seasons)), lambda s: s > F.col("ANNEE"))
    merged = (values.select(F.explode(later).alias("season"), "feature", "value", "count")
              .groupBy("season", "feature", "value").agg(F.sum("count").alias("n")))
    group = Window.partitionBy("season", "feature")
    upto, total = F.sum("n").over(group.orderBy("value")), F.sum("n").over(group)
    middle = (merged.select("season", "feature", "value", "n", upto.alias("upto"), total.alias("total"))
              .where("upto >= (total + 1) div 2 and upto - n < total div 2 + 1"))
    found: dict[int, dict[str, float]] = {s: {} for s in seasons}
    for r in middle.groupBy("season", "feature").agg(F.avg("value").alias("median")).collect():
        found[r["season"]][r["feature"]] = r["median"]
    return found


def year_summaries(rows: DataFrame) -> list[dict]:
    """Rows and fires of every year, in order, with the count, mean and deviation of each input."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("fires")]
    for c in LOGISTIC_FEATURES:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), F.var_pop(c).alias(f"{c}_var")]
    return sorted((r.asDict() for r in rows.groupBy("ANNEE").agg(*aggs).collect()), key=lambda r: r["ANNEE"])


def _merged(parts: list[tuple[int, float, float]]) -> tuple[float, float]:
    """Mean and population deviation of all values, from the (count, mean, variance) of their parts; 1 for no deviation."""
    n = sum(p[0] for p in parts)
    mean = sum(k * m for k, m, _ in parts) / n
    scale = (sum(k * (v + (m - mean) ** 2) for k, m, v in parts) / n) ** 0.5
    return mean, scale if scale > 1e-12 * max(1.0, abs(mean)) else 1.0


def fit_seasons(rows: DataFrame, summaries: list[dict], seasons: list[int]) -> dict[int, SeasonModel]:
    """The model for each season whose earlier years hold rows with and without a fire."""
    medians, models = earlier_medians(rows, seasons), {}
    for s in seasons:
        years = [y for y in summaries if y["ANNEE"] < s]
        n, fires = sum(y["rows"] for y in years), sum(y["fires"] for y in years)
        if not 0 < fires < n:
            continue
        fills = [medians[s].get(c, 0.0) for c in LOGISTIC_FEATURES]
        scaling = []
        for c, fill in zip(LOGISTIC_FEATURES, fills):
            parts = [(y[f"{c}_n"], y[f"{c}_mean"], y[f"{c}_var"]) for y in years if y[f"{c}_n"]]
            gaps = n - sum(p[0] for p in parts)
            scaling.append(_merged(parts + [(gaps, fill, 0.0)] if gaps else parts))
        means, scales = map(np.array, zip(*scaling))
        models[s] = Scaled(np.array(fills), means, scales, (n / (2 * (n - fires)), n / (2 * fires)))
    fitted = fit_growing(rows, LOGISTIC_FEATURES, LABEL, "ANNEE", models) if models else {}
    return {s: SeasonModel(s, LOGISTIC_FEATURES, m.fills.tolist(), m.means.tolist(), m.scales.tolist(),
                           fitted[s][:-1].tolist(), float(fitted[s][-1])) for s, m in models.items()}


def model_rows(spark: SparkSession, models: list[SeasonModel]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(m).values()) for m in models], MODEL_SCHEMA)


def fire_probability(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with the ``fire_probability`` that the model of their ``ANNEE`` gives, null where there is none.

    A missing input takes the model's median.  There is one small row for each season, so ``models`` is broadcast.
    """
    z = F.col("intercept")
    for i, name in enumerate(LOGISTIC_FEATURES):
        value = F.coalesce(F.col(name).cast("double"), F.col("medians")[i])
        z += (value - F.col("means")[i]) / F.col("scales")[i] * F.col("coefficients")[i]
    joined = rows.join(F.broadcast(models), F.col("ANNEE") == F.col("season"), "left")
    return joined.select(*rows.columns, (1 / (1 + F.exp(-z))).alias("fire_probability"))


def backtest(training: DataFrame) -> DataFrame:
    """Every season with an earlier one, judged by the model that its earlier years give."""
    rows = materialize(complete_rows(training))
    summaries = year_summaries(rows)
    seasons = [y["ANNEE"] for y in summaries][1:]
    models = fit_seasons(rows, summaries, seasons)
    counts = [(y["ANNEE"], sum(e["rows"] for e in summaries[:i]), sum(e["fires"] for e in summaries[:i]), y["rows"], y["fires"])
              for i, y in enumerate(summaries)][1:]
    report = training.sparkSession.createDataFrame(
        counts, "test_year int, train_rows long, train_fires long, test_rows long, test_fires long")
    scored = fire_probability(rows, model_rows(training.sparkSession, list(models.values()))).select(
        F.col("ANNEE").alias("test_year"), LABEL, "fire_probability")
    steps = cumulative_counts(scored, by=["test_year"])
    fires, others, hit = F.col("pos"), F.col("neg"), F.col("threshold") >= THRESHOLD
    caught = F.sum(F.when(hit, fires).otherwise(0))
    called = F.sum(F.when(hit, fires + others).otherwise(0))
    quality = steps.groupBy("test_year").agg(
        F.sum(F.try_divide(others * (2.0 * F.col("tp") - fires), 2.0 * F.col("P") * F.col("N"))).alias("roc_auc"),
        F.sum(F.try_divide(1.0 * fires * F.col("tp"), F.col("P") * (F.col("tp") + F.col("fp")))).alias("average_precision"),
        F.coalesce(F.try_divide(caught, called), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(caught, F.max("P")), F.lit(0.0)).alias("recall"))
    return report.join(quality, "test_year", "left")


def save_model(spark: SparkSession, model: SeasonModel, path: str) -> None:
    sink_parquet(model_rows(spark, [model]).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> SeasonModel:
    """The model saved last at ``path``; raises ``FileNotFoundError`` if there is none."""
    return SeasonModel(**read_table(spark, path, schema=MODEL_SCHEMA).first().asDict())


def forecast(model: SeasonModel, panel: DataFrame, vegetation: DataFrame) -> DataFrame:
    """The chance of a fire on every complete row of ``panel``, which holds the model's season; cells may lack a survey."""
    surveys = vegetation.select(*CELL, "ANNEE", *VEGETATION_INPUTS)
    rows = panel.dropna(subset=WEATHER_INPUTS).join(surveys, CELL + ["ANNEE"], "left")
    scored = apply_threshold(fire_probability(rows, model_rows(panel.sparkSession, [model])), THRESHOLD)
    return scored.select("DATE", *CELL, "fire_probability", "predicted_fire")


# --- jobs over a folder of raw tables ---------------------------------------------------------


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the logistic model does on every season at its true fire rate, trained on the years before it."""
    return backtest(training_table(spark, root))


def season_model(spark: SparkSession, root: str, year: int) -> SeasonModel:
    """The model for season ``year``, fitted and saved on first use and found again while its inputs stay the same."""
    key = hashlib.sha1(f"{source_digest(spark, root)} {LOGISTIC_FEATURES}".encode()).hexdigest()[:16]
    path = f"{shared_base(spark)}/models/season-{year}-{key}"
    try:
        return load_model(spark, path)
    except FileNotFoundError:
        rows = materialize(complete_rows(training_table(spark, root)))
        models = fit_seasons(rows, year_summaries(rows), [year])
        rows.unpersist()
        if year not in models:
            raise ValueError(f"the fire seasons before {year} lack rows with or without a fire") from None
        save_model(spark, models[year], path)
        return load_model(spark, path)


def new_season_forecast(spark: SparkSession, root: str, year: int = PERIOD_END // 10000 + 1) -> DataFrame:
    """The chance of a fire for every cell-day of the season after the training period, from the saved model."""
    model = season_model(spark, root, year)
    panel = feature_panel(*read_weather(spark, root), start=PERIOD_START, end=year * 10000 + 1231)
    rows = panel.where((F.col("ANNEE") == year) & F.col("MOIS").between(SEASON_FIRST_MONTH, SEASON_LAST_MONTH))
    surveys = vegetation_table(plot_tree_statistics(spark, root), panel_centres(spark, root), first=year, last=year)
    return forecast(model, rows, surveys)
