"""Model inputs: the fire-season sample, the year split, and statistics learned on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.operators import preprocess as P
from braise.operators.quantiles import approx_quantiles
from braise.operators.sampling import class_weights as class_weight_table
from braise.operators.sampling import stratified_flag, undersample
from braise.plans.defaults import (CELL, LOGISTIC_FEATURES, NEGATIVE_RATIO, SEED, SITE_CODES, TEST_YEAR,
                                   TRAIN_LAST_YEAR, TRAINING_COLUMNS, VEGETATION_INPUTS)
from braise.plans.training import season, training_table

ROW_KEYS = CELL + ["DATE"]


def season_sample(training: DataFrame, ratio: int = NEGATIVE_RATIO, seed: int = SEED) -> DataFrame:
    """Every fire-season fire cell-day and exactly ``ratio`` random non-fire cell-days per fire."""
    return undersample(season(training), "INCENDIE", ROW_KEYS, ratio, seed).select(*TRAINING_COLUMNS)


def sample_balance(training: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows, fires and other rows that ``sample`` has of every year with a fire season in ``training``."""
    years = season(training).select("ANNEE").distinct()
    counts = sample.groupBy("ANNEE").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("INCENDIE") == 1).alias("positives"))
    out = years.join(counts, "ANNEE", "left").na.fill(0, ["rows", "positives"])
    return out.withColumn("negatives", F.col("rows") - F.col("positives"))


def split_balance(season_rows: DataFrame, train_last: int = TRAIN_LAST_YEAR, test_year: int = TEST_YEAR) -> DataFrame:
    """Rows and fires of the train years and the test year; both rows are always present."""
    split = (F.when(F.col("ANNEE") <= train_last, F.lit("train"))
             .when(F.col("ANNEE") == test_year, F.lit("test")))
    counts = (season_rows.select(split.alias("split"), "INCENDIE").where(F.col("split").isNotNull())
              .groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(F.col("INCENDIE") == 1).alias("positives")))
    names = season_rows.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    out = names.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))
    return out.select("split", "rows", "positives", (F.col("rows") - F.col("positives")).alias("negatives"),
                      F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_rate"))


def train_rows(training: DataFrame) -> DataFrame:
    return season(training).where(F.col("ANNEE") <= TRAIN_LAST_YEAR)


def test_rows(training: DataFrame) -> DataFrame:
    return season(training).where(F.col("ANNEE") == TEST_YEAR)


def holdout(rows: DataFrame, fraction: float = 0.15, seed: int = SEED) -> DataFrame:
    """Rows with ``is_validation`` true for exactly round(fraction * n_c) rows of each class."""
    return rows.withColumn("is_validation", stratified_flag(rows, "INCENDIE", ROW_KEYS, fraction, seed))


def scaled_table(train: DataFrame, test: DataFrame, cols=LOGISTIC_FEATURES) -> DataFrame:
    """Test rows scaled with train constants; gaps take the train median of the scaled column."""
    z = [f"z_{c}" for c in cols]
    train_z = P.standardize(train, cols, train, prefix="z_")
    test_z = P.standardize(test, cols, train, prefix="z_")
    filled = P.fill_scaled(test_z, z, train_z)
    return filled.select(*CELL, "DATE", "INCENDIE", *z)


def one_hot_slots(train: DataFrame, cols=SITE_CODES) -> DataFrame:
    return P.category_codes(train, cols, include_null=True).select(
        "feature", "category", F.col("code").alias("slot"))


# --- jobs over a folder of raw tables ---------------------------------------------------------


def fire_season_sample(spark: SparkSession, root: str) -> DataFrame:
    """The undersampled fire-season modelling sample, all years."""
    return season_sample(training_table(spark, root))


def fire_sample_by_year(spark: SparkSession, root: str) -> DataFrame:
    """How many rows and fires of each year the modelling sample holds."""
    training = training_table(spark, root)
    return sample_balance(training, season_sample(training))


def temporal_split_balance(spark: SparkSession, root: str) -> DataFrame:
    return split_balance(season(training_table(spark, root)))


def validation_holdout(spark: SparkSession, root: str) -> DataFrame:
    rows = train_rows(training_table(spark, root))
    return holdout(rows).select(*CELL, "DATE", "INCENDIE", "is_validation")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return class_weight_table(train_rows(training_table(spark, root)), "INCENDIE")


def median_imputation_values(spark: SparkSession, root: str) -> DataFrame:
    return P.median_values(train_rows(training_table(spark, root)), VEGETATION_INPUTS)


def mode_imputation_values(spark: SparkSession, root: str) -> DataFrame:
    return P.mode_values(train_rows(training_table(spark, root)), SITE_CODES)


def standardization_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.standardization_values(train_rows(training_table(spark, root)), LOGISTIC_FEATURES)


def category_encoding(spark: SparkSession, root: str) -> DataFrame:
    return P.category_codes(train_rows(training_table(spark, root)), SITE_CODES)


def one_hot_layout(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_slots(train_rows(training_table(spark, root)))


def scaled_feature_table(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root)
    return scaled_table(train_rows(t), test_rows(t))


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of the logistic inputs from bounded sketches, with exact counts."""
    rows = train_rows(training_table(spark, root))
    q = approx_quantiles(rows, LOGISTIC_FEATURES, [0.5], accuracy=10_000)
    meds = q.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double")
                                                 .alias("approx_median")) for c in LOGISTIC_FEATURES])).alias("m"))
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in LOGISTIC_FEATURES])
    cnt = counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("count"))
                                            for c in LOGISTIC_FEATURES])).alias("n"))
    return meds.select("m.*").join(cnt.select("n.*"), "feature")
