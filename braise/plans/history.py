"""What happened at a cell before and around a fire: dry spells, and earlier fires nearby.

Both jobs put the labels next to the panel's days and use one window per
cell, so the panel is shuffled once, with only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from braise.plans.defaults import CELL
from braise.plans.fires import fire_labels
from braise.plans.weather import weather_feature_panel

#: Distance between neighbouring cells in the units of their names.
CELL_STEP = 80


def _day_number(date: Column) -> Column:
    return F.unix_date(date).cast("int")


def _date_number(day: Column) -> Column:
    """Days since 1970 as yyyymmdd."""
    return F.date_format(F.date_from_unix_date(day), "yyyyMMdd").cast("int")


def _panel_days(panel: DataFrame, *columns: str) -> DataFrame:
    return panel.select(*CELL, _day_number(F.to_date(F.col("DATE").cast("string"), "yyyyMMdd")).alias("day"), *columns)


def _fire_days(labels: DataFrame) -> DataFrame:
    return labels.select(*CELL, _day_number(F.make_date("ANNEE", "MOIS", "JOUR")).alias("day"),
                         F.col("NB_INCENDIES").alias("fires"), F.col("SURFACE_TOTALE_M2").alias("burnt_m2"))


def dry_spells(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Every longest run of a cell's dry days on consecutive calendar days, with the fires dated within it.

    A day is dry when its rain is null or zero.  A wet day or one without a
    panel row ends the spell, so the day number less the row number is the
    same throughout a spell and differs between spells.
    """
    dry = _panel_days(panel.where(F.coalesce("PRELIQ", F.lit(0.0)) == 0))
    rows = dry.join(_fire_days(labels), [*CELL, "day"], "left")
    number = F.row_number().over(Window.partitionBy(*CELL).orderBy("day"))
    return (rows.withColumn("spell", F.col("day") - number).groupBy(*CELL, "spell")
            .agg(_date_number(F.min("day")).alias("start_date"), _date_number(F.max("day")).alias("end_date"),
                 F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("fires"), F.lit(0)).cast("long").alias("fires"),
                 F.coalesce(F.sum("burnt_m2"), F.lit(0.0)).alias("burnt_m2"))
            .drop("spell"))


def fire_recurrence(panel: DataFrame, labels: DataFrame, days: int = 365) -> DataFrame:
    """Per panel cell-day, the days since the cell's last fire and the recent fires in it and in its neighbours.

    Only fires before the day count, so the columns can be model inputs.
    Each fire day is copied to the eight cells around it; copies that fall
    on no panel cell meet no panel row.
    """
    fires = _fire_days(labels)
    steps = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
             for x in (-CELL_STEP, 0, CELL_STEP) for y in (-CELL_STEP, 0, CELL_STEP)]
    own = (F.col("step.x") == 0) & (F.col("step.y") == 0)
    events = fires.withColumn("step", F.explode(F.array(*steps))).select(
        *[(F.col(c) + F.col(f"step.{axis}")).cast("int").alias(c) for c, axis in zip(CELL, "xy")], "day",
        F.lit(None).cast("int").alias("DATE"), F.when(own, F.col("day")).alias("fire_day"),
        F.when(own, F.col("fires")).alias("here"), F.when(~own, F.col("fires")).alias("nearby"))
    rows = _panel_days(panel, "DATE").unionByName(events, allowMissingColumns=True)
    before = Window.partitionBy(*CELL).orderBy("day")
    recent = before.rangeBetween(-days, -1)
    counts = rows.select(
        *CELL, "DATE", (F.col("day") - F.max("fire_day").over(before.rangeBetween(Window.unboundedPreceding, -1)))
        .cast("int").alias("days_since_fire"),
        F.coalesce(F.sum("here").over(recent), F.lit(0)).cast("long").alias(f"fires_{days}d"),
        F.coalesce(F.sum("nearby").over(recent), F.lit(0)).cast("long").alias(f"nearby_fires_{days}d"))
    return counts.where(F.col("DATE").isNotNull())


# --- jobs over a folder of raw tables ---------------------------------------------------------


def dry_spell_fires(spark: SparkSession, root: str) -> DataFrame:
    """Dry spells of every cell and the fires that started in them."""
    return dry_spells(weather_feature_panel(spark, root), fire_labels(spark, root))


def fire_recurrence_features(spark: SparkSession, root: str) -> DataFrame:
    """Earlier fires at and around every panel cell-day, as further model inputs."""
    return fire_recurrence(weather_feature_panel(spark, root), fire_labels(spark, root))
