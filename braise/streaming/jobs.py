"""Stream jobs that keep the daily tables current as raw rows arrive.

* Fire alert counts: a stateful ``dropDuplicates`` counts every exact row
  once across all batches, a streaming aggregation per department and day
  emits the changed days in update mode, and each micro-batch upserts them
  into a written table.
* Fire labels: the same exact de-duplication; each micro-batch geocodes and
  locates only its new fires (towns and cells are static) and adds their
  counts and areas to the written labels.  As every fire arrives once, the
  merge is a sum.
* Weather panel: each micro-batch appends its rows to a log and recomputes
  the panel of the cells it touched from their whole logged series (a late
  row changes the later windows of its cell), then replaces those cells'
  rows in the written panel.  Log and panel are bucketed by cell, so a
  batch reads and rewrites only the buckets of the cells it touched.

Stream state and output live under the shared checkpoint folder, so a job
that stops restarts from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from braise.plans.defaults import CELL, LABEL_COLUMNS, PANEL_COLUMNS
from braise.plans.fires import daily_labels, located_fires
from braise.plans.vegetation import panel_centres
from braise.plans.weather import feature_panel
from braise.runtime import checkpoint_dir, is_file
from braise.sources.readers import read_raw, table_path
from braise.sources.schemas import FIRE_COLUMNS, FIRES, WEATHER
from braise.streaming.tables import DEFAULT_BUCKETS, AppendLog, KeyedTable, touched_buckets

ALERT_COUNT_SCHEMA = T.StructType([
    T.StructField("departement", T.StringType()), T.StructField("alert_day", T.DateType()),
    T.StructField("alerts", T.LongType()), T.StructField("burnt_m2", T.DoubleType()),
])
LABEL_SCHEMA = T.StructType([
    T.StructField("LAMBX", T.IntegerType()), T.StructField("LAMBY", T.IntegerType()),
    T.StructField("ANNEE", T.IntegerType()), T.StructField("MOIS", T.IntegerType()),
    T.StructField("JOUR", T.IntegerType()), T.StructField("NB_INCENDIES", T.LongType()),
    T.StructField("SURFACE_TOTALE_M2", T.DoubleType()), T.StructField("INCENDIE", T.IntegerType()),
])
LABEL_KEYS = ["LAMBX", "LAMBY", "ANNEE", "MOIS", "JOUR"]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one stream's state and output under the shared checkpoint folder.

    In local mode without a configured folder, a fresh temporary folder is used.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="braise-streams-", dir="/tmp")
    return f"{base.rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:8]}"


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Watch a folder of Parquet files.  If ``path`` is a single file, only its name is watched in its folder.

    Without ``files_per_batch``, a batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    return handle


# --- fire alert counts -------------------------------------------------------------------------


def alert_counts_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = 1,
                        available_now: bool = True):
    """Start the alert-count stream from the fire files at ``source``; output under ``folder``."""
    table = KeyedTable(f"{folder}/table", ["departement", "alert_day"], ALERT_COUNT_SCHEMA)
    fires = _source(spark, source, FIRES, files_per_batch).dropDuplicates(FIRE_COLUMNS)
    days = (fires.where(F.col("date_premiere_alerte").isNotNull())
            .withColumn("alert_day", F.to_date(F.substring("date_premiere_alerte", 1, 10), "yyyy-MM-dd"))
            .groupBy("departement", "alert_day")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.coalesce(F.sum("surface_parcourue_m2"), F.lit(0.0)).alias("burnt_m2")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = days.writeStream.outputMode("update").foreachBatch(merge)
    return table, _run(writer, f"{folder}/checkpoint", available_now)


# --- fire labels -------------------------------------------------------------------------------


def labels_stream(spark: SparkSession, source: str, towns: DataFrame, centres: DataFrame, folder: str,
                  files_per_batch: int | None = 1, available_now: bool = True):
    """Start the label stream; towns and cell centres are static inputs."""
    table = KeyedTable(f"{folder}/table", LABEL_KEYS, LABEL_SCHEMA)
    fires = _source(spark, source, FIRES, files_per_batch).dropDuplicates(FIRE_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = daily_labels(located_fires(batch, towns, centres))
        old = table.read_touching(new).join(new.select(*LABEL_KEYS), LABEL_KEYS, "left_semi")
        summed = (old.unionByName(new).groupBy(*LABEL_KEYS)
                  .agg(F.sum("NB_INCENDIES").cast("long").alias("NB_INCENDIES"),
                       F.sum("SURFACE_TOTALE_M2").alias("SURFACE_TOTALE_M2"))
                  .withColumn("INCENDIE", F.lit(1)))
        table.upsert(summed.select(*LABEL_COLUMNS), batch_id)

    writer = fires.writeStream.outputMode("append").foreachBatch(merge)
    return table, _run(writer, f"{folder}/checkpoint", available_now)


# --- weather panel -----------------------------------------------------------------------------


def panel_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], WEATHER)
    return feature_panel(empty, empty).schema


def panel_stream(spark: SparkSession, sources: list[str], folder: str, files_per_batch: int | None = 1,
                 available_now: bool = True, buckets: int = DEFAULT_BUCKETS):
    """Start the panel stream over one or more weather file folders."""
    schema = panel_schema(spark)
    table = KeyedTable(f"{folder}/table", CELL + ["DATE"], schema, bucket_keys=CELL, buckets=buckets)
    log = AppendLog(f"{folder}/rows", WEATHER, bucket_keys=CELL, buckets=buckets)
    stream = _source(spark, sources[0], WEATHER, files_per_batch)
    for s in sources[1:]:
        stream = stream.unionByName(_source(spark, s, WEATHER, files_per_batch))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        # Log and panel share the bucketing by cell, so the batch's buckets are found once.
        hit = touched_buckets(batch, CELL, buckets)
        log.append(batch, batch_id, hit)
        cells = batch.select(*CELL).distinct()
        rows = log.read(session, hit).join(cells, CELL, "left_semi")
        empty = session.createDataFrame([], WEATHER)
        table.upsert(feature_panel(rows, empty).select(*PANEL_COLUMNS), batch_id, replace_keys=CELL, buckets=hit)
        batch.unpersist()

    writer = stream.writeStream.outputMode("append").foreachBatch(merge)
    return table, _run(writer, f"{folder}/checkpoint", available_now)


# --- jobs over a folder of raw tables ---------------------------------------------------------
#
# Each takes all files that wait for it in one batch.  A batch rewrites what it touches, and a file of a delivery may
# touch every bucket, so a backlog taken file by file would write the whole table once for each file.


def fire_alert_daily_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the alert-count stream over the fire table until caught up; return the written table."""
    folder = work_folder(spark, "fire-alert-counts")
    table, _ = alert_counts_stream(spark, table_path(root, "fire_alerts"), folder, files_per_batch=None)
    return table.read(spark)


def fire_labels_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the label stream over the fire table until caught up; return the written labels."""
    folder = work_folder(spark, "fire-labels")
    towns = read_raw(spark, root, "town_centres")
    table, _ = labels_stream(spark, table_path(root, "fire_alerts"), towns, panel_centres(spark, root), folder,
                             files_per_batch=None)
    return table.read(spark)


def weather_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the panel stream over both weather deliveries until caught up; return the written panel."""
    folder = work_folder(spark, "weather-panel")
    table, _ = panel_stream(spark, [table_path(root, "weather_hist"), table_path(root, "weather_recent")], folder,
                            files_per_batch=None)
    return table.read(spark)
