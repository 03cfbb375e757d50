"""Streams fed in several shuffled batches end with exactly the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from braise.plans import fires, weather
from braise.plans.vegetation import panel_centres
from braise.sources.readers import read_raw
from braise.sources.schemas import FIRES, TOWNS, WEATHER
from braise.streaming import jobs
from braise.streaming.tables import KeyedTable
from tests.compare import assert_same_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="braise-stream-test-", dir="/tmp")


def _feed(spark, df, scratch, name, parts):
    src = f"{scratch}/{name}-source"
    shuffled = df.withColumn("__part", F.abs(F.xxhash64(F.lit(11), *df.columns)) % parts)
    for p in range(parts):
        (shuffled.where(F.col("__part") == p).drop("__part").coalesce(1)
         .write.mode("append").parquet(src))
    return src


def test_fire_labels_stream_matches_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    raw = read_raw(spark, root, "fire_alerts")
    # Repeat a few rows so that copies arrive in different batches.
    src = _feed(spark, raw.unionByName(raw.limit(5)), scratch, "fires", 4)
    towns = read_raw(spark, root, "town_centres")
    table, _ = jobs.labels_stream(spark, src, towns, panel_centres(spark, root), f"{scratch}/labels")
    got = table.read(spark)
    want = fires.fire_labels(spark, root)
    assert_same_rows(got.collect(), got.columns, [tuple(r) for r in want.collect()], want.columns)


def test_alert_counts_stream_restarts_without_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    raw = read_raw(spark, root, "fire_alerts")
    src = _feed(spark, raw.unionByName(raw.limit(3)), scratch, "alerts", 3)
    out = f"{scratch}/alerts"
    jobs.alert_counts_stream(spark, src, out)
    # A second run from the same checkpoint finds nothing new and changes nothing.
    table, _ = jobs.alert_counts_stream(spark, src, out)
    got = table.read(spark)
    want = (raw.distinct().where(F.col("date_premiere_alerte").isNotNull())
            .groupBy("departement", F.to_date(F.substring("date_premiere_alerte", 1, 10)).alias("alert_day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.coalesce(F.sum("surface_parcourue_m2"), F.lit(0.0)).alias("burnt_m2")))
    assert_same_rows(got.collect(), got.columns, [tuple(r) for r in want.collect()], want.columns)


def test_weather_stream_matches_batch_panel(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    hist, recent = weather.read_weather(spark, root)
    src_h = _feed(spark, hist, scratch, "hist", 3)
    src_r = _feed(spark, recent, scratch, "recent", 2)
    table, _ = jobs.panel_stream(spark, [src_h, src_r], f"{scratch}/panel")
    got = table.read(spark)
    want = weather.feature_panel(hist, recent)
    assert_same_rows(got.collect(), got.columns, [tuple(r) for r in want.collect()], want.columns)


def test_replayed_batch_is_skipped(spark, scratch):
    schema = "k int, v long"
    table = KeyedTable(f"{scratch}/keyed", ["k"], spark.createDataFrame([], schema).schema)
    table.upsert(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    table.upsert(spark.createDataFrame([(2, 99)], schema), 1)
    table.upsert(spark.createDataFrame([(2, 12345)], schema), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 10), (2, 99)]


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    from braise.sources.sinks import committed_markers
    schema = spark.createDataFrame([], "k int, d int, v long").schema
    table = KeyedTable(f"{scratch}/bucketed", ["k", "d"], schema, bucket_keys=["k"], buckets=8)
    table.upsert(spark.createDataFrame([(k, d, k * 10 + d) for k in range(20) for d in range(3)], schema), 0)
    # Replacing by k alone drops every old day of key 5, and only key 5's bucket is written again.
    table.upsert(spark.createDataFrame([(5, 9, -1)], schema), 1, replace_keys=["k"])
    rows = sorted(tuple(r) for r in table.read(spark).collect())
    want = sorted([(k, d, k * 10 + d) for k in range(20) if k != 5 for d in range(3)] + [(5, 9, -1)])
    assert rows == want
    second = [t for _, t in committed_markers(spark, table.path) if t.startswith("batch-1|")]
    assert len(second) == 1 and len(second[0].split("|")[1].split(",")) == 1


#: Made-up rows: two fires in one town, and three days of weather in two cells.
BACKLOG = {
    "town_centres": (TOWNS, [{"code_insee": "31555", "latitude_centre": 43.6, "longitude_centre": 1.44}]),
    "fire_alerts": (FIRES, [{"numero": n, "departement": "31", "code_insee": "31555", "surface_parcourue_m2": 5.0,
                             "date_premiere_alerte": f"2020-07-0{n} 12:00:00"} for n in (1, 2)]),
    "weather_hist": (WEATHER, [{"LAMBX": 5000 + 80 * (d % 2), "LAMBY": 18000, "DATE": 20180701 + d, "T": 20.0} for d in range(6)]),
    "weather_recent": (WEATHER, [{"LAMBX": 5000, "LAMBY": 18000, "DATE": 20200701 + d, "T": 25.0} for d in range(6)]),
}


@pytest.mark.parametrize("job", [jobs.weather_features_stream, jobs.fire_alert_daily_counts_stream, jobs.fire_labels_stream])
def test_backlog_of_many_files_is_written_once(spark, scratch, job):
    for name, (schema, rows) in BACKLOG.items():
        table = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)
        table.repartition(3).write.parquet(f"{scratch}/raw/{name}.parquet")
    versions = {path.split("/table/")[1].split("/")[0] for path in job(spark, f"{scratch}/raw").inputFiles()}
    assert len(versions) == 1
