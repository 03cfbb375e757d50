"""Inputs at the edge: heavy values, absent classes, tables stored as folders, files added later."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from braise.operators import evaluation
from braise.operators.quantiles import kth_values
from braise.runtime import session_table
from braise.streaming.jobs import _source

SCORES = "INCENDIE int, fire_probability double"


def test_ranks_between_two_heavy_values_are_found(spark):
    df = spark.createDataFrame([(float(v),) for v in [1] * 40 + [2] * 3 + [5] * 40], "v double")
    ranks = [1, 40, 41, 43, 44, 83]
    found = kth_values(df, ["v"], {"v": ranks}, {"v": 83}, rank_limit=2)
    assert [found["v", k] for k in ranks] == [1, 1, 2, 2, 5, 5]


def test_curves_of_no_rows_and_of_one_class(spark):
    empty = spark.createDataFrame([], SCORES)
    assert evaluation.roc_auc(empty).first()[0] is None
    assert evaluation.pr_auc(empty).first()[0] is None
    assert evaluation.average_precision(empty).first()[0] is None
    assert evaluation.roc_curve(empty).count() == 1
    assert evaluation.pr_curve(empty).count() == 1
    assert evaluation.roc_auc(spark.createDataFrame([(0, 0.2), (0, 0.4)], SCORES)).first()[0] is None


def test_histogram_bins_agree_with_their_edges(spark):
    scores = spark.createDataFrame([(0, i / 100) for i in range(101)], SCORES)
    rows = evaluation.score_histogram(scores).collect()
    for r in rows:
        last = r["bin"] == len(rows)
        inside = sum(r["lower"] <= i / 100 and (last or i / 100 < r["upper"]) for i in range(101))
        assert r["rows"] == inside


def test_stream_reads_a_table_stored_as_folder(spark, data_dir):
    alerts = spark.read.parquet(f"{data_dir}/sf0.001/fire_alerts.parquet")
    top = tempfile.mkdtemp(prefix="braise-folder-", dir="/tmp")
    alerts.repartition(3).write.parquet(f"{top}/fire_alerts.parquet")
    for path in (f"{top}/fire_alerts.parquet", f"{data_dir}/sf0.001/fire_alerts.parquet"):
        stream = _source(spark, path, alerts.schema, 10)
        name = f"alerts_{abs(hash(path))}"
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == alerts.count()


def test_session_table_sees_a_file_added_to_a_nested_partition(spark):
    top = tempfile.mkdtemp(prefix="braise-session-", dir="/tmp")
    spark.range(3).selectExpr("id", "1 AS a", "2 AS b").coalesce(1).write.partitionBy("a", "b").parquet(f"{top}/t.parquet")
    build = lambda: spark.read.parquet(f"{top}/t.parquet").agg(F.count("*").alias("n"))
    assert session_table(spark, "braise_nested", top, build).first()["n"] == 3
    [part] = Path(top).glob("t.parquet/a=1/b=2/*.parquet")
    (part.parent / "added.parquet").write_bytes(part.read_bytes())
    assert session_table(spark, "braise_nested", top, build).first()["n"] == 6


def test_session_table_sees_a_file_added_to_its_source(spark):
    top = tempfile.mkdtemp(prefix="braise-session-", dir="/tmp")
    build = lambda: spark.read.parquet(f"{top}/t.parquet").agg(F.count("*").alias("n"))
    for rows in (3, 6):
        spark.range(3).write.mode("append").parquet(f"{top}/t.parquet")
        assert session_table(spark, "braise_added", top, build).first()["n"] == rows
