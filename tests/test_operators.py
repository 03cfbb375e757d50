"""Small exact cases for the column, window, join, sampling, preprocessing and evaluation operators."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from braise.functions.calendar import date_parts_int, season_encoding
from braise.functions.lambert import reproject_lambert2e_to_l93, reproject_lonlat
from braise.functions.text import digits_number, parse_plain_decimal, strip_ws
from braise.operators import evaluation as E
from braise.operators import preprocess as P
from braise.operators import windows as W
from braise.operators.asof import asof_backward, year_spine
from braise.operators.filters import exclude_codes, filter_date_range
from braise.operators.quantiles import exact_medians
from braise.operators.sampling import stratified_flag, undersample
from braise.operators import spatial
from braise.operators.spatial import nearest_cell
from braise.plans import vegetation
from braise.plans.training import dryness_by_cell_year
from braise.plans.vegetation import tree_statistics
from braise.plans.weather import feature_panel
from braise.sources.schemas import TREE_COLUMNS, WEATHER


def test_date_range_keeps_both_ends(spark):
    df = spark.createDataFrame([(20141231,), (20150101,), (20241231,), (20250101,)], "DATE int")
    assert sorted(r[0] for r in filter_date_range(df, "DATE", 20150101, 20241231).collect()) == [20150101, 20241231]


def test_date_parts_and_season(spark):
    df = season_encoding(date_parts_int(spark.createDataFrame([(20241231,), (20240715,)], "DATE int")))
    rows = {r["DATE"]: r for r in df.collect()}
    assert (rows[20241231]["ANNEE"], rows[20241231]["MOIS"], rows[20241231]["JOUR"]) == (2024, 12, 31)
    assert rows[20240715]["SIN_SAISON"] == pytest.approx(-0.566406, abs=1e-6)
    assert rows[20240715]["COS_SAISON"] == pytest.approx(-0.824126, abs=1e-6)


def _series(spark, values, col="x"):
    return spark.createDataFrame([(1, 1, i, v) for i, v in enumerate(values)], f"LAMBX int, LAMBY int, DATE int, {col} double")


def test_rolling_sum_and_dry_days(spark):
    df = _series(spark, [1.0, None, 0.0, 2.0])
    keys = ["LAMBX", "LAMBY"]
    out = df.select("DATE", W.rolling_sum("x", keys, "DATE", 3).alias("s"),
                    W.rolling_dry_days("x", keys, "DATE", 3).alias("d")).orderBy("DATE").collect()
    assert [r["s"] for r in out] == [1.0, 1.0, 1.0, 2.0]
    assert [r["d"] for r in out] == [0, 1, 2, 2]
    full = df.select("DATE", W.rolling_sum("x", keys, "DATE", 30).alias("s"),
                     W.rolling_dry_days("x", keys, "DATE", 30).alias("d")).orderBy("DATE").collect()
    assert [r["s"] for r in full] == [1.0, 1.0, 1.0, 3.0]
    assert [r["d"] for r in full] == [0, 1, 2, 2]


def test_rolling_mean_skips_null(spark):
    df = _series(spark, [None, 10.0, None, 20.0])
    out = df.select("DATE", W.rolling_mean("x", ["LAMBX", "LAMBY"], "DATE", 7).alias("m")).orderBy("DATE").collect()
    assert [r["m"] for r in out] == [None, 10.0, 10.0, 15.0]


def test_lag_difference(spark):
    df = _series(spark, [float(v) for v in range(1, 9)])
    out = df.select("DATE", W.lag_difference("x", ["LAMBX", "LAMBY"], "DATE", 7).alias("d")).orderBy("DATE").collect()
    assert [r["d"] for r in out] == [None] * 7 + [7.0]


def test_text_parsing(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("NaN",), ("1d",), ("-",), ("",), (None,), ("+3",)], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal("v")).collect()]
    assert got == [12.5, None, None, None, None, None, 3.0]
    codes = spark.createDataFrame([("20G",), ("53CA",), ("12X3",), ("X",), (None,), ("5 3",)], "c string")
    assert [r[0] for r in codes.select(digits_number("c")).collect()] == [20, 53, 123, None, None, 53]
    s = spark.createDataFrame([(" \t01220 ",)], "c string").select(strip_ws("c")).first()[0]
    assert s == "01220"


def _trees(spark, rows):
    cols = ["CAMPAGNE", "IDP", "A", "ESPAR", "VEGET", "V", "HTOT", "AGE", "C13",
            "SFCOEUR", "SFDORGE", "SFGELIV", "SFGUI", "SFPIED"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_tree_statistics_flags_and_shares(spark):
    rows = [
        ("2020", "p", "1", "20G", "0", None, "10", None, None, None, None, None, "0", None),
        ("2020", "p", "2", "53CA", " 0 ", None, "20", None, None, None, None, None, None, None),
        ("2020", "p", "3", "12X3", "A", None, None, None, None, None, None, None, None, None),
        ("2020", "p", "4", "X", " ", None, None, None, None, None, None, None, None, None),
        ("2020", "p", None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    s = tree_statistics(_trees(spark, rows)).first()
    assert s["nb_arbres"] == 4
    assert s["nb_arbres_renseignes"] == 4 and s["nb_vivants"] == 2
    assert s["pct_mortalite"] == pytest.approx(0.5)
    assert s["pct_resineux"] == pytest.approx(0.4)
    assert s["pct_probleme_sanitaire"] == pytest.approx(0.2)
    assert s["volume_total"] == 0.0 and s["age_moyen"] is None
    assert s["hauteur_moyenne"] == pytest.approx(15.0)


def test_campaign_must_be_integer(spark):
    rows = [("20x0", "p", "1", "03", "0", "1", "1", "1", "1", None, None, None, None, None)]
    with pytest.raises(Exception):
        tree_statistics(_trees(spark, rows)).collect()


def test_overseas_exclusion_keeps_null(spark):
    df = spark.createDataFrame([("974",), ("975",), ("2A",), (None,)], "d string")
    assert sorted((r[0] or "") for r in exclude_codes(df, "d", ["971", "972", "973", "974", "976"]).collect()) == [
        "", "2A", "975"]


def test_projection_origins(spark):
    pts = spark.createDataFrame([(3.0, 46.5)], "lon double, lat double")
    r = reproject_lonlat(pts, "lon", "lat").first()
    assert r["X_L93"] == pytest.approx(700000.0, abs=1e-6) and r["Y_L93"] == pytest.approx(6600000.0, abs=1e-6)
    cells = spark.createDataFrame([(6000, 22000)], "LAMBX int, LAMBY int")
    c = reproject_lambert2e_to_l93(cells, "LAMBX", "LAMBY").first()
    assert c["X_L93"] == pytest.approx(649399.42, abs=1.0) and c["Y_L93"] == pytest.approx(6633524.57, abs=1.0)


def test_nearest_cell_far_points_and_ties(spark):
    cells = spark.createDataFrame([(0, 0, 0.0, 0.0), (1, 0, 8000.0, 0.0)], "LAMBX int, LAMBY int, X_L93 double, Y_L93 double")
    pts = spark.createDataFrame([(1, 4000.0, 0.0), (2, 100000.0, 0.0), (3, None, 5.0)], "id int, x double, y double")
    out = {r["id"]: r for r in nearest_cell(pts, cells, "x", "y").collect()}
    assert (out[1]["LAMBX"], out[1]["DIST_MAILLE_M"]) == (0, 4000.0)
    assert (out[2]["LAMBX"], out[2]["DIST_MAILLE_M"]) == (1, 92000.0)
    assert out[3]["LAMBX"] is None


def test_nearest_cell_equals_brute_force(spark):
    import random
    rnd = random.Random(3)
    cells = [(i, j, i * 8000.0 + rnd.uniform(-50, 50), j * 8000.0 + rnd.uniform(-50, 50))
             for i in range(6) for j in range(4)]
    pts = [(k, rnd.uniform(-300000, 300000), rnd.uniform(-200000, 250000)) for k in range(300)]
    cdf = spark.createDataFrame(cells, "LAMBX int, LAMBY int, X_L93 double, Y_L93 double")
    pdf = spark.createDataFrame(pts, "id int, x double, y double")
    got = {r["id"]: (r["LAMBX"], r["LAMBY"]) for r in nearest_cell(pdf, cdf, "x", "y").collect()}
    for k, x, y in pts:
        best = min(cells, key=lambda c: ((x - c[2]) ** 2 + (y - c[3]) ** 2, c[0], c[1]))
        assert got[k] == (best[0], best[1])


def test_points_are_not_multiplied_by_the_cells_around_them(spark):
    from braise.operators.spatial import _round
    cells = spark.createDataFrame([(i, j, i * 8000.0, j * 8000.0) for i in range(3) for j in range(3)],
                                  "LAMBX int, LAMBY int, cx double, cy double")
    points = spark.createDataFrame([(8100.0, 7900.0), (1e6, 1e6)], "px double, py double")
    best = _round(points, cells, "px", "py", "cx", "cy", ["LAMBX", "LAMBY"], 8000.0)
    assert {r["px"]: r["__best"] and tuple(r["__best"]) for r in best.collect()} == {8100.0: (20000.0, 1, 1), 1e6: None}
    # Points need no grouping: only the cells are aggregated.
    assert "Aggregate [px" not in best._jdf.queryExecution().optimizedPlan().toString()


def test_trees_are_shuffled_once(spark):
    trees = spark.createDataFrame([], ", ".join(f"{c} string" for c in TREE_COLUMNS))
    plan = tree_statistics(trees)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_plots_that_may_hold_repeats_are_searched_for_them(spark, monkeypatch):
    def tree(plot, number, volume="1"):
        return ("2020", plot, number, "03", "0", volume, *[None] * 8)

    rows = [tree("unique", str(i)) for i in range(1, 200)] + [tree("repeats", "1")] * 2 + [tree("repeats", "2")]
    rows += [tree("same number", "1"), tree("same number", "1", "2"), tree("no number", None), tree("no number", None)]
    searched, search = [], vegetation.unique_trees
    monkeypatch.setattr(vegetation, "unique_trees", lambda trees: searched.append(trees) or search(trees))
    found = {r["IDP"]: (r["nb_arbres"], r["volume_total"]) for r in tree_statistics(_trees(spark, rows)).collect()}
    assert found == {"unique": (199, 199.0), "repeats": (2, 2.0), "same number": (2, 3.0), "no number": (0, 1.0)}
    assert {r["IDP"] for r in searched[0].collect()} == {"repeats", "same number", "no number"}


def test_weather_is_shuffled_once(spark):
    empty = spark.createDataFrame([], WEATHER)
    plan = feature_panel(empty, empty)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_far_points_meet_few_squares_of_a_large_grid(spark):
    cells = (spark.range(10_000).select((F.col("id") % 100).alias("LAMBX"), F.floor(F.col("id") / 100).alias("LAMBY"))
             .select("LAMBX", "LAMBY", (F.col("LAMBX") * 8000.0).alias("__cx"), (F.col("LAMBY") * 8000.0).alias("__cy")))
    points = spark.range(200).select((-500_000.0 - F.col("id")).alias("__px"), (F.col("id") * 4000.0).alias("__py"))
    found = spatial._search_tree(points, cells, ["LAMBX", "LAMBY"], 8000.0, 4, 792_000.0)
    got = {r["__py"]: (r["__best"]["LAMBX"], r["__best"]["LAMBY"]) for r in found.collect()}
    # Half of the points lie midway between two cells; the smaller one wins.
    assert got == {k * 4000.0: (0, min(k // 2, 99)) for k in range(200)}


def test_asof_takes_whole_latest_survey(spark):
    surveys = spark.createDataFrame([(1, 1, 2016, 40.0), (1, 1, 2018, None)],
                                    "LAMBX int, LAMBY int, CAMPAGNE int, AGE double")
    spine = year_spine(surveys, ["LAMBX", "LAMBY"], 2015, 2019)
    out = asof_backward(spine, surveys, ["LAMBX", "LAMBY"], "ANNEE", "CAMPAGNE", ["CAMPAGNE", "AGE"])
    rows = sorted((r["ANNEE"], r["CAMPAGNE"], r["AGE"]) for r in out.collect())
    assert rows == [(2015, None, None), (2016, 2016, 40.0), (2017, 2016, 40.0), (2018, 2018, None),
                    (2019, 2018, None)]


def _labelled(spark, pos, neg):
    rows = [(i, 1) for i in range(pos)] + [(1000 + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "k int, y int")


def test_undersample_is_exact_and_stable(spark):
    df = _labelled(spark, 3, 100)
    a = undersample(df, "y", ["k"], 20, 42)
    assert a.count() == 63 and a.where("y = 1").count() == 3
    b = undersample(df.repartition(7), "y", ["k"], 20, 42)
    assert sorted(r["k"] for r in a.collect()) == sorted(r["k"] for r in b.collect())
    with pytest.raises(ValueError):
        undersample(_labelled(spark, 3, 50), "y", ["k"], 20, 42)


def test_stratified_flag_sizes(spark):
    df = _labelled(spark, 7, 130)
    flagged = df.withColumn("v", stratified_flag(df, "y", ["k"], 0.15, 42))
    counts = {r["y"]: r["n"] for r in flagged.where("v").groupBy("y").count().withColumnRenamed("count", "n").collect()}
    assert counts == {1: 1, 0: 20}


def test_median_and_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"])["x"] == (2.5, 4)
    stats = P.standardization_values(df, ["x"]).first()
    assert stats["mean"] == pytest.approx(4.0) and stats["scale"] == pytest.approx(3.535534, abs=1e-6)


def test_ordinal_and_one_hot(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    test = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id int, c string")
    codes = {r["id"]: r["c"] for r in P.ordinal_encode(test, ["c"], train).collect()}
    assert codes == {1: 0, 2: 1, 3: -1}
    hot, names = P.one_hot_encode(test, ["c"], train)
    got = {r["id"]: tuple(r[n] for n in names) for r in hot.collect()}
    assert got == {1: (1.0, 0.0), 2: (0.0, 1.0), 3: (0.0, 0.0)}


def _scores(spark):
    rows = [(0.9, 1), (0.9, 0), (0.7, 1), (0.3, 0), (0.2, 1), (0.1, 0)]
    return spark.createDataFrame(rows, "fire_probability double, INCENDIE int")


def test_curve_areas(spark):
    s = _scores(spark)
    assert E.roc_auc(s).first()[0] == pytest.approx(0.611111, abs=1e-6)
    assert E.average_precision(s).first()[0] == pytest.approx(0.588889, abs=1e-6)
    assert E.pr_auc(s).first()[0] == pytest.approx(0.627778, abs=1e-6)


def test_threshold_and_confusion(spark):
    pred = E.apply_threshold(_scores(spark), 0.3)
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in E.confusion_matrix(pred).collect()}
    assert cm == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 1}


def test_histogram_bins(spark):
    h = E.score_histogram(_scores(spark), 50).orderBy("bin").collect()
    assert len(h) == 50 and sum(r["rows"] for r in h) == 6 and h[-1]["rows"] == 2
    assert math.isclose(h[0]["lower"], 0.1)


def test_holdout_report(spark):
    pred = E.apply_threshold(_scores(spark), 0.3)
    got = {r["metric"]: r["value"] for r in E.holdout_report(pred).collect()}
    want = {"accuracy": 0.5, "balanced_accuracy": 0.5, "roc_auc": 0.611111, "average_precision": 0.588889,
            "precision_1": 0.5, "recall_1": 2 / 3, "support_1": 3.0, "precision_0": 0.5, "recall_0": 1 / 3,
            "support_0": 3.0, "support_macro avg": 6.0}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6), k
    assert len(got) == 4 + 4 * 4


def test_dryness_by_cell_year_matches_brute_force(spark):
    feats = ["T_MOY_7J", "HU_MOY_7J", "PLUIE_30J", "JOURS_SANS_PLUIE_30J", "SWI"]
    # Odd rows: a month outside the season, NULL features, a cell-year without fire days.
    rows = [(1, 1, 2020, 6, 1, 20.0, 50.0, 3.0, 10, 0.2), (1, 1, 2020, 7, 0, 25.0, None, 0.0, 20, 0.1),
            (1, 1, 2020, 11, 1, 5.0, 90.0, 40.0, 0, 0.9), (1, 1, 2021, 5, 0, None, 60.0, 1.0, 5, None),
            (2, 1, 2020, 8, 1, 30.0, 30.0, 0.0, 25, 0.05), (2, 1, 2020, 8, 1, 28.0, 35.0, None, 24, 0.07)]
    schema = ("LAMBX int, LAMBY int, ANNEE int, MOIS int, INCENDIE int, T_MOY_7J double, HU_MOY_7J double, "
              "PLUIE_30J double, JOURS_SANS_PLUIE_30J int, SWI double")
    got = {(r["LAMBX"], r["LAMBY"], r["ANNEE"]): r for r in dryness_by_cell_year(spark.createDataFrame(rows, schema)).collect()}

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    season_rows = [r for r in rows if 5 <= r[3] <= 10]
    assert set(got) == {r[:3] for r in season_rows}
    for key, out in got.items():
        mine = [r for r in season_rows if r[:3] == key]
        assert out["season_days"] == len(mine) and out["fire_days"] == sum(r[4] for r in mine)
        for i, c in enumerate(feats, start=5):
            for name, keep in ((f"mean_{c}", mine), (f"fire_day_mean_{c}", [r for r in mine if r[4] == 1])):
                want = mean([r[i] for r in keep])
                assert (out[name] is None) if want is None else out[name] == pytest.approx(want), (key, name)


def test_table_summaries(spark):
    from braise.operators import summaries as S
    a = spark.createDataFrame([(1, 1, 2.0), (1, 1, None), (2, 1, float("nan"))], "LAMBX int, LAMBY int, v double")
    b = spark.createDataFrame([(2, 1, 1.0), (None, 3, 4.0)], "LAMBX int, LAMBY int, v double")
    both = S.union_all(a, b)
    assert both.count() == 5
    assert sorted((tuple(r) for r in S.distinct_cells(both).collect()), key=repr) == sorted([(1, 1), (2, 1), (None, 3)], key=repr)
    counts = {r["LAMBX"]: r["rows"] for r in S.value_counts(both, "LAMBX").collect()}
    assert counts == {1: 2, 2: 2, None: 1}
    m = S.missing_report(both, ["LAMBX", "v"]).first()
    assert (m["rows"], m["missing"]) == (5, 3) and m["share"] == pytest.approx(0.6)
    per = {r["LAMBY"]: r["missing"] for r in S.missing_report(both, ["v"], by=["LAMBY"]).collect()}
    assert per == {1: 2, 3: 0}
    assert [r["v"] for r in S.preview(both.where(F.col("v") > 0), 2, ["v"]).collect()] == [1.0, 2.0]


def test_delivered_cells_equal_panel_cells(spark):
    from braise.plans import weather
    from braise.sources.schemas import WEATHER
    nan = float("nan")

    def row(x, date, t, ff=1.0):
        values = [t, ff] + [0.0] * (len(WEATHER.fields) - 5)
        return (x, 1, date, *values)

    rows = [
        row(1, 20200101, 5.0), row(1, 20200101, 6.0),          # only day conflicts: cell 1 is left out
        row(2, 20200101, 5.0), row(2, 20200101, 5.0),          # exact copies: one version
        row(3, 20200101, nan), row(3, 20200101, None),         # NaN reads as NULL: one version
        row(4, 20200101, -0.0), row(4, 20200101, 0.0),         # signed zeros are equal
        row(5, 20200101, 1.0, None), row(5, 20200102, 2.0),    # a NULL measure
        row(6, 20140101, 1.0),                                 # outside the period
    ]
    hist = spark.createDataFrame(rows[:6], WEATHER)
    recent = spark.createDataFrame(rows[6:], WEATHER)
    want = sorted(tuple(r) for r in weather.panel_cells(weather.feature_panel(hist, recent)).collect())
    got = sorted(tuple(r) for r in weather.delivered_panel_cells(hist, recent).collect())
    assert got == want == [(2, 1), (3, 1), (4, 1), (5, 1)]


def test_session_table_builds_once_per_source(spark):
    from braise.runtime import session_table
    calls = []

    def build(v):
        calls.append(v)
        return spark.createDataFrame([(v,)], "v int")

    first = session_table(spark, "braise_test", "/data/a", lambda: build(1))
    again = session_table(spark, "braise_test", "/data/a", lambda: build(2))
    other = session_table(spark, "braise_test", "/data/b", lambda: build(3))
    assert calls == [1, 3]
    assert [r["v"] for r in again.collect()] == [1] == [r["v"] for r in first.collect()]
    assert [r["v"] for r in other.collect()] == [3]


def test_training_rows_take_their_cell_years_survey_and_their_days_fire(spark):
    from pyspark.sql import functions as F

    from braise.plans.defaults import PANEL_COLUMNS, VEGETATION_PAYLOAD
    from braise.plans.training import join_training

    days = [(80, 80, 20160701), (80, 80, 20160702), (80, 80, 20170701), (160, 80, 20160701), (240, 80, 20160701)]
    panel = spark.createDataFrame(days, "LAMBX int, LAMBY int, DATE int").withColumn("ANNEE", (F.col("DATE") / 10000).cast("int"))
    panel = panel.withColumns({c: F.lit(1.5) for c in PANEL_COLUMNS if c not in panel.columns})
    surveys = spark.createDataFrame([(80, 80, 2016, "a"), (80, 80, 2017, None), (160, 80, 2017, "b")], "LAMBX int, LAMBY int, ANNEE int, IDP string")
    surveys = surveys.withColumns({c: F.lit(2.5) for c in VEGETATION_PAYLOAD if c != "IDP"})
    fires = spark.createDataFrame([(80, 80, 2016, 7, 2), (160, 80, 2016, 7, 1), (400, 80, 2016, 7, 1)],
                                  "LAMBX int, LAMBY int, ANNEE int, MOIS int, JOUR int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in join_training(panel, surveys, fires)
             .select("LAMBX", "LAMBY", "DATE", "IDP", "age_moyen", "INCENDIE").collect()}
    assert found == dict(zip(days, [("a", 2.5, 0), ("a", 2.5, 1), (None, 2.5, 0), (None, None, 1), (None, None, 0)]))
