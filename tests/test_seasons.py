"""Season models against plain numpy on small made-up rows."""

import math
import tempfile

import numpy as np
import pytest

from braise.plans import seasons
from braise.plans.defaults import LOGISTIC_FEATURES, VEGETATION_INPUTS, WEATHER_INPUTS

SCHEMA = "ANNEE int, INCENDIE int, " + ", ".join(f"{c} {'int' if c in ('MOIS', 'JOUR') else 'double'}" for c in LOGISTIC_FEATURES)


def _rows(seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for year in (2015, 2016, 2018, 2019):
        for i in range(160):
            values = {c: float(round(rng.normal(), 2)) for c in LOGISTIC_FEATURES} | {"MOIS": int(rng.integers(4, 12)), "JOUR": int(rng.integers(1, 29))}
            fire = int(year > 2015 and rng.random() < 1 / (1 + math.exp(2 - 2 * values["T"] + values["volume_total"])))
            for c in VEGETATION_INPUTS:
                if rng.random() < 0.2 or c == "age_moyen":
                    values[c] = None
            values |= {"SSI": 0.1, "T": None if i % 40 == 0 else values["T"]}
            rows.append((year, fire, *values.values()))
    return rows


def _inputs(rows, year, before):
    kept = [r for r in rows if (r[0] < year if before else r[0] == year) and 5 <= r[2 + LOGISTIC_FEATURES.index("MOIS")] <= 10
            and all(r[2 + LOGISTIC_FEATURES.index(c)] is not None for c in WEATHER_INPUTS)]
    return np.array([r[2:] for r in kept], float), np.array([r[1] for r in kept])


@pytest.fixture(scope="module")
def report(spark):
    return {r["test_year"]: tuple(r)[1:] for r in seasons.backtest(spark.createDataFrame(_rows(), SCHEMA).repartition(5)).collect()}


def test_models_are_the_optimum_of_their_earlier_years(spark):
    rows = _rows()
    table = seasons.complete_rows(spark.createDataFrame(rows, SCHEMA)).persist()
    models = seasons.fit_seasons(table, seasons.year_summaries(table), [2016, 2018, 2019, 2020])
    assert models.keys() == {2018, 2019, 2020}
    for year, model in models.items():
        x, y = _inputs(rows, year, True)
        medians = [np.nanmedian(c) if (~np.isnan(c)).any() else 0.0 for c in x.T]
        x = np.where(np.isnan(x), medians, x)
        deviation = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
        assert np.allclose(model.medians, np.where([c in VEGETATION_INPUTS for c in LOGISTIC_FEATURES], medians, 0))
        assert np.allclose(model.means, x.mean(axis=0)) and np.allclose(model.scales, deviation)
        z = np.column_stack([(x - x.mean(axis=0)) / deviation, np.ones(len(x))])
        point = np.append(model.coefficients, model.intercept)
        weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
        gradient = z.T @ (weight * (1 / (1 + np.exp(-z @ point)) - y)) + np.append(point[:-1], 0)
        assert np.abs(gradient).max() < 1e-6


def test_report_of_each_season(spark, report):
    rows = _rows()
    assert report.keys() == {2016, 2018, 2019}
    assert report[2016][1] == 0 and report[2016][4:] == (None,) * 4
    table = seasons.complete_rows(spark.createDataFrame(rows, SCHEMA)).persist()
    models = seasons.fit_seasons(table, seasons.year_summaries(table), [2018, 2019])
    for year, m in models.items():
        (x, y), (_, before) = _inputs(rows, year, False), _inputs(rows, year, True)
        z = (np.where(np.isnan(x), m.medians, x) - m.means) / m.scales @ np.array(m.coefficients) + m.intercept
        p = 1 / (1 + np.exp(-z))
        hit, order = p >= 0.3, np.argsort(-p)
        area = np.mean([(a > b) + (a == b) / 2 for a in p[y == 1] for b in p[y == 0]])
        precision = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
        expected = (len(before), before.sum(), len(y), y.sum(), area, (precision * y[order]).sum() / y.sum(),
                    y[hit].mean(), hit[y == 1].mean())
        assert np.allclose(report[year], np.array(expected, float))


def test_a_later_year_changes_no_earlier_season(spark, report):
    changed = [r if r[0] < 2019 else (r[0], 1 - r[1], *(None if v is None else v + 1 for v in r[2:])) for r in _rows()]
    found = {r["test_year"]: tuple(r)[1:] for r in seasons.backtest(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert found[2016] == report[2016] and np.allclose(np.array(found[2018], float), np.array(report[2018], float), atol=1e-9)
    assert found[2019] != report[2019]


def test_saved_model_gives_the_same_forecast(spark):
    table = seasons.complete_rows(spark.createDataFrame(_rows(), SCHEMA)).persist()
    model = seasons.fit_seasons(table, seasons.year_summaries(table), [2020])[2020]
    path = tempfile.mkdtemp(prefix="braise-models-", dir="/tmp") + "/model"
    with pytest.raises(FileNotFoundError):
        seasons.load_model(spark, path)
    seasons.save_model(spark, model, path)
    assert seasons.load_model(spark, path) == model
    panel = spark.createDataFrame([(1, 1, 20200701, 2020, *r[1:]) for r in _rows(2)[:50]], "LAMBX int, LAMBY int, DATE int, " + SCHEMA).drop(*VEGETATION_INPUTS)
    none = spark.createDataFrame([], "LAMBX int, LAMBY int, ANNEE int, " + ", ".join(f"{c} double" for c in VEGETATION_INPUTS))
    scores = seasons.forecast(model, panel, none).collect()
    assert len(scores) == 48 and all(0 <= r["fire_probability"] <= 1 for r in scores)
    assert all(r["predicted_fire"] == (r["fire_probability"] >= 0.3) for r in scores)
