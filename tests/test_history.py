"""Dry spells, earlier fires and sample balance, on small made-up rows."""

import random
from datetime import date, timedelta

import pytest

from braise.plans.history import dry_spells, fire_recurrence
from braise.plans.modelling import sample_balance

CELLS = [(80, 80), (160, 80), (160, 160), (400, 80)]


def _number(day):
    return int(day.strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def days(spark):
    """Rain per cell and day over a leap day and a year's end, with gaps, and fires from before the first day on."""
    rng = random.Random(4)
    first = date(2019, 11, 1)
    rain = {(*c, first + timedelta(i)): rng.choice([None, 0.0, 0.0, 0.0, 2.5])
            for c in CELLS for i in range(500) if rng.random() < 0.95}
    fires = {(*rng.choice(CELLS), first + timedelta(rng.randint(-300, 499))): (rng.randint(1, 3), float(rng.randint(0, 9)))
             for _ in range(60)}
    panel = spark.createDataFrame([(x, y, _number(d), r) for (x, y, d), r in rain.items()],
                                  "LAMBX int, LAMBY int, DATE int, PRELIQ double")
    labels = spark.createDataFrame([(x, y, d.year, d.month, d.day, n, m) for (x, y, d), (n, m) in fires.items()],
                                   "LAMBX int, LAMBY int, ANNEE int, MOIS int, JOUR int, NB_INCENDIES long, "
                                   "SURFACE_TOTALE_M2 double")
    return rain, fires, panel, labels


def test_dry_spells_match_a_walk_over_the_days(days):
    rain, fires, panel, labels = days
    expected, one = set(), timedelta(1)
    for x, y, d in rain:
        if rain[x, y, d] or not rain.get((x, y, d - one), 1):
            continue
        end = d
        while not rain.get((x, y, end + one), 1):
            end += one
        inside = [fires.get((x, y, d + i * one), (0, 0.0)) for i in range((end - d).days + 1)]
        expected.add((x, y, _number(d), _number(end), len(inside), sum(n for n, _ in inside), sum(m for _, m in inside)))
    found = [tuple(r) for r in dry_spells(panel, labels).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_fire_recurrence_counts_earlier_fires_only(days):
    rain, fires, panel, labels = days
    found = {(r["LAMBX"], r["LAMBY"], r["DATE"]): tuple(r)[3:] for r in fire_recurrence(panel, labels).collect()}
    assert len(found) == len(rain)
    for x, y, d in rain:
        ages = [((d - day).days, n, (a, b) == (x, y)) for (a, b, day), (n, _) in fires.items()
                if day < d and abs(a - x) <= 80 and abs(b - y) <= 80]
        assert found[x, y, _number(d)] == (min((age for age, _, own in ages if own), default=None),
                                           sum(n for age, n, own in ages if own and age <= 365),
                                           sum(n for age, n, own in ages if not own and age <= 365))


def test_sample_balance_lists_years_without_a_row(spark):
    training = spark.createDataFrame([(2020, 7, 1), (2020, 7, 0), (2021, 6, 0), (2022, 1, 1)], "ANNEE int, MOIS int, INCENDIE int")
    found = sample_balance(training, training.where("ANNEE = 2020")).collect()
    assert {tuple(r) for r in found} == {(2020, 2, 1, 1), (2021, 0, 0, 0)}
