"""Class-balanced ridge logistic models for many periods at once, each fitted on the rows before its period.

Every pass over the rows serves all models: a task adds each row to the
gradient and the curvature of the models that may see it.  Newton's method
needs some ten passes, whatever the number of models.  What a pass returns is
one small matrix for each model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
#: A model is done when no standardised coefficient moves by more than this.
TOLERANCE = 1e-9


@dataclass
class Scaled:
    """How a model reads its inputs: gaps take ``fills``, then come ``means`` and ``scales``.  ``weights`` are by class."""

    fills: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    weights: tuple[float, float]


@dataclass
class _Search:
    """One model's search: the best point so far, the step tried from it, and how much of the step."""

    best: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    share: float = 1.0
    done: bool = False
    point: np.ndarray = field(init=False)

    def __post_init__(self):
        self.point = self.best

    def move(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take the next step from the values at ``point``, or half the last one if it led upwards."""
        if loss > self.loss + 1e-12 * abs(self.loss):
            self.share /= 2
        else:
            self.best, self.loss, self.share = self.point, loss, 1.0
            self.step = -np.linalg.solve(curvature, gradient)
        self.point = self.best + self.share * self.step
        self.done = np.abs(self.share * self.step).max() < TOLERANCE


def _pass(rows: DataFrame, features: list[str], label: str, period: str, models: dict[int, Scaled],
          points: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per model the sums over its rows: loss, gradient and curvature in one flat array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            periods, fires = (batch.column(c).to_numpy(zero_copy_only=False) for c in (period, label))
            inputs = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features]).astype(float)
            for name, point in points.items():
                seen, model = periods < name, models[name]
                if not seen.any():
                    continue
                x = inputs[seen]
                x = np.column_stack([(np.where(np.isnan(x), model.fills, x) - model.means) / model.scales, np.ones(len(x))])
                fire = fires[seen] == 1
                weight = np.where(fire, model.weights[1], model.weights[0])
                z = x @ point
                p = 0.5 * (1 + np.tanh(z / 2))
                loss = weight @ np.logaddexp(0, np.where(fire, -z, z))
                total = np.concatenate([[loss], x.T @ (weight * (p - fire)), ((x.T * (weight * p * (1 - p))) @ x).ravel()])
                sums[name] = sums.get(name, 0) + total
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
                                         names=["model", "sums"])

    parts = rows.mapInArrow(add, "model int, sums array<double>").select("model", F.posexplode("sums").alias("at", "value"))
    out = {name: np.zeros(1 + len(point) + len(point) ** 2) for name, point in points.items()}
    for r in parts.groupBy("model", "at").agg(F.sum("value").alias("value")).collect():
        out[r["model"]][r["at"]] = r["value"]
    return out


def fit_growing(rows: DataFrame, features: list[str], label: str, period: str, models: dict[int, Scaled],
                c: float = 1.0) -> dict[int, np.ndarray]:
    """The coefficients, and last the intercept, of the model for each period in ``models``.

    A model sees the rows whose ``period`` comes before its own, and they hold
    both classes.  It minimises ``c`` times the weighted log-loss plus half the
    squared norm of its standardised coefficients; the intercept is free.
    ``rows`` is read in every pass, so pass a stored or persisted table.
    """
    size = len(features) + 1
    penalty = np.append(np.ones(size - 1), 0.0)
    searches = {name: _Search(np.zeros(size), np.zeros(size)) for name in models}
    for _ in range(MAX_PASSES):
        open_ = {name: s for name, s in searches.items() if not s.done}
        if not open_:
            return {name: s.point for name, s in searches.items()}
        sums = _pass(rows.select(period, label, *features), features, label, period, models, {n: s.point for n, s in open_.items()})
        for name, search in open_.items():
            loss, gradient, curvature = c * sums[name][0], c * sums[name][1:size + 1], c * sums[name][size + 1:].reshape(size, size)
            search.move(loss + (penalty * search.point ** 2).sum() / 2, gradient + penalty * search.point, curvature + np.diag(penalty))
    raise RuntimeError(f"the models of {[n for n, s in searches.items() if not s.done]} did not settle in {MAX_PASSES} passes")
