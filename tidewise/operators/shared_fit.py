"""Many logistic regressions over the same rows, fitted together.

Models that differ only in the rows, features or penalty they use would each
read the table once per step. Here every step is one pass for all of them: a
task adds up each model's loss, gradient and Hessian over its rows, Spark sums
these numbers over the tasks, and the driver takes one Newton step per model.
Only the sums leave the tasks, so their number depends on the models, not on
the rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fit:
    """One model: the parts of the rows it is fitted on, the places of its features, and its penalty.

    It minimizes the mean log loss plus half the penalty times the squared
    weights, taken on features divided by their sample standard deviation.
    """

    parts: frozenset[int]
    features: tuple[int, ...]
    penalty: float = 0.0


@dataclass
class _State:
    """A fit on its way: scaling of its inputs, the best weights so far and the ones to try next."""

    fit: Fit
    rows: int
    columns: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    trial: np.ndarray
    weights: np.ndarray | None = None
    loss: float = np.inf
    done: bool = False

    def step(self, sums: np.ndarray) -> None:
        """Take the tried weights if they are better, else go half the way back to the best ones."""
        size = len(self.trial)
        shrink = np.append(0.0, np.full(size - 1, self.fit.penalty))
        loss = sums[0] / self.rows + 0.5 * shrink @ self.trial ** 2
        if self.weights is not None and not loss <= self.loss + 1e-13 * abs(self.loss):
            self.trial = (self.weights + self.trial) / 2
            self.done = np.allclose(self.trial, self.weights, rtol=1e-12, atol=1e-12)
            return
        self.weights, self.loss = self.trial, loss
        slope = sums[1:size + 1] / self.rows - shrink * self.trial
        curve = sums[size + 1:].reshape(size, size) / self.rows + np.diag(shrink)
        move = np.linalg.pinv(curve, hermitian=True) @ slope
        self.trial = self.weights + move
        self.done = move @ slope < 1e-13

    def original(self, width: int) -> np.ndarray:
        """Intercept and weights on the features as given; unused and constant ones weigh 0."""
        out = np.zeros(width + 1)
        out[1 + self.columns] = self.weights[1:] / self.scale
        out[0] = self.weights[0] - out[1 + self.columns] @ self.center
        return out


def _start(fit: Fit, moments: dict[int, tuple]) -> _State | None:
    """Scaling of a fit's inputs from the moments of its parts; None if its rows lack a class."""
    own = [moments[p] for p in fit.parts if p in moments]
    n, positives = sum(m[0] for m in own), sum(m[1] for m in own)
    if not 0 < positives < n:
        return None
    counts = np.array([m[0] for m in own], float)[:, None]
    means, spreads = np.array([m[2] for m in own]), np.array([m[3] for m in own])
    mean = (counts * means).sum(axis=0) / n
    deviation = np.sqrt((counts * (spreads + (means - mean) ** 2)).sum(axis=0) / (n - 1))
    columns = np.array([i for i in fit.features if deviation[i] > 1e-9 * abs(mean[i])], int)
    return _State(fit, n, columns, mean[columns], deviation[columns], np.zeros(len(columns) + 1))


def _sums(models: list[_State], width: int):
    """For each model: log loss, gradient and Hessian over a task's rows, one number a row."""
    plans = [(sorted(m.fit.parts), m.columns, m.center, m.scale, m.trial) for m in models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(1 + len(p[-1]) + len(p[-1]) ** 2) for p in plans]
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            y, part = (batch[c].to_numpy(zero_copy_only=False) for c in ("label", "part"))
            for total, (parts, columns, center, scale, weights) in zip(totals, plans):
                own = np.isin(part, parts)
                z = np.column_stack([np.ones(own.sum()), (x[own][:, columns] - center) / scale])
                m = z @ weights
                p = np.exp(-np.logaddexp(0, -m))
                total[0] += np.logaddexp(0, m).sum() - m @ y[own]
                total[1:] += np.concatenate([z.T @ (y[own] - p), ((z.T * (p * (1 - p))) @ z).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(totals), dtype=np.int32), [len(t) for t in totals])),
             pa.array(np.concatenate([np.arange(len(t), dtype=np.int32) for t in totals])),
             pa.array(np.concatenate(totals))], ["model", "place", "value"])

    return run


def fit_together(rows: DataFrame, fits: Sequence[Fit], width: int, iterations: int = 100) -> list[np.ndarray | None]:
    """Intercept and ``width`` weights of every fit, or None where its rows lack a class.

    ``rows`` has ``features`` (array of ``width`` doubles), ``label`` (0 or 1)
    and ``part`` (int); rows without a label or part are left out. They are read
    once for each step, so callers persist them.
    """
    rows = rows.select("features", F.col("label").cast("double").alias("label"),
                       F.col("part").cast("int").alias("part")).dropna()
    x = [F.col("features")[i] for i in range(width)]
    moments = {r["part"]: (r["n"], r["positives"], r["means"], r["spreads"]) for r in rows.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("label").alias("positives"), F.array(*map(F.avg, x)).alias("means"),
        F.array(*map(F.var_pop, x)).alias("spreads")).collect()}  # one row a part
    states = [_start(fit, moments) for fit in fits]
    for _ in range(iterations):
        going = [s for s in states if s is not None and not s.done]
        if not going:
            break
        sums = rows.mapInArrow(_sums(going, width), "model int, place int, value double")
        found = sums.groupBy("model", "place").agg(F.sum("value").alias("value")).orderBy("model", "place").collect()
        for i, state in enumerate(going):
            state.step(np.array([r["value"] for r in found if r["model"] == i]))
    else:
        log.warning("%s of %s models still move after %s steps",
                    sum(s is not None and not s.done for s in states), len(fits), iterations)
    return [None if s is None else s.original(width) for s in states]
