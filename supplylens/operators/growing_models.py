"""Logistic models on growing history, all fitted together.

A model that is trained anew each period learns from all earlier rows, so a row belongs to the
training data of every later period. Instead of one fit for each period, each Newton step of all
models is a single pass over the rows: a task adds every row to the sums of all models that it
belongs to, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-10
MAX_STEPS = 100


@dataclass
class PeriodModel:
    """The model for one period. ``weights`` start with the intercept and belong to standardized features."""

    period: int
    n_train: int
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray

    def raw_weights(self) -> np.ndarray:
        """Intercept and weights for features as they are."""
        slopes = self.weights[1:] / self.deviation
        return np.concatenate([[self.weights[0] - slopes @ self.mean], slopes])


def untrained(rows: DataFrame, numeric: Sequence[str], others: int, period: str, first: int) -> list[PeriodModel]:
    """A model for each period from ``first`` on that has rows and earlier ones, with the mean and
    population deviation of the numeric features over the earlier rows. One row per period is collected."""
    moments = rows.groupBy(period).agg(
        F.count(F.lit(1)), *[F.avg(c) for c in numeric], *[F.var_pop(c) for c in numeric]
    ).sort(period).collect()
    models = []
    n, mean, squares = 0, np.zeros(len(numeric)), np.zeros(len(numeric))
    for at, count, *found in moments:
        if at >= first and n:
            deviation = np.sqrt(squares / n)
            # A constant feature tells nothing: an endless deviation makes it 0 in every row.
            deviation[deviation == 0] = np.inf
            models.append(PeriodModel(
                at, n, np.append(mean, np.zeros(others)), np.append(deviation, np.ones(others)), np.zeros(1 + len(mean) + others)
            ))
        means, variances = np.array(found[: len(numeric)], float), np.array(found[len(numeric) :], float)
        squares = squares + variances * count + (means - mean) ** 2 * n * count / (n + count)
        mean = mean + (means - mean) * count / (n + count)
        n += count
    return models


def pass_over_rows(rows: DataFrame, features: Sequence[str], label: str, period: str, models: list[PeriodModel]) -> np.ndarray:
    """For each model the log loss over its rows, its gradient and its Hessian, in one row of numbers."""
    width = 1 + len(features)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), 1 + width + width**2))
        for batch in batches:
            x = np.column_stack([batch[f].to_numpy(zero_copy_only=False).astype(float) for f in features])
            y, at = batch[label].to_numpy(), batch[period].to_numpy()
            for model, sums_of_model in zip(models, total, strict=True):
                earlier = at < model.period
                z = np.column_stack([np.ones(earlier.sum()), (x[earlier] - model.mean) / model.deviation])
                margin = z @ model.weights
                p = np.exp(-np.logaddexp(0, -margin))
                sums_of_model[0] += np.logaddexp(0, np.where(y[earlier] == 1, -margin, margin)).sum()
                sums_of_model[1 : 1 + width] += (p - y[earlier]) @ z
                sums_of_model[1 + width :] += ((z * (p * (1 - p))[:, None]).T @ z).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = rows.select(*features, label, period).mapInArrow(sums, "at long, value double")
    found = np.zeros(len(models) * (1 + width + width**2))
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        found[at] = value
    return found.reshape(len(models), -1)


def fit_growing(
    rows: DataFrame, numeric: Sequence[str], dummies: Sequence[str], label: str, period: str, first: int
) -> list[PeriodModel]:
    """The L2-penalised logistic model of each period from ``first`` on, trained on all earlier periods.

    Minimises 0.5 |w|^2 + the summed log loss over standardized numeric features and dummies; the
    intercept is free. ``rows`` is read once for each Newton step, so pass a stored table. A step
    that raises the loss of a model is halved for that model.
    """
    features = [*numeric, *dummies]
    models = untrained(rows, numeric, len(dummies), period, first)
    penalty = np.diag([0.0] + [1.0] * len(features))
    best = [(np.inf, m.weights) for m in models]
    for _ in range(MAX_STEPS if models else 0):
        largest = 0.0
        for k, (model, sums) in enumerate(zip(models, pass_over_rows(rows, features, label, period, models), strict=True)):
            width = len(model.weights)
            loss = sums[0] + 0.5 * model.weights @ penalty @ model.weights
            if loss > best[k][0] * (1 + 1e-12):
                following = (model.weights + best[k][1]) / 2
            else:
                best[k] = loss, model.weights
                gradient = sums[1 : 1 + width] + penalty @ model.weights
                following = model.weights - np.linalg.solve(sums[1 + width :].reshape(width, width) + penalty, gradient)
            largest = max(largest, np.abs(following - model.weights).max())
            model.weights = following
        if largest < TOLERANCE:
            break
    return models


def score_periods(rows: DataFrame, features: Sequence[str], period: str, models: list[PeriodModel]) -> DataFrame:
    """The rows of every period that has a model, with ``score``, the probability it gives them."""
    table = rows.sparkSession.createDataFrame(
        [(m.period, m.raw_weights().tolist()) for m in models], f"{period} int, _weights array<double>"
    )
    terms = F.zip_with("_weights", F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features]), lambda w, x: w * x)
    margin = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    # One row for each period.
    return rows.join(F.broadcast(table), period).withColumn("score", 1 / (1 + F.exp(-margin))).drop("_weights")
