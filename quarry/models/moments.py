"""Least-squares models from moments: counts, means and covariances.

A ridge-penalised linear model, its error and its correlation with the label
depend on the rows only through these sums. One aggregation per part of the
data therefore gives every fit and score that combines the parts, however many
settings are tried, and neither row order nor partitioning matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Rows, means and population covariances; the label is the last column."""

    n: int
    mean: np.ndarray
    cov: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        a, b = self.n / n, other.n / n
        apart = self.mean - other.mean
        return Moments(n, a * self.mean + b * other.mean, a * self.cov + b * other.cov + a * b * np.outer(apart, apart))


@dataclass(frozen=True)
class Line:
    """A linear model: one weight per feature, and the intercept."""

    weights: np.ndarray
    intercept: float

    def mean_prediction(self, rows: Moments) -> float:
        return float(self.weights @ rows.mean[:-1] + self.intercept)

    def rmse(self, rows: Moments) -> float:
        """Root mean squared difference of label and prediction."""
        apart = np.append(-self.weights, 1.0)
        off = rows.mean[-1] - self.mean_prediction(rows)
        return float(np.sqrt(max(apart @ rows.cov @ apart, 0.0) + off**2))

    def correlation(self, rows: Moments) -> float | None:
        """Pearson correlation of label and prediction; None if one is constant."""
        spread = (self.weights @ rows.cov[:-1, :-1] @ self.weights) * rows.cov[-1, -1]
        return float(self.weights @ rows.cov[:-1, -1] / np.sqrt(spread)) if spread > 0 else None


def moments_by(df: DataFrame, part: str, columns: Sequence[str]) -> dict[object, Moments]:
    """The moments of ``columns`` for each value of ``part``, in one pass.

    Rows must be complete in ``columns``. The result has one entry per part, so
    ``part`` must have few values, such as splits or files.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = df.groupBy(F.col(part).alias("part")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("mean"),
        F.array(*[F.covar_pop(columns[i], columns[j]) if i < j else F.var_pop(columns[i]) for i, j in pairs]).alias("cov"),
    )
    found = {}
    for row in sums.collect():
        cov = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["cov"]):
            cov[i, j] = cov[j, i] = value
        found[row["part"]] = Moments(row["n"], np.array(row["mean"]), cov)
    return found


def no_rows(columns: int) -> Moments:
    return Moments(0, np.zeros(columns), np.zeros((columns, columns)))


def fit_line(rows: Moments, reg: float, intercept: bool = True) -> Line:
    """The ridge-penalised least-squares line through ``rows``.

    The penalty on a weight is ``reg`` times the feature's variance over the
    label's standard deviation, so it does not depend on units. Constant
    features get the weight 0.
    """
    variance, spread = np.diag(rows.cov)[:-1], np.sqrt(rows.cov[-1, -1])
    squares = rows.cov if intercept else rows.cov + np.outer(rows.mean, rows.mean)
    weights, used = np.zeros(len(variance)), np.flatnonzero(variance > 0)
    scale = spread or (0.0 if intercept else abs(rows.mean[-1]))
    if len(used) and scale:
        own = squares[np.ix_(used, used)] + reg / scale * np.diag(variance[used])
        weights[used] = np.linalg.lstsq(own, squares[used, -1], rcond=None)[0]
    return Line(weights, float(rows.mean[-1] - weights @ rows.mean[:-1]) if intercept else 0.0)


def tune(
    fit: Moments, validate: Moments, regs: Sequence[float] = (0.1, 0.01), intercepts: Sequence[bool] = (False, True)
) -> list[tuple[float, bool, float]]:
    """Each setting with its error on ``validate`` after a fit on ``fit``."""
    return [(reg, own, fit_line(fit, reg, own).rmse(validate)) for reg in regs for own in intercepts]
