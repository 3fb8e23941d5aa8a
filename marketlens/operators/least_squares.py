"""Linear models over tables of any size: terms with interactions, errors and residuals.

A term is a column or the product of several, written ``a:b``.  Spark sums the centred
products of all terms in one pass; the equations left are as large as the number of
terms and are solved on Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.distributions import t_two_sided_p_values

INTERCEPT = "intercept"
# Least eigenvalue of the terms' correlations at which they still count as independent.
INDEPENDENT = 1e-10


def term(name: str) -> Column:
    return reduce(lambda a, b: a * b, (F.col(part).cast("double") for part in name.split(":")))


@dataclass
class LinearModel:
    """Estimates by term, the intercept first; ``estimates`` is None if the terms depend on each other or rows are too few."""

    terms: list[str]
    rows: int
    estimates: np.ndarray | None = None
    unscaled: np.ndarray | None = None  # variance of each estimate over that of the residuals

    def fitted(self) -> Column:
        if self.estimates is None:
            return F.lit(None).cast("double")
        return reduce(lambda a, b: a + b, (term(t) * float(e) for t, e in zip(self.terms, self.estimates[1:])), F.lit(float(self.estimates[0])))

    def summary(self, squared_residuals: float | None, squared_deviations: float | None) -> list[tuple]:
        """``(term, estimate, std_error, t_value, p_value, r_squared)`` per term."""
        names = [INTERCEPT, *self.terms]
        if self.estimates is None:
            return [(name, None, None, None, None, None) for name in names]
        free = self.rows - len(names)
        errors = np.sqrt(self.unscaled * squared_residuals / free)
        t = np.divide(self.estimates, errors, out=np.full(len(names), np.nan), where=errors > 0)
        p = t_two_sided_p_values(t, np.full(len(names), free))
        fit = 1 - squared_residuals / squared_deviations if squared_deviations else None
        known = lambda x: float(x) if np.isfinite(x) else None
        return [(n, float(e), float(s), known(tt), known(pp), fit) for n, e, s, tt, pp in zip(names, self.estimates, errors, t, p)]


def fit_least_squares(data: DataFrame, response: str, terms: list[str]) -> LinearModel:
    """Least squares of ``response`` on an intercept and the terms; rows with a null in any of them are left out."""
    columns = [f"x{i}" for i in range(len(terms) + 1)]
    values = data.select(*(term(t).alias(c) for t, c in zip([*terms, response], columns))).dropna()
    spread = values.agg(F.count(F.lit(1)).alias("rows"), *(f(c).alias(f"{n}{c}") for c in columns for n, f in (("m", F.avg), ("d", F.stddev_pop)))).first()
    model = LinearModel(terms, spread["rows"])
    mean, scale = (np.array([spread[f"{n}{c}"] for c in columns], dtype=float) for n in ("m", "d"))
    if model.rows <= len(terms) + 1 or not scale[:-1].all():
        return model
    scale[-1] = scale[-1] or 1
    centred = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(columns, mean, scale)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = values.agg(*(F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs)).first()
    products = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"s{i}_{j}"]
    among = products[:-1, :-1]
    if len(terms) and np.linalg.eigvalsh(among / model.rows)[0] < INDEPENDENT:
        return model
    slopes = np.linalg.solve(among, products[:-1, -1]) * scale[-1] / scale[:-1]
    inverse = np.linalg.inv(among) / np.outer(scale[:-1], scale[:-1])
    model.estimates = np.r_[mean[-1] - slopes @ mean[:-1], slopes]
    model.unscaled = np.r_[1 / model.rows + mean[:-1] @ inverse @ mean[:-1], np.diag(inverse)]
    return model
