"""Model operators on small tables built here from seeded random numbers (made up)."""

from __future__ import annotations

import numpy as np

from ticketlens.operators import models


def test_ridge_matches_closed_form_and_zeroes_constant_features(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3))
    x[:, 2] = 4.0  # a constant feature
    y = 2.0 + x @ np.array([1.5, -0.5, 0.0]) + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    fit = models.ridge_fit(df, ["a", "b", "c"], "y", alpha=1.0)
    xc = x - x.mean(axis=0)
    beta = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ (y - y.mean()))
    assert np.allclose(fit["coefficients"], beta, atol=1e-8)
    assert abs(fit["coefficients"][2]) < 1e-9
    assert np.isclose(fit["intercept"], y.mean() - x.mean(axis=0) @ beta)


def test_logistic_baseline_reaches_the_stationary_point(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    p = 1 / (1 + np.exp(-(0.5 + x @ np.array([1.0, -2.0]))))
    y = (rng.uniform(size=300) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)],
                               "a double, b double, resolved int")
    m = models.logistic_baseline(df, ["a", "b"])
    w, b = np.array(m.coefficients.toArray()), m.intercept
    q = 1 / (1 + np.exp(-(b + x @ w)))
    # Gradient of 1/2 |w|^2 + sum log-loss (intercept unpenalized).
    grad = np.concatenate([w + x.T @ (q - y), [np.sum(q - y)]])
    assert np.abs(grad).max() < 1e-4 * len(y)
