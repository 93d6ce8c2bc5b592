"""Model fitting, scoring, reports and persistence.

Training rows are synthetic, made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchwright.operators.features import FEATURE_ORDER
from matchwright.plans import jobs


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Minimize 0.5|w|^2 + sum log-loss with an unpenalized intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-14:
            break
    return w


def synthetic(n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.uniform(-1, 1, n), rng.integers(0, 2, n), rng.uniform(0, 30, n),
                         rng.choice([9999.0, *rng.uniform(-50, 3000, 20)], n)])
    z = -1.0 + 2.5 * x[:, 0] + 0.7 * x[:, 1] + 0.02 * x[:, 2] - 0.0003 * x[:, 3]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(float)
    return x, y


def test_match_probability_rows_on_tables(spark, data_dir):
    base = str(data_dir / "sf0.01")
    probs = jobs.match_probability(spark, base)
    feats = jobs.candidate_features(spark, base)
    assert probs.count() == feats.count()
    assert probs.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0


def test_training_report_support(spark, data_dir):
    base = str(data_dir / "sf0.001")
    rep = {r["class_name"]: r for r in jobs.match_model_train(spark, base).collect()}
    n = jobs._training_features(spark, base).count()
    assert rep["accuracy"]["support"] == -(-n * 2 // 10)
    assert rep["0"]["support"] + rep["1"]["support"] == rep["accuracy"]["support"]


def test_boosted_trees_beat_the_majority_class_on_holdout(spark, data_dir):
    base = str(data_dir / "sf0.01")
    out = jobs.boosted_trees_match_fit(spark, base).toPandas()
    assert len(out) > 0 and out["match_probability"].between(0, 1).all()
    accuracy = (out["prediction"] == out["label"]).mean()
    majority = max(out["label"].mean(), 1 - out["label"].mean())
    assert accuracy > majority
