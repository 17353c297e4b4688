"""Test the distributed logistic regression fit against the KKT optimality conditions."""

from __future__ import annotations

import numpy as np

from wattshed.llm.regression import RIDGE, SPARSITY, fit_weights, logistic
from wattshed.sources.storage import materialize


def test_fitted_weights_satisfy_kkt_conditions_on_full_dataset(spark):
    rng = np.random.default_rng(4)
    features = rng.random((3000, 600)) * (rng.random((3000, 600)) < 0.02)
    features[:, 11] = features[:, 10]
    labels = rng.random(3000) < logistic(8 * features[:, 5:25].sum(axis=1) - 3)
    rows = [
        (bool(label), np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for label, row in zip(labels, features)
    ]
    train_df = spark.createDataFrame(
        rows, "toxic boolean, terms array<int>, amounts array<double>"
    )
    prior = np.where(np.arange(600) < 8, 4.0, 0)
    weights, bias = fit_weights(materialize(train_df.repartition(3)), prior, -4.0)

    errors = logistic(features @ weights + bias) - labels
    gradient = errors @ features + RIDGE * (weights - prior) + SPARSITY * (prior == 0)
    assert abs(errors.sum() + RIDGE * (bias + 4)) < 1e-6
    assert (
        weights.min() == 0
        and gradient.min() > -1e-6
        and gradient[weights > 0].max() < 1e-6
    )
