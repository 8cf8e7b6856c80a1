"""Test multilayer perceptron training for large datasets against NumPy and MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from starsift.ml import classifiers, network
from starsift.ml.classifiers import Perceptron
from tests.made_up_vectors import examples, make_features_and_labels


def log_loss(model, df):
    return MulticlassClassificationEvaluator(metricName="logLoss").evaluate(
        model.transform(df)
    )


@pytest.mark.parametrize("filled", [0.03, 1.0])
def test_loss_matches_mllib_and_gradient_matches_finite_differences(
    spark, monkeypatch, filled
):
    for name, value in {"_BLOCK_ROWS": 64, "_SLAB_ENTRIES": 40, "_FAN_IN": 2}.items():
        monkeypatch.setattr(network, name, value)
    matrix, labels = make_features_and_labels(500, 60, filled)
    df = examples(spark, matrix, labels)
    layers = [60, 3, 5]
    model = MultilayerPerceptronClassifier(layers=layers, maxIter=2, seed=1).fit(df)

    def reference_loss(w):
        hidden = 1 / (1 + np.exp(-matrix @ w[:180].reshape(60, 3) - w[180:183]))
        exp_logits = np.exp(hidden @ w[183:198].reshape(3, 5) + w[198:])
        return -np.log(
            exp_logits[np.arange(500), labels.astype(int)] / exp_logits.sum(axis=1)
        ).mean()

    weights = model.weights.toArray()
    loss, gradient = network.loss_and_gradient(
        network.build_block_matrices(df, 60), layers, weights
    )
    assert loss == pytest.approx(log_loss(model, df), rel=1e-6)
    numerical_gradient = [
        (reference_loss(weights + h) - reference_loss(weights - h)) / 2e-5
        for h in np.eye(203) * 1e-5
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_large_dataset_reaches_comparable_loss_without_dense_iterations(
    spark, monkeypatch
):
    df = examples(spark, *make_features_and_labels(1500, 60, 0.03))
    perceptron = Perceptron(hidden=8, max_iter=40)
    original_fit = MultilayerPerceptronClassifier.fit
    dense_model = perceptron.fit(df, 1500, 60)
    dense_iterations = []

    def spy_fit(estimator, *args):
        dense_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, *args)

    monkeypatch.setattr(classifiers, "FEW_ROWS", 1499)
    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    assert (
        log_loss(perceptron.fit(df, 1500, 60), df)
        < 1.1 * log_loss(dense_model, df)
        < 0.7
    )
    assert not any(dense_iterations)
