"""Test the sparse random forest implementation against MLlib."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier

from starsift.ml import classifiers, forest
from starsift.ml.classifiers import Forest
from tests.made_up_vectors import examples, make_features_and_labels


def predict_probabilities(model, df):
    return np.array(
        [
            row.probability.toArray()
            for row in model.transform(df).select("probability").collect()
        ]
    )


def test_tree_matches_mllib_without_random_sampling(spark, monkeypatch):
    monkeypatch.setattr(forest, "_BLOCK_CELLS", 30 * 250)
    df = examples(spark, *make_features_and_labels(2000, 30, 0.05))
    estimator = RandomForestClassifier(
        numTrees=1,
        maxDepth=5,
        minInstancesPerNode=25,
        bootstrap=False,
        featureSubsetStrategy="30",
        seed=1,
    )
    actual = forest.fit_sparse(estimator, df, 2000, 30)
    expected = estimator.fit(df)
    assert actual.totalNumNodes == expected.totalNumNodes > 20
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    assert predict_probabilities(actual, df) == pytest.approx(
        predict_probabilities(expected, df)
    )


def test_large_wide_dataset_uses_sparse_fit_on_all_rows(spark, monkeypatch, tmp_path):
    matrix, labels = make_features_and_labels(1500, 300, 0.01)
    matrix[:, 10], matrix[:, 11] = 0, 3
    df = examples(spark, matrix, labels)
    monkeypatch.setattr(classifiers, "FEW_ROWS", 1499)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("The rows were made dense."),
    )
    classifier = Forest(n_estimators=60, max_depth=4)
    model = classifier.fit(df, 1500, 300)
    importances = classifier.importances(model)
    assert set(np.argsort(importances)[-5:]) == {0, 1, 2, 3, 299}
    assert (
        importances.sum() == pytest.approx(1)
        and importances[10] == importances[11] == 0
    )
    assert list(classifier.importances(classifier.fit(df, 1500, 300))) == list(
        importances
    )

    model.save(str(tmp_path / "model"))
    assert (
        predict_probabilities(PipelineModel.load(str(tmp_path / "model")), df)
        == predict_probabilities(model, df)
    ).all()
    [nodes_path] = tmp_path.glob("model/stages/*/data")
    sample_sizes = [
        row.nodeData.rawCount
        for row in spark.read.parquet(str(nodes_path))
        .filter("nodeData.id = 0")
        .collect()
    ]
    assert (
        len(sample_sizes) == 60
        and len(set(sample_sizes)) > 20
        and np.mean(sample_sizes) == pytest.approx(1500, rel=0.01)
    )


def test_fit_on_dense_data_is_comparable_to_mllib(spark):
    matrix, labels = make_features_and_labels(1500, 12, 1.0)
    df = examples(spark, matrix, labels)
    estimator = RandomForestClassifier(
        numTrees=60, maxDepth=5, featureSubsetStrategy="4", seed=1
    )
    actual = forest.fit_sparse(estimator, df, 1500, 12)
    expected = estimator.fit(df)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=0.04
    )
    assert (
        np.abs(
            predict_probabilities(actual, df) - predict_probabilities(expected, df)
        ).mean()
        < 0.025
    )


def test_all_zero_features_predict_class_priors(spark):
    df = examples(spark, np.zeros((4, 9)), np.array([0.0, 2.0, 2.0, 2.0]))
    estimator = RandomForestClassifier(
        numTrees=2, bootstrap=False, featureSubsetStrategy="3", seed=1
    )
    assert (
        predict_probabilities(forest.fit_sparse(estimator, df, 4, 9), df).tolist()
        == [[0.25, 0, 0.75, 0, 0]] * 4
    )
