"""Test classifier holdout accuracy and hyperparameter search tracking."""

from dataclasses import replace

import numpy as np
import pytest

from starsift.ml.classifiers import BoostedTrees, Forest, Logistic, Perceptron
from starsift.ml.examples import held, labelled
from starsift.ml.features import FeatureLearner, FeatureSettings
from starsift.ml.model import RatingModel, ModelSettings
from starsift.plans import features
from starsift.sources.tables import load
from tests.support import assert_same_table, by, frame


@pytest.mark.parametrize("c", [0.0003, 0.015, 1.0])
def test_logistic_fit_is_near_optimal_across_regularization_strengths(
    spark, data_dir, c
):
    feature_settings = FeatureSettings(
        tfidf_max_features=2000, text_weight=0.4, numeric_weight=2.0
    )
    model_settings = ModelSettings(Logistic(c=c, penalty="l2"), feature_settings)
    with held(
        labelled(load(spark, data_dir, "split_rows").filter("split = 'train'"))
    ) as train:
        model = RatingModel.fit(model_settings, train, FeatureLearner(train.rows, []))
        rows = model.space.transform(train.rows).collect()
    x = np.array([[*row.features.toArray(), 1] for row in rows])
    y = np.eye(5)[[row.overall - 1 for row in rows]]
    penalty = x.var(axis=0, ddof=1)[:, None] / c

    def loss_and_gradient(w):
        p = np.exp(x @ w) / np.exp(x @ w).sum(axis=1, keepdims=True)
        return (
            -np.log(p[y == 1]).sum() + (penalty * w * w).sum() / 2,
            x.T @ (p - y) + penalty * w,
        )

    [fitted] = model.stages.stages
    actual = optimum = lookahead = np.vstack(
        [fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray()]
    )
    preconditioner = np.linalg.inv(x.T @ x / 2 + np.diag(penalty[:, 0] + 1e-9))
    for i in range(150):
        previous = optimum
        optimum = lookahead - preconditioner @ loss_and_gradient(lookahead)[1]
        lookahead = optimum + i / (i + 3) * (optimum - previous)
    assert loss_and_gradient(actual)[0] == pytest.approx(
        loss_and_gradient(optimum)[0], rel=0.01
    )


@pytest.mark.parametrize(
    "classifier",
    [
        Logistic(penalty="l1", max_iter=5),
        Forest(n_estimators=5),
        BoostedTrees(max_iter=2),
        Perceptron(max_iter=3),
    ],
    ids=lambda classifier: classifier.kind,
)
def test_save_and_load_preserve_predictions_with_missing_classes(
    spark, awkward_dir, tmp_path, classifier
):
    df = load(spark, awkward_dir, "split_rows")
    with held(labelled(df.filter("split = 'train' AND overall IN (1, 3)"))) as train:
        model = RatingModel.fit(
            ModelSettings(classifier), train, FeatureLearner(train.rows, ["the"])
        )
    model.save(spark, str(tmp_path))
    loaded = RatingModel.load(spark, str(tmp_path))
    assert loaded.recipe == model.recipe
    assert_same_table(loaded.predict(df).toArrow(), model.predict(df).toArrow())


def test_forest_respects_max_rows_and_is_independent_of_partitioning(spark, tiny_dir):
    df = labelled(load(spark, tiny_dir, "split_rows"))
    forests = []
    model_settings = ModelSettings(Forest(n_estimators=3, max_rows=40))
    learner = FeatureLearner(df, [])
    for input_df in (df, df.repartition(3)):
        with held(input_df) as train:
            forests.extend(
                RatingModel.fit(model_settings, train, learner).stages.stages
            )
    assert forests[0].featureImportances == forests[1].featureImportances
    assert forests[0].summary.predictions.count() == 40
