"""Rating classifiers and their hyperparameters, built on MLlib.

All are trained on ``features`` and a ``label`` from 0 to 4, and predict five class probabilities.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starsift.functions.expressions import let
from starsift.ml.forest import fit_sparse
from starsift.ml.network import stretches
from starsift.schema import RATINGS, SEED

log = logging.getLogger(__name__)

# Row limit for a hyperparameter search trial of a forest on term features without dimensionality reduction.
UNREDUCED_FOREST_ROWS = 1_000_000

# MLlib's networks and trees densify every row. Up to this row count, that is cheaper than running Python tasks.
FEW_ROWS = 10_000

_ORDINAL_THRESHOLDS = list(range(len(RATINGS) - 1))


class Classifier:
    kind: ClassVar[str]
    # Solvers run hundreds of stages. With fewer rows per task, launch overhead exceeds compute time.
    rows_per_task: ClassVar[int] = 2000
    max_rows: int | None = None

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> PipelineModel:
        raise NotImplementedError

    def tasks_for(self, n_rows: int) -> int:
        return math.ceil(n_rows / self.rows_per_task)

    def with_chances(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add ``_chances``, an array of the five class probabilities."""
        return model.transform(examples).withColumn(
            "_chances", vector_to_array("probability")
        )

    def importances(self, model: PipelineModel) -> np.ndarray | None:
        """Return feature importances, or None if the classifier does not provide them."""
        return None


def _warn_not_converged(kind: str, max_iter: int) -> None:
    log.warning(
        "A fit of %s stopped at its limit of %d iterations without converging.",
        kind,
        max_iter,
    )


@dataclass(frozen=True)
class Logistic(Classifier):
    """Multinomial logistic regression. ``c`` is the inverse regularization strength.

    With ``standardized``, the penalty weights each coefficient by its feature's standard deviation.
    Without it, features on very different scales, such as rare terms and the numeric features, make
    MLlib's solver stall.
    """

    kind: ClassVar[str] = "logreg"
    rows_per_task: ClassVar[int] = 25_000
    c: float = 0.03
    penalty: str = "l1"
    standardized: bool = True
    tolerance: float = 1e-3
    max_iter: int = 2000

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> PipelineModel:
        estimator = LogisticRegression(
            family="multinomial",
            # MLlib averages the loss over the rows, whereas c scales the summed loss.
            regParam=1 / (self.c * n_rows),
            elasticNetParam={"l1": 1.0, "l2": 0.0}[self.penalty],
            standardization=self.standardized,
            maxIter=self.max_iter,
            tol=self.tolerance,
        )
        model = estimator.fit(examples)
        if model.summary.totalIterations >= self.max_iter:
            _warn_not_converged(self.kind, self.max_iter)
        return PipelineModel([model])

    def importances(self, model: PipelineModel) -> np.ndarray:
        return np.abs(model.stages[0].coefficientMatrix.toArray()).mean(axis=0)


@dataclass(frozen=True)
class EncoderHead(Logistic):
    """A linear classification head on the embeddings of a frozen text encoder."""

    kind: ClassVar[str] = "encoder_head"
    penalty: str = "l2"


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest. If ``max_rows`` is set, it trains on a random sample of at most that many labelled rows.

    The vocabulary and scaler are always fitted on all rows.
    """

    kind: ClassVar[str] = "rf"
    n_estimators: int = 100
    max_depth: int = 8
    min_leaf: int = 3
    bootstrap: bool = True
    max_rows: int | None = None

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> PipelineModel:
        estimator = RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            bootstrap=self.bootstrap,
            # Most terms are absent from a node's rows, so with thousands of features sqrt yields too few useful splits.
            featureSubsetStrategy=str(
                math.ceil(max(math.sqrt(n_features), n_features / 20))
            ),
            cacheNodeIds=True,
            seed=SEED,
        )
        use_sparse = n_rows > FEW_ROWS and self.max_depth > 0
        return PipelineModel(
            [
                (
                    fit_sparse(estimator, examples, n_rows, n_features)
                    if use_sparse
                    else estimator.fit(examples)
                )
            ]
        )

    def importances(self, model: PipelineModel) -> np.ndarray:
        return model.stages[0].featureImportances.toArray()


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees.

    MLlib's GBTs are binary, but ratings are ordinal. A single model therefore learns whether a rating
    exceeds a threshold, with the threshold as an extra feature (Li and Lin, 2007). A rating's
    probability is the difference between the cumulative probabilities at its two thresholds. This
    takes a fifth of the passes of one-vs-rest.
    """

    kind: ClassVar[str] = "hist_gb"
    rows_per_task: ClassVar[int] = 5000
    max_iter: int = 60
    lr: float = 0.2
    max_depth: int = 2
    min_leaf: int = 20

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> PipelineModel:
        exploded_df = examples.withColumn("_bar", explode(lit(_ORDINAL_THRESHOLDS)))
        estimator = GBTClassifier(
            featuresCol="_question",
            maxIter=self.max_iter,
            stepSize=self.lr,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            seed=SEED,
        )
        return PipelineModel(
            [
                estimator.fit(
                    _append_threshold_feature(exploded_df).withColumn(
                        "label", expr("double(label > _bar)")
                    )
                )
            ]
        )

    def with_chances(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        for threshold in _ORDINAL_THRESHOLDS:
            predictions_df = model.transform(
                _append_threshold_feature(examples.withColumn("_bar", lit(threshold)))
            )
            examples = predictions_df.select(
                *examples.columns,
                vector_to_array("probability")[0].alias(f"_up_to{threshold}"),
            )
        # Sort to restore monotonicity in the rare cases where cumulative probabilities are out of order.
        cumulative = sort_array(
            array(
                lit(0.0),
                *(f"_up_to{threshold}" for threshold in _ORDINAL_THRESHOLDS),
                lit(1.0),
            )
        )
        probabilities = let(
            cumulative,
            lambda cdf: array(*(cdf[rating] - cdf[rating - 1] for rating in RATINGS)),
        )
        return examples.withColumn("_chances", probabilities)

    def importances(self, model: PipelineModel) -> np.ndarray:
        without_threshold = model.stages[0].featureImportances.toArray()[:-1]
        return without_threshold / (without_threshold.sum() or 1)


def _append_threshold_feature(examples: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=["features", "_bar"], outputCol="_question"
    ).transform(examples)


@dataclass(frozen=True)
class Perceptron(Classifier):
    """A neural network with one hidden layer, trained with early stopping.

    It has no regularization, so training to convergence would overfit. Every tenth row is held out
    for validation, and training stops when a round of ``stretch`` iterations gives a relative
    improvement in validation loss below ``tolerance``.
    """

    kind: ClassVar[str] = "mlp"
    stretch: ClassVar[int] = 20
    hidden: int = 64
    tolerance: float = 0.05
    max_iter: int = 2000

    def tasks_for(self, n_rows: int) -> int:
        # Each task sends a full gradient, so for large inputs scale task size as well as task count.
        return (
            math.isqrt(super().tasks_for(n_rows))
            if n_rows > FEW_ROWS
            else super().tasks_for(n_rows)
        )

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> PipelineModel:
        flagged_df = examples.withColumn(
            "watched", monotonically_increasing_id() % 10 == 9
        )
        train_df = flagged_df.filter("NOT watched")
        validation_df = flagged_df.filter("watched") if n_rows >= 10 else flagged_df
        network = MultilayerPerceptronClassifier(
            layers=[n_features, self.hidden, len(RATINGS)],
            maxIter=min(self.stretch, self.max_iter),
            seed=SEED,
        )
        best_model, best_loss = None, math.inf
        iter_fits = stretches if n_rows > FEW_ROWS else _iter_dense_fits
        with closing(iter_fits(network, train_df, validation_df)) as fits:
            for _ in range(0, self.max_iter, self.stretch):
                (model, loss), previous_best_loss = next(fits), best_loss
                if loss < best_loss:
                    best_model, best_loss = model, loss
                if loss > (1 - self.tolerance) * previous_best_loss:
                    break
            else:
                _warn_not_converged(self.kind, self.max_iter)
        # The initial weights would otherwise be saved with the model as text.
        best_model.clear(best_model.initialWeights)
        return PipelineModel([best_model])


def _iter_dense_fits(
    network: MultilayerPerceptronClassifier,
    fitted_rows: DataFrame,
    watched_rows: DataFrame,
) -> Iterator[tuple[MultilayerPerceptronClassificationModel, float]]:
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss")
    while True:
        model = network.fit(fitted_rows)
        yield model, evaluator.evaluate(model.transform(watched_rows))
        network.setInitialWeights(model.weights)


CLASSIFIERS = {
    cls.kind: cls for cls in (Logistic, Forest, Perceptron, BoostedTrees, EncoderHead)
}
