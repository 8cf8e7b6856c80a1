"""A rating model: a feature space and a classifier that are fitted, saved and applied together."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, lit, size

from starsift.bounded import create_small_dataframe
from starsift.functions.expressions import evaluate_once, position_of_max
from starsift.ml.classifiers import CLASSIFIERS, Classifier, EncoderHead
from starsift.ml.examples import Examples, held
from starsift.ml.features import (
    EmbeddingSpace,
    FeatureLearner,
    FeatureSettings,
    FeatureSpace,
)
from starsift.operators.evaluation import predictions_to_scores, summary_metrics
from starsift.operators.sampling import sample_per_class
from starsift.runtime import checkpoint
from starsift.schema import PROBABILITY_COLUMNS, RATINGS
from starsift.sources import files


@dataclass(frozen=True)
class ModelSettings:
    """Classifier and feature settings for a model. An encoder head ignores ``features``."""

    classifier: Classifier
    features: FeatureSettings = FeatureSettings()

    @property
    def kind(self) -> str:
        return self.classifier.kind

    @property
    def reads_embedding(self) -> bool:
        return isinstance(self.classifier, EncoderHead)

    def params(self) -> dict[str, Any]:
        """Return the settings as a flat dict, prefixing classifier parameters with the classifier kind."""
        feature_params = {} if self.reads_embedding else asdict(self.features)
        classifier_params = {
            f"{self.kind}_{name}": value
            for name, value in asdict(self.classifier).items()
        }
        return {
            name: value
            for name, value in (feature_params | classifier_params).items()
            if value is not None
        }

    @classmethod
    def of(cls, kind: str, params: Mapping[str, Any]) -> ModelSettings:
        """Build settings from the output of :meth:`params`, using defaults for missing keys."""
        if kind not in CLASSIFIERS:
            raise ValueError(
                f"Unknown model kind {kind!r}; choose from {sorted(CLASSIFIERS)}."
            )
        feature_keys = {field.name for field in fields(FeatureSettings)}
        classifier_params = {
            name.removeprefix(f"{kind}_"): v
            for name, v in params.items()
            if name not in feature_keys
        }
        features = FeatureSettings(
            **{name: v for name, v in params.items() if name in feature_keys}
        )
        return cls(CLASSIFIERS[kind](**classifier_params), features)


@dataclass(frozen=True)
class RatingModel:
    recipe: ModelSettings
    space: FeatureSpace | EmbeddingSpace
    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        settings: ModelSettings,
        train: Examples,
        learner: FeatureLearner | None = None,
    ) -> RatingModel:
        """Fit on labelled rows. Every kind except the encoder head requires a ``learner`` built on the same rows."""
        if not train.count:
            raise ValueError("There are no rows to train on.")
        if settings.reads_embedding:
            feature_space = EmbeddingSpace(
                train.rows.select(size("embedding")).first()[0]
            )
        else:
            feature_space = learner.learn(settings.features)
        max_rows = settings.classifier.max_rows
        if max_rows is None or train.count <= max_rows:
            return cls._fit_classifier(settings, feature_space, train)
        sampled_df = sample_per_class(
            train.rows.withColumn("_pool", lit(0)), "_pool", "example_id", max_rows
        )
        with held(sampled_df.select(train.rows.columns), max_rows) as train_sample:
            return cls._fit_classifier(settings, feature_space, train_sample)

    @classmethod
    def _fit_classifier(
        cls,
        settings: ModelSettings,
        feature_space: FeatureSpace | EmbeddingSpace,
        train: Examples,
    ) -> RatingModel:
        # Declare the class count so the model outputs five probabilities even if a rating is missing from the data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(RATINGS)}}
        label = expr("double(overall - 1)").alias("label", metadata=label_metadata)
        # Checkpoint to truncate the lineage. With a cache, every solver stage would still serialise the vocabulary.
        examples = checkpoint(
            feature_space.transform(train.rows).select("features", label)
        )
        n_partitions = settings.classifier.tasks_for(train.count)
        return cls(
            settings,
            feature_space,
            settings.classifier.fit(
                examples.coalesce(n_partitions), train.count, feature_space.dim
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted``, ``confidence`` and ``p1`` to ``p5`` columns. Ties go to the lower rating."""
        scored_df = self.recipe.classifier.with_chances(
            self.stages, self.space.transform(df)
        )
        probabilities = col("_chances")
        scored_df = scored_df.select(
            *df.columns, evaluate_once(probabilities).alias("_chances")
        )
        return scored_df.select(
            *df.columns,
            position_of_max(probabilities).alias("predicted"),
            array_max(probabilities).alias("confidence"),
            *(
                expr(f"_chances[{i}] {name}")
                for i, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )

    def scores(self, df: DataFrame) -> DataFrame:
        """Return predictions for labelled rows in the schema expected by the evaluation operators."""
        return predictions_to_scores(self.predict(df), self.recipe.kind)

    def f1_macro(self, df: DataFrame) -> float | None:
        """Return the macro F1 score on labelled rows, or None if the input is empty."""
        metrics = summary_metrics(self.scores(df)).select("f1_macro").collect()
        return metrics[0].f1_macro if metrics else None

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, kind, importance)`` per feature, or no rows if the classifier has no importances."""
        values = self.recipe.classifier.importances(self.stages)
        feature_importances = (
            [] if values is None else zip(self.space.inputs(), values.tolist())
        )
        rows = [(name, kind, value) for (name, kind), value in feature_importances]
        return create_small_dataframe(
            spark, rows, "feature string, kind string, importance double"
        )

    def describe(self) -> dict[str, Any]:
        """Return the model's input and output signature."""
        return {
            "input": self.space.describe(),
            "output": {"target_dtype": "int", "classes": RATINGS},
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. ``model.json`` is written last because :meth:`load` reads it first."""
        self.stages.write().session(spark).save(f"{path}/classifier")
        state = {
            "kind": self.recipe.kind,
            "params": self.recipe.params(),
            "space": self.space.to_json(),
        }
        files.write_json(spark, f"{path}/model.json", state, replace=False, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        state = files.read_json(spark, f"{path}/model.json")
        if state is None:
            raise FileNotFoundError(f"There is no saved model in {path}.")
        settings = ModelSettings.of(state["kind"], state["params"])
        feature_space = (
            EmbeddingSpace if settings.reads_embedding else FeatureSpace
        ).from_json(state["space"])
        return cls(
            settings,
            feature_space,
            PipelineModel.read().session(spark).load(f"{path}/classifier"),
        )
