"""Score captured requests and raw reviews with a saved model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, size

from starsift.functions.text import KEYWORD
from starsift.ml.model import RatingModel
from starsift.operators import requests as request_ops
from starsift.operators.feature_contract import FeatureContract
from starsift.operators.linear_model import LinearModel
from starsift.operators.requests import TEXT_ID_COLUMNS
from starsift.operators.reviews import (
    HISTORY_FEATURES,
    with_clean_text,
    with_text_features,
)
from starsift.operators.sentiment import Lexicon
from starsift.runtime import checkpoint, run_concurrently
from starsift.schema import PROBABILITY_COLUMNS, TABLE_SCHEMAS
from starsift.sources import files
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_reviews, read_table, repartition_small_scan

_VERDICT_COLUMNS = ("endpoint", "verdict", "n_texts")


def load_model(spark: SparkSession, model: str) -> LinearModel | RatingModel:
    """Load a text model from a table of linear weights or a directory published by the training job."""
    if not files.exists(spark, model):
        raise FileNotFoundError(f"There is no model at {model}.")
    published_path = VersionedStore(spark, model).entries().get("model")
    if not published_path:
        return LinearModel(read_table(spark, model, TABLE_SCHEMAS["model_weights"]))
    rating_model = RatingModel.load(spark, published_path)
    if rating_model.recipe.reads_embedding:
        raise ValueError(
            "An encoder head scores embeddings; encode the texts and call predict."
        )
    return rating_model


@dataclass(frozen=True)
class Scorer:
    """A model bundled with the lexicon and keyword used to prepare its training data."""

    model: LinearModel | RatingModel
    lexicon: Lexicon
    keyword: str = KEYWORD

    @classmethod
    def load(
        cls, spark: SparkSession, model: str, lexicon: str, keyword: str = KEYWORD
    ) -> Scorer:
        return cls(
            load_model(spark, model), Lexicon(read_table(spark, lexicon)), keyword
        )

    def _predict(self, features_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        if isinstance(self.model, LinearModel):
            return self.model.predict(features_df, id_columns)
        return self.model.predict(features_df)

    def score_reviews(self, reviews: DataFrame) -> DataFrame:
        """Predict a rating for each ``row_id`` using only its raw ``review_text``."""
        text_features_df = with_text_features(
            with_clean_text(reviews.select("row_id", "review_text")), self.keyword
        )
        sentiment_df = self.lexicon.with_sentiment(text_features_df, ["row_id"])
        features_df = sentiment_df.withColumns(
            dict.fromkeys(HISTORY_FEATURES, lit(0.0))
        )
        scored_df = self._predict(features_df, ["row_id"])
        return scored_df.select(
            "row_id", "predicted", "confidence", *PROBABILITY_COLUMNS
        )

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Parse requests once and return deduplicated rows: one per accepted text and one per rejected request."""
        features_df = request_ops.build_model_inputs(
            request_ops.parse_requests(requests),
            self.lexicon,
            self.keyword,
            _VERDICT_COLUMNS,
        )
        scored_df = self._predict(features_df, TEXT_ID_COLUMNS)
        return scored_df.select(
            *TEXT_ID_COLUMNS,
            "predicted",
            *PROBABILITY_COLUMNS,
            "ignored",
            *_VERDICT_COLUMNS,
        ).distinct()

    def score_texts(self, requests: DataFrame) -> DataFrame:
        """Return one prediction per text of each distinct accepted request, with its ``ignored`` feature names."""
        return _select_predictions(self.outcomes(requests))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Input must be deduplicated; rejected requests get only a verdict."""
        passthrough_columns = ("received_at", "verdict")
        features_df = request_ops.build_model_inputs(
            request_ops.parse_requests(requests),
            self.lexicon,
            self.keyword,
            passthrough_columns,
        )
        ordered_predictions_sql = (
            "sort_array(collect_list(struct(text_no, predicted))).predicted"
        )
        return (
            self._predict(features_df, TEXT_ID_COLUMNS)
            .groupBy("request_id", *passthrough_columns)
            .agg(
                expr(
                    f"if(verdict = 'accepted', {ordered_predictions_sql}, NULL) predictions"
                ),
                expr("if(verdict = 'accepted', min(confidence), NULL) min_confidence"),
            )
        )


def _select_predictions(outcomes_df: DataFrame) -> DataFrame:
    return (
        request_ops.filter_accepted(outcomes_df)
        .drop(*_VERDICT_COLUMNS)
        .withColumn("has_warnings", size("ignored") > 0)
    )


def screen_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate requests and publish the verdicts, partitioned into ``outcome=accepted`` and ``outcome=rejected``."""
    verdicts_df = request_ops.screen(_read_requests(spark, requests))
    store = VersionedStore(spark, output)
    with store.publish() as version_dir:
        outcomes_df = verdicts_df.selectExpr(
            "*", "if(verdict = 'accepted', verdict, 'rejected') outcome"
        )
        outcomes_df.write.partitionBy("outcome").parquet(version_dir)
    return store.read(verdicts_df.schema)


def score_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    lexicon: str,
    output: str,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Publish the ``predictions`` and ``rejected`` tables together and return the predictions."""
    scorer = Scorer.load(spark, model, lexicon, keyword)
    outcomes_df = checkpoint(scorer.outcomes(_read_requests(spark, requests)))
    predictions_df = _select_predictions(outcomes_df)
    rejected_df = outcomes_df.filter("verdict != 'accepted'").select(
        "request_id", *_VERDICT_COLUMNS
    )
    store = VersionedStore(spark, output)
    with store.publish() as version_dir:
        tables = {"predictions": predictions_df, "rejected": rejected_df}
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, df in tables.items()
            ],
        )
    return store.read(predictions_df.schema, ["predictions"])


def score_review_table(
    spark: SparkSession,
    reviews: str,
    model: str,
    lexicon: str,
    output: str,
    keyword: str = KEYWORD,
) -> None:
    """Publish a predicted rating for every review."""
    reviews_df = read_reviews(spark, reviews)
    VersionedStore(spark, output).replace(
        Scorer.load(spark, model, lexicon, keyword).score_reviews(reviews_df)
    )


def load_contract(spark: SparkSession, model: str) -> FeatureContract:
    """Load the feature contract for a table of linear weights or a model published by the training job."""
    published_paths = VersionedStore(spark, model).entries()
    if "model" not in published_paths:
        return FeatureContract.of_weights(
            read_table(spark, model, TABLE_SCHEMAS["model_weights"])
        )

    def try_read_json(name: str) -> dict | None:
        try:
            return files.read_json(spark, published_paths[name])
        except (KeyError, ValueError):
            return None

    return FeatureContract.of_files(
        try_read_json("baseline.json"), try_read_json("schema.json")
    )


def check_requests(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Publish the missing features, type mismatches and outliers found in each accepted request."""
    VersionedStore(spark, output).replace(
        load_contract(spark, model).request_issues(_read_requests(spark, requests))
    )


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, path, TABLE_SCHEMAS["score_requests"])
    )
