"""Queries for request validation and scoring with the saved linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.score import Scorer, score_requests, screen_requests
from starsift.operators import requests
from starsift.operators.feature_contract import FeatureContract
from starsift.operators.sentiment import Lexicon
from starsift.runtime import scratch_dir
from starsift.sources.tables import load, table_path


def load_saved_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer.load(
        spark, table_path(data_dir, "model_weights"), table_path(data_dir, "lexicon")
    )


def load_request_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for accepted requests, including duplicate deliveries."""
    parsed_df = requests.parse_requests(
        load(spark, data_dir, "score_requests", heavy=True)
    )
    return requests.build_model_inputs(
        requests.filter_accepted(parsed_df), Lexicon(load(spark, data_dir, "lexicon"))
    )


def screen_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the service's schema, batch size and text length rules."""
    return screen_requests(
        spark, table_path(data_dir, "score_requests"), scratch_dir(spark, "verdicts")
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each accepted text's numeric features with the model's and list ignored feature names."""
    inputs_df = load_request_inputs(spark, data_dir).drop("words")
    return inputs_df.withColumnRenamed("review_text", "clean_text").distinct()


def request_contract_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing features, invalid types and outliers in each request payload."""
    contract = FeatureContract.of_weights(load(spark, data_dir, "model_weights"))
    return contract.request_issues(load(spark, data_dir, "score_requests", heavy=True))


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the captured requests and return its predictions."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("score_requests", "model_weights", "lexicon")
    )
    return score_requests(spark, *input_paths, scratch_dir(spark, "predictions")).drop(
        "ignored"
    )


def score_reviews_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's predicted rating, confidence and probabilities for each raw review."""
    return load_saved_scorer(spark, data_dir).score_reviews(
        load(spark, data_dir, "reviews", heavy=True)
    )
