"""Model evaluation queries on test set predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.evaluate import evaluate_models
from starsift.jobs.reports import report_errors, report_top_weights
from starsift.jobs.retest import retest_model
from starsift.operators import curves, evaluation
from starsift.runtime import scratch_dir
from starsift.sources.tables import load, table_path


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of true and predicted ratings."""
    return evaluation.confusion_matrix(load(spark, data_dir, "test_scores"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support, per rating and overall."""
    return evaluation.classification_report(load(spark, data_dir, "test_scores"))


def align_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's probability for every class in its model's true labels."""
    return curves.class_pairs(load(spark, data_dir, "test_scores"))


def micro_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full micro-averaged ROC curve."""
    return curves.roc_curve(
        curves.thresholds(align_class_probabilities(spark, data_dir))
    )


def micro_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full micro-averaged precision-recall curve."""
    return curves.precision_recall_curve(
        curves.thresholds(align_class_probabilities(spark, data_dir))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's micro-averaged ROC AUC with an error bound, without building the curve."""
    return curves.approximate_roc_auc(align_class_probabilities(spark, data_dir))


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's first misclassified examples with their review text to CSV and return them."""
    scores_path = table_path(data_dir, "test_scores")
    examples_path = table_path(data_dir, "split_rows")
    return report_errors(
        spark, scores_path, examples_path, scratch_dir(spark, "errors")
    )


def build_evaluation_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all evaluation artifacts and return each model's metrics."""
    return evaluate_models(
        spark, table_path(data_dir, "test_scores"), scratch_dir(spark, "evaluation")
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the saved linear model's evaluation artifacts and return its test metrics."""
    dataset_path = table_path(data_dir, "split_rows")
    model_path = table_path(data_dir, "model_weights")
    return retest_model(spark, dataset_path, model_path, scratch_dir(spark, "retest"))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved linear model's most important features to JSON and return them."""
    return report_top_weights(
        spark, table_path(data_dir, "model_weights"), scratch_dir(spark, "importances")
    )
