"""Queries on hyperparameter search and training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.history import register_runs
from starsift.jobs.reports import report_top_trials
from starsift.operators import runs, trials
from starsift.runtime import scratch_dir
from starsift.sources.tables import load, table_path


def top_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top trials per study and model type with their hyperparameters to CSV and return them."""
    return report_top_trials(
        spark, table_path(data_dir, "search_trials"), scratch_dir(spark, "trials")
    )


def best_model_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model type and trial for each study."""
    return trials.study_winners(load(spark, data_dir, "search_trials"))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each training run's model replaces the current champion for its DAG."""
    scores = runs.run_scores(
        runs.read_metadata(load(spark, data_dir, "training_runs", heavy=True))
    )
    decisions = runs.with_decisions(scores.drop("model_name", "test_f1_macro"))
    return decisions.select(
        "run_id",
        "dag_id",
        "val_f1_macro",
        "previous_best",
        "decision",
        "champion_run_id",
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training runs into a new model registry and return the model versions and their stages."""
    registry = register_runs(
        load(spark, data_dir, "training_runs", heavy=True),
        scratch_dir(spark, "registry"),
    )
    return registry.select(
        "dag_id", "version", "run_id", "model_name", "test_f1_macro", "stage"
    )
