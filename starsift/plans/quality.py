"""Queries for data quality checks and model feature contracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starsift.bounded import create_small_dataframe
from starsift.jobs.reports import report_profile
from starsift.operators import validation
from starsift.operators.feature_contract import FeatureContract, describe_contracts
from starsift.runtime import scratch_dir
from starsift.schema import SPLITS
from starsift.sources.tables import load, repartition_small_scan, table_path


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = ("split_rows", "reviews", "test_scores")
    return {
        name: spark.read.parquet(table_path(data_dir, name)) for name in table_names
    }


def check_column_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three raw tables' schemas against the review schema and each other."""
    tables = _read_raw_tables(spark, data_dir)
    findings = [
        finding
        for name, df in tables.items()
        for finding in validation.validate_schema(name, df)
    ]
    findings += validation.compare_schemas(tables)
    return create_small_dataframe(spark, findings, validation.FINDING_SCHEMA).drop("n")


def data_quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range values and invalid texts in each split."""
    return validation.quality_findings(load(spark, data_dir, "split_rows"))


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the reviews, test scores and each split, ignoring the ID column."""
    digest_dfs = []
    for name, df in _read_raw_tables(spark, data_dir).items():
        dataset = (
            when(col("split").isin(*SPLITS), col("split"))
            if name == "split_rows"
            else lit(name)
        )
        digest_dfs.append(
            validation.row_digests(
                repartition_small_scan(df), dataset, ignore=df.columns[:1]
            )
        )
    return validation.duplicate_counts(
        reduce(DataFrame.union, digest_dfs), ["reviews", "test_scores", *SPLITS]
    )


def split_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's rating distribution with that of the train split."""
    shares_df = validation.rating_shares(load(spark, data_dir, "split_rows"))
    return shares_df.withColumnRenamed("first_share", "train_share")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, rating counts and text lengths of each split."""
    return report_profile(
        spark, table_path(data_dir, "split_rows"), scratch_dir(spark, "profile")
    )


def feature_contract_from_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each trained model's expected numeric features from its artifacts."""
    return describe_contracts(load(spark, data_dir, "training_runs", heavy=True))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature values more than three standard deviations from the saved model's baseline mean."""
    contract = FeatureContract.of_weights(load(spark, data_dir, "model_weights"))
    outliers_df = contract.outliers(
        load(spark, data_dir, "split_rows"), ["example_id", "split"]
    )
    return outliers_df.select(
        "example_id", "feature", "split", "feature_value", "z_score"
    )
