"""Cumulative per-feature drift scores over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.bounded import create_small_dataframe
from starsift.operators.drift import RETRAIN_THRESHOLD, Bins, with_drift_scores
from starsift.operators.statistics import common_features
from starsift.sources import files
from starsift.sources.store import VersionedStore
from starsift.streaming.live import LiveTable

REPORT_SCHEMA = (
    "feature string, n_actual bigint, psi double, drift boolean, retrain boolean"
)
_COUNT_SCHEMA = "feature_no int, slot int, count bigint"


def running_drift(new_rows: DataFrame, train: DataFrame, folder: str) -> LiveTable:
    """Measure drift between all rows received so far and the training data.

    The state is a few bin counts per feature. Bins are fitted on the first run and persisted,
    because the counts are valid only for those bin edges.
    """
    spark = train.sparkSession
    store = VersionedStore(train.sparkSession, folder)
    baseline = files.read_json(spark, f"{folder}/_bins.json")
    if baseline is None:
        fitted_bins = Bins.at_deciles(train, common_features(train, new_rows))
        baseline = {
            "cuts": fitted_bins.cuts,
            "counts": fitted_bins.count(train).collect(),
        }
        files.write_json(spark, f"{folder}/_bins.json", baseline)
    bins = Bins(baseline["cuts"])
    expected_df = create_small_dataframe(spark, baseline["counts"], _COUNT_SCHEMA)

    def build_report(actual_df: DataFrame) -> DataFrame:
        counts_df = expected_df.selectExpr("*", "'expected' side").unionByName(
            actual_df.selectExpr("*", "'actual' side")
        )
        scores_df = with_drift_scores(bins.tally(counts_df, ["expected", "actual"]))
        should_retrain = (col("psi") > RETRAIN_THRESHOLD).alias("retrain")
        return scores_df.select("feature", "n_actual", "psi", "drift", should_retrain)

    def publish_report(actual_df: DataFrame, _: int) -> None:
        store.replace(build_report(actual_df).hint("rebalance"))

    def read_report() -> DataFrame:
        return (
            store.read(REPORT_SCHEMA)
            if store.exists()
            else build_report(expected_df.limit(0))
        )

    return LiveTable(
        bins.count(new_rows), "complete", folder, publish_report, read_report
    )
