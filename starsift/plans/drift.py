"""Feature drift queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.expressions import nested_literal
from starsift.jobs.drift import monitor_drift, write_baseline
from starsift.operators import drift
from starsift.operators.drift import Bins
from starsift.plans.serving import load_request_inputs
from starsift.runtime import scratch_dir
from starsift.schema import NUMERIC_FEATURES
from starsift.sources.tables import load, table_path

LENGTH_CUTS = (0, 50, 100, 200, 400, 800, 1600, 5000)
# Exclusive end of the baseline period: 2023-01-01 UTC, in epoch seconds.
PERIOD_BOUNDARY = 1_672_531_200


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    df = load(spark, data_dir, "split_rows")
    return df.filter("split = 'train'"), df.filter("split = 'test'")


def baseline_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train split's numeric feature statistics, the baseline for later checks."""
    train, _ = _load_train_and_test(spark, data_dir)
    return write_baseline(train, f"{scratch_dir(spark, 'baseline')}/baseline.json")


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a baseline, then run the drift monitor on test against train."""
    output_dir = scratch_dir(spark, "drift")
    train, _ = _load_train_and_test(spark, data_dir)
    write_baseline(train, f"{output_dir}/baseline.json")
    dataset_path = table_path(data_dir, "split_rows")
    return monitor_drift(
        spark, dataset_path, f"{output_dir}/baseline.json", f"{output_dir}/report"
    ).frame(spark)


def drift_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decile bins used for each drift score, with their train and test counts."""
    train, test = _load_train_and_test(spark, data_dir)
    return drift.bin_details(
        Bins.at_deciles(train).compare({"expected": train, "actual": test})
    )


def density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's train and test density histograms for the drift plots."""
    return drift.density_histograms(
        load(spark, data_dir, "split_rows"), ["train", "test"]
    )


def drift_with_fixed_cuts(
    spark: SparkSession, data_dir: str, bin_edges: Sequence[float] = LENGTH_CUTS
) -> DataFrame:
    """Compute per-rating drift in raw review length between two periods, using fixed bin edges."""
    lengths = (
        load(spark, data_dir, "reviews")
        .filter(
            "overall IS NOT NULL AND review_text IS NOT NULL AND unix_review_time IS NOT NULL"
        )
        .selectExpr(
            "overall",
            f"if(unix_review_time < {PERIOD_BOUNDARY}, 'expected', 'actual') side",
            "length(review_text) raw_length",
        )
    )
    bins = Bins.at({"raw_length": bin_edges})
    bin_counts = bins.tally(
        bins.count(lengths, ["overall", "side"]), ["expected", "actual"], ["overall"]
    )
    return drift.with_drift_scores(bin_counts).select(
        "overall", "n_expected", "n_actual", "psi", "drift"
    )


def drift_with_open_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train-to-test drift, counting values outside the training range in the outer bins."""
    return drift.drift_scores(
        *_load_train_and_test(spark, data_dir), open_ended=True
    ).select("feature", "psi", "drift")


def drift_after_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores before and after injecting synthetic drift, to show whether the monitor detects it."""
    return drift.simulate_drift(*_load_train_and_test(spark, data_dir))


def drift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for each calendar quarter of held-out data against the full train split."""
    df = load(spark, data_dir, "split_rows")
    held_out = drift.with_quarter(
        df.filter("split IN ('val', 'test')"), "unix_review_time"
    )
    scores = drift.drift_scores_by(df.filter("split = 'train'"), held_out, "quarter")
    return scores.select("quarter", "feature", "n_actual", "psi", "drift")


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift in serving requests against the train split."""
    train, _ = _load_train_and_test(spark, data_dir)
    serving_df = (
        load_request_inputs(spark, data_dir)
        .select("request_id", "text_no", *NUMERIC_FEATURES)
        .distinct()
    )
    scores = drift.drift_scores(train, serving_df)
    return scores.select(
        "feature", "n_expected", "n_actual", "psi", "drift", "n_outside"
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train-to-test drift using approximate deciles to avoid a sort."""
    train, test = _load_train_and_test(spark, data_dir)
    deciles = drift.approximate_deciles(train)
    scores = drift.with_drift_scores(
        Bins.at(deciles).compare({"expected": train, "actual": test})
    )
    deciles_col = nested_literal(deciles, "map<string, array<double>>")[
        col("feature")
    ].alias("deciles")
    return scores.select(
        "feature", "n_expected", "n_actual", deciles_col, "psi", "drift"
    )
