"""A trained model's numeric feature contract, and input validation against it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    expr,
    json_object_keys,
    when,
)

from starsift.bounded import collect_config_rows
from starsift.functions.expressions import nested_literal, double_sql, quote_identifier
from starsift.functions.json_values import (
    parse_json_fields,
    parse_json_paths,
    json_string_array,
)
from starsift.operators.requests import filter_accepted, parse_requests
from starsift.operators.statistics import common_features

OUTLIER_STDDEV_THRESHOLD = 3


@dataclass(frozen=True)
class FeatureContract:
    """The expected numeric features, each with its training mean and standard deviation."""

    baseline: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def of_weights(cls, weights_df: DataFrame) -> FeatureContract:
        numeric_df = weights_df.filter("kind = 'numeric'").select(
            "feature", "mean", "std"
        )
        rows = collect_config_rows(numeric_df, "The model's numeric features")
        return cls({row["feature"]: (row["mean"], row["std"]) for row in rows})

    @classmethod
    def of_files(
        cls, baseline: Mapping[str, Any] | None, description: Mapping[str, Any] | None
    ) -> FeatureContract:
        """Build a contract from a model's JSON files, preferring the description's feature list to the baseline's."""
        baseline = baseline or {}
        names = (description or {}).get("input", {}).get("numeric_features") or list(
            baseline
        )
        if not names:
            raise ValueError(
                "Neither a description nor a baseline names the model's numeric features."
            )
        stats_by_feature = {name: baseline.get(name, {}) for name in names}
        return cls(
            {
                name: (stats.get("mean"), stats.get("std"))
                for name, stats in stats_by_feature.items()
            }
        )

    def missing_columns(self, df: DataFrame) -> list[str]:
        """Return the required text and numeric feature columns that are missing from ``df``."""
        return [
            name for name in ("review_text", *self.baseline) if name not in df.columns
        ]

    def _spreads(self) -> dict[str, dict[str, float]]:
        """Return the mean and standard deviation of each feature whose baseline supports outlier detection."""
        return {
            name: {"mean": mean, "std": std}
            for name, (mean, std) in self.baseline.items()
            if mean is not None
            and std is not None
            and math.isfinite(mean)
            and 0 < std < math.inf
        }

    def outliers(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return one row per feature value beyond the z-score threshold. Null and NaN are never outliers."""
        stats = self._spreads()
        check_exprs = [
            "NULL::struct<feature: string, feature_value: double, offset: double, std: double>"
        ]
        for name in common_features(df):
            if name in stats:
                value_sql = f"double({quote_identifier(name)})"
                mean_sql = double_sql(stats[name]["mean"])
                std_sql = double_sql(stats[name]["std"])
                check_exprs.append(
                    f"named_struct('feature', '{name}', 'feature_value', {value_sql}, "
                    f"'offset', {value_sql} - {mean_sql}, 'std', {std_sql})"
                )
        return (
            df.selectExpr(*passthrough_cols, f"inline(array({', '.join(check_exprs)}))")
            .filter(
                f"abs(offset) > {OUTLIER_STDDEV_THRESHOLD} * std AND NOT isnan(offset)"
            )
            .selectExpr(
                *passthrough_cols, "feature", "feature_value", "offset / std z_score"
            )
        )

    def request_issues(self, requests_df: DataFrame) -> DataFrame:
        """Return the ``missing`` features, ``invalid`` values and ``outliers`` of each accepted request."""
        expected_features = sorted(self.baseline)

        def violations_sql(condition: str) -> str:
            return f"""
                flatten(transform(sort_array(map_keys(sent)), name -> transform(
                    filter(sent[name], entry -> {condition}),
                    entry -> concat(name, '[', entry.position, ']'))))"""

        is_outlier_sql = f"abs(entry.value - spreads[name].mean) > {OUTLIER_STDDEV_THRESHOLD} * spreads[name].std"
        return (
            filter_accepted(parse_requests(requests_df, expected_features))
            .withColumn(
                "spreads",
                nested_literal(
                    self._spreads(), "map<string, struct<mean double, std double>>"
                ),
            )
            .select(
                "request_id",
                array_except(
                    nested_literal(expected_features, "array<string>"), "names"
                ).alias("missing"),
                expr(violations_sql("entry.value IS NULL")).alias("invalid"),
                expr(violations_sql(is_outlier_sql)).alias("outliers"),
            )
            .distinct()
        )


def describe_contracts(runs_df: DataFrame) -> DataFrame:
    """Return each training run's expected features from ``schema_json``, falling back to ``baseline_json``.

    A file that isn't a complete JSON object is treated as missing.
    """
    baseline = col("baseline_json")
    baseline_keys = when(
        parse_json_fields(baseline).isNotNull(), json_object_keys(baseline)
    )
    schema_features = parse_json_paths(
        col("schema_json"), names="input.numeric_features"
    )["names"]
    parsed_df = runs_df.select(
        "run_id",
        json_string_array(schema_features).alias("listed"),
        coalesce(array_distinct(baseline_keys), array()).alias("baseline_features"),
    )
    source_sql = """CASE WHEN size(listed) > 0 THEN 'schema'
                     WHEN size(baseline_features) > 0 THEN 'baseline' ELSE 'none' END source"""
    features_sql = "CASE source WHEN 'schema' THEN listed WHEN 'baseline' THEN baseline_features END"
    without_baseline_sql = (
        "filter(numeric_features, name -> NOT array_contains(baseline_features, name))"
    )
    return parsed_df.selectExpr(
        "*", source_sql, f"{features_sql} numeric_features"
    ).selectExpr(
        "run_id",
        "source",
        "numeric_features",
        "array_size(numeric_features) + 1 total_features",
        "size(baseline_features) > 0 baseline_available",
        "baseline_features",
        f"array_size({without_baseline_sql}) n_without_baseline",
    )
