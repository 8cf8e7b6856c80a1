"""Baseline statistics and standardisation for numeric features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.expressions import double_sql, filled_sql, finite_sql
from starsift.schema import NUMERIC_FEATURES


def common_features(*dfs: DataFrame) -> list[str]:
    """Return the numeric model features present in every DataFrame, in model order."""
    return [name for name in NUMERIC_FEATURES if all(name in df.columns for df in dfs)]


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = (),
    read: Callable[[str], str] = filled_sql,
) -> DataFrame:
    """Unpivot to one ``(feature_no, value)`` row per input row and feature.

    Aggregating in long format compiles to a small loop, whereas aggregating many columns separately
    generates a method too large for the JVM to optimise.
    """
    return df.selectExpr(
        *id_cols,
        f"posexplode(array({', '.join(map(read, features))})) AS (feature_no, value)",
    )


class FeatureStats(NamedTuple):
    n: int = 0
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None


def _compute_feature_stats(
    long_df: DataFrame, features: Sequence[str], stddev_func: str
) -> dict[str, FeatureStats]:
    """Compute per-feature statistics. A constant feature gets its exact value as mean and a std of exactly 0."""
    is_constant = "min(value) = max(value)"
    stats_sql = f"""struct(count(value), if({is_constant}, min(value), avg(value)),
                       if({is_constant}, 0, 1) * {stddev_func}(value), min(value), max(value))"""
    stats_by_index = (
        dict(long_df.groupBy("feature_no").agg(expr(stats_sql)).collect())
        if features
        else {}
    )
    return {
        name: FeatureStats(*stats_by_index.get(index, ()))
        for index, name in enumerate(features)
    }


def baseline_stats(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, FeatureStats]:
    """Compute count, mean, sample standard deviation and range of each feature's finite values in one pass."""
    return _compute_feature_stats(
        unpivot_features(df, features, read=finite_sql), features, "stddev_samp"
    )


@dataclass(frozen=True)
class Scaler:
    """Imputes missing and non-finite values with 0 and standardises features to zero mean and unit variance."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> Scaler:
        """Fit the scaler using population statistics. Constant features are centred but not scaled."""
        stats = _compute_feature_stats(
            unpivot_features(train_df, features), features, "stddev_pop"
        ).values()
        return cls(
            list(features),
            [s.mean or 0.0 for s in stats],
            [s.std or 1.0 for s in stats],
        )

    def scaled_sql(self) -> dict[str, str]:
        """Return the SQL expression for each feature's standardised value."""
        return {
            name: f"({filled_sql(name)} - {double_sql(mean)}) / {double_sql(std)}"
            for name, mean, std in zip(self.features, self.means, self.deviations)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(sql) for name, sql in self.scaled_sql().items()}
        )
