"""Feature drift relative to the training data, measured by the population stability index (PSI).

Each scan covers all features, and values are aggregated to counts before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from starsift.bounded import create_small_dataframe
from starsift.functions.expressions import double_sql, filled_sql
from starsift.operators.ordering import exact_quantiles
from starsift.operators.statistics import unpivot_features
from starsift.schema import NUMERIC_FEATURES

DRIFT_THRESHOLD = 0.2
RETRAIN_THRESHOLD = 0.1
MIN_ROWS = 10
DECILES = 10
PLOT_BINS = 30

# Simulated drift: these features become value * factor + offset.
SHIFTED_FEATURES = ("text_len", "word_count", "keyword_freq", "sentiment")
SHIFT_FACTOR = 1.5
SHIFT_OFFSET = 10.0

_SMOOTHING = double_sql(1e-6)
_SKETCH_ACCURACY = 10_000
# Values this close to a bin edge count as equal to it, so those just outside the outer edges are still binned.
_CUT_TOLERANCE = 1e-9
_OUTSIDE = -1
_BARELY_BELOW = -2
_BARELY_ABOVE = -3


def shift_features(
    df: DataFrame, features: Sequence[str] = SHIFTED_FEATURES
) -> DataFrame:
    """Scale and offset the features to simulate drift. Null and NaN values are preserved."""
    return df.withColumns(
        {
            name: col(name).try_cast("double") * SHIFT_FACTOR + SHIFT_OFFSET
            for name in features
        }
    )


def approximate_deciles(
    train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, list[float]]:
    """Compute each feature's exact min, nine approximate deciles and exact max in a single scan."""
    percentiles_sql = ", ".join(
        double_sql(decile / DECILES) for decile in range(1, DECILES)
    )
    approx_sql = (
        f"percentile_approx(value, array({percentiles_sql}), {_SKETCH_ACCURACY})"
    )
    deciles = expr(f"concat(array(min(value)), {approx_sql}, array(max(value)))")
    deciles_by_feature = dict(
        unpivot_features(train_df, features)
        .groupBy("feature_no")
        .agg(deciles)
        .collect()
    )
    return {name: deciles_by_feature.get(i, []) for i, name in enumerate(features)}


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per feature. Bins include their lower edge; the last also includes its upper edge."""

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def at(cls, cut_points: Mapping[str, Sequence[float]]) -> Bins:
        return cls(
            {
                name: sorted(set(map(float, values)))
                for name, values in cut_points.items()
            }
        )

    @classmethod
    def at_deciles(
        cls, train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> Bins:
        """Create bins with edges at the exact deciles of the training data."""
        deciles = exact_quantiles(
            unpivot_features(train_df, features), "feature_no", DECILES
        ).collect()
        return cls.at(
            {
                name: [q.quantile for q in deciles if q.feature_no == i]
                for i, name in enumerate(features)
            }
        )

    def open_ended(self) -> Bins:
        """Return a copy with the outer edges extended to infinity, so that no value is dropped.

        A feature with only one or two edges gets three bins: below, within and above their range.
        """

        def get_inner_cuts(cuts: Sequence[float]) -> Sequence[float]:
            if len(cuts) in (1, 2):
                return [
                    cuts[0],
                    math.nextafter(cuts[-1] + 2 * _CUT_TOLERANCE, math.inf),
                ]
            return cuts[1:-1]

        return Bins(
            {
                name: [-math.inf, *get_inner_cuts(cuts), math.inf]
                for name, cuts in self.cuts.items()
            }
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, name, cuts) for i, (name, cuts) in enumerate(self.cuts.items())]
        return create_small_dataframe(
            spark, rows, "feature_no int, feature string, cuts array<double>"
        )

    def count(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Count values per group, feature and bin index (``slot``) in a batch or streaming DataFrame."""
        filled_df = df.selectExpr(
            *group_cols, *(f"{filled_sql(name)} {name}" for name in self.cuts)
        )
        bin_indices_sql = ", ".join(
            _bin_index_sql(name, cuts) for name, cuts in self.cuts.items()
        )
        binned_df = filled_df.selectExpr(
            *group_cols, f"posexplode(array({bin_indices_sql})) AS (feature_no, slot)"
        )
        return binned_df.groupBy(*group_cols, "feature_no", "slot").count()

    def tally(
        self, counts_df: DataFrame, sides: Sequence[str], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Pivot counts on ``side`` into one row per feature and group, with a histogram column per side.

        Each histogram holds the total count (``n``), the per-bin ``counts`` and the number of values
        outside the outer edges (``n_beyond``).
        """
        agg_exprs = [
            f"map_from_entries(collect_list(if(side = '{s}', struct(slot, count), NULL))) {s}"
            for s in sides
        ]
        pivoted_df = counts_df.groupBy(*group_cols, "feature_no").agg(
            *map(expr, agg_exprs)
        )
        joined_df = self.frame(counts_df.sparkSession).join(
            pivoted_df, "feature_no", "inner" if group_cols else "left"
        )
        return joined_df.selectExpr(
            *group_cols,
            "feature",
            "cuts",
            *(f"{_bin_counts_sql(side)} {side}" for side in sides),
        )

    def compare(
        self, dfs_by_side: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Bin each DataFrame and return one histogram column per side."""
        tagged_dfs = [
            df.selectExpr(f"'{side}' side", *group_cols, *self.cuts)
            for side, df in dfs_by_side.items()
        ]
        counts_df = reduce(
            DataFrame.unionByName,
            (self.count(df, ["side", *group_cols]) for df in tagged_dfs),
        )
        return self.tally(counts_df, list(dfs_by_side), group_cols)


def _bin_index_sql(value: str, cuts: Sequence[float]) -> str:
    """Build SQL for a value's bin index, or a negative sentinel if it is outside the outer edges."""
    if not cuts:
        return "0"
    cases = [
        (f"< {double_sql(cuts[0] - _CUT_TOLERANCE)}", _OUTSIDE),
        (f"< {double_sql(cuts[0])}", _BARELY_BELOW),
        *(
            (f"< {double_sql(cut - _CUT_TOLERANCE)}", i)
            for i, cut in enumerate(cuts[1:-1])
        ),
        (f"<= {double_sql(cuts[-1])}", max(len(cuts) - 2, 0)),
        (f"<= {double_sql(cuts[-1] + _CUT_TOLERANCE)}", _BARELY_ABOVE),
    ]
    return f"CASE {' '.join(f'WHEN {value} {condition} THEN {i}' for condition, i in cases)} ELSE {_OUTSIDE} END"


def _bin_counts_sql(counts_col: str) -> str:
    def count_sql(bin_index: int | str) -> str:
        return f"coalesce({counts_col}[{bin_index}], 0)"

    bin_total_sql = f"{count_sql('i')} + if(i = 0, {count_sql(_BARELY_BELOW)}, 0) + if(i = size(cuts) - 2, {count_sql(_BARELY_ABOVE)}, 0)"
    return f"""named_struct(
        'n', coalesce(aggregate(map_values({counts_col}), 0L, (a, b) -> a + b), 0),
        'counts', transform(slice(cuts, 2, size(cuts)), (cut, i) -> {bin_total_sql}),
        'n_beyond', {count_sql(_OUTSIDE)} + {count_sql(_BARELY_BELOW)} + {count_sql(_BARELY_ABOVE)})"""


def psi_sql(expected: str = "expected", actual: str = "actual") -> str:
    """Build SQL for the population stability index between two histograms.

    Values outside the bin edges are ignored. The PSI is 0 with too few rows or fewer than two bins.
    """

    def proportions_sql(histogram_col: str) -> str:
        total_sql = f"aggregate({histogram_col}.counts, 0L, (a, b) -> a + b)"
        smoothed_total_sql = (
            f"({total_sql} + {_SMOOTHING} * size({histogram_col}.counts))"
        )
        return f"transform({histogram_col}.counts, n -> (n + {_SMOOTHING}) / {smoothed_total_sql})"

    terms_sql = f"zip_with({proportions_sql(expected)}, {proportions_sql(actual)}, (e, a) -> (a - e) * ln(a / e))"
    has_enough_data_sql = f"{expected}.n >= {MIN_ROWS} AND {actual}.n >= {MIN_ROWS} AND size({expected}.counts) > 1"
    return f"if({has_enough_data_sql}, aggregate({terms_sql}, 0D, (a, b) -> a + b), 0D)"


def with_drift_scores(
    histograms_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Add row counts, ``psi`` and a ``drift`` flag based on the ``expected`` and ``actual`` histograms."""
    return histograms_df.selectExpr(
        "*",
        "expected.n n_expected",
        "actual.n n_actual",
        "actual.n_beyond n_outside",
        f"{psi_sql()} psi",
    ).withColumn("drift", col("psi") > threshold)


def drift_scores(
    train_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
    open_ended: bool = False,
) -> DataFrame:
    """Compute drift scores for new data using the training deciles, returning one row per feature.

    Values outside the training range are dropped, so a completely shifted distribution can score
    low. With ``open_ended`` they are counted in the outer bins.
    """
    bins = Bins.at_deciles(train_df, features)
    if open_ended:
        bins = bins.open_ended()
    return with_drift_scores(
        bins.compare({"expected": train_df, "actual": new_df}), threshold
    )


def drift_scores_by(
    train_df: DataFrame, new_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute drift scores for each group of the new data against the full training set."""
    bins = Bins.at_deciles(train_df)
    expected_df = broadcast(
        bins.compare({"expected": train_df}).drop("cuts")
    )  # One row per feature.
    actual_df = bins.compare({"actual": new_df}, [group_col])
    return with_drift_scores(actual_df.join(expected_df, "feature"))


def simulate_drift(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute drift scores for the new data before and after injecting simulated drift."""
    dfs_by_side = {
        "expected": train_df,
        "unshifted": new_df,
        "shifted": shift_features(new_df),
    }
    return (
        Bins.at_deciles(train_df)
        .compare(dfs_by_side)
        .withColumn("injected", col("feature").isin(*SHIFTED_FEATURES))
        .selectExpr(
            "feature",
            "injected",
            f"{psi_sql(actual='unshifted')} psi_before",
            f"{psi_sql(actual='shifted')} psi_after",
            f"psi_after > {double_sql(DRIFT_THRESHOLD)} drift_after",
            "shifted.n_beyond n_outside_after",
        )
    )


def bin_details(histograms_df: DataFrame) -> DataFrame:
    """Explode the ``expected`` and ``actual`` histograms into one row per feature and bin."""
    return histograms_df.selectExpr(
        "*", "posexplode(expected.counts) AS (bin_no, expected_count)"
    ).selectExpr(
        "feature",
        "bin_no",
        "cuts[bin_no] lower_cut",
        "cuts[bin_no + 1] upper_cut",
        "expected_count",
        "actual.counts[bin_no] actual_count",
        "aggregate(actual.counts, actual.n, (rest, n) -> rest - n) n_outside",
    )


def with_quarter(df: DataFrame, unix_seconds_col: str) -> DataFrame:
    """Add the UTC ``quarter``, e.g. 2023-Q4. Drop rows whose timestamp is null or outside years 1970 to 9999."""
    year_10000 = 253_402_300_800
    date_sql = f"date_from_unix_date(int({unix_seconds_col} DIV 86400))"
    valid_df = df.filter(
        f"{unix_seconds_col} >= 0 AND {unix_seconds_col} < {year_10000}"
    )
    return valid_df.selectExpr(
        "*", f"concat(year({date_sql}), '-Q', quarter({date_sql})) quarter"
    )


def density_histograms(
    df: DataFrame,
    splits: Sequence[str],
    features: Sequence[str] = NUMERIC_FEATURES,
    n_bins: int = PLOT_BINS,
) -> DataFrame:
    """Compute an equal-width histogram per feature and requested split, each over its own value range."""
    values_df = unpivot_features(
        df.filter(col("split").isin(*splits)), features, ["split"]
    )
    margin_sql = "if(min(value) = max(value), 0.5D, 0D)"
    # Small enough to broadcast: one row per feature and requested split.
    ranges_df = values_df.groupBy("feature_no", "split").agg(
        expr(f"min(value) - {margin_sql} lo"), expr(f"max(value) + {margin_sql} hi")
    )
    position_sql = f"try_divide({n_bins} * (value - lo), hi - lo)"
    histograms_df = (
        values_df.join(broadcast(ranges_df), ["feature_no", "split"])
        .groupBy(
            "feature_no",
            "split",
            "lo",
            "hi",
            expr(f"int(least({position_sql}, {n_bins - 1})) bin_no"),
        )
        .count()
        .groupBy("feature_no", "split", "lo", "hi")
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, count))) counts"),
            expr("sum(count) n_rows"),
        )
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) bin_no"
    ).selectExpr(
        f"array({', '.join(map(repr, features))})[feature_no] feature",
        "split",
        "bin_no",
        "lo",
        "hi",
        f"(hi - lo) / {n_bins} bin_width",
        "coalesce(counts[bin_no], 0) n",
        "try_divide(n, n_rows * bin_width) density",
    )
