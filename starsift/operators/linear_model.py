"""Scoring with a linear rating model that is stored as a table of weights."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_compact, col, expr, sort_array, when

from starsift.functions.expressions import double_sql, finite_sql
from starsift.operators.importances import weight_importances
from starsift.operators.joins import MAX_INLINE_WORDS, WordLookup
from starsift.schema import NUMERIC_FEATURES, RATINGS

_MAX_DOUBLE_SQL = double_sql(sys.float_info.max)
# Scores that overflow are recomputed with this scale factor.
_OVERFLOW_SCALE_SQL = double_sql(2.0**-600)


def _per_rating_sql(template: str) -> str:
    return ", ".join(template.format(r=rating) for rating in RATINGS)


def _numeric_inputs(weights_df: DataFrame) -> list[Row]:
    """Collect a ``(name, mean, scale, w)`` row per numeric feature, plus a bias row with a null name.

    A feature that isn't in ``NUMERIC_FEATURES`` always has the value 0, so it is folded into the bias.
    """
    is_known_feature = (col("kind") == "numeric") & col("feature").isin(
        *NUMERIC_FEATURES
    )
    factor_sql = "CASE WHEN name IS NOT NULL OR kind = 'bias' THEN 1D ELSE -mean / scale END factor"
    inputs_df = (
        weights_df.filter("kind IN ('numeric', 'bias')")
        .withColumns(
            {
                "name": when(is_known_feature, col("feature")),
                "scale": expr("if(std > 0, std, 1D)"),
            }
        )
        .selectExpr("*", factor_sql)
        .groupBy("name")
        .agg(
            expr("max(mean) mean"),
            expr("max(scale) scale"),
            expr(f"array({_per_rating_sql('sum(factor * w{r})')}) w"),
        )
    )
    return sorted(inputs_df.collect(), key=lambda row: row.name or "")


def _input_sql(feature: Row, available_cols: Sequence[str]) -> str:
    if feature.name is None:
        return "1D"
    value_sql = feature.name if feature.name in available_cols else "0D"
    return f"({value_sql} - {double_sql(feature.mean)}) / {double_sql(feature.scale)}"


def _overflowed_scores_sql(numeric_inputs: Sequence[Row], text_scores_sql: str) -> str:
    """Build SQL for each score minus the maximum score, for use when raw scores overflow a double.

    Infinite inputs, such as a caller-supplied 1e999, are clamped to the finite double range.
    """
    weights_sql = (
        ", ".join(
            f"array({', '.join(map(double_sql, row.w))})" for row in numeric_inputs
        )
        or "array(0D)"
    )
    clamped_sql = f"greatest(-{_MAX_DOUBLE_SQL}, least({_MAX_DOUBLE_SQL}, x))"
    products_sql = f"zip_with(_x, array({weights_sql}), (x, w) -> {clamped_sql} * {_OVERFLOW_SCALE_SQL} * w[r])"
    scaled_sql = f"transform({text_scores_sql}, (text, r) -> aggregate({products_sql}, text * {_OVERFLOW_SCALE_SQL}, (a, b) -> a + b))"
    relative_scores_sql = f"transform(scores, score -> (score - array_max(scores)) / {_OVERFLOW_SCALE_SQL})"
    return f"transform(array({scaled_sql}), scores -> {relative_scores_sql})[0]"


def _l2_norm_sql(occurrences_col: str) -> str:
    """Build SQL for the L2 norm of the TF-IDF vector from sorted ``(id, idf)`` term occurrences.

    Occurrences of the same term are adjacent. Each increases the term's TF-IDF value x by idf,
    and therefore the sum of squares by (x + idf)^2 - x^2.
    """
    x = "if(s.id = use.id, s.x, 0D)"
    initial_sql = "struct(0L AS id, 0D AS x, 0D AS squares)"
    merge_sql = f"struct(use.id, {x} + use.idf AS x, s.squares + use.idf * (2 * {x} + use.idf) AS squares)"
    return f"sqrt(aggregate({occurrences_col}, {initial_sql}, (s, use) -> {merge_sql}).squares)"


class LinearModel:
    """A linear model with weights ``w1`` to ``w5`` for each term, numeric and bias row.

    Term inputs are L2-normalised TF-IDF values (count times ``idf``). Numeric inputs are
    standardised by ``mean`` and ``std``. Weight rows that contain a non-finite number
    are ignored.
    """

    def __init__(self, weights_df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        numeric_cols = ["idf", "mean", "std", *(f"w{rating}" for rating in RATINGS)]
        valid_df = weights_df.filter(
            " AND ".join(f"{finite_sql(name)} IS NOT NULL" for name in numeric_cols)
        )
        term_sql = f"struct(xxhash64(feature) AS id, idf, {_per_rating_sql('idf * w{r} AS w{r}')})"
        self._terms = WordLookup(
            valid_df.filter("kind = 'term'").selectExpr("feature", term_sql),
            max_inline_words,
        )
        self._numeric = _numeric_inputs(valid_df)
        self._weights = valid_df

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, kind, importance)`` for every term and numeric input."""
        return weight_importances(self._weights)

    def describe(self) -> dict[str, Any]:
        """Return the model's input and output schema."""
        feature_names = {feature.name for feature in self._numeric}
        inputs = {
            "text": {
                "text_column": "review_text",
                "text_dim": self._weights.filter("kind = 'term'").count(),
            },
            "numeric_features": [
                name for name in NUMERIC_FEATURES if name in feature_names
            ],
        }
        return {"input": inputs, "output": {"target_dtype": "int", "classes": RATINGS}}

    def predict(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add ``predicted``, ``confidence`` and ``p1`` to ``p5`` to rows with cleaned ``words``.

        Missing numeric feature columns default to 0.
        """
        # Subtract the max score for a numerically stable softmax; the top rating's odds are then exactly 1.
        odds_sql = _per_rating_sql("exp(_scores[{r} - 1] - array_max(_scores))")
        return (
            self._with_scores(df, id_cols)
            .selectExpr("*", f"array({odds_sql}) _odds")
            .selectExpr(
                "*",
                " + ".join(f"_odds[{rating - 1}]" for rating in RATINGS) + " _total",
            )
            .selectExpr(
                *df.columns,
                "int(array_position(_odds, 1D)) predicted",
                "1 / _total confidence",
                *(f"_odds[{rating - 1}] / _total p{rating}" for rating in RATINGS),
            )
        )

    def _with_scores(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        term_sums_sql = _per_rating_sql("aggregate(_uses.w{r}, 0D, (a, b) -> a + b)")
        inputs_sql = ", ".join(
            _input_sql(feature, df.columns) for feature in self._numeric
        )
        scores_sql = ", ".join(
            f"coalesce(try_divide(_sums[{r}], _length), 0D)"
            + "".join(
                f" + _x[{i}] * {double_sql(feature.w[r])}"
                for i, feature in enumerate(self._numeric)
            )
            for r in range(len(RATINGS))
        )
        text_scores_sql = (
            "transform(_sums, total -> coalesce(try_divide(total, _length), 0D))"
        )
        fallback_sql = _overflowed_scores_sql(self._numeric, text_scores_sql)
        in_range_sql = f"array_max(_scores) <= {_MAX_DOUBLE_SQL} AND array_min(_scores) >= -{_MAX_DOUBLE_SQL}"
        # Sum in sorted term order so that equal inputs get identical scores regardless of word order.
        return (
            self._terms.look_up(df, "words", "_uses", id_cols)
            .withColumn("_uses", sort_array(array_compact("_uses")))
            .selectExpr(
                "*",
                f"{_l2_norm_sql('_uses')} _length",
                f"array({term_sums_sql}) _sums",
                f"array({inputs_sql}) _x",
            )
            .selectExpr("*", f"array({scores_sql}) _scores")
            .withColumn("_scores", expr(f"if({in_range_sql}, _scores, {fallback_sql})"))
        )
