"""Evaluation metrics for rating models.

The input has one row per prediction: ``score_id``, ``model_name``, the label ``overall`` and
``predicted``. Rows where either rating is null are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starsift.bounded import broadcast_if_small
from starsift.operators.ordering import top_n_per_group
from starsift.runtime import checkpoint
from starsift.schema import RATINGS

ERROR_EXAMPLES = 200


def predictions_to_scores(predictions_df: DataFrame, model_name: str) -> DataFrame:
    """Convert examples with ``predicted`` and ``p1`` to ``p5`` to the input schema for metrics and curves."""
    probs_sql = ", ".join(f"named_struct('rating', {r}, 'prob', p{r})" for r in RATINGS)
    tagged_df = predictions_df.withColumn("model_name", lit(model_name))
    return tagged_df.selectExpr(
        "example_id score_id",
        "model_name",
        "example_id",
        "overall",
        "predicted",
        f"array({probs_sql}) probs",
    )


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter("overall IS NOT NULL AND predicted IS NOT NULL")


def confusion_matrix(scores_df: DataFrame) -> DataFrame:
    """Count each pair of true and predicted ratings per model, filling empty cells with zero."""
    cells_df = (
        filter_valid_scores(scores_df)
        .groupBy(
            "model_name",
            expr("overall true_rating"),
            expr("predicted predicted_rating"),
        )
        .agg(expr("count(*) n"))
    )
    # Because this branch needs the counts too, Spark reuses their shuffle and scans only once.
    empty_cells_df = (
        cells_df.filter("n > 0")
        .groupBy("model_name")
        .agg(
            expr(
                "array_union(collect_set(true_rating), collect_set(predicted_rating)) classes"
            )
        )
        .selectExpr("model_name", "classes", "explode(classes) true_rating")
        .selectExpr(
            "model_name", "true_rating", "explode(classes) predicted_rating", "0L n"
        )
    )
    grouped_cells = cells_df.unionByName(empty_cells_df).groupBy(
        "model_name", "true_rating", "predicted_rating"
    )
    return grouped_cells.agg(expr("sum(n) n"))


def class_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each true or predicted rating. Undefined metrics are 0."""
    unpivot_sql = "stack(2, overall, true, predicted, false) AS (rating, is_truth)"
    return (
        filter_valid_scores(scores_df)
        .selectExpr("model_name", "overall = predicted correct", unpivot_sql)
        .groupBy("model_name", "rating")
        .agg(
            expr("count_if(is_truth AND correct) hits"),
            expr("count_if(is_truth) support"),
            expr("count_if(NOT is_truth) claims"),
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, claims), 0D) precision",
            "coalesce(try_divide(hits, support), 0D) recall",
            "2 * hits / (support + claims) f1",
        )
    )


def _weighted_avg_sql(metric: str) -> str:
    return f"sum({metric} * support) / sum(support)"


def summary_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute accuracy, macro and weighted F1, and the distinct true ratings for each model."""
    return (
        class_metrics(scores_df)
        .groupBy("model_name")
        .agg(
            expr("sum(support) n_rows"),
            expr("sum(hits) / sum(support) accuracy"),
            # Sum in a deterministic order so that equally good models tie exactly.
            expr(
                "aggregate(sort_array(collect_list(f1)), 0D, (a, b) -> a + b) / count(*) f1_macro"
            ),
            expr(f"{_weighted_avg_sql('f1')} f1_weighted"),
            expr("sort_array(collect_list(if(support > 0, rating, NULL))) classes"),
        )
    )


def classification_report(scores_df: DataFrame) -> DataFrame:
    """Return one row per model and rating, plus accuracy, macro avg and weighted avg summary rows."""
    per_class_df = class_metrics(scores_df)
    metrics = ("precision", "recall", "f1")
    summary_exprs = {
        "accuracy": ["double(NULL)", "double(NULL)", "sum(hits) / sum(support)"],
        "macro avg": [f"avg({metric})" for metric in metrics],
        "weighted avg": [_weighted_avg_sql(metric) for metric in metrics],
    }
    lines_sql = ", ".join(
        f"named_struct('line', '{line}', 'precision', {precision}, 'recall', {recall}, 'f1', {f1})"
        for line, (precision, recall, f1) in summary_exprs.items()
    )
    summary_df = (
        per_class_df.groupBy("model_name")
        .agg(expr(f"array({lines_sql}) lines"), expr("sum(support) n_rows"))
        .selectExpr("model_name", "inline(lines)", "n_rows support")
    )
    detail_df = per_class_df.selectExpr(
        "model_name", "string(rating) line", *metrics, "support"
    )
    return detail_df.unionByName(summary_df)


def first_misclassifications(
    scores_df: DataFrame, limit: int = ERROR_EXAMPLES
) -> DataFrame:
    """Return each model's first ``limit`` misclassifications by ``score_id``, with its total error count."""
    errors_df = scores_df.filter("overall != predicted").selectExpr(
        "model_name",
        "score_id",
        "example_id",
        "overall true_rating",
        "predicted predicted_rating",
    )
    first_errors_df = top_n_per_group(
        errors_df, ["model_name"], ["score_id"], limit, "error_no"
    )
    joined_df = first_errors_df.join(
        errors_df.groupBy("model_name").agg(expr("count(*) n_errors")), "model_name"
    )
    return joined_df.select(
        "model_name", "error_no", *errors_df.columns[1:], "n_errors"
    )


def with_example_columns(
    errors_df: DataFrame, examples_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add example columns to a small set of errors, using a semi join to filter the examples during the scan."""
    errors_df = checkpoint(errors_df)
    example_ids_df = broadcast_if_small(errors_df.select("example_id"))
    matched_df = examples_df.select("example_id", *columns).join(
        example_ids_df, "example_id", "left_semi"
    )
    return errors_df.join(matched_df, "example_id", "left").select(
        *errors_df.columns[:-1], *columns, "n_errors"
    )
