"""Evaluate the deployed model on stored labelled splits without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.bounded import create_small_dataframe
from starsift.functions.expressions import filled_sql
from starsift.jobs.drift import write_baseline
from starsift.jobs.evaluate import write_evaluation
from starsift.jobs.reports import write_top_features
from starsift.jobs.score import load_model
from starsift.ml.examples import labelled
from starsift.ml.model import RatingModel
from starsift.operators.evaluation import predictions_to_scores
from starsift.operators.linear_model import LinearModel
from starsift.operators.reviews import with_clean_text
from starsift.operators.statistics import common_features
from starsift.runtime import checkpoint, run_concurrently
from starsift.schema import SPLITS
from starsift.sources import files
from starsift.sources.splits import read_splits, tag_splits, with_example_ids
from starsift.sources.store import VersionedStore

METRICS = ("accuracy", "f1_macro", "f1_weighted", "roc_auc", "average_precision")

_SCHEMA = """n_train bigint, n_val bigint, n_test bigint, classes array<int>, accuracy double, f1_macro double,
             f1_weighted double, roc_auc double, average_precision double, n_misclassified bigint"""


def _scores(model: LinearModel | RatingModel, examples_df: DataFrame) -> DataFrame:
    if isinstance(model, RatingModel):
        return model.scores(examples_df)
    imputed_df = examples_df.withColumns(
        {name: expr(filled_sql(name)) for name in common_features(examples_df)}
    )
    return predictions_to_scores(
        model.predict(with_clean_text(imputed_df), ["example_id"]), "linear"
    )


def retest_model(
    spark: SparkSession, dataset: str, model: str, output: str
) -> DataFrame:
    """Re-evaluate a saved model on the test split, publish the results and return a one-row summary.

    Uses the stored numeric features. Baseline statistics come from train; otherwise, train and val
    only contribute row counts and class labels. Metrics are null if there are no test rows.
    """
    saved_model = load_model(spark, model)
    splits = read_splits(spark, dataset)
    if not splits:
        raise FileNotFoundError(f"{dataset} has no splits.")
    labelled_df = labelled(tag_splits(with_example_ids(splits)))
    test_df = labelled_df.filter("split = 'test'")

    def evaluate(output_dir: str) -> tuple[dict[str, float | None], int]:
        scores_df = checkpoint(_scores(saved_model, test_df))
        metrics_row = (
            write_evaluation(scores_df, output_dir, test_df).select(*METRICS).first()
        )
        return (
            metrics_row.asDict() if metrics_row else dict.fromkeys(METRICS)
        ), scores_df.filter("predicted != overall").count()

    with VersionedStore(spark, output).publish() as output_dir:
        (metrics, n_misclassified), counts, *_ = run_concurrently(
            spark,
            [
                lambda: evaluate(output_dir),
                labelled_df.groupBy("split", "overall").count().collect,
                lambda: write_baseline(
                    labelled_df.filter("split = 'train'"), f"{output_dir}/baseline.json"
                ),
                lambda: write_top_features(saved_model.importances(spark), output_dir),
                lambda: files.write_json(
                    spark, f"{output_dir}/schema.json", saved_model.describe()
                ),
            ],
        )
        split_sizes = {
            split: sum(n for name, _, n in counts if name == split) for split in SPLITS
        }
        classes = sorted({rating for _, rating, _ in counts})
        metadata = {
            "sizes": split_sizes,
            "classes": classes,
            "test_metrics": metrics,
            "n_misclassified": n_misclassified,
        }
        files.write_json(spark, f"{output_dir}/meta.json", metadata)
    return create_small_dataframe(
        spark,
        [(*split_sizes.values(), classes, *metrics.values(), n_misclassified)],
        _SCHEMA,
    )
