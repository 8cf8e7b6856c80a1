"""End-to-end tests for the preparation, validation, drift, evaluation, scoring and history jobs."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from starsift.bounded import create_small_dataframe
from starsift.cli import main
from starsift.jobs.prepare import prepare_splits
from starsift.jobs.score import Scorer, score_requests
from starsift.jobs.validate import validate_dataset
from starsift.operators import drift, validation
from starsift.operators.linear_model import LinearModel
from starsift.operators.sentiment import Lexicon
from starsift.plans import quality, reviews, serving_sql
from starsift.plans.serving import load_saved_scorer
from starsift.sources.store import VersionedStore
from starsift.sources.tables import load, table_path
from tests.awkward_tables import write_empty_tables
from tests.support import assert_matches_sql, frame, read_rows, write_table


def examples(split, ratings, **columns):
    return [
        {
            "example_id": i,
            "split": split,
            "review_text": f"text {i}",
            "overall": rating,
            "text_len": float(i),
        }
        | columns
        for i, rating in enumerate(ratings)
    ]


def read_csv(spark, path):
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def test_missing_unreadable_and_incomplete_splits_fail_validation(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "train.parquet"))
    (tmp_path / "val.parquet").write_text("made up for the test: not a Parquet file")
    errors = {
        (e.dataset, e.column_name, e.finding)
        for e in validate_dataset(spark, str(tmp_path)).errors
    }
    assert errors == {
        ("train", "review_text", "missing_required"),
        ("train", "overall", "missing_required"),
        ("val", "*", "unreadable_split"),
        ("test", "*", "missing_split"),
    }
    assert main(["validate", str(tmp_path)]) == 1


@pytest.mark.parametrize("damaged", [False, True])
def test_rating_distribution_of_dirty_data_excludes_invalid_splits(
    spark, tmp_path, damaged
):
    ratings = {
        "train": ["1", "2"],
        "val": ["1", "1", "1.0", "2", "x"],
        "test": ["1", None, None],
    }
    for split, values in ratings.items():
        rows = [(value, value and "text") for value in values]
        spark.createDataFrame(rows, "overall string, review_text string").write.parquet(
            str(tmp_path / split)
        )
    if damaged:
        (tmp_path / "test/part-99.parquet").write_text(
            "made up for the test: not a Parquet file"
        )
    result = validate_dataset(spark, str(tmp_path))
    assert result.valid_splits == ["train", "val"]
    assert [(f.finding, f.n) for f in result.findings if f.dataset != "test"] == [
        ("non_numeric", 1),
        ("duplicate_rows", 1),
        ("share_of_1_in_val", 3),
        ("share_of_2_in_val", 1),
    ]
    null_errors = [("null_value", 2), ("empty_text", 2), ("null_value", 2)]
    assert [(f.finding, f.n) for f in result.errors] == (
        [("unreadable_split", None)] if damaged else null_errors
    )


def test_column_schema_findings(spark, data_dir):
    findings = set(map(tuple, quality.check_column_schema(spark, data_dir).collect()))
    assert {row for row in findings if row[0] == "split_rows" or row[3] == "error"} == {
        ("split_rows", "example_id", "unexpected_column", "warning"),
        ("split_rows", "split", "unexpected_column", "warning"),
        ("split_rows", "sentiment_score", "wrong_type", "warning"),
        ("test_scores", "review_text", "missing_required", "error"),
    }
    assert Counter(row[2] for row in findings if row[0] == "reviews") == {
        "absent_column": 15,
        "extra_column": 7,
        "unexpected_column": 1,
    }


def test_detects_duplicates_in_nested_columns(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (map('a', 0D, 'b', 1D), array(double('nan')), NULL, ''),
                                (map('b', 1D, 'a', -0D), array(double('nan')), NULL, ''),
                                (map('a', 0D, 'b', 1D), array(double('nan')), '', NULL),
                                (map('a', 0D, 'b', 1D), array(double('nan'), NULL), NULL, '')"""
    )
    assert validation.duplicate_counts(
        validation.row_digests(df, lit("t")), ["t"]
    ).collect() == [("t", 4, 1, 1, 2)]


def test_split_name_collision_does_not_affect_table_counts(spark, tmp_path):
    write_empty_tables(tmp_path)
    write_table(
        tmp_path, "split_rows", examples("reviews", [1, 2]) + examples("val", [1])
    )
    counts = {
        row.dataset: row.n_rows
        for row in quality.duplicate_review_rows(spark, str(tmp_path)).collect()
    }
    assert counts == {"reviews": 0, "test_scores": 0, "train": 0, "val": 1, "test": 0}


def test_prepared_split_validation_rules(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "'text' review_text",
        "5 overall",
        "array('text') words",
        "array(-0.1D, 1D, 1D, double('nan'))[int(id)] upper_ratio",
        "2L digit_ratio",
    )
    df.write.parquet(str(tmp_path / "train"))
    findings_df = validate_dataset(
        spark, str(tmp_path), rules=validation.PREPARED_RULES
    ).listing(spark)
    assert sorted(findings_df.collect()) == [
        ("test", "*", "missing_split", "error", None, False),
        ("train", "*", "duplicate_rows", "warning", 1, True),
        ("train", "digit_ratio", "above_max", "warning", 4, True),
        ("train", "digit_ratio", "wrong_type", "warning", None, True),
        ("train", "upper_ratio", "below_min", "warning", 1, True),
        ("val", "*", "missing_split", "error", None, False),
    ]
    assert (
        main(
            [
                "validate",
                str(tmp_path),
                "--prepared",
                "--report",
                str(tmp_path / "report.json"),
            ]
        )
        == 1
    )
    assert "unexpected_column" not in (tmp_path / "report.json").read_text()


def test_bins_are_half_open_with_closed_last_bin_and_edge_tolerance(spark):
    values = [-1e-3, -1e-10, 4.0, 5 - 1e-10, 5.0, 10.0, 20.0, 20 + 1e-10, 21.0]
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    assert drift.Bins.at({"x": [0, 5, 10, 20]}).compare({"new": df}).first().new == (
        9,
        [2, 2, 3],
        4,
    )


def test_only_open_ended_bins_detect_out_of_range_drift(spark):
    train_df, new_df = (
        spark.range(100).selectExpr(f"id + {shift} text_len") for shift in (0, 1000)
    )
    bounded, open_ended = (
        drift.drift_scores(train_df, new_df, ["text_len"], open_ended=flag).first()
        for flag in (False, True)
    )
    assert (bounded.drift, bounded.n_outside, open_ended.drift) == (False, 100, True)


@pytest.mark.parametrize("trained", ["0", "if(id = 0, 1, 0)", "1e12"])
def test_open_ended_bins_detect_drift_in_near_constant_feature(spark, trained):
    def make_df(value):
        return spark.range(100).selectExpr(f"{value} text_len")

    datasets = {
        "expected": make_df(trained),
        "same": make_df(trained),
        "up": make_df(1e15),
        "down": make_df(-1),
    }
    counts_df = (
        drift.Bins.at_deciles(make_df(trained), ["text_len"])
        .open_ended()
        .compare(datasets)
    )
    same, up, down = counts_df.selectExpr(
        *(drift.psi_sql(actual=name) for name in ("same", "up", "down"))
    ).first()
    assert same == 0 and up > 10 and down > 10


def test_evaluate_writes_artifacts(spark, awkward_dir, tmp_path):
    scores_path = table_path(awkward_dir, "test_scores")
    examples_path = table_path(awkward_dir, "split_rows")
    assert (
        main(["evaluate", scores_path, str(tmp_path), "--examples", examples_path]) == 0
    )
    artifacts = VersionedStore(spark, str(tmp_path)).entries()
    errors = Counter(
        row["model_name"]
        for row in read_rows(awkward_dir, "test_scores")
        if None not in (row["overall"], row["predicted"])
        and row["overall"] != row["predicted"]
    )
    assert read_csv(spark, artifacts["misclassified.csv"]).count() == sum(
        min(n, 200) for n in errors.values()
    )
    assert all(
        read_csv(spark, artifacts[name]).count()
        for name in ("confusion_matrix.csv", "class_report.csv")
    )
    assert (
        spark.read.parquet(artifacts["roc_curve"]).count()
        == spark.read.parquet(artifacts["pr_curve"]).count()
        > 0
    )


def test_every_request_is_either_scored_or_rejected(spark, awkward_dir, tmp_path):
    requests, model, lexicon = (
        table_path(awkward_dir, t)
        for t in ("score_requests", "model_weights", "lexicon")
    )
    scored_ids = {
        row.request_id
        for row in score_requests(
            spark, requests, model, lexicon, str(tmp_path)
        ).collect()
    }
    rejected = VersionedStore(spark, str(tmp_path)).read(names=["rejected"]).collect()
    assert {row.verdict for row in rejected} == {
        "malformed",
        "empty",
        "too_many",
        "too_long",
    }
    all_ids = {row["request_id"] for row in read_rows(awkward_dir, "score_requests")}
    assert sorted([*scored_ids, *(row.request_id for row in rejected)]) == sorted(
        all_ids
    )
    with pytest.raises(FileNotFoundError):
        score_requests(
            spark, requests, str(tmp_path / "no model"), lexicon, str(tmp_path)
        )


def test_scoring_returns_probabilities_when_input_overflows_double(spark, tiny_dir):
    body = '{"texts": ["good"], "numeric_features": {"text_len": [1e999], "sentiment": [-1e999]}}'
    requests_df = frame(
        spark,
        "score_requests",
        [{"request_id": 1, "endpoint": "/predict", "body": body}],
    )
    [row] = load_saved_scorer(spark, tiny_dir).score_texts(requests_df).collect()
    assert row.p1 + row.p2 + row.p3 + row.p4 + row.p5 == row[f"p{row.predicted}"] == 1


def test_model_above_inline_limit_falls_back_to_join(spark, awkward_dir):
    model = LinearModel(load(spark, awkward_dir, "model_weights"), max_inline_words=1)
    scorer = Scorer(model, Lexicon(load(spark, awkward_dir, "lexicon")))
    scored_df = scorer.score_texts(load(spark, awkward_dir, "score_requests")).drop(
        "ignored"
    )
    assert_matches_sql(scored_df, serving_sql.SCORE_REQUEST_BATCHES, awkward_dir)
