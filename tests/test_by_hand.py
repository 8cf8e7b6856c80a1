"""Small test cases with manually calculated expected results."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest

from starsift.jobs.retest import retest_model
from starsift.operators import service
from starsift.operators.linear_model import LinearModel
from starsift.plans.evaluation import evaluate_saved_model
from starsift.sources.store import VersionedStore
from tests.support import frame, write_table


def weight(feature, kind, **overrides):
    defaults = dict.fromkeys(("w1", "w2", "w3", "w4", "w5", "mean"), 0.0) | {
        "idf": 1.0,
        "std": 1.0,
    }
    return {"feature": feature, "kind": kind} | defaults | overrides


def test_daily_service_levels_and_sliding_error_ratios(spark):
    durations = [0.2] * 90 + [0.75] * 9 + [1.0]
    call = {"called_at": datetime(2025, 1, 1, 12), "endpoint": "/predict"}
    rows = [
        call | {"call_id": i, "duration_sec": seconds}
        for i, seconds in enumerate(durations)
    ]
    rows[0]["error_type"] = "timeout"
    calls_df = frame(spark, "api_calls", rows + rows[:5])
    for day in service.daily_service_levels(calls_df).collect():
        assert (day.n_calls, day.n_errors, day.missed) == (
            100,
            1,
            ["p95", "availability", "error_rate"],
        )
        # 90 calls fall in the 0.1-0.25 s latency bucket and 10 in the 0.5-1 s bucket.
        assert (day.p50_sec, day.p95_sec, day.p99_sec) == pytest.approx(
            (0.1 + 0.15 * 50 / 90, 0.75, 0.95)
        )
    ratios = service.sliding_error_ratios(calls_df).orderBy("window_start").collect()
    assert [
        (row.window_start.minute, row.error_ratio, row.level) for row in ratios
    ] == [(minute, 0.01, "yellow") for minute in (56, 57, 58, 59, 0)]


def test_predict_handles_extreme_inputs_without_clipping(spark):
    weights = [
        weight("text_len", "numeric", w1=4.0),
        weight("sentiment", "numeric", w2=4.0),
    ]
    inputs = [(1e200, 1e201), (1.5e308, 1e308), (1e308, 1e308), (-math.inf, 0.0)]
    df = spark.createDataFrame(inputs, "text_len double, sentiment double").selectExpr(
        "*", "array('a') words"
    )
    actual = (
        LinearModel(frame(spark, "model_weights", weights))
        .predict(df, ["text_len"])
        .collect()
    )
    assert [(row.predicted, row.p1, row.p2) for row in actual] == [
        (2, 0, 1),
        (1, 1, 0),
        (1, 0.5, 0.5),
        (2, 0, 0.25),
    ]


def test_retest_evaluates_saved_model_on_stored_features(spark, tmp_path):
    weights = [
        weight("good", "term", w5=math.log(6)),
        weight("sentiment", "numeric", w1=-math.log(16)),
    ]
    examples = [
        ("test", "Good!", math.nan, 5),
        ("test", "good good", None, 1),
        ("test", "", -1.0, 1),
        ("test", None, 0.0, 1),
        ("train", "good", 2.0, 3),
        ("train", "good", 9.0, 6),
        ("other", "good", 0.0, 2),
    ]
    columns = ("example_id", "split", "review_text", "sentiment", "overall")
    data_path = write_table(
        tmp_path,
        "split_rows",
        [dict(zip(columns, (i, *row))) for i, row in enumerate(examples)],
    )
    model_path = write_table(tmp_path, "model_weights", weights)
    output_path = str(tmp_path / "out")
    actual = retest_model(spark, data_path, model_path, output_path).first()
    # True-class probabilities are 0.6, 0.1 and 0.8; the other test class (1 or 5) gets 0.1, 0.6 and 0.05.
    assert actual[:4] == (1, 0, 3, [1, 3, 5])
    assert actual[4:] == pytest.approx(
        (2 / 3, 2 / 3, 2 / 3, 7 / 9, (1 + 2 / 3 + 3 / 5) / 3, 1)
    )

    artifacts = VersionedStore(spark, output_path).entries()
    assert set(artifacts) == {
        *(
            "meta.json",
            "metrics.json",
            "baseline.json",
            "schema.json",
            "feature_importances.json",
        ),
        *(
            "confusion_matrix.csv",
            "class_report.csv",
            "misclassified.csv",
            "roc_curve",
            "pr_curve",
        ),
    }
    assert (
        json.loads(Path(artifacts["baseline.json"]).read_text())["sentiment"]["mean"]
        == 2
    )
    assert json.loads(Path(artifacts["schema.json"]).read_text())["input"][
        "numeric_features"
    ] == ["sentiment"]
    with pytest.raises(FileNotFoundError):
        retest_model(spark, data_path, str(tmp_path / "no model"), output_path)


def test_saved_model_metrics_are_null_without_test_rows(spark, empty_dir):
    assert evaluate_saved_model(spark, empty_dir).collect() == [
        (0, 0, 0, [], *[None] * 5, 0)
    ]
