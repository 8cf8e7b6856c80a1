"""Test that approximate queries match exact results within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from starsift.plans import drift, evaluation, service
from starsift.schema import NUMERIC_FEATURES
from tests.support import by, collect_dicts, read_rows


def assert_rank_within_tolerance(value, sorted_values, q):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= q * len(sorted_values) <= max_rank + tolerance
    )


def exact_auc(pairs):
    positives, negatives = (
        [p["prob"] for p in pairs if p["is_true"] == label] for label in (True, False)
    )
    return (
        (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        if negatives
        else None
    )


def assert_auc_within_bounds(estimates, pairs):
    assert set(estimates) == {pair["model_name"] for pair in pairs}
    for model, row in estimates.items():
        model_pairs = [pair for pair in pairs if pair["model_name"] == model]
        assert (row["n_positive"], row["n_positive"] + row["n_negative"]) == (
            sum(p["is_true"] for p in model_pairs),
            len(model_pairs),
        )
        if row["n_negative"]:
            assert (
                abs(row["roc_auc"] - exact_auc(model_pairs))
                <= row["max_error"]
                <= 0.002
            )
        else:
            assert row["roc_auc"] is None and row["max_error"] is None


def test_approx_roc_auc(spark, any_dir):
    estimates = by("model_name", evaluation.approx_roc_auc(spark, any_dir))
    assert_auc_within_bounds(
        estimates, collect_dicts(evaluation.align_class_probabilities(spark, any_dir))
    )


def test_approx_call_percentiles(spark, any_dir):
    values = defaultdict(list)
    for call in {
        call["call_id"]: call for call in read_rows(any_dir, "api_calls")
    }.values():
        for measure in ("duration_sec", "request_bytes", "response_bytes"):
            if call[measure] is not None and math.isfinite(call[measure]):
                values[call["endpoint"], measure].append(call[measure])
    actual = collect_dicts(service.approx_call_percentiles(spark, any_dir))
    assert {(row["endpoint"], row["measure"]): row["n"] for row in actual} == {
        k: len(v) for k, v in values.items()
    }
    for row in actual:
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_rank_within_tolerance(
                row[name], sorted(values[row["endpoint"], row["measure"]]), q
            )


def test_approx_feature_drift(spark, any_dir):
    rows = read_rows(any_dir, "split_rows")
    actual = by("feature", drift.approx_feature_drift(spark, any_dir))
    for feature in NUMERIC_FEATURES:
        train, test = (
            np.sort(
                np.nan_to_num(
                    np.array([r[feature] for r in rows if r["split"] == s], float),
                    posinf=0,
                    neginf=0,
                )
            )
            for s in ("train", "test")
        )
        deciles, psi = actual[feature]["deciles"], 0.0
        assert deciles[:1] + deciles[10:] == [*train[:1], *train[-1:]]
        for i, value in enumerate(deciles):
            assert_rank_within_tolerance(value, train, i / 10)
        if len(set(deciles)) > 2:
            e, a = (
                np.histogram(values, sorted(set(deciles)))[0] + 1e-6
                for values in (train, test)
            )
            psi = (
                (a / a.sum() - e / e.sum()) * np.log(a / a.sum() / (e / e.sum()))
            ).sum()
        assert actual[feature]["psi"] == pytest.approx(psi)
