"""Tests for skew-handling operators and physical query plans."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, length, spark_partition_id

from starsift import bounded
from starsift.bounded import create_small_dataframe
from starsift.operators import ordering
from starsift.operators.joins import salted_left_join
from starsift.operators.reviews import with_history_features
from starsift.plans import features, quality, reviews, service, serving
from starsift.plans.evaluation import micro_pr_curve
from starsift.sources.tables import load, repartition_small_scan
from starsift.streaming.live import deduplicate_within_batch
from tests.support import assert_same_table, get_physical_plan


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.fixture
def lopsided(spark):
    rng = random.Random(0)
    data = [
        (rng.choice("aaaaaaaabc"), position, rng.randrange(10**6))
        for position in range(8000)
    ]
    return data, create_small_dataframe(
        spark, data, "key string, place int, value bigint"
    )


def test_running_aggregates_span_range_slices(lopsided, wide_shuffles):
    data, df = lopsided
    sliced_df = ordering.assign_range_slices(df, ["key"], ["place"])
    assert (
        sliced_df.filter("key = 'a'").select(ordering.SLICE_COLUMN).distinct().count()
        >= 6
    )
    sums_df = ordering.running_sums(
        sliced_df, ["key"], ["place"], {"sum": col("value")}
    )
    actual = (
        ordering.with_preceding_max(sums_df, ["key"], ["place"], col("value"), "best")
        .orderBy("place")
        .collect()
    )
    for key in "abc":
        values = [value for k, _, value in data if k == key]
        assert [row.sum for row in actual if row.key == key] == list(accumulate(values))
        assert {row.sum_total for row in actual if row.key == key} == {sum(values)}
        assert [row.best for row in actual if row.key == key] == [
            None,
            *accumulate(values[:-1], max),
        ]


def test_top_n_per_group_across_partitions(lopsided, wide_shuffles):
    data, df = lopsided
    top_rows = (
        ordering.top_n_per_group(df, ["key"], ["value", "place"], 7, "rank")
        .orderBy("key", "rank")
        .collect()
    )
    ordered = sorted(data, key=lambda row: (row[2], row[1]))
    assert [row[:3] for row in top_rows] == [
        row for key in "abc" for row in [r for r in ordered if r[0] == key][:7]
    ]


def test_exact_quantiles_match_numpy(spark, wide_shuffles):
    rng = np.random.default_rng(0)
    samples = {
        "wide": rng.lognormal(0, 5, 5003),
        "narrow": 1e9 + rng.random(2000) / 1000,
        "tied": rng.poisson(0.5, 3000).astype(float),
        "two": np.array([1.0, 2.0]),
        "one": np.array([7.0]),
    }
    df = create_small_dataframe(
        spark,
        [(k, v) for k, vs in samples.items() for v in vs],
        "key string, value double",
    )
    actual = ordering.exact_quantiles(df, "key", 10).orderBy("part").collect()
    for key, sample in samples.items():
        expected = np.quantile(sample, np.arange(11) / 10)
        assert [row.quantile for row in actual if row.key == key] == pytest.approx(
            expected, rel=1e-13
        )


def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(
    spark, wide_shuffles
):
    df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END key"
    )
    lookup_df = (
        df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(expr("count(*) n"), expr("max(id) latest"))
    )
    salted_df = salted_left_join(df, lookup_df, "key", "n", ["id"], rows_per_salt=100)
    unsalted_df = df.join(lookup_df.drop("n"), "key", "left")
    assert salted_df.orderBy("id").collect() == unsalted_df.orderBy("id").collect()
    assert max_partition_size(salted_df) < 6000


def test_batch_deduplication_is_partition_local(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) id", "string(id) body"
    )
    deduplicated_df = deduplicate_within_batch(skewed_df, "id")
    assert deduplicated_df.count() == 20_000 + 3
    [python_node] = [
        line
        for line in get_physical_plan(deduplicated_df).splitlines()
        if "Python" in line or "InArrow" in line
    ]
    assert "body" not in python_node


def test_small_histories_are_broadcast_and_large_ones_salted(
    spark, awkward_dir, wide_shuffles
):
    df = load(spark, awkward_dir, "reviews").withColumn(
        "text_len", length("review_text")
    )
    broadcast_df, salted_df = (
        with_history_features(df, col("row_id") % 3 > 0, limit)
        for limit in (1 << 20, 0)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        broadcast_df
    ) and "_salt" in get_physical_plan(salted_df)
    assert_same_table(broadcast_df.toArrow(), salted_df.toArrow())


def test_pr_curve_shuffles_ordered_points_once(spark, awkward_dir, wide_shuffles):
    plan = get_physical_plan(micro_pr_curve(spark, awkward_dir))
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_predictions_and_rejections_share_json_parsing(spark, awkward_dir):
    outcomes_df = serving.load_saved_scorer(spark, awkward_dir).outcomes(
        load(spark, awkward_dir, "score_requests")
    )
    assert get_physical_plan(outcomes_df).count("from_json(") == 2


def test_single_file_with_duplicate_keys_is_repartitioned_evenly(spark, tmp_path):
    path = str(tmp_path / "with space")
    spark.range(0, 40_000, numPartitions=1).selectExpr(
        "0 key", "sha2(string(id), 512) text"
    ).write.parquet(path)
    df = repartition_small_scan(spark.read.parquet(path))
    assert df.columns == ["key", "text"]
    assert max_partition_size(df) < 1.3 * 40_000 / spark.sparkContext.defaultParallelism


def test_broadcast_and_collect_respect_size_limits(spark, wide_shuffles):
    left, right = spark.range(100), spark.range(50)
    assert "BroadcastHashJoin" in get_physical_plan(
        left.join(bounded.broadcast_if_small(right, 50), "id")
    )
    shuffled_df = left.join(bounded.broadcast_if_small(right, 49), "id")
    assert (
        "Broadcast" not in get_physical_plan(shuffled_df) and shuffled_df.count() == 50
    )
    assert (
        bounded.collect_if_small(
            spark.range(3).selectExpr("repeat(string(id), 8000000)")
        )
        is None
    )


@pytest.mark.parametrize(
    "query",
    [
        reviews.review_text_features,
        reviews.lexicon_sentiment,
        reviews.rule_based_sentiment,
        features.normalized_tfidf_rows,
        features.stemmed_tfidf_rows,
        features.weighted_feature_vectors,
        serving.score_reviews_saved_model,
    ],
)
def test_text_is_tokenized_once_without_extra_shuffles(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "Exchange" not in plan.replace(
        "Exchange hashpartitioning", "", plan.count("REPARTITION_BY_NUM")
    )
    assert plan.count("regexp_extract_all(") == 1


@pytest.mark.parametrize(
    "query", [serving.align_request_features, serving.request_contract_issues]
)
def test_request_bodies_are_parsed_once_per_endpoint(spark, awkward_dir, query):
    assert get_physical_plan(query(spark, awkward_dir)).count("from_json(") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "ReadSchema: struct<split:string,overall:int>" in get_physical_plan(
        quality.split_label_consistency(spark, data_dir)
    )
    assert "PushedFilters: [IsNotNull(error_type)]" in get_physical_plan(
        service.error_counters(spark, data_dir)
    )
