"""Test that samples, splits and folds are correctly sized, unbiased and independent of partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from starsift.operators import sampling
from starsift.plans import reviews
from tests.support import by, collect_dicts, read_rows


@pytest.fixture
def rows(spark):
    """Return an imbalanced DataFrame with one majority class, three minority classes and six singletons."""
    return spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 6 THEN id + 10 ELSE greatest(id % 10 - 6, 0) END c"
    )


@pytest.mark.parametrize(
    "sample",
    [
        lambda df: sampling.draw(df, "id", 5),
        lambda df: sampling.sample_per_class(df, "c", "id", 1500),
        lambda df: sampling.stratified_split(df, "c", "id"),
        lambda df: sampling.stratified_folds(df, "c", "id"),
        lambda df: df.withColumn("split", sampling.random_split("id")),
    ],
    ids=["draw", "per_class", "stratified_split", "folds", "random_split"],
)
def test_results_are_independent_of_order_and_partitioning(spark, rows, sample):
    expected = sorted(sample(rows).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert (
            sorted(sample(rows.orderBy(desc("id")).repartition(7)).collect())
            == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_smaller_sample_is_prefix_of_larger_sample(rows):
    full_df = sampling.sample_per_class(rows, "c", "id", 10**6)
    assert full_df.select("id").distinct().count() == 20_000
    prefix_df = full_df.filter("draw_no <= 1500")
    assert sorted(sampling.sample_per_class(rows, "c", "id", 1500).collect()) == sorted(
        prefix_df.collect()
    )


def test_sampling_is_uniform_and_independent_of_split(rows):
    sampled = sampling.sample_per_class(rows.filter("c = 0"), "c", "id", 4000)
    sampled = sampled.withColumn("split", sampling.random_split("id")).collect()
    assert all(
        abs(n - 400) < 70 for n in Counter(row.id // 2000 for row in sampled).values()
    )
    fractions = {
        split: n / 4000 for split, n in Counter(row.split for row in sampled).items()
    }
    assert fractions == pytest.approx(
        {"train": 0.7, "val": 0.15, "test": 0.15}, abs=0.025
    )


def test_balance_rating_classes(spark, any_dir):
    valid_counts = {
        c: row["n_valid"]
        for c, row in by(
            "overall", reviews.review_filter_funnel(spark, any_dir)
        ).items()
    }
    sampled = collect_dicts(reviews.balance_rating_classes(spark, any_dir))
    assert Counter(
        (row["overall"], row["draw_no"], row["class_size"]) for row in sampled
    ) == Counter(
        (c, i + 1, n) for c, n in valid_counts.items() for i in range(min(n, 100))
    )
    cleaned = by("row_id", reviews.clean_review_text(spark, any_dir))
    assert len(
        {row["row_id"] for row in sampled if cleaned[row["row_id"]]["clean_text"]}
    ) == len(sampled)


def _read_rated_reviews(data_dir):
    return [
        row
        for row in read_rows(data_dir, "split_rows")
        if None not in (row["review_text"], row["overall"])
    ]


def test_resplit_preserves_rating_distribution(spark, any_dir):
    rated_reviews = _read_rated_reviews(any_dir)
    actual = collect_dicts(reviews.stratified_resplit(spark, any_dir))
    assert sorted((r["example_id"], r["old_split"]) for r in actual) == sorted(
        (r["example_id"], r["split"]) for r in rated_reviews
    )
    sizes = Counter((row["overall"], row["new_split"]) for row in actual)
    for rating, n in Counter(row["overall"] for row in rated_reviews).items():
        assert (
            sizes[rating, "val"]
            == sizes[rating, "test"]
            == pytest.approx(0.15 * n, abs=0.501)
        )


def test_folds_are_balanced_within_and_across_classes(spark, any_dir):
    actual = collect_dicts(reviews.stratified_folds(spark, any_dir))
    class_sizes = Counter(
        row["overall"]
        for row in _read_rated_reviews(any_dir)
        if row["split"] == "train"
    )
    assert Counter((row["overall"], row["class_size"]) for row in actual) == {
        (c, n): n for c, n in class_sizes.items()
    }
    for group in [
        actual,
        *(
            [row for row in actual if row["overall"] == rating]
            for rating in class_sizes
        ),
    ]:
        sizes = [sum(row["fold"] == fold for row in group) for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(group)


def test_sample_review_previews(spark, any_dir):
    text_by_id = {
        row["row_id"]: row["review_text"] or "" for row in read_rows(any_dir, "reviews")
    }
    sampled = by("row_id", reviews.sample_review_previews(spark, any_dir))
    assert (
        sorted(row["draw_no"] for row in sampled.values())
        == [1, 2, 3, 4, 5][: len(text_by_id)]
    )
    for key, row in sampled.items():
        assert row["preview"] == text_by_id[key][:200] + "..." * (
            len(text_by_id[key]) > 200
        )
