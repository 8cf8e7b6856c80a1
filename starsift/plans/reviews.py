"""Queries on raw reviews: cleaning, features, sentiment, sampling and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions import text
from starsift.jobs.prepare import prepare_splits
from starsift.operators import reviews, sampling
from starsift.operators.reviews import HISTORY_FEATURES, TEXT_FEATURES
from starsift.operators.sentiment import (
    SENTIMENT_COLUMNS,
    Lexicon,
    with_sentiment_classes,
)
from starsift.runtime import checkpoint, scratch_dir
from starsift.sources.splits import read_splits, tag_splits
from starsift.sources.tables import load, table_path

# 1 January 2024: earlier reviews are for training, later ones are held out.
TRAINING_CUTOFF = 1_704_067_200
SPOT_CHECK_ROWS = 5
SAMPLES_PER_CLASS = 100


def _load_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.with_clean_text(load(spark, data_dir, "reviews", heavy=True))


def _load_valid_reviews_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = reviews.filter_valid_reviews(
        load(spark, data_dir, "reviews", heavy=True)
    )
    return valid_df.withColumn("text_len", reviews.cleaned_length())


def _load_rated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "split_rows").filter(
        "review_text IS NOT NULL AND overall IS NOT NULL"
    )


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review's text to lowercase ASCII words with URLs removed."""
    return _load_cleaned_reviews(spark, data_dir).selectExpr(
        "row_id", "review_text clean_text"
    )


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the models' numeric text features for each cleaned review."""
    return reviews.with_text_features(_load_cleaned_reviews(spark, data_dir)).select(
        "row_id", *TEXT_FEATURES
    )


def raw_text_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, capitalization and punctuation features from each review's raw text."""
    features_df = reviews.with_style_features(
        load(spark, data_dir, "reviews", heavy=True)
    )
    return features_df.select("row_id", *TEXT_FEATURES)


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean word polarity, sentiment category and strength."""
    scored_df = Lexicon(load(spark, data_dir, "lexicon")).with_sentiment(
        _load_cleaned_reviews(spark, data_dir), ["row_id"]
    )
    return with_sentiment_classes(scored_df).select(
        "row_id", "n_matches", *SENTIMENT_COLUMNS
    )


def rule_based_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment, accounting for negations and intensifiers."""
    lexicon = Lexicon(load(spark, data_dir, "lexicon"))
    scored_df = lexicon.with_contextual_sentiment(
        _load_cleaned_reviews(spark, data_dir), ["row_id"]
    )
    count_columns = ("n_matches", "n_negated", "n_intensified")
    return with_sentiment_classes(scored_df).select(
        "row_id", *count_columns, *SENTIMENT_COLUMNS
    )


def review_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each preparation step, by rating."""
    return reviews.filter_funnel(load(spark, data_dir, "reviews"))


def reviewer_and_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean cleaned text length per reviewer and per item."""
    return reviews.entity_stats(_load_valid_reviews_with_length(spark, data_dir))


def enrich_without_leakage(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Enrich valid reviews with reviewer and item aggregates over reviews before the cutoff."""
    is_train_expr = f"coalesce(unix_review_time < {cutoff}, false) is_train"
    valid_df = _load_valid_reviews_with_length(spark, data_dir)
    projected_df = checkpoint(
        valid_df.selectExpr("row_id", is_train_expr, "text_len", "reviewer_id", "asin")
    )
    return reviews.with_history_features(projected_df, col("is_train")).drop(
        "reviewer_id", "asin"
    )


def balance_rating_classes(
    spark: SparkSession, data_dir: str, limit: int = SAMPLES_PER_CLASS
) -> DataFrame:
    """Randomly sample an equal number of valid reviews from each rating."""
    valid_df = reviews.filter_valid_reviews(load(spark, data_dir, "reviews")).select(
        "row_id", "overall"
    )
    sampled_df = sampling.sample_per_class(valid_df, "overall", "row_id", limit)
    return sampled_df.selectExpr(
        "overall", "int(draw_no) draw_no", "row_id", "class_size"
    )


def sample_review_previews(
    spark: SparkSession, data_dir: str, n: int = SPOT_CHECK_ROWS
) -> DataFrame:
    """Randomly sample ``n`` reviews and truncate their text for preview."""
    reviews_df = load(spark, data_dir, "reviews").select(
        "row_id", "overall", "review_text"
    )
    preview_col = text.preview(col("review_text")).alias("preview")
    return sampling.draw(reviews_df, "row_id", n).select(
        "draw_no", "row_id", "overall", preview_col
    )


def stratified_resplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign rows to train, val and test splits, stratified by rating."""
    examples_df = _load_rated_texts(spark, data_dir).selectExpr(
        "example_id", "overall", "split old_split"
    )
    return sampling.stratified_split(
        examples_df, "overall", "example_id", into="new_split"
    )


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign each training row to a cross-validation fold, stratified by rating."""
    train_df = (
        _load_rated_texts(spark, data_dir)
        .filter("split = 'train'")
        .select("example_id", "overall")
    )
    return sampling.stratified_folds(train_df, "overall", "example_id", n_folds)


def prepare_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the scalar features of its output splits."""
    output_dir = scratch_dir(spark, "splits")
    prepare_splits(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "lexicon"),
        output_dir,
    )
    return tag_splits(read_splits(spark, output_dir)).select(
        *("row_id", "split", "reviewer_id", "asin", "overall", "review_text"),
        *TEXT_FEATURES,
        *SENTIMENT_COLUMNS,
        *HISTORY_FEATURES,
    )
