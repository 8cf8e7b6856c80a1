"""Filter raw reviews and derive text, reviewer and item features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    octet_length,
    when,
)

from starsift.bounded import MAX_SMALL_BYTES
from starsift.functions import text
from starsift.operators.joins import salted_left_join
from starsift.runtime import checkpoint

MAX_ROWS_PER_CLASS = 35_000
TEXT_FEATURES = (
    "text_len",
    "word_count",
    "keyword_freq",
    "exclamation_count",
    "caps_ratio",
    "question_count",
    "avg_word_length",
)
HISTORY_FEATURES = (
    "user_avg_len",
    "user_review_count",
    "item_avg_len",
    "item_review_count",
)

_LOOKUP_ROW_BYTES = 40


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that have a rating and non-empty text after cleaning."""
    return reviews.filter(
        col("overall").isNotNull() & text.has_clean_text(col("review_text"))
    )


def _with_avg_word_length(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_word_length", expr("text_len / greatest(word_count, 1D)"))


def with_clean_text(df: DataFrame) -> DataFrame:
    """Replace ``review_text`` with its cleaned form and add its tokens as ``words``."""
    tokenized = df.withColumn("words", text.clean_words(col("review_text")))
    return tokenized.withColumn("review_text", concat_ws(" ", "words"))


def with_text_features(cleaned: DataFrame, keyword: str = text.KEYWORD) -> DataFrame:
    """Add the models' text features to the output of :func:`with_clean_text`."""
    feature_cols = text.cleaned_text_stats(col("review_text"), col("words"), keyword)
    return _with_avg_word_length(cleaned.withColumns(feature_cols))


def with_style_features(df: DataFrame, keyword: str = text.KEYWORD) -> DataFrame:
    """Add text features computed from the full, uncleaned ``review_text``."""
    return _with_avg_word_length(
        df.withColumns(text.raw_text_stats(col("review_text"), keyword))
    )


def cleaned_length() -> Column:
    return octet_length(text.clean_text(col("review_text"))).cast("double")


def filter_funnel(
    reviews: DataFrame, class_limit: int = MAX_ROWS_PER_CLASS
) -> DataFrame:
    """Count, per rating, the reviews that each preparation step would drop or retain."""
    per_rating = (
        reviews.withColumn("has_text", text.has_clean_text(col("review_text")))
        .groupBy("overall")
        .agg(
            expr("count(*) n_raw"),
            expr("count_if(review_text IS NULL) n_null_text"),
            expr("count_if(review_text IS NOT NULL AND NOT has_text) n_empty_text"),
            expr("count_if(has_text AND overall IS NOT NULL) n_valid"),
        )
    )
    return per_rating.selectExpr(
        "*",
        f"least(n_valid, {class_limit}) n_balanced",
        "try_divide(n_valid, sum(n_valid) OVER ()) valid_share",
    )


def _group_by_entity(reviews: DataFrame) -> GroupedData:
    """Unpivot reviewer and item IDs and group by them, so both are aggregated in a single pass."""
    stack_sql = "stack(2, 'reviewer', reviewer_id, 'item', asin) AS (entity, entity_id)"
    return (
        reviews.selectExpr("*", stack_sql)
        .filter("entity_id IS NOT NULL")
        .groupBy("entity", "entity_id")
    )


def entity_stats(reviews: DataFrame) -> DataFrame:
    """Compute the review count and mean ``text_len`` per reviewer and per item."""
    return _group_by_entity(reviews).agg(
        expr("count(*) review_count"), expr("avg(text_len) avg_len")
    )


def with_history_features(
    reviews: DataFrame, is_train: Column, max_broadcast_bytes: int = MAX_SMALL_BYTES
) -> DataFrame:
    """Add each reviewer's and item's mean ``text_len`` and review count over the training rows.

    Holdout rows receive the features but don't contribute to them. IDs that are null or have no
    training rows get nulls. ``reviews`` is read twice, so it should be materialised or checkpointed.
    Lookups estimated to fit in ``max_broadcast_bytes`` are broadcast to avoid shuffling review text.
    """
    history = checkpoint(
        _group_by_entity(reviews).agg(
            avg(when(is_train, col("text_len"))).alias("avg_len"),
            F.sum(when(is_train, 1)).alias("review_count"),
            count("*").alias("n_rows"),
        )
    )
    lookup_bytes = dict(
        history.groupBy("entity")
        .agg(F.sum(octet_length("entity_id") + _LOOKUP_ROW_BYTES))
        .collect()
    )
    enriched = reviews
    for entity, join_key, prefix in (
        ("reviewer", "reviewer_id", "user"),
        ("item", "asin", "item"),
    ):
        lookup = history.filter(col("entity") == entity).selectExpr(
            f"entity_id {join_key}",
            f"avg_len {prefix}_avg_len",
            f"review_count {prefix}_review_count",
            "n_rows",
        )
        if lookup_bytes.get(entity, 0) <= max_broadcast_bytes:
            enriched = enriched.join(broadcast(lookup.drop("n_rows")), join_key, "left")
        else:
            enriched = salted_left_join(
                enriched, lookup, join_key, "n_rows", ["row_id"]
            )
    return enriched.select(*reviews.columns, *HISTORY_FEATURES)
