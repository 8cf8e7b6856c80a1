"""Build balanced train, val and test splits with engineered features from raw reviews."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.text import KEYWORD
from starsift.jobs.validate import ValidationResult, validate_dataset
from starsift.operators import reviews as review_ops
from starsift.operators.sampling import sample_per_class, random_split
from starsift.operators.sentiment import Lexicon, with_sentiment_classes
from starsift.operators.terms import MIN_WORD_COUNT, Vocabulary, fit_word_vocabulary
from starsift.operators.validation import PREPARED_RULES
from starsift.runtime import checkpoint
from starsift.schema import SEED, SPLITS
from starsift.sources.splits import split_paths, write_splits
from starsift.sources.tables import read_reviews, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """Row counts after each preparation step, plus the validation result."""

    n_usable: int
    n_balanced: int
    split_sizes: dict[str, int]
    verdict: ValidationResult | None


def prepare_splits(
    spark: SparkSession,
    reviews: str,
    lexicon: str,
    dataset: str,
    class_limit: int = review_ops.MAX_ROWS_PER_CLASS,
    force: bool = False,
    validate: bool = True,
    keyword: str = KEYWORD,
    seed: int = SEED,
) -> PreparationResult | None:
    """Publish the train, val and test splits to ``dataset``. Skip if they exist, unless forced.

    Classes are balanced before text cleaning, so the expensive steps process at most
    ``class_limit`` rows per rating. All learned features are fitted on the train split only.
    """
    if len(split_paths(spark, dataset)) == len(SPLITS) and not force:
        log.info(
            "The splits in %s exist already; force the job to rebuild them.", dataset
        )
        return None

    valid_df = review_ops.filter_valid_reviews(read_reviews(spark, reviews))
    balanced_df = sample_per_class(valid_df, "overall", "row_id", class_limit, seed)
    features_df = review_ops.with_text_features(
        review_ops.with_clean_text(balanced_df), keyword
    )
    sentiment_df = Lexicon(read_table(spark, lexicon)).with_sentiment(
        features_df, ["row_id"]
    )
    splits_df = checkpoint(
        sentiment_df.drop("words", "n_matches").withColumn(
            "split", random_split("row_id", seed=seed)
        )
    )

    [(n_usable, *sizes)] = splits_df.selectExpr(
        "coalesce(sum(if(draw_no = 1, class_size, 0)), 0)",
        *(f"count_if(split = '{split}')" for split in SPLITS),
    ).collect()
    split_sizes = dict(zip(SPLITS, sizes))
    log.info(
        "%d usable reviews, %d after balancing, split as %s.",
        n_usable,
        sum(sizes),
        split_sizes,
    )

    write_splits(
        _with_learned_features(splits_df.drop("draw_no", "class_size")), dataset
    )

    validation_result = (
        validate_dataset(spark, dataset, rules=PREPARED_RULES) if validate else None
    )
    if validation_result and not validation_result.all_valid:
        log.warning("The written splits have errors: %s", validation_result.errors)
    return PreparationResult(n_usable, sum(sizes), split_sizes, validation_result)


def _with_learned_features(df: DataFrame) -> DataFrame:
    is_train = col("split") == "train"
    words = F.split("review_text", " ")
    vocabulary = Vocabulary.of(
        fit_word_vocabulary(df.filter(is_train).withColumn("words", words), "words")
    )
    # Add words and vectors after the joins to reduce shuffle size.
    enriched_df = with_sentiment_classes(review_ops.with_history_features(df, is_train))
    return vocabulary.with_tfidf(
        enriched_df.withColumn("words", words), "words", MIN_WORD_COUNT
    )
