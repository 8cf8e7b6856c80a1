"""Feature engineering queries: tokenization, vocabularies, TF-IDF, scaling and SVD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, unwrap_udt

from starsift.bounded import create_small_dataframe
from starsift.functions import text
from starsift.ml.features import FeatureLearner, FeatureSettings
from starsift.ml.svd import COMPONENTS, fit_components
from starsift.operators import terms
from starsift.operators.statistics import Scaler
from starsift.runtime import checkpoint
from starsift.schema import NUMERIC_FEATURES
from starsift.sources.tables import load

_SVD_SETTINGS = FeatureSettings(svd_components=COMPONENTS)
_WEIGHTED_SETTINGS = FeatureSettings(text_weight=0.75, numeric_weight=4.0)


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return terms.collect_stop_words(load(spark, data_dir, "stop_words"))


def _filter_train_texts(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train' AND review_text IS NOT NULL")


def _load_rows_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir, "split_rows", heavy=True)
    return df.withColumn("words", text.spaced_words(col("review_text")))


def _load_rows_and_learner(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLearner]:
    df = load(spark, data_dir, "split_rows", heavy=True)
    return df, FeatureLearner(
        df.filter("split = 'train'"), _stop_words(spark, data_dir)
    )


def _normalized_tfidf_entries(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    df, learner = _load_rows_and_learner(spark, data_dir)
    entries = learner.vocabulary(settings).entries(
        learner.with_tfidf(df, settings), "example_id"
    )
    return entries.withColumnRenamed("tfidf", "weight")


def tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into lowercase words and remove stop words."""
    tokens = text.content_tokens(col("review_text"), _stop_words(spark, data_dir))
    tokenized_df = load(spark, data_dir, "reviews", heavy=True).select(
        "row_id", tokens.alias("tokens")
    )
    return tokenized_df.withColumn("n_tokens", size("tokens"))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the reviews with its stem and the counts per word and per stem."""
    df = load(spark, data_dir, "reviews", heavy=True)
    return terms.with_stem_counts(terms.token_counts(df, _stop_words(spark, data_dir)))


def count_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the data preparation step's word vocabulary on the train split."""
    return terms.fit_word_vocabulary(
        _filter_train_texts(_load_rows_with_words(spark, data_dir)), "words"
    )


def count_tfidf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and TF-IDF weights for each row's repeated words, using the :func:`count_vocabulary` terms."""
    df = _load_rows_with_words(spark, data_dir)
    vocabulary = terms.Vocabulary.of(
        terms.fit_word_vocabulary(_filter_train_texts(df), "words")
    )
    return vocabulary.entries(
        vocabulary.with_tfidf(df, "words", terms.MIN_WORD_COUNT), "example_id"
    )


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models' unigram and bigram vocabulary on the train split."""
    train = _filter_train_texts(load(spark, data_dir, "split_rows", heavy=True))
    return terms.fit_model_vocabulary(
        terms.Analyzer(_stop_words(spark, data_dir)).with_terms(train), "terms"
    )


def normalized_tfidf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's L2-normalized TF-IDF vector over unigrams and bigrams, in long format."""
    return _normalized_tfidf_entries(spark, data_dir, FeatureSettings())


def stemmed_tfidf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's L2-normalized TF-IDF vector over word stems, in long format."""
    entries = _normalized_tfidf_entries(
        spark, data_dir, FeatureSettings(use_stemming=True)
    )
    return entries.selectExpr(
        "example_id", "term stem", "term_count stem_count", "weight"
    )


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric features of all rows and standardize them using train split statistics."""
    df = load(spark, data_dir, "split_rows").select(
        "example_id", "split", *NUMERIC_FEATURES
    )
    return Scaler.fit(df.filter("split = 'train'")).transform(df)


def weighted_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's sparse feature vector. ``FeatureSpace.transform`` also provides a dense form."""
    df, learner = _load_rows_and_learner(spark, data_dir)
    space = learner.learn(_WEIGHTED_SETTINGS)
    l2_norm = "sqrt(aggregate(entries, 0D, (sum, x) -> sum + x * x)) vector_length"
    return space.with_entries(df).selectExpr(
        "example_id", f"{space.dim} dim", "positions", "entries", l2_norm
    )


def svd_component_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading SVD components of the train split's TF-IDF vectors, named by their top terms."""
    _, learner = _load_rows_and_learner(spark, data_dir)
    components = learner.components(_SVD_SETTINGS)
    vocabulary = learner.vocabulary(_SVD_SETTINGS).terms
    summaries = zip(
        components.singular_values,
        components.top_terms(vocabulary),
        components.names(vocabulary),
    )
    rows = [
        (i, value, *zip(*top_terms), name)
        for i, (value, top_terms, name) in enumerate(summaries)
    ]
    schema = """component_no int, singular_value double, top_terms array<string>,
                top_loadings array<double>, feature_name string"""
    return create_small_dataframe(spark, rows, schema)


def svd_project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each row's TF-IDF vector onto the SVD components fitted on the train split."""
    df, learner = _load_rows_and_learner(spark, data_dir)
    vectors = checkpoint(
        learner.with_tfidf(df, _SVD_SETTINGS).select("example_id", "split", "tfidf")
    )
    components = fit_components(
        vectors.filter("split = 'train'"),
        "tfidf",
        len(learner.vocabulary(_SVD_SETTINGS)),
    )
    projected_df = components.project(vectors, "tfidf")
    has_terms = size(unwrap_udt("tfidf")["indices"]) > 0
    return projected_df.select(
        "example_id", "split", has_terms.alias("has_terms"), "coordinates"
    )
