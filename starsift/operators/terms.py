"""Vocabularies and TF-IDF vectors."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    split,
    transform,
    unwrap_udt,
)

from starsift.bounded import collect_config_rows
from starsift.functions import text
from starsift.functions.expressions import nested_literal, dictionary
from starsift.functions.stemming import english_stem

MODEL_VOCABULARY_SIZE = 5000
WORD_VOCABULARY_SIZE = 6144
MIN_DOC_FREQ = 3
MIN_WORD_COUNT = 2

_STEM_CACHE_SIZE = 10_000
_MAX_COMMON_WORD_LENGTH = 30


def collect_stop_words(df: DataFrame) -> list[str]:
    return sorted(
        row["word"] for row in collect_config_rows(df.select("word"), "The stop words")
    )


def token_counts(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``token`` across all ``review_text`` values as ``token_count``."""
    tokens = explode(text.content_tokens(col("review_text"), stop_words))
    return (
        df.select(tokens.alias("token"))
        .groupBy("token")
        .agg(expr("count(*) token_count"))
    )


def _with_stem(tokens: DataFrame) -> DataFrame:
    """Add ``stem``. Repartition first, as Spark would use too few tasks for this small but CPU-heavy input."""
    parallelism = tokens.sparkSession.sparkContext.defaultParallelism
    return tokens.repartition(parallelism).withColumn(
        "stem", english_stem(col("token"))
    )


def with_stem_counts(counts_df: DataFrame) -> DataFrame:
    """Add ``stem`` and per-stem totals to token counts. Stems have few forms, so window partitions stay small."""
    return _with_stem(counts_df).selectExpr(
        "*",
        "sum(token_count) OVER (PARTITION BY stem) stem_count",
        "count(*) OVER (PARTITION BY stem) n_forms",
    )


@dataclass(frozen=True)
class Analyzer:
    """Splits text into model terms: either unigrams and bigrams, or word stems."""

    stop_words: Sequence[str]
    stemming: bool = False
    known_stems: Mapping[str, str] = field(default_factory=dict)

    @property
    def kept_column(self) -> str:
        """Output column of :func:`make_terms_transform`. Its name encodes every setting that affects the terms."""
        return f"_{'stems' if self.stemming else 'words'}_{zlib.crc32(repr(list(self.stop_words)).encode())}"

    def tuned_to(self, df: DataFrame) -> Analyzer:
        """Precompute stems for the most frequent tokens in ``df``. This saves time without changing results."""
        if not self.stemming:
            return self
        top_tokens = (
            token_counts(df, self.stop_words)
            .filter(f"token_count > 1 AND length(token) <= {_MAX_COMMON_WORD_LENGTH}")
            .orderBy(desc("token_count"), "token")
            .limit(_STEM_CACHE_SIZE)
        )
        return replace(
            self,
            known_stems=dict(_with_stem(top_tokens).select("token", "stem").collect()),
        )

    def terms(self, review_text: Column) -> Column:
        tokens = text.content_tokens(review_text, self.stop_words)
        if not self.stemming:
            return text.append_bigrams(tokens)
        lookup_stem = dictionary(self.known_stems, "string")
        return transform(
            tokens, lambda token: coalesce(lookup_stem(token), english_stem(token))
        )

    def with_terms(self, df: DataFrame, output_col: str = "terms") -> DataFrame:
        if self.kept_column in df.columns:
            return df.withColumn(
                output_col, array_remove(split(self.kept_column, ","), "")
            )
        return df.withColumn(output_col, self.terms(col("review_text")))


def make_terms_transform(
    corpus: DataFrame, stop_words: Sequence[str], stemming_options: Iterable[bool]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that precomputes terms per stemming option, for data like ``corpus`` before caching.

    Term extraction dominates the cost of building a text's vector and is independent of other rows.
    Terms are stored as a delimited string, which takes half the space of an array.
    """
    analyzers = [
        Analyzer(stop_words, stemming).tuned_to(corpus) for stemming in stemming_options
    ]
    columns = {
        analyzer.kept_column: array_join(analyzer.terms(col("review_text")), ",")
        for analyzer in analyzers
    }
    return lambda df: df.withColumns(columns)


def _most_frequent_terms(
    documents: DataFrame, terms_col: str, vocab_size: int, min_doc_freq: int
) -> DataFrame:
    """Return the most frequent terms with their index, counts and ``n_documents``, using a single shuffle.

    Sorting a document's terms makes duplicates adjacent. A term's first and second occurrences can
    then be detected by comparing it with the previous two terms, without grouping by document.
    """
    occurrences = (
        documents.selectExpr(f"sort_array({terms_col}) term")
        .selectExpr(
            "term", "concat(array(''), term) back1", "concat(array('', ''), term) back2"
        )
        .selectExpr("inline(arrays_zip(term, back1, back2))")
        .filter("term IS NOT NULL")
    )
    term_counts = occurrences.groupBy("term").agg(
        expr("count(*) total_count"),
        expr("count_if(term != back1) doc_freq"),
        expr("count_if(term = back1 AND term != back2) repeat_freq"),
    )
    return (
        term_counts.filter(col("doc_freq") >= min_doc_freq)
        .orderBy(desc("total_count"), "term")
        .limit(vocab_size)
        .selectExpr(
            "*", "row_number() OVER (ORDER BY total_count DESC, term) - 1 term_no"
        )
        .withColumn("n_documents", documents.agg(count("*")).scalar())
    )


def fit_word_vocabulary(
    documents: DataFrame, words_col: str, vocab_size: int = WORD_VOCABULARY_SIZE
) -> DataFrame:
    """Fit the vocabulary for the prepared dataset.

    Its vectors ignore words that occur once in a document, so ``idf`` only counts documents that repeat the word.
    """
    idf = "ln((n_documents + 1) / (repeat_freq + 1)) idf"
    top_terms = _most_frequent_terms(documents, words_col, vocab_size, MIN_DOC_FREQ)
    return top_terms.selectExpr(
        "term", "term_no", "total_count", "doc_freq", "repeat_freq", idf
    )


def fit_model_vocabulary(
    documents: DataFrame, terms_col: str, vocab_size: int = MODEL_VOCABULARY_SIZE
) -> DataFrame:
    """Fit the models' vocabulary, smoothing ``idf`` so that no term has zero weight."""
    idf = "ln((n_documents + 1) / (doc_freq + 1)) + 1 idf"
    top_terms = _most_frequent_terms(documents, terms_col, vocab_size, min_doc_freq=1)
    return top_terms.selectExpr("term", "term_no", "total_count", "doc_freq", idf)


def scale_vectors(
    df: DataFrame, input_col: str, output_col: str, factors: Sequence[float]
) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol=input_col, outputCol=output_col
    )
    return scaler.transform(df)


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms and their IDF weights. Applying the vocabulary requires no shuffle."""

    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def of(cls, vocab_df: DataFrame) -> Vocabulary:
        """Collect the size-bounded output of :func:`fit_word_vocabulary` or :func:`fit_model_vocabulary`."""
        arrow_table = (
            vocab_df.select("term_no", "term", "idf").toArrow().sort_by("term_no")
        )
        return cls(arrow_table["term"].to_pylist(), arrow_table["idf"].to_pylist())

    def __len__(self) -> int:
        return len(self.terms)

    def first(self, vocab_size: int) -> Vocabulary:
        """Return the top ``vocab_size`` terms, equivalent to refitting with that smaller size."""
        return Vocabulary(self.terms[:vocab_size], self.idf[:vocab_size])

    def with_tfidf(
        self, df: DataFrame, terms_col: str, min_count: int = 1, prefix: str = ""
    ) -> DataFrame:
        """Add the sparse vectors ``<prefix>term_counts`` and ``<prefix>tfidf``."""
        # MLlib rejects an empty vocabulary, so fall back to a placeholder term that never matches.
        vocab, idf = (self.terms, self.idf) if self.terms else ([" "], [0.0])
        # ``from_vocabulary`` would send the terms to the JVM one call at a time.
        jvm = df.sparkSession._jvm
        java_vocab = jvm.org.apache.commons.lang3.StringUtils.split(
            "\n".join(vocab), "\n", -1
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_vocab)
        )
        vectorizer.setInputCol(terms_col).setOutputCol(f"{prefix}term_counts").setMinTF(
            min_count
        )
        return scale_vectors(
            vectorizer.transform(df), f"{prefix}term_counts", f"{prefix}tfidf", idf
        )

    def with_unit_tfidf(
        self, df: DataFrame, terms_col: str, prefix: str = ""
    ) -> DataFrame:
        """Like :meth:`with_tfidf`, but scale each ``tfidf`` vector to unit L2 norm."""
        weighted = self.with_tfidf(df, terms_col, prefix=prefix).withColumnRenamed(
            f"{prefix}tfidf", "_unscaled"
        )
        return (
            Normalizer(inputCol="_unscaled", outputCol=f"{prefix}tfidf")
            .transform(weighted)
            .drop("_unscaled")
        )

    def entries(self, vectors: DataFrame, *id_cols: str) -> DataFrame:
        """Explode TF-IDF vectors into one ``(term, term_no, term_count, tfidf)`` row per term present."""
        counts = unwrap_udt("term_counts")
        weights = unwrap_udt("tfidf")
        zipped = arrays_zip(
            counts["indices"].alias("term_no"),
            counts["values"].cast("array<int>").alias("term_count"),
            weights["values"].alias("tfidf"),
        )
        term = nested_literal(self.terms, "array<string>")[col("term_no")].alias("term")
        long_df = vectors.select(*id_cols, inline(zipped))
        return long_df.select(*id_cols, term, "term_no", "term_count", "tfidf")
