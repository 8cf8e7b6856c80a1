"""Feature vectors for the rating models: a weighted text block followed by a weighted numeric block."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unwrap_udt

from starsift.functions.expressions import double_sql, finite_sql
from starsift.ml.svd import Components, fit_components
from starsift.operators.statistics import Scaler, common_features
from starsift.operators.terms import (
    MODEL_VOCABULARY_SIZE,
    Analyzer,
    Vocabulary,
    fit_model_vocabulary,
    scale_vectors,
)

T = TypeVar("T")

MAX_TERMS = 6000


def _set_vector_size(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Set a vector column's size metadata so MLlib doesn't run a job to infer it."""
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class FeatureSettings:
    use_stemming: bool = False
    tfidf_max_features: int = MODEL_VOCABULARY_SIZE
    svd_components: int | None = None
    text_weight: float = 1.0
    numeric_weight: float = 1.0


@dataclass(frozen=True)
class FeatureSpace:
    """Preprocessing state fitted on the training data, used to convert any row to a feature vector."""

    analyzer: Analyzer
    vocabulary: Vocabulary
    scaler: Scaler
    components: Components | None = None
    text_weight: float = 1.0
    numeric_weight: float = 1.0

    @property
    def text_dim(self) -> int:
        return len(self.vocabulary if self.components is None else self.components)

    @property
    def dim(self) -> int:
        return self.text_dim + len(self.scaler.features)

    def inputs(self) -> list[tuple[str, str]]:
        """Return the name and kind of each feature, in vector order."""
        if self.components is None:
            text_features = [(term, "term") for term in self.vocabulary.terms]
        else:
            text_features = [
                (name, "component")
                for name in self.components.names(self.vocabulary.terms)
            ]
        return text_features + [(name, "numeric") for name in self.scaler.features]

    def describe(self) -> dict[str, Any]:
        return {
            "text": {"text_column": "review_text", "text_dim": self.text_dim},
            "numeric_features": list(self.scaler.features),
        }

    def transform(self, df: DataFrame, dense: bool = False) -> DataFrame:
        """Add the MLlib vector column ``features``. It is dense if ``dense`` is set or the text is SVD-reduced."""
        text_df = self._with_text_block(df)
        numeric_exprs = self._numeric_block()
        if self.components is None:
            numeric_cols = {
                f"_numeric{i}": F.expr(expr) for i, expr in enumerate(numeric_exprs)
            }
            input_cols = (
                ["_text", *numeric_cols] if self.text_dim else list(numeric_cols)
            )
            assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
            features_df = assembler.transform(
                _set_vector_size(text_df, "_text", self.text_dim).withColumns(
                    numeric_cols
                )
            )
            if dense:
                features_df = features_df.withColumn(
                    "features", array_to_vector(vector_to_array("features"))
                )
        else:
            feature_array = concat(
                "coordinates", F.expr(f"array({', '.join(numeric_exprs)})")
            )
            features_df = text_df.withColumn("features", array_to_vector(feature_array))
        return _set_vector_size(
            features_df.select(*df.columns, "features"), "features", self.dim
        )

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``positions`` and ``entries`` arrays, with explicit zeros for numeric features."""
        if self.components is None:
            sparse_vector = unwrap_udt("_text")
            indices = sparse_vector["indices"]
            values = sparse_vector["values"]
        else:
            indices = lit(list(range(self.text_dim)))
            values = col("coordinates")
        numeric_indices = ", ".join(map(str, range(self.text_dim, self.dim)))
        return self._with_text_block(df).select(
            *df.columns,
            concat(indices, F.expr(f"array({numeric_indices})")).alias("positions"),
            concat(values, F.expr(f"array({', '.join(self._numeric_block())})")).alias(
                "entries"
            ),
        )

    def _with_text_block(self, df: DataFrame) -> DataFrame:
        tokenized_df = self.analyzer.with_terms(df, "_terms")
        tfidf_df = self.vocabulary.with_unit_tfidf(tokenized_df, "_terms", prefix="_")
        if self.text_weight == 1 or not self.vocabulary:
            weighted_df = tfidf_df.withColumnRenamed("_tfidf", "_text")
        else:
            weighted_df = scale_vectors(
                tfidf_df, "_tfidf", "_text", [self.text_weight] * len(self.vocabulary)
            )
        return (
            weighted_df
            if self.components is None
            else self.components.project(weighted_df, "_text")
        )

    def _numeric_block(self) -> list[str]:
        weight = double_sql(self.numeric_weight)
        return [f"{scaled} * {weight}" for scaled in self.scaler.scaled_sql().values()]

    def to_json(self) -> dict[str, Any]:
        state = asdict(self)
        if self.components is not None:
            state["components"] = {
                name: array.tolist() for name, array in state["components"].items()
            }
        return state

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> FeatureSpace:
        arrays = state["components"]
        return cls(
            Analyzer(**state["analyzer"]),
            Vocabulary(**state["vocabulary"]),
            Scaler(**state["scaler"]),
            arrays
            and Components(
                **{name: np.array(values) for name, values in arrays.items()}
            ),
            state["text_weight"],
            state["numeric_weight"],
        )


@dataclass(frozen=True)
class EmbeddingSpace:
    """Feature space for models whose only input is a frozen encoder's ``embedding``."""

    dim: int

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose embedding has the expected dimension and only finite values."""
        all_finite = f"forall(embedding, x -> {finite_sql('x')} IS NOT NULL)"
        return df.filter(f"size(embedding) = {self.dim} AND {all_finite}")

    def inputs(self) -> list[tuple[str, str]]:
        return [(f"embedding_{i}", "embedding") for i in range(self.dim)]

    def describe(self) -> dict[str, Any]:
        return {
            "text": {"text_column": "embedding", "text_dim": self.dim},
            "numeric_features": [],
        }

    def transform(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn("features", array_to_vector("embedding"))
        return _set_vector_size(features_df, "features", self.dim)

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> EmbeddingSpace:
        return cls(**state)


class FeatureLearner:
    """Fits feature spaces on a single training set.

    Results shared between feature spaces are computed once and cached, even across concurrent threads.
    """

    def __init__(self, train: DataFrame, stop_words: Sequence[str]):
        self._train = train
        precomputed_cols = {
            Analyzer(stop_words, stemming).kept_column for stemming in (False, True)
        } & set(train.columns)
        self._texts = train.filter("review_text IS NOT NULL").select(
            "review_text", *sorted(precomputed_cols)
        )
        self._stop_words = list(stop_words)
        self._learned: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = defaultdict(threading.Lock)

    def _once(self, key: Hashable, compute: Callable[[], T]) -> T:
        with self._locks[key]:
            if key not in self._learned:
                self._learned[key] = compute()
            return self._learned[key]

    def analyzer(self, settings: FeatureSettings) -> Analyzer:
        base_analyzer = Analyzer(self._stop_words, settings.use_stemming)
        return self._once(
            ("analyzer", base_analyzer.stemming),
            lambda: base_analyzer.tuned_to(self._texts),
        )

    def vocabulary(self, settings: FeatureSettings) -> Vocabulary:
        vocab_size = max(MAX_TERMS, settings.tfidf_max_features)

        def fit_vocabulary() -> Vocabulary:
            tokenized_df = self.analyzer(settings).with_terms(self._texts)
            return Vocabulary.of(
                fit_model_vocabulary(tokenized_df, "terms", vocab_size)
            )

        full_vocabulary = self._once(
            ("vocabulary", settings.use_stemming, vocab_size), fit_vocabulary
        )
        return full_vocabulary.first(settings.tfidf_max_features)

    def with_tfidf(self, df: DataFrame, settings: FeatureSettings) -> DataFrame:
        """Add ``term_counts`` and the unit-norm ``tfidf`` vector to ``df``."""
        return self.vocabulary(settings).with_unit_tfidf(
            self.analyzer(settings).with_terms(df), "terms"
        )

    def components(self, settings: FeatureSettings) -> Components | None:
        if settings.svd_components is None:
            return None
        vocab_size = len(self.vocabulary(settings))

        def fit_svd() -> Components:
            return fit_components(
                self.with_tfidf(self._texts, settings),
                "tfidf",
                vocab_size,
                settings.svd_components,
            )

        return self._once(
            ("components", settings.use_stemming, vocab_size, settings.svd_components),
            fit_svd,
        )

    def learn(self, settings: FeatureSettings) -> FeatureSpace:
        scaler = self._once(
            "scaler", lambda: Scaler.fit(self._train, common_features(self._train))
        )
        return FeatureSpace(
            self.analyzer(settings),
            self.vocabulary(settings),
            scaler,
            self.components(settings),
            settings.text_weight,
            settings.numeric_weight,
        )
