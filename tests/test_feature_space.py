"""Test stemmed TF-IDF, SVD components and feature vectors against brute-force Python and NumPy results."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql.types import StructType

from starsift.ml import svd
from starsift.ml.features import FeatureLearner, FeatureSettings, FeatureSpace
from starsift.plans import features
from starsift.sources.tables import load
from tests.plain_stemmer import stem
from tests.support import by, collect_dicts, frame, read_rows


def tokenizer(data_dir):
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    return lambda text: [
        t for t in re.findall("[a-z]{2,}", (text or "").lower()) if t not in stop_words
    ]


def test_stem_vocabulary(spark, any_dir):
    tokenize = tokenizer(any_dir)
    counts = Counter(
        token
        for row in read_rows(any_dir, "reviews")
        for token in tokenize(row["review_text"])
    )
    stems = {token: stem(token) for token in counts}
    stem_counts = Counter(map(stems.get, counts.elements()))
    form_counts = Counter(stems.values())
    expected = [
        (token, counts[token], s, stem_counts[s], form_counts[s])
        for token, s in stems.items()
    ]
    assert sorted(features.stem_vocabulary(spark, any_dir).collect()) == sorted(
        expected
    )


def test_stemmed_tfidf(spark, any_dir):
    tokenize = tokenizer(any_dir)
    rows = read_rows(any_dir, "split_rows")
    stems = {
        row["example_id"]: Counter(map(stem, tokenize(row["review_text"])))
        for row in rows
    }
    train = [
        stems[row["example_id"]]
        for row in rows
        if row["split"] == "train" and row["review_text"] is not None
    ]
    corpus_freq = Counter(s for counts in train for s in counts.elements())
    doc_freq = Counter(s for counts in train for s in counts)
    vocabulary = sorted(corpus_freq, key=lambda s: (-corpus_freq[s], s))[:5000]
    idf = {s: math.log((1 + len(train)) / (1 + doc_freq[s])) + 1 for s in vocabulary}
    expected = {}
    for key, counts in stems.items():
        weights = {s: n * idf[s] for s, n in counts.items() if s in idf}
        l2_norm = math.hypot(*weights.values())
        expected |= {
            (key, s, counts[s]): weight / l2_norm for s, weight in weights.items()
        }
    actual = {
        tuple(row[:3]): row.weight
        for row in features.stemmed_tfidf_rows(spark, any_dir).collect()
    }
    assert actual == pytest.approx(expected)


def test_components_match_numpy_svd(spark, any_dir):
    rows = read_rows(any_dir, "split_rows")
    row_index = {row["example_id"]: i for i, row in enumerate(rows)}
    terms = {
        row["term_no"]: row["term"]
        for row in collect_dicts(features.ngram_vocabulary(spark, any_dir))
    }
    matrix = np.zeros((len(rows), len(terms)))
    for entry in collect_dicts(features.normalized_tfidf_rows(spark, any_dir)):
        matrix[row_index[entry["example_id"]], entry["term_no"]] = entry["weight"]
    train_mask = np.array([row["split"] == "train" for row in rows], bool)
    _, singular_values, vt = np.linalg.svd(matrix[train_mask], full_matrices=False)

    components = features.svd_component_terms(spark, any_dir).collect()
    assert [row.singular_value for row in components] == pytest.approx(
        singular_values[:20], rel=0.002
    )
    projected = by("example_id", features.svd_project_rows(spark, any_dir))
    assert [projected[key]["has_terms"] for key in row_index] == list(
        matrix.any(axis=1)
    )
    if rows:
        coordinates = np.array([projected[key]["coordinates"] for key in row_index])
        assert np.linalg.norm(coordinates[train_mask], axis=0) == pytest.approx(
            singular_values[:20], rel=0.002
        )
        assert np.linalg.norm(coordinates, axis=1).max() <= 1 + 1e-9
        assert coordinates[:, 0] == pytest.approx(np.abs(matrix @ vt[0]), abs=1e-3)
        top_terms = [terms[i] for i in np.argsort(-np.abs(vt[0]))[:3]]
        assert components[0].feature_name == f"svd_0[{','.join(top_terms)}...]"


def test_low_rank_matrix_has_fewer_components(spark):
    words = [a + b + c for a in "abcdefg" for b in "abcdefg" for c in "abcdefg"]
    texts = [" ".join(words[start : start + 150]) for start in (0, 100, 190)] * 4
    df = frame(spark, "split_rows", [{"review_text": text} for text in texts])
    components = FeatureLearner(df, []).components(FeatureSettings(svd_components=20))
    assert components.loadings.T @ components.loadings == pytest.approx(
        np.eye(3), abs=1e-9
    )


def test_svd_raises_on_non_convergence(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(svd, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="still moving"):
        features.svd_component_terms(spark, tiny_dir)


@pytest.mark.parametrize(
    ("n_rows", "n_components"), [(1, 3), (150, 3), (150, 0), (0, 3)]
)
def test_projection_matches_dense_matrix_product(spark, n_rows, n_components):
    rng = np.random.default_rng(0)
    matrix = rng.random((n_rows, 9)) * (rng.random((n_rows, 9)) < 0.2)
    loadings = rng.random((9, n_components))
    matrix[64:128] = 0
    vectors = [
        (SparseVector(9, {i: x for i, x in enumerate(row) if x}),) for row in matrix
    ]
    df = spark.createDataFrame(vectors, StructType().add("v", VectorUDT())).coalesce(1)
    actual = [
        row.coordinates
        for row in svd.Components(np.ones(n_components), loadings)
        .project(df, "v")
        .collect()
    ]
    assert np.allclose(np.reshape(actual, (n_rows, n_components)), matrix @ loadings)


@pytest.mark.parametrize("reduced", [None, 20])
def test_vector_representations_match_after_json_round_trip(
    spark, awkward_dir, reduced
):
    df = load(spark, awkward_dir, "split_rows")
    settings = FeatureSettings(
        use_stemming=True, svd_components=reduced, text_weight=0.5, numeric_weight=3.0
    )
    space = FeatureLearner(df.filter("split = 'train'"), ["the"]).learn(settings)
    restored = FeatureSpace.from_json(json.loads(json.dumps(space.to_json())))
    feature_dfs = (
        space.with_entries(df),
        space.transform(df),
        restored.transform(df, dense=True),
    )
    for entries_row, vector_row, dense_row in zip(
        *(feature_df.collect() for feature_df in feature_dfs)
    ):
        expected = np.zeros(len(space.inputs()))
        expected[entries_row.positions] = entries_row.entries
        assert np.allclose(vector_row.features.toArray(), expected) and np.allclose(
            dense_row.features.values, expected
        )
