"""Synthetic labelled feature vectors for tests."""

import numpy as np
from pyspark.ml.linalg import DenseVector, SparseVector, VectorUDT
from pyspark.sql.types import StructType


def make_features_and_labels(n_rows, n_features, density):
    """Generate labels and a mostly zero feature matrix whose last two columns are signed.

    Labels are a noisy function of the first four features and the last one.
    """
    rng = np.random.default_rng(0)
    features = rng.random((n_rows, n_features)) * (
        rng.random((n_rows, n_features))
        < np.where(np.arange(n_features) < 4, 0.5, density)
    )
    features[:, -2:] = rng.standard_normal((n_rows, 2))
    features[::50] = 0
    scores = (
        2
        + features[:, :4] @ [2, -2, 2, -2]
        + features[:, -1] / 2
        + rng.normal(0, 0.2, n_rows)
    )
    return features, np.clip(np.round(scores), 0, 4)


def examples(spark, features, labels):
    """Create a DataFrame of labelled feature vectors.

    Every seventh vector is dense because VectorAssembler outputs a mix of sparse and dense vectors.
    """
    sparse_vectors = [
        SparseVector(len(row), np.flatnonzero(row), row[row != 0]) for row in features
    ]
    vectors = [
        vector if i % 7 else DenseVector(features[i])
        for i, vector in enumerate(sparse_vectors)
    ]
    schema = StructType().add("features", VectorUDT()).add("label", "double")
    rdd = spark.sparkContext.parallelize(list(zip(vectors, labels.tolist())), 3)
    return spark.createDataFrame(rdd, schema).localCheckpoint()
