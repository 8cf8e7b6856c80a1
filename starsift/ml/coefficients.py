"""An interpretable model: logistic regression on the numeric features alone."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from starsift.bounded import create_small_dataframe
from starsift.ml.classifiers import Logistic
from starsift.ml.examples import held
from starsift.operators.statistics import Scaler
from starsift.operators.terms import scale_vectors
from starsift.schema import RATINGS

_VARIANCE_EPSILON = 1e-14
_SCHEMA = (
    "rating int, feature string, coefficient double, objective double, n_rows bigint"
)


def fit_numeric_coefficients(train_df: DataFrame, c: float = 1.0) -> DataFrame:
    """Fit to convergence and return the coefficients and intercept for each rating in the data.

    The ``objective`` is the summed log loss plus the squared coefficients divided by ``2 * c``.
    """
    spark = train_df.sparkSession
    rated_df = train_df.filter(col("overall").isin(*RATINGS))
    rating_counts = dict(rated_df.groupBy("overall").count().collect())
    if len(rating_counts) < 2:
        return create_small_dataframe(spark, [], _SCHEMA)
    ratings = sorted(rating_counts)
    n_rows = sum(rating_counts.values())

    scaler = Scaler.fit(train_df)
    scaled_features = expr(f"array({', '.join(scaler.scaled_sql().values())})")
    examples = rated_df.select(
        "example_id",
        array_to_vector(scaled_features).alias("inputs"),
        (array_position(lit(ratings), col("overall")) - 1.0).alias("label"),
    )
    with held(examples, n_rows) as cached:
        # Correlated features would cost the solver hundreds of passes. A PCA rotation decorrelates
        # them without changing the loss or penalty; zero-variance components are masked out.
        pca_model = PCA(
            k=len(scaler.features), inputCol="inputs", outputCol="turned"
        ).fit(cached.rows)
        component_mask = (
            pca_model.explainedVariance.toArray() > _VARIANCE_EPSILON
        ).astype(float)
        rotated_df = scale_vectors(
            pca_model.transform(cached.rows), "turned", "features", component_mask
        )
        solver = Logistic(c=c, penalty="l2", standardized=False, tolerance=1e-9)
        [model] = solver.fit(
            rotated_df.coalesce(solver.tasks_for(n_rows)), n_rows, len(component_mask)
        ).stages

    weights = model.coefficientMatrix.toArray() @ pca_model.pc.toArray().T
    intercepts = model.interceptVector.toArray()
    coefficient_matrix = np.column_stack([weights, intercepts - intercepts.mean()])
    objective = model.summary.objectiveHistory[-1] * n_rows
    rows = [
        (rating, feature, coefficient, objective, n_rows)
        for rating, coefficients in zip(ratings, coefficient_matrix.tolist())
        for feature, coefficient in zip([*scaler.features, "intercept"], coefficients)
    ]
    return create_small_dataframe(spark, rows, _SCHEMA)
