"""Generalized linear models, fitted with MLlib in a few passes and applied as column expressions."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.sources.tables import create_local_df

# Round coefficients so that floating-point differences from task completion order do not affect the result.
_DECIMAL_PLACES = 6


def fit_linear_predictor(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column,
    prior_label: float,
    prior_weight: float,
    **settings,
) -> Column:
    """Fit a ``GeneralizedLinearRegression`` with the given ``settings`` and return its linear predictor.

    The fit is regularized with two pseudo-observations per feature, which set that feature to 1 and -1 and all others
    to 0, with label ``prior_label`` and weight ``prior_weight``. For least squares this is ridge regression. The
    predictor is 0 without training examples and the shrinkage weakens as data grows, so it works for any dataset size.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    unit_vectors = (
        [sign * (name == other) for other in features]
        for name in features
        for sign in (1.0, -1.0)
    )
    schema = StructType.fromDDL("features array<double>, label double, weight double")
    pseudo_observations = create_local_df(
        examples.sparkSession,
        ((vector, prior_label, prior_weight) for vector in unit_vectors),
        schema,
    )
    training_df = pseudo_observations.coalesce(1).union(
        examples.select(F.array(*feature_cols), label.cast("double"), weight)
    )
    model = GeneralizedLinearRegression(weightCol="weight", **settings).fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = (
        feature * round(float(coefficient), _DECIMAL_PLACES)
        for feature, coefficient in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, _DECIMAL_PLACES)))
