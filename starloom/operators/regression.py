"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull


def fit_logistic_regression(
    training_df: DataFrame,
    label_col: str,
    features: Sequence[Column],
    reg_param: float = 0.01,
) -> Column:
    """Fit a model of the boolean ``label_col`` on numeric features, treating null features as 0.

    Returns the predicted probability as an expression that works on any DataFrame with the feature columns.
    Unless ``training_df`` contains both classes, falls back to the Laplace-smoothed positive rate.
    """
    row_count, positive_count = training_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    feature_values = [zeroifnull(feature.cast("double")) for feature in features]
    label = col(label_col).cast("double")
    feature_vector = array_to_vector(array(*feature_values))
    examples = training_df.select(
        label.alias("label"), feature_vector.alias("features")
    )
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(examples)
    logit = sum(
        (
            value * float(weight)
            for value, weight in zip(feature_values, model.coefficients)
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-logit))
