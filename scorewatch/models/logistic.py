"""Baseline logistic regression model, trained with MLlib."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.models.stored import Model, Weight
from scorewatch.operators.features import feature_moments
from scorewatch.schema import FEATURES, IS_LABELLED

MAX_ITERATIONS = 500


def fit_logistic(train_df: DataFrame, inverse_penalty: float = 1.0) -> Model:
    """Fit a logistic regression on the labelled rows, using their statistics for standardization and mean imputation.

    Minimizes the total log loss plus an L2 penalty of ``sum(coefficients ** 2) / (2 * inverse_penalty)``.
    """
    train_df = train_df.filter(IS_LABELLED)
    row_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(target = 1)"
    ).first()
    moments = feature_moments(train_df)
    scalers = [
        Weight(name, moments[name][0] or 0.0, moments[name][1] or 1.0, 1.0)
        for name in FEATURES
    ]
    if positive_count in (0, row_count):
        base_log_odds = math.log(
            (positive_count + 0.5) / (row_count - positive_count + 0.5)
        )
        return Model(
            base_log_odds, weights=[scaler._replace(weight=0.0) for scaler in scalers]
        )

    scaled_features = F.expr(f"array({', '.join(scaler.term() for scaler in scalers)})")
    # MLlib regularizes the mean loss rather than the sum, so divide by the row count.
    estimator = LogisticRegression(
        regParam=1 / (inverse_penalty * row_count),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    lr_model = estimator.fit(
        train_df.select(
            F.expr("double(target) AS label"),
            array_to_vector(scaled_features).alias("features"),
        )
    )
    weights = [
        scaler._replace(weight=float(coef))
        for scaler, coef in zip(scalers, lr_model.coefficients, strict=True)
    ]
    return Model(float(lr_model.intercept), weights=weights)
