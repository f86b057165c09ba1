"""Logistic regression on pre-aggregated examples, returned as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.weights import WEIGHT_COLUMN, weighted_count, with_row_weights
from doseledger.session import truncate_lineage


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: str, reg_param: float = 1e-3
) -> Column:
    """Fit a model on ``features`` (non-null SQL expressions) and return the probability of the boolean ``label``.

    Identical examples are aggregated into weighted rows, so the data is scanned once and the solver iterates over
    distinct examples only. Features should therefore have low cardinality. If either class is absent, the result
    is a constant.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    aggregated = truncate_lineage(
        with_row_weights(examples)
        .groupBy(
            F.expr(f"array({', '.join(feature_exprs)}) AS features"),
            F.col(label).cast("double").alias("label"),
        )
        .agg(weighted_count().alias(WEIGHT_COLUMN))
    )
    positive_count, total_count = aggregated.agg(
        weighted_count(F.col("label") == 1), weighted_count()
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 0.5) / (total_count + 1))
    estimator = LogisticRegression(
        weightCol=WEIGHT_COLUMN, regParam=reg_param, tol=1e-4
    )
    model = estimator.fit(
        aggregated.withColumn("features", array_to_vector("features"))
    )
    terms = [
        f"{coefficient:.6f}D * {expr}"
        for coefficient, expr in zip(model.coefficients, feature_exprs)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
