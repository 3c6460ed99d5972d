"""Logistic regression that takes features and returns predictions as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, greatest, lit, log1p, rint

from tallybook.functions.columns import total
from tallybook.storage import scratch_space

# Just enough regularization to keep the weights finite when a feature separates the classes perfectly.
REGULARIZATION = 1e-3


def stepped_log(figure: Column) -> Column:
    """Return log(1 + figure) rounded to the nearest 0.05, clamping negative inputs to 0.

    Quantizing lets any number of rows be aggregated into a few weighted training examples.
    """
    return rint(log1p(greatest(figure, lit(0))) * 20) / 20


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_column: str
) -> Column:
    """Fit on all rows and return an expression for the probability of a boolean label. Features must be non-null.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    features, label = [feature.cast("double") for feature in features], col(
        label_column
    ).cast("double").alias("label")
    weighted_df = train_df.groupBy(array(*features).alias("features"), label).agg(
        count("*").alias("rows")
    )
    with scratch_space(train_df.sparkSession, "examples") as store:
        examples = store(weighted_df).withColumn(
            "features", array_to_vector(col("features"))
        )
        num_rows, num_positive = examples.agg(
            total("rows"), total(col("rows") * col("label"))
        ).first()
        if num_positive in (0, num_rows):
            return lit((num_positive + 1) / (num_rows + 2))
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="rows", regParam=REGULARIZATION, tol=1e-3
        )
        model = regression.fit(examples)
    log_odds = sum(
        (float(weight) * x for weight, x in zip(model.coefficients, features)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
