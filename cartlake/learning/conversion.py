"""Logistic regression model that predicts whether a cart converts to an order.

Features are derived from the cart's device, user and contents. The cart's flags and later timestamps are excluded
to avoid target leakage.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from cartlake.model.business import DEVICES
from cartlake.operators.carts import price_cart_lines
from cartlake.plans.sequences import add_prefix_sum
from cartlake.plans.shapes import skew_join_aggregate

_FEATURE_EXPRESSIONS = (
    *(f"log1p(greatest({col_name}, 0))" for col_name in ("lines", "units", "worth")),
    "lines IS NULL",
    "user_id IS NULL",
    *(f"device_type <=> '{device}'" for device in DEVICES),
)


def build_cart_features(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every cart, including empty ones, with its feature array in `inputs`."""
    cart_totals = (
        price_cart_lines(cart_items, products)
        .groupBy("cart_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("worth"),
        )
    )
    features = array(
        *(expr(f"double({expression})") for expression in _FEATURE_EXPRESSIONS)
    )
    return carts.join(cart_totals, "cart_id", "left").select(
        "cart_id",
        "created_at",
        "device_type",
        "converted_to_order",
        features.alias("inputs"),
    )


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit the model to labelled carts.

    One all-zero example per class is added as a prior, so fitting succeeds even if a class is absent from the data.
    """
    zero_features = array_repeat(lit(0.0), len(_FEATURE_EXPRESSIONS))
    prior = training.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), zero_features
    )
    examples = training.selectExpr(
        "double(converted_to_order) AS label", "inputs"
    ).union(prior)
    return LogisticRegression(
        family="binomial", maxIter=30, regParam=1e-3, tol=1e-4
    ).fit(_with_feature_vector(examples))


def predict_conversion(model: LogisticRegressionModel, carts: DataFrame) -> DataFrame:
    """Add each cart's `conversion_probability`."""
    scored = model.transform(_with_feature_vector(carts))
    return scored.select(
        *carts.columns,
        vector_to_array(col("probability"))[1].alias("conversion_probability"),
    )


def with_device_rate(carts: DataFrame, training: DataFrame) -> DataFrame:
    """Add the baseline `device_rate`: the training conversion rate per device, falling back to the overall rate."""
    device_key = struct("device_type").alias("device")
    conversion_rate = avg(col("converted_to_order").cast("double"))
    device_rates = training.groupBy(device_key).agg(
        conversion_rate.alias("device_rate")
    )
    joined = skew_join_aggregate(
        carts.select("*", device_key), device_rates, ["device"], "left"
    ).drop("device")
    return joined.withColumn(
        "device_rate",
        coalesce("device_rate", training.select(conversion_rate).scalar()),
    )


def compute_roc_auc(scored: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each score column over the labelled carts. Tied scores get half credit."""

    def build_score_struct(col_name: str) -> Column:
        return struct(lit(col_name).alias("method"), col(col_name).alias("score"))

    converted = col("converted_to_order")
    histogram = (
        scored.select(converted, inline(array(*map(build_score_struct, score_cols))))
        .groupBy("method", "score")
        .agg(
            count_if(converted).cast("double").alias("won"),
            count_if(~converted).alias("lost"),
        )
    )
    ranked = add_prefix_sum(histogram, ["method"], ["score"], "lost", "beaten").groupBy(
        "method"
    )
    return ranked.agg(
        expr("try_divide(sum(won * (beaten + lost / 2)), sum(won) * sum(lost)) AS auc")
    )


def _with_feature_vector(carts: DataFrame) -> DataFrame:
    return carts.withColumn("features", array_to_vector(col("inputs")))
