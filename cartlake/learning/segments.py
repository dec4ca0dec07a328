"""Customer segmentation using k-means on standardised recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    transform,
    zip_with,
)

from cartlake.functions.money import TOTAL_AMOUNT_TYPE
from cartlake.operators.customers import compute_purchase_totals

# RFM features before scaling. The log transforms keep a few high-volume outliers from dominating the clusters.
_RFM_EXPRESSIONS = ("double(recency_days)", "log1p(order_count)", "log1p(total_spent)")


def compute_rfm_metrics(users: DataFrame, orders: DataFrame, now: Column) -> DataFrame:
    """Return user_id, recency_days, order_count and total_spent for each user with a dated purchase."""
    return (
        compute_purchase_totals(orders.filter("order_date IS NOT NULL"))
        .join(users, "user_id", "left_semi")
        .select(
            "user_id",
            datediff(now, "last_order_date").alias("recency_days"),
            col("total_orders").alias("order_count"),
            greatest("total_spent", lit(0))
            .cast(TOTAL_AMOUNT_TYPE)
            .alias("total_spent"),
        )
    )


def fit(rfm_metrics: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit k-means and return a one-row model: feature `means`, standard deviations (`spreads`) and cluster `centres`."""
    means, stddevs, num_customers = rfm_metrics.select(
        array(*(expr(f"coalesce(avg({feature}), 0)") for feature in _RFM_EXPRESSIONS)),
        array(
            *(
                expr(f"IF(min({feature}) < max({feature}), stddev_pop({feature}), 0)")
                for feature in _RFM_EXPRESSIONS
            )
        ),
        count("*"),
    ).first()
    centroids = [[0.0] * len(_RFM_EXPRESSIONS)]
    if num_customers:
        features = rfm_metrics.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(
            features
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    model = rfm_metrics.sparkSession.range(1, numPartitions=1).select(
        lit(means), lit(stddevs), lit(centroids)
    )
    return model.toDF("means", "spreads", "centres")


def assign(rfm_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Add `segment`, the index of the nearest centroid. Segments are ordered by recency, most recent buyers first."""
    means, stddevs, centroids = model.first()
    squared_distances = transform(
        lit(centroids),
        lambda centroid: aggregate(
            zip_with(
                array(*_standardize_features(means, stddevs)),
                centroid,
                lambda x, y: (x - y) ** 2,
            ),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return rfm_metrics.withColumn(
        "segment",
        (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
            "int"
        ),
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_RFM_EXPRESSIONS, means, stddevs)
    ]
