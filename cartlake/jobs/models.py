"""Model training jobs. Each saves its model, runs inference with the saved copy and stores any evaluation metrics."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal, months_before
from cartlake.learning import conversion, recommender, segments
from cartlake.model.business import AS_OF
from cartlake.operators import graph, sales
from cartlake.plans.lineage import keeping_only_result, leaving_no_scratch, materialize
from cartlake.plans.shapes import skew_join_aggregate
from cartlake.sources.shop import Shop
from cartlake.sources.store import Replace, Store

log = logging.getLogger(__name__)

NEIGHBOURS_TABLE = "model/recommender/neighbours"
BEST_SELLERS_TABLE = "model/recommender/best_sellers"
RECOMMENDATIONS_TABLE = "model/recommender/recommendations"
RECOMMENDER_METRICS_TABLE = "model/recommender/quality"
CONVERSION_MODEL_PATH = "model/conversion/regression"
CONVERSION_METRICS_TABLE = "model/conversion/quality"
SEGMENT_MODEL_PATH = "model/segments"


@leaving_no_scratch
def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    test_months: int = 1,
    k: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Train an item-based recommender and recommend k new products to each customer.

    The last `test_months` are held out as a test set, used to compare the hit rate against a best-seller baseline.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    is_training = F.min("order_date") < months_before(as_of, test_months)
    lines_df = sales.get_sales_lines(shop.orders, shop.order_items)
    purchases_df = lines_df.groupBy("user_id", "product_id").agg(
        is_training.alias("is_training")
    )
    purchases_df = materialize(
        graph.filter_valid_edges(purchases_df, shop.users, shop.products)
    )
    train_df = purchases_df.filter("is_training").drop("is_training")

    best_sellers_df = recommender.rank_best_sellers(train_df)
    neighbours_df = recommender.compute_item_neighbours(
        train_df, best_sellers_df, neighbours
    )
    store.commit(
        {
            NEIGHBOURS_TABLE: Replace(neighbours_df),
            BEST_SELLERS_TABLE: Replace(best_sellers_df),
        }
    )
    recommendations_df = recommender.recommend(
        train_df, store.read(NEIGHBOURS_TABLE), store.read(BEST_SELLERS_TABLE), k
    )
    recommendations_df = store.save(RECOMMENDATIONS_TABLE, Replace(recommendations_df))

    test_df = skew_join_aggregate(
        purchases_df.filter("NOT is_training"),
        train_df.select("user_id").distinct(),
        ["user_id"],
    )
    predictions_by_method = {
        "neighbours": recommendations_df,
        "best_sellers": recommender.recommend_best_sellers(
            train_df, best_sellers_df, k
        ),
    }
    _save_and_log_metrics(
        store,
        RECOMMENDER_METRICS_TABLE,
        recommender.compute_hit_rates(predictions_by_method, test_df),
    )
    return recommendations_df


@keeping_only_result
def cart_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Train a conversion model on older carts and score the carts created in the last `days` days.

    The model is evaluated against a per-device conversion rate baseline, using the carts with a known label.
    """
    shop = Shop(spark, data_dir, output_dir)
    features_df = materialize(
        conversion.build_cart_features(shop.carts, shop.cart_items, shop.products)
    )
    is_recent = col("created_at") >= timestamp_literal(as_of - timedelta(days=days))
    train_df = features_df.filter(~is_recent & col("converted_to_order").isNotNull())

    model_dir = shop.output.new_folder(CONVERSION_MODEL_PATH)
    conversion.fit(train_df).save(model_dir)
    shop.output.commit({}, notes={CONVERSION_MODEL_PATH: model_dir})
    predictions_df = conversion.predict_conversion(
        LogisticRegressionModel.load(model_dir), features_df.filter(is_recent)
    )

    evaluation_df = conversion.with_device_rate(predictions_df, train_df)
    metrics_df = conversion.compute_roc_auc(
        evaluation_df, ["conversion_probability", "device_rate"]
    )
    _save_and_log_metrics(shop.output, CONVERSION_METRICS_TABLE, metrics_df)
    return predictions_df.select(
        "cart_id", "conversion_probability", "converted_to_order"
    )


@keeping_only_result
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with purchases into k segments by recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir, output_dir)
    rfm_df = materialize(
        segments.compute_rfm_metrics(shop.users, shop.orders, timestamp_literal(as_of))
    )
    return segments.assign(
        rfm_df,
        shop.output.save(SEGMENT_MODEL_PATH, Replace(segments.fit(rfm_df, k, seed))),
    )


def _save_and_log_metrics(store: Store, table: str, metrics_df: DataFrame) -> None:
    """Save and log a model's evaluation metrics, one row per evaluated method."""
    for row in store.save(table, Replace(metrics_df)).collect():
        log.info("%s: %s", table, row.asDict())
