"""Test the optimized query plans that Spark produces for the jobs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlake.functions.times import timestamp_literal
from cartlake.jobs import behaviour, quality, reports, upkeep
from cartlake.jobs.report_run import REPORTS
from cartlake.plans import shapes
from cartlake.plans.shapes import skew_join_aggregate
from cartlake.sources import event_log
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from tests.support.tables import parse_utc, write_shop


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_requires_no_broadcast_python_udf_or_cross_join(
    spark, sample_dir, plan_of, set_conf, monkeypatch, report
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(shapes, "_PUSHED_KEYS", 0)
    plan = plan_of(report.job(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)
    assert set(re.findall(r"/(\w+)\.parquet", plan)) == set(report.tables)


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.recent_views_per_user(spark, sample_dir, user_id=7))
    for pushed_filter in (
        "EqualTo(user_id,7)",
        "EqualTo(event_type,page_view)",
        "GreaterThanOrEqual(event_time,",
    ):
        assert pushed_filter in plan
    assert "payload:struct<category:string>>" in plan and "session_id" not in plan
    payments_schema = (
        "payments:array<struct<payment_method:string,payment_status:string>>"
    )
    assert payments_schema in plan_of(reports.order_history(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [reports.order_history, reports.return_history, reports.days_between_purchases],
)
def test_single_customer_filter_is_pushed_down(spark, awkward_dir, plan_of, job):
    plan = plan_of(job(spark, awkward_dir, username="sHOPPER1"))
    assert "EqualTo(user_id,1)" in plan and ("In(order_id, [" in plan) == (
        job is reports.order_history
    )


def test_small_target_product_list_is_pushed_down(spark, sample_dir, plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(reports.bought_with_headphones(spark, sample_dir))
    assert "In(product_id, [" in plan and not re.search(
        "Broadcast|Cartesian|Python|Arrow", plan
    )
    assert plan.count("/products.parquet") == 1


def test_jobs_prune_month_partitions(spark, tmp_path, plan_of):
    view_event = {"user_id": 1, "event_type": "page_view", "product_id": 1}
    event_times = ["2025-01-10", "2025-03-10", "2025-06-10", "2026-02-10"]
    shop_dir = write_shop(
        tmp_path,
        user_events=[
            view_event | {"event_id": n, "event_time": parse_utc(t)}
            for n, t in enumerate(event_times)
        ],
    )
    upkeep.expire_events(spark, shop_dir, output_dir=shop_dir, days=999)
    behaviour.daily_page_views(spark, shop_dir, output_dir=shop_dir)
    original_files = set(
        Store(spark, shop_dir).read(behaviour.DAILY_VIEWS_TABLE).inputFiles()
    )
    # Deliberately corrupt the June partition so that any job that reads it fails.
    [june_file] = shop_dir.glob("data/shop.user_events/*/event_month=2025-06/*.parquet")
    june_file.write_text("this is not Parquet")

    recent_views_df = reports.recent_views_per_user(spark, shop_dir)
    assert (
        re.search(r"PartitionFilters: \[[^]]*event_month", plan_of(recent_views_df))
        and recent_views_df.count() == 1
    )
    refreshed_df = behaviour.daily_page_views(
        spark, shop_dir, output_dir=shop_dir, first_day=date(2026, 2, 1)
    )
    assert (
        refreshed_df.count() == 4
        and len(original_files & set(refreshed_df.inputFiles())) == 3
    )
    assert (
        event_log.expire(
            Shop(spark, shop_dir, shop_dir), timestamp_literal(parse_utc("2025-03-20"))
        ).count()
        == 2
    )


def test_top_k_per_user_is_limited_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* 5, Partial",
        plan_of(reports.recent_views_per_user(spark, sample_dir)),
    )


def test_json_is_parsed_once_and_rules_are_literals(spark, sample_dir, plan_of):
    plan = plan_of(quality.check_unique_keys(spark, sample_dir))
    assert plan.count("parseJson") == 1 and not re.search(
        "from_json|JsonToStructs", plan
    )


def test_join_to_aggregate_splits_skewed_partition(spark, plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 1000, 1) AS key", "xxhash64(id) AS x"
    )
    joined_df = skew_join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).agg(F.max("x"), F.max("count"))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
