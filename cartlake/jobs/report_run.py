"""Jobs that run the standard reports with a single command."""

import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from textwrap import shorten
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlake.functions.money import TOTAL_AMOUNT_TYPE, total_or_zero
from cartlake.jobs import imports, reports, sessions
from cartlake.model.business import AS_OF
from cartlake.plans.shapes import union_all
from cartlake.session import run_concurrently
from cartlake.sources.shop import Shop
from cartlake.sources.store import Replace, Store

log = logging.getLogger(__name__)


class ReportsFailed(RuntimeError):
    """Raised when one or more reports fail. The successful reports are still saved."""


@dataclass(frozen=True)
class Report:
    """A standard report definition: its job, the column summed for its control total, and its input tables."""

    number: int
    job: Callable[..., DataFrame]
    control: str
    tables: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.job.__name__

    @property
    def stored_as(self) -> str:
        return f"report/{self.name}"

    def run(self, spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
        options = (
            {"as_of": as_of}
            if "as_of" in inspect.signature(self.job).parameters
            else {}
        )
        return self.job(spark, data_dir, **options)


_SHELVES = ("products", "categories")
_ORDERS = ("shop_users", "shop_orders")
REPORTS = (
    Report(
        1,
        reports.fashion_products_with_attributes,
        "base_price",
        (*_SHELVES, "product_catalog"),
    ),
    Report(2, reports.recent_views_per_user, "product_id", ("user_events",)),
    Report(3, reports.low_stock_products, "stock_quantity", _SHELVES),
    Report(
        4,
        reports.blue_or_large_fashion,
        "matching_variants",
        (*_SHELVES, "product_catalog"),
    ),
    Report(5, reports.product_popularity, "unique_viewer_count", ("user_events",)),
    Report(6, reports.searches_by_time_of_day, "frequency", ("user_events",)),
    Report(
        7, reports.cart_summary, "total_amount", ("carts", "cart_items", "products")
    ),
    Report(8, reports.order_history, "subtotal", (*_ORDERS, "order_items")),
    Report(
        9,
        reports.return_history,
        "refund_amount",
        ("shop_users", "return_items", "products"),
    ),
    Report(10, reports.days_between_purchases, "avg_days_between_purchases", _ORDERS),
    Report(11, reports.cart_abandonment_rate, "cart_abandonment_pct", ("carts",)),
    Report(
        12,
        reports.bought_with_headphones,
        "co_purchase_count",
        (*_SHELVES, *_ORDERS, "order_items"),
    ),
    Report(13, reports.customer_recency, "days_since_last_purchase", _ORDERS),
)
_SESSION_CHECK_TABLES = ("shop_users", "user_sessions")
_PREVIEW_WIDTH = 40


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    only: Sequence[str] = (),
    preview_rows: int = 3,
) -> DataFrame:
    """Save each standard report as `report/<name>`, print a summary, then run the session checks.

    `only` selects reports by number or name. Reports run concurrently. A failed report does not stop the others,
    but is shown as failed and makes the job raise `ReportsFailed` at the end. Returns each saved report's row count.
    """
    selected_reports = _select_reports(only)
    shop = Shop(spark, data_dir, output_dir)
    shop.require(
        sorted(
            {
                *_SESSION_CHECK_TABLES,
                *(table for report in selected_reports for table in report.tables),
            }
        )
    )
    store = shop.output
    results = run_concurrently(
        spark,
        lambda report: _run_report(report, data_dir, store, as_of, preview_rows),
        selected_reports,
    )
    for report, result in zip(selected_reports, results):
        print(f"Report {report.number}, {report.name}: {result or 'FAILED'}\n")
    _check_session_cache(data_dir, store, as_of)
    if failed_names := [
        report.name
        for report, result in zip(selected_reports, results)
        if result is None
    ]:
        raise ReportsFailed(f"Failed: {', '.join(failed_names)}.")
    return union_all(_summarize_report(report, store) for report in selected_reports)


def setup_then_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest all feeds into every store, then run the standard reports on the imported data.

    No report runs if the import fails. Returns each saved report's row count and control total.
    """
    shop_dir = Shop(spark, data_dir, output_dir).output.folder.location
    imports.setup_and_import(spark, data_dir, output_dir=shop_dir, as_of=as_of)
    run_all_reports(spark, shop_dir, output_dir=shop_dir, as_of=as_of)
    store = Store(spark, shop_dir)
    control_totals = (
        total_or_zero(F.sum(col(report.control).cast(TOTAL_AMOUNT_TYPE))).alias(
            "control_total"
        )
        for report in REPORTS
    )
    return union_all(
        _summarize_report(report, store, total)
        for report, total in zip(REPORTS, control_totals)
    )


def _select_reports(only: Sequence[str]) -> list[Report]:
    reports_by_label = {
        label: report
        for report in REPORTS
        for label in (str(report.number), report.name)
    }
    if unknown_labels := [
        label for label in map(str, only) if label not in reports_by_label
    ]:
        raise ValueError(f"There is no report {', '.join(unknown_labels)}.")
    requested_reports = {reports_by_label[str(label)] for label in only}
    return [
        report
        for report in REPORTS
        if report in requested_reports or not requested_reports
    ]


def _run_report(
    report: Report, data_dir: str, store: Store, as_of: datetime, preview_rows: int
) -> str | None:
    """Run and save one report. Returns its row count, duration and a preview as text, or None if it failed."""
    start_time = monotonic()
    try:
        report_df = store.save(
            report.stored_as, Replace(report.run(store.spark, data_dir, as_of))
        )
    except Exception:
        log.exception("Report %s failed.", report.name)
        return None
    preview = [
        report_df.columns,
        *(row.values() for row in report_df.limit(preview_rows).toArrow().to_pylist()),
    ]
    lines = (
        " | ".join(shorten(str(value), _PREVIEW_WIDTH) for value in row)
        for row in preview
    )
    return "\n    ".join(
        [f"{report_df.count()} rows in {monotonic() - start_time:.1f} s", *lines]
    )


def _summarize_report(report: Report, store: Store, *aggregates: Column) -> DataFrame:
    label_columns = lit(report.number).alias("report_no"), lit(report.name).alias(
        "report_name"
    )
    return store.read(report.stored_as).select(
        *label_columns, count("*").alias("row_count"), *aggregates
    )


def _check_session_cache(data_dir: str, store: Store, as_of: datetime) -> None:
    print("Users on several devices:")
    sessions.cross_device_users(store.spark, data_dir).show()
    print("Session cache:")
    lookups_df = sessions.session_cache_lookup(
        store.spark, data_dir, output_dir=store.folder.location, as_of=as_of
    )
    lookups_df.selectExpr(
        "max(cached_keys) AS keys",
        "count(*) AS users",
        "count_if(is_cached) AS cached_users",
    ).show()
