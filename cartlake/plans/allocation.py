"""All-or-nothing FIFO allocation for multi-item requests, resolved in parallel rounds.

`claims` has one row per request and item: turn (the request's unique queue position), item, units, and the item's
initial stock. A request is granted if all of its items have enough stock at its turn, and otherwise receives nothing.

Each round grants the requests that fit even if all earlier pending requests are granted, and rejects those that do not
fit even if none of them are. These two bounds decide most requests immediately, and tighten each round for the rest.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.sequences import add_prefix_sum, add_prefix_sums
from cartlake.plans.shapes import skew_join_aggregate, union_all

MAX_REPLAYED_CLAIMS = 50_000


def allocate_in_order(
    claims: DataFrame, replayed_claims: int = MAX_REPLAYED_CLAIMS
) -> DataFrame:
    """Add `is_granted` and `stock_before` (the item's stock at the request's turn). `claims` should be cheap to read.

    With bounds alone, a chain of dependent requests would take one round per request. From the second round on, a
    single task therefore also replays the first `replayed_claims` undecided claims in order. This never changes the result.
    """
    pending = claims.selectExpr(
        "turn", "item", "units", "bigint(stock) AS stock", "boolean(NULL) AS is_granted"
    )
    decisions, undecided_count = [], True
    while undecided_count:
        undecided = materialize(_with_allocation_bounds(pending))
        decided = _by_bounds(undecided)
        if decisions and replayed_claims:
            decided = decided.union(
                _allocate_sequentially(undecided, replayed_claims)
            ).distinct()
        decisions.append(materialize(decided))
        pending = skew_join_aggregate(
            undecided.drop("wanted_before"), decisions[-1], ["turn"], "left"
        )
        pending, undecided_count = materialize_counting(
            pending, col("is_granted").isNull()
        )
    allocations = skew_join_aggregate(
        claims, union_all(decisions), ["turn"]
    ).selectExpr("*", "IF(is_granted, units, 0) AS taken")
    allocations = add_prefix_sum(
        allocations, ["item"], ["turn"], "taken", "taken_before"
    )
    return allocations.selectExpr(
        *claims.columns, "is_granted", "stock - taken_before AS stock_before"
    )


def _with_allocation_bounds(pending: DataFrame) -> DataFrame:
    """Return undecided claims with `stock` net of earlier grants and `wanted_before`, the earlier undecided demand."""
    unit_columns = {
        "taken": expr("IF(is_granted, units, 0)"),
        "wanted": expr("IF(is_granted IS NULL, units, 0)"),
    }
    active_claims = pending.filter("is_granted IS NOT FALSE").withColumns(unit_columns)
    running_totals = add_prefix_sums(
        active_claims,
        ["item"],
        ["turn"],
        {f"{name}_before": name for name in unit_columns},
    )
    undecided = running_totals.filter("is_granted IS NULL")
    return undecided.selectExpr(
        "turn", "item", "units", "stock - taken_before AS stock", "wanted_before"
    )


def _by_bounds(undecided: DataFrame) -> DataFrame:
    decision_sql = "CASE WHEN every(units <= stock - wanted_before) THEN true WHEN any(units > stock) THEN false END"
    return (
        undecided.groupBy("turn").agg(expr(decision_sql).alias("is_granted")).dropna()
    )


def _allocate_sequentially(undecided: DataFrame, limit: int) -> DataFrame:
    def replay_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["turn"],
        )
        requests = [
            list(claims) for _, claims in groupby(rows, key=lambda row: row["turn"])
        ]
        allocated_units, decisions = Counter(), []
        # Skip the last request if the limit may have truncated its claims.
        for claims in requests[:-1] if len(rows) == limit else requests:
            is_granted = all(
                claim["units"] <= claim["stock"] - allocated_units[claim["item"]]
                for claim in claims
            )
            allocated_units.update(
                {claim["item"]: claim["units"] for claim in claims if is_granted}
            )
            decisions.append({"turn": claims[0]["turn"], "is_granted": is_granted})
        if decisions:
            yield pa.RecordBatch.from_pylist(decisions)

    return (
        undecided.orderBy("turn")
        .limit(limit)
        .coalesce(1)
        .mapInArrow(replay_claims, "turn long, is_granted boolean")
    )
