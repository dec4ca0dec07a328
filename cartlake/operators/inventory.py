"""Inventory operators for stored stock levels, live counters and stock movements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from cartlake.functions.values import or_zero
from cartlake.model.business import INVENTORY_TTL
from cartlake.operators.sales import filter_sales_orders
from cartlake.plans.allocation import allocate_in_order
from cartlake.plans.lifetimes import find_cache_loads
from cartlake.plans.lineage import materialize
from cartlake.plans.sequences import add_last_preceding_values, add_prefix_sum
from cartlake.plans.shapes import skew_join_aggregate, union_all

_MOVEMENT_COLUMNS = ("units_ordered", "units_returned")


def find_counter_discrepancies(products: DataFrame, readings: DataFrame) -> DataFrame:
    """Find products whose latest counter reading is missing or differs from their stock, and orphaned counters."""
    latest_counters = readings.groupBy("product_id").agg(
        max_by("counter", "record_no").alias("live_count")
    )
    stock = col("stock_quantity")
    live_count = col("live_count")
    problem = (
        when(live_count.isNull(), "missing")
        .when(stock.isNull(), "stray")
        .when(live_count != stock, "differs")
    )
    return (
        products.join(latest_counters, "product_id", "full")
        .select(
            "product_id",
            problem.alias("problem"),
            stock,
            live_count,
            (live_count.cast("bigint") - stock).alias("drift"),
        )
        .filter("problem IS NOT NULL")
    )


def build_stock_movements(order_items: DataFrame, return_items: DataFrame) -> DataFrame:
    """Union order lines and return lines into one batch or stream. Returns have a null `order_id`."""
    order_movements = order_items.selectExpr(
        "product_id", "order_id", "quantity AS units_ordered", "0 AS units_returned"
    )
    return order_movements.union(
        return_items.selectExpr("product_id", "NULL", "0", "quantity")
    )


def aggregate_valid_movements(movements: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply `aggregate_movements` to all returns and to the order lines whose order counts as a sale."""
    sales = movements.join(filter_sales_orders(orders), "order_id", "left_semi")
    return aggregate_movements(movements.filter("order_id IS NULL").unionByName(sales))


def aggregate_movements(movements: DataFrame) -> DataFrame:
    """Sum a batch or stream of movements per product: product_id, units_ordered, units_returned."""
    totals = (F.sum(name).alias(name) for name in _MOVEMENT_COLUMNS)
    return movements.filter("product_id IS NOT NULL").groupBy("product_id").agg(*totals)


def compute_live_stock(products: DataFrame, movement_totals: DataFrame) -> DataFrame:
    """Return each product's opening stock, movement totals and resulting live stock."""
    stock = products.selectExpr("product_id", "stock_quantity AS opening_stock").join(
        movement_totals, "product_id", "left"
    )
    stock = stock.select(
        "product_id", "opening_stock", *map(or_zero, _MOVEMENT_COLUMNS)
    )
    return stock.withColumn(
        "live_stock", expr("opening_stock - units_ordered + units_returned")
    )


def filter_stock_consuming_orders(orders: DataFrame) -> DataFrame:
    """Return the new orders that consume stock, which is all except cancelled ones."""
    return orders.filter("status IS DISTINCT FROM 'cancelled'")


def compute_sold_units(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the units sold per non-cancelled order and product: request_id, record_no, product_id, units."""
    sold_lines = lines.join(
        filter_stock_consuming_orders(headers).select("request_id", "record_no"),
        "request_id",
    )
    return sold_lines.groupBy("request_id", "record_no", "product_id").agg(
        F.sum("quantity").alias("units")
    )


def decrement_stock(products: DataFrame, sales: DataFrame, now: Column) -> DataFrame:
    """Subtract the sold `units` from each product's stock. This widens `stock_quantity` to bigint."""
    totals = sales.groupBy("product_id").agg(F.sum("units").alias("units"))
    updates = {
        "stock_quantity": col("stock_quantity") - or_zero("units"),
        "updated_at": when(col("units") != 0, now).otherwise(col("updated_at")),
    }
    return (
        products.join(totals, "product_id", "left")
        .withColumns(updates)
        .select(*products.columns)
    )


def restore_stock(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Restore each product's stock to its level before the given sales."""
    return decrement_stock(
        products, sales.withColumn("units", -col("units")), col("updated_at")
    )


def reservations(requested_units: DataFrame, products: DataFrame) -> DataFrame:
    """Reserve stock for `compute_sold_units` rows in `record_no` order, all or nothing per request.

    A missing product is treated as having zero stock.
    Adds stock_before, is_short, outcome ('reserved' or 'out_of_stock') and stock_after.
    """
    requests = requested_units.join(
        products.select("product_id", "stock_quantity"), "product_id", "left"
    ).selectExpr(
        *requested_units.columns,
        "record_no AS turn",
        "product_id AS item",
        "coalesce(stock_quantity, 0) AS stock",
    )
    return allocate_in_order(materialize(requests)).selectExpr(
        *requested_units.columns,
        "stock_before",
        "units > stock_before AS is_short",
        "IF(is_granted, 'reserved', 'out_of_stock') AS outcome",
        "stock_before - IF(is_granted, units, 0) AS stock_after",
    )


def resume_counter_history(
    new_events: DataFrame, history: DataFrame, offsets: DataFrame, products: DataFrame
) -> DataFrame:
    """Run `build_counter_history` on `new_events` and the stored `history` from each product's `from_no` in `offsets`.

    Earlier history is not replayed. It is compacted into one reading of the counter at that point, marked `is_settled`.
    """
    history = skew_join_aggregate(history, offsets, ["product_id"])
    last_state = F.max(
        struct("record_no", col("counter_after").alias("counter"), "expires_at")
    ).alias("last")
    snapshot = (
        history.filter("record_no < from_no")
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), last_state)
    )
    snapshot = materialize(snapshot)
    reading_columns = {
        "received_at": col("expires_at") - INVENTORY_TTL,
        "is_settled": lit(True),
    }
    readings = (
        snapshot.select("product_id", "last.*")
        .withColumns(reading_columns)
        .drop("expires_at")
    )
    events = union_all(
        [
            new_events,
            history.filter("record_no >= from_no").select(*new_events.columns),
            readings,
        ]
    )
    return build_counter_history(
        events, decrement_stock(products, snapshot, col("updated_at"))
    )


def build_counter_history(events: DataFrame, products: DataFrame) -> DataFrame:
    """Apply orders (with `units`) and counter readings (with `counter`) to their products in `record_no` order.

    Adds stock_after, action, counter_after and expires_at. A reading sets the counter. An order decrements a live
    counter and reloads a missing or expired one from stock. Setting or reloading a counter resets its TTL.
    """
    partition_by = ["product_id"]
    order_by = ["record_no"]
    is_reading = col("counter").isNotNull()
    history = events.withColumns(
        {"units": or_zero("units"), "reading_no": when(is_reading, col("record_no"))}
    )
    history = add_prefix_sum(history, partition_by, order_by, "units", "sold_before")
    history = add_last_preceding_values(
        history,
        partition_by,
        order_by,
        {"last_reading_no": "reading_no", "previous_no": "record_no"},
    )
    cache_access_columns = {
        # A reading overwrites all earlier counter state, so each one starts an independent sequence.
        "key": struct(
            "product_id", coalesce("reading_no", "last_reading_no").alias("reading_no")
        ),
        "turn": col("record_no"),
        "time": col("received_at"),
        "dead_at": col("received_at") + INVENTORY_TTL,
        "is_sure": is_reading | col("previous_no").isNull(),
    }
    stock = products.select("product_id", "stock_quantity")
    history = materialize(
        history.join(stock, "product_id", "left").withColumns(cache_access_columns)
    )
    cache_loads = find_cache_loads(history.select(*cache_access_columns)).withColumn(
        "loads", lit(True)
    )
    # Until a load expires or is replaced, the counter equals its `level` minus the cumulative units sold.
    load_state = expr(
        "IF(loads, struct(coalesce(counter + sold_before, stock_quantity) AS level, dead_at), NULL)"
    )
    history = history.join(cache_loads, ["key", "turn"], "left").withColumn(
        "load", load_state
    )
    return add_last_preceding_values(
        history, partition_by, order_by, {"last_load": "load"}
    ).selectExpr(
        *events.columns,
        "stock_quantity - sold_before - units AS stock_after",
        "CASE WHEN counter IS NOT NULL THEN 'set' WHEN loads THEN 'reloaded' ELSE 'decremented' END AS action",
        "coalesce(load, last_load).level - sold_before - units AS counter_after",
        "coalesce(load, last_load).dead_at AS expires_at",
    )
