"""Test approximate aggregations against exact results, and models against baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest

from cartlake.jobs import behaviour, models, recommendations
from cartlake.registry import get_reference_sql
from cartlake.sources.store import Store
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    parse_utc,
    query_duckdb,
    read_rows,
    collect_tuples,
    write_shop,
)


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> tuple[Path, list[dict]]:
    """Return a shop directory and its deduplicated events.

    Viewer and search term cardinalities are too high for the sketches to count exactly.
    """
    rng = Random(3)
    timestamps = [parse_utc("2025-12-31T23:59:59"), parse_utc("2026-01-01")]
    events = make_edge_case_tables()["user_events"] + [
        {
            "event_id": n,
            "user_id": rng.randrange(40_000),
            "event_type": rng.choice(["page_view", "search"]),
            "event_time": rng.choice(timestamps),
            "product_id": int(rng.paretovariate(1)),
            "payload": {
                "time_spent_seconds": rng.randrange(9999),
                "search_term": f" T{int(rng.paretovariate(0.06))}",
            },
        }
        for n in range(1000, 150_000)
    ]
    events_by_id = {event["event_id"]: event for event in events}
    return write_shop(tmp_path_factory.mktemp("crowd"), user_events=events), list(
        events_by_id.values()
    )


def test_approx_unique_viewers_within_tolerance(spark, crowd):
    shop_dir, events = crowd
    viewers = defaultdict(set)
    for event in events:
        if event["event_type"] == "page_view" and None not in map(
            event.get, ("user_id", "product_id", "event_time")
        ):
            for period in ("all", f"{event['event_time']:%Y-%m}"):
                viewers[event["product_id"], period].add(event["user_id"])
    estimates = {
        (product, period): n
        for product, period, n in collect_tuples(
            behaviour.approx_unique_viewers(spark, shop_dir)
        )
    }
    assert estimates == pytest.approx(
        {key: len(users) for key, users in viewers.items()}, rel=0.03
    )


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, crowd):
    shop_dir, events = crowd
    dwell_times = defaultdict(list)
    for event in events:
        payload = event["payload"] or {}
        if event["event_type"] == "page_view" and payload.get(
            "time_spent_seconds"
        ) not in (None, -1):
            key = (
                payload.get("category") or "unknown",
                event.get("device_type") or "unknown",
            )
            dwell_times[key].append(payload["time_spent_seconds"])
    rows = collect_tuples(behaviour.approx_dwell_quantiles(spark, shop_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in dwell_times.items()
    }
    for category, device, n, *estimates in rows:
        values = sorted(dwell_times[category, device])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n


def test_frequent_searches_finds_heavy_hitters_in_long_tail(spark, crowd):
    shop_dir, events = crowd
    terms = (
        (event["payload"] or {}).get("search_term") or ""
        for event in events
        if event["event_type"] == "search"
    )
    counts = Counter(filter(None, (term.lower().strip(" ") for term in terms)))
    estimates = dict(
        collect_tuples(behaviour.approx_frequent_searches(spark, shop_dir))
    )
    total = counts.total()
    assert len(counts) > 30_000
    assert (
        {term for term, n in counts.items() if n >= 0.005 * total}
        <= estimates.keys()
        != set()
    )
    assert all(
        counts[term] >= 0.004 * total and abs(n - counts[term]) <= 0.001 * total
        for term, n in estimates.items()
    )


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_similar_products_match_exact_jaccard_pairs(request, spark, shop):
    shop_dir = request.getfixturevalue(shop)
    sql = """SELECT product_id, list(DISTINCT user_id) AS users FROM user_events
             WHERE event_type = 'page_view' AND user_id IS NOT NULL AND product_id IS NOT NULL
             GROUP BY 1 HAVING len(users) >= 5 ORDER BY 1"""
    product_viewers = [
        (product, set(users))
        for product, users in collect_tuples(query_duckdb(shop_dir, sql))
    ]
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(product_viewers, 2)
    ]
    similar_df = recommendations.approx_similar_products(spark, shop_dir)
    assert sorted(collect_tuples(similar_df)) == [
        pair for pair in pairs if pair[3] >= 0.3
    ]


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_recommendations_exclude_past_purchases_cover_all_users_and_save_metrics(
    request, spark, shop, output_dir
):
    shop_dir = request.getfixturevalue(shop)
    sql = f"""SELECT user_id, product_id, min(order_date) < '2026-02-01'
              FROM ({get_reference_sql("_sold_lines")}) JOIN shop_users USING (user_id) JOIN products USING (product_id)
              WHERE order_date IS NOT NULL GROUP BY ALL"""
    training = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, product, is_training in collect_tuples(query_duckdb(shop_dir, sql)):
        (training if is_training else holdout)[user].add(product)
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for user, *row in sorted(
        collect_tuples(
            models.learned_recommendations(spark, shop_dir, output_dir=output_dir)
        )
    ):
        recs_by_user[user].append(row)

    hits = Counter(neighbours=0, best_sellers=0)
    for user, purchased in training.items():
        candidates = [product for product in best_sellers if product not in purchased]
        products = {row[1] for row in recs_by_user[user]}
        scores = [row[2] for row in recs_by_user[user]]
        assert [row[0] for row in recs_by_user[user]] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(products.intersection(candidates)) == len(
            scores
        ) and scores == sorted(scores, reverse=True)
        hits.update(
            neighbours=bool(holdout[user] & products),
            best_sellers=bool(holdout[user] & set(candidates[:10])),
        )
    assert recs_by_user.keys() == training.keys()
    assert (
        dict(
            collect_tuples(
                Store(spark, output_dir)
                .read(models.RECOMMENDER_METRICS_TABLE)
                .select("method", "hits")
            )
        )
        == hits
    )
    assert hits["neighbours"] > 1.5 * hits["best_sellers"] or shop == "awkward_dir"


def test_cart_model_outperforms_device_rate_baseline(spark, sample_dir, output_dir):
    def compute_auc(scores: dict[int, float]) -> float:
        positive_scores, negative_scores = (
            [
                scores[cart["cart_id"]]
                for cart in holdout_carts
                if cart["converted_to_order"] is label
            ]
            for label in (True, False)
        )
        return float(
            np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1)
            / 2
        )

    dated_carts = [
        cart for cart in read_rows(sample_dir, "carts") if cart["created_at"]
    ]
    holdout_carts = [
        cart for cart in dated_carts if cart["created_at"] >= parse_utc("2026-01-30")
    ]
    labels_by_device = defaultdict(list)
    for cart in dated_carts:
        if (
            cart["created_at"] < parse_utc("2026-01-30")
            and cart["converted_to_order"] is not None
        ):
            labels_by_device[cart["device_type"]].append(cart["converted_to_order"])
    scores = {
        row[0]: row[1]
        for row in collect_tuples(
            models.cart_conversion_model(spark, sample_dir, output_dir=output_dir)
        )
    }
    assert scores.keys() == {cart["cart_id"] for cart in holdout_carts} and all(
        0 <= score <= 1 for score in scores.values()
    )
    aucs = {
        "conversion_probability": compute_auc(scores),
        "device_rate": compute_auc(
            {
                cart["cart_id"]: np.mean(labels_by_device[cart["device_type"]])
                for cart in holdout_carts
            }
        ),
    }
    assert dict(
        collect_tuples(Store(spark, output_dir).read(models.CONVERSION_METRICS_TABLE))
    ) == pytest.approx(aucs, abs=1e-4)
    assert aucs["conversion_probability"] > aucs["device_rate"] + 0.03


def test_cart_scores_have_no_target_leakage(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    outcome = dict(
        converted_to_order=True,
        converted_at=parse_utc("2026-02-28"),
        is_active=False,
        updated_at=parse_utc("2026-02-28"),
    )
    for cart in tables["carts"]:
        if cart["created_at"] and cart["created_at"] >= parse_utc("2026-01-30"):
            cart.update(outcome)
    scores_before, scores_after = (
        dict(
            collect_tuples(
                models.cart_conversion_model(spark, shop_dir).drop("converted_to_order")
            )
        )
        for shop_dir in (awkward_dir, write_shop(tmp_path, **tables))
    )
    assert scores_after == pytest.approx(scores_before)


def query_customer_metrics(shop_dir: Path) -> list[tuple]:
    sql = """SELECT user_id, DATE '2026-03-01' - max(order_date)::DATE, count(*), greatest(sum(total_amount), 0)
             FROM shop_orders JOIN shop_users USING (user_id)
             WHERE status <> 'cancelled' AND order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    return collect_tuples(query_duckdb(shop_dir, sql))


def test_identical_customers_share_segment_with_zero_variance_features(spark, tmp_path):
    orders = [
        dict(
            order_id=n,
            user_id=n,
            status="shipped",
            order_date=parse_utc(f"2026-02-0{1 + n // 4}"),
            total_amount=amount,
        )
        for n, amount in enumerate(
            [None, Decimal(0), Decimal(-5), None, Decimal(0), None]
        )
    ]
    shop_dir = write_shop(
        tmp_path, shop_users=[{"user_id": n} for n in range(1, 9)], shop_orders=orders
    )
    rows = sorted(collect_tuples(models.customer_segments(spark, shop_dir)))
    assert [row[:4] for row in rows] == query_customer_metrics(shop_dir)
    assert [row[4] for row in rows] == [1, 1, 1, 0, 0]


def test_segments_have_low_inertia_and_model_is_saved(spark, sample_dir, output_dir):
    rows = sorted(
        collect_tuples(
            models.customer_segments(spark, sample_dir, output_dir=output_dir)
        )
    )
    assert [row[:4] for row in rows] == query_customer_metrics(sample_dir)
    features = np.array(
        [
            (recency, np.log1p(frequency), np.log1p(float(monetary)))
            for _, recency, frequency, monetary, _ in rows
        ]
    )
    scaled_features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == segment].mean(0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
        )
        >= 0.98
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() < (
        scaled_features**2
    ).sum() / 3
    [(saved_means, saved_stddevs, saved_centroids)] = collect_tuples(
        Store(spark, output_dir).read(models.SEGMENT_MODEL_PATH)
    )
    assert np.allclose(
        [saved_means, saved_stddevs], [features.mean(0), features.std(0)]
    )
    assert np.allclose(saved_centroids, centroids, atol=0.05)
