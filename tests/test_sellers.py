"""Edge cases for seller scores, tiers and ranks."""

from freightlens.operators import dashboards, marts, sellers
from freightlens.operators.scoring import ScoringConfig
from freightlens.sources.schemas import ITEMS, ORDERS, REVIEWS, SELLERS
from tests.builders import make_item, order, review, collect_rows, table


def shop(spark, **records):
    """Build the sellers, items, orders and reviews DataFrames.

    Each keyword argument is ``seller_id=(order_count, price, on_time, review_score)``.
    """
    items, orders, reviews = [], [], []
    for seller_id, (order_count, price, on_time, review_score) in records.items():
        for order_id in (f"{seller_id}-{n}" for n in range(order_count)):
            items.append(make_item(order_id, seller=seller_id, price=price))
            estimated_delivery = "2017-01-10" if on_time else "2017-01-02"
            status = "shipped" if on_time is None else "delivered"
            orders.append(
                order(order_id, status, "2017-01-01", "2017-01-05", estimated_delivery)
            )
            if review_score:
                reviews.append(review(order_id, review_score))
    return (
        table(spark, SELLERS, [{"seller_id": seller_id} for seller_id in records]),
        table(spark, ITEMS, items),
        table(spark, ORDERS, orders),
        table(spark, REVIEWS, reviews),
    )


def test_volume_tier_boundaries_and_min_orders_filter(spark):
    tables = shop(spark, **{f"s{n}": (n, 1, True, 5) for n in (4, 5, 49, 50, 199, 200)})
    assert collect_rows(
        sellers.seller_scorecard(*tables), "total_orders", "volume_tier"
    ) == [
        (200, "High Volume"),
        (199, "Mid Volume"),
        (50, "Mid Volume"),
        (49, "Low Volume"),
        (5, "Low Volume"),
    ]


def test_ties_share_rank_and_null_score_ranks_first(spark):
    tables = shop(
        spark,
        best=(5, 30, True, 5),
        twin_a=(5, 20, True, 3),
        twin_b=(5, 20, True, 3),
        unproven=(5, 10, None, None),
        unpriced=(5, None, True, 5),
    )
    columns = (
        "seller_id",
        "review_score_normalized",
        "composite_score",
        "performance_rank",
    )
    assert collect_rows(sellers.seller_scorecard(*tables), *columns) == [
        ("unpriced", 100.0, None, 1),
        ("best", 100.0, 100.0, 2),
        ("twin_a", 50.0, 70.0, 3),
        ("twin_b", 50.0, 70.0, 3),
        ("unproven", -25.0, -7.5, 5),
    ]
    unproven_df = marts.seller_scorecard(*tables).filter("seller_id = 'unproven'")
    assert collect_rows(
        unproven_df, "on_time_rate_pct", "avg_review_score", "composite_score"
    ) == [(None, None, -7.5)]


def test_scores_are_null_when_all_revenues_are_equal(spark):
    tables = shop(spark, a=(5, 10, True, 5), b=(10, 5, False, 1))
    scorecard_df = sellers.seller_scorecard(*tables)
    assert collect_rows(scorecard_df, "composite_score", "performance_rank") == [
        (None, 1),
        (None, 1),
    ]


def test_only_scorecard_rounds_revenue_score_before_weighting(spark):
    # A revenue score of 0.049 contributes 0.0147, or 0.015 if first rounded to 0.05.
    tables = shop(
        spark, low=(5, 0, True, 5), mid=(5, 0.49, True, 5), top=(5, 1000, True, 5)
    )
    assert collect_rows(sellers.seller_scorecard(*tables), "composite_score")[1] == (
        70.02,
    )
    assert collect_rows(sellers.top_sellers(*tables), "composite_score")[1] == (70.01,)


def test_primary_issue_precedence_is_delivery_then_reviews_then_revenue(spark):
    tables = shop(
        spark, slow=(5, 10, False, 1), rude=(5, 10, True, 2), small=(5, 9, True, 3)
    )
    assert dict(
        collect_rows(sellers.bottom_sellers(*tables), "seller_id", "primary_issue")
    ) == {
        "slow": "Poor Delivery",
        "rude": "Poor Reviews",
        "small": "Low Revenue",
    }


def test_weights_and_min_orders_are_configurable(spark):
    tables = shop(spark, liked=(1, 1, False, 5), large=(9, 99, True, 2))
    scoring = ScoringConfig(on_time=0, reviews=1, revenue=0, min_orders=1)
    top_sellers_df = sellers.top_sellers(*tables, top=1, scoring=scoring)
    assert collect_rows(top_sellers_df, "seller_id", "composite_score") == [
        ("liked", 100.0)
    ]


def test_quadrants_classify_median_as_high_and_null_as_low(spark):
    tables = shop(
        spark,
        a=(5, 1, True, 4),
        b=(5, 2, False, 5),
        c=(5, 3, True, 1),
        d=(5, 4, None, None),
    )
    quadrants_df = dashboards.seller_quadrants(marts.seller_scorecard(*tables))
    assert dict(collect_rows(quadrants_df, "seller_id", "quadrant")) == {
        "a": "Stars",
        "b": "Review Leaders",
        "c": "Delivery Champions",
        "d": "Needs Improvement",
    }
