"""Report column semantics, checked against hand-calculated results for five orders."""

from datetime import date

import pytest

from freightlens.operators import dashboards, delivery, facts, fulfillment, marts
from freightlens.operators.grain import get_latest_reviews
from freightlens.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS
from tests.builders import order, make_payment, review, collect_rows, table

JANUARY = date(2017, 1, 1)
MARCH = date(2017, 3, 1)


@pytest.fixture
def orders(spark):
    rows = [
        order("o1", "delivered", "2017-01-02 12:00", "2017-01-05 12:00", "2017-01-10"),
        order("o2", "delivered", "2017-01-07 00:00", "2017-01-10 18:00", "2017-01-10"),
        order("o3", "delivered", "2017-01-10 00:00", "2017-01-24 00:00", "2017-01-20"),
        order("o4", "canceled", "2017-01-11 00:00", "2017-01-13 00:00", "2017-01-20"),
        order("o5", "delivered", "2017-03-01 00:00", None, "2017-03-10"),
    ]
    return table(spark, ORDERS, [row | {"customer_id": "c"} for row in rows])


@pytest.fixture
def payments(spark):
    amounts = [
        ("o1", 60, 1),
        ("o1", 40, 2),
        ("o2", 50, 1),
        ("o3", 200, 1),
        ("o4", 30, 1),
    ]
    return table(spark, PAYMENTS, [make_payment(*row) for row in amounts])


@pytest.fixture
def reviews(spark):
    rows = [
        review("o1", 5, "b", answered="2017-01-06"),
        review("o1", 3, "a", answered="2017-01-08"),
        review("o2", 4),
        review("o4", 1),
    ]
    return table(spark, REVIEWS, rows)


def test_days_early_uses_midnight_and_on_time_rate_excludes_null_delivery_dates(orders):
    assert collect_rows(fulfillment.fulfillment_kpis(orders)) == [
        (4, 2, 66.67, 6.9, None, -0.1)
    ]


def test_monthly_rate_includes_canceled_deliveries_and_mom_change_skips_empty_months(
    orders,
):
    assert collect_rows(fulfillment.monthly_fulfillment(orders)) == [
        (JANUARY, 4, 3, 3, 100.0, 5.7, None),
        (MARCH, 1, 1, 0, 0.0, None, -3),
    ]


def test_lead_times_are_bucketed_unrounded_and_sorted_by_bucket(orders):
    assert collect_rows(fulfillment.lead_time_distribution(orders)) == [
        ("0-3 days", 1, 33.33),
        ("4-7 days", 1, 33.33),
        ("8-14 days", 1, 33.33),
    ]


def test_lead_time_bucket_boundaries(spark):
    delivery_dates = [
        "2017-09-30",
        "2017-10-04",
        "2017-10-04 00:00:01",
        "2017-10-31",
        "2017-11-01",
    ]
    rows = [order(day, purchased="2017-10-01", delivered=day) for day in delivery_dates]
    rows.append(order("undated", delivered="2017-10-02"))
    report_df = fulfillment.lead_time_distribution(table(spark, ORDERS, rows))
    assert collect_rows(report_df, "lead_time_bucket", "order_count") == [
        ("0-3 days", 2),
        ("4-7 days", 1),
        ("22-30 days", 1),
        ("30+ days", 2),
    ]


def test_statuses_are_sorted_in_funnel_order_with_unknown_last(spark):
    statuses = [None, "on_hold", "canceled", "delivered", "created", "shipped"]
    rows = [order(str(n), status) for n, status in enumerate(statuses)]
    funnel_df = fulfillment.status_funnel(table(spark, ORDERS, rows))
    actual_statuses = [row.order_status for row in funnel_df.collect()]
    assert actual_statuses == [
        "created",
        "shipped",
        "delivered",
        "canceled",
        "on_hold",
        None,
    ]


def test_avg_days_late_uses_late_orders_overall_but_all_orders_by_state(spark, orders):
    assert collect_rows(delivery.delivery_performance(orders)) == [
        (3, 2, 1, 33.33, 4.0, 2.5)
    ]
    customers_df = table(
        spark, CUSTOMERS, [{"customer_id": "c", "customer_state": "SP"}]
    )
    assert collect_rows(delivery.delay_by_state(orders, customers_df)) == [
        ("SP", 3, 6.9, 33.33, 1.3)
    ]


def test_exec_kpis_counts_revenue_once_per_review(orders, payments, reviews):
    assert collect_rows(marts.exec_kpis(orders, payments, reviews)) == [
        (JANUARY, 4, 3, 1, 75.0, 100.0, 5.2, 480.0, 96.0, 3.25, 1)
    ]


def test_revenue_matches_payments_after_deduplicating_reviews(
    orders, payments, reviews
):
    mart_df = marts.exec_kpis(orders, payments, get_latest_reviews(reviews))
    assert collect_rows(mart_df, "total_revenue", "avg_review_score") == [(380.0, 2.67)]


def test_duplicate_rows_only_affect_revenue_overstatement(orders, payments, reviews):
    (baseline_kpis,) = collect_rows(
        facts.exec_kpis_per_order(orders, payments, reviews)
    )
    duplicated_dfs = [df.union(df) for df in (orders, payments, reviews)]
    (kpis_with_duplicates,) = collect_rows(facts.exec_kpis_per_order(*duplicated_dfs))
    assert baseline_kpis == (JANUARY, 4, 380.0, 95.0, 3.0, 5.6875, 100.0)
    assert kpis_with_duplicates == (*baseline_kpis[:-1], 8 * 280 + 4 * 200 - 380.0)


def test_skewed_order_is_weighted_to_avoid_join_fanout(spark):
    # A naive join of these tables would produce ten billion rows.
    def replicate_row(spec, row):
        return table(spark, spec, [row]).selectExpr(
            "*", "explode(sequence(1, 100000)) AS copy"
        )

    mart_df = marts.exec_kpis(
        replicate_row(ORDERS, order("o", purchased="2017-01-02")),
        replicate_row(PAYMENTS, make_payment("o", 0.01)),
        replicate_row(REVIEWS, review("o", 4)),
    )
    assert collect_rows(
        mart_df, "total_orders", "total_revenue", "avg_order_value"
    ) == [(1, 1e13, 1000.0)]


def test_health_grade_lower_bounds_are_inclusive(spark):
    rates = [90.0, 89.99, 75.0, 74.99, None]
    mart_df = spark.createDataFrame(
        [(date(2017, n + 1, 1), rate, 1.0) for n, rate in enumerate(rates)],
        "order_month date, on_time_delivery_rate_pct double, avg_lead_time_days double",
    )
    grades = [row.health for row in dashboards.on_time_health(mart_df).collect()]
    assert grades == ["On Track", "At Risk", "At Risk", "Critical", "Critical"]
