"""Hand-calculated tests for lane, backlog, delivery promise, repeat buyer and inventory reports."""

from datetime import date

import pytest

from freightlens.functions.orders import CARRIER_HANDOFF_COL
from freightlens.operators import categories, delivery, facts, logistics, products
from freightlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from tests.builders import make_item, order, collect_rows, table
from tests.comparison import assert_same_rows

JANUARY = date(2018, 1, 1)


def table_from_tuples(spark, spec, *rows):
    return table(spark, spec, [dict(zip(spec.columns, row)) for row in rows])


@pytest.fixture
def customers(spark):
    return table_from_tuples(
        spark, CUSTOMERS, ("c1", "u1", "near", "", "SP"), ("c2", "u2", "far", "", "SP")
    )


@pytest.fixture
def sellers(spark):
    return table_from_tuples(
        spark, SELLERS, ("s1", "home", "", "RJ"), ("s2", "unmapped", "", "RJ")
    )


@pytest.fixture
def goods(spark):
    return table_from_tuples(
        spark, PRODUCTS, ("ball", "toys"), ("saw", "tools")
    ), table(spark, CATEGORIES)


@pytest.fixture
def orders(spark):
    """Return orders with 1, 2 and 4 day lead times; the last is two days late and duplicated."""
    rows = [
        order(
            "o1", "delivered", "2018-01-01", "2018-01-02", "2018-01-05", customer="c1"
        ),
        order(
            "o2", "delivered", "2018-01-04", "2018-01-06", "2018-01-06", customer="c1"
        ),
        order(
            "o3", "delivered", "2018-01-01", "2018-01-05", "2018-01-03", customer="c2"
        )
        | {CARRIER_HANDOFF_COL: "2018-01-03"},
    ]
    return table(spark, ORDERS, [*rows, rows[-1]])


@pytest.fixture
def items(spark):
    rows = [
        make_item("o1", 1, "s1", "ball", price=10, freight=1),
        make_item("o1", 2, "s1", "saw", price=20, freight=2),
        make_item("o2", 1, "s1", "ball", price=10, freight=5),
        make_item("o3", 1, "s1", "ball", price=10, freight=7),
        make_item("o3", 2, "s2", "ball", price=50, freight=9),
    ]
    return table(spark, ITEMS, [*rows, rows[0]])


def test_lane_performance_counts_each_order_once(orders, items, sellers, customers):
    report = logistics.shipping_lane_performance(orders, items, sellers, customers)
    assert_same_rows(collect_rows(report), [("RJ", "SP", 3, 1, 7 / 3, 2.0, 3.6)])


def test_shipments_are_grouped_by_distance_band(
    spark, orders, items, sellers, customers
):
    # One degree of latitude is 111 km. The third "far" point is an outlier the median ignores.
    points = [
        ("home", -20, -40),
        ("near", -22, -40),
        *[("far", -25, -40)] * 2,
        ("far", 0, 0),
    ]
    geolocation = table_from_tuples(spark, GEOLOCATION, *points)
    report = logistics.delay_by_distance(orders, items, sellers, customers, geolocation)
    assert collect_rows(report) == [
        (0, 2, 0, 1.5, 4.0),
        (500, 1, 1, 4.0, 7.0),
        (None, 1, 1, 4.0, 9.0),
    ]


def test_backlog_tracks_daily_open_order_counts(orders, customers):
    backlog_rows = sorted(collect_rows(logistics.open_order_backlog(orders, customers)))
    assert [(row[1].day, *row[2:]) for row in backlog_rows] == [
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (3, 1, 0, 0),
        (4, 2, 1, 1),
    ]


def test_rollup_subtotals_count_multi_category_order_once(
    orders, items, goods, customers
):
    report = facts.demand_rollup(orders, items, *goods, customers)
    assert report.count() == 12
    assert set(collect_rows(report.filter("rollup_level IN (0, 7)"))) == {
        (0, JANUARY, "SP", "toys", 3, 2, 80.0),
        (0, JANUARY, "SP", "tools", 1, 1, 20.0),
        (7, None, None, None, 3, 2, 100.0),
    }


@pytest.mark.parametrize(("target", "days"), [(95, 2), (60, 0), (30, -3)])
def test_promise_calibration_finds_minimum_offset_for_target(
    orders, customers, target, days
):
    report = delivery.promise_calibration(orders, customers, target)
    assert collect_rows(report) == [("SP", 3, 66.67, days)]


@pytest.mark.parametrize(("within_days", "returned"), [(3, 1), (2, 0)])
def test_repeat_rate_counts_only_purchases_within_window(
    orders, customers, within_days, returned
):
    report = delivery.repeat_rate_by_first_delivery(orders, customers, within_days)
    assert sorted(collect_rows(report)) == [
        (JANUARY, False, 1, returned, 100.0 * returned),
        (JANUARY, True, 1, 0, 0.0),
    ]


def test_uneven_shares_reduce_effective_seller_count(orders, items, goods):
    assert collect_rows(categories.seller_concentration(orders, items, *goods)) == [
        ("tools", 1, 1, "s1", 100.0, 1.0),
        ("toys", 4, 2, "s1", 75.0, 1.6),
    ]


def test_delivery_curve_censors_open_orders_at_as_of_date(orders, customers):
    # The as-of date is January 4, so o2 is censored at 0 days and o3 at 3 days.
    report = delivery.delivery_time_curve(orders, customers)
    assert sorted(row[2:] for row in collect_rows(report)) == [
        (0, 0, 1, 3, 0.0),
        (1, 1, 0, 2, 0.5),
        (3, 0, 1, 1, 0.5),
    ]


def test_abc_xyz_classification_at_exact_thresholds(spark):
    dates = {"dec": "2017-12-31", "jan": "2018-01-01"}
    orders = table(
        spark,
        ORDERS,
        [order(order_id, purchased=day) for order_id, day in dates.items()],
    )
    sales = [("dec", "top", 20)] * 3
    sales += [("jan", "top", 20), ("dec", "tied", 7.5), ("jan", "new", 7.5)]
    sales += [("jan", "last", 5), ("jan", "last", -9), ("jan", "unknown", 99)]
    items = table(
        spark,
        ITEMS,
        [
            make_item(order_id, n, None, *fields)
            for n, (order_id, *fields) in enumerate(sales)
        ],
    )
    products_df = table_from_tuples(
        spark, PRODUCTS, ("top",), ("tied",), ("new",), ("last",), ("unsold",)
    )
    assert set(collect_rows(products.classify_abc_xyz(orders, items, products_df))) == {
        ("top", 4, 80.0, 0.0, "A", 2, 0.5, "X"),
        ("tied", 1, 7.5, 0.8, "B", 2, 1.0, "Y"),
        ("new", 1, 7.5, 0.8, "B", 1, 0.0, "X"),
        ("last", 2, 5.0, 0.95, "C", 1, 0.0, "X"),
    }
