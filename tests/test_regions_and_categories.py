"""Edge case tests for the regional and category reports."""

from datetime import date

from freightlens.operators import categories, delivery, marts, regions, timeseries
from freightlens.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from tests.builders import make_item, order, make_payment, collect_rows, table


def make_demand_tables(spark, *purchases):
    """Build orders, customers and payments DataFrames from ``(state, value)`` pairs."""
    ids = [str(n) for n in range(len(purchases))]
    customers = [
        {"customer_id": n, "customer_unique_id": "buyer", "customer_state": state}
        for n, (state, _) in zip(ids, purchases)
    ]
    return (
        table(spark, ORDERS, [order(n, customer=n) for n in ids]),
        table(spark, CUSTOMERS, customers),
        table(
            spark,
            PAYMENTS,
            [make_payment(n, value) for n, (_, value) in zip(ids, purchases)],
        ),
    )


def test_median_of_even_count_is_rounded_midpoint(spark):
    tables = make_demand_tables(
        spark, ("SP", 1.00), ("SP", 1.01), (None, 7), ("RJ", None)
    )
    report = regions.state_revenue(*tables)
    assert collect_rows(report, "state", "unique_customers", "median_order_value") == [
        ("RJ", 1, None),
        (None, 1, 7.0),
        ("SP", 1, 1.01),
    ]


def test_supply_demand_balanced_thresholds_are_inclusive(spark):
    demand = {"AA": 200, "BB": 200.01, "CC": 50, "DD": 49.99, "EE": 1, None: 1}
    seller_states = ["AA", "BB", "CC", "DD", "FF", None]
    sellers = [
        {"seller_id": str(state), "seller_state": state} for state in seller_states
    ]
    items = [
        make_item("any", n, str(state), price=100)
        for n, state in enumerate(seller_states)
    ]
    report = regions.supply_demand_gap(
        *make_demand_tables(spark, *demand.items()),
        table(spark, SELLERS, sellers),
        table(spark, ITEMS, items),
    )
    assert set(
        collect_rows(report, "state", "local_sellers", "supply_demand_classification")
    ) == {
        ("AA", 1, "Balanced"),
        ("BB", 1, "High Import Dependency"),
        ("CC", 1, "Balanced"),
        ("DD", 1, "Net Exporter"),
        ("EE", 0, "No Local Supply"),
        ("FF", 1, "Balanced"),
        (None, 0, "No Local Supply"),
        (None, 1, "Balanced"),
    }


def test_price_bands_include_lower_bound_and_assign_nulls_to_last_band(spark):
    prices = [-1, 49.99, 50, 199.99, 200, 500, None]
    items = table(
        spark,
        ITEMS,
        [make_item("o", n, product="p", price=p) for n, p in enumerate(prices)],
    )
    products = table(spark, PRODUCTS, [{"product_id": "p"}])
    report = categories.category_price_bands(items, products, table(spark, CATEGORIES))
    assert collect_rows(report, "price_band", "item_count", "avg_price") == [
        ("Budget (<R$50)", 2, 24.5),
        ("Mid-Range (R$50-200)", 2, 125.0),
        ("Premium (R$200-500)", 1, 200.0),
        ("Luxury (R$500+)", 2, 500.0),
    ]


def test_order_is_counted_in_each_item_weight_bucket(spark):
    weights = [15_000, 200, 199.99, None]
    products = [
        {"product_id": str(grams), "product_weight_g": grams} for grams in weights
    ]
    items = [make_item("o", n, product=str(grams)) for n, grams in enumerate(weights)]
    report = delivery.delay_by_weight(
        table(spark, ORDERS, [order("o", delivered="2017-01-01")]),
        table(spark, ITEMS, items),
        table(spark, PRODUCTS, products),
    )
    assert collect_rows(report, "weight_bucket", "order_count") == [
        ("Ultra Light (<200g)", 1),
        ("Light (200g-1kg)", 1),
        ("Very Heavy (15kg+)", 1),
    ]


def test_category_falls_back_to_untranslated_name_and_daily_totals_sum_categories(
    spark,
):
    names = ["mesa", "tabua", "lampada", None]
    products = [
        {"product_id": str(name), "product_category_name": name} for name in names
    ]
    translations = [
        dict(zip(CATEGORIES.columns, (name, "table"))) for name in names[:2]
    ]
    items = [
        make_item("o", n, product=str(name), price=1) for n, name in enumerate(names)
    ]
    daily_df = marts.category_daily(
        table(spark, ORDERS, [order("o", purchased="2017-01-01 23:59:59")]),
        table(spark, ITEMS, items),
        table(spark, PRODUCTS, products),
        table(spark, CATEGORIES, translations),
    )
    assert set(collect_rows(daily_df, "category", "daily_orders", "daily_revenue")) == {
        ("table", 1, 2.0),
        ("lampada", 1, 1.0),
        ("Uncategorized", 1, 1.0),
    }
    assert collect_rows(timeseries.daily_totals(daily_df)) == [
        (date(2017, 1, 1), 3, 4.0)
    ]
