"""Demand by state, city and region.

Demand is defined as active, paid orders with a matching customer, and revenue as their payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    lag,
    zeroifnull,
)

from freightlens.functions.arithmetic import (
    decimal_literal,
    percentage,
    rounded_mean,
    rounded_ratio,
    share_of_total,
    weighted_sum,
)
from freightlens.functions.bands import first_match
from freightlens.functions.geography import state_to_region
from freightlens.functions.orders import gross_amount
from freightlens.operators.frames import null_safe_join
from freightlens.operators.grain import get_active_paid_orders
from freightlens.operators.ordering import exact_quantiles
from freightlens.runtime import materialize


def _demand(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, *columns: str
) -> DataFrame:
    return get_active_paid_orders(
        orders, customers, payments, *columns
    ).withColumnsRenamed({"customer_state": "state", "customer_city": "city"})


def _revenue() -> Column:
    return weighted_sum("order_value", "copies")


def _mean_order_value() -> Column:
    return rounded_mean("order_value", 2, "copies")


def _market_measures() -> list[Column]:
    return [
        count("*").alias("total_orders"),
        count_distinct("customer_unique_id").alias("unique_customers"),
        _revenue().alias("total_revenue"),
        _mean_order_value().alias("avg_order_value"),
    ]


def state_revenue(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate orders, unique customers, revenue, and mean and exact median order value by state."""
    demand = materialize(
        _demand(orders, customers, payments).select(
            "state", "customer_unique_id", "order_value", "copies"
        )
    )
    medians = exact_quantiles(
        demand,
        ["state"],
        "order_value",
        {"median_order_value": 0.5},
        step=0.01,
        weight="copies",
    )
    return (
        null_safe_join(
            demand.groupBy("state").agg(*_market_measures()), medians, ["state"], "left"
        )
        .withColumn("median_order_value", F.round("median_order_value", 2))
        .withColumn("pct_of_total_revenue", share_of_total("total_revenue"))
        .orderBy(desc_nulls_first("total_revenue"), asc_nulls_last("state"))
    )


def state_monthly_growth(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return monthly orders, revenue and order growth per state.

    Growth is relative to the state's previous month with orders.
    """
    by_month = asc_nulls_last("order_month")
    previous_orders = lag("monthly_orders").over(
        Window.partitionBy("state").orderBy(by_month)
    )
    return (
        _demand(orders, customers, payments, "order_month")
        .groupBy("state", "order_month")
        .agg(count("*").alias("monthly_orders"), _revenue().alias("monthly_revenue"))
        .withColumn(
            "mom_growth_pct",
            percentage(col("monthly_orders") - previous_orders, previous_orders),
        )
        .orderBy(asc_nulls_last("state"), by_month)
    )


def _aggregate_supply_by_state(sellers: DataFrame, items: DataFrame) -> DataFrame:
    seller_states = sellers.select("seller_id", col("seller_state").alias("state"))
    sales = (
        items.groupBy("seller_id")
        .agg(F.sum(gross_amount()).alias("revenue"))
        .join(seller_states, "seller_id")
        .groupBy("state")
        .agg(
            count("*").alias("local_sellers"),
            F.sum("revenue").alias("local_supply_revenue"),
        )
    )
    order_counts = (
        items.join(seller_states, "seller_id")
        .groupBy("state")
        .agg(count_distinct("order_id").alias("locally_fulfilled_orders"))
    )
    return null_safe_join(sales, order_counts, ["state"])


def supply_demand_gap(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    sellers: DataFrame,
    items: DataFrame,
    import_ratio: float = 2,
    export_ratio: float = 0.5,
) -> DataFrame:
    """Compare each state's customer demand with its sellers' sales (any destination or status).

    A state with sellers but null demand or supply revenue is classified as balanced. The join is
    deliberately not null-safe: customers and sellers with a null state need not share a location,
    so each side gets its own row.
    """
    demand = (
        _demand(orders, customers, payments)
        .groupBy("state")
        .agg(count("*").alias("demand_orders"), _revenue().alias("demand_revenue"))
    )
    demand_revenue = col("demand_revenue")
    supply_revenue = col("local_supply_revenue")
    classification = first_match(
        [
            (col("local_sellers").isNull(), "No Local Supply"),
            (
                demand_revenue > supply_revenue * decimal_literal(import_ratio),
                "High Import Dependency",
            ),
            (
                demand_revenue < supply_revenue * decimal_literal(export_ratio),
                "Net Exporter",
            ),
        ],
        otherwise="Balanced",
    )
    measure_columns = (
        "demand_orders",
        "demand_revenue",
        "local_sellers",
        "locally_fulfilled_orders",
        "local_supply_revenue",
    )
    orders_per_seller = rounded_ratio(zeroifnull("demand_orders"), "local_sellers", 1)
    return (
        demand.join(_aggregate_supply_by_state(sellers, items), "state", "full")
        .select(
            "state",
            *(zeroifnull(column).alias(column) for column in measure_columns),
            orders_per_seller.alias("orders_per_local_seller"),
            classification.alias("supply_demand_classification"),
        )
        .orderBy(desc("demand_revenue"), asc_nulls_last("state"))
    )


def top_cities(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, top: int = 20
) -> DataFrame:
    """Return the cities with the most orders. City name spellings are not normalized."""
    return (
        _demand(orders, customers, payments)
        .groupBy("city", "state")
        .agg(*_market_measures())
        .orderBy(desc("total_orders"), asc_nulls_last("city"), asc_nulls_last("state"))
        .limit(top)
    )


def region_order_value(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order count, mean order value and revenue per state, sorted by region."""
    return (
        _demand(orders, customers, payments)
        .groupBy("state")
        .agg(
            count("*").alias("total_orders"),
            _mean_order_value().alias("avg_order_value"),
            _revenue().alias("total_revenue"),
        )
        .select(state_to_region(col("state")).alias("region"), "*")
        .orderBy("region", desc_nulls_first("total_revenue"), asc_nulls_last("state"))
    )
