"""ABC/XYZ classification of products by revenue and demand variability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, month, sqrt, year

from freightlens.functions.arithmetic import decimal_literal, float_ratio
from freightlens.functions.bands import first_match
from freightlens.functions.orders import is_active, has_purchase_timestamp
from freightlens.operators.frames import with_group_stats
from freightlens.operators.grain import deduplicate_items, to_order_grain
from freightlens.operators.ordering import (
    VALUES_PER_BUCKET,
    with_exclusive_running_total,
)
from freightlens.runtime import materialize

# Exclusive upper bounds on the revenue share of higher-revenue products. The rest is class C.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
# Inclusive upper bounds on the coefficient of variation of monthly units. The rest is class Z.
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1}


def classify_abc_xyz(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Assign each sold product an ABC class by revenue and an XYZ class by demand variability.

    ``share_before`` is the revenue share of products with strictly higher revenue, so ties get
    the same class. ``demand_variation`` is the coefficient of variation of monthly units, from the
    product's first month to the last month with any sale. Duplicate rows are counted once.
    """
    product_sales = materialize(_compute_monthly_moments(orders, items, products))
    revenue = col("revenue")
    units = col("units").cast("decimal(15,0)")
    cumulative_revenue = with_exclusive_running_total(
        product_sales.groupBy("revenue").agg(F.sum("revenue").alias("earned")),
        keys=(),
        zone=floor(-100 * revenue / VALUES_PER_BUCKET),
        order=-revenue,
        amount=col("earned"),
    )
    revenue_before = col("total_before")
    total_revenue = col("total_revenue")
    months = col("last_month") - col("first_month") + 1
    # Scale the variance by the squared number of months so that it is an integer.
    scaled_variance = (months * col("squared_units") - units * units).cast(
        "decimal(33,0)"
    )
    abc_rules = [
        (revenue_before < total_revenue * decimal_literal(share), name)
        for name, share in ABC_THRESHOLDS.items()
    ]
    xyz_rules = [
        (scaled_variance <= units * units * decimal_literal(threshold**2), name)
        for name, threshold in XYZ_THRESHOLDS.items()
    ]
    return (
        with_group_stats(
            product_sales,
            (),
            total_revenue=F.sum("revenue"),
            last_month=F.max("latest_month"),
        )
        .join(materialize(cumulative_revenue), "revenue")
        .select(
            *("product_id", "units", "revenue"),
            float_ratio(revenue_before, total_revenue).alias("share_before"),
            first_match(abc_rules, otherwise="C").alias("value_class"),
            months.alias("months"),
            (sqrt(scaled_variance) / col("units")).alias("demand_variation"),
            first_match(xyz_rules, otherwise="Z").alias("steadiness_class"),
        )
    )


def _compute_monthly_moments(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum monthly units, squared units and revenue for each sold product found in ``products``.

    Months without sales contribute nothing to the sums, so they need no zero-filled rows.
    """
    month_index = 12 * year("order_month") + month("order_month")
    units = col("units").cast("decimal(12,0)")
    return (
        deduplicate_items(items, "product_id", "price")
        .join(
            to_order_grain(
                orders.filter(is_active() & has_purchase_timestamp()), "order_month"
            ),
            "order_id",
        )
        .groupBy("product_id", month_index.alias("month"))
        .agg(
            count("*").alias("units"),
            F.sum(greatest("price", decimal_literal(0))).alias("revenue"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum(units * units).alias("squared_units"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.min("month").alias("first_month"),
            F.max("month").alias("latest_month"),
        )
        .join(products, "product_id", "left_semi")
    )
