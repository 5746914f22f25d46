"""Test rounding, ranks, quantiles and outlier bounds against exact arithmetic in Python."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from freightlens.functions.arithmetic import ratio_half_even, rounded_ratio
from freightlens.operators.ordering import exact_quantiles, with_rank
from freightlens.operators.outliers import price_outliers, price_outliers_iterated
from freightlens.sources.schemas import CATEGORIES, ITEMS, PRODUCTS
from tests.builders import make_item, collect_rows, table
from tests.comparison import assert_same_rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
fractions = st.tuples(st.integers(-(10**12), 10**12), st.integers(-2_000, 2_000))


@few_examples
@given(st.lists(fractions, min_size=50, max_size=100))
@example(
    [(201, 200), (-201, 200), (203, 200), (1, -8), (1, 0), (10**12 - 1, 2 * 10**14)]
)
def test_ratio_rounding_matches_exact_fractions(spark, pairs):
    n, d = col("n"), col("d")
    ratios = spark.createDataFrame(pairs, "n long, d long").select(
        n, d, rounded_ratio(n, d, 2), ratio_half_even(n, d, 2)
    )
    for numerator, denominator, half_up, half_even in ratios.collect():
        if denominator == 0:
            assert half_up is None and half_even is None
            continue
        hundredths = Fraction(100 * numerator, denominator)
        rounded_magnitude = math.floor(abs(hundredths) + Fraction(1, 2))
        assert half_up * 100 == math.copysign(rounded_magnitude, hundredths)
        assert half_even == round(hundredths) / 100


def test_quantiles_match_numpy_across_buckets_weights_and_null_keys(spark):
    rng = random.Random(1)
    rows = [("empty", None, 1), ("single", Decimal("-0.01"), 1)]
    for key, spread in (("dense", 30), ("sparse", 10**8), (None, 20_000)):
        cents = [rng.randint(-spread, spread) for _ in range(300)]
        rows += [(key, Decimal(value) / 100, rng.randint(1, 4)) for value in cents]
    quantiles = {"least": 0, "third": 0.333, "median": 0.5, "p90": 0.9, "greatest": 1}
    df = spark.createDataFrame(rows, "key string, value decimal(10,2), weight long")

    groups = defaultdict(list)
    for key, value, weight in rows[1:]:
        groups[key] += [float(value)] * weight
    assert_same_rows(
        collect_rows(exact_quantiles(df, ["key"], "value", quantiles, 0.01, "weight")),
        [
            (key, *np.quantile(group, list(quantiles.values())))
            for key, group in groups.items()
        ],
    )


def test_ranks_match_rank_window_function(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", None]), rng.choice([None, *range(20)])) for _ in range(200)
    ]
    scores = spark.createDataFrame(rows, "league string, score int").selectExpr(
        "*",
        "rank() OVER (PARTITION BY league ORDER BY score DESC NULLS FIRST) AS expected",
    )
    ranked = with_rank(scores, "score", "place", ["league"]).collect()
    assert len(ranked) == 200 and all(row.place == row.expected for row in ranked)


def make_priced_items(spark, prices_by_product):
    rows = [
        make_item(product, position, product=product, price=price)
        for product, prices in prices_by_product.items()
        for position, price in enumerate(prices)
    ]
    return table(spark, ITEMS, rows)


# With mean 100 and sample standard deviation 10, 70 and 130 fall exactly on the 3-sigma bounds.
BOUNDARY_PRICES = [70, *[100] * 17, 130]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        (BOUNDARY_PRICES, (0, None, None)),
        ([*BOUNDARY_PRICES, 0, -3, -3, None], (3, -3.0, 0.0)),
        ([5, -1000], (0, None, None)),
        ([5, 5, 0], (1, 0.0, 0.0)),
    ],
)
def test_outliers_are_strictly_outside_bounds_computed_from_positive_prices(
    spark, prices, expected
):
    assert collect_rows(price_outliers(make_priced_items(spark, {"p": prices}))) == [
        expected
    ]


def brute_force_trim_outliers(prices):
    remaining = positive_prices = [
        Fraction(str(price)) for price in prices if price and price > 0
    ]
    iterations = 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / max(
            len(remaining) - 1, 1
        )
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            price_range = float(min(remaining)), float(max(remaining))
            return (
                len(positive_prices),
                len(positive_prices) - len(remaining),
                iterations,
                float(mean),
                *price_range,
            )
        remaining, iterations = inliers, iterations + 1


def test_iterative_outlier_trimming_matches_brute_force(spark):
    rng = random.Random(3)
    prices = {
        "skewed": [round(rng.lognormvariate(4, 0.6), 2) for _ in range(200)]
        + [99_999_999.99],
        "masked": [10] * 30 + [11, 500, 90_000, 0, -4, None],
        "edge": BOUNDARY_PRICES,
        "single": [12.34],
    }
    products = [{"product_id": name, "product_category_name": name} for name in prices]
    report = price_outliers_iterated(
        make_priced_items(spark, prices),
        table(spark, PRODUCTS, products),
        table(spark, CATEGORIES),
    )
    expected = [
        (name, *brute_force_trim_outliers(values)) for name, values in prices.items()
    ]
    assert_same_rows(collect_rows(report), expected)
