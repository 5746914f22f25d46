"""The composite seller score: on-time rate, reviews and revenue, each on a scale of 0 to 100."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from freightlens.functions.arithmetic import decimal_literal, percentage, rounded_ratio
from freightlens.functions.bands import Bands
from freightlens.operators.frames import with_group_stats
from freightlens.operators.ordering import with_rank
from freightlens.runtime import materialize

MIN_SCORED_ORDERS = 5
HIGH_VOLUME_ORDERS = 200

# Seller volume tiers, defined by minimum order count.
VOLUME_TIERS = Bands(
    {"High Volume": HIGH_VOLUME_ORDERS, "Mid Volume": 50},
    rest="Low Volume",
    fits=operator.ge,
)


@dataclass(frozen=True)
class ScoringConfig:
    """Score component weights and the minimum order count for a seller to be scored."""

    on_time: float = 0.40
    reviews: float = 0.30
    revenue: float = 0.30
    min_orders: int = MIN_SCORED_ORDERS


DEFAULT_SCORING_CONFIG = ScoringConfig()


def get_eligible_sellers(
    metrics: DataFrame, scoring: ScoringConfig, keys: Sequence[str] = ()
) -> DataFrame:
    """Filter to sellers with enough orders and add the revenue minimum and range per ``keys`` group.

    The filtered rows are materialized because scaling and ranking read them several times.
    """
    eligible_sellers = materialize(
        metrics.filter(col("total_orders") >= scoring.min_orders)
    )
    return with_group_stats(
        eligible_sellers,
        keys,
        least_revenue=F.min("total_revenue"),
        revenue_range=F.max("total_revenue") - F.min("total_revenue"),
    )


def review_points() -> Column:
    """Rescale the mean review score from 1-5 to 0-100. A seller without reviews gets -25."""
    return (zeroifnull("avg_review_score") - 1) * 25


def revenue_points() -> Column:
    """Min-max scale revenue to 0-100. The result is null if the revenue range is zero."""
    return percentage(col("total_revenue") - col("least_revenue"), "revenue_range")


def _service_points(scoring: ScoringConfig) -> Column:
    on_time_points = zeroifnull("on_time_rate_pct")
    return (
        decimal_literal(scoring.on_time) * on_time_points
        + decimal_literal(scoring.reviews) * review_points()
    )


def score_from_rounded_components(scoring: ScoringConfig) -> Column:
    """Compute the score from rounded revenue points, so it matches the reported components."""
    return F.round(
        _service_points(scoring) + decimal_literal(scoring.revenue) * revenue_points(),
        2,
    )


def composite_score(scoring: ScoringConfig) -> Column:
    """Compute the score from unrounded revenue points, using a common denominator to stay exact."""
    revenue_above_min = col("total_revenue") - col("least_revenue")
    service_numerator = _service_points(scoring) * col("revenue_range")
    return rounded_ratio(
        service_numerator + decimal_literal(scoring.revenue) * 100 * revenue_above_min,
        "revenue_range",
        2,
    )


def with_tier_and_rank(
    scored_sellers: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``volume_tier`` and ``performance_rank`` to sellers that have a ``composite_score``."""
    tiered_sellers = scored_sellers.drop("least_revenue", "revenue_range").withColumn(
        "volume_tier", VOLUME_TIERS.label(col("total_orders"))
    )
    return with_rank(tiered_sellers, "composite_score", "performance_rank", keys)
