"""Daily time series in long format: one row per series and ``order_date``.

A series is identified by its ``keys``; without keys, all rows form a single series. Inputs are
already aggregated to daily grain, so series size is bounded by the date range regardless of sales
volume. All steps partition by the keys alone, so chained steps share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    lag,
    lead,
    min_by,
    month,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    weekday,
    weekofyear,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import float_ratio, ratio_half_even
from freightlens.functions.orders import is_weekend

DATE_COLUMN = "order_date"


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(DATE_COLUMN)


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the whole series, ordered so floating-point sums are deterministic."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def repartition_by_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition series across all shuffle partitions before model fitting.

    Series are small but expensive to fit. Based on size alone, Spark would coalesce them into a
    few tasks.
    """
    num_partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(num_partitions, *keys) if keys else daily


def daily_totals(daily: DataFrame) -> DataFrame:
    """Sum all series per day and fill date gaps. An order in two series is counted twice."""
    value_columns = ["daily_orders", "daily_revenue"]
    totals = daily.groupBy(DATE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    return densify_series(totals, (), value_columns)


def densify_series(
    daily: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Fill missing days and null values with 0 between each series' first and last date."""
    day_before_next = date_sub(lead(DATE_COLUMN).over(date_ordered_window(keys)), 1)
    exploded = daily.withColumn("until", coalesce(day_before_next, DATE_COLUMN)).select(
        *keys,
        posexplode(sequence(DATE_COLUMN, "until")).alias("days_since_row", DATE_COLUMN),
        *value_columns,
    )
    is_observed = col("days_since_row") == 0
    return exploded.select(
        *keys,
        DATE_COLUMN,
        *(
            zeroifnull(when(is_observed, col(name))).alias(name)
            for name in value_columns
        ),
    )


def compute_series_spans(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' ``last_date`` and ``history_days``, including days without a row."""
    return daily.groupBy(*keys).agg(
        F.max(DATE_COLUMN).alias("last_date"),
        (datediff(F.max(DATE_COLUMN), F.min(DATE_COLUMN)) + 1).alias("history_days"),
    )


def eligible_series(dense: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Filter dense series to those with at least ``min_days`` days."""
    return filter_series_by_size(dense, keys, count("*"), min_days)


def filter_series_by_size(
    daily: DataFrame, keys: Sequence[str], size_expr: Column, min_size: int
) -> DataFrame:
    """Keep the series for which the aggregate ``size_expr`` is at least ``min_size``."""
    with_size = daily.withColumn(
        "series_size", size_expr.over(full_series_window(keys))
    )
    return with_size.filter(col("series_size") >= min_size).drop("series_size")


def future_calendar(series: DataFrame, horizon_days: int) -> DataFrame:
    """Explode each row into one row per day for the ``horizon_days`` after its ``last_date``."""
    if horizon_days < 1:
        raise ValueError("The horizon must be at least one day")
    future_dates = sequence(
        date_add("last_date", 1), date_add("last_date", horizon_days)
    )
    return series.withColumn(DATE_COLUMN, explode(future_dates))


def holiday_features(days: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """Add the ``holiday`` that affects each day and the ``holiday_offset`` in days since it.

    Where holiday windows overlap, the nearest holiday is used.
    """
    offset = col("holiday_offset")
    nearest_holiday = min_by(
        struct("holiday", offset), struct(F.abs(offset), "holiday", offset)
    )
    holidays_by_date = (
        holiday_calendar.withColumn(
            "holiday_offset", explode(sequence("lower_window", "upper_window"))
        )
        .groupBy(date_add("ds", offset.cast("int")).alias(DATE_COLUMN))
        .agg(nearest_holiday.alias("nearest"))
        .select(DATE_COLUMN, "nearest.*")
    )
    return days.join(holidays_by_date, DATE_COLUMN, "left").select(
        *days.columns, "holiday", "holiday_offset"
    )


@dataclass(frozen=True)
class Seasonality:
    """A seasonal component, modeled as a Fourier series of order ``harmonics``."""

    name: str
    period_days: float
    harmonics: int

    @property
    def terms(self) -> dict[str, tuple[str, int]]:
        """Mapping from feature column name to its trigonometric function and harmonic."""
        return {
            f"{self.name}_{trig_fn}_{harmonic}": (trig_fn, harmonic)
            for harmonic in range(1, self.harmonics + 1)
            for trig_fn in ("sin", "cos")
        }

    def features(self) -> dict[str, Column]:
        angle = f"2 * pi() * pmod(unix_date({DATE_COLUMN}), {self.period_days}D) / {self.period_days}D"
        return {
            name: expr(f"{trig_fn}({n} * {angle})")
            for name, (trig_fn, n) in self.terms.items()
        }

    def effect(self, coefficients_col: str) -> Column:
        """Return the dot product of the Fourier features and an array column of coefficients."""
        weighted_terms = (
            f"{name} * {coefficients_col}[{index}]"
            for index, name in enumerate(self.terms)
        )
        return expr(" + ".join(weighted_terms))


WEEKLY_SEASONALITY = Seasonality("weekly", 7, harmonics=3)
YEARLY_SEASONALITY = Seasonality("yearly", 365.25, harmonics=10)


def seasonality_features(days: DataFrame) -> DataFrame:
    """Add the weekly and yearly Fourier terms for each day."""
    return days.withColumns(
        WEEKLY_SEASONALITY.features() | YEARLY_SEASONALITY.features()
    )


def calendar_features(days: DataFrame) -> DataFrame:
    """Add date-part features. Weeks are ISO weeks, and Monday is day 0."""
    return days.withColumns(
        {
            "day_of_week": weekday(DATE_COLUMN),
            "is_weekend": is_weekend(DATE_COLUMN).cast("int"),
            "month": month(DATE_COLUMN),
            "day_of_month": dayofmonth(DATE_COLUMN),
            "week_of_year": weekofyear(DATE_COLUMN),
        }
    )


def _trailing_window(keys: Sequence[str], days: int) -> WindowSpec:
    return date_ordered_window(keys).rowsBetween(1 - days, Window.currentRow)


def rolling_total(keys: Sequence[str], days: int) -> tuple[Column, Column]:
    """Return the order sum and day count over the last ``days`` days, including the current day."""
    window = _trailing_window(keys, days)
    return F.sum("daily_orders").over(window), count("*").over(window)


def rolling_features(dense: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add trailing means and the trailing sample standard deviation of ``daily_orders``."""
    rolling_std = stddev_samp("daily_orders").over(_trailing_window(keys, 7))
    return dense.withColumns(
        {
            "rolling_7d_avg": float_ratio(*rolling_total(keys, 7)),
            "rolling_30d_avg": float_ratio(*rolling_total(keys, 30)),
            "rolling_7d_std": zeroifnull(rolling_std),
        }
    )


def lag_features(dense: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add 1-day and 7-day lags of ``daily_orders``, defaulting to 0 before the series starts."""
    return dense.withColumns(
        {
            f"lag_{n}d": lag("daily_orders", n, 0).over(date_ordered_window(keys))
            for n in (1, 7)
        }
    )


def deviation_features(dense: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add relative deviation from the 7-day order mean, and revenue per order; 0 if undefined."""
    week_orders, week_days = rolling_total(keys, 7)
    deviation_numerator = col("daily_orders") * week_days - week_orders
    return dense.withColumns(
        {
            "deviation_from_7d": zeroifnull(
                float_ratio(deviation_numerator, week_orders)
            ),
            "avg_order_value": zeroifnull(float_ratio("daily_revenue", "daily_orders")),
            "deviation_pct": zeroifnull(
                ratio_half_even(deviation_numerator * 100, week_orders, 1)
            ),
        }
    )


def demand_features(dense: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add all calendar, rolling, lag and deviation features to dense (gap-free) series."""
    return (
        dense.transform(calendar_features)
        .transform(rolling_features, keys)
        .transform(lag_features, keys)
        .transform(deviation_features, keys)
    )
