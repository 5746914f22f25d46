"""Daily demand forecasts for any number of series, with one model per series.

Spark densifies the series and builds their features, fits each series in a single task to get a
row of coefficients, and evaluates those rows for any date. The job scales with the number of
series; a task holds only one series at a time. Results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    try_element_at,
    weekday,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightlens.functions.calendars import holiday_calendar
from freightlens.models.curve_fit import MODEL_COLUMNS, fit_series
from freightlens.operators.frames import null_safe_join
from freightlens.operators.timeseries import (
    DATE_COLUMN,
    WEEKLY_SEASONALITY,
    YEARLY_SEASONALITY,
    densify_series,
    eligible_series,
    future_calendar,
    holiday_features,
    seasonality_features,
    compute_series_spans,
    repartition_by_series,
    full_series_window,
)
from freightlens.runtime import materialize

TOP_CATEGORIES = 5
BOUNDED_COLUMNS = ("forecast", "lower_bound", "upper_bound")


@dataclass(frozen=True)
class ForecastSettings:
    horizon_days: int = 90
    #: Minimum history required to forecast a series, including days without sales.
    min_history_days: int = 180
    interval_width: float = 0.80
    #: Prior scale of slope changes; larger values make the trend more flexible.
    changepoint_prior_scale: float = 0.1
    #: Prior scale of weekly seasonality, as a fraction of the trend. Only constrains sparse series.
    weekly_prior_scale: float = 0.5
    #: Prior scale of the first yearly harmonic; higher harmonics get smaller scales. With under
    #: two years of history, a wide prior leaves yearly seasonality and trend poorly identified.
    yearly_prior_scale: float = 0.05
    #: Optional override for ``calendars.holiday_calendar``, with the same schema.
    holidays: DataFrame | None = None


DEFAULT_SETTINGS = ForecastSettings()


def top_demand_categories(
    category_daily: DataFrame, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the categories with the most orders, and their ``total_orders``."""
    return (
        category_daily.groupBy("category")
        .agg(F.sum("daily_orders").alias("total_orders"))
        .orderBy(desc("total_orders"), "category")
        .limit(top)
    )


def top_category_series(
    category_daily: DataFrame, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Filter daily rows to the categories with the most orders."""
    daily = materialize(category_daily.select("category", DATE_COLUMN, "daily_orders"))
    return daily.join(top_demand_categories(daily, top), "category", "left_semi")


def short_series(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the series that are too short to forecast, with their ``history_days``."""
    return compute_series_spans(daily, keys).where(
        col("history_days") < settings.min_history_days
    )


def series_history(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return gap-filled daily ``actual_orders`` for the series with enough history."""
    orders = daily.select(
        *keys, DATE_COLUMN, col("daily_orders").alias("actual_orders")
    )
    dense = densify_series(repartition_by_series(orders, keys), keys, ["actual_orders"])
    return eligible_series(dense, keys, settings.min_history_days)


def _with_holidays(days: DataFrame, settings: ForecastSettings) -> DataFrame:
    if settings.holidays is None:
        return holiday_features(days, holiday_calendar(days.sparkSession))
    return holiday_features(days, settings.holidays)


def _with_features(days: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Add the features shared by fitting and prediction, with one term per holiday and offset."""
    holiday_term = concat("holiday", lit("@"), col("holiday_offset").cast("string"))
    return seasonality_features(_with_holidays(days, settings)).withColumn(
        "holiday_term", holiday_term
    )


def forecast_inputs(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model inputs: each eligible series' history and horizon, with holiday features."""
    is_last_day = col(DATE_COLUMN) == F.max(DATE_COLUMN).over(full_series_window(keys))
    is_forecast = col("days_ahead") > 0
    days = (
        series_history(daily, keys, settings)
        .withColumn("reach", when(is_last_day, settings.horizon_days).otherwise(0))
        .withColumn("days_ahead", explode(sequence(lit(0), "reach")))
        .select(
            *keys,
            date_add(DATE_COLUMN, "days_ahead").alias(DATE_COLUMN),
            when(~is_forecast, col("actual_orders")).alias("actual_orders"),
            is_forecast.alias("is_forecast"),
        )
    )
    return _with_holidays(days, settings)


def fit_models(
    history: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each gap-free series and return one row of coefficients per series, ready to store."""
    weekly_scales = dict.fromkeys(WEEKLY_SEASONALITY.terms, settings.weekly_prior_scale)
    yearly_scales = {
        term: settings.yearly_prior_scale / harmonic
        for term, (_, harmonic) in YEARLY_SEASONALITY.terms.items()
    }
    changepoint_scale = settings.changepoint_prior_scale
    schema = StructType(
        [*history.select(*keys).schema, *StructType.fromDDL(MODEL_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit(series: pa.Table) -> pa.Table:
        key_values = {key: series[key][0].as_py() for key in keys}
        model = fit_series(series, weekly_scales, yearly_scales, changepoint_scale)
        return pa.Table.from_pylist([key_values | model], arrow_schema)

    return (
        _with_features(history, settings)
        .select(
            *keys,
            DATE_COLUMN,
            "actual_orders",
            "holiday_term",
            *WEEKLY_SEASONALITY.terms,
            *YEARLY_SEASONALITY.terms,
        )
        .groupBy(*keys)
        .applyInArrow(fit, schema)
    )


def _with_components(model_days: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Evaluate each row's model at that row's date."""
    elapsed_days = datediff(DATE_COLUMN, "first_date")
    changepoint_terms = zip_with(
        "changepoint_days",
        "slope_changes",
        lambda day, change: change * greatest(elapsed_days - day, lit(0)),
    )
    trend = aggregate(
        changepoint_terms,
        col("level") + col("slope") * elapsed_days,
        lambda acc, x: acc + x,
    )
    holiday_effects = map_from_arrays("holiday_terms", "holiday_effects")
    effects = {
        "weekly_effect": WEEKLY_SEASONALITY.effect("weekly_weights"),
        "yearly_effect": YEARLY_SEASONALITY.effect("yearly_weights"),
        # Holidays absent from the training data have no effect.
        "holiday_effect": zeroifnull(
            try_element_at(holiday_effects, col("holiday_term"))
        ),
    }
    return (
        _with_features(model_days, settings)
        .withColumns({"trend": trend, **effects})
        .withColumn("lift", 1 + sum(map(col, effects)))
        .withColumn("fitted", col("trend") * col("lift"))
    )


def predict(
    models: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each model's forecast and prediction interval over the horizon, clipped at zero.

    The interval combines observation noise with uncertainty from future trend changes.
    """
    trend_variance = (
        col("trend_drift")
        * F.pow(datediff(DATE_COLUMN, "last_date"), 3)
        * F.pow("lift", 2)
    )
    z_score = NormalDist().inv_cdf((1 + settings.interval_width) / 2)
    margin = z_score * sqrt(col("noise_variance") + trend_variance)

    def clip_and_round(value: Column) -> Column:
        return F.round(greatest(value, lit(0.0)), 2)

    return _with_components(
        future_calendar(models, settings.horizon_days), settings
    ).select(
        *keys,
        DATE_COLUMN,
        "history_days",
        "history_orders",
        clip_and_round(col("fitted")).alias("forecast"),
        clip_and_round(col("fitted") - margin).alias("lower_bound"),
        clip_and_round(col("fitted") + margin).alias("upper_bound"),
    )


def forecast_series(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and forecast every series in ``daily`` that has enough history."""
    models = fit_models(series_history(daily, keys, settings), keys, settings)
    return predict(models, keys, settings)


def history_and_forecast(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union history and forecast for plotting; past rows use actuals as forecast and bounds."""
    history = series_history(daily, keys, settings)
    actuals = history.withColumns(
        dict.fromkeys(BOUNDED_COLUMNS, col("actual_orders").cast("double"))
    )
    forecasts = predict(fit_models(history, keys, settings), keys, settings)
    is_forecast = col("actual_orders").isNull().alias("is_forecast")
    return actuals.unionByName(forecasts, allowMissingColumns=True).select(
        DATE_COLUMN, "actual_orders", *BOUNDED_COLUMNS, is_forecast, *keys
    )


def decompose(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each historical day's ``fitted`` value into trend, seasonal and holiday effects."""
    history = series_history(daily, keys, settings)
    model_days = null_safe_join(history, fit_models(history, keys, settings), keys)
    return _with_components(model_days, settings).select(
        *keys,
        DATE_COLUMN,
        "actual_orders",
        "trend",
        "weekly_effect",
        "yearly_effect",
        "holiday_effect",
        "fitted",
    )


def backtest(
    daily: DataFrame, keys: Sequence[str], settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out each series' last horizon, forecast it from the days before, and measure the error.

    ``naive_mae`` is the error of a seasonal naive baseline that repeats the last training week.
    """
    horizon = settings.horizon_days
    backtest_settings = replace(
        settings, min_history_days=settings.min_history_days + horizon
    )
    days_to_end = datediff(
        F.max(DATE_COLUMN).over(full_series_window(keys)), DATE_COLUMN
    )
    actual = col("actual_orders")
    weekday_window = Window.partitionBy(*keys, weekday(DATE_COLUMN)).orderBy(
        DATE_COLUMN
    )
    naive_forecast = last(when(~col("held_out"), actual), ignorenulls=True).over(
        weekday_window
    )

    history = series_history(daily, keys, backtest_settings).withColumn(
        "held_out", days_to_end < horizon
    )
    models = fit_models(history.where(~col("held_out")), keys, settings)
    holdout = history.withColumn("naive", naive_forecast).where("held_out")
    is_covered = actual.between(col("lower_bound"), col("upper_bound"))
    # Forecasts have two decimals, so errors in hundredths sum exactly in any aggregation order.
    abs_error_hundredths = F.round(100 * F.abs(col("forecast") - actual))
    return (
        null_safe_join(holdout, predict(models, keys, settings), [*keys, DATE_COLUMN])
        .groupBy(*keys)
        .agg(
            F.max("history_days").alias("train_days"),
            F.sum(actual).alias("holdout_orders"),
            (avg(abs_error_hundredths) / 100).alias("model_mae"),
            avg(F.abs(col("naive") - actual)).alias("naive_mae"),
            (100 * count_if(is_covered) / count("*")).alias("coverage_pct"),
        )
    )
