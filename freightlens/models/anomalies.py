"""Detect and explain daily anomalies in total demand or in any number of separate series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    month,
    percentile,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import ratio_half_even
from freightlens.functions.bands import first_match
from freightlens.functions.calendars import event_calendar
from freightlens.functions.orders import is_weekend
from freightlens.models.isolation import (
    ForestSettings,
    fit_forests,
    isolation_scores,
    score_with_forests,
)
from freightlens.operators.frames import merge_summaries, with_summary
from freightlens.operators.timeseries import (
    DATE_COLUMN,
    daily_totals,
    demand_features,
    densify_series,
    filter_series_by_size,
    rolling_total,
    repartition_by_series,
    full_series_window,
)
from freightlens.runtime import materialize

# Input features for the isolation forest.
FEATURES = (
    "daily_orders",
    "rolling_7d_avg",
    "rolling_30d_avg",
    "rolling_7d_std",
    "deviation_from_7d",
    "lag_1d",
    "lag_7d",
    "is_weekend",
    "month",
    "week_of_year",
)

HOLIDAY_SEASON_MONTHS = (11, 12)
NORMAL = "Normal"


@dataclass(frozen=True)
class AnomalySettings:
    #: The fraction of days to flag as anomalies.
    contamination: float = 0.05
    #: Spike and drop thresholds, as percentage deviations from the 7-day mean.
    spike_pct: float = 50
    drop_pct: float = -40
    forest: ForestSettings = ForestSettings()
    #: Optional override for ``calendars.event_calendar``, with the same schema.
    events: DataFrame | None = None


DEFAULT_SETTINGS = AnomalySettings()


def total_demand_features(category_daily: DataFrame) -> DataFrame:
    """Compute features for daily demand aggregated over all categories."""
    return demand_features(daily_totals(category_daily))


def _scaling_stats(keys: Sequence[str]) -> dict[str, Column]:
    """Build expressions for each feature's per-series mean and population standard deviation."""
    series_window = full_series_window(keys)
    return {
        f"{feature}_{name}": agg_fn(feature).over(series_window)
        for feature in FEATURES
        for name, agg_fn in (("center", avg), ("spread", stddev_pop))
    }


def _z_scores() -> list[Column]:
    """Return each feature's z-score, or 0 for a constant feature or a null value."""
    return [
        zeroifnull(
            try_divide(
                col(feature) - col(f"{feature}_center"), col(f"{feature}_spread")
            )
        ).alias(feature)
        for feature in FEATURES
    ]


def standardize_features(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Standardize ``FEATURES`` to z-scores within each series."""
    return days.withColumns(_scaling_stats(keys)).select(
        *keys, DATE_COLUMN, *_z_scores()
    )


def _assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns, array(*_z_scores()).alias("features"))


def with_raw_scores(
    days: DataFrame,
    keys: Sequence[str] = (),
    settings: AnomalySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``raw_score`` from an isolation forest fitted to each series' standardized features."""
    features_df = _assemble_features(
        days.withColumns(_scaling_stats(keys)), days.columns
    )
    return isolation_scores(features_df, keys, settings.forest)


def _anomaly_threshold(settings: AnomalySettings) -> Column:
    return percentile("raw_score", 1 - settings.contamination)


def flag_anomalies(
    scored: DataFrame,
    keys: Sequence[str] = (),
    settings: AnomalySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``is_anomaly`` for the days that score strictly above their series' threshold."""
    threshold = _anomaly_threshold(settings).over(full_series_window(keys))
    return scored.withColumn("is_anomaly", col("raw_score") > threshold)


def scale_scores(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``anomaly_score``, min-max scaled per series from 0 to 100 (most anomalous)."""
    min_score, max_score = (
        agg_fn("raw_score").over(full_series_window(keys)) for agg_fn in (F.min, F.max)
    )
    scaled = 100 * try_divide(col("raw_score") - min_score, max_score - min_score)
    return scored.withColumn("anomaly_score", F.round(scaled, 1))


def label_days(
    days: DataFrame, settings: AnomalySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each day's candidate ``anomaly_type``: an event, spike, drop or minor anomaly."""
    calendar = (
        event_calendar(days.sparkSession)
        if settings.events is None
        else settings.events
    )
    events = calendar.groupBy(DATE_COLUMN).agg(F.min("event").alias("event"))
    is_spike = col("deviation_pct") > settings.spike_pct
    is_drop = col("deviation_pct") < settings.drop_pct
    label = first_match(
        [
            (col("event").isNotNull(), col("event")),
            (is_spike & is_weekend(DATE_COLUMN), "Weekend Demand Spike"),
            (
                is_spike & month(DATE_COLUMN).isin(*HOLIDAY_SEASON_MONTHS),
                "Holiday Season Spike",
            ),
            (is_spike, "Unusual Demand Spike"),
            (is_drop & is_weekend(DATE_COLUMN), "Weekend Demand Drop"),
            (is_drop, "Unusual Demand Drop"),
        ],
        otherwise="Minor Anomaly",
    )
    return days.join(events, DATE_COLUMN, "left").select(
        *days.columns, label.alias("anomaly_type")
    )


def detect_anomalies(
    days: DataFrame,
    keys: Sequence[str] = (),
    settings: AnomalySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score, flag and label daily feature rows; unflagged days are labelled ``Normal``."""
    anomaly_type = when(col("is_anomaly"), col("anomaly_type")).otherwise(NORMAL)
    return (
        with_raw_scores(days, keys, settings)
        .transform(flag_anomalies, keys, settings)
        .transform(scale_scores, keys)
        .transform(label_days, settings)
        .withColumn("anomaly_type", anomaly_type)
    )


def anomaly_flags(
    category_daily: DataFrame, settings: AnomalySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily total demand with its anomaly flag, score and type for the dashboard."""
    days = total_demand_features(category_daily).withColumns(
        {f"shown_{n}d_avg": ratio_half_even(*rolling_total((), n), 1) for n in (7, 30)}
    )
    return detect_anomalies(days, (), settings).select(
        DATE_COLUMN,
        "daily_orders",
        "daily_revenue",
        col("shown_7d_avg").alias("rolling_7d_avg"),
        col("shown_30d_avg").alias("rolling_30d_avg"),
        "deviation_pct",
        "is_anomaly",
        "anomaly_score",
        "anomaly_type",
        "is_weekend",
        "month",
    )


def series_anomalies(
    daily: DataFrame,
    keys: Sequence[str],
    min_orders: int = 0,
    settings: AnomalySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect anomalies in series with at least ``min_orders`` orders, using one forest each."""
    eligible = filter_series_by_size(
        repartition_by_series(daily, keys), keys, F.sum("daily_orders"), min_orders
    )
    dense = densify_series(eligible, keys, ["daily_orders", "daily_revenue"])
    return detect_anomalies(demand_features(dense, keys), keys, settings)


def flagged_days_by_type(days: DataFrame) -> DataFrame:
    """Count flagged days per anomaly type, most frequent first."""
    return (
        days.filter("is_anomaly")
        .groupBy("anomaly_type")
        .agg(count("*").alias("flagged_days"))
        .orderBy(desc("flagged_days"), "anomaly_type")
    )


def anomaly_type_summary(
    category_daily: DataFrame, settings: AnomalySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the days matching each anomaly type and how many of them are flagged."""
    scored = with_raw_scores(total_demand_features(category_daily), (), settings)
    return (
        label_days(flag_anomalies(scored, (), settings), settings)
        .groupBy("anomaly_type")
        .agg(
            count("*").alias("labelled_days"),
            count_if("is_anomaly").alias("flagged_days"),
        )
        .orderBy(desc("flagged_days"), "anomaly_type")
    )


def anomaly_contributors(
    category_daily: DataFrame,
    top: int = 3,
    settings: AnomalySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the categories contributing most to each flagged day's deviation from its 7-day mean.

    Categories are ranked in the direction of the deviation. Over all categories,
    ``excess_orders`` sums to the day's total deviation.
    """
    daily = materialize(category_daily)
    week_orders, week_days = rolling_total((), 7)
    direction = when(col("daily_orders") * week_days < week_orders, -1).otherwise(1)
    days = total_demand_features(daily).withColumns(
        {"week_days": week_days, "sign": direction}
    )
    lookback_days = (
        flag_anomalies(with_raw_scores(days, (), settings), (), settings)
        .filter("is_anomaly")
        .select(col(DATE_COLUMN).alias("flagged_day"), "week_days", "sign")
        .withColumn(
            DATE_COLUMN, explode(sequence(date_sub("flagged_day", 6), "flagged_day"))
        )
    )
    flagged_day_orders = F.sum(
        when(col(DATE_COLUMN) == col("flagged_day"), col("orders")).otherwise(0)
    )
    excess = (flagged_day_orders * col("week_days") - F.sum("orders")) / col(
        "week_days"
    )
    contribution = col("sign") * col("excess_orders")
    rank_window = Window.partitionBy("flagged_day").orderBy(
        contribution.desc(), "category"
    )
    return (
        daily.withColumnRenamed("daily_orders", "orders")
        .join(lookback_days, DATE_COLUMN)
        .groupBy("flagged_day", "week_days", "sign", "category")
        .agg(flagged_day_orders.alias("daily_orders"), excess.alias("excess_orders"))
        .withColumn("contribution_rank", row_number().over(rank_window))
        .filter(col("contribution_rank") <= top)
        .drop("week_days", "sign")
        .withColumnRenamed("flagged_day", DATE_COLUMN)
    )


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted single-series model, stored as two DataFrames, for scoring unseen days."""

    #: One row with each feature's mean and standard deviation, and the ``threshold``.
    calibration: DataFrame
    trees: DataFrame

    @classmethod
    def fit(
        cls, days: DataFrame, settings: AnomalySettings = DEFAULT_SETTINGS
    ) -> AnomalyModel:
        """Fit to daily feature rows. With fewer than two rows, the model returns null scores."""
        scaling_stats = _scaling_stats(())
        train_df = materialize(
            filter_series_by_size(days, (), count("*"), 2).withColumns(scaling_stats)
        )
        features_df = _assemble_features(train_df, [DATE_COLUMN])
        trees = materialize(fit_forests(features_df, (), settings.forest))
        scored = score_with_forests(features_df, trees, ())
        threshold = scored.agg(_anomaly_threshold(settings).alias("threshold"))
        return cls(
            merge_summaries(train_df.select(*scaling_stats).distinct(), threshold),
            trees,
        )

    def score(self, days: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``threshold`` and ``is_anomaly`` to daily feature rows."""
        features_df = _assemble_features(
            with_summary(days, self.calibration), [*days.columns, "threshold"]
        )
        is_anomaly = col("raw_score") > col("threshold")
        return score_with_forests(features_df, self.trees, ()).select(
            *days.columns, "raw_score", "threshold", is_anomaly.alias("is_anomaly")
        )
