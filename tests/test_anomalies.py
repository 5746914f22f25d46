"""Test anomaly detection with injected spikes and against a reference isolation forest."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from freightlens.models import anomalies
from freightlens.models.anomalies import FEATURES, AnomalyModel, AnomalySettings
from freightlens.queries import anomalies as queries
from freightlens.queries.plain_sql import expand_subqueries
from tests.builders import make_daily_series, collect_rows
from tests.comparison import connect_duckdb

KEYS = ["category"]


def reference_isolation_scores(train_points, points, num_trees=200):
    """Compute isolation forest scores recursively, tree by tree, using an independent RNG."""
    rng = np.random.default_rng(99)
    sample_size = min(256, len(train_points))

    def average_path_length(count):
        if count <= 2:
            return count - 1
        return 2 * (math.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count

    def accumulate_path_lengths(sample, indices, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth >= math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        split_value = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = indices[compare(points[indices, feature], split_value)]
            accumulate_path_lengths(
                sample[compare(sample[:, feature], split_value)],
                child_indices,
                depth + 1,
            )

    path_lengths = np.zeros(len(points))
    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def generate_noisy_daily_orders(spike_days=(), seed=0):
    orders = np.random.default_rng(seed).poisson(50, 400)
    orders[list(spike_days)] *= 5
    return orders


def test_flags_five_percent_of_days_including_injected_spikes(spark):
    spike_days = [40, 130, 200, 290, 370]
    daily = make_daily_series(spark, {"a": generate_noisy_daily_orders(spike_days)})
    flags = (
        anomalies.anomaly_flags(daily)
        .toPandas()
        .sort_values("order_date", ignore_index=True)
    )

    assert flags.is_anomaly[spike_days].all() and flags.is_anomaly.sum() == 20
    assert flags.anomaly_type[spike_days].str.endswith("Spike").all()
    assert flags.anomaly_type.eq("Normal").eq(~flags.is_anomaly).all()
    assert (flags.anomaly_score.min(), flags.anomaly_score.max()) == (0, 100)
    assert (
        flags.anomaly_score[~flags.is_anomaly].max()
        <= flags.anomaly_score[flags.is_anomaly].min()
    )


def test_scores_match_reference_isolation_forest(spark, small_dir):
    features = (
        queries.standardize_features(spark, small_dir)
        .toPandas()
        .sort_values("order_date")
    )
    points = features[list(FEATURES)].to_numpy()
    scores = (
        queries.isolation_forest_scores(spark, small_dir)
        .toPandas()
        .sort_values("order_date")
    )
    expected = reference_isolation_scores(points, points)
    assert np.corrcoef(scores.raw_score, expected)[0, 1] > 0.95
    assert np.abs(scores.raw_score - expected).mean() < 0.02


def test_holdout_scores_match_reference_isolation_forest(spark):
    features = anomalies.total_demand_features(
        make_daily_series(spark, {"a": generate_noisy_daily_orders([350])})
    )
    model = AnomalyModel.fit(features.where("order_date < '2017-06-28'"))
    scored = (
        model.score(features).toPandas().sort_values("order_date", ignore_index=True)
    )

    points = scored[list(FEATURES)].to_numpy(float)
    assert (
        np.abs(scored.raw_score - reference_isolation_scores(points[:300], points))[
            300:
        ].mean()
        < 0.02
    )
    assert np.allclose(scored.threshold, np.quantile(scored.raw_score[:300], 0.95))
    assert scored.is_anomaly[350]


def test_model_fitted_on_single_day_returns_null_scores(spark):
    features = anomalies.total_demand_features(make_daily_series(spark, {"a": [4]}))
    scored = AnomalyModel.fit(features).score(features)
    assert collect_rows(scored, "raw_score", "threshold", "is_anomaly") == [
        (None, None, None)
    ]


def test_series_are_scored_independently_regardless_of_row_order(spark):
    series = {
        "a": generate_noisy_daily_orders([100]),
        "b": generate_noisy_daily_orders(seed=1) * 100,
        "one": [3],
        "two": [3, 9],
    }
    shuffled = make_daily_series(spark, series).orderBy("daily_orders").repartition(5)
    columns = ("order_date", "is_anomaly", "anomaly_score", "anomaly_type")
    all_series_rows = collect_rows(
        anomalies.series_anomalies(shuffled, KEYS), "category", *columns
    )

    expected = anomalies.anomaly_flags(make_daily_series(spark, {"a": series["a"]}))
    assert sorted(row[1:] for row in all_series_rows if row[0] == "a") == sorted(
        collect_rows(expected, *columns)
    )
    short_series_rows = [row[2:] for row in all_series_rows if row[0] in ("one", "two")]
    assert short_series_rows == [(False, None, "Normal")] * 3


def test_category_causing_spike_or_outage_is_top_contributor(spark):
    spike_orders = generate_noisy_daily_orders([100])
    outage_orders = generate_noisy_daily_orders(seed=1) * 2
    spike_orders[100], outage_orders[300] = 900, 0
    series = {"surging": spike_orders, "failing": outage_orders, "steady": [1] * 400}
    ranked = anomalies.anomaly_contributors(make_daily_series(spark, series), top=1)

    top_contributors = {row.order_date: row[1:4] for row in ranked.collect()}
    assert len(top_contributors) == 20
    for category, day in (("surging", 100), ("failing", 300)):
        orders = series[category]
        excess = pytest.approx(orders[day] - orders[day - 6 : day + 1].mean())
        assert top_contributors[date(2016, 9, 1) + timedelta(day)] == (
            category,
            orders[day],
            excess,
        )


def test_reported_rolling_average_rounds_half_to_even(spark):
    flags = anomalies.anomaly_flags(make_daily_series(spark, {"a": [1, 1, 1, 2]}))
    assert collect_rows(flags.orderBy("order_date"), "rolling_7d_avg")[-1] == (1.2,)


def test_constant_features_are_standardized_to_zero(spark):
    features = anomalies.total_demand_features(
        make_daily_series(spark, {"a": [3] * 20})
    )
    constant_columns = (
        "daily_orders",
        "rolling_7d_avg",
        "rolling_7d_std",
        "deviation_from_7d",
        "month",
    )
    assert set(
        collect_rows(anomalies.standardize_features(features), *constant_columns)
    ) == {(0.0,) * 5}


LABELS = [
    (date(2017, 11, 24), -90.0, "Black Friday"),
    (date(2017, 6, 5), 50.0, "Minor Anomaly"),
    (date(2017, 6, 6), 50.1, "Unusual Demand Spike"),
    (date(2017, 12, 4), 50.1, "Holiday Season Spike"),
    (date(2017, 12, 9), 50.1, "Weekend Demand Spike"),
    (date(2017, 6, 7), -40.0, "Minor Anomaly"),
    (date(2017, 6, 8), -40.1, "Unusual Demand Drop"),
    (date(2017, 6, 11), -40.1, "Weekend Demand Drop"),
]


def test_labels_prioritize_events_then_spikes_then_drops(spark):
    deviations = spark.createDataFrame(
        [row[:2] for row in LABELS], ["order_date", "deviation_pct"]
    )
    assert sorted(collect_rows(anomalies.label_days(deviations))) == sorted(LABELS)

    events = [(date(2017, 6, 5), name) for name in ("Strike", "Launch")]
    settings = AnomalySettings(
        events=spark.createDataFrame(events, ["order_date", "event"])
    )
    labels = collect_rows(
        anomalies.label_days(deviations, settings), "order_date", "anomaly_type"
    )
    assert len(labels) == len(LABELS)
    assert {
        (date(2017, 6, 5), "Launch"),
        (date(2017, 11, 24), "Unusual Demand Drop"),
    } < set(labels)


def test_intermediate_steps_and_summary_match_anomaly_flags(spark, messy_dir):
    flags = queries.anomaly_flags(spark, messy_dir)
    steps = {
        "is_anomaly": queries.flag_anomalies,
        "anomaly_score": queries.scale_anomaly_scores,
    }
    for column, step in steps.items():
        expected = dict(collect_rows(flags, "order_date", column))
        assert (
            dict(collect_rows(step(spark, messy_dir), "order_date", column)) == expected
        )

    summary = queries.anomaly_type_summary(spark, messy_dir).collect()
    flagged_counts = Counter(
        row.anomaly_type for row in flags.where("is_anomaly").collect()
    )
    assert {
        row.anomaly_type: row.flagged_days for row in summary if row.flagged_days
    } == flagged_counts
    assert sum(row.labelled_days for row in summary) == flags.count()
    assert flagged_counts.total() == pytest.approx(0.05 * flags.count(), abs=1)


def test_scores_every_day_for_each_high_volume_seller(spark, small_dir):
    sellers_sql = """
        SELECT seller_id, max(order_date) - min(order_date) + 1, count(DISTINCT order_id) AS orders
        FROM order_items JOIN {order_rows} USING (order_id)
        WHERE active AND order_date IS NOT NULL AND seller_id IS NOT NULL
        GROUP BY 1
        HAVING orders >= 200
    """
    expected = (
        connect_duckdb(small_dir).execute(expand_subqueries(sellers_sql)).fetchall()
    )
    flags_by_seller = (
        queries.anomaly_flags_by_seller(spark, small_dir)
        .toPandas()
        .groupby("seller_id")
    )
    assert [
        (seller_id, len(rows), rows.daily_orders.sum())
        for seller_id, rows in flags_by_seller
    ] == sorted(expected)
    assert flags_by_seller.is_anomaly.mean().between(0.04, 0.06).all()
