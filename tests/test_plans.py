"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from freightlens.queries.catalog import discover_queries

QUERIES = discover_queries()
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that captures a query's checkpoint plans, followed by its final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(name: str) -> str:
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "price_outliers",
        "seller_scorecard",
        "seller_quadrants",
        "state_revenue",
        "open_order_backlog",
        "order_status_history",
        "rejected_csv_records",
        "forecast_by_state_category",
        "anomaly_flags_by_seller",
        "late_delivery_risk",
    ],
)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(plans_of, name):
    plans = plans_of(name)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plans]


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of("category_fulfillment")
    assert "In(order_status, [delivered,invoiced,shipped])" in plans
    schemas = " ".join(re.findall(r"ReadSchema: .*", plans))
    assert (
        "review_score" in schemas
        and "review_comment" not in schemas
        and "price" not in schemas
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("mart_seller_scorecard", "order_items"),
        ("top_category_trend", "order_items"),
        ("state_revenue", "shop_orders"),
        ("rejected_csv_records", "csv_records"),
    ],
)
def test_largest_input_is_scanned_once(plans_of, name, table):
    assert plans_of(name).count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "order_facts",
        "demand_rollup",
        "seller_monthly_scorecard",
        "shipping_lane_performance",
        "order_status_history",
        "forecast_by_state_category",
        "anomaly_flags_by_seller",
    ],
)
def test_large_results_avoid_single_partition_shuffle(plans_of, name):
    assert "SinglePartition" not in plans_of(name)
