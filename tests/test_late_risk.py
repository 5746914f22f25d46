"""Tests for the late-delivery risk model on holdout orders."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from freightlens import Tables
from freightlens.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    CARRIER_HANDOFF_COL,
    order_date,
)
from freightlens.models.late_risk import late_delivery_risk
from freightlens.queries import forecasts
from freightlens.queries.plain_sql import expand_subqueries
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, connect_duckdb

CUTOFF = date(2017, 11, 15)


def score_late_delivery_risk(tables, orders, items=None, cutoff=CUTOFF):
    items = tables.items if items is None else items
    return late_delivery_risk(
        orders, items, tables.customers, tables.sellers, tables.products, cutoff
    )


def test_risk_scores_meet_minimum_roc_auc(spark, medium_dir):
    scored = forecasts.late_delivery_risk(spark, medium_dir).dropna().toPandas()
    n_late = scored.was_late.sum()
    n_on_time = (~scored.was_late).sum()
    mann_whitney_u = (
        scored.late_risk.rank()[scored.was_late].sum() - n_late * (n_late + 1) / 2
    )
    assert min(n_late, n_on_time) >= 300
    assert mann_whitney_u / (n_late * n_on_time) >= 0.65


def test_risk_scores_ignore_post_purchase_events_and_duplicates(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    scored_df = score_late_delivery_risk(tables, tables.orders)
    labels_sql = f"""
        SELECT DISTINCT order_id, if(delivered, overdue, NULL)
        FROM {{order_rows}} WHERE order_date >= '{CUTOFF}'
    """
    expected = (
        connect_duckdb(messy_dir).execute(expand_subqueries(labels_sql)).fetchall()
    )
    assert_same_rows(collect_rows(scored_df, "order_id", "was_late"), expected)
    baseline_risks = dict(collect_rows(scored_df, "order_id", "late_risk"))
    assert all(0 < risk < 1 for risk in baseline_risks.values())

    post_purchase_cols = (
        "order_status",
        APPROVAL_COL,
        CARRIER_HANDOFF_COL,
        DELIVERY_COL,
    )
    masked_df = tables.orders.withColumns(
        {name: when(order_date() < CUTOFF, col(name)) for name in post_purchase_cols}
    )
    rescored_df = score_late_delivery_risk(
        tables, masked_df.union(masked_df), tables.items.union(tables.items)
    )
    assert dict(collect_rows(rescored_df, "order_id", "late_risk")) == pytest.approx(
        baseline_risks
    )


def test_risk_defaults_to_50_percent_without_training_data(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    scored_df = score_late_delivery_risk(tables, tables.orders, cutoff=date(2000, 1, 1))
    assert set(collect_rows(scored_df, "late_risk")) == {(0.5,)}
