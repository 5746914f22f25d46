"""Test that approximate aggregates stay within their documented error bounds."""

import pytest

from freightlens.operators import estimates as operators
from freightlens.queries import estimates
from freightlens.queries.plain_sql import expand_subqueries
from tests.comparison import connect_duckdb

BUYERS_SQL = """
    SELECT
        ['state_month', 'state', 'month', 'total'][grouping(state, order_month) + 1],
        state, order_month, count(DISTINCT customer_unique_id)
    FROM {demand_rows}
    WHERE order_month IS NOT NULL
    GROUP BY CUBE (state, order_month)
"""
ORDER_VALUES_SQL = (
    "SELECT state, list(paid::DOUBLE) FROM {demand_rows} WHERE paid NOT NULL GROUP BY 1"
)
LEAD_TIMES_SQL = """
    SELECT seller_id, list(lead_days)
    FROM (
        SELECT DISTINCT seller_id, order_id, lead_days
        FROM order_items JOIN {order_rows} USING (order_id)
        WHERE delivered AND lead_days IS NOT NULL AND seller_id IS NOT NULL
    )
    GROUP BY 1
"""


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_counts_are_within_five_percent_at_every_grouping_level(spark, data_dir):
    exact_counts = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir)
        .execute(expand_subqueries(BUYERS_SQL))
        .fetchall()
    }
    rows = estimates.approx_unique_buyers(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


@pytest.mark.parametrize(
    ("query", "statement", "quantiles"),
    [
        (estimates.approx_order_value_quantiles, ORDER_VALUES_SQL, (0.5, 0.9, 0.99)),
        (estimates.approx_lead_time_percentiles, LEAD_TIMES_SQL, (0.5, 0.9, 0.95)),
    ],
    ids=["order values", "lead times"],
)
def test_quantiles_are_within_rank_error_bounds(
    spark, data_dir, monkeypatch, query, statement, quantiles
):
    monkeypatch.setattr(operators, "COPIES_PER_CHUNK", 2)
    values_by_key = dict(
        connect_duckdb(data_dir).execute(expand_subqueries(statement)).fetchall()
    )
    rows = query(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for key, count, *approx_values in rows:
        assert approx_values == sorted(approx_values)
        for quantile, estimate in zip(quantiles, approx_values):
            assert (
                sum(value < estimate for value in values_by_key[key])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in values_by_key[key])
                >= (quantile - 0.002) * count - 1
            )
