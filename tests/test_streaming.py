"""Streaming jobs under restarts between inputs and batch replay after a pre-commit crash."""

import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freightlens import Tables
from freightlens.models.anomalies import AnomalyModel, total_demand_features
from freightlens.plans.publish import CATEGORY_DAILY, build_mart
from freightlens.sources.schemas import (
    CATEGORIES,
    CSV_RECORDS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
)
from freightlens.streaming.activity import StatusActivityStream
from freightlens.streaming.base import thin_copies
from freightlens.streaming.demand import AnomalyScoringStream, CategoryDailyStream
from freightlens.streaming.follow_ups import LateOrderReviewsStream
from freightlens.streaming.ingest import CsvIngest
from freightlens.streaming.order_state import (
    MonthlyFulfillmentStream,
    OverdueOrdersStream,
)
from tests.builders import (
    make_arrow_table,
    make_item,
    order,
    review,
    collect_rows,
    table,
    update,
)
from tests.comparison import assert_same_rows


class LandingZone:
    """A streaming source directory that test rows are written to as Parquet files."""

    def __init__(self, spark, path):
        self.path = path
        self.tables = Tables(spark, str(path))

    def add(self, spec, rows):
        table_dir = self.path / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(spec, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
        return self.tables.stream(spec)

    def feed(self, job, spec, rows):
        job.start(self.add(spec, rows)).awaitTermination()

    def feed_with_crash(self, job, spec, rows):
        """Apply the batch, fail before Spark commits it, then restart the job to replay it."""
        stream_df = self.add(spec, rows)
        apply_batch = job.apply_batch

        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "apply_batch", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_csv_ingest_handles_file_split_across_batches_with_header_last(
    spark, landing, folder
):
    def make_records(*rows):
        return [dict(zip(CSV_RECORDS.columns, row)) for row in rows]

    # Synthetic test data with one deliberately malformed record.
    job = CsvIngest(spark, folder)
    landing.feed(
        job,
        CSV_RECORDS,
        make_records((2, "sellers", "a", 1, "s,01,,"), (9, "x", "x", 1, "")),
    )
    second_batch = make_records(
        (3, "sellers", "a", 2, "s,01,,"),
        (4, "sellers", "a", 3, 's,"cut'),
        (1, "sellers", "a", 0, "header"),
        (5, "products", "b", 0, "header"),
    )
    landing.feed_with_crash(job, CSV_RECORDS, second_batch)

    assert sorted(collect_rows(job.read())) == [
        ("products", "b", 0, 0),
        ("sellers", "a", 2, 1),
    ]
    assert (
        collect_rows(job.tables["sellers"].read()) == [("s", "01", None, None, "a")] * 2
    )
    assert collect_rows(job.quarantine.read(), "record_text", "reason") == [
        ('s,"cut', "bad_quoting")
    ]


def test_order_is_counted_once_with_duplicate_items_across_batches(
    spark, landing, folder
):
    orders = [
        *[order("old", purchased="2016-01-01")] * 2,
        order("new", purchased="2018-01-01"),
        order("next", purchased="2018-01-02"),
        order("void", "canceled", "2018-01-01"),
    ]
    products_df = table(
        spark, PRODUCTS, [{"product_id": "p", "product_category_name": "toys"}]
    )
    job = CategoryDailyStream(
        table(spark, ORDERS, orders), products_df, table(spark, CATEGORIES), folder
    )
    first_item, second_item = (
        make_item("new", position, product="p", price=10) for position in (1, 2)
    )
    other_items = [
        make_item(order_id, product="p") for order_id in ("next", "void", "unknown")
    ]
    landing.feed(job, ITEMS, [first_item, first_item, *other_items])
    assert (date(2018, 1, 1), "toys", 1, 10.0) in collect_rows(job.read())

    landing.feed_with_crash(
        job, ITEMS, [first_item, second_item, make_item("old", product="p", price=1)]
    )
    assert sorted(collect_rows(job.read())) == [
        (date(2016, 1, 1), "toys", 1, 1.0),
        (date(2018, 1, 1), "toys", 1, 20.0),
        (date(2018, 1, 2), "toys", 1, None),
    ]


def test_streaming_scores_match_batch_scores_without_refit(
    spark, messy_dir, landing, folder
):
    tables = Tables(spark, messy_dir)
    scoring_start = date(2017, 12, 1)
    daily_df = build_mart(CATEGORY_DAILY, tables)
    demand_job = CategoryDailyStream(
        tables.orders, tables.products, tables.categories, folder
    )
    job = AnomalyScoringStream(demand_job, scoring_start)
    items = [row.asDict() for row in tables.items.collect()]
    job.fit_once(daily_df)
    landing.feed(job, ITEMS, items[::2])
    job.fit_once(daily_df.limit(0))
    landing.feed_with_crash(job, ITEMS, items[1::2])

    features_df = total_demand_features(daily_df)
    is_new = col("order_date") >= scoring_start
    expected_df = AnomalyModel.fit(features_df.filter(~is_new)).score(
        features_df.filter(is_new)
    )
    assert_same_rows(
        collect_rows(job.read()), collect_rows(expected_df, *job.read().columns)
    )
    assert job.read().dropna().count() > 30


def test_update_retracts_previous_version_from_aggregates(spark, landing, folder):
    snapshot = [
        order("a", "shipped", "2018-01-05"),
        *[order("b", "shipped", "2018-02-05")] * 2,
    ]
    job = MonthlyFulfillmentStream(table(spark, ORDERS, snapshot), folder)
    delivered_order = order("a", "delivered", "2018-01-05", "2018-01-08", "2018-01-09")
    landing.feed(job, ORDER_UPDATES, [update(5, "2018-03-02", delivered_order)])
    assert sorted(collect_rows(job.read())) == [
        (date(2018, 1, 1), 1, 1, 0, 1, 100.0, 3.0),
        (date(2018, 2, 1), 1, 0, 0, 0, None, None),
    ]

    second_batch = [
        update(6, "2018-03-02", order("a", "canceled", "2018-02-01")),
        update(9, "2018-03-01", delivered_order),
        update(7, "2018-03-03", order("c", "created")),
    ]
    landing.feed_with_crash(job, ORDER_UPDATES, second_batch)
    landing.feed(job, ORDER_UPDATES, [update(5, "2018-03-02", delivered_order)])
    assert set(collect_rows(job.read())) == {
        (date(2018, 2, 1), 2, 0, 1, 0, None, None),
        (None, 1, 0, 0, 0, None, None),
    }


def test_overdue_orders_reflect_event_time_and_latest_version(spark, landing, folder):
    snapshot = [
        order("early", "shipped", promised="2018-01-01"),
        *[order("later", "invoiced", promised="2018-01-10")] * 2,
    ]
    job = OverdueOrdersStream(table(spark, ORDERS, snapshot), folder)
    landing.feed(job, ORDER_UPDATES, [])
    assert collect_rows(job.read()) == []
    landing.feed(job, ORDER_UPDATES, [update(1, "2018-01-10 23:00", order("other"))])
    assert collect_rows(job.read(), "order_id", "days_overdue") == [("early", 9)]
    landing.feed_with_crash(
        job, ORDER_UPDATES, [update(3, "2018-01-12", order("early"))]
    )
    landing.feed(job, ORDER_UPDATES, [update(2, "2018-01-11", snapshot[0])])
    assert collect_rows(job.read(), "order_id", "days_overdue") == [("later", 2)]


def test_rows_are_deduplicated_within_partition_before_shuffle(spark):
    rows = [order("a", None, "2017-10-15 00:30"), order("b", "", promised="2017-10-15")]
    duplicated_df = table(spark, ORDERS, rows * 2_000).coalesce(1)
    assert (
        sorted(thin_copies(duplicated_df).collect())
        == table(spark, ORDERS, rows).collect()
    )


def test_updates_are_deduplicated_and_late_updates_stored_separately(
    spark, landing, folder
):
    changed_at = "2017-10-15 00:30"
    order_row = order("a", None)
    timely = update(1, changed_at, order_row, received_at="2017-10-16 00:30")
    late = update(2, changed_at, order_row, received_at="2017-10-16 00:30:01")
    job = StatusActivityStream(spark, folder)
    landing.feed(job, ORDER_UPDATES, [timely, timely, late])
    very_late = update(3, changed_at, order_row, received_at="2018-06-01")
    landing.feed_with_crash(job, ORDER_UPDATES, [late, very_late])

    assert collect_rows(job.read()) == [(datetime(2017, 10, 15, 0), None, 1, 2)]
    assert sorted(collect_rows(job.late_updates.read(), "update_id")) == [(2,), (3,)]


def test_out_of_order_and_redelivered_updates_are_counted_exactly_once(
    spark, small_dir, landing, folder
):
    updates = [row.asDict() for row in Tables(spark, small_dir).order_updates.collect()]
    batch_size = len(updates) // 3
    job = StatusActivityStream(spark, folder)
    landing.feed(job, ORDER_UPDATES, updates[2 * batch_size :])
    landing.feed_with_crash(job, ORDER_UPDATES, updates[:batch_size])
    landing.add(ORDER_UPDATES, updates[batch_size : 2 * batch_size])
    landing.add(ORDER_UPDATES, updates[::50])
    job.start(
        landing.tables.stream(ORDER_UPDATES, files_per_batch=1)
    ).awaitTermination()

    delays = {
        row["update_id"]: row["received_at"] - row["changed_at"] for row in updates
    }
    late_ids = sorted(
        (key,) for key, delay in delays.items() if delay > timedelta(days=1)
    )
    totals = job.read().agg(F.sum("timely_updates"), F.sum("late_updates")).first()
    assert totals == (len(delays) - len(late_ids), len(late_ids))
    assert sorted(collect_rows(job.late_updates.read(), "update_id")) == late_ids


def test_poor_review_joins_late_order_regardless_of_arrival_order(
    spark, landing, folder
):
    def make_late_order(order_id):
        return order(
            order_id, "delivered", "2017-09-01", "2017-10-01 12:00", "2017-09-29"
        )

    early_review = review("b", 1, "waiting", "2017-09-01 12:00")
    second_batch = [
        early_review,
        review("a", 2, "at the limit", "2017-10-31 12:00"),
        review("a", 2, "too long after", "2017-10-31 12:00:01"),
        review("a", 3, "not poor", "2017-10-02"),
        review("a", 1, "unanswered"),
    ]
    job = LateOrderReviewsStream(spark, folder)
    for orders, reviews in (
        ([make_late_order("a")], [early_review]),
        ([make_late_order("a"), make_late_order("b")], second_batch),
    ):
        query = job.start(landing.add(ORDERS, orders), landing.add(REVIEWS, reviews))
        query.awaitTermination()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbGetCount" in op.customMetrics for op in state_operators
    )
    assert sorted(collect_rows(job.read(), "order_id", "review_id", "days_late")) == [
        ("a", "at the limit", 2),
        ("b", "waiting", 2),
    ]
