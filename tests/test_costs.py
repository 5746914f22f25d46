"""Test shuffle, read and write costs under data skew and for small updates to a long history."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from freightlens import Tables
from freightlens.operators.constraints import enforce_constraints
from freightlens.plans import load
from freightlens.plans.incremental import CategoryDailyMart, OrderStore
from freightlens.queries.catalog import discover_queries
from freightlens.sources import lookup
from freightlens.sources.csv_records import validate_records, stage_records
from freightlens.sources.schemas import (
    CATEGORIES,
    CSV_RECORDS,
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SOURCE_TABLES,
)
from freightlens.sources.staging import StagingArea
from freightlens.sources.versioned import VersionedTable
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.activity import StatusActivityStream
from freightlens.streaming.demand import CategoryDailyStream
from freightlens.streaming.ingest import CsvIngest
from freightlens.streaming.order_state import (
    MonthlyFulfillmentStream,
    OverdueOrdersStream,
)
from tests.builders import make_item, order, table, update, write_tables
from tests.task_log import logged_tasks

SKEWED_ROWS = 12_000
PARTITIONS = 16


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a 2 KB skew threshold."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": PARTITIONS,
        "files.minPartitionNum": PARTITIONS,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "2k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "adaptive.skewJoin.skewedPartitionFactor": 2,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables with skewed seller, product, category and customer keys: 1/3 hot, 1/3 null."""

    def skewed_key(prefix, index):
        return (f"{prefix}0", None, f"{prefix}{index}")[index % 3]

    ids = range(SKEWED_ROWS)
    timestamps = ("2018-01-01", "2018-01-09", "2018-01-05")
    tables = {
        ORDERS: [
            order(f"o{n}", "delivered", *timestamps, customer=skewed_key("c", n))
            for n in ids
        ],
        ITEMS: [
            make_item(f"o{n}", 1, skewed_key("s", n), skewed_key("p", n), price=n % 90)
            for n in ids
        ],
        CUSTOMERS: [
            {"customer_id": f"c{n}", "customer_state": f"S{n % 50}"} for n in ids
        ],
        SELLERS: [{"seller_id": f"s{n}", "seller_state": f"S{n % 50}"} for n in ids],
        PRODUCTS: [
            dict(
                product_id=f"p{n}",
                product_category_name=skewed_key("k", n % 90),
                product_weight_g=n,
            )
            for n in ids
        ],
        CATEGORIES: [
            {"category_name_portuguese": "k0", "category_name_english": "toys"}
        ],
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables, files=PARTITIONS)


@pytest.mark.parametrize(
    "name",
    [
        "supply_demand_gap",
        "shipping_lane_performance",
        "seller_state_performance",
        "delay_by_distance",
        "delay_by_weight",
        "late_delivery_risk",
        "category_revenue",
        "mart_category_daily",
        "constraint_violations",
        "order_facts",
        "product_demand_classes",
    ],
)
def test_hot_key_rows_are_not_shuffled_to_single_task(
    cluster_like, skewed_dir, tmp_path, name
):
    with logged_tasks(cluster_like, tmp_path) as log:
        discover_queries()[name](cluster_like, skewed_dir).collect()
    assert log.most_rows_shuffled_to_a_task < SKEWED_ROWS / 4


def test_enforce_constraints_uses_skew_joins_for_hot_and_null_foreign_keys(
    cluster_like, skewed_dir, tmp_path
):
    tables = Tables(cluster_like, skewed_dir)
    records = tables.items.withColumns(
        {"record_id": col("order_id"), "reason": lit(None)}
    )
    with logged_tasks(cluster_like, tmp_path) as log, StagingArea(
        cluster_like, "keys"
    ) as staging:
        valid_records, _ = enforce_constraints(
            records, ITEMS, tables.source_tables(), staging
        )
        assert valid_records.count() == SKEWED_ROWS
    assert log.most_rows_shuffled_to_a_task < SKEWED_ROWS / 4
    assert "".join(log.final_plans).count("skew=true") == 2


def test_rollup_subtotals_do_not_expand_buyer_rows(spark, tmp_path):
    buyer_ids = range(2_000)
    tables = {
        ORDERS: [
            order(f"o{n}", "delivered", "2018-01-01", customer=f"c{n}")
            for n in buyer_ids
        ],
        ITEMS: [make_item(f"o{n}", product="p", price=1) for n in buyer_ids],
        CUSTOMERS: [
            {"customer_id": f"c{n}", "customer_unique_id": f"u{n}"} for n in buyer_ids
        ],
        PRODUCTS: [{"product_id": "p"}],
    }
    data_dir = write_tables(tmp_path, tables)
    with logged_tasks(spark, tmp_path) as log:
        report = discover_queries()["demand_rollup"](spark, data_dir).collect()
    assert [row.unique_customers for row in report] == [len(buyer_ids)] * 8
    assert log.most_rows_from_an_operator == len(buyer_ids)


def make_order_history(spark, folder, num_days):
    """Create tables with 20 orders per day through 2018-06-30, each with one item and update."""
    dates = [
        (date(2018, 6, 30) - timedelta(n // 20)).isoformat()
        for n in range(20 * num_days)
    ]
    orders = [
        order(f"o{n}", "shipped", day, promised=day) for n, day in enumerate(dates)
    ]
    folder.mkdir()
    tables = {
        ORDERS: orders,
        ITEMS: [
            make_item(f"o{n}", product=f"p{n}", price=1) for n in range(len(dates))
        ],
        PRODUCTS: [{"product_id": f"p{n}"} for n in range(len(dates))],
        ORDER_UPDATES: [update(n, day, orders[n]) for n, day in enumerate(dates)],
    }
    return Tables(spark, write_tables(folder, tables))


def make_recent_updates(spark):
    versions = [order(f"o{n}", "canceled", "2018-06-30") for n in range(10)]
    updates = [
        update(10**6 + n, "2018-06-30", version) for n, version in enumerate(versions)
    ]
    return table(spark, ORDER_UPDATES, updates)


def make_second_batch_runner(job, first_batch, second_batch):
    job.apply_batch(job.prepare(first_batch), 0)
    return lambda: job.apply_batch(job.prepare(second_batch), 1)


def monthly_fulfillment(t, folder):
    job = MonthlyFulfillmentStream(t.orders, folder)
    return make_second_batch_runner(job, t.order_updates, make_recent_updates(t.spark))


def overdue_orders(t, folder):
    job = OverdueOrdersStream(t.orders, folder)
    return make_second_batch_runner(job, t.order_updates, make_recent_updates(t.spark))


def status_activity(t, folder):
    job = StatusActivityStream(t.spark, folder)
    return make_second_batch_runner(job, t.order_updates, make_recent_updates(t.spark))


def category_daily(t, folder):
    new_items = table(
        t.spark,
        ITEMS,
        [make_item(f"o{n}", 2, product="p0", price=5) for n in range(10)],
    )
    job = CategoryDailyStream(t.orders, t.products, t.categories, folder)
    return make_second_batch_runner(job, t.items, new_items)


def mart_refresh(t, folder):
    order_store = OrderStore(t.spark, f"{folder}/orders")
    mart = CategoryDailyMart(order_store, f"{folder}/mart")
    order_store.load_snapshot(t.orders)
    mart.build(t.items, t.products, t.categories)
    order_store.merge(make_recent_updates(t.spark))
    return mart.refresh


@pytest.mark.parametrize(
    "job",
    [
        monthly_fulfillment,
        overdue_orders,
        status_activity,
        category_daily,
        mart_refresh,
    ],
)
def test_small_batch_shuffle_and_write_costs_do_not_grow_with_history(
    spark, tmp_path, job
):
    session, costs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for days in (40, 400):
        run_small_batch = job(
            make_order_history(session, tmp_path / f"data{days}", days),
            f"{tmp_path}/job{days}",
        )
        with logged_tasks(session, tmp_path) as log:
            run_small_batch()
        costs.append((log.rows_shuffled, log.rows_written))
    # The longer history adds 7,200 orders, but only 12 rows to a monthly aggregate table.
    assert min(costs[0]) > 0 and costs[1] == pytest.approx(costs[0], abs=12)


def test_lookup_reads_only_matching_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "ROW_GROUP_BYTES", 20_000)
    versioned_table = VersionedTable(
        spark, str(tmp_path / "numbers"), key=lookup.LookupKey("id")
    )
    versioned_table.replace(spark.range(300_000))
    with logged_tasks(spark, tmp_path) as log:
        assert sorted(versioned_table.lookup(spark.range(-1, 3)).collect()) == [
            (0,),
            (1,),
            (2,),
        ]
    assert log.rows_read < 15_000


@pytest.mark.parametrize(
    "job",
    [
        lambda records, folder: load.load_records(
            records, Warehouse(records.sparkSession, folder)
        ),
        lambda records, folder: load.load_records(
            records, Warehouse(records.sparkSession, folder), True
        ),
        lambda records, folder: CsvIngest(records.sparkSession, folder).apply_batch(
            records, 0
        ),
    ],
    ids=["plain", "with constraints", "streamed"],
)
def test_load_parses_records_once(spark, tiny_dir, tmp_path, job):
    with logged_tasks(spark, tmp_path) as log:
        job(Tables(spark, tiny_dir).csv_records, str(tmp_path / "tables"))
    assert "".join(log.final_plans).count("regexp_extract_all") == 1


def test_stages_all_tables_and_outcomes_without_buffering_records(spark, tmp_path):
    # Synthetic data: each file has a header, a record of empty fields and a malformed record.
    records = [
        {
            "source_table": name,
            "file_name": f"f{file_no}",
            "record_no": record_no,
            "record_text": text,
        }
        for file_no in range(5)
        for name, spec in SOURCE_TABLES.items()
        for record_no, text in enumerate(["header", "," * (len(spec.columns) - 1), '"'])
    ]
    validated = validate_records(
        Tables(spark, write_tables(tmp_path, {CSV_RECORDS: records})).csv_records
    )
    original_conf = spark.conf.getAll
    with StagingArea(spark, "records") as staging:
        with logged_tasks(spark, tmp_path) as log:
            staged = stage_records(validated, staging)
        outcome_counts = staged.groupBy("source_table", "outcome").count().collect()
    assert [row["count"] for row in outcome_counts] == [5] * 27
    assert log.most_memory_of_a_task == 0
    assert spark.conf.getAll == original_conf
