"""Tests for versioned tables and change feed merges."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from freightlens import Tables
from freightlens.operators import frames
from freightlens.plans.incremental import CategoryDailyMart, OrderStore
from freightlens.queries.plain_sql import load_sql
from freightlens.sources import versioned
from freightlens.sources.lookup import LookupKey
from freightlens.sources.schemas import (
    CATEGORIES,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)
from freightlens.sources.storage import HadoopStorage
from freightlens.sources.versioned import BatchLog, VersionedTable
from tests.builders import make_item, order, collect_rows, table, update
from tests.comparison import assert_matches_sql


def test_versioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), concat(lit("p"), col("id") % 3))
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(spark.range(6))
    target.replace(spark.range(30, 31), ["p0", "p1"], source="test")
    assert sorted(collect_rows(target.read())) == [(2,), (5,), (30,)]
    assert (target.note("source"), target.read(["p1"]).count()) == ("test", 0)
    assert target.unused_folders() == []
    assert [path[-2:] for path in target.unused_folders(keep_versions=1)] == [
        "p0",
        "p1",
    ]
    with pytest.raises(ValueError, match="outside the periods"):
        target.replace(spark.range(3), ["p0"])
    assert target.latest().number == 2


def test_batch_log_writes_are_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), spark.range(0).schema, LookupKey("id"))
    assert log.read().count() == 0
    for batch_id in (0, 1, 1):
        log.write(spark.range(3), batch_id)
    assert (log.read().count(), log.lookup(spark.range(9), before=1).count()) == (6, 3)


def test_batch_log_compaction_cleans_up_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    previous_run_log, log = (
        BatchLog(spark, str(tmp_path), spark.range(0).schema, LookupKey("id"))
        for _ in range(2)
    )
    previous_run_log.write(spark.range(1), 0)
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    for batch_id in range(1, 10):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(log.read().collect()) == spark.range(10).collect()
    assert log.lookup(spark.range(10), before=9).count() == 9
    assert len(log.latest().folders) <= 3 and log.unused_folders() == [
        str(previous_run_dir)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2**20], ids=["large batches", "small batches"]
)
def test_merge_is_order_independent_and_idempotent(
    spark, messy_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tables = Tables(spark, messy_dir)
    store = OrderStore(spark, str(tmp_path))
    store.load_snapshot(tables.orders)
    for remainder in (2, 0, 1):
        assert store.merge(
            tables.order_updates.filter(col("update_id") % 3 == remainder)
        )
    assert store.merge(tables.order_updates) == set()
    assert_matches_sql(store.read(), load_sql("upsert_orders"), messy_dir)


@pytest.fixture
def store(spark, tmp_path):
    purchase_dates = {
        "moved": "2018-01-05",
        "canceled": "2018-02-05",
        "untouched": "2018-03-05",
    }
    orders = [
        order(order_id, purchased=day) for order_id, day in purchase_dates.items()
    ]
    store = OrderStore(spark, str(tmp_path / "orders"))
    store.load_snapshot(table(spark, ORDERS, orders * 2))
    return store


@pytest.fixture
def changes(spark):
    rows = [
        update(1, "2018-06-01", order("moved", purchased="2018-04-09")),
        update(3, "2018-06-01", order("canceled", "canceled", "2018-02-05")),
        update(2, "2018-06-01", order("canceled", "shipped", "2018-02-05")),
        update(4, "2018-06-01", order("new", purchased="2018-05-01")),
    ]
    return table(spark, ORDER_UPDATES, rows)


def test_failed_merge_leaves_previous_version_readable(store, changes):
    def fail_commit(*_):
        raise OSError("stopped on purpose")

    rows_before = sorted(store.read().collect())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(HadoopStorage, "create_atomically", fail_commit)
        store.merge(changes)
    assert sorted(store.read().collect()) == rows_before
    store.merge(changes)
    assert dict(collect_rows(store.read(), "order_id", "update_id")) == {
        "moved": 1,
        "canceled": 3,
        "new": 4,
        "untouched": None,
    }


def test_mart_refresh_rewrites_only_affected_month_partitions(
    spark, store, changes, tmp_path
):
    order_ids = ("moved", "canceled", "untouched", "new")
    item_tables = (
        table(
            spark,
            ITEMS,
            [make_item(order_id, product="p", price=10) for order_id in order_ids],
        ),
        table(spark, PRODUCTS, [{"product_id": "p"}]),
        table(spark, CATEGORIES),
    )
    mart = CategoryDailyMart(store, str(tmp_path / "mart"))
    mart.build(*item_tables)
    march_files = mart.table.read(["2018-03"]).inputFiles()

    store.merge(changes)
    assert mart.refresh() == {"2018-01", "2018-02", "2018-04", "2018-05"}
    assert mart.refresh() == set()
    assert mart.table.read(["2018-03"]).inputFiles() == march_files
    assert sorted(collect_rows(mart.read(), "order_date", "daily_revenue")) == [
        (date(2018, 3, 5), 20.0),
        (date(2018, 4, 9), 10.0),
        (date(2018, 5, 1), 10.0),
    ]
