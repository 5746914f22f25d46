"""Tests for raw CSV parsing and loading against a brute-force reference loader."""

from decimal import Decimal

import pytest

from freightlens import Tables
from freightlens.operators.constraints import VIOLATION_TYPES, constraint_violations
from freightlens.plans import load
from freightlens.queries import loading
from freightlens.sources import csv_records
from freightlens.sources.csv_files import MissingTablesError
from freightlens.sources.schemas import CSV_RECORDS, CUSTOMERS, ORDERS, SOURCE_TABLES
from freightlens.sources.warehouse import Warehouse
from tests import csv_by_hand
from tests.builders import collect_rows, table
from tests.comparison import assert_same_rows

# Synthetic test data: most of these records are intentionally malformed.
RAW_RECORDS_BY_TABLE = {
    "customers": [
        'c1,u1,01037,"São Paulo, ""centro""",SP',
        "c1,u9,,,",
        "c2,,,,",
        'c2,u2,"", a\\b ,',
        ",u3,,,",
        'c4,u4,1,Rio "Velho",RJ',
        'c5,u5,1,"Rio" ,RJ',
        'c6,u6,1,"cut off',
        "c7,u7,1,x,SP,",
        "",
    ],
    "sellers": ["s1,,,", "s1,,,"],
    "product_categories": [],
    "products": [
        "p1,,-0,007,2147483647,0.005,-0.005,99999999.994,1." + "0" * 60 + "1",
        *(
            f"p,,{n},,,,,,"
            for n in ("2147483648", "+1", " 1", "1.0", "1e3", "١", "1\n", "-")
        ),
        *(
            f"p,,,,,{n},x,,"
            for n in ("99999999.995", ".5", "5.", "NaN", "1.2.3", "9" * 50)
        ),
    ],
    "shop_orders": [
        "o1,c1,delivered,2017-10-15 00:30:00,,,,2017-10-20 23:59:59",
        'o2,,"two\r\nlines","2016-02-29 00:00:00",,,,2017-10-15',
        "o3,c4,,,,,,",
        "o3,c2,,,,,,",
        "o4,c4,,,,,,",
        *(
            f"o,,,{time},,,,"
            for time in (
                *("2017-02-29 00:00:00", "2017-01-01 24:00:00", "2017-01-01 23:59:60"),
                *(
                    "2017-01-01",
                    "2017-1-01 00:00:00",
                    "2017-01-01T00:00:00",
                    "0000-01-01 00:00:00",
                ),
            )
        ),
        *(
            f"o,,,,,,,{day}"
            for day in ("2017-13-01", "2017-01-01 25:00:00", "01/02/2017")
        ),
    ],
    "order_items": [
        "o1,1,p1,s1,,1,2",
        "o1,01,,,,,",
        "o1,2,p,,,,",
        "o4,1,,,,,",
        "o1,,,,,,",
    ],
    "order_payments": ["o3,1,card,1,10.10", "o9,1,,,"],
    "order_reviews": [
        *(f"r{score},o1,{score},,,," for score in ("", 0, 1, 5, 6, 32767, 32768)),
        "r,o9,0,,,,",
        'long,o1,3,NULL,"' + 'so ""good"",\n' * 20_000 + '",,',
    ],
    "geolocation": [",,,,", ",,,,", "1,-23.5456789,9999.9999994,,", "1,10000,0,,"],
    "unknown_table": ['"'],
}


@pytest.fixture(params=["built", "delivered"])
def records(request, spark, small_dir):
    if request.param == "delivered":
        return Tables(spark, small_dir).csv_records
    return make_csv_records(spark)


def make_csv_records(spark):
    rows = [
        {
            "source_table": name,
            "file_name": f"{name}.csv",
            "record_no": n,
            "record_text": text,
        }
        for name, raw_records in RAW_RECORDS_BY_TABLE.items()
        for n, text in enumerate(["any,header", *raw_records])
    ]
    return table(
        spark, CSV_RECORDS, [row | {"record_id": n} for n, row in enumerate(rows)]
    )


def test_loaded_and_quarantined_rows_match_reference_loader(spark, records, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    report = load.load_records(records, warehouse)

    raw_records = records.collect()
    counts = []
    rejections = []
    for name, spec in SOURCE_TABLES.items():
        parsed = csv_by_hand.parse_records(raw_records, spec)
        accepted = [tuple(row.values()) for _, row, _, _ in parsed if row]
        rejections += [
            (*record, reason, column) for record, _, reason, column in parsed if reason
        ]
        null_count = sum(row.count(None) for row in accepted)
        counts.append((name, len(accepted), len(parsed) - len(accepted), null_count))
        assert warehouse.read(name).schema == spec.schema
        assert_same_rows(warehouse.read(name).collect(), accepted)
    assert_same_rows(warehouse.read(load.QUARANTINE_TABLE).collect(), rejections)
    assert collect_rows(report) == sorted(counts)


def test_constraint_enforcement_matches_reference_loader(spark, records, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    report = load.load_records(records, warehouse, constraints=True)

    expected_tables, outcome_counts = csv_by_hand.load_with_constraints(
        records.collect()
    )
    assert collect_rows(report) == sorted(
        (name, *(counts[outcome] for outcome in ("loaded", *VIOLATION_TYPES)))
        for name, counts in outcome_counts.items()
    )
    for name, rows in expected_tables.items():
        assert_same_rows(
            warehouse.read(name).collect(), [tuple(row.values()) for row in rows]
        )
    violations = constraint_violations(warehouse.tables.source_tables())
    assert collect_rows(violations, "violations") == [(0,)] * 23


def test_load_overwrites_tables_unless_source_tables_are_missing(
    spark, tiny_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "shop")
    warehouse.replace("sellers", Tables(spark, tiny_dir).sellers)
    count_before = spark.table("shop.sellers").count()

    incomplete_df = make_csv_records(spark).filter(
        "source_table NOT IN ('products', 'customers')"
    )
    with pytest.raises(MissingTablesError, match="customers, products"):
        load.load_records(incomplete_df, warehouse)
    assert spark.table("shop.sellers").count() == count_before

    load.load_records(make_csv_records(spark), warehouse)
    assert collect_rows(spark.table("shop.sellers"), "seller_id") == [("s1",), ("s1",)]


def reference_conformed_rows(records, spec):
    parsed = csv_by_hand.parse_records(records, spec)
    return [
        decimals_to_floats((record.record_id, *row.values()))
        for record, row, _, _ in parsed
        if row
    ]


def test_conform_orders_preserves_record_ids(spark, small_dir):
    expected = reference_conformed_rows(
        Tables(spark, small_dir).csv_records.collect(), ORDERS
    )
    assert_same_rows(loading.conform_orders(spark, small_dir).collect(), expected)


def test_conform_schema_covers_all_source_tables(spark, small_dir):
    records = Tables(spark, small_dir).csv_records.collect()
    conformed = loading.conform_schema(spark, small_dir).collect()
    for name, spec in SOURCE_TABLES.items():
        rows = [row.asDict() for row in conformed if row.source_table == name]
        actual = [
            tuple(row.pop(column) for column in ("record_id", *spec.columns))
            for row in rows
        ]
        assert_same_rows(actual, reference_conformed_rows(records, spec))
        assert {value for row in rows for value in row.values()} == {name, None}


def decimals_to_floats(row):
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def test_rejected_records_include_source_location(spark, medium_dir):
    raw_records = Tables(spark, medium_dir).csv_records.collect()
    expected = [
        (*record[:-1], reason, column)
        for spec in SOURCE_TABLES.values()
        for record, _, reason, column in csv_by_hand.parse_records(raw_records, spec)
        if reason
    ]
    assert_same_rows(
        loading.rejected_csv_records(spark, medium_dir).collect(), expected
    )


def test_conform_schema_accepts_header_aliases(spark):
    for header in ("customer_zip_code", "customer_zip_code_prefix"):
        columns = [
            name.replace("customer_zip_code", header) for name in CUSTOMERS.columns
        ]
        raw_df = spark.createDataFrame([("c", "u", "01037", "", "SP")], columns)
        conformed_df = csv_records.conform_schema(raw_df, CUSTOMERS)
        assert conformed_df.columns == CUSTOMERS.columns
        assert collect_rows(conformed_df) == [("c", "u", "01037", None, "SP")]


def test_null_and_duplicate_keys_are_reported(spark, empty_dir):
    keys = [("a", "u"), ("a", None), ("a", "u"), (None, "u"), (None, "u")]
    customers = table(
        spark, CUSTOMERS, [dict(zip(CUSTOMERS.columns, key)) for key in keys]
    )
    tables = Tables(spark, empty_dir).source_tables() | {"customers": customers}
    assert set(
        collect_rows(constraint_violations(tables).filter("violations > 0"))
    ) == {
        ("customers", "not_null", 3),
        ("customers", "primary_key", 2),
    }
