"""Test writing, reading and loading CSV files."""

import csv
import random
import re
from collections import Counter, defaultdict

import pytest

from freightlens import Tables
from freightlens.operators import frames
from freightlens.plans import load
from freightlens.queries.exports import reviews_csv_round_trip
from freightlens.sources import csv_files, csv_splitting
from freightlens.sources.csv_lines import read_file_lines
from freightlens.sources.schemas import REVIEWS, SOURCE_TABLES
from freightlens.sources.staging import StagingArea
from freightlens.sources.warehouse import Warehouse
from tests import csv_by_hand
from tests.builders import review, collect_rows, table
from tests.comparison import assert_same_rows
from tests.task_log import logged_tasks

# Synthetic data: strings that CSV writers and readers often mishandle.
EDGE_CASE_TEXTS = [
    *(
        "NULL",
        "null",
        "NaN",
        "007",
        "1e5",
        "#comment",
        "  padded  ",
        " ",
        "\t",
        "ação 🎉",
    ),
    *(
        "a,b",
        '"',
        '""',
        '"quoted"',
        'say "hi", twice',
        "\\",
        '\\"',
        "ends in \\",
        "\\N",
        "'",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r\n",
        "\r",
        "\n\nblank\n\n",
        '",\n"',
    ),
    *("nul\x00char", "﻿mark", "line separator", "x" * 200_000),
]


def make_edge_case_reviews(spark):
    rows = [
        review("o", 5, text, "2017-10-15 00:30:00.25")
        | {"review_comment_message": text}
        for text in [*EDGE_CASE_TEXTS, "", None]
    ]
    return table(spark, REVIEWS, rows)


def collect_with_empty_as_null(df):
    return [
        tuple(None if value == "" else value for value in row) for row in df.collect()
    ]


@pytest.fixture(params=["whole files", "split files"])
def reader(request, spark):
    """Return the default session or one that splits even small test files across tasks."""
    return (
        spark
        if request.param == "whole files"
        else session_with_block_size(spark, 8_000)
    )


def session_with_block_size(spark, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


@pytest.mark.parametrize("files", [1, 5])
def test_round_trip_preserves_edge_case_text(spark, reader, tmp_path, files):
    reviews = make_edge_case_reviews(spark)
    output_dir = str(tmp_path / "reviews")
    csv_files.write_csv(reviews.repartition(files), output_dir)
    typed_df = csv_files.read_source_table(reader, [output_dir], REVIEWS)
    assert_same_rows(typed_df.collect(), collect_with_empty_as_null(reviews))
    raw_df = csv_files.read_csv(reader, output_dir).select("review_id")
    assert_same_rows(
        raw_df.collect(), collect_with_empty_as_null(reviews.select("review_id"))
    )


@pytest.mark.parametrize(
    ("block_bytes", "zone_lines"), [(10**6, 10**6), (700, 3), (1_900, 1)]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, block_bytes, zone_lines
):
    monkeypatch.setattr(csv_splitting, "LINES_PER_ZONE", zone_lines)
    monkeypatch.setattr(csv_splitting, "MAX_RECORD_LINES", 20)
    # Synthetic data: quoted text that looks like records, unbalanced quotes, and lines that could
    # either open or close a quoted field.
    fields = [
        "a",
        "",
        '""',
        '"\n"',
        '"x,y\r\nz"',
        '"""\n"",""\n,"',
        '12" pizza',
        '"a"b"c',
        '"open',
    ]
    fields += ['"' + "1,2,3\n" * 12 + '"', '"\n' * 7]
    rng = random.Random(4)
    files = {
        name: "".join(
            ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n"])
            for _ in range(150)
        )
        for name in "ab"
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    session = session_with_block_size(spark, block_bytes)
    with StagingArea(session, "lines") as staging:
        lines = read_file_lines(session, {"any": [str(tmp_path)]}, staging)
        assert len(lines.inputFiles()) >= sum(map(len, files.values())) / block_bytes
        actual = csv_splitting.assemble_records(lines, staging).collect()
    assert sorted(
        (row.file_name[-1], row.record_no, row.record_text) for row in actual
    ) == [
        (name, *record)
        for name, text in files.items()
        for record in csv_by_hand.split_records(text, 20)
    ]


def read_records_with_task_metrics(spark, path):
    """Return a file's numbered records and the task metrics for assembling them from lines."""
    with StagingArea(spark, "lines") as staging:
        lines = read_file_lines(spark, {"any": [str(path)]}, staging)
        with logged_tasks(spark, path.parent) as log:
            records = collect_rows(
                csv_splitting.assemble_records(lines, staging),
                "record_no",
                "record_text",
            )
    return sorted(records), log


def test_task_memory_does_not_grow_with_multiline_field_length(spark, tmp_path):
    peak_memory = []
    for num_lines in (30, 3_000):
        # Synthetic data: 100 records, each spanning num_lines lines.
        record, path = (
            '1,"' + "text\n" * (num_lines - 1) + '"',
            tmp_path / f"{num_lines}.csv",
        )
        path.write_text(f"{record}\n" * 100)
        records, log = read_records_with_task_metrics(spark, path)
        assert records == [(index * num_lines, record) for index in range(100)]
        peak_memory.append(log.most_memory_with_broadcasts)
    assert peak_memory[1] < 1.2 * peak_memory[0]


@pytest.mark.parametrize("page_lines", [1, 5])
@pytest.mark.parametrize("fits", [True, False])
def test_assembles_records_across_pages_and_respects_broadcast_limit(
    spark, tmp_path, monkeypatch, page_lines, fits
):
    monkeypatch.setattr(csv_splitting, "LINES_PER_PAGE", page_lines)
    if not fits:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    # Synthetic data: records of 1 to 15 lines, interleaved with unquoted and malformed records.
    text = "".join(
        f'{n},"' + f"line {n}\n" * n + '"\nplain,x\n12" pizza,x\n' for n in range(15)
    )
    (tmp_path / "file.csv").write_text(text)
    records, log = read_records_with_task_metrics(spark, tmp_path / "file.csv")

    assert records == list(
        csv_by_hand.split_records(text, csv_splitting.MAX_RECORD_LINES)
    )
    join_strategies = re.findall(
        r"^(\w+Join) .*\bpage#", log.final_plans[-1], re.MULTILINE
    )
    assert set(join_strategies) == {"BroadcastHashJoin" if fits else "SortMergeJoin"}


def test_output_is_readable_by_stdlib_csv_reader(spark, tmp_path):
    csv_files.write_csv(make_edge_case_reviews(spark), str(tmp_path / "reviews"))
    csv.field_size_limit(10**6)
    messages = []
    for part_file in (tmp_path / "reviews").glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            messages += [
                row["review_comment_message"]
                for row in csv.DictReader(file, strict=True)
            ]
    assert sorted(messages) == sorted([*EDGE_CASE_TEXTS, "", ""])


def test_round_trip_preserves_all_reviews(spark, small_dir):
    expected = collect_with_empty_as_null(Tables(spark, small_dir).reviews)
    assert_same_rows(reviews_csv_round_trip(spark, small_dir).collect(), expected)


def test_failed_write_preserves_existing_table_and_export(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    export_dir = str(tmp_path / "export")
    failing_df = spark.range(0, 1_000, numPartitions=4).selectExpr(
        "1 div (id - 900) AS id"
    )
    for write, read in [
        (
            lambda df: warehouse.replace("numbers", df),
            lambda: warehouse.read("numbers"),
        ),
        (
            lambda df: csv_files.write_csv(df, export_dir),
            lambda: csv_files.read_csv(spark, export_dir),
        ),
    ]:
        write(spark.range(3))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
        assert read().count() == 3
        write(spark.range(5))
        assert read().count() == 5
    assert {path.name for path in tmp_path.iterdir()} == {
        "_replaced",
        "export",
        "numbers.parquet",
    }


def test_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    for name in ("notes.txt", "sellers.parquet"):
        (tmp_path / name).write_text("kept")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).replace("sellers", spark.range(1))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["kept", "kept"]


@pytest.fixture
def delivery(tmp_path):
    """Create a directory with a header-only CSV per table, using the shop system's file names."""
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for name, spec in SOURCE_TABLES.items():
        header = ",".join(
            spec.source_headers.get(column, column) for column in spec.columns
        )
        (input_dir / f"myshop_{csv_files.SHOP_FILE_NAMES[name]}.csv").write_text(
            f"{header}\n"
        )
    (input_dir / "former_sellers.csv").write_text("not,part\nof,it\n")
    return input_dir


def test_load_accepts_both_header_formats_and_quarantines_bad_records(
    reader, delivery, tmp_path
):
    # Synthetic data: the last two payments are intentionally malformed.
    with (delivery / "myshop_order_payments_dataset.csv").open("a") as file:
        file.write('"007",1,"gift\ncard",,10.50\no2,one,card,1,1\no3,1\n')
    with (delivery / "myshop_orders_dataset.csv").open("a") as file:
        file.write("007,c,created,2017-10-15 00:30:00,,,,2017-10-20 00:00:00\n")
    (delivery / "sellers_00001.csv").write_bytes(
        "﻿seller_id,seller_zip_code,seller_city,seller_state\r\ns,01037,São Paulo,SP\r\n".encode()
    )
    warehouse = Warehouse(reader, str(tmp_path / "warehouse"))
    report = load.load_files(str(delivery), warehouse)

    assert collect_rows(report.filter("row_count > 0")) == [
        ("order_payments", 1, 2, 1),
        ("sellers", 1, 0, 0),
        ("shop_orders", 1, 0, 3),
    ]
    assert collect_rows(warehouse.tables.sellers) == [("s", "01037", "São Paulo", "SP")]
    assert collect_rows(warehouse.tables.payments) == [
        ("007", 1, "gift\ncard", None, 10.5)
    ]
    rejected = collect_rows(warehouse.read(load.QUARANTINE_TABLE), "record_text")
    assert sorted(rejected) == [("o2,one,card,1,1",), ("o3,1",)]


def test_load_does_not_sort_parsed_records(spark, delivery, tmp_path):
    # Synthetic data: a single-line record, a two-line record and a malformed record.
    with (delivery / "myshop_sellers_dataset.csv").open("a") as file:
        file.write('s,1,x,SP\nt,2,"two\nlines",RJ\nu,3\n')
    with logged_tasks(spark, tmp_path) as log:
        report = load.load_files(
            str(delivery), Warehouse(spark, str(tmp_path / "warehouse"))
        )

    assert collect_rows(report.filter("row_count > 0")) == [("sellers", 2, 1, 0)]
    (staging_plan,) = [plan for plan in log.final_plans if " AS outcome" in plan]
    assert not re.search(r"^Sort \[.*outcome", staging_plan, re.MULTILINE)


def test_load_with_constraints_keeps_first_record_per_key(spark, delivery, tmp_path):
    # Synthetic data: duplicate keys, an orphaned record and a malformed record.
    header = "seller_id,seller_zip_code,seller_city,seller_state\n"
    (delivery / "sellers_1.csv").write_text(
        header + 's,1,first,\ns,2," ""second"", ",\n'
    )
    (delivery / "sellers_2.csv").write_text(header + "s,3,third,\n" * 20 + "t,4\n")
    with (delivery / "myshop_order_payments_dataset.csv").open("a") as file:
        file.write("unknown,1,card,1,10.50\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report = load.load_files(str(delivery), warehouse, constraints=True)

    assert [row for row in collect_rows(report) if any(row[1:])] == [
        ("order_payments", 0, 0, 0, 0, 1, 0),
        ("sellers", 1, 1, 0, 0, 0, 21),
    ]
    assert collect_rows(warehouse.tables.sellers) == [("s", "1", "first", None)]
    assert dict(
        collect_rows(
            warehouse.read(load.QUARANTINE_TABLE), "record_text", "broken_rule"
        )
    ) == {
        's,2," ""second"", ",': "duplicate_key",
        "s,3,third,": "duplicate_key",
        "t,4": "malformed",
        "unknown,1,card,1,10.50": "orphaned",
    }


def test_load_parses_third_party_files_strictly_and_consistently(
    reader, delivery, tmp_path
):
    # Synthetic data: mixed line endings, unclosed quotes and invalid value formats.
    header = "seller_id,seller_zip_code,seller_city,seller_state"
    seller_csvs = [
        f"{header}\r\n" + "lf,1,x,SP\n" * 1_000,
        f"{header}\n" + "crlf,1,x,SP\r\n" * 1_000,
        f'{header}\na,1,"x,SP\nb,2,c,SP\nc,3,"d",SP\n\n{header}\nd,1,x,"SP\ne,5,f,SP',
        'seller_state,note,"seller_city",seller_zip_code_prefix,seller_id\nRJ,?,Rio,9,reversed\n',
    ]
    for file_no, text in enumerate(seller_csvs):
        (delivery / f"shop [{file_no}]_sellers_dataset.csv").write_bytes(text.encode())
    invalid_records = {
        "order_payments": ['o,1,card,1,"10,50"', "o,2,card,1,1e3"],
        "orders": ["o,c,created,2017,,,,", "o,c,created,,,,,2017-10-20 junk"],
    }
    for name, records in invalid_records.items():
        with (delivery / f"myshop_{name}_dataset.csv").open("a") as file:
            file.write("\n".join(records))
    warehouse = Warehouse(reader, str(tmp_path / "warehouse"))
    load.load_files(str(delivery), warehouse)

    assert Counter(collect_rows(warehouse.tables.sellers)) == {
        ("lf", "1", "x", "SP"): 1_000,
        ("crlf", "1", "x", "SP"): 1_000,
        ("b", "2", "c", "SP"): 1,
        ("c", "3", "d", "SP"): 1,
        ("e", "5", "f", "SP"): 1,
        ("reversed", "9", "Rio", "RJ"): 1,
    }
    assert dict(
        collect_rows(warehouse.read(load.QUARANTINE_TABLE), "record_text", "reason")
    ) == {
        'a,1,"x,SP': "bad_quoting",
        'd,1,x,"SP': "bad_quoting",
        header: "repeated_header",
        **{
            record: "bad_value"
            for records in invalid_records.values()
            for record in records
        },
    }


@pytest.mark.parametrize(
    "header",
    [
        "seller_id,seller_state",
        "seller_id,seller_id,seller_zip_code,seller_city,seller_state",
    ],
)
def test_invalid_header_in_any_file_fails_load_before_writing(
    spark, delivery, tmp_path, header
):
    (delivery / "sellers_2.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match="header of sellers in .*sellers_2.csv"):
        load.load_files(str(delivery), Warehouse(spark, str(tmp_path / "warehouse")))
    assert not (tmp_path / "warehouse").exists()


def test_load_blocks_matches_reference_loader(spark, medium_dir, tmp_path):
    blocks = Tables(spark, medium_dir).csv_blocks
    warehouse = Warehouse(spark, str(tmp_path))
    load.load_blocks(blocks, warehouse)

    blocks_by_file = defaultdict(list)
    expected_rows = defaultdict(list)
    expected_rejected = []
    for block in sorted(blocks.collect()):
        blocks_by_file[block.source_table, block.file_name].append(block.block_text)
    for (name, _), block_texts in blocks_by_file.items():
        accepted, rejected = csv_by_hand.load_file(
            "".join(block_texts), SOURCE_TABLES[name]
        )
        expected_rows[name] += accepted
        expected_rejected += rejected
    for name in SOURCE_TABLES:
        assert Counter(warehouse.read(name).collect()) == Counter(expected_rows[name])
    quarantined = warehouse.read(load.QUARANTINE_TABLE).collect()
    assert sorted(row.record_text for row in quarantined) == sorted(expected_rejected)
