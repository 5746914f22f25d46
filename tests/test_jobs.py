"""Tests for the audit, publish, export and full refresh jobs, and the CLI."""

import csv
from pathlib import Path

import pytest

from freightlens import Tables, cli
from freightlens.plans import audit, export, load, publish, refresh
from freightlens.queries.plain_sql import load_sql
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.csv_files import MissingTablesError, write_source_table
from freightlens.sources.schemas import SOURCE_TABLES
from freightlens.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb


def read_rows(export_dir: Path) -> list[dict]:
    rows = []
    for part_file in sorted(export_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture(scope="module")
def delivery(spark, messy_dir, tmp_path_factory) -> str:
    source_dir = str(tmp_path_factory.mktemp("delivery"))
    for spec in SOURCE_TABLES.values():
        write_source_table(Tables(spark, messy_dir).read(spec), spec, source_dir)
    return source_dir


@pytest.fixture(scope="module")
def refreshed(spark, delivery, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("refresh")
    refresh.full_refresh(spark, delivery, str(output_dir))
    return output_dir


def test_audit_detail_tables_match_reference_sql(spark, messy_dir, tmp_path):
    findings = audit.run_audit(
        Tables(spark, messy_dir), Warehouse(spark, str(tmp_path))
    )
    assert len(findings) == 5
    for name in findings.keys() - {audit.SUMMARY_TABLE}:
        statement = load_sql(name.removeprefix("audit_"))
        assert_matches_sql(
            normalize_numeric_types(findings[name]), statement, messy_dir
        )


def test_republishing_overwrites_mart_table(spark, tiny_dir, messy_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for data_dir in (tiny_dir, messy_dir):
        publish.publish_mart(publish.EXEC_KPIS, Tables(spark, data_dir), warehouse)
        published_df = normalize_numeric_types(spark.sql("SELECT * FROM vw_exec_kpis"))
        assert_matches_sql(published_df, load_sql("mart_exec_kpis"), data_dir)
    unregistered_warehouse = Warehouse(spark, str(tmp_path), "another_catalog")
    months_df = unregistered_warehouse.read(publish.EXEC_KPIS, "order_month")
    assert (months_df.columns, months_df.count()) == (
        ["order_month"],
        published_df.count(),
    )


@pytest.mark.parametrize(
    ("name", "statement", "order_by"),
    [
        ("exec_kpis", "mart_exec_kpis", "order_month"),
        ("seller_scorecard", "mart_seller_scorecard", "performance_rank, seller_id"),
        ("regional_demand", "regional_state_names", "total_revenue DESC NULLS FIRST"),
        ("category_daily", "mart_category_daily", "order_date, category"),
    ],
)
def test_export_matches_sorted_mart(refreshed, name, statement, order_by):
    sorted_mart_sql = f"SELECT * FROM ({load_sql(statement)}) ORDER BY {order_by}"
    expected = (
        connect_duckdb(str(refreshed / "warehouse")).execute(sorted_mart_sql).fetchall()
    )
    exported = read_rows(refreshed / "exports" / name)
    assert len(exported) == len(expected) > 0
    for row, expected_row in zip(exported, expected):
        for text, value in zip(row.values(), expected_row, strict=True):
            if isinstance(value, float):
                assert float(text) == pytest.approx(value, abs=1e-9)
            else:
                assert text == ("" if value is None else str(value))


def test_refresh_loads_all_rows_and_daily_exports_reconcile(
    spark, messy_dir, refreshed
):
    for name in SOURCE_TABLES:
        loaded = connect_duckdb(str(refreshed / "warehouse")).table(name).fetchall()
        source = connect_duckdb(messy_dir).table(name).fetchall()
        assert_same_rows(
            loaded, [[None if cell == "" else cell for cell in row] for row in source]
        )

    totals = export.compute_control_totals(spark, str(refreshed / "exports")).collect()
    totals_by_export = {row.export_name: row for row in totals}
    assert all(totals_by_export[name].row_count > 0 for name in export.ALL_EXPORTS)
    assert (
        totals_by_export["category_daily"][2:] == totals_by_export["anomaly_flags"][2:]
    )


def fail(*_):
    raise RuntimeError("stopped on purpose")


def test_failed_refresh_resumes_and_produces_same_exports(
    spark, delivery, refreshed, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(export, "export_forecast", fail)
        refresh.full_refresh(spark, delivery, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(load, "load_files", fail)
        refresh.full_refresh(spark, delivery, str(tmp_path))
        for name in export.ALL_EXPORTS:
            assert read_rows(tmp_path / "exports" / name) == read_rows(
                refreshed / "exports" / name
            )

        # A completed run leaves nothing to resume, so the next run repeats the load step.
        with pytest.raises(RuntimeError, match="on purpose"):
            refresh.full_refresh(spark, delivery, str(tmp_path))


def test_refresh_with_missing_input_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingTablesError, match="geolocation"):
        refresh.full_refresh(spark, str(tmp_path / "nowhere"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_failed_export_is_reported_and_manifest_lists_successes(
    spark, refreshed, tmp_path
):
    warehouse = Warehouse(spark, str(refreshed / "warehouse"))
    partial_export_dir = tmp_path / "anomaly_flags"
    partial_export_dir.mkdir()
    (partial_export_dir / "part-00000.csv").write_text("order_date\n2017-01-01\n")

    def read_mart_or_fail(name):
        return fail() if name == publish.SELLER_SCORECARD else warehouse.read(name)

    for _ in range(2):
        with pytest.raises(export.ExportError, match="seller_scorecard"):
            export.export_marts(spark, read_mart_or_fail, str(tmp_path))
    manifest = export.export_manifest(spark, str(tmp_path)).collect()
    assert [row.column_count for row in manifest] == [11, None, 10, 4, None, None]
    assert [row.present for row in manifest] == [True, False, True, True, False, False]
    assert manifest[0].row_count == warehouse.read(publish.EXEC_KPIS).count()
    bytes_on_disk = sum(
        part.stat().st_size for part in (tmp_path / "exec_kpis").glob("part-*")
    )
    assert manifest[0].size_bytes == bytes_on_disk


def test_cli_lists_and_runs_queries(spark, refreshed, tmp_path, capsys):
    cli.main(["list"])
    assert "top_cities" in capsys.readouterr().out
    cli.main(
        ["query", "top_cities", str(refreshed / "warehouse"), "--csv", str(tmp_path)]
    )
    assert len(read_rows(tmp_path / "top_cities")) == 20
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", str(tmp_path)])
