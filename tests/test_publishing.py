"""Tests that published exports and tables are visible to other sessions and external readers."""

import csv

import pytest
from pyspark.errors import PySparkException

from gravamen.errors import BadSettings, GateFailed
from gravamen.plans import dashboard_files, descriptions
from gravamen.plans import warehouse as building
from gravamen.plans.warehouse import RAW, Warehouse
from gravamen.queries import warehouse, warehouse_sql
from gravamen.sources.csv_files import CsvExport, ExportSet
from gravamen.storage.catalog import CatalogSchema
from gravamen.storage.files import Folder
from gravamen.storage.table import Table
from tests.support import complaint, make_raw_df, records, collect_sorted


def test_external_reader_sees_only_latest_complete_export(spark, tmp_path):
    export = CsvExport(spark, tmp_path / "numbers")
    export.replace(spark.range(3))
    export.replace(spark.range(10, 13))
    with pytest.raises(PySparkException):
        export.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted(spark.read.csv(export.path, header=True)) == [
        ("10",),
        ("11",),
        ("12",),
    ]


@pytest.fixture
def stop_before_showing(monkeypatch):
    """Simulate a job interruption by failing the next rename to the given name."""
    original_reveal = Folder.reveal

    def inject_failure(target_name):
        def failing_reveal(folder, pending, name):
            if name == target_name:
                monkeypatch.undo()
                raise InterruptedError
            original_reveal(folder, pending, name)

        monkeypatch.setattr(Folder, "reveal", failing_reveal)

    return inject_failure


def test_rerun_completes_swap_interrupted_between_renames(
    spark, tmp_path, stop_before_showing
):
    export = CsvExport(spark, tmp_path / "numbers")
    export.replace(spark.range(1))
    stop_before_showing("numbers")
    with pytest.raises(InterruptedError):
        export.replace(spark.range(7, 8))
    assert not (tmp_path / "numbers").exists() and collect_sorted(export.read()) == [
        ("7",)
    ]
    with pytest.raises(PySparkException):
        CsvExport(spark, export.path).replace(
            spark.sql("SELECT string(raise_error('no')) AS id")
        )
    assert collect_sorted(spark.read.csv(export.path, header=True)) == [("7",)]


def test_partially_swapped_export_set_is_recovered(
    spark, tmp_path, stop_before_showing
):
    def publish(version):
        exports = ExportSet(spark, tmp_path)
        df = spark.sql(f"SELECT {version} AS id")
        exports.swap_in({name: exports.export(name).prepare(df) for name in "abc"})

    publish(1)
    stop_before_showing("b")
    with pytest.raises(InterruptedError):
        publish(2)
    for _ in range(2):
        ExportSet(spark, tmp_path).finish_swaps()
        actual_df = spark.read.csv(
            [f"{tmp_path}/{name}" for name in "abc"], header=True
        )
        assert collect_sorted(actual_df) == [("2",)] * 3


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(BadSettings):
            CsvExport(spark, path).replace(spark.range(1))


def test_manifest_matches_exported_files_and_marts(spark, duck, data_dir, tmp_path):
    manifest = records(warehouse.export_dashboard_files(spark, data_dir, str(tmp_path)))
    assert {entry["export_name"] for entry in manifest} == {
        *dashboard_files.MARTS,
        "topic_summary",
    }
    assert CsvExport(spark, tmp_path / "manifest").read().count() == len(manifest)
    for entry in manifest:
        reference = duck.sql(getattr(warehouse_sql, entry["export_name"].upper()))
        expected_rows, exported_rows = reference.fetchall(), []
        for path in (tmp_path / entry["export_name"]).glob("*.csv"):
            with path.open(newline="") as file:
                header, *file_rows = csv.reader(file)
            assert header == reference.columns == entry["header"].split(",")
            exported_rows += file_rows
        cells = [cell for row in expected_rows for cell in row]
        assert entry["record_count"] == len(exported_rows) == len(expected_rows)
        assert entry["empty_cells"] == sum(row.count("") for row in exported_rows)
        assert entry["empty_cells"] == sum(cell in (None, "") for cell in cells)
        assert entry["text_length"] == sum(
            len(cell) for cell in cells if isinstance(cell, str)
        )


def test_catalog_describes_all_tables_across_sessions(spark, duck, data_dir, tmp_path):
    data_dictionary = records(
        warehouse.publish_warehouse_catalog(spark, data_dir, "described", tmp_path)
    )
    assert all(
        entry.pop("description") and entry.pop("data_type") for entry in data_dictionary
    )
    expected = []
    for name in descriptions.TABLE_DESCRIPTIONS:
        table = duck.sql(getattr(warehouse_sql, name.upper())).to_arrow_table()
        expected += [
            (name, col, len(table), table[col].null_count) for col in table.column_names
        ]
    assert len(descriptions.TABLE_DESCRIPTIONS) == 14
    assert sorted(tuple(entry.values()) for entry in data_dictionary) == sorted(
        expected
    )
    assert spark.newSession().catalog.getTable("described.company_risk").description


def test_catalog_table_exposes_only_latest_valid_version(spark, tmp_path, monkeypatch):
    def publish(*complaints, **options):
        sources = {RAW: make_raw_df(spark, complaints)}
        Warehouse(tmp_path / "with space", sources, "versions").build(
            "complaint_fact", **options
        )

    def read_from_catalog():
        return collect_sorted(
            spark.newSession().table("versions.complaint_fact"), "complaint_id"
        )

    publish()
    assert read_from_catalog() == []
    publish(complaint("1"), complaint("2", date_received="2025-01-01"))
    publish(complaint("3"), complaint("4", date_received=None))
    with pytest.raises(GateFailed, match="unreadable"):
        publish(complaint("5", date_received="soon"), strict=True)
    require_rows = building._require_rows
    monkeypatch.setattr(
        building, "_require_rows", lambda name, df, n: require_rows(name, df, n + 1)
    )
    with pytest.raises(GateFailed, match="were written"):
        publish(complaint("6"))
    assert read_from_catalog() == [("3",), ("4",)]
    direct_read_df = spark.read.schema("complaint_id string").parquet(
        f"{tmp_path}/with space/complaint_fact"
    )
    assert direct_read_df.isEmpty()


def test_schema_change_preserves_table_name_and_old_files(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    catalog = CatalogSchema(spark, "changing", tmp_path)
    for df in (spark.sql("SELECT 1 AS a"), spark.sql("SELECT 'x' AS a, 2 AS b")):
        table.replace(df)
        catalog.point_to("t", table, "A table.", {"a": "It's first.", "b": "Second."})
        assert collect_sorted(spark.table("changing.t")) == collect_sorted(df)
    assert len(table.unused_folders()) == 1
