"""Test that CSV writes and reads round-trip arbitrary field values."""

import csv
import random

import pytest

from gravamen.errors import MissingColumnsError
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.archives import BulkExport
from gravamen.sources.csv_files import CsvExport, scan_csv
from gravamen.sources.snapshots import (
    list_snapshot_files,
    snapshot_records,
    write_snapshot,
)
from tests.support import (
    make_archive_row,
    assert_same_rows,
    csv_text,
    make_table_df,
    make_raw_df,
    records,
    make_snapshot_file_row,
    collect_sorted,
    make_zip_bytes,
)

CSV_FRAGMENTS = ['""', "\r\n", *"\"',\n\r\\ \t\0#aé😀\ufeff"]


@pytest.fixture(scope="module")
def noise():
    """Generate complaints with random sequences of CSV edge-case characters as field values."""
    rng = random.Random(7)
    return [
        {
            field: "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) or None
            for field in COMPLAINT_FIELDS
        }
        for _ in range(400)
    ]


def read_as_snapshot_and_archive(spark, text):
    files_df = make_table_df(
        spark,
        "snapshot_files",
        [make_snapshot_file_row(1, "a.csv", "2026-01-01", text)],
    )
    archives_df = make_table_df(
        spark, "bulk_archives", [make_archive_row(1, make_zip_bytes({"a.csv": text}))]
    )
    return snapshot_records(files_df), BulkExport.of(archives_df).records()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_both_readers_preserve_random_field_values(spark, noise, quoting):
    for parsed_df in read_as_snapshot_and_archive(
        spark, csv_text(noise, quoting=quoting)
    ):
        assert_same_rows(records(parsed_df.select(*COMPLAINT_FIELDS)), noise)


def test_preserves_quote_and_carriage_return_in_unquoted_fields(spark):
    text = ",".join(COMPLAINT_FIELDS) + '\n5" card,one\rline\nnext,record\n'
    for parsed_df in read_as_snapshot_and_archive(spark, text):
        rows = collect_sorted(parsed_df, *COMPLAINT_FIELDS[:2])
        assert rows == [('5" card', "one\rline"), ("next", "record")]


def test_snapshot_round_trips(spark, tmp_path, noise):
    snapshot_dir = tmp_path / "with space+plus%"
    snapshot_name = write_snapshot(make_raw_df(spark, noise), snapshot_dir)
    snapshot_df = snapshot_records(list_snapshot_files(spark, snapshot_dir))
    assert_same_rows(
        records(snapshot_df.drop("file_id", "record_no")),
        [{"snapshot_name": snapshot_name} | row for row in noise],
    )


def test_replace_overwrites_entire_export(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    export.replace(spark.sql("SELECT 1 AS n, 'old' AS text"))
    export.replace(spark.sql(r"""SELECT 2 AS n, ' a,\n"b" \\' AS text"""))
    assert collect_sorted(export.read()) == [("2", ' a,\n"b" \\')]
    assert collect_sorted(scan_csv(spark, tmp_path, ["text", "n"])) == [
        (' a,\n"b" \\', "2")
    ]


def test_scan_reports_all_missing_columns_and_parses_null_markers(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("a,b,extra\nN/A,007,1\n")
    assert collect_sorted(scan_csv(spark, path, ["a", "b"])) == [(None, "007")]
    with pytest.raises(MissingColumnsError, match="c, d"):
        scan_csv(spark, path, ["d", "a", "c"])
