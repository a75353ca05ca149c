"""Test the bulk export, population and samples against a brute-force reference implementation."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.errors import GateFailed, MissingInputError
from gravamen.periods import CompleteMonths
from gravamen.plans.extract import extract_population, extract_snapshot
from gravamen.queries import intake, sampling, streams
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.archives import BulkExport, list_archives
from gravamen.sources.csv_stream import parse_chunks
from gravamen.sources.landed import CHUNK_BYTES, coalesce_batches
from gravamen.sources.unzip import ArchiveUnpacker, normalize_header, unpacked_schema
from tests import brute_force
from tests.support import (
    EXPORT_HEADERS,
    make_archive_row,
    assert_same_rows,
    complaint,
    make_table_df,
    records,
    read_stored_rows,
    collect_sorted,
    utc,
    make_zip_bytes,
)

YEAR = CompleteMonths(date(2026, 9, 15))
MARCH = CompleteMonths(date(2026, 4, 30), 1)


@pytest.fixture(scope="module")
def opened(data_dir):
    return [
        brute_force.open_archive(row)
        for row in read_stored_rows(data_dir, "bulk_archives")
    ]


@pytest.fixture(scope="module")
def exported(opened):
    return [record for _, rows in opened for record in rows]


@pytest.fixture(scope="module")
def population(exported):
    return brute_force.population(exported)


def test_headers_map_to_fields():
    assert {
        normalize_header(header): header for header in EXPORT_HEADERS.values()
    } == EXPORT_HEADERS
    assert normalize_header("  TIME?LY -- response ") == "timely"


def test_period_covers_complete_months_before_run_date():
    assert (YEAR.start, YEAR.end) == (date(2025, 9, 1), date(2026, 9, 1))
    period = CompleteMonths(date(2026, 1, 1), 2)
    assert period.month_starts == [date(2025, 11, 1), date(2025, 12, 1)]


def test_audit_reports_status_of_each_archive(spark, data_dir, opened):
    expected = [audit_row for audit_row, _ in opened]
    assert {row["status"] for row in expected} == {
        "ok",
        "unreadable",
        "no_csv",
        "missing_columns",
    }
    assert_same_rows(records(intake.audit_bulk_archives(spark, data_dir)), expected)


def test_records_are_read_unchanged(spark, data_dir, exported):
    assert_same_rows(records(intake.read_bulk_archives(spark, data_dir)), exported)


def test_population_is_deduplicated_and_filtered_to_period(spark, data_dir, population):
    assert_same_rows(records(intake.eligible_complaints(spark, data_dir)), population)


@pytest.mark.parametrize("size", [100, 50_000])
def test_snapshot_round_trips_the_sample(spark, data_dir, population, size):
    sample = brute_force.sample(population, size)
    assert_same_rows(
        records(intake.extract_complaint_snapshot(spark, data_dir, size=size)),
        [{name: row[name] for name in COMPLAINT_FIELDS} for row in sample],
    )


def test_month_distribution_compares_sample_and_population(spark, data_dir, population):
    def compute_month_stats(prefix, rows, month):
        count = sum(row["received_month"] == month for row in rows)
        return {f"{prefix}_count": count, f"{prefix}_pct": 100 * count / len(rows)}

    expected = [
        {"sample_size": size, "month_start_date": month}
        | compute_month_stats("population", population, month)
        | compute_month_stats("sample", brute_force.sample(population, size), month)
        for size in (200, 50_000)
        for month in YEAR.month_starts
    ]
    assert_same_rows(
        records(sampling.sample_month_distribution(spark, data_dir)), expected
    )


def test_only_full_sample_passes_quality_gate(spark, data_dir, population):
    expected = []
    for size, passed in ((200, True), (50_000, False)):
        dates = [
            brute_force.received_at(row).date()
            for row in brute_force.sample(population, size)
        ]
        expected.append(
            (size, len(dates), len(dates), 0, min(dates), max(dates), 12, passed)
        )
    assert collect_sorted(sampling.sample_gate_report(spark, data_dir)) == expected


def test_streaming_sample_matches_batch_sample(spark, data_dir, population):
    columns = ("complaint_id", "archive_id", "record_no", "received_month")
    expected = [
        {name: row[name] for name in columns}
        | {"sample_key": brute_force.draw(row["complaint_id"])}
        for row in brute_force.sample(population, 200)
    ]
    assert_same_rows(records(streams.stream_running_sample(spark, data_dir)), expected)


def test_snapshots_are_sorted_by_time_and_not_overwritten(spark, tmp_path):
    rows = [
        complaint("9"),
        complaint("1", date_received="2026-03-10T00:00:01Z"),
        complaint("10"),
    ]
    archives = make_table_df(spark, "bulk_archives", [make_archive_row(1, rows)])
    reports = [
        extract_snapshot(
            archives, tmp_path, MARCH, 3, strict=True, taken_at=utc("2026-04-30T06")
        )
        for _ in range(2)
    ]
    names = ["complaints_raw_20260430_060000.csv", "complaints_raw_20260430_060001.csv"]
    assert [report.snapshot_name for report in reports] == names
    assert sorted(path.name for path in tmp_path.iterdir()) == names
    files = sorted((tmp_path / names[0]).glob("*.csv"))
    parts = [brute_force.parse_csv(file.read_text()) for file in files]
    assert all(header == list(COMPLAINT_FIELDS) for header, _ in parts)
    assert [row["complaint_id"] for _, part_rows in parts for row in part_rows] == [
        "10",
        "9",
        "1",
    ]


@pytest.mark.parametrize(
    ("other", "reason"),
    [
        ([complaint("1")], "has 1 rows"),
        (make_zip_bytes({"a.csv": "Product\n"}), "company,.*,zip_code"),
    ],
    ids=["short sample", "missing columns"],
)
def test_strict_extract_fails_before_writing(spark, tmp_path, other, reason):
    archives = make_table_df(
        spark,
        "bulk_archives",
        [make_archive_row(1, [complaint("1")]), make_archive_row(2, other)],
    )
    with pytest.raises(GateFailed, match=reason):
        extract_snapshot(archives, tmp_path, MARCH, size=2, strict=True)
    assert not list(tmp_path.iterdir())


def test_population_from_directory_is_partitioned_by_month(spark, tmp_path):
    contents = {
        "b 1+1.ZIP": [
            complaint("1", state="NY"),
            complaint("2", date_received="2026-04-01"),
        ],
        "a.zip": [complaint("1"), complaint("3", date_received="2020-01-01")],
        "c.zip": b"made up, and no archive",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(make_archive_row(0, content)["zip_bytes"])
    archives = list_archives(spark, tmp_path)
    report = extract_population(archives, tmp_path / "out", YEAR)
    assert (report.export.records, report.kept, report.export.unusable) == (
        4,
        2,
        {"unreadable": 1},
    )
    stored_rows = collect_sorted(
        report.table.read(), "complaint_id", "archive_id", "state"
    )
    assert stored_rows == [("1", 1, "CA"), ("2", 2, "CA")]
    months = Counter(
        re.findall(r"received_month=(\S+)", " ".join(report.table.current_folders()))
    )
    assert months == {"2026-03-01": 1, "2026-04-01": 1}


def test_large_archive_preserves_record_numbers(spark):
    archives = make_table_df(
        spark,
        "bulk_archives",
        [make_archive_row(1, [complaint(n) for n in range(1, 10_001)])],
    )
    actual = collect_sorted(
        BulkExport.of(archives).records(), "record_no", "complaint_id"
    )
    assert actual == [(n, str(n)) for n in range(1, 10_001)]


@settings(deadline=None, derandomize=True, database=None, max_examples=1_000)
@given(st.dictionaries(st.integers(0, 10_000), st.integers(0, 255), max_size=4))
def test_corrupted_archive_yields_all_records_or_none(corruptions):
    # The archive and its corruption are synthetic test data.
    content = bytearray(
        make_archive_row(1, [complaint("1"), complaint("2")])["zip_bytes"]
    )
    for offset, value in corruptions.items():
        content[offset % len(content)] = value
    batches = ArchiveUnpacker(("complaint_id",), CHUNK_BYTES).from_bytes(bytes(content))
    (unpacked,) = coalesce_batches(
        ((1, batch) for batch in batches), unpacked_schema(["complaint_id"])
    )
    *rows, audit_row = unpacked.to_pylist()
    if rows and (chunk := rows[0])["_content"]:
        # The member declares a large size, so it is emitted as a raw chunk, valid only if status is ok.
        (parsed,) = parse_chunks(
            [chunk["_content"]], chunk["_header"], ["complaint_id"]
        )
        rows = parsed.to_pylist() * (audit_row["status"] == "ok")
    assert [row["complaint_id"] for row in rows] == (
        ["1", "2"] if audit_row["status"] == "ok" else []
    )


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        list_archives(spark, tmp_path / "absent")
