"""Test atomic snapshot and feature loads and the load audit trail."""

import os
from collections import defaultdict
from fnmatch import fnmatchcase

import pytest

from gravamen.errors import GateFailed, MissingInputError
from gravamen.operators.population import flag_narrative
from gravamen.plans import load
from gravamen.plans.load import (
    FeatureLoadReport,
    RawComplaints,
    load_feature_file,
    load_features,
)
from gravamen.quality.gates import feature_gate
from gravamen.queries import intake
from gravamen.schemas import COMPLAINT_FIELDS, FEATURE_FIELDS
from gravamen.sources.snapshots import latest_snapshot_name, list_snapshot_files
from gravamen.storage.table import Table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    complaint,
    csv_text,
    feature,
    make_table_df,
    records,
    make_snapshot_file_row,
    read_stored_rows,
    collect_sorted,
    write_table,
)


@pytest.fixture(scope="module")
def snapshots(data_dir):
    """Return the name, headers and records of each snapshot, oldest first."""
    files = defaultdict(list)
    for file in read_stored_rows(data_dir, "snapshot_files"):
        if fnmatchcase(file["snapshot_name"], "complaints_raw_*.csv"):
            files[file["snapshot_name"]].append(file)
    parsed = []
    for name in sorted(
        files,
        key=lambda snapshot: (max(f["modified_at"] for f in files[snapshot]), snapshot),
    ):
        headers, parts = zip(
            *(brute_force.parse_csv(file["csv_text"]) for file in files[name])
        )
        parsed.append((name, headers, [record for part in parts for record in part]))
    return parsed


def make_snapshot_files_df(spark, *complaints):
    file = make_snapshot_file_row(
        1, "complaints_raw_1.csv", "2026-01-01", list(complaints)
    )
    return make_table_df(spark, "snapshot_files", [file])


def test_records_include_source_file_metadata(spark, data_dir):
    expected = [
        {"file_id": file["file_id"], "snapshot_name": file["snapshot_name"]} | record
        for file in read_stored_rows(data_dir, "snapshot_files")
        for record in brute_force.parse_csv(file["csv_text"])[1]
    ]
    assert_same_rows(records(intake.read_snapshot_files(spark, data_dir)), expected)


def test_loads_latest_snapshot(spark, data_dir, snapshots):
    name, _, expected = snapshots[-1]
    rows = records(intake.load_latest_snapshot(spark, data_dir))
    assert len({row.pop("raw_row_id") for row in rows} - {None}) == len(expected)
    assert len({row.pop("ingested_at") for row in rows} - {None}) == 1
    assert {row.pop("source_file") for row in rows} == {name}
    for row in rows:
        has_text = bool((row["complaint_what_happened"] or "").strip())
        assert row.pop("has_narrative") == str(has_text).lower()
    assert_same_rows(rows, expected)


def test_replay_shows_rejected_loads_leave_table_unchanged(spark, data_dir, snapshots):
    expected, rows_before = [], 0
    for load_no, (name, headers, rows) in enumerate(snapshots, 1):
        ids = list(filter(None, ((row["complaint_id"] or "").strip() for row in rows)))
        missing = len(rows) - len(ids)
        duplicates = len(ids) - len(set(ids))
        violations = {
            "missing_columns": any(
                set(COMPLAINT_FIELDS) - set(header) for header in headers
            ),
            "missing_ids": missing,
            "repeated_ids": duplicates,
        }
        status = next(filter(violations.get, violations), "loaded")
        rows_after = len(rows) if status == "loaded" else rows_before
        expected.append(
            (
                name,
                load_no,
                status,
                len(rows),
                missing,
                duplicates,
                rows_before,
                rows_after,
            )
        )
        rows_before = rows_after
    assert len({row[2] for row in expected}) == 4
    assert collect_sorted(intake.replay_snapshot_loads(spark, data_dir)) == sorted(
        expected
    )


def test_diff_compares_latest_two_snapshots(spark, tmp_path):
    def collect_changes(*files):
        write_table(tmp_path / "snapshot_files.parquet", "snapshot_files", list(files))
        return collect_sorted(intake.snapshot_changes(spark, tmp_path))

    updated = complaint("2", state=None, complaint_what_happened="told later")
    old_rows = [complaint("1"), complaint("2"), complaint("3")]
    new_rows = [
        complaint(" "),
        complaint("\t1"),
        complaint("1", state="NY"),
        updated,
        complaint("4"),
    ]
    first_file = make_snapshot_file_row(
        1, "complaints_raw_b.csv", "2026-01-01", old_rows
    )
    assert collect_changes(first_file) == [
        (complaint_id, "added", None) for complaint_id in "123"
    ]
    assert collect_changes(
        first_file,
        make_snapshot_file_row(2, "complaints_raw_a.csv", "2026-01-02", new_rows),
    ) == [
        ("2", "changed", "complaint_what_happened,state"),
        ("3", "removed", None),
        ("4", "added", None),
    ]


def test_diff_skips_rejected_snapshots(spark, tmp_path):
    files = [
        make_snapshot_file_row(
            n, f"complaints_raw_{n}.csv", f"2026-01-0{n}", list(map(complaint, ids))
        )
        for n, ids in enumerate(["123", "99", "12"], 1)
    ]
    write_table(tmp_path / "snapshot_files.parquet", "snapshot_files", files)
    assert collect_sorted(intake.snapshot_changes(spark, tmp_path)) == [
        ("3", "removed", None)
    ]


def test_latest_snapshot_in_directory_is_selected_by_mtime(spark, tmp_path):
    mtimes = {
        "complaints_raw_1.csv": 20,
        "complaints_raw_2.csv": 10,
        "Complaints_raw_3.csv": 30,
    }
    for name, mtime in mtimes.items():
        (tmp_path / name).write_text(csv_text([]))
        os.utime(tmp_path / name, (mtime, mtime))
    assert (
        latest_snapshot_name(list_snapshot_files(spark, tmp_path))
        == "complaints_raw_1.csv"
    )


def test_loads_no_rows_without_snapshot(spark, tmp_path):
    unrelated_file = make_snapshot_file_row(
        1, "other.csv", "2026-01-01", [complaint("1")]
    )
    write_table(tmp_path / "snapshot_files.parquet", "snapshot_files", [unrelated_file])
    assert intake.load_latest_snapshot(spark, tmp_path).count() == 0


def test_table_is_unchanged_after_count_mismatch_or_failed_audit(
    spark, tmp_path, monkeypatch
):
    raw_table = RawComplaints(spark, tmp_path)
    raw_table.load_latest(
        make_snapshot_files_df(spark, complaint("kept")), expected_rows=1
    )
    new_files_df = make_snapshot_files_df(spark, complaint("1"), complaint("2"))
    raw_table.load_latest(new_files_df, expected_rows=3)
    # Simulate a write that drops a row.
    monkeypatch.setattr(load, "flag_narrative", lambda df: flag_narrative(df.limit(1)))
    raw_table.load_latest(new_files_df)
    assert collect_sorted(raw_table.read(), "complaint_id") == [("kept",)]
    assert collect_sorted(
        raw_table.audit_trail(), "load_no", "status", "rows_after"
    ) == [
        (1, "loaded", 1),
        (2, "wrong_count", 1),
        (3, "failed_audit", 1),
    ]


def test_feature_load_overwrites_table(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    path = tmp_path / "features.csv"
    with pytest.raises(MissingInputError):
        load_feature_file(path, table)
    rows = [feature("1"), feature("2", topic_id="3.0", urgency_flag="None")]
    path.write_text(csv_text(rows, {name: name for name in reversed(FEATURE_FIELDS)}))
    assert load_feature_file(path, table) == FeatureLoadReport(0, 2, 2, 2)
    assert load_feature_file(path, table) == FeatureLoadReport(2, 2, 2, 2)
    stored_rows = collect_sorted(
        table.read(), "complaint_id", "topic_id", "urgency_flag"
    )
    assert stored_rows == [("1", 1, 0), ("2", 3, 0)]

    for second_id in ("3", None):
        with pytest.raises(GateFailed):
            load_features(
                make_table_df(
                    spark, "feature_rows", [feature("3"), feature(second_id)]
                ),
                table,
            )
    assert table.count() == 2


def test_feature_gate_rejects_duplicate_ids(spark):
    with pytest.raises(GateFailed, match="1 feature rows repeat"):
        feature_gate(make_table_df(spark, "feature_rows", [feature("1"), feature("1")]))
