"""Load snapshots into the raw complaint table and feature files into the feature table.

Each load overwrites its table atomically and records attempts in an audit log alongside it.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from gravamen.errors import GateFailed
from gravamen.operators.frames import create_empty_df, select_required
from gravamen.operators.population import add_lineage, flag_narrative
from gravamen.operators.staging import cast_features
from gravamen.quality.gates import feature_counts, postload_gate, preload_gate
from gravamen.schemas import FEATURE_FIELDS, RAW_COMPLAINTS
from gravamen.sources.csv_files import scan_csv
from gravamen.sources.snapshots import (
    filter_snapshot_files,
    is_file_listing,
    latest_snapshot_name,
    read_snapshots,
    snapshot_history,
)
from gravamen.storage.journal import Journal
from gravamen.storage.table import Table

log = logging.getLogger(__name__)

LOADED = "loaded"


@dataclass(frozen=True)
class LoadAttempt:
    """An entry in the raw table's audit trail. ``status`` is "loaded" or the rejection reason."""

    snapshot_name: str
    load_no: int
    status: str
    record_count: int
    missing_ids: int
    repeated_ids: int
    rows_before: int
    rows_after: int
    missing_columns: str | None


@dataclass(frozen=True)
class FeatureLoadReport:
    """Metrics from overwriting the feature table."""

    rows_before: int
    rows_loaded: int
    distinct_ids: int
    distinct_topics: int


class RawComplaints:
    """The raw complaint table at ``path``, with the audit trail of its loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path)
        self._attempts = Journal(spark, f"{self.table.path}/_loads")

    def read(self) -> DataFrame:
        """Return the loaded rows, or an empty DataFrame before the first successful load."""
        table = self.table
        return (
            table.read()
            if table.exists()
            else create_empty_df(table.spark, RAW_COMPLAINTS)
        )

    def audit_trail(self) -> DataFrame:
        """Return one row per :class:`LoadAttempt`."""
        return self._attempts.read(
            "snapshot_name string, load_no int, status string, record_count long, "
            "missing_ids long, repeated_ids long, rows_before long, rows_after long, "
            "missing_columns string"
        )

    def load_latest(
        self, files: DataFrame, expected_rows: int | None = None
    ) -> LoadAttempt:
        """Attempt to load the most recently written snapshot. Raises if there is none."""
        latest_files = filter_snapshot_files(files, latest_snapshot_name(files))
        return self._load_together(latest_files, expected_rows)[0]

    def load_all(
        self, files: DataFrame, expected_rows: int | None = None
    ) -> list[LoadAttempt]:
        """Attempt to load every snapshot, ordered by write time."""
        if not is_file_listing(files):
            return self._load_together(files, expected_rows)
        history = (
            snapshot_history(files).orderBy("written_at", "snapshot_name").collect()
        )
        return [
            self._load_together(filter_snapshot_files(files, name), expected_rows)[0]
            for name, _ in history
        ]

    def _load_together(
        self, files: DataFrame, expected_rows: int | None
    ) -> list[LoadAttempt]:
        """Load snapshots, reading the files once for header checks, validation and the write."""
        snapshots = read_snapshots(files, reread=True)
        checks = preload_gate(files, expected_rows, snapshots).collect()
        attempts, row_count = [], self.table.count()
        for check in sorted(
            checks, key=lambda row: (row.written_at, row.snapshot_name)
        ):
            records = filter_snapshot_files(snapshots.records, check.snapshot_name)
            attempts.append(self._attempt(records, check, row_count))
            row_count = attempts[-1].rows_after
        return attempts

    def _attempt(self, records: DataFrame, check: Row, rows_before: int) -> LoadAttempt:
        status = check.refusal or self._replace(records, check)
        attempt = LoadAttempt(
            snapshot_name=check.snapshot_name,
            load_no=len(self._attempts) + 1,
            status=status,
            record_count=check.total_rows,
            missing_ids=check.missing_ids,
            repeated_ids=check.repeated_ids,
            rows_before=rows_before,
            rows_after=check.total_rows if status == LOADED else rows_before,
            missing_columns=check.missing_columns,
        )
        self._attempts.add(asdict(attempt), attempt.load_no)
        log.log(logging.INFO if status == LOADED else logging.WARNING, "%s", attempt)
        return attempt

    def _replace(self, records: DataFrame, check: Row) -> str:
        raw = add_lineage(
            flag_narrative(records), check.snapshot_name, datetime.now(timezone.utc)
        )
        audit = partial(postload_gate, rows=check.total_rows)
        try:
            self.table.replace(raw.selectExpr(*RAW_COMPLAINTS.names), audit)
        except GateFailed as exc:
            log.error("%s was written but not published: %s", check.snapshot_name, exc)
            return "failed_audit"
        return LOADED


def load_features(cells: DataFrame, table: Table) -> FeatureLoadReport:
    """Cast the raw ``cells`` and overwrite ``table``. Null or duplicate IDs fail the whole load."""
    features = cast_features(select_required(cells, FEATURE_FIELDS, "the feature file"))
    counts = feature_counts(features)
    if counts.missing_ids or counts.repeated_ids:
        raise GateFailed(
            f"{counts.missing_ids} feature rows lack a complaint ID "
            f"and {counts.repeated_ids} repeat one"
        )
    report = FeatureLoadReport(
        table.count(), counts.total_rows, counts.unique_ids, counts.distinct_topics
    )
    table.replace(features, partial(postload_gate, rows=counts.total_rows))
    Journal(table.spark, f"{table.path}/_loads").add(asdict(report))
    log.info("%s", report)
    return report


def load_feature_file(path: str, table: Table) -> FeatureLoadReport:
    """Run :func:`load_features` on an export, or a CSV file of any name and size with a header.

    The input is parsed once for both validation and the write. Raises if it does not exist.
    """
    return load_features(
        scan_csv(table.spark, path, FEATURE_FIELDS, reread=True), table
    )
