"""Ingestion queries for the bulk export, snapshots and the raw complaints table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.errors import MissingInputError
from gravamen.periods import CompleteMonths
from gravamen.plans import extract
from gravamen.plans.load import RawComplaints
from gravamen.quality import deliveries
from gravamen.quality.gates import preload_gate
from gravamen.queries import inputs
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.archives import BulkExport
from gravamen.sources.snapshots import (
    filter_snapshot_files,
    list_snapshot_files,
    recent_snapshot_names,
    snapshot_records,
)
from gravamen.sources.tables import read_table
from gravamen.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def read_bulk_archives(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read all records from valid archives, mapped to the 16 complaint fields, with source metadata."""
    export = BulkExport.of(inputs.archives(spark, data_dir)).stored()
    export.check(strict)
    return export.records()


def audit_bulk_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's validation status, record count and missing columns."""
    return BulkExport.of(inputs.archives(spark, data_dir), fields=()).verdicts()


def eligible_complaints(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Return deduplicated complaints for the last complete months, stored partitioned by month."""
    archives_df = inputs.archives(spark, data_dir)
    period = CompleteMonths(run_date, months)
    report = extract.extract_population(
        archives_df, new_scratch_path(spark, "population"), period
    )
    return report.table.read()


def extract_complaint_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    size: int = extract.SAMPLE_SIZE,
) -> DataFrame:
    """Write a uniform sample of the last 12 complete months to a CSV snapshot and read it back."""
    snapshot_dir = new_scratch_path(spark, "snapshots")
    archives_df = inputs.archives(spark, data_dir)
    extract.extract_snapshot(archives_df, snapshot_dir, CompleteMonths(run_date), size)
    return snapshot_records(list_snapshot_files(spark, snapshot_dir)).select(
        *COMPLAINT_FIELDS
    )


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all snapshot files, preserving multiline narratives."""
    return snapshot_records(read_table(spark, data_dir, "snapshot_files")).drop(
        "record_no"
    )


def load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot into a new raw table and return its rows, or no rows if rejected."""
    raw_table = RawComplaints(spark, new_scratch_path(spark, "raw-complaints"))
    try:
        raw_table.load_latest(read_table(spark, data_dir, "snapshot_files"))
    except MissingInputError as exc:
        log.error("Nothing was loaded: %s", exc)
    return raw_table.read()


def replay_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots sequentially into one raw table and return the audit trail."""
    raw_table = RawComplaints(spark, new_scratch_path(spark, "raw-complaints"))
    raw_table.load_all(read_table(spark, data_dir, "snapshot_files"))
    return raw_table.audit_trail().drop("missing_columns")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints added, removed or changed in the latest snapshot, with the changed fields.

    The baseline is the most recent earlier snapshot that passes pre-load validation, since that
    is what the raw table would contain.
    """
    files_df = read_table(spark, data_dir, "snapshot_files")
    latest_names = recent_snapshot_names(files_df, 1)
    earlier_files_df = files_df.filter(~F.col("snapshot_name").isin(latest_names))
    accepted_df = preload_gate(earlier_files_df).filter("refusal IS NULL")
    baseline_rows = accepted_df.orderBy(
        F.desc("written_at"), F.desc("snapshot_name")
    ).take(1)
    baseline_names = [snapshot.snapshot_name for snapshot in baseline_rows]
    before_df, after_df = (
        snapshot_records(filter_snapshot_files(files_df, *names))
        for names in (baseline_names, latest_names)
    )
    return deliveries.diff_snapshots(before_df, after_df)
