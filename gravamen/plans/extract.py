"""Extract a cleaned population and a sampled CSV snapshot from the zipped bulk export."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from gravamen.functions.csv_text import NULL_VALUES
from gravamen.operators.joins import broadcast_if_small
from gravamen.operators.population import (
    RECORD_INDEX,
    RECORD_ORDER,
    chronological_order,
    filter_eligible_records,
    deduplicate_records,
    is_received_in,
    month_distribution,
)
from gravamen.operators.sampling import DEFAULT_SEED, sample_at_most
from gravamen.periods import CompleteMonths
from gravamen.quality.gates import enforce_sample_gate, sample_gate
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.archives import BulkExport, ExportSummary
from gravamen.sources.snapshots import write_snapshot
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table

log = logging.getLogger(__name__)

SAMPLE_SIZE = 50_000


@dataclass(frozen=True)
class ExtractReport:
    """The input summary, sample-to-population comparison and snapshot name of an extract."""

    export: ExportSummary
    months: list[Row]
    gate: Row
    snapshot_name: str
    null_like_ids: int


@dataclass(frozen=True)
class PopulationReport:
    """The population table, with counts of scanned and retained records."""

    table: Table
    export: ExportSummary
    kept: int


def build_population_index(
    export: BulkExport, period: CompleteMonths, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build a checkpointed index of each eligible complaint's ID, dates and position in the export.

    Sampling runs on this narrow index to avoid shuffling the text of rows that are not sampled.
    """
    eligible_df = filter_eligible_records(export.records(), period, date_formats)
    return checkpoint(deduplicate_records(eligible_df.select(*RECORD_INDEX)))


def extract_snapshot(
    archives: DataFrame,
    snapshot_folder: str,
    period: CompleteMonths,
    size: int | None = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    taken_at: datetime | None = None,
    date_formats: Sequence[str] = (),
) -> ExtractReport:
    """Write a uniform sample of the complaints in ``period`` as a new snapshot, in time order.

    If ``size`` is None, all complaints are written. IDs such as "N/A" would be read back as null,
    so they are reported and excluded. Unusable archives and a failed sample gate are also reported;
    with ``strict`` they fail the job before anything is written. ``date_formats`` are tried after
    the default formats.
    """
    export = BulkExport.of(archives).stored(is_received_in(period, date_formats))
    summary = export.check(strict)
    index = build_population_index(export, period, date_formats)
    is_null_like = index["complaint_id"].isin(*NULL_VALUES)
    if null_like_count := index.filter(is_null_like).count():
        log.warning("Leaving out %d IDs that spell a missing value", null_like_count)
    population = index.filter(~is_null_like)
    if size is None:
        sample, size = population, population.count()
    else:
        sample = checkpoint(sample_at_most(population, "complaint_id", size, seed))

    monthly_stats = sorted(month_distribution(population, sample, period).collect())
    for row in monthly_stats:
        log.info("%s: population %d (%.2f%%), sample %d (%.2f%%)", *row)
    gate_result = sample_gate(sample, size, period.count).first()
    enforce_sample_gate(gate_result, period.count, strict)

    sample_index = broadcast_if_small(sample.select(*RECORD_INDEX))
    complaints = (
        export.records().drop("complaint_id").join(sample_index, list(RECORD_ORDER))
    )
    # orderBy samples its input first; checkpoint to avoid scanning the export twice.
    sorted_df = checkpoint(complaints).orderBy(*chronological_order())
    snapshot_name = write_snapshot(sorted_df, snapshot_folder, taken_at)
    return ExtractReport(
        summary, monthly_stats, gate_result, snapshot_name, null_like_count
    )


def extract_population(
    archives: DataFrame,
    path: str,
    period: CompleteMonths,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> PopulationReport:
    """Overwrite the table at ``path`` with every complaint in ``period``, partitioned by month."""
    export = BulkExport.of(archives).stored(is_received_in(period, date_formats))
    summary = export.check(strict)
    eligible_df = filter_eligible_records(export.records(), period, date_formats)
    table = Table(archives.sparkSession, path, partition_by="received_month")
    records = eligible_df.select(*RECORD_ORDER, "received_month", *COMPLAINT_FIELDS)
    table.replace(deduplicate_records(records))
    report = PopulationReport(table, summary, table.count())
    log.info("Kept %d of %d records", report.kept, summary.records)
    return report
