"""Incremental warehouse updates that keep only the latest version of each complaint.

A batch rewrites only the affected month partitions of the fact table, a narrow index of current
rows, and the pre-aggregated cells. Dimensions and marts are then rebuilt from the stored cells, so
raw rows from earlier batches are never reprocessed.

Most rows are shuffled at full width only once, to write the batch's changes by month. The fact
table and index are written from those changes without another shuffle, as are the existing rows
retained in a rewritten partition.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.cells import RISK_LABELS, warehouse_cells
from gravamen.operators.dedup import last_per_key
from gravamen.operators.joins import measure_size
from gravamen.operators.key_filter import BloomFilter, key_hash
from gravamen.operators.staging import enrich_complaints, stage_complaints
from gravamen.operators.star import complaint_fact
from gravamen.plans.overlap import overlapping
from gravamen.plans.warehouse import FACT, FEATURES, RELATIONS, Warehouse
from gravamen.quality import reconciliation
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.journal import Journal
from gravamen.storage.table import Table, unsorted_writes

log = logging.getLogger(__name__)

_MONTH = "received_month"
_VERSION = ("ingested_at", "raw_row_id")
# Columns needed to compare record versions and to aggregate the cells.
_INDEXED = (
    "complaint_id",
    *_VERSION,
    *RISK_LABELS,
    "submitted_via",
    "timely_response_flag",
    "untimely_response_flag",
    "received_date",
    _MONTH,
)
_TABLES = [name for name, relation in RELATIONS.items() if relation.kind == "table"]


@dataclass(frozen=True)
class BatchUpdateReport:
    """Batch metrics, with the expected and actual values of each post-update reconciliation."""

    batch: str
    inserted: int
    replaced: int
    set_aside: int
    months_rewritten: int
    reconciled: dict[str, list[int]]

    @property
    def discrepancies(self) -> dict[str, list[int]]:
        return {
            name: pair for name, pair in self.reconciled.items() if pair[0] != pair[1]
        }


class IncrementalWarehouse:
    """Maintains the fourteen tables under ``folder`` from the applied batches and ``features``."""

    def __init__(
        self, folder: str, features: DataFrame, date_formats: Sequence[str] = ()
    ) -> None:
        self.warehouse = Warehouse(
            folder, {FEATURES: features}, date_formats=date_formats
        )
        spark = self.warehouse.spark
        folder = self.warehouse.folder
        self.quarantine = BatchLog(spark, f"{folder}/rows_without_id")
        self._changes = BatchLog(spark, f"{folder}/changed_rows")
        self._index = Table(spark, f"{folder}/current_rows", _MONTH)
        self._cells = Table(spark, f"{folder}/cells", _MONTH)
        self._ledger = Journal(spark, f"{folder}/update_ledger")

    def apply(self, raw: DataFrame, batch: str) -> BatchUpdateReport:
        """Upsert a named batch of raw rows. An already applied batch returns its stored report.

        A row replaces a complaint's current row if it has a later ``ingested_at``, with ties going
        to the greater ``raw_row_id``. Each table is updated atomically. If a run is interrupted
        between tables, the next run first completes that batch from its stored changes.
        """
        last_entry = self._ledger.last()
        if "started" in last_entry and self._changes.has_batch(last_entry["started"]):
            self._finish(last_entry["started"])
        if self._changes.has_batch(batch):
            return next(
                BatchUpdateReport(**entry)
                for entry in self._ledger.entries()
                if entry.get("batch") == batch
            )
        self._ledger.add({"started": batch})
        self.quarantine.append(
            raw.filter("coalesce(trim(complaint_id), '') = ''"), batch
        )
        self._changes.append(self._newer_rows(raw), batch, compression="zstd")
        return self._finish(batch)

    def _newer_rows(self, raw: DataFrame) -> DataFrame:
        """Return the rows to upsert, with any replaced row's version and month in ``ousts``."""
        staged = stage_complaints(raw, date_formats=self.warehouse.date_formats)
        incoming = staged.filter("complaint_id IS NOT NULL")
        existing = (
            self._index.read()
            if self._index.exists()
            else enrich_complaints(staged.limit(0))
        )
        ids = incoming.select("complaint_id").union(existing.select("complaint_id"))
        duplicate_hashes = (
            ids.groupBy(key_hash("complaint_id")).count().filter("count > 1")
        )
        # Only complaints with multiple versions need to be shuffled for deduplication.
        duplicate_filter = BloomFilter.of(duplicate_hashes.drop("count"))
        incoming_candidates, unique_rows = duplicate_filter.split(
            incoming, "complaint_id"
        )
        existing_candidates, _ = duplicate_filter.split(existing, "complaint_id")

        latest = last_per_key(incoming_candidates, ["complaint_id"], _VERSION)
        previous_version = F.struct(F.struct(*_VERSION).alias("version"), _MONTH).alias(
            "ousts"
        )
        joined = latest.join(
            existing_candidates.select("complaint_id", previous_version),
            "complaint_id",
            "left",
        )
        newer_rows = joined.filter(
            F.isnull("ousts") | (F.struct(*_VERSION) > F.col("ousts.version"))
        )
        upserts = newer_rows.unionByName(unique_rows, allowMissingColumns=True)
        return enrich_complaints(upserts, "ousts").hint("rebalance", _MONTH)

    def _finish(self, batch: str) -> BatchUpdateReport:
        changes = self._changes.read_batch(batch)
        old_month_expr = f"IF(ousts IS NULL, {_MONTH}, ousts.{_MONTH})"
        group_keys = aliased_exprs(
            entered=_MONTH, left=old_month_expr, is_new="ousts IS NULL"
        )
        change_counts = changes.groupBy(*group_keys).count().collect()
        months = {month for row in change_counts for month in (row.entered, row.left)}
        partition_filter = F.col(_MONTH).isin(*months - {None})
        if None in months:
            partition_filter |= F.isnull(_MONTH)

        updated_ids = changes.filter("ousts IS NOT NULL").select("complaint_id")
        can_broadcast = measure_size(updated_ids).fits_broadcast

        def drop_superseded_rows(df: DataFrame) -> DataFrame:
            if can_broadcast:
                return df.join(F.broadcast(updated_ids), "complaint_id", "left_anti")
            return df.join(updated_ids, "complaint_id", "left_anti").hint(
                "rebalance", _MONTH
            )

        def upsert(table: Table, df: DataFrame) -> None:
            if table.exists():
                df = df.unionByName(
                    drop_superseded_rows(table.read().filter(partition_filter))
                )
            if not table.has_batch(batch):
                table.replace_partitions(df, batch, months, gather=False)

        with unsorted_writes(self.warehouse.spark), overlapping(
            self.warehouse.spark
        ) as submit:
            submit(upsert, self.warehouse.table(FACT), complaint_fact(changes))
            upsert(self._index, changes.select(*_INDEXED))
            aggregated = warehouse_cells(self._index.read().filter(partition_filter))
            self._cells.replace_partitions(aggregated, batch, months)
        materialized = {FACT: self.warehouse.read(FACT), "cells": self._cells.read()}
        self.warehouse.build(*_TABLES, given=materialized)

        relations = {
            name: self.warehouse.read(name)
            for name in reconciliation.REQUIRED_RELATIONS
        }
        checks = reconciliation.reconcile_marts(relations).collect()
        report = BatchUpdateReport(
            batch,
            inserted=sum(row["count"] for row in change_counts if row.is_new),
            replaced=sum(row["count"] for row in change_counts if not row.is_new),
            set_aside=self.quarantine.read_batch(batch).count(),
            months_rewritten=len(months),
            reconciled={
                check.check_name: [check.expected, check.actual] for check in checks
            },
        )
        self._ledger.add(asdict(report))
        log.log(logging.WARNING if report.discrepancies else logging.INFO, "%s", report)
        return report
