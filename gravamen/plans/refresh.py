"""End-to-end pipeline from the zipped export to validated marts, resumable after any stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gravamen.errors import BadSettings, GateFailed, MissingInputError
from gravamen.models.topics import TopicModel
from gravamen.operators.frames import create_empty_df
from gravamen.operators.sampling import DEFAULT_SEED
from gravamen.periods import CompleteMonths
from gravamen.plans.extract import SAMPLE_SIZE, extract_snapshot
from gravamen.plans.load import LOADED, RawComplaints, load_features
from gravamen.plans.narrative_features import (
    FEATURES_EXPORT,
    MODEL_FOLDER,
    build_narrative_features,
)
from gravamen.plans.verification import verify_warehouse
from gravamen.plans.warehouse import FEATURES, RAW, Warehouse
from gravamen.quality.gates import date_gate
from gravamen.reports.dashboard import NARRATIVE_COUNTS, with_narrative_metrics
from gravamen.schemas import FEATURE_ROWS
from gravamen.sources.csv_files import CsvExport
from gravamen.sources.snapshots import (
    filter_snapshot_files,
    list_snapshot_files,
    snapshot_records,
)
from gravamen.storage.journal import Journal
from gravamen.storage.table import Table

log = logging.getLogger(__name__)

Counts = dict[str, int | str]


class Workspace:
    """Storage locations shared by the pipeline stages, all under one root folder.

    If ``schema`` is set, the warehouse tables are also published to the catalog. ``date_formats``
    lists additional source date formats, which every stage parses consistently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        date_formats: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schema = schema
        self.date_formats = tuple(date_formats)
        self.snapshots = f"{self.folder}/snapshots"
        self.exports = f"{self.folder}/exports"
        self.raw = RawComplaints(spark, f"{self.folder}/raw_complaints")
        self.feature_export = CsvExport(spark, f"{self.exports}/{FEATURES_EXPORT}")
        self.features = Table(spark, f"{self.folder}/narrative_features")
        self.ledger = Journal(spark, f"{self.folder}/refresh_ledger")

    def snapshot_files(self) -> DataFrame:
        return list_snapshot_files(self.spark, self.snapshots)

    def saved_model(self) -> TopicModel:
        """Load the topic model that produced the current features."""
        return TopicModel.load(self.spark, f"{self.exports}/{MODEL_FOLDER}")

    def warehouse(self) -> Warehouse:
        """Return the warehouse sourced from the raw table and, if it exists, the feature table."""
        sources = {RAW: self.raw.read()}
        if self.features.exists():
            sources[FEATURES] = self.features.read()
        return Warehouse(
            f"{self.folder}/warehouse", sources, self.schema, self.date_formats
        )

    def scored_companies(self) -> DataFrame:
        """Return each company's published risk score with its narrative counts."""
        warehouse = self.warehouse()
        scores = warehouse.read("company_risk_score").select(
            "company_key", "company_name", "complaint_count", "risk_score", "risk_tier"
        )
        metrics = with_narrative_metrics(scores, warehouse.read("narrative_mart"))
        return metrics.select(*scores.columns, *NARRATIVE_COUNTS)


@dataclass(frozen=True)
class Refresh:
    """A workspace refresh, keyed in the ledger by period, sample size, seed and date formats.

    If ``sample_size`` is None, all complaints are used. The topic model is refitted unless a
    ``topic_model`` is given, which keeps ``topic_names`` valid. ``strict`` fails on an invalid
    archive, an undersized sample or an unparseable date before any table is modified.
    """

    workspace: Workspace
    archives: DataFrame
    lexicon: DataFrame
    stop_words: DataFrame
    period: CompleteMonths
    sample_size: int | None = SAMPLE_SIZE
    seed: int = DEFAULT_SEED
    strict: bool = False
    topic_model: TopicModel | None = None
    topic_names: Mapping[int, str] | None = None

    @property
    def stages(self) -> dict[str, Callable[[], Counts]]:
        return {
            "extract": self._extract,
            "load_complaints": self._load_complaints,
            "build_features": self._build_features,
            "load_features": self._load_features,
            "build_warehouse": self._build_warehouse,
            "verify_warehouse": self._verify_warehouse,
        }

    def run(self, until: str | None = None, start_over: bool = False) -> list[str]:
        """Run the pending stages, up to and including ``until``, and return their names.

        Every stage overwrites its output, so an interrupted stage is safe to rerun.
        Use ``start_over`` to reset the recorded progress when the inputs have changed.
        """
        stage_names = list(self.stages)
        if until is not None and until not in stage_names:
            raise BadSettings(
                f"unknown stage {until}; choose from {', '.join(stage_names)}"
            )
        if start_over:
            self.workspace.ledger.add(
                {"refresh": self._label, "stage": None, "status": "reset"}
            )
        finished = self._finished_stages()
        requested = (
            stage_names[: stage_names.index(until) + 1] if until else stage_names
        )
        pending = [name for name in requested if name not in finished]
        for name in pending:
            entry = {"refresh": self._label, "stage": name}
            try:
                counts = self.stages[name]()
            except Exception as exc:
                self.workspace.ledger.add(
                    entry | {"status": "failed", "error": str(exc)}
                )
                raise
            self.workspace.ledger.add(entry | {"status": "finished", "counts": counts})
            log.info("Finished %s: %s", name, counts)
        return pending

    @property
    def _label(self) -> str:
        settings = self.period.run_date, self.period.count, self.sample_size, self.seed
        return "/".join(map(str, [*settings, *self.workspace.date_formats]))

    def _finished_stages(self) -> dict[str, Counts]:
        """Return counts for the stages finished since the last reset or a different refresh ran."""
        ledger, finished = self.workspace.ledger, {}
        for entry_no in range(len(ledger), 0, -1):
            entry = ledger.entry(entry_no)
            if entry["refresh"] != self._label or entry["status"] == "reset":
                break
            if entry["status"] == "finished":
                finished[entry["stage"]] = entry["counts"]
        return finished

    def _extract(self) -> Counts:
        report = extract_snapshot(
            self.archives,
            self.workspace.snapshots,
            self.period,
            self.sample_size,
            self.seed,
            self.strict,
            date_formats=self.workspace.date_formats,
        )
        counts = {"records": report.export.records, "sampled": report.gate.total_rows}
        return counts | {
            "null_like_ids": report.null_like_ids,
            "snapshot": report.snapshot_name,
        }

    def _extracted(self) -> tuple[DataFrame, int]:
        """Return this refresh's snapshot files and the row count reported by the extract stage."""
        extract_result = self._finished_stages()["extract"]
        files = self.workspace.snapshot_files()
        return (
            filter_snapshot_files(files, extract_result["snapshot"]),
            extract_result["sampled"],
        )

    def _load_complaints(self) -> Counts:
        files, expected_rows = self._extracted()
        if self.strict:
            date_gate(snapshot_records(files), self.strict, self.workspace.date_formats)
        attempt = self.workspace.raw.load_latest(files, expected_rows)
        if attempt.status != LOADED:
            raise GateFailed(f"{attempt.snapshot_name} was refused: {attempt.status}")
        return {"rows_before": attempt.rows_before, "rows_after": attempt.rows_after}

    def _build_features(self) -> Counts:
        workspace = self.workspace
        try:
            report = build_narrative_features(
                self._extracted()[0],
                self.lexicon,
                self.stop_words,
                workspace.exports,
                self.topic_names,
                model=self.topic_model,
                date_formats=workspace.date_formats,
            )
        except MissingInputError as exc:
            log.warning("Exporting no features: %s", exc)
            workspace.feature_export.replace(
                create_empty_df(workspace.spark, FEATURE_ROWS)
            )
            return {"narratives": 0}
        return {"narratives": report.by_sentiment.total()}

    def _load_features(self) -> Counts:
        raw_features = self.workspace.feature_export.read(reread=True)
        report = load_features(raw_features, self.workspace.features)
        return {"rows_before": report.rows_before, "rows_after": report.rows_loaded}

    def _build_warehouse(self) -> Counts:
        warehouse = self.workspace.warehouse()
        warehouse.build()
        return {
            row.relation_name: row.row_count for row in warehouse.inventory().collect()
        }

    def _verify_warehouse(self) -> Counts:
        report = verify_warehouse(self.workspace.warehouse())
        return {"assertions": report.assertions, "failed": report.failed}
