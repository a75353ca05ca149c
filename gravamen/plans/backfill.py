"""Backfill monthly refreshes over the full population, using reviewed topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.errors import BadSettings
from gravamen.functions.sql import aliased_exprs
from gravamen.models.reviewed import ReviewedTopics
from gravamen.operators.frames import create_local_df, union_all
from gravamen.operators.staging import stage_complaints
from gravamen.periods import CompleteMonths
from gravamen.plans.refresh import Refresh, Workspace
from gravamen.plans.verification import RESULTS_TABLE
from gravamen.storage.table import Table


@dataclass(frozen=True)
class Backfill:
    """A series of refreshes of one workspace, each recorded under ``runs/<run date>``.

    Each run stores its complaint IDs, assertion results and counts by topic.
    """

    workspace: Workspace
    archives: DataFrame
    lexicon: DataFrame
    stop_words: DataFrame
    topics: ReviewedTopics
    strict: bool = False

    def run(self, run_dates: Sequence[date]) -> DataFrame:
        """Refresh for each date in order, skipping completed runs and stages; return all counts."""
        if not run_dates or list(run_dates) != sorted(set(run_dates)):
            raise BadSettings("give one or more run dates in rising order")
        for previous_date, run_date in zip([None, *run_dates], run_dates):
            if not self.record(run_date, "counts").exists():
                self._refresh(run_date).run()
                self._keep_record(run_date, previous_date)
        return union_all(
            self.record(run_date, "counts").read() for run_date in run_dates
        )

    def record(self, run_date: date, name: str) -> Table:
        return Table(
            self.workspace.spark, f"{self.workspace.folder}/runs/{run_date}/{name}"
        )

    def _refresh(self, run_date: date) -> Refresh:
        inputs = self.workspace, self.archives, self.lexicon, self.stop_words
        return Refresh(
            *inputs,
            CompleteMonths(run_date),
            sample_size=None,
            strict=self.strict,
            topic_model=self.topics.model,
            topic_names=self.topics.names,
        )

    def _keep_record(self, run_date: date, previous_date: date | None) -> None:
        """Save the run's results. Counts are written last because they mark the run as complete."""
        workspace = self.workspace
        self.record(run_date, RESULTS_TABLE).replace(
            workspace.warehouse().table(RESULTS_TABLE).read()
        )
        staged = stage_complaints(
            workspace.raw.read(),
            "date_sent_to_company",
            date_formats=workspace.date_formats,
        )
        ids = staged.select("complaint_id")
        self.record(run_date, "complaint_ids").replace(ids)
        previous_ids = (
            self.record(previous_date, "complaint_ids").read()
            if previous_date
            else ids.limit(0)
        )
        topic_rows = [
            (i, key, self.topics.names.get(i)) for i, key in enumerate(self.topics.ids)
        ]
        reviewed_topics = create_local_df(
            workspace.spark,
            topic_rows,
            "topic_id int, reviewed_topic_id long, reviewed_name string",
        )
        topic_assignments = workspace.features.read().select("complaint_id", "topic_id")
        is_invalid_date = (
            "trim(date_sent_to_company) != '' AND sent_to_company_at IS NULL"
        )
        counts = (
            staged.join(topic_assignments, "complaint_id", "left")
            .join(
                previous_ids.withColumn("was_known", F.lit(True)),
                "complaint_id",
                "left",
            )
            .groupBy("topic_id")
            .agg(
                *aliased_exprs(
                    n="count(*)",
                    known="count(was_known)",
                    bad=f"count_if({is_invalid_date})",
                )
            )
            .join(F.broadcast(reviewed_topics), "topic_id", "left")
            .groupBy(
                F.lit(run_date).alias("run_date"), "reviewed_topic_id", "reviewed_name"
            )
            .agg(
                *aliased_exprs(
                    complaint_count="sum(n)",
                    entered_complaints="sum(n - known)",
                    unreadable_dates="sum(bad)",
                )
            )
        )
        self.record(run_date, "counts").replace(counts)
