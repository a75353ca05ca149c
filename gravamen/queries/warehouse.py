"""Queries for individual warehouse layers and end-to-end builds."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.models.reviewed import ReviewedTopics
from gravamen.operators import marts, scoring, staging, star
from gravamen.operators.frames import union_all
from gravamen.operators.joins import lookup_join
from gravamen.periods import CompleteMonths
from gravamen.plans import dashboard_files, relational
from gravamen.plans.backfill import Backfill
from gravamen.plans.extract import SAMPLE_SIZE
from gravamen.plans.history import ComplaintHistory
from gravamen.plans.incremental import IncrementalWarehouse
from gravamen.plans.load import load_features
from gravamen.plans.monthly_summary import MonthlySummary
from gravamen.plans.refresh import Refresh, Workspace
from gravamen.plans.warehouse import FEATURES, RAW, data_dictionary, derive_relations
from gravamen.quality.gates import date_gate
from gravamen.queries import inputs
from gravamen.sources.csv_files import CsvExport
from gravamen.sources.relational import Database
from gravamen.sources.tables import read_table
from gravamen.storage.scratch import checkpoint, new_scratch_path
from gravamen.storage.table import Table


def stage_complaints(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Trim and cast all raw rows. Unparseable dates are reported and set to null."""
    raw = inputs.raw(spark, data_dir)
    date_gate(raw, strict)
    return staging.stage_complaints(raw)


def enrich_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC calendar fields, routing delay and indicator columns to the staged rows."""
    return inputs.enriched(spark, data_dir)


def load_narrative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature rows into a new table and return its contents."""
    table = Table(spark, new_scratch_path(spark, "narrative-features"))
    load_features(read_table(spark, data_dir, "feature_rows"), table)
    return table.read()


def stage_narrative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast all feature rows for the narrative mart."""
    return staging.stage_features(inputs.features(spark, data_dir))


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company, ignoring case and surrounding spaces when deduplicating."""
    return star.company_dimension(inputs.staged(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (product, sub-product) pairs with their surrogate keys."""
    return star.product_dimension(inputs.staged(spark, data_dir))


def issue_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (issue, sub-issue) pairs with their surrogate keys."""
    return star.issue_dimension(inputs.staged(spark, data_dir))


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state codes, with UNKNOWN for missing values."""
    return star.geography_dimension(inputs.staged(spark, data_dir))


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct submission channels, with UNKNOWN for missing values."""
    return star.channel_dimension(inputs.staged(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest received date."""
    return star.date_dimension(inputs.enriched(spark, data_dir))


def complaint_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per raw row, with foreign keys to the six dimensions."""
    return inputs.fact(spark, data_dir)


def company_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, timeliness and distinct products, issues and states by company."""
    return marts.company_risk(inputs.cells(spark, data_dir))


def product_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, timeliness and distinct companies, issues and states by product key."""
    return marts.product_risk(inputs.cells(spark, data_dir))


def issue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, timeliness and distinct companies, products and states by issue key."""
    return marts.issue_risk(inputs.cells(spark, data_dir))


def geography_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, timeliness and distinct companies, products and issues by state."""
    return marts.geography_risk(inputs.cells(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, growth, timeliness and distinct counts for each month with complaints."""
    return marts.monthly_trend(inputs.cells(spark, data_dir, "received_month"))


def company_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's risk score (0 to 100), five component scores and risk tier."""
    return scoring.company_risk_score(company_risk(spark, data_dir))


def narrative_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's sentiment, topic and urgency with its dimension keys."""
    features = stage_narrative_features(spark, data_dir)
    return marts.narrative_mart(features, inputs.fact(spark, data_dir))


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, mean sentiment and urgent complaints by topic, and export a CSV copy."""
    summary = checkpoint(marts.topic_summary(stage_narrative_features(spark, data_dir)))
    CsvExport(spark, new_scratch_path(spark, "topic-summary")).replace(summary)
    return summary


def topic_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the loaded features by raw topic name to expose null and untrimmed names."""
    return marts.topic_load_report(inputs.features(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 17 relations and return their published row counts."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    warehouse.build()
    return warehouse.inventory()


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    batches_from: Sequence[date] = (date(2026, 8, 1), date(2026, 9, 1)),
) -> DataFrame:
    """Load a warehouse incrementally and return a snapshot of its scores after each batch."""
    target = IncrementalWarehouse(
        new_scratch_path(spark, "warehouse"), inputs.features(spark, data_dir)
    )
    cutoff_filters = [
        F.lit(False),
        *map(inputs.ingested_before, batches_from),
        F.lit(True),
    ]
    output_cols = (
        "company_name",
        "complaint_count",
        "untimely_responses",
        "risk_score",
        "risk_tier",
    )
    snapshots = []
    for batch_no, (before_start, before_end) in enumerate(pairwise(cutoff_filters), 1):
        target.apply(
            inputs.raw(spark, data_dir).filter(before_end & ~before_start),
            str(batch_no),
        )
        narrative_counts = (
            target.warehouse.read("narrative_mart").groupBy("company_key").count()
        )
        scores = target.warehouse.read("company_risk_score").join(
            narrative_counts, "company_key", "left"
        )
        snapshots.append(scores.withColumn("batch_no", F.lit(batch_no)))
    narratives_expr = "coalesce(count, 0) AS narratives"
    return union_all(snapshots).selectExpr(
        "batch_no", "company_key", *output_cols, narratives_expr
    )


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish the 14 tables to the catalog and return their columns as seen from a new session.

    ``schema`` defaults to a generated name and ``location`` to a scratch directory.
    """
    schema = schema or f"complaints_{uuid.uuid4().hex[:12]}"
    inputs.new_warehouse(spark, data_dir, location, schema).build()
    dictionary = data_dictionary(spark.newSession(), schema)
    return spark.createDataFrame(dictionary.toArrow(), dictionary.schema)


def export_dashboard_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 2
) -> DataFrame:
    """Export the marts and topic summary as CSV and return a manifest of the files as read back.

    The export runs ``runs`` times. The manifest counts confirm that each overwrites the last.
    """
    folder = folder or new_scratch_path(spark, "dashboard")
    relations = derive_relations(
        inputs.sources(spark, data_dir), dashboard_files.REQUIRED_RELATIONS
    )
    *_, manifest = (
        dashboard_files.export_dashboard(relations, folder) for _ in range(runs)
    )
    return manifest


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each complaint with its validity interval (SCD Type 2)."""
    history = ComplaintHistory(spark, new_scratch_path(spark, "history"))
    history.apply(inputs.staged(spark, data_dir), "all loads")
    return history.read().select(
        "complaint_id",
        "version_no",
        "raw_row_id",
        "company",
        "company_response",
        "is_timely_response",
        "valid_from",
        "valid_to",
        "is_current",
    )


def backfill_monthly_refreshes(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2026, 8, 15), inputs.RUN_DATE),
    date_formats: Sequence[str] = (),
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Run an unsampled refresh for each run date and count its complaints by reviewed topic."""
    return Backfill(
        Workspace(
            spark,
            folder or new_scratch_path(spark, "backfill"),
            date_formats=date_formats,
        ),
        inputs.archives(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
        read_table(spark, data_dir, "stop_words"),
        ReviewedTopics.of(read_table(spark, data_dir, "reviewed_topics")),
        strict,
    ).run(run_dates)


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    sample_size: int = SAMPLE_SIZE,
    folder: str | None = None,
) -> DataFrame:
    """Build and validate the warehouse from the zipped export and return the scored companies.

    Pass the ``folder`` of an interrupted run to resume after its last completed stage.
    """
    workspace = Workspace(spark, folder or new_scratch_path(spark, "refresh"))
    Refresh(
        workspace,
        inputs.archives(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
        read_table(spark, data_dir, "stop_words"),
        CompleteMonths(run_date),
        sample_size,
    ).run()
    return workspace.scored_companies()


def refresh_late_months(
    spark: SparkSession, data_dir: str, batch_from: date = date(2026, 8, 1)
) -> DataFrame:
    """Persist a monthly summary of earlier loads, then update it incrementally with later ones."""
    enriched = inputs.enriched(spark, data_dir)
    is_before_cutoff = inputs.ingested_before(batch_from)
    summary = MonthlySummary(spark, new_scratch_path(spark, "monthly-summary"))
    summary.apply(enriched.filter(is_before_cutoff), f"before {batch_from}")
    summary.apply(enriched.filter(~is_before_cutoff), f"from {batch_from}")
    return summary.read()


def relational_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write complaints and features to a database, then read them back and join them.

    ``database`` defaults to an embedded database, which only works on a single machine.
    """
    database = database or relational.embedded_database(spark)
    relational.publish_sources(inputs.sources(spark, data_dir), database)
    sources = relational.read_sources(spark, database)
    complaints = sources[RAW].select(
        "raw_row_id",
        "complaint_id",
        "company",
        "complaint_what_happened",
        "ingested_at",
    )
    features = sources[FEATURES].selectExpr(
        "complaint_id AS id", "sentiment_score", "topic_id"
    )
    keyed_complaints = complaints.withColumn("id", F.trim("complaint_id"))
    return lookup_join(keyed_complaints, features, "id", "left").drop("id")
