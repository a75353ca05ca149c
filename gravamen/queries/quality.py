"""Data quality queries: profiling, quality gates, assertions and quarantine."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gravamen.plans.quarantine import Quarantine
from gravamen.plans.verification import complaint_layers, verify_warehouse
from gravamen.plans.warehouse import RAW, Sources, Warehouse, derive_relations
from gravamen.quality import (
    assertions,
    deliveries,
    gates,
    profiling,
    reconciliation,
    suites,
)
from gravamen.quality import sources as origins
from gravamen.queries import inputs
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.archives import BulkExport
from gravamen.sources.search import flatten_hits
from gravamen.sources.tables import spread
from gravamen.storage.scratch import new_scratch_path, scratch_table

log = logging.getLogger(__name__)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table's duplicate IDs, missing values and unexpected values in one row."""
    return profiling.profile_raw_quality(inputs.raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, and longest and most frequent value."""
    return profiling.column_profile(inputs.raw(spark, data_dir), COMPLAINT_FIELDS)


def repeated_complaint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate complaint IDs, distinguishing exact duplicates from changed versions."""
    return profiling.repeated_ids(inputs.staged(spark, data_dir))


def quarantine_invalid_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into accepted and quarantine tables and return each row's destination."""
    quarantine = Quarantine.at(spark, new_scratch_path(spark, "quarantine"))
    quarantine.split(inputs.raw(spark, data_dir))
    return quarantine.destinations()


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's invalid row rate, flagging rates far above those of the other loads."""
    return deliveries.assess_load_quality(inputs.raw(spark, data_dir))


def monthly_completeness(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_DATE
) -> DataFrame:
    """Estimate each month's completeness and its final complaint count."""
    return deliveries.monthly_completeness(inputs.enriched(spark, data_dir), run_date)


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company names that differ only in whitespace, punctuation or accents to a canonical name."""
    return deliveries.company_name_variants(inputs.staged(spark, data_dir))


def feature_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a feature file's ID counts and label frequencies, failing on duplicate IDs."""
    return gates.feature_gate(inputs.features(spark, data_dir))


def feature_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature rows with no matching complaint, a missing required value or a disallowed value."""
    rules = suites.STAGED_FEATURES
    relations = derive_relations(
        inputs.sources(spark, data_dir), assertions.required_relations(rules)
    )
    return assertions.row_violations(relations, rules, "complaint_id")


def check_sources_and_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations per assertion for the source, staged and enriched layers."""
    sources = inputs.sources(spark, data_dir)
    relations = sources | complaint_layers(sources[RAW])
    return assertions.run_assertions(relations, suites.SOURCES_AND_STAGING)


def check_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations per assertion for the dimension and fact tables."""
    return _dry_run({RAW: inputs.raw(spark, data_dir)}, suites.STAR_SCHEMA)


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations per assertion for the seven marts."""
    return _dry_run(inputs.sources(spark, data_dir), suites.MARTS)


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and reconcile their complaint and company counts."""
    warehouse = Warehouse(
        new_scratch_path(spark, "warehouse"), {RAW: inputs.raw(spark, data_dir)}
    )
    warehouse.build(*reconciliation.REQUIRED_RELATIONS)
    return reconciliation.reconcile_marts(
        {name: warehouse.read(name) for name in reconciliation.REQUIRED_RELATIONS}
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bulk export and search API complaints that are missing or mismatched in the raw table."""
    export_df = BulkExport.of(
        inputs.archives(spark, data_dir), origins.REQUIRED_FIELDS
    ).records()
    hits_df = flatten_hits(
        spread(inputs.responses(spark, data_dir)), origins.REQUIRED_FIELDS
    )
    reconciled_df = origins.reconcile_sources(
        inputs.raw(spark, data_dir), export_df, hits_df
    )
    reconciled_df = scratch_table(reconciled_df, "reconciled-sources")
    for row in sorted(reconciled_df.groupBy("source_name", "status").count().collect()):
        log.info("%s, %s: %d complaints", *row)
    return reconciled_df


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run all assertions and return the results by suite and rule."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    warehouse.build()
    return verify_warehouse(warehouse).by_suite_and_rule()


def _dry_run(sources: Sources, suite: Sequence[assertions.Assertion]) -> DataFrame:
    return assertions.run_assertions(
        derive_relations(sources, assertions.required_relations(suite)), suite
    )
