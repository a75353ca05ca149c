"""Queries over complaints returned by the search API."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gravamen.operators.versions import PREVIEW_FIELDS, most_recent_complaints
from gravamen.plans.current_complaints import CurrentComplaints
from gravamen.quality.profiling import search_profile
from gravamen.queries import inputs
from gravamen.sources.search import (
    HIT_FIELDS,
    deduplicate_responses,
    flatten_hits,
    unreadable_responses,
)
from gravamen.sources.tables import spread
from gravamen.storage.scratch import new_scratch_path, scratch_table
from gravamen.storage.table import Table

log = logging.getLogger(__name__)


def flatten_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per hit, writing unparseable responses to a quarantine table."""
    responses = inputs.responses(spark, data_dir)
    quarantine = Table(spark, new_scratch_path(spark, "unreadable-responses"))
    quarantine.replace(deduplicate_responses(unreadable_responses(responses)))
    if count := quarantine.count():
        log.warning("Set aside %d unreadable responses in %s", count, quarantine.path)
    return flatten_hits(deduplicate_responses(responses))


def profile_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hits: row count, duplicate IDs, nulls, frequencies, top ten values and date range."""
    hits = scratch_table(
        flatten_search_hits(spark, data_dir).select(*HIT_FIELDS), "hits"
    )
    log.info("Hits have the columns %s", dict(hits.dtypes))
    return search_profile(hits, HIT_FIELDS)


def newest_search_complaints(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the ``count`` most recently received complaints as a preview of the source."""
    fields = ["complaint_id", "date_received", *PREVIEW_FIELDS]
    return most_recent_complaints(
        flatten_hits(spread(inputs.responses(spark, data_dir)), fields), count
    )


def upsert_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw complaints and upsert search hits, keeping the latest version of each complaint."""
    current = CurrentComplaints(spark, new_scratch_path(spark, "current-complaints"))
    current.load(inputs.raw(spark, data_dir))
    current.merge(flatten_hits(spread(inputs.responses(spark, data_dir))))
    return current.read()
