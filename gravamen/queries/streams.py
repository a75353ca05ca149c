"""Backfill each streaming job from landing tables in micro-batches and return its final output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gravamen.operators.sampling import DEFAULT_SEED
from gravamen.periods import CompleteMonths
from gravamen.queries import inputs
from gravamen.queries.sampling import PREVIEW_SIZE
from gravamen.storage.scratch import new_scratch_path
from gravamen.streaming.arrivals import backfill
from gravamen.streaming.counters import DailyVolumeStream, UrgentAlertStream
from gravamen.streaming.narrative_mart import NarrativeMartStream
from gravamen.streaming.risk_scores import RiskScoreStream
from gravamen.streaming.sample import SampleStream
from gravamen.streaming.search_hits import ComplaintStateStream
from gravamen.streaming.staging import StagedComplaintStream


def stream_stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid complaint versions, deduplicated across loads."""
    job = StagedComplaintStream(spark, new_scratch_path(spark, "staged-stream"))
    job.start(backfill(spark, data_dir, "raw_complaints")).awaitTermination()
    return job.read()


def stream_upsert_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search hits and return the latest state of each complaint."""
    job = ComplaintStateStream(spark, new_scratch_path(spark, "complaint-state"))
    job.start(backfill(spark, data_dir, "search_responses")).awaitTermination()
    return job.read()


def stream_daily_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by received date (event time) and product, including late-arriving rows."""
    job = DailyVolumeStream(spark, new_scratch_path(spark, "daily-volume"))
    job.start(backfill(spark, data_dir, "raw_complaints")).awaitTermination()
    return job.read()


def stream_company_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's risk score and tier as published after the final micro-batch."""
    job = RiskScoreStream(spark, new_scratch_path(spark, "risk-scores"))
    job.start(backfill(spark, data_dir, "raw_complaints")).awaitTermination()
    return job.read()


def stream_urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per complaint and urgency category, with row count and first ingest time."""
    job = UrgentAlertStream(spark, new_scratch_path(spark, "urgent-alerts"))
    job.start(backfill(spark, data_dir, "raw_complaints")).awaitTermination()
    return job.read().drop("raised_at")


def stream_running_sample(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    size: int = PREVIEW_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally build a uniform sample of the last twelve months from bulk export archives."""
    job = SampleStream(spark, new_scratch_path(spark, "running-sample"))
    archives = backfill(spark, data_dir, "bulk_archives")
    job.start(archives, CompleteMonths(run_date), size, seed).awaitTermination()
    return job.read()


def stream_narrative_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw complaint row to its narrative features across two independent streams."""
    job = NarrativeMartStream(spark, new_scratch_path(spark, "narrative-stream"))
    raw, features = (
        backfill(spark, data_dir, name) for name in ("raw_complaints", "feature_rows")
    )
    job.start(raw, features, typical_raw=inputs.raw(spark, data_dir)).awaitTermination()
    return job.read()
