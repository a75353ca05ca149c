"""Queries that draw and merge samples and check whether they are representative."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gravamen.functions.dates import parse_timestamp
from gravamen.operators.dedup import first_per_key
from gravamen.operators.frames import union_all
from gravamen.operators.population import (
    chronological_order,
    drop_blank_ids,
    month_distribution,
)
from gravamen.operators.ranking import number_rows
from gravamen.operators.sampling import DEFAULT_SEED, sample_at_most, sample_exact
from gravamen.periods import CompleteMonths
from gravamen.plans.extract import SAMPLE_SIZE, build_population_index
from gravamen.plans.running_sample import RunningSample
from gravamen.quality.gates import enforce_sample_gate, sample_gate
from gravamen.queries import inputs
from gravamen.reports import estimates
from gravamen.sources.archives import BulkExport
from gravamen.storage.scratch import checkpoint, new_scratch_path
from gravamen.storage.table import Table

PREVIEW_SIZE = 200


def sample_month_distribution(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    sizes: Sequence[int] = (PREVIEW_SIZE, SAMPLE_SIZE),
) -> DataFrame:
    """Compare the monthly distributions of the export population and a sample of each size."""
    period = CompleteMonths(run_date)
    population = _read_population_index(spark, data_dir, period)
    samples = {size: sample_at_most(population, "complaint_id", size) for size in sizes}
    return union_all(
        month_distribution(population, sample, period).selectExpr(
            f"{size} AS sample_size", "*"
        )
        for size, sample in samples.items()
    )


def sample_gate_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    sizes: Sequence[int] = (PREVIEW_SIZE, SAMPLE_SIZE),
    strict: bool = False,
) -> DataFrame:
    """Check a sample of each size for row count, duplicates and coverage of all twelve months."""
    period = CompleteMonths(run_date)
    population = _read_population_index(spark, data_dir, period)
    gate_results = union_all(
        sample_gate(
            sample_at_most(population, "complaint_id", size), size, period.count
        )
        for size in sizes
    )
    for result in gate_results.collect() if strict else ():
        enforce_sample_gate(result, period.count, strict)
    return gate_results


def sample_exact_size(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` complaints (10% by default) and number them chronologically."""
    rows = inputs.raw(spark, data_dir).select(
        "complaint_id",
        "raw_row_id",
        parse_timestamp("date_received").alias("received_at"),
    )
    complaints = checkpoint(
        first_per_key(drop_blank_ids(rows), ["complaint_id"], ["raw_row_id"])
    )
    if size is None:
        sample = sample_at_most(
            complaints, "complaint_id", -(-complaints.count() // 10), seed
        )
    else:
        sample = sample_exact(complaints, "complaint_id", size, seed)
    return number_rows(sample.drop("sample_key"), chronological_order(), "sequence_no")


def merge_samples(
    spark: SparkSession,
    data_dir: str,
    batch_from: date = date(2026, 3, 1),
    size: int = PREVIEW_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Store a sample of rows ingested before ``batch_from``, then merge later loads into it."""
    rows = drop_blank_ids(inputs.raw(spark, data_dir))
    in_initial_batch = inputs.ingested_before(batch_from)
    sample = RunningSample(
        Table(spark, new_scratch_path(spark, "sample")), ["raw_row_id"], size, seed
    )
    sample.add(rows.filter(in_initial_batch).select("complaint_id", "raw_row_id"))
    initial_sample = sample.read().selectExpr("complaint_id", "true AS was_sampled")
    sample.add(rows.filter(~in_initial_batch).select("complaint_id", "raw_row_id"))
    merged = sample.read().select("complaint_id", "sample_key", "raw_row_id")
    return merged.join(initial_sample, "complaint_id", "left").fillna(False)


def sample_estimated_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's share of complaints from a sample, with its margin of error."""
    return estimates.estimated_product_shares(inputs.enriched(spark, data_dir))


def sample_risk_agreement(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Compare each company's risk score and tier between the full table and a sample.

    The sample has ``size`` rows, defaulting to a quarter of the table with no upper limit.
    """
    enriched = inputs.enriched(spark, data_dir)
    size = (
        -(-enriched.count() // estimates.SAMPLE_SIZE_DIVISOR) if size is None else size
    )
    return estimates.sample_risk_agreement(enriched, size)


def _read_population_index(
    spark: SparkSession, data_dir: str, period: CompleteMonths
) -> DataFrame:
    export = BulkExport.of(
        inputs.archives(spark, data_dir), ["complaint_id", "date_received"]
    )
    return build_population_index(export, period)
