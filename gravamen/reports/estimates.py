"""Reports computed from sketches, histograms and samples instead of the full dataset."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.functions.text import word_bigrams
from gravamen.operators.joins import lookup_join
from gravamen.operators.marts import compute_risk_measures
from gravamen.operators.ranking import histogram_quantiles, with_totals
from gravamen.operators.sampling import DEFAULT_SEED, sample_at_most
from gravamen.operators.scoring import company_risk_score
from gravamen.operators.star import complaint_fact
from gravamen.reports.common import fill_unknown, normalize_labels, explode_by_entity
from gravamen.storage.scratch import checkpoint

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# Share estimates sample a quarter of the rows, capped at the size of a typical snapshot.
SAMPLE_SIZE_DIVISOR = 4
MAX_SAMPLED_ROWS = 50_000


def monthly_reach_sketches(
    enriched_df: DataFrame, lg_config_k: int = SKETCH_BITS
) -> DataFrame:
    """Return row counts and mergeable HLL sketches of IDs and ZIP codes per company and month."""
    return (
        normalize_labels(enriched_df)
        .dropna(subset=["company", "received_month"])
        .groupBy("company", "received_month")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                complaint_sketch=f"hll_sketch_agg(complaint_id, {lg_config_k})",
                zip_code_sketch=f"hll_sketch_agg(zip_code, {lg_config_k})",
            )
        )
    )


def company_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct complaints and ZIP codes per company, by year and over "all" input months.

    Filter the monthly sketches first to get any other period.
    """
    period_expr = (
        "explode(array(CAST(year(received_month) AS STRING), 'all')) AS period"
    )
    return (
        sketches_df.selectExpr("*", period_expr)
        .groupBy("company", "period")
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)",
                approx_complaints="hll_sketch_estimate(hll_union_agg(complaint_sketch))",
                approx_zip_codes="hll_sketch_estimate(hll_union_agg(zip_code_sketch))",
            )
        )
    )


def routing_delay_quantiles(enriched_df: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 routing delay per company, per product and overall.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    entity_cols = ["entity_type", "entity_name"]
    histogram_df = (
        explode_by_entity(
            normalize_labels(enriched_df),
            "days_to_send_to_company AS days",
            overall=True,
        )
        .filter("entity_name IS NOT NULL")
        .groupBy(*entity_cols, "days")
        .agg(*aliased_exprs(n="count(days)"))
        .filter("n > 0")
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return histogram_quantiles(
        histogram_df,
        entity_cols,
        "days",
        "n",
        percentiles,
        delay_count="sum(n)",
        max_days="max(days)",
    )


def frequent_phrases(
    documents_df: DataFrame, by: str, min_share: float = 0.002
) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of all bigrams in each ``by`` group.

    A bigram that meets the threshold overall must meet it in at least one batch. The first pass
    finds these candidates and the second counts them exactly, so rare bigrams are never shuffled.
    """

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch[by].unique():
                bigrams = (
                    batch["pairs"]
                    .filter(pc.is_in(batch[by], pa.repeat(group, 1)))
                    .flatten()
                )
                phrases, counts = bigrams.value_counts().flatten()
                frequent = phrases.filter(
                    pc.greater_equal(counts, int(min_share * len(bigrams)))
                )
                yield pa.record_batch(
                    {by: pa.repeat(group, len(frequent)), "phrase": frequent}
                )

    bigrams_df = documents_df.select(by, word_bigrams("words").alias("pairs"))
    # Exploding the aliased column would push down a filter that inlines all the text cleaning.
    phrases_df = documents_df.select(
        by, F.explode(word_bigrams("words")).alias("phrase")
    )
    candidates_df = bigrams_df.mapInArrow(find_candidates, phrases_df.schema).distinct()
    lookup_df = candidates_df.selectExpr("*", "phrase AS wanted")
    # Non-candidates are counted under a null phrase so they still contribute to the group total.
    counts_df = checkpoint(
        lookup_join(phrases_df, lookup_df, [by, "phrase"], "left")
        .groupBy(by, *aliased_exprs(phrase="wanted"))
        .agg(*aliased_exprs(occurrences="count(*)"))
    )
    totals_df = with_totals(counts_df, [by], total_phrases="sum(occurrences)")
    return totals_df.filter(
        f"phrase IS NOT NULL AND occurrences >= {min_share} * total_phrases"
    )


def estimated_product_shares(
    enriched_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each product's share and count from a uniform sample, with a 95% margin of error."""
    population_size = enriched_df.count()
    sample_size = min(-(-population_size // SAMPLE_SIZE_DIVISOR), MAX_SAMPLED_ROWS)
    finite_population_correction = 1 - sample_size / max(population_size, 1)
    products_df = fill_unknown(normalize_labels(enriched_df), "product").select(
        "raw_row_id", "product"
    )
    return (
        sample_at_most(products_df, "raw_row_id", sample_size, seed)
        .groupBy("product")
        .agg(*aliased_exprs(sample_size=f"{sample_size}L", sample_count="count(*)"))
        .withColumn("estimated_share", F.expr("sample_count / sample_size"))
        .select(
            "*",
            *aliased_exprs(
                estimated_complaints=f"estimated_share * {population_size}L",
                margin="1.96 * sqrt(estimated_share * (1 - estimated_share) / sample_size "
                f"* {finite_population_correction!r}D)",
            ),
        )
    )


def sample_risk_agreement(
    enriched_df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare each company's risk score on all rows with its score on a uniform sample.

    The warehouse is usually built from a sample, and distinct counts don't scale with sample size,
    so this shows which tiers are sampling artefacts. Unsampled companies have a null sample score.
    """
    sample_size = min(sample_size, enriched_df.count())
    sample_df = sample_at_most(enriched_df, "raw_row_id", sample_size, seed)
    full_scores_df, sample_scores_df = (
        company_risk_score(
            checkpoint(compute_risk_measures(complaint_fact(df), "company_key"))
        ).select("company_key", "complaint_count", "risk_score", "risk_tier")
        for df in (enriched_df, sample_df)
    )
    sample_scores_df = sample_scores_df.toDF(
        "company_key", "sample_count", "sample_risk_score", "sample_risk_tier"
    )
    return (
        full_scores_df.join(sample_scores_df, "company_key", "left")
        .fillna(0, subset=["sample_count"])
        .withColumn("same_tier", F.expr("risk_tier = sample_risk_tier"))
        .withColumn("sample_size", F.lit(sample_size).cast("long"))
    )
