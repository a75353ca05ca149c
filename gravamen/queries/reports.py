"""Risk reports: overview, trends, concentration and anomaly detection."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.models.peers import assign_peer_groups
from gravamen.models.untimely import UntimelyModel, evaluate_predictions
from gravamen.operators.scoring import rank_scores
from gravamen.operators.star import with_dimension_keys
from gravamen.periods import CompleteMonths
from gravamen.queries import inputs, warehouse
from gravamen.reports import (
    anomalies,
    concentration,
    dashboard,
    estimates,
    sensitivity,
    trends,
)
from gravamen.storage.journal import Journal
from gravamen.storage.scratch import checkpoint, new_scratch_path
from gravamen.storage.table import Table

log = logging.getLogger(__name__)


def executive_overview(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_DATE
) -> DataFrame:
    """Summarize volume, growth, timeliness, narrative availability and daily average in one row."""
    return dashboard.executive_overview(inputs.enriched(spark, data_dir), run_date)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, timeliness, narrative rate and routing delay by submission channel."""
    return dashboard.channel_performance(inputs.enriched(spark, data_dir))


def complaint_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a cube of dashboard measures by month, product, state and channel."""
    table = Table(spark, new_scratch_path(spark, "complaint-cube"))
    table.replace(dashboard.complaint_cube(inputs.enriched(spark, data_dir)))
    return table.read()


def company_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by priority, with their risk scores and narrative metrics."""
    scores = warehouse.company_risk_score(spark, data_dir)
    return dashboard.company_watchlist(
        scores, warehouse.narrative_mart(spark, data_dir)
    )


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per product, including empty months."""
    return trends.product_monthly_growth(inputs.enriched(spark, data_dir))


def company_monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly complaint volume, share and rank."""
    return trends.company_monthly_pattern(inputs.enriched(spark, data_dir))


def quarterly_risk_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's quarterly risk score and tier change from the previous quarter."""
    return trends.quarterly_risk_tier_moves(inputs.fact(spark, data_dir))


def untimely_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly untimely rate changes into rate and mix effects by company and product."""
    return trends.untimely_change_drivers(inputs.enriched(spark, data_dir))


def topic_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, share, sentiment and urgency for each narrative topic."""
    return trends.topic_monthly_trend(warehouse.narrative_mart(spark, data_dir))


def company_response_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's distribution of response types with the market's."""
    return concentration.company_response_mix(inputs.enriched(spark, data_dir))


def product_issue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five issues by complaint count."""
    return concentration.product_issue_drivers(inputs.enriched(spark, data_dir))


def product_company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each product's complaints across companies."""
    return concentration.product_company_concentration(inputs.enriched(spark, data_dir))


def state_product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's share of complaints per state with its national share."""
    return concentration.state_product_concentration(inputs.enriched(spark, data_dir))


def product_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's narrative topic distribution with the overall distribution."""
    return concentration.product_topic_mix(warehouse.narrative_mart(spark, data_dir))


def risk_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (company, product, issue, state) groups by untimely response count."""
    return concentration.risk_hot_spots(inputs.enriched(spark, data_dir))


def untimely_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies and products with significantly more untimely responses than expected."""
    return anomalies.untimely_outliers(inputs.enriched(spark, data_dir))


def emerging_issues(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_DATE
) -> DataFrame:
    """Flag issues whose share of complaints at least doubled in the last three complete months."""
    return anomalies.emerging_issues(
        inputs.enriched(spark, data_dir), CompleteMonths(run_date, 3)
    )


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes per company or product against a trailing baseline."""
    return anomalies.daily_volume_spikes(inputs.enriched(spark, data_dir))


def approx_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct complaints and ZIP codes by company and year from saved monthly sketches."""
    sketches = Table(spark, new_scratch_path(spark, "reach-sketches"))
    sketches.replace(estimates.monthly_reach_sketches(inputs.enriched(spark, data_dir)))
    return estimates.company_reach(sketches.read())


def approx_routing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 routing delay in days by company, by product and overall."""
    return estimates.routing_delay_quantiles(inputs.enriched(spark, data_dir))


def predict_untimely_response(
    spark: SparkSession, data_dir: str, scored_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Train and save an untimely response model on data before ``scored_from``; score newer rows."""
    enriched = inputs.enriched(spark, data_dir)
    path = new_scratch_path(spark, "untimely-model")
    is_holdout = F.col("received_date") >= scored_from
    UntimelyModel.fit(enriched.filter(~is_holdout)).save(path)
    predictions = UntimelyModel.load(spark, path).predict(enriched.filter(is_holdout))
    scored = checkpoint(
        predictions.selectExpr(
            "raw_row_id",
            "complaint_id",
            "NOT is_timely_response AS is_untimely",
            "untimely_probability",
        )
    )
    metrics = evaluate_predictions(scored).first().asDict()
    Journal(spark, f"{path}/_quality").add(metrics)
    log.info("Prediction quality: %s", metrics)
    return scored


def risk_score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each company's score, rank and tier sensitivity to weight changes of up to 0.10."""
    return sensitivity.score_sensitivity(warehouse.company_risk(spark, data_dir))


def company_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 10
) -> DataFrame:
    """Cluster companies by product and issue mix, then rank by risk within each peer group."""
    assignments = assign_peer_groups(
        with_dimension_keys(inputs.enriched(spark, data_dir)), groups
    )
    score_columns = "company_key", "company_name", "complaint_count", "risk_score"
    scores = warehouse.company_risk_score(spark, data_dir).select(*score_columns)
    peers = checkpoint(scores.join(assignments, "company_key"))
    return rank_scores(peers, ["peer_group"], "peer_rank").select(
        *peers.columns, "peer_rank"
    )
