"""Aggregated metrics for the dashboard pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.ranking import histogram_quantiles, number_rows, with_totals
from gravamen.periods import shift_month
from gravamen.reports.common import fill_unknown, normalize_labels
from gravamen.storage.scratch import checkpoint

CUBE_DIMENSIONS = ("received_month", "product", "state", "channel")
NARRATIVE_COUNTS = ("narratives", "negative_narratives", "urgent_narratives")


def executive_overview(enriched: DataFrame, run_date: date) -> DataFrame:
    """Return the top-level KPIs as one row. The reporting month is the last complete month."""
    current, previous, year_ago = (
        f"count_if(received_month = DATE '{shift_month(run_date, -months_ago)}')"
        for months_ago in (1, 2, 13)
    )
    num_days = "datediff(max(received_date), min(received_date)) + 1"
    return normalize_labels(enriched).agg(
        *aliased_exprs(
            total_complaints="count(*)",
            companies="count(DISTINCT company)",
            this_month_complaints=current,
            previous_month_complaints=previous,
            year_ago_complaints=year_ago,
            month_over_month_growth_pct=f"try_divide(100 * ({current} - {previous}), {previous})",
            year_over_year_growth_pct=f"try_divide(100 * ({current} - {year_ago}), {year_ago})",
            timely_response_pct="100 * sum(timely_response_flag) / nullif(count(*), 0)",
            untimely_response_pct="100 * sum(untimely_response_flag) / nullif(count(*), 0)",
            narrative_pct="100 * sum(narrative_flag) / nullif(count(*), 0)",
            avg_daily_complaints=f"count(received_date) / ({num_days})",
        )
    )


def channel_performance(enriched: DataFrame) -> DataFrame:
    """Return volume, timeliness, narrative rate and exact routing-delay statistics per channel."""
    histogram = (
        fill_unknown(normalize_labels(enriched), "channel")
        .groupBy("channel", *aliased_exprs(days="days_to_send_to_company"))
        .agg(
            *aliased_exprs(
                n="count(*)",
                timely="sum(timely_response_flag)",
                told="sum(narrative_flag)",
            )
        )
    )
    channel_metrics = histogram_quantiles(
        histogram,
        ["channel"],
        "days",
        "n",
        {"median_days": 50, "p90_days": 90},
        complaint_count="sum(n)",
        timely_response_pct="100 * sum(timely) / sum(n)",
        narrative_pct="100 * sum(told) / sum(n)",
        routed_complaints="sum(IF(days IS NULL, 0, n))",
        avg_days="sum(days * n) / sum(IF(days IS NULL, NULL, n))",
    )
    return with_totals(
        checkpoint(channel_metrics), total="sum(complaint_count)"
    ).selectExpr(
        "channel",
        "complaint_count",
        "100 * complaint_count / total AS complaint_share_pct",
        "timely_response_pct",
        "narrative_pct",
        "routed_complaints",
        "avg_days",
        "median_days",
        "p90_days",
    )


def complaint_cube(enriched: DataFrame) -> DataFrame:
    """Aggregate the dashboard measures over every combination of its four filter dimensions.

    ``total_mask`` has a bit set for each rolled-up dimension, with month as the highest bit.
    Rows are pre-aggregated by company and all four dimensions before the cube expands them 16x.
    """
    measures = {
        "complaint_count": "count(*)",
        "timely_responses": "sum(timely_response_flag)",
        "untimely_responses": "sum(untimely_response_flag)",
        "narratives": "sum(narrative_flag)",
    }
    pre_aggregated = (
        normalize_labels(enriched)
        .groupBy(*CUBE_DIMENSIONS, "company")
        .agg(*aliased_exprs(**measures))
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        *aliased_exprs(
            total_mask="CAST(grouping_id() AS INT)",
            **{name: f"sum({name})" for name in measures},
            distinct_companies="count(DISTINCT company)",
        )
    )
    return cube.select("total_mask", *CUBE_DIMENSIONS, *measures, "distinct_companies")


def with_narrative_metrics(companies: DataFrame, narratives: DataFrame) -> DataFrame:
    """Add each company's narrative counts, mean sentiment and most frequent topic."""
    topic_metrics = narratives.groupBy("company_key", "topic_id").agg(
        *aliased_exprs(
            narratives="count(*)",
            negative_narratives="sum(negative_sentiment_flag)",
            urgent_narratives="count_if(urgency_flag = 1)",
            score_sum="sum(sentiment_score)",
            scores="count(sentiment_score)",
        )
    )
    company_metrics = topic_metrics.groupBy("company_key").agg(
        *aliased_exprs(
            **{name: f"sum({name})" for name in NARRATIVE_COUNTS},
            avg_sentiment_score="try_divide(sum(score_sum), sum(scores))",
            main_topic_id="min_by(topic_id, struct(-narratives, topic_id)) "
            "FILTER (WHERE topic_id IS NOT NULL)",
        )
    )
    return companies.join(company_metrics, "company_key", "left").fillna(
        0, subset=NARRATIVE_COUNTS
    )


def company_watchlist(scores: DataFrame, narratives: DataFrame) -> DataFrame:
    """Rank all companies for investigation by risk score, then by urgent narrative count."""
    companies = scores.select("company_key", "company_name", "risk_score", "risk_tier")
    order_by = [F.desc("risk_score"), F.desc("urgent_narratives"), "company_key"]
    return number_rows(
        with_narrative_metrics(companies, narratives), order_by, "priority_no"
    )
