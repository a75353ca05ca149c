"""Anomaly detection for response rates, issues, daily volumes and narrative terms.

Ratios are compared with thresholds by cross-multiplying integers, so floating-point error can't
misclassify a value that is exactly on a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.ranking import top_rows, with_totals
from gravamen.operators.terms import (
    DOCUMENT_COUNT_SENTINEL,
    distinct_terms,
    extract_terms,
)
from gravamen.periods import CompleteMonths
from gravamen.reports.common import normalize_labels, explode_by_entity
from gravamen.storage.scratch import checkpoint

# Minimum number of cases required to flag an anomaly, regardless of its score.
MIN_CASES = 5
_ENTITY_COLUMNS = ("entity_type", "entity_name")


def untimely_outliers(enriched: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Score company and product untimely responses against the overall rate and flag outliers."""
    counts = checkpoint(
        explode_by_entity(normalize_labels(enriched), "untimely_response_flag")
        .groupBy(*_ENTITY_COLUMNS)
        .agg(
            *aliased_exprs(
                complaint_count="count(*)",
                untimely_responses="sum(untimely_response_flag)",
            )
        )
    )
    z_score = "try_divide(untimely_responses - expected_untimely, sqrt(expected_untimely * (1 - rate)))"
    outlier_condition = (
        f"untimely_responses >= {MIN_CASES} AND z_score >= {min_z_score}"
    )
    # Null entity names count toward the overall rate, so filter them out after computing it.
    return (
        with_totals(counts, rate="sum(untimely_responses) / sum(complaint_count)")
        .filter("entity_name IS NOT NULL")
        .withColumn("expected_untimely", F.expr("complaint_count * rate"))
        .withColumn("z_score", F.expr(z_score))
        .withColumn("is_outlier", F.expr(f"({outlier_condition}) IS TRUE"))
        .drop("rate")
    )


def emerging_issues(
    enriched: DataFrame, recent_period: CompleteMonths, min_lift: int = 2
) -> DataFrame:
    """Compare each issue's share of complaints in ``recent_period`` with its earlier share."""
    counts = checkpoint(
        _flag_recent(normalize_labels(enriched).dropna(subset=["issue"]), recent_period)
        .groupBy("issue")
        .agg(
            *aliased_exprs(
                recent_count="count_if(is_recent)",
                baseline_count="count_if(NOT is_recent)",
            )
        )
    )
    shares = with_totals(
        counts, recent="sum(recent_count)", baseline="sum(baseline_count)"
    ).select(
        "*",
        *aliased_exprs(
            recent_share_pct="try_divide(100 * recent_count, recent)",
            baseline_share_pct="try_divide(100 * baseline_count, baseline)",
        ),
    )
    recent_scaled = f"{_widen_integer('recent_count')} * baseline"
    baseline_scaled = f"{_widen_integer('baseline_count')} * recent"
    return shares.select(
        "*",
        *aliased_exprs(
            lift="try_divide(recent_share_pct, baseline_share_pct)",
            is_emerging=f"recent_count >= {MIN_CASES} AND {recent_scaled} >= {min_lift} * {baseline_scaled}",
        ),
    ).drop("recent", "baseline")


def daily_volume_spikes(
    enriched: DataFrame, window_days: int = 28, min_score: int = 4
) -> DataFrame:
    """Detect daily volume spikes per company and product against the preceding ``window_days``.

    Days without complaints add nothing to the rolling sums, so no gap filling is needed. Each
    window partition has at most one row per day, regardless of complaint volume.
    """
    counts = checkpoint(
        explode_by_entity(normalize_labels(enriched), "received_date")
        .filter("received_date IS NOT NULL")
        .groupBy(*_ENTITY_COLUMNS, "received_date")
        .agg(*aliased_exprs(complaint_count="count(*)"))
    )
    entity_window = Window.partitionBy(*_ENTITY_COLUMNS).orderBy(
        F.unix_date("received_date")
    )
    baseline_window = entity_window.rangeBetween(-window_days, -1)
    rolling_sums = {
        "total": F.sum("complaint_count").over(baseline_window),
        "squares": F.sum(
            F.expr(f"{_widen_integer('complaint_count')} * complaint_count")
        ).over(baseline_window),
    }
    # Scale by the window length to keep the deviation from the mean and the variance as integers.
    scaled_stats = aliased_exprs(
        excess=_widen_integer(f"{window_days} * complaint_count - total"),
        variance=f"{window_days} * squares - {_widen_integer('total')} * total",
    )
    return (
        with_totals(counts, first_day="min(received_date)")
        .filter("entity_name IS NOT NULL")
        .withColumns(
            {name: F.coalesce(value, F.lit(0)) for name, value in rolling_sums.items()}
        )
        .filter(
            f"complaint_count >= {MIN_CASES} AND datediff(received_date, first_day) >= {window_days}"
        )
        .select("*", *scaled_stats)
        .filter(
            f"excess > {min_score * window_days} AND excess * excess > {min_score**2} * variance"
        )
        .select(
            *_ENTITY_COLUMNS,
            "received_date",
            "complaint_count",
            *aliased_exprs(
                baseline_mean=f"total / {window_days}",
                baseline_sd=f"sqrt(variance) / {window_days}",
                spike_score=f"CAST(excess AS DOUBLE) / greatest(sqrt(variance), {window_days})",
            ),
        )
    )


def emerging_terms(
    documents: DataFrame, recent_period: CompleteMonths, top_n: int = 100
) -> DataFrame:
    """Return the terms with the highest smoothed document-frequency lift in ``recent_period``.

    ``documents`` must have ``words`` and ``received_date`` columns.
    """
    counts = checkpoint(
        _flag_recent(documents, recent_period)
        .select("is_recent", F.explode(distinct_terms(extract_terms())).alias("term"))
        .groupBy("term")
        .agg(
            *aliased_exprs(
                recent_documents="count_if(is_recent)",
                baseline_documents="count_if(NOT is_recent)",
            )
        )
        .filter(f"recent_documents >= {MIN_CASES}")
    )
    terms = with_totals(
        counts, recent="max(recent_documents)", baseline="max(baseline_documents)"
    ).filter(F.col("term") != DOCUMENT_COUNT_SENTINEL)
    # A decimal scale of 25 distinguishes any two ratios of counts up to a trillion.
    ratio = F.expr(
        "CAST(recent_documents + 1 AS DECIMAL(38, 25)) "
        "/ CAST(baseline_documents + 1 AS DECIMAL(13, 0))"
    )
    order_by = [ratio.desc(), F.desc("recent_documents"), "term"]
    return top_rows(terms, order_by, top_n, "term_no").selectExpr(
        "term",
        "term_no",
        "recent_documents",
        "baseline_documents",
        "((recent_documents + 1) / (recent + 1)) "
        "/ ((baseline_documents + 1) / (baseline + 1)) AS lift",
    )


def _flag_recent(rows: DataFrame, period: CompleteMonths) -> DataFrame:
    """Keep rows received in or before ``period`` and flag those within it as ``is_recent``."""
    date_col = F.col("received_date")
    return rows.filter(date_col < period.end).withColumn(
        "is_recent", date_col >= period.start
    )


def _widen_integer(expr: str) -> str:
    """Cast an integer SQL expression to decimal to avoid overflow in multiplication."""
    return f"CAST({expr} AS DECIMAL(16, 0))"
