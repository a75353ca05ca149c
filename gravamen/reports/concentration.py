"""Complaint concentration by company, issue, state and combinations of these dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.joins import lookup_join
from gravamen.operators.ranking import top_rows, add_volume_rank, with_totals
from gravamen.reports.common import fill_unknown, normalize_labels
from gravamen.storage.scratch import checkpoint

_COUNT_AGGREGATES = {
    "complaint_count": "count(*)",
    "untimely_responses": "sum(untimely_response_flag)",
}
_UNTIMELY_PCT = "100 * untimely_responses / complaint_count AS untimely_response_pct"


def company_response_mix(enriched: DataFrame) -> DataFrame:
    """Compare each company's distribution of response types with the overall market's."""
    complaints = fill_unknown(
        normalize_labels(enriched).dropna(subset=["company"]), "company_response"
    )
    pair_counts = _count_pairs(complaints, "company", "company_response")
    return _with_shares(
        pair_counts, pair_counts, "company", "company_response"
    ).selectExpr(
        "company",
        "company_response",
        "complaint_count",
        "own_share AS company_share_pct",
        "overall_share AS market_share_pct",
        "own_share / overall_share AS share_ratio",
    )


def state_product_concentration(enriched: DataFrame) -> DataFrame:
    """Compare each product's share of a state's complaints with its national share."""
    complaints = fill_unknown(
        normalize_labels(enriched).dropna(subset=["product"]), "state"
    )
    pair_counts = _count_pairs(complaints, "state", "product")
    ranked = add_volume_rank(
        pair_counts, "complaint_count", "state_rank", by=["product"]
    )
    return _with_shares(ranked, pair_counts, "state", "product").selectExpr(
        "state",
        "product",
        "complaint_count",
        "own_share AS state_share_pct",
        "overall_share AS national_share_pct",
        "own_share / overall_share AS location_quotient",
        "state_rank",
    )


def product_topic_mix(narratives: DataFrame) -> DataFrame:
    """Compare each topic's share of a product's narrative mart rows with its overall share."""
    normalized = narratives.withColumn("product", F.lower("product"))
    pair_counts = _count_pairs(
        normalized.dropna(subset=["product", "topic_id"]), "product", "topic_id"
    )
    return _with_shares(pair_counts, pair_counts, "product", "topic_id").selectExpr(
        "product",
        "topic_id",
        "complaint_count AS narratives",
        "own_share AS product_share_pct",
        "overall_share AS overall_share_pct",
        "own_share / overall_share AS lift",
    )


def product_issue_drivers(enriched: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top issues with their individual and cumulative volume shares."""
    issue_counts = checkpoint(
        normalize_labels(enriched)
        .dropna(subset=["product", "issue"])
        .groupBy("product", "issue")
        .agg(*aliased_exprs(**_COUNT_AGGREGATES))
    )
    rank_window = Window.partitionBy("product").orderBy(
        F.desc("complaint_count"), "issue"
    )
    # Spark applies the rank limit in every task before the shuffle.
    ranked = issue_counts.withColumn("driver_no", F.row_number().over(rank_window))
    top_issues = ranked.filter(F.col("driver_no") <= top_n)
    product_totals = issue_counts.groupBy("product").agg(
        *aliased_exprs(total="sum(complaint_count)")
    )
    return (
        top_issues.withColumn("so_far", F.sum("complaint_count").over(rank_window))
        .join(product_totals, "product")
        .selectExpr(
            "product",
            "issue",
            "driver_no",
            "complaint_count",
            "100 * complaint_count / total AS product_share_pct",
            "100 * so_far / total AS cumulative_share_pct",
            _UNTIMELY_PCT,
        )
    )


def product_company_concentration(enriched: DataFrame) -> DataFrame:
    """Measure how concentrated each product's complaints are across companies.

    Companies with equal counts are interchangeable here, so they share a histogram bucket. A
    product with N complaints has at most sqrt(2N) buckets, which bounds the running-sum window.
    """
    histogram = (
        normalize_labels(enriched)
        .dropna(subset=["product", "company"])
        .groupBy("product", "company")
        .agg(*aliased_exprs(n="count(*)"))
        .groupBy("product", "n")
        .agg(
            *aliased_exprs(
                members="count(*)", held="sum(n)", first_company="min(company)"
            )
        )
    )
    product_window = Window.partitionBy("product")
    running_totals = histogram.withColumns(
        {
            "total": F.sum("held").over(product_window),
            "held_above": F.sum("held").over(product_window.orderBy(F.desc("n")))
            - F.col("held"),
        }
    )
    # Companies needed from this bucket to reach 80% of the total, using ceiling division.
    companies_needed = "(4 * total - 5 * held_above + 5 * n - 1) DIV (5 * n)"
    return running_totals.groupBy("product").agg(
        *aliased_exprs(
            complaint_count="sum(held)",
            companies="sum(members)",
            top_company="max_by(first_company, n)",
            top_company_share_pct="100 * max(n) / sum(held)",
            concentration_index="sum(members * pow(100 * n / total, 2))",
            companies_for_80_pct=f"sum(least(members, greatest({companies_needed}, 0)))",
        )
    )


def risk_hot_spots(enriched: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the (company, product, issue, state) groups with the most untimely responses."""
    group_cols = ["company", "product", "issue", "state"]
    complaints = fill_unknown(normalize_labels(enriched), "state").dropna(
        subset=group_cols
    )
    order_by = [F.desc("untimely_responses"), F.desc("complaint_count"), *group_cols]
    hot_spots = top_rows(
        complaints.groupBy(*group_cols).agg(*aliased_exprs(**_COUNT_AGGREGATES)),
        order_by,
        top_n,
        "hot_spot_no",
    )
    company_totals = complaints.groupBy("company").agg(*aliased_exprs(total="count(*)"))
    return hot_spots.join(company_totals, "company").selectExpr(
        "hot_spot_no",
        *group_cols,
        *_COUNT_AGGREGATES,
        _UNTIMELY_PCT,
        "100 * complaint_count / total AS company_share_pct",
    )


def _count_pairs(rows: DataFrame, group_col: str, category_col: str) -> DataFrame:
    return checkpoint(
        rows.groupBy(group_col, category_col).agg(
            *aliased_exprs(complaint_count="count(*)")
        )
    )


def _with_shares(
    df: DataFrame, pair_counts: DataFrame, group_col: str, category_col: str
) -> DataFrame:
    """Add each category's within-group and overall percentages, computed from ``pair_counts``."""
    group_totals = pair_counts.groupBy(group_col).agg(
        *aliased_exprs(owner_total="sum(complaint_count)")
    )
    category_totals = pair_counts.groupBy(category_col).agg(
        *aliased_exprs(category_total="sum(complaint_count)")
    )
    category_totals = with_totals(category_totals, total="sum(category_total)")
    return lookup_join(
        lookup_join(df, group_totals, group_col), category_totals, category_col
    ).selectExpr(
        "*",
        "100 * complaint_count / owner_total AS own_share",
        "100 * category_total / total AS overall_share",
    )
