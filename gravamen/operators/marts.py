"""Data marts that summarize the fact table by company, product, issue, state, month and narrative.

The four risk marts are built from the cells of :mod:`gravamen.operators.cells`, which hold both
names and counts, so no dimension join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.numbers import rounded_mean, rounded_percent
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.cells import (
    COUNT_AGGREGATES,
    RISK_KEYS,
    ensure_cells,
    member,
    member_facets,
)
from gravamen.operators.joins import lookup_join_stored
from gravamen.operators.ranking import add_period_change, with_totals
from gravamen.storage.scratch import checkpoint

# Maps each distinct-count measure to the fact table key that it counts.
DISTINCT_COUNT_KEYS = {
    "distinct_companies": "company_key",
    "distinct_products": "product_key",
    "distinct_issues": "issue_key",
    "distinct_states": "geography_key",
}
_SUM_AGGREGATES = {name: f"sum({name})" for name in COUNT_AGGREGATES}
_RESPONSE_COLUMNS = (
    "timely_responses",
    "untimely_responses",
    "timely_response_pct",
    "untimely_response_pct",
)
# Narrative mart columns that come from the fact table rather than the narrative features.
NARRATIVE_FACT_COLUMNS = (
    "complaint_id",
    "company_key",
    "product_key",
    "geography_key",
    "received_date_key",
    "received_date",
    "state AS complaint_state",
)


def compute_risk_measures(fact: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Compute volume, timeliness and exact distinct counts by non-null ``key`` and any ``group_cols``.

    Rates use all complaints as the denominator, so they sum to less than 100 when some timeliness
    is unknown. ``fact`` may also be pre-aggregated cells that contain ``key``.
    """
    cells = ensure_cells(fact, [key, *group_cols])
    distinct_counts = {
        name: f"count(DISTINCT {other_key if other_key in cells.columns else member(other_key)})"
        for name, other_key in _other_distinct_count_keys(key).items()
    }
    grouped = cells.filter(f"{key} IS NOT NULL").groupBy(key, *group_cols)
    return _with_rates(
        grouped.agg(*aliased_exprs(**_SUM_AGGREGATES, **distinct_counts))
    )


def company_risk(cells: DataFrame) -> DataFrame:
    """Compute volume, share, timeliness, distinct counts and rank per company."""
    return _build_risk_mart(cells, "company_key", ["company_name"], "company_rank")


def product_risk(cells: DataFrame) -> DataFrame:
    """Compute volume, share, timeliness, distinct counts and rank per product and sub-product."""
    return _build_risk_mart(
        cells, "product_key", ["product_name", "sub_product_name"], "product_rank"
    )


def issue_risk(cells: DataFrame) -> DataFrame:
    """Compute volume, share, timeliness, distinct counts and rank per issue and sub-issue."""
    return _build_risk_mart(
        cells, "issue_key", ["issue_name", "sub_issue_name"], "issue_rank"
    )


def geography_risk(cells: DataFrame) -> DataFrame:
    """Compute volume, share, timeliness, distinct counts and rank per state."""
    return _build_risk_mart(cells, "geography_key", ["state_code"], "state_rank")


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly volume, timeliness, distinct counts and growth over the prior month with data."""
    monthly = compute_risk_measures(fact, "received_month")
    return add_period_change(monthly, "received_month", "complaint_count").selectExpr(
        "received_month AS month_start_date",
        "year(received_month) AS year",
        "month(received_month) AS month_number",
        "date_format(received_month, 'MMMM') AS month_name",
        "complaint_count",
        "previous AS previous_month_complaints",
        "change AS month_over_month_change",
        "growth_pct AS month_over_month_growth_pct",
        *_RESPONSE_COLUMNS,
        *DISTINCT_COUNT_KEYS,
    )


def narrative_mart(features: DataFrame, fact: DataFrame) -> DataFrame:
    """Join staged narrative features to their complaint's keys, one row per matching fact row.

    ``features`` is read twice, the first time to measure its size.
    """
    complaints = fact.selectExpr(*NARRATIVE_FACT_COLUMNS)
    return select_narrative_mart_columns(
        lookup_join_stored(complaints, features, "complaint_id")
    )


def select_narrative_mart_columns(
    joined: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select the mart columns from joined complaints and features.

    The complaint's date and state take precedence when not null.
    """
    return joined.selectExpr(
        *passthrough_cols,
        "complaint_id",
        "company_key",
        "product_key",
        "geography_key",
        "received_date_key",
        "coalesce(received_date, date_received) AS received_date",
        "month_start_date",
        "coalesce(complaint_state, state) AS state",
        "company",
        "product",
        "topic_id",
        "topic_name",
        "topic_keywords",
        "sentiment_score",
        "sentiment_label",
        "urgency_flag",
        "urgency_reason",
        "narrative_word_count",
        *(
            f"IF(sentiment_label = '{label}', 1, 0) AS {label.lower()}_sentiment_flag"
            for label in ("Negative", "Neutral", "Positive")
        ),
    )


def topic_summary(features: DataFrame) -> DataFrame:
    """Summarize distinct complaints, mean sentiment and urgent cases per topic, largest first.

    Rows with a null topic ID, name or keywords are excluded.
    """
    topic_cols = ["topic_id", "topic_name", "topic_keywords"]
    return (
        features.dropna(subset=topic_cols)
        .groupBy(*topic_cols)
        .agg(
            *aliased_exprs(
                complaint_count="count(DISTINCT complaint_id)",
                avg_sentiment_score="avg(sentiment_score)",
                urgent_complaints="sum(urgency_flag)",
            )
        )
        .orderBy(F.desc("complaint_count"), *topic_cols)
    )


def topic_load_report(features: DataFrame) -> DataFrame:
    """Report row count, mean sentiment and urgent cases per topic name as loaded, largest first.

    Null and whitespace-padded names form separate groups so that they show up in the report.
    """
    return (
        features.groupBy("topic_name")
        .agg(
            F.count("*").alias("complaint_count"),
            rounded_mean("sentiment_score", 4).alias("avg_sentiment"),
            F.sum("urgency_flag").alias("urgent_complaints"),
        )
        .orderBy(F.desc("complaint_count"), "topic_name")
    )


def _build_risk_mart(
    cells: DataFrame, key: str, name_cols: list[str], rank_col: str
) -> DataFrame:
    """Build one row per dimension member, labeled with the name variant that sorts first.

    The dense rank comes from a position in the sorted array of distinct complaint counts. For N
    complaints the array has at most sqrt(2N) entries, and a count of c is within the first c.
    """
    key_facet = RISK_KEYS.index(key)
    distinct_keys = _other_distinct_count_keys(key)
    distinct_counts = {
        name: f"count(label) FILTER (WHERE facet = {RISK_KEYS.index(distinct_keys[name])})"
        for name in distinct_keys
    }
    min_label = f"min(struct(label, sub_label)) FILTER (WHERE facet = {key_facet})"
    members = member_facets(cells, key).groupBy("member")
    mart = checkpoint(
        members.agg(
            *aliased_exprs(**_SUM_AGGREGATES, **distinct_counts, spelling=min_label)
        )
    )
    totals = {
        "total": "sum(complaint_count)",
        "levels": "sort_array(collect_set(complaint_count))",
    }
    return (
        _with_rates(with_totals(mart, **totals))
        .withColumn("complaint_share_pct", rounded_percent("complaint_count", "total"))
        .selectExpr(
            f"md5(member) AS {key}",
            *(
                f"spelling.{field} AS {name}"
                for field, name in zip(("label", "sub_label"), name_cols)
            ),
            "complaint_count",
            "complaint_share_pct",
            *_RESPONSE_COLUMNS,
            *distinct_keys,
            f"size(levels) + 1 - array_position(levels, complaint_count) AS {rank_col}",
        )
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "timely_response_pct": rounded_percent(
                "timely_responses", "complaint_count"
            ),
            "untimely_response_pct": rounded_percent(
                "untimely_responses", "complaint_count"
            ),
        }
    )


def _other_distinct_count_keys(key: str) -> dict[str, str]:
    return {
        name: other_key
        for name, other_key in DISTINCT_COUNT_KEYS.items()
        if other_key != key
    }
