"""Data quality assertion suites for each warehouse layer."""

from gravamen.operators.marts import DISTINCT_COUNT_KEYS
from gravamen.operators.scoring import ScoreCard
from gravamen.quality.assertions import (
    Assertion,
    accepted_values,
    not_null,
    relationship,
    unique,
)

_SENTIMENT_LABELS = ("Negative", "Neutral", "Positive")
_REQUIRED_FEATURES = ("sentiment_score", "sentiment_label", "topic_id", "topic_name")
_RESPONSE_MEASURES = (
    "complaint_count",
    "timely_responses",
    "untimely_responses",
    "timely_response_pct",
    "untimely_response_pct",
)


def _unique_not_null(relation: str, *columns: str) -> list[Assertion]:
    return not_null(relation, *columns) + unique(relation, *columns)


def _unique_foreign_key(relation: str, key: str, parent: str) -> list[Assertion]:
    return _unique_not_null(relation, key) + relationship(relation, key, parent)


def _risk_mart_assertions(
    dimension: str, label_column: str, rank_column: str
) -> list[Assertion]:
    mart = f"{dimension}_risk"
    key = f"{dimension}_key"
    distinct_measures = [
        measure for measure, column in DISTINCT_COUNT_KEYS.items() if column != key
    ]
    return _unique_foreign_key(mart, key, f"{dimension}_dimension") + not_null(
        mart,
        label_column,
        *_RESPONSE_MEASURES,
        "complaint_share_pct",
        *distinct_measures,
        rank_column,
    )


def _feature_value_assertions(relation: str) -> list[Assertion]:
    return [
        *not_null(relation, *_REQUIRED_FEATURES, "month_start_date"),
        *accepted_values(relation, "sentiment_label", *_SENTIMENT_LABELS),
        *accepted_values(relation, "urgency_flag", 0, 1),
    ]


SOURCES_AND_STAGING = (
    *_unique_not_null("raw_complaints", "complaint_id"),
    *not_null(
        "raw_complaints", "product", "issue", "company", "date_received", "timely"
    ),
    *_unique_not_null("load_narrative_features", "complaint_id"),
    *not_null("load_narrative_features", *_REQUIRED_FEATURES, "urgency_flag"),
    *_unique_not_null("stage_complaints", "raw_row_id", "complaint_id"),
    *not_null("stage_complaints", "product", "issue", "company", "received_at"),
    *not_null("stage_complaints", "source_file", "ingested_at"),
    *_unique_not_null("enrich_complaints", "raw_row_id", "complaint_id"),
    *not_null("enrich_complaints", "received_date", "received_month", "received_year"),
    *not_null(
        "enrich_complaints",
        "received_month_number",
        "received_quarter",
        "narrative_flag",
    ),
    *not_null("enrich_complaints", "timely_response_flag", "untimely_response_flag"),
)

STAR_SCHEMA = (
    *_unique_not_null("company_dimension", "company_key", "company_name"),
    *_unique_not_null("product_dimension", "product_key"),
    *not_null("product_dimension", "product_name"),
    *_unique_not_null("issue_dimension", "issue_key"),
    *not_null("issue_dimension", "issue_name"),
    *_unique_not_null("geography_dimension", "geography_key", "state_code"),
    *_unique_not_null(
        "channel_dimension", "submission_channel_key", "submission_channel"
    ),
    *_unique_not_null("date_dimension", "date_key", "calendar_date"),
    *not_null("date_dimension", "year", "quarter", "month_number"),
    *_unique_not_null("complaint_fact", "complaint_id"),
    *not_null(
        "complaint_fact", "company_key", "product_key", "issue_key", "received_date_key"
    ),
    *not_null(
        "complaint_fact", "geography_key", "submission_channel_key", "received_date"
    ),
    *not_null("complaint_fact", "timely_response_flag", "untimely_response_flag"),
    *relationship("complaint_fact", "company_key", "company_dimension"),
    *relationship("complaint_fact", "product_key", "product_dimension"),
    *relationship("complaint_fact", "issue_key", "issue_dimension"),
    *relationship("complaint_fact", "received_date_key", "date_dimension", "date_key"),
    *relationship("complaint_fact", "geography_key", "geography_dimension"),
    *relationship("complaint_fact", "submission_channel_key", "channel_dimension"),
)

MARTS = (
    *_risk_mart_assertions("company", "company_name", "company_rank"),
    *_risk_mart_assertions("product", "product_name", "product_rank"),
    *_risk_mart_assertions("issue", "issue_name", "issue_rank"),
    *_risk_mart_assertions("geography", "state_code", "state_rank"),
    *_unique_not_null("monthly_trend", "month_start_date"),
    *not_null(
        "monthly_trend",
        "year",
        "month_number",
        "month_name",
        *_RESPONSE_MEASURES,
        *DISTINCT_COUNT_KEYS,
    ),
    *_unique_foreign_key("company_risk_score", "company_key", "company_dimension"),
    *not_null(
        "company_risk_score",
        "company_name",
        "complaint_count",
        "risk_score",
        "risk_tier",
    ),
    *not_null(
        "company_risk_score", *(component.name for component in ScoreCard().components)
    ),
    *accepted_values("company_risk_score", "risk_tier", *ScoreCard().tier_names),
    *_unique_foreign_key("narrative_mart", "complaint_id", "complaint_fact"),
    *not_null("narrative_mart", "urgency_flag"),
    *_feature_value_assertions("narrative_mart"),
)

# Assertions a staged feature row must pass to load correctly into the narrative mart.
STAGED_FEATURES = (
    *_feature_value_assertions("stage_narrative_features"),
    *relationship("stage_narrative_features", "complaint_id", "stage_complaints"),
)

COLUMN_SUITES = {
    "test_sources_and_staging": SOURCES_AND_STAGING,
    "test_star_schema": STAR_SCHEMA,
    "test_marts": MARTS,
}
RECONCILIATION_SUITE = "reconcile_marts"
SUITE_NAMES = (*COLUMN_SUITES, RECONCILIATION_SUITE)
