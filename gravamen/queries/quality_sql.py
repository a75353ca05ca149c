"""DuckDB SQL equivalents of the data profiling and data quality queries."""

from collections.abc import Iterable, Sequence

from gravamen.quality import reconciliation, suites
from gravamen.quality.assertions import Assertion, required_relations
from gravamen.queries.inputs_sql import (
    ENRICHED,
    FEATURES,
    STAGED,
    STAGED_FEATURES,
    trim_to_null_sql,
    utc_timestamp_sql,
)
from gravamen.queries.warehouse_sql import RELATIONS
from gravamen.schemas import COMPLAINT_FIELDS

RAW_QUALITY_REPORT = f"""
SELECT count(*) AS total_rows, count(DISTINCT complaint_id) AS unique_complaint_ids,
    count(*) - count(DISTINCT complaint_id) AS duplicate_complaint_ids,
    count(*) - count({trim_to_null_sql("complaint_id")}) AS missing_complaint_id,
    count(*) - count({trim_to_null_sql("product")}) AS missing_product,
    count(*) - count({trim_to_null_sql("issue")}) AS missing_issue,
    count(*) - count({trim_to_null_sql("company")}) AS missing_company,
    count(*) - count({trim_to_null_sql("date_received")}) AS missing_date_received,
    count(*) - count({trim_to_null_sql("timely")}) AS missing_timely,
    count({trim_to_null_sql("timely")}) FILTER (timely NOT IN ('Yes', 'No')) AS unexpected_timely_values
FROM raw_complaints
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
        count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
        max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) AS top_value,
        coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM raw_complaints)
    """ for name in COMPLAINT_FIELDS)

REPEATED_COMPLAINT_IDS = f"""
WITH staged AS ({STAGED}),
versions AS (
    SELECT complaint_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (raw_row_id, source_file, ingested_at) FROM staged)
    GROUP BY ALL)
SELECT complaint_id, count(*) AS row_count, count(DISTINCT source_file) AS load_count,
    version_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM staged JOIN versions USING (complaint_id) GROUP BY ALL HAVING count(*) > 1
"""

_ROW_CHECKS_CTE = f"""
WITH checked AS (
    SELECT raw_row_id, source_file, ingested_at, {trim_to_null_sql("complaint_id")} AS id, concat_ws(',',
        if(id IS NULL, 'missing_id', NULL),
        if({trim_to_null_sql("product")} IS NULL, 'missing_product', NULL),
        if({trim_to_null_sql("issue")} IS NULL, 'missing_issue', NULL),
        if({trim_to_null_sql("company")} IS NULL, 'missing_company', NULL),
        if({trim_to_null_sql("timely")} IS NULL, 'missing_timely', NULL),
        if({utc_timestamp_sql("date_received")} IS NULL, 'bad_received_date', NULL),
        if({trim_to_null_sql("date_sent_to_company")} IS NOT NULL
           AND {utc_timestamp_sql("date_sent_to_company")} IS NULL, 'bad_sent_date', NULL)) AS faults
    FROM raw_complaints)
"""

QUARANTINE_INVALID_COMPLAINTS = f"""{_ROW_CHECKS_CTE},
decided AS (
    SELECT *, CASE
        WHEN faults != '' THEN faults
        WHEN row_number() OVER (PARTITION BY id, faults ORDER BY raw_row_id) > 1 THEN 'repeated_id'
    END AS reasons
    FROM checked)
SELECT raw_row_id, id AS complaint_id,
    if(reasons IS NULL, 'accepted', 'quarantined') AS destination, reasons
FROM decided
"""

LOAD_QUALITY_REPORT = f"""{_ROW_CHECKS_CTE}
SELECT source_file, ingested_at, n AS row_count, f AS faulty_rows, 100 * f / n AS faulty_pct,
    (f / n - p) / sqrt(p * (1 - p) / n) AS z_score, f >= 5 AND z_score >= 4 AS is_suspect
FROM (
    SELECT *, (sum(f) OVER () - f + 1) / (sum(n) OVER () - n + 2) AS p
    FROM (SELECT source_file, ingested_at, count(*) AS n, count(*) FILTER (faults != '') AS f
          FROM checked GROUP BY ALL))
"""

MONTHLY_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT received_month, date_diff('month', received_month, DATE '2026-08-01') AS age,
        least(date_diff('month', received_month, timezone('UTC', ingested_at)), 12) AS delay
    FROM ({ENRICHED}) WHERE ingested_at < TIMESTAMPTZ '2026-09-01 00:00:00+00' AND age >= 0),
factors AS (
    SELECT step, count(*) FILTER (delay <= step) / nullif(count(*) FILTER (delay < step), 0) AS f
    FROM arrivals JOIN range(1, 13) steps(step) ON age >= step GROUP BY step),
months AS (SELECT received_month, age, count(*) AS n FROM arrivals GROUP BY ALL)
SELECT received_month, n AS complaint_count, 100 / coalesce(product(f), 1) AS completeness_pct,
    n * coalesce(product(f), 1) AS expected_complaints
FROM months LEFT JOIN factors ON step > age GROUP BY received_month, n
"""

COMPANY_NAME_VARIANTS = rf"""
SELECT company_key, company_name, complaint_count,
    first(company_key) OVER alike AS suggested_key,
    first(company_name) OVER alike AS suggested_name, count(*) OVER alike AS variants,
    (sum(complaint_count) OVER alike)::BIGINT AS merged_complaint_count
FROM (SELECT *, strip_accents(lower(regexp_replace(company_name, '[^\pL\pN]', '', 'g'))) AS letters
      FROM ({RELATIONS["company_risk"]}))
WHERE letters != ''
WINDOW alike AS (PARTITION BY letters ORDER BY complaint_count DESC, company_name
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY variants > 1
"""

FEATURE_GATE_REPORT = f"""
WITH f AS ({FEATURES})
SELECT 'rows' AS section, NULL::VARCHAR AS item, count(*) AS total FROM f
UNION ALL SELECT 'unique_ids', NULL, count(DISTINCT complaint_id) FROM f
UNION ALL SELECT 'missing_ids', NULL, count(*) - count(complaint_id) FROM f
UNION ALL SELECT 'repeated_ids', NULL, count(complaint_id) - count(DISTINCT complaint_id) FROM f
UNION ALL SELECT 'distinct_topics', NULL, count(DISTINCT topic_id) FROM f
UNION ALL SELECT 'urgency_flag', urgency_flag::VARCHAR, count(*) FROM f GROUP BY 2
UNION ALL SELECT 'sentiment_label', sentiment_label, count(*) FROM f
    WHERE sentiment_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'topic_name', topic_name, count(*) FROM f WHERE topic_name IS NOT NULL GROUP BY 2
"""

FEATURE_VIOLATIONS = f"""
WITH f AS ({STAGED_FEATURES})
SELECT complaint_id, 'complaint_id' AS column_name, 'relationship' AS rule_name,
    complaint_id AS bad_value
FROM f
WHERE NOT EXISTS (FROM raw_complaints r WHERE {trim_to_null_sql("r.complaint_id")} = f.complaint_id)
UNION ALL SELECT complaint_id, 'sentiment_label', 'accepted_values', sentiment_label
    FROM f WHERE sentiment_label NOT IN ('Negative', 'Neutral', 'Positive')
UNION ALL SELECT complaint_id, 'urgency_flag', 'accepted_values', urgency_flag::VARCHAR
    FROM f WHERE urgency_flag NOT IN (0, 1)
""" + "".join(
    f"UNION ALL SELECT complaint_id, '{name}', 'not_null', NULL FROM f WHERE {name} IS NULL\n"
    for name in (
        "sentiment_score",
        "sentiment_label",
        "topic_id",
        "topic_name",
        "month_start_date",
    )
)


def _build_with_clause(names: Iterable[str]) -> str:
    relations = RELATIONS | {"load_narrative_features": FEATURES}
    ctes = (
        f"{name} AS MATERIALIZED ({relations[name]})"
        for name in names
        if name in relations
    )
    return "WITH " + ", ".join(ctes)


def _violation_count_sql(it: Assertion) -> str:
    not_null = f"{it.column} IS NOT NULL"
    condition = {
        "not_null": f"{it.column} IS NULL",
        "unique": f"{not_null} GROUP BY {it.column} HAVING count(*) > 1",
        "accepted_values": f"{it.column} NOT IN {it.values}",
        "relationship": f"""{not_null} AND NOT EXISTS (
            FROM {it.parent} p WHERE p.{it.parent_column} = tested.{it.column})""",
    }[it.rule]
    return f"""
    SELECT '{it.relation}' AS relation_name, '{it.column}' AS column_name,
        '{it.rule}' AS rule_name, count(*) AS violations
    FROM (SELECT 1 FROM {it.relation} tested WHERE {condition})
    """


def _suite_sql(assertions: Sequence[Assertion]) -> str:
    counts_sql = " UNION ALL ".join(map(_violation_count_sql, assertions))
    return _build_with_clause(required_relations(assertions)) + counts_sql


CHECK_SOURCES_AND_STAGING = _suite_sql(suites.SOURCES_AND_STAGING)
CHECK_STAR_SCHEMA = _suite_sql(suites.STAR_SCHEMA)
CHECK_MARTS = _suite_sql(suites.MARTS)

_MART_TOTALS = "".join(
    f"""UNION ALL SELECT '{mart}', (SELECT count(*) FROM complaint_fact),
        coalesce(sum(complaint_count), 0)::BIGINT FROM {mart}
    """ for mart in reconciliation.TOTALLED_MARTS
)
RECONCILE_MARTS = f"""
{_build_with_clause(reconciliation.REQUIRED_RELATIONS)}
SELECT *, expected = actual AS passed
FROM (
    SELECT 'company_risk_score' AS check_name, (SELECT count(*) FROM company_risk) AS expected,
        count(*) AS actual FROM company_risk_score
    UNION ALL SELECT 'first_month_null', 0, count(*) FROM monthly_trend
        WHERE (previous_month_complaints IS NULL)
            != (month_start_date = (SELECT min(month_start_date) FROM monthly_trend))
    {_MART_TOTALS})
"""

CHECK_WAREHOUSE = f"""
SELECT suite, rule_name, count(*) AS assertions, count(*) FILTER (found > 0) AS failed_assertions,
    sum(found)::BIGINT AS violations, max(found) = 0 AS passed
FROM (
    SELECT 'test_sources_and_staging' AS suite, rule_name, violations AS found
        FROM ({CHECK_SOURCES_AND_STAGING})
    UNION ALL SELECT 'test_star_schema', rule_name, violations FROM ({CHECK_STAR_SCHEMA})
    UNION ALL SELECT 'test_marts', rule_name, violations FROM ({CHECK_MARTS})
    UNION ALL SELECT 'reconcile_marts', 'reconciliation', (NOT passed)::INT
        FROM ({RECONCILE_MARTS}))
GROUP BY ALL
"""
