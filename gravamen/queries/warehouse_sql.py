"""DuckDB SQL definitions of the warehouse relations."""

from gravamen.queries.inputs_sql import (
    ENRICHED,
    FEATURES,
    KEYED,
    STAGED,
    STAGED_FEATURES,
    percent,
)

STAGE_COMPLAINTS = STAGED
ENRICH_COMPLAINTS = ENRICHED

COMPANY_DIMENSION = f"""
SELECT company_key, min(company) AS company_name
FROM ({KEYED}) WHERE company IS NOT NULL GROUP BY ALL
"""

PRODUCT_DIMENSION = f"""
SELECT DISTINCT product_key, product AS product_name, sub_product AS sub_product_name
FROM ({KEYED}) WHERE product IS NOT NULL
"""

ISSUE_DIMENSION = f"""
SELECT DISTINCT issue_key, issue AS issue_name, sub_issue AS sub_issue_name
FROM ({KEYED}) WHERE issue IS NOT NULL
"""

GEOGRAPHY_DIMENSION = f"""
SELECT DISTINCT geography_key, coalesce(state, 'UNKNOWN') AS state_code FROM ({KEYED})
"""

CHANNEL_DIMENSION = f"""
SELECT DISTINCT submission_channel_key, coalesce(submitted_via, 'UNKNOWN') AS submission_channel
FROM ({KEYED})
"""

DATE_DIMENSION = f"""
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month_number, monthname(d) AS month_name,
    strftime(d, '%b') AS month_short_name, date_trunc('month', d)::DATE AS month_start_date,
    weekofyear(d)::INT AS week_of_year, day(d)::INT AS day_of_month, dayname(d) AS day_name,
    isodow(d)::INT AS day_of_week_number, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY)) AS d
      FROM ({ENRICHED}))
"""

COMPLAINT_FACT = f"""
SELECT complaint_id, company_key, product_key, issue_key, received_date_key, geography_key,
    submission_channel_key, state, zip_code, submitted_via, company_response,
    company_public_response, complaint_narrative, tags, has_narrative, narrative_flag,
    is_timely_response, timely_response_flag, untimely_response_flag, received_at, received_date,
    received_month, received_year, received_month_number, received_quarter, sent_to_company_at,
    sent_to_company_date, days_to_send_to_company, source_file, ingested_at
FROM ({KEYED})
"""

_RESPONSES = f"""
    sum(timely_response_flag)::BIGINT AS timely_responses,
    sum(untimely_response_flag)::BIGINT AS untimely_responses,
    {percent("sum(timely_response_flag)", "count(*)")} AS timely_response_pct,
    {percent("sum(untimely_response_flag)", "count(*)")} AS untimely_response_pct
"""
_REACH = {
    "company_key": "distinct_companies",
    "product_key": "distinct_products",
    "issue_key": "distinct_issues",
    "geography_key": "distinct_states",
}


def measures_sql(key: str) -> str:
    """Return the timeliness and distinct-count aggregates for a mart grouped by ``key``."""
    distinct_counts = (
        f"count(DISTINCT {col}) AS {alias}"
        for col, alias in _REACH.items()
        if col != key
    )
    return ", ".join([_RESPONSES, *distinct_counts])


def _risk(key: str, labels: str, rank_col: str) -> str:
    return f"""
    SELECT {key}, {labels}, count(*) AS complaint_count,
        {percent("count(*)", "sum(count(*)) OVER ()")} AS complaint_share_pct,
        {measures_sql(key)}, dense_rank() OVER (ORDER BY count(*) DESC) AS {rank_col}
    FROM ({KEYED}) WHERE {key} IS NOT NULL GROUP BY {key}
    """


def _min_label_pair_sql(parent: str) -> str:
    child = f"sub_{parent}"
    return (
        f"min({parent}) AS {parent}_name, "
        f"first({child} ORDER BY {parent}, {child} NULLS FIRST) AS {child}_name"
    )


def risk_score_sql(companies: str, window_spec: str = "") -> str:
    """Add the score columns, summing the components as fractions over one common denominator."""
    components = {
        "complaint_volume_score": ("complaint_count", 45),
        "product_exposure_score": ("distinct_products", 15),
        "issue_exposure_score": ("distinct_issues", 20),
        "geography_exposure_score": ("distinct_states", 10),
        "response_risk_score": ("round(100 * untimely_response_pct)", 10),
    }
    offsets, ranges = {}, {}
    for name, (measure, _) in components.items():
        offsets[name] = f"({measure} - min({measure}) OVER peers)::HUGEINT"
        ranges[name] = (
            f"greatest(max({measure}) OVER peers - min({measure}) OVER peers, 1)::HUGEINT"
        )
    common_denominator = f"({' * '.join(ranges.values())})"
    weighted_sum = " + ".join(
        f"{weight} * {offsets[name]} * ({common_denominator} // {ranges[name]})"
        for name, (_, weight) in components.items()
    )
    return f"""
    SELECT *, CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 40 THEN 'Medium'
                   ELSE 'Low' END AS risk_tier
    FROM (
        SELECT *, {", ".join(f"{percent(offsets[name], ranges[name])} AS {name}" for name in components)},
            {percent(weighted_sum, f"(100 * {common_denominator})")} AS risk_score
        FROM ({companies}) WINDOW peers AS ({window_spec}))
    """


COMPANY_RISK = _risk("company_key", "min(company) AS company_name", "company_rank")
PRODUCT_RISK = _risk("product_key", _min_label_pair_sql("product"), "product_rank")
ISSUE_RISK = _risk("issue_key", _min_label_pair_sql("issue"), "issue_rank")
GEOGRAPHY_RISK = _risk(
    "geography_key", "min(coalesce(state, 'UNKNOWN')) AS state_code", "state_rank"
)
COMPANY_RISK_SCORE = risk_score_sql(COMPANY_RISK)

MONTHLY_TREND = f"""
SELECT month_start_date, year(month_start_date)::INT AS year,
    month(month_start_date)::INT AS month_number, monthname(month_start_date) AS month_name,
    n AS complaint_count, before AS previous_month_complaints,
    n - before AS month_over_month_change,
    {percent("n - before", "before")} AS month_over_month_growth_pct,
    * EXCLUDE (month_start_date, n, before)
FROM (
    SELECT received_month AS month_start_date, count(*) AS n,
        lag(count(*)) OVER (ORDER BY received_month) AS before, {measures_sql("received_month")}
    FROM ({KEYED}) WHERE received_month IS NOT NULL GROUP BY received_month)
"""

NARRATIVE_PAIRS = f"""
SELECT c.raw_row_id, complaint_id, c.company_key, c.product_key, c.geography_key,
    c.received_date_key, coalesce(c.received_date, f.date_received) AS received_date,
    f.month_start_date, coalesce(c.state, f.state) AS state, f.company, f.product, topic_id,
    topic_name, topic_keywords, sentiment_score, sentiment_label, urgency_flag, urgency_reason,
    narrative_word_count,
    ((sentiment_label = 'Negative') IS TRUE)::INT AS negative_sentiment_flag,
    ((sentiment_label = 'Neutral') IS TRUE)::INT AS neutral_sentiment_flag,
    ((sentiment_label = 'Positive') IS TRUE)::INT AS positive_sentiment_flag
FROM ({KEYED}) c JOIN ({STAGED_FEATURES}) f USING (complaint_id)
"""
NARRATIVE_MART = f"SELECT * EXCLUDE (raw_row_id) FROM ({NARRATIVE_PAIRS})"

TOPIC_SUMMARY = f"""
SELECT topic_id, topic_name, topic_keywords, count(DISTINCT complaint_id) AS complaint_count,
    avg(sentiment_score) AS avg_sentiment_score, sum(urgency_flag)::BIGINT AS urgent_complaints
FROM ({STAGED_FEATURES})
WHERE topic_id IS NOT NULL AND topic_name IS NOT NULL AND topic_keywords IS NOT NULL
GROUP BY ALL
"""

TOPIC_LOAD_REPORT = f"""
SELECT topic_name, complaint_count,
    sign(total) * ((2 * abs(total) + unit) // nullif(2 * unit, 0)) / 10000 AS avg_sentiment,
    urgent_complaints
FROM (
    SELECT topic_name, count(*) AS complaint_count, sum(urgency_flag)::BIGINT AS urgent_complaints,
        sum(round(sentiment_score * 1e12)::HUGEINT) AS total,
        count(sentiment_score)::HUGEINT * 100000000 AS unit
    FROM ({FEATURES}) GROUP BY ALL)
"""

_VIEWS = {
    "stage_complaints": STAGED,
    "enrich_complaints": ENRICHED,
    "stage_narrative_features": STAGED_FEATURES,
}
_PLAIN_TABLES = {
    "company_dimension": COMPANY_DIMENSION,
    "product_dimension": PRODUCT_DIMENSION,
    "issue_dimension": ISSUE_DIMENSION,
    "geography_dimension": GEOGRAPHY_DIMENSION,
    "channel_dimension": CHANNEL_DIMENSION,
    "date_dimension": DATE_DIMENSION,
    "complaint_fact": COMPLAINT_FACT,
    "narrative_mart": NARRATIVE_MART,
}
_COUNTING_TABLES = {
    "company_risk": COMPANY_RISK,
    "product_risk": PRODUCT_RISK,
    "issue_risk": ISSUE_RISK,
    "geography_risk": GEOGRAPHY_RISK,
    "monthly_trend": MONTHLY_TREND,
    "company_risk_score": COMPANY_RISK_SCORE,
}
RELATIONS = _VIEWS | _PLAIN_TABLES | _COUNTING_TABLES

BUILD_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, '{"view" if name in _VIEWS else "table"}' AS kind,
        count(*) AS row_count,
        {"coalesce(sum(complaint_count), 0)" if name in _COUNTING_TABLES else "NULL"}::BIGINT
            AS complaint_total
    FROM ({query})"""
    for name, query in RELATIONS.items()
)


def _scores_after_batch_sql(batch_no: int, cutoff: str) -> str:
    return f"""(
    WITH raw_complaints AS (
        FROM deliveries WHERE trim(complaint_id, ' ') != '' AND ingested_at < TIMESTAMPTZ '{cutoff}'
        QUALIFY row_number() OVER (
            PARTITION BY trim(complaint_id, ' ') ORDER BY ingested_at DESC, raw_row_id DESC) = 1)
    SELECT {batch_no} AS batch_no, company_key, company_name, complaint_count, untimely_responses,
        risk_score, risk_tier, coalesce(told, 0) AS narratives
    FROM ({COMPANY_RISK_SCORE})
    LEFT JOIN (SELECT company_key, count(*) AS told FROM ({NARRATIVE_MART}) GROUP BY ALL)
        USING (company_key))
    """


UPDATE_WAREHOUSE = "WITH deliveries AS (FROM raw_complaints) " + " UNION ALL ".join(
    _scores_after_batch_sql(*batch)
    for batch in enumerate(
        ["2026-08-01 00:00:00+00", "2026-09-01 00:00:00+00", "infinity"], 1
    )
)

REFRESH_LATE_MONTHS = f"""
SELECT *, sum(new_rows) OVER (PARTITION BY received_month) > 0 AS month_rewritten
FROM (
    SELECT received_month, coalesce(lower(product), 'unknown') AS product,
        count(*) AS complaint_count, sum(untimely_response_flag)::BIGINT AS untimely_responses,
        count(DISTINCT lower(company)) AS distinct_companies,
        count(*) FILTER (ingested_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00') AS new_rows
    FROM ({ENRICHED}) WHERE received_month IS NOT NULL GROUP BY 1, 2)
"""

RELATIONAL_ROUND_TRIP = f"""
SELECT raw_row_id, r.complaint_id, r.company, complaint_what_happened, ingested_at,
    sentiment_score, topic_id
FROM raw_complaints r LEFT JOIN ({FEATURES}) f ON f.complaint_id = trim(r.complaint_id, ' ')
"""

COMPLAINT_HISTORY = f"""
WITH per_load AS (
    SELECT *, row(product, sub_product, issue, sub_issue, company, state, zip_code, submitted_via,
        company_response, company_public_response, complaint_narrative, tags, has_narrative,
        is_timely_response, received_at, sent_to_company_at) AS content
    FROM ({STAGED}) WHERE complaint_id IS NOT NULL
    QUALIFY raw_row_id = max(raw_row_id) OVER (PARTITION BY complaint_id, ingested_at)
), changes AS (
    FROM per_load
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY complaint_id ORDER BY ingested_at)
)
SELECT complaint_id, (row_number() OVER in_time)::INT AS version_no, raw_row_id, company,
    company_response, is_timely_response, ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY complaint_id ORDER BY ingested_at)
"""
