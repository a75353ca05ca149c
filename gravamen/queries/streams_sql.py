"""Expected final output of each streaming job, as DuckDB SQL over the full input tables."""

from gravamen.queries.inputs_sql import (
    ENRICHED,
    HITS,
    STAGED,
    TRIMMED_FIELDS,
    URGENCY_MATCHES,
    trim_to_null_sql,
)
from gravamen.queries.search_sql import NEWEST_HIT_FIRST
from gravamen.queries.warehouse_sql import COMPANY_RISK_SCORE, NARRATIVE_PAIRS

STREAM_STAGE_COMPLAINTS = f"""
SELECT DISTINCT * EXCLUDE (raw_row_id, source_file, ingested_at)
FROM ({STAGED}) WHERE complaint_id IS NOT NULL AND received_at IS NOT NULL
"""

STREAM_UPSERT_SEARCH_HITS = f"""
SELECT complaint_id, company, product, company_response, timely,
    min(fetched_at) OVER complaint AS first_fetched_at, fetched_at AS last_fetched_at,
    count(DISTINCT response_id) OVER complaint AS responses
FROM (SELECT response_id, hit_no, fetched_at, {TRIMMED_FIELDS} FROM ({HITS}))
WHERE complaint_id IS NOT NULL
WINDOW complaint AS (PARTITION BY complaint_id)
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY {NEWEST_HIT_FIRST}) = 1
"""

STREAM_DAILY_PRODUCT_VOLUME = f"""
SELECT received_date, coalesce(lower(product), 'unknown') AS product, count(*) AS complaint_count,
    sum(untimely_response_flag)::BIGINT AS untimely_responses,
    sum(narrative_flag)::BIGINT AS narratives,
    count(*) FILTER (ingested_at > received_at + INTERVAL 720 HOUR) AS late_rows
FROM ({ENRICHED}) WHERE received_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_COMPANY_RISK_SCORE = f"""
SELECT company_key, company_name, complaint_count, untimely_response_pct, distinct_products,
    distinct_issues, distinct_states, risk_score, risk_tier
FROM ({COMPANY_RISK_SCORE})
"""

STREAM_URGENT_ALERTS = f"""
SELECT id AS complaint_id, category, count(*) AS deliveries, min(ingested_at) AS first_ingested_at
FROM (SELECT {trim_to_null_sql("complaint_id")} AS id, unnest(categories) AS category, ingested_at
      FROM ({URGENCY_MATCHES}))
WHERE id IS NOT NULL GROUP BY ALL
"""

STREAM_NARRATIVE_MART = f"""
SELECT raw_row_id, complaint_id, company_key, product_key, geography_key, received_date, topic_id,
    sentiment_score, sentiment_label, urgency_flag
FROM ({NARRATIVE_PAIRS})
"""
