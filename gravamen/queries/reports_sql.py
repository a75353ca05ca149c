"""DuckDB SQL equivalents of the report queries."""

from gravamen.queries.inputs_sql import ENRICHED, KEYED
from gravamen.queries.warehouse_sql import (
    COMPANY_RISK_SCORE,
    NARRATIVE_MART,
    measures_sql,
    risk_score_sql,
)

_BASE_CTES = f"""
WITH complaints AS (
    SELECT * REPLACE (lower(company) AS company, lower(product) AS product, lower(issue) AS issue,
                      lower(state) AS state, lower(company_response) AS company_response),
        lower(submitted_via) AS channel, days_to_send_to_company AS delay
    FROM ({ENRICHED})),
entities AS (
    SELECT 'company' AS entity_type, company AS entity_name, * FROM complaints
        WHERE company IS NOT NULL
    UNION ALL SELECT 'product', product, * FROM complaints WHERE product IS NOT NULL)
"""


def _quantile_sql(percentile: int) -> str:
    return (
        "(list(delay ORDER BY delay) FILTER (delay IS NOT NULL))"
        f"[({percentile} * count(delay) + 99) // 100]"
    )


EXECUTIVE_OVERVIEW = f"""{_BASE_CTES}
SELECT count(*) AS total_complaints, count(DISTINCT company) AS companies,
    count(*) FILTER (received_month = '2026-08-01') AS this_month_complaints,
    count(*) FILTER (received_month = '2026-07-01') AS previous_month_complaints,
    count(*) FILTER (received_month = '2025-08-01') AS year_ago_complaints,
    100 * (this_month_complaints / nullif(previous_month_complaints, 0) - 1)
        AS month_over_month_growth_pct,
    100 * (this_month_complaints / nullif(year_ago_complaints, 0) - 1)
        AS year_over_year_growth_pct,
    100 * avg(timely_response_flag) AS timely_response_pct,
    100 * avg(untimely_response_flag) AS untimely_response_pct,
    100 * avg(narrative_flag) AS narrative_pct,
    count(received_date) / (max(received_date) - min(received_date) + 1) AS avg_daily_complaints
FROM complaints
"""

CHANNEL_PERFORMANCE = f"""{_BASE_CTES}
SELECT coalesce(channel, 'unknown') AS channel, count(*) AS complaint_count,
    100 * count(*) / sum(count(*)) OVER () AS complaint_share_pct,
    100 * avg(timely_response_flag) AS timely_response_pct,
    100 * avg(narrative_flag) AS narrative_pct, count(delay) AS routed_complaints,
    avg(delay) AS avg_days, {_quantile_sql(50)} AS median_days, {_quantile_sql(90)} AS p90_days
FROM complaints GROUP BY 1
"""

COMPLAINT_CUBE = f"""{_BASE_CTES}
SELECT grouping(received_month, product, state, channel)::INT AS total_mask,
    received_month, product, state, channel, count(*) AS complaint_count,
    sum(timely_response_flag)::BIGINT AS timely_responses,
    sum(untimely_response_flag)::BIGINT AS untimely_responses,
    sum(narrative_flag)::BIGINT AS narratives, count(DISTINCT company) AS distinct_companies
FROM complaints GROUP BY CUBE (received_month, product, state, channel) HAVING count(*) > 0
"""

COMPANY_WATCHLIST = f"""
WITH mart AS (
    SELECT *, count(topic_id) OVER (PARTITION BY company_key, topic_id) AS uses
    FROM ({NARRATIVE_MART})),
companies AS (
    SELECT company_key, company_name, risk_score, risk_tier, count(complaint_id) AS narratives,
        count(*) FILTER (negative_sentiment_flag = 1) AS negative_narratives,
        count(*) FILTER (urgency_flag = 1) AS urgent_narratives,
        avg(sentiment_score) AS avg_sentiment_score,
        first(topic_id ORDER BY uses DESC, topic_id) AS main_topic_id
    FROM ({COMPANY_RISK_SCORE}) LEFT JOIN mart USING (company_key) GROUP BY ALL)
SELECT *,
    row_number() OVER (ORDER BY risk_score DESC, urgent_narratives DESC, company_key) AS priority_no
FROM companies
"""

PRODUCT_MONTHLY_GROWTH = f"""{_BASE_CTES},
counts AS (
    SELECT product, received_month AS month, count(*) AS n FROM complaints
    WHERE product IS NOT NULL AND received_month IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT product, unnest(
        (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM counts))::DATE
        AS month
    FROM (SELECT DISTINCT product FROM counts))
SELECT product, month AS month_start_date, coalesce(n, 0) AS complaint_count,
    lag(complaint_count) OVER series AS previous_month_complaints,
    lag(complaint_count, 12) OVER series AS year_ago_complaints,
    100 * (complaint_count / nullif(previous_month_complaints, 0) - 1)
        AS month_over_month_growth_pct,
    100 * (complaint_count / nullif(year_ago_complaints, 0) - 1) AS year_over_year_growth_pct
FROM calendar LEFT JOIN counts USING (product, month)
WINDOW series AS (PARTITION BY product ORDER BY month)
"""

COMPANY_MONTHLY_PATTERN = f"""{_BASE_CTES},
months AS (
    SELECT company, received_month AS month_start_date, count(*) AS complaint_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY received_month) AS month_share_pct,
        dense_rank() OVER (PARTITION BY received_month ORDER BY count(*) DESC) AS month_rank
    FROM complaints WHERE company IS NOT NULL AND received_month IS NOT NULL GROUP BY 1, 2)
SELECT m.*, a.month_rank AS previous_month_rank,
    m.complaint_count + coalesce(a.complaint_count, 0) + coalesce(b.complaint_count, 0)
        AS trailing_three_month_count
FROM months m
LEFT JOIN months a
    ON a.company = m.company AND a.month_start_date = m.month_start_date - INTERVAL 1 MONTH
LEFT JOIN months b
    ON b.company = m.company AND b.month_start_date = m.month_start_date - INTERVAL 2 MONTH
"""

_QUARTERLY_METRICS = f"""
SELECT company_key, date_trunc('quarter', received_date)::DATE AS quarter_start_date,
    count(*) AS complaint_count, {measures_sql("company_key")}
FROM ({KEYED}) WHERE company_key IS NOT NULL AND received_date IS NOT NULL GROUP BY 1, 2
"""
QUARTERLY_RISK_TIER_MOVES = f"""
WITH scores AS ({risk_score_sql(_QUARTERLY_METRICS, "PARTITION BY quarter_start_date")})
SELECT s.company_key, s.quarter_start_date, s.complaint_count, s.risk_score, s.risk_tier,
    p.risk_score AS previous_risk_score, p.risk_tier AS previous_risk_tier,
    CASE WHEN p.risk_tier IS NULL THEN 'new' WHEN p.risk_tier = s.risk_tier THEN 'same'
         WHEN s.risk_score > p.risk_score THEN 'up' ELSE 'down' END AS tier_move
FROM scores s LEFT JOIN scores p ON p.company_key = s.company_key
    AND p.quarter_start_date = s.quarter_start_date - INTERVAL 3 MONTH
"""

TOPIC_MONTHLY_TREND = f"""
WITH months AS (
    SELECT topic_id, date_trunc('month', month_start_date)::DATE AS month, count(*) AS n,
        100 * avg(negative_sentiment_flag) AS negative_pct,
        100 * avg((urgency_flag = 1)::INT) AS urgent_pct
    FROM ({NARRATIVE_MART}) WHERE topic_id IS NOT NULL AND month_start_date IS NOT NULL
    GROUP BY 1, 2)
SELECT m.topic_id, m.month AS month_start_date, m.n AS narratives,
    100 * m.n / sum(m.n) OVER (PARTITION BY m.month) AS month_share_pct,
    coalesce(p.n, 0) AS previous_month_narratives, 100 * (m.n - p.n) / p.n AS growth_pct,
    m.negative_pct, m.urgent_pct
FROM months m LEFT JOIN months p ON p.topic_id = m.topic_id AND p.month = m.month - INTERVAL 1 MONTH
"""

COMPANY_RESPONSE_MIX = f"""{_BASE_CTES}
SELECT company, company_response, n AS complaint_count,
    100 * n / sum(n) OVER (PARTITION BY company) AS company_share_pct,
    100 * sum(n) OVER (PARTITION BY company_response) / sum(n) OVER () AS market_share_pct,
    company_share_pct / market_share_pct AS share_ratio
FROM (SELECT company, coalesce(company_response, 'unknown') AS company_response, count(*) AS n
      FROM complaints WHERE company IS NOT NULL GROUP BY 1, 2)
"""

PRODUCT_ISSUE_DRIVERS = f"""{_BASE_CTES}
SELECT product, issue, row_number() OVER largest_first::INT AS driver_no, n AS complaint_count,
    100 * n / sum(n) OVER (PARTITION BY product) AS product_share_pct,
    100 * sum(n) OVER largest_first / sum(n) OVER (PARTITION BY product) AS cumulative_share_pct,
    untimely_response_pct
FROM (SELECT product, issue, count(*) AS n,
          100 * avg(untimely_response_flag) AS untimely_response_pct
      FROM complaints WHERE product IS NOT NULL AND issue IS NOT NULL GROUP BY ALL)
WINDOW largest_first AS (PARTITION BY product ORDER BY n DESC, issue)
QUALIFY driver_no <= 5
"""

PRODUCT_COMPANY_CONCENTRATION = f"""{_BASE_CTES},
shares AS (
    SELECT product, company, count(*) AS n, sum(count(*)) OVER (PARTITION BY product) AS total,
        sum(count(*)) OVER (PARTITION BY product ORDER BY count(*) DESC, company) AS running
    FROM complaints WHERE product IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2)
SELECT product, sum(n)::BIGINT AS complaint_count, count(*) AS companies,
    arg_min(company, running) AS top_company, max(100 * n / total) AS top_company_share_pct,
    sum((100 * n / total) ** 2) AS concentration_index,
    count(*) FILTER (5 * (running - n) < 4 * total) AS companies_for_80_pct
FROM shares GROUP BY product
"""

STATE_PRODUCT_CONCENTRATION = f"""{_BASE_CTES}
SELECT state, product, n AS complaint_count,
    100 * n / sum(n) OVER (PARTITION BY state) AS state_share_pct,
    100 * sum(n) OVER (PARTITION BY product) / sum(n) OVER () AS national_share_pct,
    state_share_pct / national_share_pct AS location_quotient,
    dense_rank() OVER (PARTITION BY product ORDER BY n DESC) AS state_rank
FROM (SELECT coalesce(state, 'unknown') AS state, product, count(*) AS n
      FROM complaints WHERE product IS NOT NULL GROUP BY 1, 2)
"""

PRODUCT_TOPIC_MIX = f"""
SELECT product, topic_id, n AS narratives,
    100 * n / sum(n) OVER (PARTITION BY product) AS product_share_pct,
    100 * sum(n) OVER (PARTITION BY topic_id) / sum(n) OVER () AS overall_share_pct,
    product_share_pct / overall_share_pct AS lift
FROM (SELECT lower(product) AS product, topic_id, count(*) AS n FROM ({NARRATIVE_MART})
      WHERE product IS NOT NULL AND topic_id IS NOT NULL GROUP BY 1, 2)
"""

RISK_HOT_SPOTS = f"""{_BASE_CTES}
SELECT row_number() OVER (ORDER BY late DESC, n DESC, company, product, issue, state)::INT
        AS hot_spot_no,
    company, product, issue, state, n AS complaint_count, late AS untimely_responses,
    100 * late / n AS untimely_response_pct,
    100 * n / sum(n) OVER (PARTITION BY company) AS company_share_pct
FROM (SELECT company, product, issue, coalesce(state, 'unknown') AS state, count(*) AS n,
          sum(untimely_response_flag)::BIGINT AS late
      FROM complaints WHERE company IS NOT NULL AND product IS NOT NULL AND issue IS NOT NULL
      GROUP BY 1, 2, 3, 4)
QUALIFY hot_spot_no <= 100
"""

UNTIMELY_OUTLIERS = f"""{_BASE_CTES}
SELECT entity_type, entity_name, n AS complaint_count, u AS untimely_responses,
    n * p AS expected_untimely, (u - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score,
    (u >= 5 AND z_score >= 3) IS TRUE AS is_outlier
FROM (SELECT entity_type, entity_name, count(*) AS n, sum(untimely_response_flag)::BIGINT AS u,
          (SELECT avg(untimely_response_flag) FROM complaints) AS p
      FROM entities GROUP BY 1, 2)
"""

EMERGING_ISSUES = f"""{_BASE_CTES}
SELECT issue, r AS recent_count, b AS baseline_count,
    100 * r / nullif(sum(r) OVER (), 0) AS recent_share_pct,
    100 * b / nullif(sum(b) OVER (), 0) AS baseline_share_pct,
    recent_share_pct / nullif(baseline_share_pct, 0) AS lift,
    r >= 5 AND (b = 0 OR r * sum(b) OVER () >= 2 * b * sum(r) OVER ()) AS is_emerging
FROM (SELECT issue, count(*) FILTER (received_date >= '2026-06-01') AS r, count(*) - r AS b
      FROM complaints WHERE issue IS NOT NULL AND received_date < '2026-09-01' GROUP BY issue)
"""

DAILY_VOLUME_SPIKES = f"""{_BASE_CTES},
days AS (
    SELECT entity_type, entity_name, received_date, count(*) AS n FROM entities GROUP BY ALL),
baselines AS (
    SELECT d.entity_type, d.entity_name, d.received_date, d.n,
        coalesce(sum(e.n), 0) AS total, 28 * coalesce(sum(e.n * e.n), 0) - total * total AS spread
    FROM days d LEFT JOIN days e ON e.entity_type = d.entity_type AND e.entity_name = d.entity_name
        AND e.received_date BETWEEN d.received_date - 28 AND d.received_date - 1
    WHERE d.n >= 5 AND d.received_date >= (SELECT min(received_date) + 28 FROM complaints)
    GROUP BY 1, 2, 3, 4)
SELECT entity_type, entity_name, received_date, n AS complaint_count, total / 28 AS baseline_mean,
    sqrt(spread / 784) AS baseline_sd,
    (n - baseline_mean) / greatest(baseline_sd, 1) AS spike_score
FROM baselines
WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 16 * greatest(spread, 784)
"""

APPROX_ROUTING_DELAY_QUANTILES = f"""{_BASE_CTES}
SELECT entity_type, entity_name, count(*) AS delay_count, max(delay) AS max_days,
    {_quantile_sql(50)} AS p50_days, {_quantile_sql(90)} AS p90_days, {_quantile_sql(99)} AS p99_days
FROM (FROM entities UNION ALL SELECT 'all', 'all', * FROM complaints)
WHERE delay IS NOT NULL GROUP BY 1, 2
"""

# Exact distinct counts that the company reach sketches approximate.
EXACT_COMPANY_REACH = f"""{_BASE_CTES}
SELECT company, coalesce(received_year::VARCHAR, 'all') AS period, count(*) AS row_count,
    count(DISTINCT complaint_id) AS complaints, count(DISTINCT zip_code) AS zip_codes
FROM complaints WHERE company IS NOT NULL AND received_date IS NOT NULL
GROUP BY company, ROLLUP (received_year)
"""

UNTIMELY_CHANGE_DRIVERS = f"""
WITH monthly AS (
    SELECT received_month AS month, entity_type, coalesce(lower(entity), 'unknown') AS entity_name,
        count(*) AS n, avg(untimely_response_flag) AS r,
        n / sum(n) OVER (PARTITION BY received_month, entity_type) AS w
    FROM (SELECT *, unnest(['company', 'product']) AS entity_type,
              unnest([company, product]) AS entity
          FROM ({ENRICHED}) WHERE received_month IS NOT NULL)
    GROUP BY 1, 2, 3
), earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly
)
SELECT month AS month_start_date, entity_type, entity_name,
    coalesce(b.n, 0) AS complaint_count, coalesce(a.n, 0) AS previous_month_complaints,
    coalesce(50 * (b.r - a.r) * (a.w + b.w), 0) AS rate_effect,
    50 * (coalesce(b.w, 0) - coalesce(a.w, 0)) * (coalesce(a.r, b.r) + coalesce(b.r, a.r))
        AS mix_effect
FROM earlier a FULL JOIN monthly b USING (month, entity_type, entity_name)
WHERE month IN (SELECT month FROM monthly INTERSECT SELECT month FROM earlier)
"""
