"""DuckDB SQL equivalents of the sampling queries on the raw table."""

from gravamen.queries.inputs_sql import KEYED, timestamptz_sql, strip_to_null_sql
from gravamen.queries.warehouse_sql import measures_sql, risk_score_sql


def _ranked_complaints_sql(condition: str = "true") -> str:
    return f"""
    SELECT *, md5('42:' || id) AS sample_key, row_number() OVER (ORDER BY sample_key, id) AS draw,
        count(*) OVER () AS population
    FROM (
        SELECT *, {strip_to_null_sql("complaint_id")} AS id FROM raw_complaints
        WHERE id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY raw_row_id) = 1)
    """


SAMPLE_EXACT_SIZE = f"""
SELECT id AS complaint_id, raw_row_id, {timestamptz_sql("date_received")} AS received_at,
    row_number() OVER (ORDER BY received_at NULLS LAST, id) AS sequence_no
FROM ({_ranked_complaints_sql()}) WHERE draw <= (population + 9) // 10
"""

_EARLIER_COMPLAINTS = _ranked_complaints_sql(
    "ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'"
)
MERGE_SAMPLES = f"""
WITH earlier AS (SELECT id FROM ({_EARLIER_COMPLAINTS}) WHERE draw <= 200)
SELECT id AS complaint_id, sample_key, raw_row_id, id IN (FROM earlier) AS was_sampled
FROM ({_ranked_complaints_sql()}) WHERE draw <= 200
"""

SAMPLE_ESTIMATED_SHARES = """
SELECT coalesce(nullif(lower(trim(product, ' ')), ''), 'unknown') AS product, n AS sample_size,
    count(*) AS sample_count, sample_count / n AS estimated_share,
    estimated_share * population AS estimated_complaints,
    1.96 * sqrt(estimated_share * (1 - estimated_share) / n * (1 - n / population)) AS margin
FROM (
    SELECT product, count(*) OVER () AS population, least((population + 3) // 4, 50000) AS n
    FROM raw_complaints QUALIFY row_number() OVER (ORDER BY md5('42:' || raw_row_id)) <= n)
GROUP BY 1, n, population
"""


def _company_scores_sql(rows: str) -> str:
    return risk_score_sql(
        f"""SELECT company_key, count(*) AS complaint_count, {measures_sql("company_key")}
        FROM ({rows}) WHERE company_key IS NOT NULL GROUP BY company_key"""
    )


_SAMPLED_ROWS = f"""
FROM ({KEYED}) QUALIFY row_number() OVER (ORDER BY md5('42:' || raw_row_id))
    <= (count(*) OVER () + 3) // 4
"""
SAMPLE_RISK_AGREEMENT = f"""
WITH sampled AS ({_company_scores_sql(_SAMPLED_ROWS)})
SELECT company_key, w.complaint_count, w.risk_score, w.risk_tier,
    coalesce(s.complaint_count, 0) AS sample_count, s.risk_score AS sample_risk_score,
    s.risk_tier AS sample_risk_tier, w.risk_tier = s.risk_tier AS same_tier,
    (SELECT (count(*) + 3) // 4 FROM raw_complaints) AS sample_size
FROM ({_company_scores_sql(KEYED)}) w LEFT JOIN sampled s USING (company_key)
"""
