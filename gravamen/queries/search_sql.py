"""DuckDB SQL equivalents of the search queries."""

from gravamen.queries.inputs_sql import (
    FIELDS,
    HITS,
    TRIMMED_FIELDS,
    timestamptz_sql,
    trim_to_null_sql,
    utc_date_sql,
)
from gravamen.sources.search import HIT_FIELDS

NEWEST_HIT_FIRST = "fetched_at DESC, response_id DESC, hit_no DESC"

FLATTEN_SEARCH_HITS = HITS

_PROFILE_SECTIONS = [
    "SELECT 'rows' AS section, NULL::VARCHAR AS item, count(*) AS hit_count FROM hits",
    """SELECT 'repeated_ids', NULL,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT complaint_id FROM hits)) FROM hits""",
    f"SELECT 'earliest', min({utc_date_sql('date_received')})::VARCHAR, NULL FROM hits",
    f"SELECT 'latest', max({utc_date_sql('date_received')})::VARCHAR, NULL FROM hits",
    *(
        f"SELECT 'missing', '{name}', count(*) - count({name}) FROM hits"
        for name in HIT_FIELDS
    ),
    *(
        f"SELECT '{name}', {name}::VARCHAR, count(*) FROM hits GROUP BY 2"
        for name in ("timely", "submitted_via", "has_narrative")
    ),
    *(
        f"""(SELECT '{name}', {name}, count(*) FROM hits GROUP BY 2
             ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)"""
        for name in ("product", "company")
    ),
]
PROFILE_SEARCH_RESPONSES = f"WITH hits AS ({HITS}) " + " UNION ALL ".join(
    _PROFILE_SECTIONS
)

NEWEST_SEARCH_COMPLAINTS = f"""
SELECT id AS complaint_id, row_number() OVER (ORDER BY received_at DESC, id)::INT AS list_no,
    received_at, product, company, submitted_via, timely, has_narrative
FROM (
    SELECT *, {trim_to_null_sql("complaint_id")} AS id, {timestamptz_sql("date_received")} AS received_at
    FROM ({HITS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_HIT_FIRST}) = 1)
WHERE id IS NOT NULL AND received_at IS NOT NULL
QUALIFY list_no <= 100
"""

UPSERT_SEARCH_HITS = f"""
WITH versions AS (
    SELECT {TRIMMED_FIELDS}, ingested_at AS version_at, true AS is_raw, raw_row_id AS major,
        0 AS minor
    FROM raw_complaints
    UNION ALL SELECT {TRIMMED_FIELDS}, fetched_at, false, response_id, hit_no FROM ({HITS}))
SELECT {FIELDS}, version_at,
    CASE WHEN is_raw THEN 'loaded'
         WHEN bool_or(is_raw) OVER (PARTITION BY complaint_id) THEN 'updated'
         ELSE 'inserted' END AS last_action
FROM versions WHERE complaint_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY complaint_id ORDER BY version_at DESC, is_raw DESC, major DESC, minor DESC) = 1
"""
