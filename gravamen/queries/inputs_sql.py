"""Shared SQL fragments for the DuckDB queries. Each landing table must be registered as a view."""

from gravamen.schemas import COMPLAINT_FIELDS

FIELDS = ", ".join(COMPLAINT_FIELDS)
# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def trim_to_null_sql(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def strip_to_null_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'), '')"


def utc_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a date string into a timezone-naive UTC timestamp."""
    trimmed = f"trim({expr}, ' ')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{time_pattern}{offset_pattern}?)?"
    offset_minutes = (
        f"try_cast({trimmed}[21:22] AS INT) * 60 + try_cast({trimmed}[24:25] AS INT)"
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed}[1:4] != '0000' THEN
        try_cast({trimmed}[1:19] AS TIMESTAMP)
        - to_minutes(if({trimmed}[20] = '-', -1, 1) * coalesce({offset_minutes}, 0)) END"""


def utc_date_sql(expr: str) -> str:
    return f"CAST({utc_timestamp_sql(expr)} AS DATE)"


def timestamptz_sql(expr: str) -> str:
    return f"timezone('UTC', {utc_timestamp_sql(expr)})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of integers as a percentage, rounded half away from zero to two decimals."""
    return f"sign({numerator}) * ((20000 * abs({numerator}) + {denominator}) // (2 * {denominator})) / 100"


def _parse_number_sql(expr: str) -> str:
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_number = (
        f"regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value})"
    )
    return f"if({is_number}, {value}, NULL)"


def _parse_integer_sql(expr: str) -> str:
    return f"if({_parse_number_sql(expr)} % 1 = 0, try_cast({_parse_number_sql(expr)} AS INT), NULL)"


def _trim_columns_sql(columns: str) -> str:
    return ", ".join(
        f"{trim_to_null_sql(name)} AS {name}" for name in columns.split(", ")
    )


TRIMMED_FIELDS = _trim_columns_sql(FIELDS)

STAGED = f"""
SELECT raw_row_id,
    {_trim_columns_sql("complaint_id, product, sub_product, issue, sub_issue, company, state")},
    {_trim_columns_sql("zip_code, submitted_via, company_response, company_public_response")},
    {trim_to_null_sql("complaint_what_happened")} AS complaint_narrative,
    {trim_to_null_sql("tags")} AS tags,
    CASE lower(trim(has_narrative, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
        AS has_narrative,
    CASE lower(trim(timely, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END
        AS is_timely_response,
    {timestamptz_sql("date_received")} AS received_at,
    {timestamptz_sql("date_sent_to_company")} AS sent_to_company_at,
    source_file, ingested_at
FROM raw_complaints
"""

ENRICHED = f"""
SELECT * EXCLUDE (source_file, ingested_at),
    timezone('UTC', received_at)::DATE AS received_date,
    timezone('UTC', sent_to_company_at)::DATE AS sent_to_company_date,
    date_trunc('month', received_date)::DATE AS received_month,
    year(received_date)::INT AS received_year,
    month(received_date)::INT AS received_month_number,
    quarter(received_date)::INT AS received_quarter,
    (sent_to_company_date - received_date)::INT AS days_to_send_to_company,
    (has_narrative IS TRUE)::INT AS narrative_flag,
    (is_timely_response IS TRUE)::INT AS timely_response_flag,
    (is_timely_response IS FALSE)::INT AS untimely_response_flag,
    source_file, ingested_at
FROM ({STAGED})
"""

KEYED = f"""
SELECT *,
    md5(lower(company)) AS company_key,
    md5(lower(product || '|' || coalesce(sub_product, ''))) AS product_key,
    md5(lower(issue || '|' || coalesce(sub_issue, ''))) AS issue_key,
    strftime(received_date, '%Y%m%d')::INT AS received_date_key,
    md5(lower(coalesce(state, 'UNKNOWN'))) AS geography_key,
    md5(lower(coalesce(submitted_via, 'UNKNOWN'))) AS submission_channel_key
FROM ({ENRICHED})
"""

FEATURES = f"""
SELECT complaint_id,
    {utc_date_sql("date_received")} AS date_received,
    {utc_date_sql("month_start_date")} AS month_start_date,
    company, product, state,
    {_parse_number_sql("sentiment_score")} AS sentiment_score,
    sentiment_label,
    {_parse_integer_sql("topic_id")} AS topic_id,
    topic_name, topic_keywords,
    coalesce({_parse_integer_sql("urgency_flag")}, 0) AS urgency_flag,
    urgency_reason,
    {_parse_integer_sql("narrative_word_count")} AS narrative_word_count
FROM feature_rows
"""

STAGED_FEATURES = f"""
SELECT * REPLACE ({_trim_columns_sql("company, product, state")},
    trim(sentiment_label, ' ') AS sentiment_label, trim(topic_name, ' ') AS topic_name)
FROM ({FEATURES})
"""

HITS = f"""
SELECT response_id, hit_no::INT AS hit_no, fetched_at,
    {", ".join(f"hit ->> '$._source.{name}' AS {name}" for name in COMPLAINT_FIELDS)},
    if(json_type(hit, '$._source.has_narrative') = 'BOOLEAN',
       (hit ->> '$._source.has_narrative') = 'true', NULL) AS has_narrative
FROM (
    SELECT response_id, fetched_at, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
    FROM (
        SELECT response_id, fetched_at,
            json_extract(if(json_valid(body_json), body_json, NULL), '$.hits.hits[*]') AS hits
        FROM (SELECT DISTINCT * FROM search_responses)))
WHERE json_type(hit, '$._source') = 'OBJECT'
"""

# Unicode lowercases a dotted capital I to two code points, but DuckDB returns only the first.
_LOWERCASE_NARRATIVE = (
    "lower(replace(complaint_what_happened, chr(304), 'i' || chr(775)))"
)

# Tokenize on non-word characters first so redaction masks (runs of x) match only as whole words.
CLEANED = rf"""
SELECT *, array_to_string(all_words, ' ') AS cleaned_narrative
FROM (
    SELECT *,
        regexp_replace({_LOWERCASE_NARRATIVE}, '(http|www\.)[^{WHITESPACE_CHARS}]+', ' ', 'g') AS unlinked,
        regexp_replace(unlinked, '[^{WHITESPACE_CHARS}]+@[^{WHITESPACE_CHARS}]+', ' ', 'g') AS unaddressed,
        [run FOR run IN regexp_extract_all(unaddressed, '[\p{{L}}\p{{N}}_]+')
            IF NOT regexp_full_match(run, 'xx+')] AS unmasked,
        [word FOR word IN regexp_extract_all(array_to_string(unmasked, ' '), '[a-z]+')
            IF word NOT IN ('complaint', 'consumer', 'cfpb', 'please', 'thank', 'thanks',
                            'information', 'received', 'stated', 'provided')] AS all_words
    FROM raw_complaints)
WHERE length(cleaned_narrative) >= 20
"""

# One row per unigram or bigram occurrence.
TERMS = f"""
WITH words AS (
    SELECT raw_row_id, word, lead(word) OVER (PARTITION BY raw_row_id ORDER BY place) AS next
    FROM (SELECT raw_row_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
          FROM ({CLEANED}))
    WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words))
SELECT raw_row_id, word AS term FROM words
UNION ALL
SELECT raw_row_id, word || ' ' || next FROM words WHERE next IS NOT NULL
"""

URGENCY_MATCHES = rf"""
SELECT raw_row_id, complaint_id, ingested_at,
    [rule[1] FOR rule IN [
        ['Fraud / Scam', 'fraud|scam|identity theft|stolen identity'],
        ['Unauthorized Activity', 'unauthorized|not authorized|did not authorize'],
        ['Legal / Escalation', 'lawsuit|attorney|legal action|court|sue'],
        ['Foreclosure / Repossession', 'foreclosure|repossession|repossess|eviction'],
        ['Immediate Financial Harm',
         'urgent|emergency|immediately|financial hardship|unable to pay']]
     IF list_bool_or([contains(bracketed, '<' || replace(phrase, ' ', '> <') || '>')
                      FOR phrase IN string_split(rule[2], '|')])] AS categories
FROM (
    SELECT *, regexp_replace({_LOWERCASE_NARRATIVE}, '[\p{{L}}\p{{N}}_]+', '<\0>', 'g') AS bracketed
    FROM ({CLEANED}))
"""
