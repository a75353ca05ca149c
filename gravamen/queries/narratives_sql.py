"""DuckDB SQL reference implementations of the narrative queries."""

from gravamen.queries.inputs_sql import (
    CLEANED,
    WHITESPACE_CHARS,
    TERMS,
    URGENCY_MATCHES,
    trim_to_null_sql,
    utc_date_sql,
)

CLEAN_NARRATIVES = f"""
SELECT raw_row_id, complaint_id, cleaned_narrative, len(all_words)::INT AS narrative_word_count
FROM ({CLEANED})
"""

NARRATIVE_SENTIMENT = f"""
WITH texts AS (SELECT raw_row_id, complaint_what_happened AS text FROM ({CLEANED})),
pieces AS (
    SELECT raw_row_id, regexp_matches(text, '[a-z]') AS mixed, unnest(split) AS piece,
        generate_subscripts(split, 1) AS place
    FROM (SELECT *, regexp_split_to_array(text, '[{WHITESPACE_CHARS}]+') AS split FROM texts)),
words AS (
    SELECT * FROM (
        SELECT *, regexp_replace(piece, '^[^A-Za-z]+|[^A-Za-z]+$', '', 'g') AS word FROM pieces)
    LEFT JOIN sentiment_lexicon ON token = lower(word)
    WHERE word != ''),
valued AS (
    SELECT raw_row_id, kind,
        (weight + sign(weight) * (if(mixed AND NOT regexp_matches(word, '[a-z]'), 0.733, 0)
            + lag(if(kind = 'degree', weight, 0), 1, 0) OVER in_order))
        * lag(if(kind = 'negator', weight, 1), 1, 1) OVER in_order
        * lag(if(kind = 'negator', weight, 1), 2, 1) OVER in_order
        * lag(if(kind = 'negator', weight, 1), 3, 1) OVER in_order
        * (1 + coalesce(sign(place - min(place) FILTER (lower(word) = 'but')
            OVER (PARTITION BY raw_row_id)), 0) / 2) AS value
    FROM words WINDOW in_order AS (PARTITION BY raw_row_id ORDER BY place)),
sums AS (
    SELECT raw_row_id, sum(value::DECIMAL(28, 12))::DOUBLE AS total
    FROM valued WHERE kind = 'valence' GROUP BY ALL)
SELECT raw_row_id, round(s / sqrt(s * s + 15), 4) AS sentiment_score,
    CASE WHEN sentiment_score >= 0.05 THEN 'Positive' WHEN sentiment_score <= -0.05 THEN 'Negative'
         ELSE 'Neutral' END AS sentiment_label
FROM (
    SELECT raw_row_id,
        coalesce(total + sign(total) * 0.292 * least(len(string_split(text, '!')) - 1, 4), 0) AS s
    FROM texts LEFT JOIN sums USING (raw_row_id))
"""

NARRATIVE_URGENCY = f"""
SELECT raw_row_id, (len(categories) > 0)::INT AS urgency_flag,
    nullif(array_to_string(categories, ' | '), '') AS urgency_reason
FROM ({URGENCY_MATCHES})
"""

NARRATIVE_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, document_count,
    term_count, 1 + ln((1 + n) / (1 + document_count)) AS idf
FROM (
    SELECT term, count(DISTINCT raw_row_id) AS document_count, count(*) AS term_count, n
    FROM (SELECT *, (SELECT count(*) FROM ({CLEANED})) AS n FROM ({TERMS}))
    GROUP BY term, n HAVING document_count >= 5 AND 10 * document_count <= 9 * n
    ORDER BY term_count DESC, term LIMIT 6000)
"""

NARRATIVE_TFIDF = f"""
SELECT raw_row_id, term, term_frequency,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY raw_row_id)) AS weight
FROM (SELECT raw_row_id, term, count(*) AS term_frequency, (1 + ln(count(*))) * idf AS raw
      FROM ({TERMS}) JOIN ({NARRATIVE_VOCABULARY}) USING (term) GROUP BY raw_row_id, term, idf)
"""

EMERGING_NARRATIVE_TERMS = f"""
WITH documents AS (
    SELECT raw_row_id, day >= '2026-06-01' AS recent
    FROM (SELECT raw_row_id, {utc_date_sql("date_received")} AS day FROM ({CLEANED}))
    WHERE day < '2026-09-01')
SELECT term, row_number() OVER (ORDER BY (r + 1) / (b + 1) DESC, r DESC, term)::INT AS term_no,
    r AS recent_documents, b AS baseline_documents,
    (r + 1) / (b + 1) * (
        SELECT (count(*) FILTER (NOT recent) + 1) / (count(*) FILTER (recent) + 1) FROM documents
    ) AS lift
FROM (SELECT term, count(DISTINCT raw_row_id) FILTER (recent) AS r,
          count(DISTINCT raw_row_id) FILTER (NOT recent) AS b
      FROM ({TERMS}) JOIN documents USING (raw_row_id) GROUP BY term HAVING r >= 5)
QUALIFY term_no <= 100
"""

APPROX_FREQUENT_PHRASES = f"""
SELECT *, (sum(approx_count) OVER (PARTITION BY product))::BIGINT AS total_phrases
FROM (SELECT coalesce(lower({trim_to_null_sql("product")}), 'unknown') AS product, term AS phrase,
          count(*) AS approx_count
      FROM ({TERMS}) JOIN raw_complaints USING (raw_row_id) WHERE contains(term, ' ') GROUP BY 1, 2)
QUALIFY 500 * approx_count >= total_phrases
"""
