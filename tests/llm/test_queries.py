import duckdb
import pytest

from gravamen.llm import queries, queries_sql
from tests.support import assert_same_rows, records

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.token_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
        "source string, copies int"
    ),
    queries.quality_resample: (
        "doc_id bigint, selected boolean, score double, log_weight double, draw_rank bigint, "
        "held_out boolean"
    ),
    queries.exact_neighbours: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.archive_revisits: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    queries.secret_spans: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.approximate_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.whitened_embeddings: (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    ),
    queries.token_alignment: (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string"
    ),
    queries.repeat_removal: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result = query(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert records(result) == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_neighbours, queries_sql.EXACT_NEIGHBOURS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact_neighbours", "near_duplicate_groups"],
)
def test_results_match_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    assert_same_rows(
        records(query(spark, corpus_dir)), records(connection.sql(statement))
    )
