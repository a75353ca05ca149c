"""Test reports on small datasets against hand-calculated results. The narratives are synthetic."""

import math
from datetime import date

import pytest

from gravamen.queries import narratives, quality, reports, sampling, search, warehouse
from tests.support import (
    complaint,
    make_raw_rows,
    feature,
    response,
    collect_sorted,
    utc,
    write_table,
)

JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (6, 7, 8))
FIELDS = "company product issue state date_received date_sent_to_company timely submitted_via"
ROWS = [
    ("1", "Alpha", "Card", "Fees", "CA", "2026-06-29", "2026-06-29", "Yes", "Web"),
    ("2", "Alpha", "Card", "Fees", "CA", "2026-07-05", "2026-07-06", "No", "Web"),
    ("3", "ALPHA", "Card", "Fraud", "NY", "2026-08-01", "2026-08-04", "No", "web"),
    ("4", "Alpha", "Loan", "Fees", "CA", "2026-08-02", "2026-08-12", "Yes", "Web"),
    ("5", "Beta", "Loan", "Fees", "NY", "2026-08-07", None, "Yes", "Phone"),
    ("5", "Beta", "Loan", "Fees", "NY", "junk", None, "yes", None),
]
LONG_NARRATIVE = "a long story " * 10


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    raw_rows = make_raw_rows(
        complaint(key, **dict(zip(FIELDS.split(), values))) for key, *values in ROWS
    )
    raw_rows[0] |= {"has_narrative": "true", "company_response": "Closed"}
    raw_rows[5] |= {"source_file": "b.csv", "ingested_at": utc("2026-09-01")}
    for row, suffix in zip(raw_rows, ["z", "z", "b", "b", "", "c"]):
        row["complaint_what_happened"] = LONG_NARRATIVE + suffix
    august_fields = {"month_start_date": "2026-08-01", "product": "Card"}
    positive_urgent_fields = {
        "sentiment_score": "0.2",
        "sentiment_label": "Positive",
        "urgency_flag": "1",
    }
    features = [
        feature("2", month_start_date="2026-07-01", product="Card"),
        feature("3", **august_fields, **positive_urgent_fields),
        feature(
            "4", **august_fields | {"product": "Loan"}, topic_id="2", topic_name="Loans"
        ),
        feature(
            "9",
            **august_fields,
            topic_name=" Fees",
            sentiment_label="Angry",
            urgency_flag="2",
        ),
    ]
    hits = [complaint("1"), complaint("2", date_received="2026-04-01", timely=None)]
    responses = [
        response(1, "2026-05-01", *hits),
        response(2, "2026-05-02", hits[0] | {"timely": "No"}),
    ]
    tables = {
        "raw_complaints": raw_rows,
        "feature_rows": features,
        "search_responses": responses,
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(path / f"{name}.parquet", name, rows)
    return path


@pytest.fixture(scope="module")
def told(tmp_path_factory):
    """Write a dataset with five recent overdraft narratives and one older mortgage narrative."""
    dated_texts = [("2026-07-01", "the overdraft and the penalty")] * 5
    dated_texts.append(("2026-01-01", "mortgage penalty mortgage penalty"))
    raw_rows = make_raw_rows(
        complaint("1", date_received=day, complaint_what_happened=text)
        for day, text in dated_texts
    )
    path = tmp_path_factory.mktemp("told")
    write_table(path / "raw_complaints.parquet", "raw_complaints", raw_rows)
    write_table(
        path / "stop_words.parquet", "stop_words", [{"word": "the"}, {"word": "and"}]
    )
    return path


def make_query_case(query, expected, columns="", where="true"):
    return pytest.param(query, expected, columns.split(), where, id=query.__name__)


def assert_close(actual, expected):
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


CASES = [
    make_query_case(
        reports.executive_overview,
        [(6, 2, 3, 1, 0, 200, None, 400 / 6, 200 / 6, 100 / 6, 5 / 40)],
    ),
    make_query_case(
        reports.channel_performance,
        [
            ("phone", 1, 100 / 6, 100, 0, 0, None, None, None),
            ("unknown", 1, 100 / 6, 100, 0, 0, None, None, None),
            ("web", 4, 400 / 6, 50, 25, 4, 3.5, 1, 10),
        ],
    ),
    make_query_case(
        reports.complaint_cube,
        [
            (14, None, None, None, None, 1, 1, 0, 0, 1),
            (14, None, None, None, "phone", 1, 1, 0, 0, 1),
            (14, None, None, None, "web", 4, 2, 2, 1, 1),
            (15, None, None, None, None, 6, 4, 2, 1, 2),
        ],
        where="total_mask >= 14",
    ),
    make_query_case(
        reports.company_watchlist,
        [(1, "ALPHA", 100, 3, 2, 1, -0.8 / 3, 1), (2, "Beta", 0, 0, 0, 0, None, None)],
        "priority_no company_name risk_score narratives negative_narratives urgent_narratives "
        "avg_sentiment_score main_topic_id",
    ),
    make_query_case(
        reports.product_monthly_growth,
        [
            ("card", JUNE, 1, None, None, None, None),
            ("card", JULY, 1, 1, None, 0, None),
            ("card", AUGUST, 1, 1, None, 0, None),
            ("loan", JUNE, 0, None, None, None, None),
            ("loan", JULY, 0, 0, None, None, None),
            ("loan", AUGUST, 2, 0, None, None, None),
        ],
    ),
    make_query_case(
        reports.company_monthly_pattern,
        [
            ("alpha", JUNE, 1, 100, 1, None, 1),
            ("alpha", JULY, 1, 100, 1, 1, 2),
            ("alpha", AUGUST, 2, 200 / 3, 1, 1, 4),
            ("beta", AUGUST, 1, 100 / 3, 2, None, 1),
        ],
    ),
    make_query_case(
        reports.quarterly_risk_tier_moves,
        [
            (date(2026, 4, 1), 1, 0, None, "new"),
            (JULY, 1, 0, None, "new"),
            (JULY, 3, 100, 0, "up"),
        ],
        "quarter_start_date complaint_count risk_score previous_risk_score tier_move",
    ),
    make_query_case(
        reports.untimely_change_drivers,
        [
            (JULY, "company", "alpha", 1, 1, 100, 0),
            (AUGUST, "company", "alpha", 2, 1, -50 * 5 / 6, -25.0),
            (AUGUST, "company", "beta", 1, 0, 0, 0),
        ],
        where="entity_type = 'company'",
    ),
    make_query_case(
        reports.topic_monthly_trend,
        [
            (1, JULY, 1, 100, 0, None, 100, 0),
            (1, AUGUST, 1, 50, 1, 0, 0, 100),
            (2, AUGUST, 1, 50, 0, None, 100, 0),
        ],
    ),
    make_query_case(
        reports.company_response_mix,
        [
            ("alpha", "closed", 1, 25, 100 / 6, 1.5),
            ("alpha", "unknown", 3, 75, 500 / 6, 0.9),
            ("beta", "unknown", 2, 100, 500 / 6, 1.2),
        ],
    ),
    make_query_case(
        reports.product_issue_drivers,
        [
            ("card", "fees", 1, 2, 200 / 3, 200 / 3, 50),
            ("card", "fraud", 2, 1, 100 / 3, 100.0, 100),
            ("loan", "fees", 1, 3, 100, 100, 0),
        ],
    ),
    make_query_case(
        reports.state_product_concentration,
        [
            ("ca", "card", 2, 200 / 3, 50, 4 / 3, 1),
            ("ca", "loan", 1, 100 / 3, 50, 2 / 3, 2),
            ("ny", "card", 1, 100 / 3, 50, 2 / 3, 2),
            ("ny", "loan", 2, 200 / 3, 50, 4 / 3, 1),
        ],
    ),
    make_query_case(
        reports.product_topic_mix,
        [("card", 1, 2, 100, 200 / 3, 1.5), ("loan", 2, 1, 100, 100 / 3, 3.0)],
    ),
    make_query_case(
        reports.risk_hot_spots,
        [
            (1, "alpha", "card", "fees", "ca", 2, 1, 50, 50),
            (2, "alpha", "card", "fraud", "ny", 1, 1, 100, 25),
            (3, "beta", "loan", "fees", "ny", 2, 0, 0, 100),
            (4, "alpha", "loan", "fees", "ca", 1, 0, 0, 25),
        ],
    ),
    make_query_case(
        reports.approx_routing_delay_quantiles,
        [
            ("all", "all", 4, 10, 1, 10, 10),
            ("company", "alpha", 4, 10, 1, 10, 10),
            ("product", "card", 3, 3, 1, 3, 3),
            ("product", "loan", 1, 10, 10, 10, 10),
        ],
    ),
    make_query_case(quality.raw_quality_report, [(6, 5, 1, 0, 0, 0, 0, 0, 0, 1)]),
    make_query_case(
        quality.raw_column_profile,
        [
            ("complaint_what_happened", 6, 0, 0, 4, 131, LONG_NARRATIVE + "b", 2),
            ("submitted_via", 6, 1, 0, 3, 5, "Web", 3),
            ("tags", 6, 6, 0, 0, None, None, 0),
        ],
        where="column_name IN ('complaint_what_happened', 'submitted_via', 'tags')",
    ),
    make_query_case(
        quality.repeated_complaint_ids,
        [("5", 2, 2, 2, utc("2026-03-11"), utc("2026-09-01"))],
    ),
    make_query_case(
        quality.feature_violations,
        [
            ("9", "complaint_id", "relationship", "9"),
            ("9", "sentiment_label", "accepted_values", "Angry"),
            ("9", "urgency_flag", "accepted_values", "2"),
        ],
    ),
    make_query_case(
        search.profile_search_responses,
        [
            ("earliest", "2026-03-10", None),
            ("latest", "2026-04-01", None),
            ("missing", "timely", 1),
            ("product", "Card", 3),
            ("repeated_ids", None, 1),
            ("rows", None, 3),
            ("timely", None, 1),
            ("timely", "No", 1),
            ("timely", "Yes", 1),
        ],
        where="item = 'timely' OR section RLIKE 'est$|^r|timely|product'",
    ),
    make_query_case(
        search.newest_search_complaints,
        [(1, "2", utc("2026-04-01"), None), (2, "1", utc("2026-03-10"), "No")],
        "list_no complaint_id received_at timely",
    ),
    make_query_case(
        warehouse.topic_summary,
        [
            (1, "Fees", "fee, charge", 3, -0.8 / 3, 3),
            (2, "Loans", "fee, charge", 1, -0.5, 0),
        ],
    ),
    make_query_case(
        warehouse.topic_load_report,
        [(" Fees", 1, -0.5, 2), ("Fees", 2, -0.15, 1), ("Loans", 1, -0.5, 0)],
    ),
    make_query_case(
        warehouse.date_dimension,
        [
            (20260629, date(2026, 6, 29), 2026, 2, 6, "June", "Jun", JUNE)
            + (27, 29, "Monday", 1, False),
            (20260705, date(2026, 7, 5), 2026, 3, 7, "July", "Jul", JULY)
            + (27, 5, "Sunday", 7, True),
        ],
        where="date_key <= 20260629 OR date_key = 20260705 OR date_key > 20260807",
    ),
]
TEXT_CASES = [
    make_query_case(
        narratives.narrative_vocabulary,
        [
            ("overdraft", 0, 5, 5, 1 + math.log(7 / 6)),
            ("overdraft penalty", 1, 5, 5, 1 + math.log(7 / 6)),
        ],
    ),
    make_query_case(
        narratives.emerging_narrative_terms,
        [
            ("overdraft", 1, 5, 0, 2),
            ("overdraft penalty", 2, 5, 0, 2),
            ("penalty", 3, 5, 1, 1),
        ],
    ),
    make_query_case(
        narratives.approx_frequent_phrases,
        [
            ("card", "mortgage penalty", 2, 8),
            ("card", "overdraft penalty", 5, 8),
            ("card", "penalty mortgage", 1, 8),
        ],
    ),
]


@pytest.mark.parametrize(("query", "expected", "columns", "where"), CASES)
def test_report_matches_expected_rows(spark, folder, query, expected, columns, where):
    assert_close(collect_sorted(query(spark, folder).filter(where), *columns), expected)


@pytest.mark.parametrize(("query", "expected", "columns", "where"), TEXT_CASES)
def test_text_report_matches_expected_rows(
    spark, told, query, expected, columns, where
):
    assert_close(collect_sorted(query(spark, told).filter(where), *columns), expected)


def test_single_product_sample_estimates_total_with_zero_margin_of_error(spark, told):
    assert collect_sorted(sampling.sample_estimated_shares(spark, told)) == [
        ("card", 2, 2, 1, 6, 0)
    ]


def test_risk_agreement_reflects_requested_sample_size(spark, folder):
    columns = "sample_size", "sample_count", "sample_risk_score", "same_tier"
    full_sample_df, empty_sample_df = (
        sampling.sample_risk_agreement(spark, folder, size) for size in (100, 0)
    )
    assert collect_sorted(full_sample_df, *columns) == [
        (6, 2, 0, True),
        (6, 4, 100, True),
    ]
    assert collect_sorted(empty_sample_df, *columns) == [(0, 0, None, None)] * 2


def test_feature_gate_counts(spark, folder):
    assert collect_sorted(quality.feature_gate_report(spark, folder)) == [
        ("distinct_topics", None, 2),
        ("missing_ids", None, 0),
        ("repeated_ids", None, 0),
        ("rows", None, 4),
        ("sentiment_label", "Angry", 1),
        ("sentiment_label", "Negative", 2),
        ("sentiment_label", "Positive", 1),
        ("topic_name", " Fees", 1),
        ("topic_name", "Fees", 2),
        ("topic_name", "Loans", 1),
        ("unique_ids", None, 4),
        ("urgency_flag", "0", 2),
        ("urgency_flag", "1", 1),
        ("urgency_flag", "2", 1),
    ]


def test_tfidf_weights(spark, tmp_path):
    # Of ten narratives, five contain "fee" and six contain "loan". No bigram appears in five.
    texts = ["fee fee fee loan", *["fee"] * 4, *["loan"] * 5]
    raw_rows = make_raw_rows(
        complaint("1", complaint_what_happened="the " * 6 + text) for text in texts
    )
    write_table(tmp_path / "raw_complaints.parquet", "raw_complaints", raw_rows)
    write_table(tmp_path / "stop_words.parquet", "stop_words", [{"word": "the"}])
    fee_weight = (1 + math.log(3)) * (1 + math.log(11 / 6))
    loan_weight = 1 + math.log(11 / 7)
    assert collect_sorted(narratives.narrative_tfidf(spark, tmp_path)) == [
        (1, "fee", 3, pytest.approx(fee_weight / math.hypot(fee_weight, loan_weight))),
        (
            1,
            "loan",
            1,
            pytest.approx(loan_weight / math.hypot(fee_weight, loan_weight)),
        ),
        *(
            (row_id, text, 1, pytest.approx(1))
            for row_id, text in enumerate(texts[1:], 2)
        ),
    ]
