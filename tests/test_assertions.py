"""Test that each data quality rule detects injected violations, so a zero count can be trusted."""

import json
from collections import Counter

import pytest

from gravamen.operators import joins
from gravamen.plans.verification import complaint_layers
from gravamen.plans.warehouse import RAW, derive_relations
from gravamen.quality import assertions, suites
from gravamen.quality.assertions import accepted_values, not_null, relationship, unique
from gravamen.quality.reconciliation import CHECKS, TOTALLED_MARTS, reconcile_marts
from tests import awkward_rows
from tests.support import make_table_df, collect_sorted

RULES = [
    *not_null("child", "id", "ref"),
    *unique("child", "id", "ref"),
    *accepted_values("child", "label", "a", "it's"),
    *relationship("child", "ref", "parent", "key"),
]


# Expected rules for the three suites. Rule codes: n = not_null, u = unique, r = relationship,
# a = accepted_values.
MEASURE_COLUMNS = "complaint_count timely_responses untimely_responses timely_response_pct untimely_response_pct"
MEASURE_AND_SHARE_COLUMNS = f"{MEASURE_COLUMNS} complaint_share_pct"
SENTIMENT_AND_TOPIC_COLUMNS = "sentiment_score topic_id topic_name"
EXPECTED_ASSERTIONS = {
    "raw_complaints": {
        "nu": "complaint_id",
        "n": "product issue company date_received timely",
    },
    "load_narrative_features": {
        "nu": "complaint_id",
        "n": f"{SENTIMENT_AND_TOPIC_COLUMNS} sentiment_label urgency_flag",
    },
    "stage_complaints": {
        "nu": "complaint_id raw_row_id",
        "n": "product issue company received_at source_file ingested_at",
    },
    "enrich_complaints": {
        "nu": "complaint_id raw_row_id",
        "n": "received_date received_month received_year received_month_number received_quarter "
        "narrative_flag timely_response_flag untimely_response_flag",
    },
    "company_dimension": {"nu": "company_key company_name"},
    "product_dimension": {"nu": "product_key", "n": "product_name"},
    "issue_dimension": {"nu": "issue_key", "n": "issue_name"},
    "geography_dimension": {"nu": "geography_key state_code"},
    "channel_dimension": {"nu": "submission_channel_key submission_channel"},
    "date_dimension": {
        "nu": "date_key calendar_date",
        "n": "year quarter month_number",
    },
    "complaint_fact": {
        "nu": "complaint_id",
        "nr": "company_key product_key issue_key received_date_key geography_key "
        "submission_channel_key",
        "n": "received_date timely_response_flag untimely_response_flag",
    },
    "company_risk": {
        "nur": "company_key",
        "n": f"company_name {MEASURE_AND_SHARE_COLUMNS} distinct_products distinct_issues distinct_states company_rank",
    },
    "product_risk": {
        "nur": "product_key",
        "n": f"product_name {MEASURE_AND_SHARE_COLUMNS} distinct_companies distinct_issues distinct_states "
        "product_rank",
    },
    "issue_risk": {
        "nur": "issue_key",
        "n": f"issue_name {MEASURE_AND_SHARE_COLUMNS} distinct_companies distinct_products distinct_states issue_rank",
    },
    "geography_risk": {
        "nur": "geography_key",
        "n": f"state_code {MEASURE_AND_SHARE_COLUMNS} distinct_companies distinct_products distinct_issues state_rank",
    },
    "monthly_trend": {
        "nu": "month_start_date",
        "n": f"year month_number month_name {MEASURE_COLUMNS} distinct_companies distinct_products "
        "distinct_issues distinct_states",
    },
    "company_risk_score": {
        "nur": "company_key",
        "na": "risk_tier",
        "n": "company_name complaint_count complaint_volume_score product_exposure_score "
        "issue_exposure_score geography_exposure_score response_risk_score risk_score",
    },
    "narrative_mart": {
        "nur": "complaint_id",
        "na": "sentiment_label urgency_flag",
        "n": f"{SENTIMENT_AND_TOPIC_COLUMNS} month_start_date",
    },
}


def relations(spark):
    child_values = "(1, 7, 'a'), (2, 7, 'A'), (3, 7, NULL), (4, 9, 'it\\'s'), (5, 9, ''), (6, NULL, 'A')"
    return {
        "child": spark.sql(f"SELECT * FROM VALUES {child_values} AS t(id, ref, label)"),
        "parent": spark.sql("SELECT * FROM VALUES (7), (7), (8), (NULL) AS t(key)"),
    }


def test_suites_declare_179_distinct_assertions():
    declared = [
        assertion for suite in suites.COLUMN_SUITES.values() for assertion in suite
    ]
    assert [len(suite) for suite in suites.COLUMN_SUITES.values()] == [36, 42, 94]
    assert len(set(declared)) + len(CHECKS) == 179
    counts_by_rule = Counter(assertion.rule for assertion in declared)
    assert counts_by_rule == {
        "not_null": 133,
        "unique": 24,
        "relationship": 12,
        "accepted_values": 3,
    }


def test_suites_cover_expected_columns():
    declared = [
        assertion for suite in suites.COLUMN_SUITES.values() for assertion in suite
    ]
    assert {
        (assertion.relation, assertion.column, assertion.rule[0])
        for assertion in declared
    } == {
        (relation, column, rule_code)
        for relation, columns_by_rules in EXPECTED_ASSERTIONS.items()
        for rule_codes, columns in columns_by_rules.items()
        for rule_code in rule_codes
        for column in columns.split()
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_combined_and_separate_layers_report_same_violating_rows(
    spark, monkeypatch, broadcast_bytes
):
    def collect_violating_rows(tables):
        violations_df = assertions.find_violating_values(tables, rules).checkpoint()
        return collect_sorted(
            assertions.find_violating_rows(
                tables, rules, violations_df, range(len(rules))
            )
        )

    raw_df = make_table_df(spark, RAW, awkward_rows.TABLES[RAW])
    layers = complaint_layers(raw_df)
    rules = [rule for rule in suites.SOURCES_AND_STAGING if rule.relation in layers]
    expected = collect_violating_rows(derive_relations({RAW: raw_df}, layers))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert expected and collect_violating_rows(layers) == expected


def test_violations_are_counted_by_rule(spark):
    assert collect_sorted(
        assertions.run_assertions(relations(spark), RULES).drop("relation_name")
    ) == [
        ("id", "not_null", 0),
        ("id", "unique", 0),
        ("label", "accepted_values", 3),
        ("ref", "not_null", 1),
        ("ref", "relationship", 2),
        ("ref", "unique", 2),
    ]


def test_columns_sharing_a_key_are_validated_independently(spark):
    id_values = (
        "(' 1', '1'), ('1', '1'), ('a:b', 'a:b'), ('a:b', 'a:b'), ('', NULL), ('', '2')"
    )
    combined_df = spark.sql(
        f"SELECT * FROM VALUES {id_values} AS t(raw__id, clean__id)"
    )
    tables = {"raw": combined_df, "clean": combined_df}
    rules = (
        unique("raw", "id") + unique("clean", "id") + relationship("raw", "id", "clean")
    )
    violations_df = assertions.find_violating_values(tables, rules).checkpoint()
    assert collect_sorted(violations_df) == [
        (0, "", 1),
        (0, "a:b", 1),
        (1, "1", 1),
        (1, "a:b", 1),
        (2, "", 2),
        (2, " 1", 1),
    ]
    violating_rows_df = assertions.find_violating_rows(
        tables, rules, violations_df, [0]
    )
    assert collect_sorted(violating_rows_df, "value") == [
        ("",),
        ("",),
        ("a:b",),
        ("a:b",),
    ]


def test_violations_include_full_source_rows(spark):
    tables = relations(spark)
    violations_df = assertions.find_violating_values(tables, RULES)
    violating_rows_df = assertions.find_violating_rows(
        tables, RULES, violations_df, range(len(RULES))
    )
    ids_by_rule = {}
    for rule, row_json in collect_sorted(violating_rows_df, "rule_name", "row_json"):
        ids_by_rule.setdefault(rule, []).append(json.loads(row_json)["id"])
    assert ids_by_rule == {
        "accepted_values": [2, 5, 6],
        "not_null": [6],
        "relationship": [4, 5],
        "unique": [1, 2, 3, 4, 5],
    }


def test_reconciliation_detects_missing_duplicate_and_misplaced_rows(spark):
    valid_df = spark.sql("SELECT explode(array(1L, 2L)) AS complaint_count")
    month_values = "(1, 1L, 5), (2, 1L, 1), (3, 1L, NULL)"
    columns = "month_start_date, complaint_count, previous_month_complaints"
    tables = dict.fromkeys(TOTALLED_MARTS, valid_df) | {
        "complaint_fact": spark.range(3),
        "product_risk": valid_df.limit(0),
        "issue_risk": valid_df.union(valid_df),
        "company_risk_score": valid_df.limit(1),
        "monthly_trend": spark.sql(
            f"SELECT * FROM VALUES {month_values} AS t({columns})"
        ),
    }
    assert collect_sorted(
        reconcile_marts(tables).filter("NOT passed").drop("passed")
    ) == [
        ("company_risk_score", 2, 1),
        ("first_month_null", 0, 2),
        ("issue_risk", 3, 6),
        ("product_risk", 3, 0),
    ]
