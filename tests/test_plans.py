"""Test physical plan properties that matter at scale: scans, column pruning and shuffles."""

import re

import pytest

from gravamen.operators import marts
from gravamen.operators.narratives import clean_narratives, detect_urgency
from gravamen.operators.terms import Vocabulary, tfidf, with_words
from gravamen.plans.verification import complaint_layers
from gravamen.quality import assertions, suites
from gravamen.queries import inputs, intake, reports, warehouse
from tests.support import get_physical_plan


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


@pytest.mark.parametrize(
    "query",
    [warehouse.enrich_complaints, warehouse.complaint_fact, intake.read_snapshot_files],
)
def test_row_level_layers_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, small_dir))
    )


def test_text_processing_uses_only_native_narrow_transformations(spark, small_dir):
    documents = with_words(
        clean_narratives(detect_urgency(inputs.raw(spark, small_dir))), ["the"]
    )
    tfidf_df = tfidf(documents, Vocabulary(("fee",), (1.0,)), "urgency_flag")
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(tfidf_df))
    assert "PushedFilters: [IsNotNull(complaint_what_happened)]" in get_physical_plan(
        tfidf_df
    )
    assert not re.search("Condition.*regexp_replace", get_physical_plan(tfidf_df))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (warehouse.company_dimension, {"company"}),
        (warehouse.date_dimension, {"date_received"}),
        (reports.product_company_concentration, {"company", "product"}),
        (
            reports.executive_overview,
            {"company", "date_received", "has_narrative", "timely"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, columns):
    assert get_scanned_columns(query(spark, small_dir)) == columns


def test_company_name_variants_are_aggregated_before_sort(spark, small_dir):
    assert "HashAggregate" in get_physical_plan(
        warehouse.company_dimension(spark, small_dir)
    )


def test_not_null_filter_on_key_does_not_compute_hash(spark, small_dir):
    fact_df = inputs.fact(spark, small_dir).filter("product_key IS NOT NULL")
    assert "md5" in get_physical_plan(fact_df) and "md5" not in get_physical_plan(
        fact_df.select("state")
    )


def test_top_issues_are_limited_before_shuffle(spark, small_dir):
    plan = get_physical_plan(reports.product_issue_drivers(spark, small_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        warehouse.company_risk_score,
        warehouse.product_risk,
        warehouse.issue_risk,
        warehouse.geography_risk,
        warehouse.monthly_trend,
    ],
)
def test_mart_scans_raw_table_once_and_aggregates_before_hashing(
    spark, small_dir, query, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert len(plans) <= 2 and not any("Join" in plan for plan in plans)
    (scan_plan,) = [plan for plan in plans if "ReadSchema" in plan]
    assert scan_plan.count("ReadSchema") == 1
    # The plan lists operators bottom-up, starting from the scan.
    before_aggregation = scan_plan.partition("ReadSchema")[2].partition(
        "HashAggregate"
    )[0]
    assert not re.search("md5|Expand", before_aggregation)


def test_fact_table_is_aggregated_before_expand(spark, small_dir):
    plan = get_physical_plan(
        marts.compute_risk_measures(inputs.fact(spark, small_dir), "company_key")
    )
    assert re.findall(r"\) (HashAggregate|Expand)", plan)[:3] == [
        *["HashAggregate"] * 2,
        "Expand",
    ]


def test_violation_queries_share_one_scan_across_raw_table_and_views(spark, small_dir):
    layers = complaint_layers(inputs.raw(spark, small_dir))
    rules = [rule for rule in suites.SOURCES_AND_STAGING if rule.relation in layers]
    violating_values = assertions.find_violating_values(layers, rules)
    assert get_physical_plan(violating_values).count("ReadSchema") == 1
    assert "complaint_what_happened" not in get_scanned_columns(violating_values)
    violating_rows = assertions.find_violating_rows(
        layers, rules, violating_values.checkpoint(), range(len(rules))
    )
    assert get_physical_plan(violating_rows).count("ReadSchema") == 1


def test_raw_assertion_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    layers = complaint_layers(inputs.raw(session, small_dir))
    rules = [rule for rule in suites.SOURCES_AND_STAGING if rule.relation in layers]
    violating_values = assertions.find_violating_values(layers, rules)
    violating_rows = assertions.find_violating_rows(
        layers, rules, violating_values.checkpoint(), range(len(rules))
    )
    for df in (violating_values, violating_rows):
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods above this bytecode size instead of JIT-compiling them.
    assert max(map(int, method_sizes)) <= 8_000
