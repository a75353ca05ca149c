"""Test warehouse builds, verification, and the jobs that maintain auxiliary tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from gravamen.errors import MissingColumnsError, MissingInputError
from gravamen.operators import marts
from gravamen.operators.staging import cast_features
from gravamen.operators.star import FACT_COLUMNS
from gravamen.plans.current_complaints import CurrentComplaints
from gravamen.plans.monthly_summary import MonthlySummary
from gravamen.plans.quarantine import Quarantine
from gravamen.plans.verification import VIOLATIONS_TABLE, verify_warehouse
from gravamen.plans.warehouse import FACT, FEATURES, RAW, Warehouse
from gravamen.sources.search import (
    flatten_hits,
    list_search_responses,
    unreadable_responses,
)
from gravamen.storage.table import Table
from tests.support import (
    complaint,
    make_raw_rows,
    make_enriched_df,
    feature,
    make_table_df,
    get_physical_plan,
    make_raw_df,
    records,
    response,
    collect_sorted,
)


def clean_sources(spark):
    return {
        RAW: make_raw_df(spark, [complaint("1"), complaint("2", company="Beta")]),
        FEATURES: cast_features(make_table_df(spark, "feature_rows", [feature("1")])),
    }


def test_verification_passes_clean_data_and_records_violations(spark, tmp_path):
    warehouse = Warehouse(tmp_path, clean_sources(spark))
    warehouse.build()
    report = verify_warehouse(warehouse)
    assert report.passed and report.assertions == report.results.count() == 179
    assert warehouse.table(VIOLATIONS_TABLE).count() == 0

    warehouse.table("company_dimension").replace(
        warehouse.read("company_dimension").filter("company_name = 'Beta'")
    )
    report = verify_warehouse(warehouse, ["test_star_schema"])
    assert (report.assertions, report.failed) == (42, 1)
    (violation,) = warehouse.table(VIOLATIONS_TABLE).read().collect()
    assert (
        violation.rule_name == "relationship"
        and '"complaint_id":"1"' in violation.row_json
    )


def test_single_relation_is_built_with_dependencies_and_fully_refreshed(
    spark, tmp_path
):
    for company in ("Old", "New"):
        raw_df = make_raw_df(spark, [complaint("1", company=company)])
        Warehouse(tmp_path, {RAW: raw_df}).build("company_risk")
    built_tables = {path.name for path in tmp_path.iterdir()}
    assert built_tables == {"company_dimension", "company_risk"}
    join_sql = "SELECT company FROM company_risk JOIN enrich_complaints ON company = company_name"
    assert collect_sorted(spark.sql(join_sql)) == [("New",)]


def test_narrative_join_avoids_shuffle_and_splits_skewed_key(spark, tmp_path):
    ids = [*map(str, range(400)), *["7"] * 400, *[None] * 400]
    raw_df = make_raw_df(
        spark, [complaint(key, zip_code=str(n)) for n, key in enumerate(ids)]
    )
    features_df = cast_features(
        make_table_df(spark, "feature_rows", [feature(str(7 * n)) for n in range(70)])
    )
    Warehouse(tmp_path, {RAW: raw_df}, rows_per_bucket=100).build(FACT)

    warehouse = Warehouse(tmp_path, {FEATURES: features_df})
    warehouse.build("narrative_mart", given={FACT: (fact_df := warehouse.read(FACT))})
    expected = collect_sorted(marts.narrative_mart(features_df, fact_df))
    assert (
        collect_sorted(warehouse.read("narrative_mart")) == expected
        and len(expected) == 458
    )
    assert warehouse.table(FACT).version().number == 1 and fact_df.columns == list(
        FACT_COLUMNS
    )
    joined_df = warehouse.join_narratives(features_df, fact_df)
    assert "Exchange" not in get_physical_plan(joined_df)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in collect_sorted(partition_counts_df)) < 200


def test_fact_table_has_one_file_per_month_regardless_of_input_partitions(
    spark, tmp_path
):
    rows = [complaint(str(n), date_received=f"2026-0{n % 3 + 1}-01") for n in range(90)]
    warehouse = Warehouse(tmp_path, {RAW: make_raw_df(spark, rows).repartition(8)})
    warehouse.build(FACT)
    assert len(warehouse.read(FACT).inputFiles()) == 3


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "md5(string(id)) AS v", "id % 100 = 0 AS rare"
    )
    table = Table(session, tmp_path, partition_by="rare")
    table.replace(skewed_df)
    file_counts = Counter("rare=true" in file for file in table.read().inputFiles())
    assert file_counts[True] == 1 and file_counts[False] >= 4


def test_failed_build_preserves_existing_tables(spark, tmp_path):
    raw_df = make_raw_df(spark, [complaint("1")]).repartition(1)
    Warehouse(tmp_path, {RAW: raw_df}).build("complaint_fact", "monthly_trend")
    failing_df = raw_df.withColumn(
        "state", F.raise_error(F.col("company")).cast("string")
    )
    warehouse = Warehouse(tmp_path, {RAW: failing_df})
    with pytest.raises(Exception, match="Alpha Bank"):
        warehouse.build("complaint_fact", "monthly_trend")
    assert (
        warehouse.read("complaint_fact").count()
        == warehouse.read("monthly_trend").count()
        == 1
    )


def test_sources_are_validated_before_build(spark, tmp_path):
    raw_df = make_raw_df(spark, [complaint("1")])
    with pytest.raises(MissingColumnsError, match="issue, timely"):
        Warehouse(tmp_path, {RAW: raw_df.drop("timely", "issue")}).build(
            "company_dimension"
        )
    with pytest.raises(MissingInputError):
        Warehouse(tmp_path, {RAW: raw_df}).build("narrative_mart")
    assert not list(tmp_path.iterdir())


def test_late_batch_rewrites_only_affected_month_partitions(spark, tmp_path):
    summary = MonthlySummary(spark, tmp_path)
    initial_df = make_enriched_df(
        spark, [complaint("1"), complaint("2", date_received="2026-04-02")]
    )
    summary.apply(initial_df, "a")
    initial_partitions = set(summary.summary.current_folders())
    late_df = make_enriched_df(
        spark, [complaint("3", company=name) for name in ("ALPHA BANK", "Beta")]
    )
    for _ in range(2):
        assert summary.apply(late_df, "b") == [date(2026, 3, 1)]
        assert collect_sorted(summary.read()) == [
            (date(2026, 3, 1), "card", 3, 0, 2, 2, True),
            (date(2026, 4, 1), "card", 1, 0, 1, 0, False),
        ]
    (unchanged_partition,) = initial_partitions & set(summary.summary.current_folders())
    assert unchanged_partition.endswith("2026-04-01")


def test_batch_replay_is_idempotent_after_later_batches(spark, tmp_path):
    summary = MonthlySummary(spark, tmp_path)
    batch_df = make_enriched_df(spark, [complaint("1")])
    for batch_id in "abca":
        summary.apply(batch_df, batch_id)
    assert collect_sorted(summary.read(), "complaint_count") == [(3,)]


def test_upsert_updates_complaints_only_from_strictly_newer_hits(spark, tmp_path):
    current = CurrentComplaints(spark, tmp_path)
    current.load(make_raw_df(spark, [complaint(key) for key in "123"]))
    responses = [
        response(1, "2026-03-11", complaint("1", company="Same time")),
        response(2, "2026-03-12", complaint("2", company=None), complaint(" 4 ")),
    ]
    hits_df = flatten_hits(make_table_df(spark, "search_responses", responses))
    assert current.merge(hits_df) == {"inserted": 1, "updated": 1, "ignored": 1}
    assert current.merge(hits_df) == {"inserted": 0, "updated": 0, "ignored": 3}
    assert collect_sorted(current.read(), "complaint_id", "company", "last_action") == [
        ("1", "Alpha Bank", "loaded"),
        ("2", None, "updated"),
        ("3", "Alpha Bank", "loaded"),
        ("4", "Alpha Bank", "inserted"),
    ]


def test_reads_search_responses_from_directory(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        response(0, "2026-01-01", complaint("1"))["body_json"]
    )
    (tmp_path / "b.json").write_text("<html>made up error page</html>")
    responses_df = list_search_responses(spark, tmp_path)
    assert collect_sorted(flatten_hits(responses_df), "complaint_id") == [("1",)]
    malformed_rows = collect_sorted(unreadable_responses(responses_df), "body_json")
    assert malformed_rows == [("<html>made up error page</html>",)]


def test_quarantine_preserves_raw_values(spark, tmp_path):
    rows = [
        complaint(" 1", company=" ", date_received="junk"),
        complaint("1 "),
        complaint("1"),
    ]
    quarantine = Quarantine.at(spark, tmp_path)
    quarantine.split(make_raw_df(spark, rows))
    invalid_row, _, duplicate_row = make_raw_rows(rows)
    assert records(quarantine.rejected.read().orderBy("raw_row_id")) == [
        invalid_row | {"reasons": "missing_company,bad_received_date"},
        duplicate_row | {"reasons": "repeated_id"},
    ]
    assert collect_sorted(quarantine.accepted.read(), "raw_row_id", "complaint_id") == [
        (2, "1")
    ]
