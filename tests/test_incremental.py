"""Test that an incrementally updated warehouse matches a full rebuild from the current rows."""

import pytest

from gravamen.operators import joins, key_filter
from gravamen.operators.staging import cast_features
from gravamen.plans import descriptions, incremental
from gravamen.plans.incremental import IncrementalWarehouse
from gravamen.plans.warehouse import FACT, FEATURES, RAW, Warehouse, derive_relations
from gravamen.storage.table import Table
from tests.support import (
    complaint,
    make_raw_rows,
    feature,
    make_table_df,
    get_physical_plan,
    collect_sorted,
    utc,
)

FIRST_BATCH = make_raw_rows(
    [
        complaint("stays", date_received="2026-01-05"),
        complaint(
            "moves", date_received="2025-06-01", company="Gone", state="TX", timely="No"
        ),
        complaint("dated later", date_received=None, submitted_via="Fax"),
        complaint("STAYS", date_received="2026-01-06", company=None),
        complaint(" "),
    ]
)
SECOND_BATCH = make_raw_rows(
    [
        complaint("stays", company="Too old", ingested_at=utc("2026-01-01")),
        complaint("moves", company="Overtaken"),
        complaint(" moves", company="Beta"),
        complaint("dated later", ingested_at=utc("2026-04-01")),
        complaint("new"),
    ],
    first_row_id=10,
)


def test_batches_match_full_rebuild_after_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    features = cast_features(
        make_table_df(spark, "feature_rows", [feature("moves"), feature("absent")])
    )
    first_df, second_df, empty_df = (
        make_table_df(spark, RAW, rows) for rows in (FIRST_BATCH, SECOND_BATCH, [])
    )
    pipeline = IncrementalWarehouse(tmp_path, features)
    report = pipeline.apply(first_df, "first")
    assert (report.inserted, report.replaced, report.set_aside) == (4, 0, 1)
    assert report.discrepancies == {"company_risk": [4, 3], "monthly_trend": [4, 3]}
    partition_dirs = set(pipeline.warehouse.table(FACT).current_folders())

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "build")
        pipeline.apply(second_df, "second")
    pipeline = IncrementalWarehouse(tmp_path, features)
    assert pipeline.apply(empty_df, "third").months_rewritten == 0
    version = pipeline.warehouse.table("company_risk").version()
    assert pipeline.apply(first_df, "first") == report
    report = pipeline.apply(second_df, "second")
    assert (report.inserted, report.replaced, report.months_rewritten) == (1, 2, 3)
    assert pipeline.warehouse.table("company_risk").version() == version

    current_df = make_table_df(
        spark, RAW, [FIRST_BATCH[0], FIRST_BATCH[3], *SECOND_BATCH[2:]]
    )
    rebuilt = derive_relations(
        {RAW: current_df, FEATURES: features}, descriptions.TABLE_DESCRIPTIONS
    )
    for name in descriptions.TABLE_DESCRIPTIONS:
        assert collect_sorted(pipeline.warehouse.read(name)) == collect_sorted(
            rebuilt[name]
        ), name
    (unchanged_dir,) = partition_dirs & set(
        pipeline.warehouse.table(FACT).current_folders()
    )
    assert unchanged_dir.endswith("2026-01-01")
    assert collect_sorted(pipeline.quarantine.read(), "raw_row_id", "batch") == [
        (5, "first")
    ]


def test_upsert_deduplicates_only_conflicts_without_shuffling_stored_rows(
    spark, tmp_path, monkeypatch
):
    compared_ids, plans = [], []
    original_last_per_key = incremental.last_per_key
    original_replace = Table.replace_partitions

    def spy_last_per_key(df, *args):
        compared_ids.append(collect_sorted(df, "complaint_id"))
        return original_last_per_key(df, *args)

    def spy_replace_partitions(table, df, *args, **kwargs):
        if table.path.endswith(FACT):
            plans.append((get_physical_plan(df), kwargs.get("gather", True)))
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(incremental, "last_per_key", spy_last_per_key)
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    pipeline = IncrementalWarehouse(
        tmp_path, cast_features(make_table_df(spark, "feature_rows", []))
    )
    pipeline.apply(make_table_df(spark, RAW, FIRST_BATCH), "first")
    pipeline.apply(make_table_df(spark, RAW, SECOND_BATCH), "second")
    assert compared_ids == [[], [("dated later",), ("moves",), ("moves",), ("stays",)]]
    assert [("hashpartitioning" in plan, gather) for plan, gather in plans] == [
        (False, False)
    ] * 2


def test_upsert_matches_rebuild_with_saturated_filter_and_no_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filter, "WORDS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    first_rows = make_raw_rows(
        [complaint(str(i), date_received="2026-01-05") for i in range(90)]
    )
    second_rows = make_raw_rows(
        [complaint(str(i), company="Beta") for i in range(60, 150)], 100
    )
    feature_rows = [feature(str(i)) for i in range(0, 150, 5)]
    features = cast_features(make_table_df(spark, "feature_rows", feature_rows))
    pipeline = IncrementalWarehouse(tmp_path, features)
    pipeline.apply(make_table_df(spark, RAW, first_rows), "first")
    report = pipeline.apply(make_table_df(spark, RAW, second_rows * 2), "second")
    assert (report.inserted, report.replaced) == (60, 30)
    sources = {
        RAW: make_table_df(spark, RAW, first_rows[:60] + second_rows),
        FEATURES: features,
    }
    rebuilt = derive_relations(sources, [FACT, "narrative_mart"])
    for name in (FACT, "narrative_mart"):
        assert collect_sorted(pipeline.warehouse.read(name)) == collect_sorted(
            rebuilt[name]
        ), name
