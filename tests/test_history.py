"""Test complaint history (SCD Type 2) and reconciliation of the raw table with its sources."""

from gravamen.operators.staging import stage_complaints
from gravamen.plans.history import ComplaintHistory
from gravamen.queries import quality
from tests.support import (
    make_archive_row,
    complaint,
    make_raw_rows,
    make_table_df,
    response,
    collect_sorted,
    utc,
    write_table,
)


def test_out_of_order_loads_match_full_history_rebuild(spark, tmp_path):
    states = [
        (1, "1", "CA"),
        (2, "1", " CA"),
        (3, "1", "TX"),
        (3, "1", "NY"),
        (4, "1", "CA"),
    ]
    states += [(1, "2", None), (4, "2", None), (4, " ", "CA")]
    rows = make_raw_rows(complaint(key, state=state) for _, key, state in states)
    rows = [
        row | {"ingested_at": utc(f"2026-01-0{entry[0]}")}
        for row, entry in zip(rows, states)
    ]
    staged_df = stage_complaints(make_table_df(spark, "raw_complaints", rows))

    history = ComplaintHistory(spark, tmp_path)
    is_late = staged_df.raw_row_id.isin(3, 4)
    history.apply(staged_df.filter(~is_late), "first")
    assert history.read().count() == 2
    for batch_id in ("late", "late", "late again"):
        history.apply(staged_df.filter(is_late), batch_id)
    assert set(collect_sorted(history.versions.read_batch("late"), "complaint_id")) == {
        ("1",)
    }
    columns = (
        "complaint_id",
        "version_no",
        "state",
        "raw_row_id",
        "valid_to",
        "is_current",
    )
    assert collect_sorted(history.read(), *columns) == [
        ("1", 1, "CA", 1, utc("2026-01-03"), False),
        ("1", 2, "NY", 4, utc("2026-01-04"), False),
        ("1", 3, "CA", 5, None, True),
        ("2", 1, None, 6, None, True),
    ]
    assert collect_sorted(history.as_of(utc("2026-01-03")), "state") == [
        (None,),
        ("NY",),
    ]
    assert history.as_of(utc("2025-12-31")).isEmpty()


def test_each_source_is_reconciled_with_latest_raw_record(spark, tmp_path):
    raw_rows = make_raw_rows(
        [complaint("1", state="NY"), complaint("1"), complaint("2"), complaint("raw")]
    )
    bulk_rows = [
        complaint(" 1", state="ca"),
        complaint("1", state="TX"),
        complaint("3"),
        complaint(" "),
    ]
    changed = complaint(
        "2", timely="No", issue=None, date_received="2026-03-10T23:00:00-02:00"
    )
    responses = [
        response(1, "2026-02-02", changed),
        response(2, "2026-02-01", complaint("2")),
    ]
    tables = {
        "raw_complaints": raw_rows,
        "bulk_archives": [
            make_archive_row(1, bulk_rows),
            make_archive_row(2, [complaint("1", company="Other")]),
        ],
        "search_responses": responses * 2,
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    assert collect_sorted(quality.reconcile_sources(spark, tmp_path)) == [
        ("bulk", "1", 2, "agrees", None),
        ("bulk", "3", None, "not_loaded", None),
        ("search", "2", 3, "differs", "is_timely_response,issue,received_date"),
    ]
