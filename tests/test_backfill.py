"""End-to-end tests for alternative date formats and reviewed topics. Narratives are synthetic."""

from datetime import date

import pytest

from gravamen.errors import GateFailed
from gravamen.models.reviewed import ReviewedTopics
from gravamen.periods import CompleteMonths
from gravamen.plans.conform import ConformedExport
from gravamen.plans.extract import extract_snapshot
from gravamen.plans.refresh import Workspace
from gravamen.queries import warehouse
from gravamen.sources.archives import BulkExport
from gravamen.sources.snapshots import list_snapshot_files, snapshot_records
from tests.support import (
    make_archive_row,
    complaint,
    make_table_df,
    read_stored_rows,
    collect_sorted,
    write_table,
)

AUGUST, SEPTEMBER, OCTOBER = (date(2026, month, 15) for month in (8, 9, 10))


def make_reviewed_topic(topic_id, name, *terms):
    entries = [
        dict(zip(("term", "idf", "weight"), term)) if term else None for term in terms
    ]
    return {"reviewed_topic_id": topic_id, "reviewed_name": name, "terms": entries}


def dated(complaint_id, date_received, date_sent=None, told=None):
    dates = {"date_received": date_received, "date_sent_to_company": date_sent}
    return complaint(complaint_id, **dates, complaint_what_happened=told)


def test_backfill_parses_slash_dates_and_preserves_topic_names(
    spark, small_dir, tmp_path
):
    complaints = [
        dated("leaves", "08/02/2025", told="they charged an overdraft fee again"),
        dated(
            "stays", "12/31/2025", "junk", told="my mortgage escrow was lost somewhere"
        ),
        dated("silent", "01/13/2026", "01/14/2026"),
        dated("enters", "08/31/2026", told="nothing here matches any known word"),
    ]
    tables = {
        name: read_stored_rows(small_dir, name)
        for name in ("sentiment_lexicon", "stop_words")
    }
    tables["bulk_archives"] = [make_archive_row(1, complaints)]
    tables["reviewed_topics"] = [
        make_reviewed_topic(20, " ", ("mortgage", 2.0, 1.0)),
        make_reviewed_topic(10, " Fees ", ("overdraft", 2.0, 1.0)),
    ]
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)

    def run_backfill(*run_dates, strict=False):
        options = {
            "date_formats": ["MM/dd/yyyy"],
            "strict": strict,
            "folder": tmp_path / "out",
        }
        return collect_sorted(
            warehouse.backfill_monthly_refreshes(spark, tmp_path, run_dates, **options)
        )

    counts = run_backfill(AUGUST, SEPTEMBER)
    assert counts == [
        (AUGUST, None, None, 1, 1, 0),
        (AUGUST, 10, "Fees", 1, 1, 0),
        (AUGUST, 20, None, 1, 1, 1),
        (SEPTEMBER, None, None, 1, 0, 0),
        (SEPTEMBER, 10, "Fees", 1, 1, 0),
        (SEPTEMBER, 20, None, 1, 0, 1),
    ]
    workspace = Workspace(spark, tmp_path / "out")
    assert run_backfill(AUGUST, SEPTEMBER) == counts and len(workspace.ledger) == 12

    with pytest.raises(GateFailed, match="12 months"):
        run_backfill(AUGUST, SEPTEMBER, OCTOBER, strict=True)
    assert collect_sorted(
        workspace.warehouse().read("narrative_mart"), "month_start_date", "topic_name"
    ) == [
        (date(2025, 12, 1), "mortgage, overdraft"),
        (date(2026, 8, 1), "Fees"),
    ]


def test_strict_mode_fails_on_unparseable_date_before_loading(
    spark, small_dir, tmp_path
):
    complaints = [
        dated(str(day), str(day), "junk") for day in CompleteMonths(AUGUST).month_starts
    ]
    write_table(
        tmp_path / "bulk_archives.parquet",
        "bulk_archives",
        [make_archive_row(1, complaints)],
    )
    for name in ("sentiment_lexicon", "stop_words", "reviewed_topics"):
        write_table(
            tmp_path / f"{name}.parquet", name, read_stored_rows(small_dir, name)
        )
    with pytest.raises(GateFailed, match="unreadable"):
        warehouse.backfill_monthly_refreshes(
            spark, tmp_path, strict=True, folder=tmp_path / "out"
        )
    assert not Workspace(spark, tmp_path / "out").raw.table.exists()


def test_reviewed_topics_handle_duplicate_and_invalid_terms(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        make_reviewed_topic(
            7,
            None,
            ("fee", 1.0, 0.2),
            ("fee", 3.0, 0.5),
            None,
            (None, 1.0, 1.0),
            ("x", inf, 1.0),
        ),
        make_reviewed_topic(
            -1,
            "A",
            ("fee", None, 0.4),
            ("loan", 2.0, nan),
            ("y", 0.0, 1.0),
            ("z", 1.0, -1.0),
        ),
        make_reviewed_topic(9, "Empty"),
    ]
    reviewed = ReviewedTopics.of(make_table_df(spark, "reviewed_topics", rows))
    assert (reviewed.ids, reviewed.names) == ((-1, 7, 9), {0: "A", 2: "Empty"})
    vocabulary = reviewed.model.vocabulary
    assert dict(zip(vocabulary.terms, vocabulary.idf)) == {
        "fee": 3.0,
        "loan": 2.0,
        "z": 1.0,
    }
    assert reviewed.model.topics.tolist() == [[0.4, 0, 0], [0.5, 0, 0], [0, 0, 0]]


def test_infers_best_date_format_per_archive(spark, tmp_path):
    exports = [
        [
            dated("1", "2026-03-10T23:30:00-05:00", "03/11/2026"),
            dated("2", "2026-03-01"),
        ],
        [
            dated("3", " 03/04/2026 ", "02/30/2026"),
            dated("4", "3/4/2026", "03/04/+12026"),
        ],
        [
            dated("5", "13/04/2026", "03/04/2026"),
            dated("6", "2026-03-01", "01/01/0000"),
        ],
        [dated("7", "junk", " ")],
    ]
    archives_df = make_table_df(
        spark,
        "bulk_archives",
        [make_archive_row(*args) for args in enumerate(exports, 1)],
    )
    conformed = ConformedExport(spark, tmp_path)
    conformed.replace(BulkExport.of(archives_df).stored().records())
    assert collect_sorted(conformed.report.read()) == [
        (1, "iso", 1, False),
        (2, "month_first", 3, True),
        (3, "day_first", 2, False),
        (4, "iso", 1, True),
    ]
    assert collect_sorted(
        conformed.records.read(),
        "complaint_id",
        "received_date",
        "sent_to_company_date",
    ) == [
        ("1", date(2026, 3, 11), None),
        ("2", date(2026, 3, 1), None),
        ("3", date(2026, 3, 4), None),
        ("4", None, None),
        ("5", date(2026, 4, 13), date(2026, 4, 3)),
        ("6", None, None),
        ("7", None, None),
    ]


def test_null_like_ids_are_reported_and_dropped(spark, tmp_path):
    archives_df = make_table_df(
        spark,
        "bulk_archives",
        [make_archive_row(1, [complaint(" N/A "), complaint("1")])],
    )
    march = CompleteMonths(date(2026, 4, 1), 1)
    assert (
        extract_snapshot(
            archives_df, tmp_path, march, size=None, strict=True
        ).null_like_ids
        == 1
    )
    snapshot_df = snapshot_records(list_snapshot_files(spark, tmp_path))
    assert collect_sorted(snapshot_df, "complaint_id") == [("1",)]
