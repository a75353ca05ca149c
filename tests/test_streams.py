"""Streams must recover from an interruption, even mid-batch, without data loss or duplicates."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gravamen.periods import CompleteMonths
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.table import Table
from gravamen.streaming.arrivals import backfill, watch_folder
from gravamen.streaming.counters import DailyVolumeStream, UrgentAlertStream
from gravamen.streaming.narrative_mart import NarrativeMartStream
from gravamen.streaming.risk_scores import RiskScoreStream
from gravamen.streaming.sample import SampleStream
from gravamen.streaming.search_hits import ComplaintStateStream
from gravamen.streaming.staging import StagedComplaintStream
from tests.brute_force import draw
from tests.support import (
    make_archive_row,
    complaint,
    make_raw_rows,
    feature,
    response,
    collect_sorted,
    utc,
    write_table,
)


class LandingDirectory:
    """A landing directory that feeds the streaming file source for one table."""

    def __init__(self, spark, parent, table_name):
        self.folder = parent / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = watch_folder(spark, self.folder, table_name)
        self.files = 0

    def add(self, *rows):
        self.files += 1
        rows = (
            make_raw_rows(rows, 100 * self.files)
            if self.table == "raw_complaints"
            else list(rows)
        )
        write_table(self.folder / f"{self.files}.parquet", self.table, rows)
        return self.stream


@pytest.fixture
def raw(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "raw_complaints")


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Run a stream, simulate a crash right after it commits to a given table, then restart it."""

    def run(start_query, table_name):
        def inject_crash(publish):
            def publish_then_crash(table, *args):
                publish(table, *args)
                if table.path.endswith(table_name):
                    raise RuntimeError("simulated crash")

            return publish_then_crash

        expect_crash = pytest.raises(StreamingQueryException, match="simulated")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(Table, "_publish", inject_crash(Table._publish))
            patch.setattr(BatchLog, "append", inject_crash(BatchLog.append))
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_delivers_rows_exactly_once_across_batches(spark, tmp_path, files):
    rows = [feature(str(n)) for n in range(12)]
    batches = []
    for n in range(files):
        part_path = tmp_path / "feature_rows.parquet" / f"{n}.parquet"
        write_table(part_path, "feature_rows", rows[n::files])
    writer = backfill(spark, tmp_path, "feature_rows").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda df, _: batches.append(collect_sorted(df, "complaint_id"))
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert len(batches) == 3
    assert sorted(int(id_) for batch in batches for (id_,) in batch) == list(range(12))


def test_staging_deduplicates_versions_and_quarantines_all_invalid_rows(
    spark, tmp_path, raw
):
    job = StagedComplaintStream(spark, tmp_path / "job")
    invalid_row = complaint(" ", date_received="junk")
    job.start(raw.add(complaint("1"), invalid_row)).awaitTermination()
    job.start(
        raw.add(complaint(" 1 "), complaint("1", state="NY"), invalid_row)
    ).awaitTermination()
    assert collect_sorted(job.read(), "complaint_id", "state") == [
        ("1", "CA"),
        ("1", "NY"),
    ]
    quarantined = collect_sorted(job.quarantine(), "date_received", "reason")
    assert quarantined == [("junk", "missing_id,bad_received_date")] * 2


def test_late_rows_update_daily_totals_exactly_once(
    spark, tmp_path, raw, crash_then_resume
):
    job = DailyVolumeStream(spark, tmp_path / "job")
    raw.add(complaint("1"), complaint("2", date_received="2026-09-01"))
    job.start(raw.stream).awaitTermination()
    raw.add(complaint("3", timely="No", ingested_at=utc("2026-09-02")))
    crash_then_resume(lambda: job.start(raw.stream), "totals")
    assert collect_sorted(job.read()) == [
        (date(2026, 3, 10), "card", 2, 1, 0, 1),
        (date(2026, 9, 1), "card", 1, 0, 0, 0),
    ]


def test_duplicate_delivery_updates_existing_alert(spark, tmp_path, raw):
    urgent = complaint("1", complaint_what_happened="This made-up charge is a scam")
    job = UrgentAlertStream(spark, tmp_path / "job")
    job.start(raw.add(urgent)).awaitTermination()
    ((*alert, raised_at),) = collect_sorted(job.read())
    assert alert == ["1", "Fraud / Scam", 1, utc("2026-03-11")]
    job.start(raw.add(urgent | {"ingested_at": utc("2026-03-10")})).awaitTermination()
    assert collect_sorted(job.read()) == [
        ("1", "Fraud / Scam", 2, utc("2026-03-10"), raised_at)
    ]


def test_rescores_all_companies_without_double_counting(
    spark, tmp_path, raw, crash_then_resume
):
    job = RiskScoreStream(spark, tmp_path / "job")
    job.start(
        raw.add(*(complaint("1", company=name) for name in "aab"))
    ).awaitTermination()
    columns = ("company_name", "complaint_count", "distinct_states", "risk_score")
    assert collect_sorted(job.read(), *columns) == [("a", 2, 1, 45.0), ("b", 1, 1, 0.0)]
    raw.add(complaint("2", company="B"), complaint("3", company="b", state="NY"))
    crash_then_resume(lambda: job.start(raw.stream), "tallies")
    assert collect_sorted(job.read(), *columns) == [("B", 3, 2, 55.0), ("a", 2, 1, 0.0)]


def test_stale_and_duplicate_responses_do_not_overwrite_fields(
    spark, tmp_path, crash_then_resume
):
    landing = LandingDirectory(spark, tmp_path, "search_responses")
    job = ComplaintStateStream(spark, tmp_path / "job")
    newer = response(2, "2026-05-02", complaint("1"), complaint("1", timely=None))
    malformed = response(3, "2026-05-03") | {"body_json": "{"}
    job.start(landing.add(newer, malformed)).awaitTermination()
    landing.add(
        response(1, "2026-05-01", complaint("1", timely="No")), newer, malformed
    )
    crash_then_resume(lambda: job.start(landing.stream), "complaints")
    assert collect_sorted(
        job.read(), "timely", "first_fetched_at", "last_fetched_at", "responses"
    ) == [(None, utc("2026-05-01"), utc("2026-05-02"), 2)]
    assert collect_sorted(job.unreadable.read(), "response_id") == [(3,)]


def test_sample_prefers_lowest_archive_id_even_when_late(
    spark, tmp_path, crash_then_resume
):
    landing = LandingDirectory(spark, tmp_path, "bulk_archives")
    job = SampleStream(spark, tmp_path / "job")
    period = CompleteMonths(date(2026, 9, 15))
    archive_stream = landing.add(make_archive_row(9, [complaint(n) for n in range(20)]))
    job.start(archive_stream, period, size=8).awaitTermination()
    landing.add(
        make_archive_row(1, [complaint(n) for n in range(10, 30)]),
        make_archive_row(2, None),
    )
    crash_then_resume(lambda: job.start(landing.stream, period, size=8), "sample")
    expected = sorted(
        (str(n), 9 if n < 10 else 1) for n in sorted(range(30), key=draw)[:8]
    )
    assert collect_sorted(job.read(), "complaint_id", "archive_id") == expected
    assert collect_sorted(job.unusable.read(), "archive_id", "status") == [
        (2, "unreadable")
    ]


def test_join_state_for_both_sides_survives_restart(spark, tmp_path, raw):
    features = LandingDirectory(spark, tmp_path, "feature_rows")
    job = NarrativeMartStream(spark, tmp_path / "job")
    raw.add(complaint("1"), complaint("x"))
    job.start(raw.stream, features.add(feature("2"))).awaitTermination()
    assert job.read().count() == 0
    stream_with_duplicates = raw.add(*[complaint(" 2")] * 10)
    features.add(feature("1", topic_id="4"), feature("y"))
    job.start(stream_with_duplicates, features.stream, salts=64).awaitTermination()
    expected = [(100, "1", 4), *((row_id, "2", 1) for row_id in range(200, 210))]
    assert (
        collect_sorted(job.read(), "raw_row_id", "complaint_id", "topic_id") == expected
    )


def test_salted_join_replicates_features_only_for_hot_keys(spark, tmp_path, raw):
    features = LandingDirectory(spark, tmp_path, "feature_rows")
    raw.add(*[complaint("0")] * 500, *(complaint(str(n)) for n in range(100)))
    features.add(*(feature(str(n)) for n in range(100)))
    job = NarrativeMartStream(spark, tmp_path / "job")
    raw_df = spark.read.parquet(str(raw.folder))
    (
        query := job.start(raw.stream, features.stream, typical_raw=raw_df)
    ).awaitTermination()
    assert collect_sorted(job.read(), "raw_row_id") == [
        (row_id,) for row_id in range(100, 700)
    ]
    state_rows = sum(
        batch["stateOperators"][0]["numRowsUpdated"] for batch in query.recentProgress
    )
    assert 600 + 100 < state_rows <= 600 + 100 + 20
