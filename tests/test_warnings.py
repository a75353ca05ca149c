"""Test that warnings detect injected anomalies and respect their threshold boundaries."""

from datetime import date, timedelta

import pytest

from gravamen.periods import CompleteMonths
from gravamen.quality.deliveries import (
    company_name_variants,
    assess_load_quality,
    monthly_completeness,
)
from gravamen.reports.anomalies import (
    daily_volume_spikes,
    emerging_issues,
    untimely_outliers,
)
from gravamen.reports.concentration import product_company_concentration
from tests.support import complaint, make_enriched_df, make_raw_df, collect_sorted, utc


def many(count, **overrides):
    return [complaint("1", **overrides)] * count


def test_spike_must_exceed_four_deviations_after_full_baseline(spark):
    def make_daily_rows(day, company, count):
        received_date = date(2026, 1, 1) + timedelta(day)
        return many(
            count, company=company, product=None, date_received=str(received_date)
        )

    baseline_rows = [
        row
        for day in range(28)
        for name in ("at", "above")
        for row in make_daily_rows(day, name, 1)
    ]
    rows = (
        baseline_rows
        + make_daily_rows(28, "at", 5)
        + make_daily_rows(28, "above", 6)
        + make_daily_rows(27, "early", 9)
        + make_daily_rows(40, "quiet", 5)
    )
    spikes_df = daily_volume_spikes(make_enriched_df(spark, rows))
    assert collect_sorted(spikes_df, "entity_name", "baseline_mean", "spike_score") == [
        ("above", 1.0, 5.0),
        ("quiet", 0.0, 5.0),
    ]


def test_issue_is_flagged_as_emerging_when_share_exactly_doubles(spark):
    counts = {"doubled": (5, 6), "new": (0, 5), "rare": (0, 4), "steady": (30, 6)}
    rows = [
        row
        for issue, (prior_count, recent_count) in counts.items()
        for row in many(prior_count, issue=issue)
        + many(recent_count, issue=issue, date_received="2026-06-01")
    ]
    issues_df = emerging_issues(
        make_enriched_df(spark, rows), CompleteMonths(date(2026, 9, 15), 3)
    )
    assert collect_sorted(issues_df.filter("is_emerging"), "issue") == [
        ("doubled",),
        ("new",),
    ]


def test_no_outliers_when_all_responses_are_untimely(spark):
    outliers_df = untimely_outliers(make_enriched_df(spark, many(9, timely="No")))
    assert collect_sorted(outliers_df, "z_score", "is_outlier") == [(None, False)] * 2


def test_concentration_metrics_for_five_equal_share_companies(spark):
    rows = [row for name in "edcba" for row in many(3, company=name)]
    (product_row,) = product_company_concentration(
        make_enriched_df(spark, rows)
    ).collect()
    assert tuple(product_row) == ("card", 15, 5, "a", 20.0, 2000.0, 4)


def test_load_with_high_error_rate_is_flagged(spark):
    rows = (
        many(200, source_file="a")
        + many(200, source_file="b")
        + many(40, source_file="c")
    )
    rows += many(1, source_file="a", issue=None) + many(
        10, source_file="c", date_received="junk"
    )
    flagged_df = assess_load_quality(make_raw_df(spark, rows)).filter("is_suspect")
    assert collect_sorted(flagged_df, "source_file", "faulty_pct") == [("c", 20.0)]


def test_incomplete_month_is_projected_from_historical_ingestion_lag(spark):
    rows = [
        row
        for month in (5, 6, 7, 8)
        for lag, count in enumerate([6, 3, 1])
        for row in many(
            count,
            date_received=f"2026-0{month}-01",
            ingested_at=utc(f"2026-{month + lag:02}-02"),
        )
    ]
    months = collect_sorted(
        monthly_completeness(make_enriched_df(spark, rows), date(2026, 9, 15))
    )
    _, observed_counts, completeness_pcts, projected_counts = zip(*months)
    assert observed_counts == (10, 10, 9, 6)
    assert completeness_pcts == pytest.approx(
        [100, 100, 90, 60]
    ) and projected_counts == pytest.approx([10] * 4)


def test_company_name_variants_map_to_most_frequent_name(spark):
    names = [
        "Crédit Bank, N.A.",
        "crédit bank, n.a.",
        "Credit Bank NA\t",
        "Credit Bank",
        "?",
        "!",
    ]
    rows = [complaint("1", company=name) for name in names]
    variants_df = company_name_variants(make_enriched_df(spark, rows))
    assert collect_sorted(
        variants_df, "company_name", "suggested_name", "merged_complaint_count"
    ) == [
        ("Credit Bank NA\t", "Crédit Bank, N.A.", 3),
        ("Crédit Bank, N.A.", "Crédit Bank, N.A.", 3),
    ]
