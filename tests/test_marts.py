"""Test the marts and the risk score against hand-calculated results."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from gravamen.errors import GateFailed
from gravamen.functions.numbers import rounded_percent
from gravamen.operators import marts, star
from gravamen.operators.cells import aggregate_complaint_cells
from gravamen.operators.frames import create_local_df
from gravamen.operators.scoring import ScoreComponent, ScoreCard, company_risk_score
from gravamen.operators.staging import stage_complaints
from gravamen.quality.gates import date_gate
from tests.support import complaint, make_enriched_df, make_raw_df, collect_sorted, utc

COLUMNS = "date_received company product sub_product issue sub_issue state submitted_via timely"
EXAMPLE_ROWS = [
    ("2025-01-05", "Alpha Bank", "Card", "Gold", "Fees", None, "CA", "Web", "Yes"),
    ("2025-01-20", "ALPHA BANK", "Card", "Gold", "Fraud", "Stolen", "NY", "Web", "No"),
    (
        "2025-01-31T22:00:00-05:00",
        " Alpha Bank",
        "Card",
        None,
        "Fees",
        None,
        None,
        "Phone",
        " yes",
    ),
    ("2025-02-10", "Alpha Bank", "Card", "", "Billing", None, "CA", "Web", "Yes"),
    ("2025-02-11", "Alpha Bank", "Card", "Gold", "Fees", None, "CA", None, "Pending"),
    ("2025-02-15", "Beta Loans", "Loan", "Auto", "Fees", None, "TX", "Web", "No"),
    ("2025-04-01", "Beta Loans", "Card", "Gold", "Fraud", "Stolen", "TX", "Web", "Yes"),
    ("2025-04-02", "Beta Loans", "Loan", "Auto", "Fees", None, "CA", "Phone", "Yes"),
    ("2025-04-06", "Gamma Pay", "Loan", "Auto", "Billing", None, "NY", "Web", "Yes"),
]
MEASURES_SCHEMA = (
    "market int, company int, complaint_count long, distinct_products long, distinct_issues long, "
    "distinct_states long, untimely_response_pct double"
)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        complaint(str(i), **dict(zip(COLUMNS.split(), row)))
        for i, row in enumerate(EXAMPLE_ROWS)
    ]
    return make_enriched_df(spark, rows)


def test_company_scores(enriched):
    risk_df = marts.company_risk(aggregate_complaint_cells(enriched))
    columns = "company_name complaint_share_pct timely_response_pct company_rank risk_score risk_tier"
    assert collect_sorted(company_risk_score(risk_df), *columns.split()) == [
        ("ALPHA BANK", 55.56, 60.0, 1, 96.0, "High"),
        ("Beta Loans", 33.33, 66.67, 2, 62.5, "Medium"),
        ("Gamma Pay", 11.11, 100.0, 3, 0.0, "Low"),
    ]


def test_tied_states_use_dense_rank(enriched):
    risk_df = marts.geography_risk(aggregate_complaint_cells(enriched))
    ranks = dict(collect_sorted(risk_df, "state_code", "state_rank"))
    assert ranks == {"CA": 1, "NY": 2, "TX": 2, "UNKNOWN": 3}


def test_monthly_trend_uses_utc_and_growth_skips_missing_months(enriched):
    trend_df = marts.monthly_trend(star.complaint_fact(enriched))
    assert collect_sorted(
        trend_df, "month_start_date", "complaint_count", "month_over_month_growth_pct"
    ) == [
        (date(2025, 1, 1), 2, None),
        (date(2025, 2, 1), 4, 100.0),
        (date(2025, 4, 1), 3, -25.0),
    ]


def test_surrogate_keys_are_stable(enriched):
    row = star.complaint_fact(enriched).filter("complaint_id = '2'").first()
    assert row.company_key == "0a658f984f96845d8bf2e7037aa4c741"
    assert row.product_key == "be9fcd45f593be7270325d69263e5bd8"
    assert row.geography_key == "ad921d60486366258809553a3db49a4a"
    assert row.received_date_key == 20250201


def test_percentages_round_half_away_from_zero(spark):
    expected = [
        (-201, 20000, -1.01),
        (0, 5, 0.0),
        (1, 0, None),
        (2, 3, 66.67),
        (201, 20000, 1.01),
    ]
    pairs_df = create_local_df(spark, [row[:2] for row in expected], "a long, b long")
    assert (
        collect_sorted(pairs_df.withColumn("pct", rounded_percent("a", "b")))
        == expected
    )


def test_scores_match_exact_rational_arithmetic(spark):
    """Small ranges produce many rounding ties; very large values check for overflow."""
    rng, rows, expected = random.Random(3), [], []
    for market in range(3_000):
        upper_bound = rng.choice([9, 25, 49, 10**12])
        companies = [
            [
                *(rng.randrange(upper_bound) for _ in range(4)),
                Fraction(rng.randrange(25), 100),
            ]
            for _ in range(rng.randint(1, 4))
        ]
        for company, measures in enumerate(companies):
            total = sum(
                Fraction(component.weight)
                * 100
                * (x - min(peers))
                / (max(peers) - min(peers) or 1)
                for component, x, peers in zip(
                    ScoreCard().components, measures, zip(*companies)
                )
            )
            score = int(100 * total + Fraction(1, 2)) / 100
            tier = "High" if score >= 70 else "Medium" if score >= 40 else "Low"
            rows.append((market, company, *measures[:4], float(measures[4])))
            expected.append((market, company, score, tier))
    scores_df = company_risk_score(
        create_local_df(spark, rows, MEASURES_SCHEMA), by=["market"]
    )
    assert (
        collect_sorted(scores_df, "market", "company", "risk_score", "risk_tier")
        == expected
    )


def test_tier_is_based_on_rounded_score(spark):
    scorecard = ScoreCard(components=(ScoreComponent("volume", "n", Decimal(1)),))
    counts_df = create_local_df(
        spark, [(0,), (39_994,), (69_995,), (100_000,)], "n long"
    )
    assert collect_sorted(
        company_risk_score(counts_df, scorecard), "risk_score", "risk_tier"
    ) == [
        (0.0, "Low"),
        (39.99, "Low"),
        (70.0, "High"),
        (100.0, "High"),
    ]


def test_scorecard_rejects_invalid_weights_and_tiers():
    with pytest.raises(ValueError, match="weights"):
        ScoreCard(components=ScoreCard().components[1:])
    with pytest.raises(ValueError, match="tiers"):
        ScoreCard(tiers=(("Low", 0), ("High", 70), ("Medium", 40)))


def test_unparseable_dates_are_counted_and_raise_in_strict_mode(spark):
    raw_df = make_raw_df(
        spark, [complaint("1", date_received=value) for value in ("junk", " ", None)]
    )
    assert date_gate(raw_df).asDict() == {"date_received": 1, "date_sent_to_company": 0}
    with pytest.raises(GateFailed):
        date_gate(raw_df, strict=True)


def test_extra_date_formats_are_opt_in_and_parsed_as_utc(spark):
    dates = [" 01/31/2025", "00/00/0000"]
    raw_df = make_raw_df(
        spark, [complaint("1", date_received=value) for value in dates]
    )
    assert collect_sorted(stage_complaints(raw_df), "received_at") == [(None,), (None,)]
    staged_df = stage_complaints(raw_df, date_formats=["MM/dd/yyyy"])
    assert collect_sorted(staged_df, "received_at") == [(None,), (utc("2025-01-31"),)]
