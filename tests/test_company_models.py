"""Test weight sensitivity, peer groups and issue suggestions against reference implementations."""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest

from gravamen.models import issues
from gravamen.models.peers import assign_peer_groups
from gravamen.operators import joins
from gravamen.operators.star import with_dimension_keys
from gravamen.queries import inputs_sql, narratives, reports, warehouse_sql
from tests.support import (
    assert_same_rows,
    complaint,
    make_raw_rows,
    make_enriched_df,
    get_physical_plan,
    records,
    collect_sorted,
    write_table,
)

# Percentage weight of each measure in the risk score.
WEIGHTS = {
    "complaint_count": 45,
    "distinct_products": 15,
    "distinct_issues": 20,
    "distinct_states": 10,
    "untimely_response_pct": 10,
}


def test_sensitivity_matches_exact_scores_for_all_weightings(spark, duck, data_dir):
    companies = records(duck.sql(warehouse_sql.COMPANY_RISK_SCORE))
    scaled_measures = []
    for measure in WEIGHTS:
        values = [round(100 * company[measure]) for company in companies]
        scaled_measures.append(
            [
                Fraction(value - min(values), max(values) - min(values))
                for value in values
            ]
        )
    scenarios = []
    for deltas in product(range(-10, 11, 5), repeat=5):
        if not sum(deltas):
            weights = [
                weight + delta for weight, delta in zip(WEIGHTS.values(), deltas)
            ]
            totals = (
                sum(w * x for w, x in zip(weights, components))
                for components in zip(*scaled_measures)
            )
            scores = [
                math.floor(100 * total + Fraction(1, 2)) / 100 for total in totals
            ]
            sorted_scores = sorted(scores)
            scenarios.append(
                [
                    (score, len(scores) + 1 - bisect_right(sorted_scores, score))
                    for score in scores
                ]
            )
    assert len(scenarios) == 381
    expected = [
        {
            name: company[name]
            for name in ("company_key", "company_name", "risk_score", "risk_tier")
        }
        | {
            "lowest_score": min(scores),
            "highest_score": max(scores),
            "best_rank": min(ranks),
            "worst_rank": max(ranks),
            "high_weightings": sum(score >= 70 for score in scores),
            "medium_weightings": sum(40 <= score < 70 for score in scores),
            "low_weightings": sum(score < 40 for score in scores),
        }
        for company, (scores, ranks) in zip(
            companies, (zip(*results) for results in zip(*scenarios))
        )
    ]
    assert_same_rows(records(reports.risk_score_sensitivity(spark, data_dir)), expected)


def test_peer_groups_have_correct_distances_and_beat_product_baseline(
    spark, duck, data_dir
):
    profiles = defaultdict(Counter)
    product_counts = defaultdict(Counter)
    columns = "company_key, product_key, issue_key, lower(product)"
    sql = f"SELECT {columns} FROM ({inputs_sql.KEYED}) WHERE company_key IS NOT NULL"
    for company, *keys, name in duck.sql(sql).fetchall():
        profiles[company].update(enumerate(keys))
        product_counts[company][name] += 1

    def compute_centroid_distances(assignments):
        group_profiles = defaultdict(Counter)
        for company, profile in profiles.items():
            group_profiles[assignments[company]] += profile
        for company, profile in profiles.items():
            pair = profile, group_profiles[assignments[company]]
            yield company, math.dist(
                *(
                    [2 * counts[key] / counts.total() for key in pair[1]]
                    for counts in pair
                )
            )

    def compute_cost(assignments):
        return sum(
            product_counts[company].total() * distance**2
            for company, distance in compute_centroid_distances(assignments)
        )

    def sort_by_count(counts):
        return sorted(counts, key=lambda name: (-counts[name], name is None, name))

    actual = {
        row["company_key"]: row
        for row in records(reports.company_peer_groups(spark, data_dir))
    }
    groups = {company: row["peer_group"] for company, row in actual.items()}
    assert actual.keys() == profiles.keys() and set(groups.values()) == set(range(10))
    for company, distance in compute_centroid_distances(groups):
        row = actual[company]
        scores = {
            peer["risk_score"]
            for peer in actual.values()
            if peer["peer_group"] == groups[company]
        }
        assert row["distance"] == pytest.approx(distance, abs=1e-12)
        assert row["peer_rank"] == sum(score >= row["risk_score"] for score in scores)

    top_products = {
        company: sort_by_count(counts)[0] for company, counts in product_counts.items()
    }
    group_sizes = Counter()
    for company, name in top_products.items():
        group_sizes[name] += product_counts[company].total()
    group_by_product = {
        name: min(rank, 9) for rank, name in enumerate(sort_by_count(group_sizes))
    }
    assert compute_cost(groups) < compute_cost(
        {company: group_by_product[name] for company, name in top_products.items()}
    )


@pytest.mark.parametrize("wanted, possible", [(3, 3), (10, 4)])
def test_identical_profiles_share_a_group_and_no_group_is_empty(
    spark, wanted, possible
):
    issues_by_company = {"a": "xxy", "b": "xxxxyy", "c": "z", "d": "zy", "e": " "}
    rows = [
        complaint("1", company=name, issue=issue)
        for name in issues_by_company
        for issue in issues_by_company[name]
    ]
    keyed_df = with_dimension_keys(make_enriched_df(spark, rows))
    assigned_df = assign_peer_groups(keyed_df, wanted).join(keyed_df, "company_key")
    groups = dict(collect_sorted(assigned_df, "company", "peer_group"))
    assert groups["a"] == groups["b"] and set(groups.values()) == set(range(possible))
    assert (set(collect_sorted(assigned_df, "distance")) == {(0.0,)}) == (
        wanted > possible
    )


def test_suggestions_match_reference_naive_bayes(spark, duck, data_dir):
    rows = duck.sql(
        f"""SELECT raw_row_id, lower(e.issue), all_words,
            (e.issue IS NOT NULL AND received_date < DATE '2026-01-01') IS TRUE
        FROM ({inputs_sql.CLEANED}) JOIN ({inputs_sql.ENRICHED}) e USING (raw_row_id)"""
    ).fetchall()
    priors = Counter()
    word_counts = defaultdict(Counter)
    for _, issue, words, _ in filter(lambda row: row[3], rows):
        priors[issue] += 1
        word_counts[issue].update(words)
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        issue: counts.total() + len(vocabulary) for issue, counts in word_counts.items()
    }

    suggestions = records(narratives.suggest_narrative_issues(spark, data_dir))
    actual = {row["raw_row_id"]: row for row in suggestions}
    assert sorted(actual) == sorted(row[0] for row in rows if not row[3])
    for row_id, issue, words, _ in filter(lambda row: not row[3], rows):
        log_scores = {
            name: math.log(prior)
            + sum(
                math.log((word_counts[name][word] + 1) / smoothed_totals[name])
                for word in words
                if word in vocabulary
            )
            for name, prior in priors.items()
        }
        top_issues = sorted(log_scores, key=lambda name: (-log_scores[name], name))[:3]
        odds = {
            name: math.exp(score - log_scores[top_issues[0]])
            for name, score in log_scores.items()
        }
        probabilities = [odds[name] / sum(odds.values()) for name in top_issues]
        assert actual[row_id]["suggested_issues"] == top_issues
        assert actual[row_id]["probabilities"] == pytest.approx(probabilities, abs=1e-6)
        assert sum(actual[row_id]["probabilities"]) <= 1
        assert (actual[row_id]["issue"], actual[row_id]["needs_review"]) == (
            issue,
            issue not in top_issues,
        )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_scoring_partitions_scale_with_narrative_count(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def make_narratives_df(num_rows):
        narrative_expr = (
            "format_string('w%d w%d w%d', id % 3, id % 5, id % 7) AS cleaned_narrative"
        )
        return spark.range(num_rows).selectExpr(
            "id", "string(id % 7) AS issue", narrative_expr
        )

    issues.IssueModel.fit(make_narratives_df(100)).save(tmp_path)
    model = issues.IssueModel.load(spark, tmp_path)
    num_rows = 10 * max(spark.sparkContext.defaultParallelism, 10)
    expected = collect_sorted(model.suggest(make_narratives_df(2 * num_rows), "id"))
    monkeypatch.setattr(issues, "SUMS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    small_df, large_df = (
        model.suggest(make_narratives_df(size), "id")
        for size in (num_rows, 2 * num_rows)
    )
    assert (small_df.rdd.getNumPartitions(), large_df.rdd.getNumPartitions()) == (
        num_rows // 10,
        num_rows // 5,
    )
    assert not re.search(
        r"hashpartitioning\(id#\w+, issue", get_physical_plan(large_df)
    )
    assert collect_sorted(large_df) == expected


def test_suggestions_are_empty_without_training_rows(spark, tmp_path):
    rows = make_raw_rows(
        [complaint("1", complaint_what_happened="a made up narrative about fees")]
    )
    write_table(tmp_path / "raw_complaints.parquet", "raw_complaints", rows)
    suggestions_df = narratives.suggest_narrative_issues(spark, tmp_path)
    assert collect_sorted(suggestions_df) == [(1, "fees", [], [], True)]
