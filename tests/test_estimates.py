"""Test sketches against exact counts and the untimely response model on held-out complaints."""

import pandas as pd
import pytest

from gravamen.models.untimely import UntimelyModel, evaluate_predictions
from gravamen.queries import inputs_sql, reports, reports_sql
from gravamen.reports.estimates import company_reach, monthly_reach_sketches
from tests.support import (
    complaint,
    make_enriched_df,
    read_stored_rows,
    collect_sorted,
    write_table,
)


def area_under_roc(labels, scores):
    is_positive = labels.astype(bool).to_numpy()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_reach_estimates_are_close_to_exact_counts(spark, duck, data_dir):
    exact_rows = sorted(duck.sql(reports_sql.EXACT_COMPANY_REACH).fetchall())
    estimated_rows = collect_sorted(reports.approx_company_reach(spark, data_dir))
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=1)


def test_large_overlapping_months_merge_into_bounded_sketches(spark):
    template_df = make_enriched_df(spark, [complaint("1")]).drop(
        "complaint_id", "received_month"
    )
    complaints_df = template_df.selectExpr(
        "*", "explode(sequence(1, 300000)) AS n"
    ).selectExpr(
        "*",
        "CAST(n % 100000 AS STRING) AS complaint_id",
        "make_date(2026, n % 3 + 1, 1) AS received_month",
    )
    sketches_df = monthly_reach_sketches(complaints_df).checkpoint()
    assert (
        max(
            len(sketch) for (sketch,) in collect_sorted(sketches_df, "complaint_sketch")
        )
        < 17_000
    )
    for _, _, row_count, distinct_complaints, distinct_zip_codes in collect_sorted(
        company_reach(sketches_df)
    ):
        assert (row_count, distinct_zip_codes) == (300_000, 0)
        assert distinct_complaints == pytest.approx(100_000, rel=0.03)


def test_holdout_auc_is_no_worse_than_company_rate_baseline(spark, duck, data_dir):
    predictions_df = reports.predict_untimely_response(spark, data_dir)
    predictions_pdf = predictions_df.orderBy("raw_row_id").toArrow().to_pandas()
    baseline_pdf = duck.sql(f"""WITH rows AS ({inputs_sql.ENRICHED}),
        past AS (FROM rows WHERE received_date < '2026-01-01' AND is_timely_response IS NOT NULL)
        SELECT raw_row_id, coalesce(
            (SELECT avg(untimely_response_flag) FROM past WHERE lower(company) = lower(r.company)),
            (SELECT avg(untimely_response_flag) FROM past)) AS rate
        FROM rows r WHERE received_date >= '2026-01-01' ORDER BY raw_row_id""").df()
    assert list(predictions_pdf["raw_row_id"]) == list(baseline_pdf["raw_row_id"])
    assert predictions_pdf["untimely_probability"].between(0, 1).all()

    has_label = predictions_pdf["is_untimely"].notna()
    labels = predictions_pdf["is_untimely"][has_label]
    auc = area_under_roc(labels, predictions_pdf["untimely_probability"][has_label])
    assert auc >= area_under_roc(labels, baseline_pdf["rate"][has_label]) - 0.01
    assert evaluate_predictions(predictions_df).first().area_under_roc == pytest.approx(
        auc, abs=1e-4
    )


def test_holdout_labels_do_not_leak_into_model(spark, small_dir, tmp_path):
    before_df = reports.predict_untimely_response(spark, small_dir)
    probabilities = dict(
        collect_sorted(before_df, "raw_row_id", "untimely_probability")
    )
    flipped_rows = [
        (
            row | {"timely": "No" if row["timely"] == "Yes" else "Yes"}
            if row["raw_row_id"] in probabilities
            else row
        )
        for row in read_stored_rows(small_dir, "raw_complaints")
    ]
    write_table(tmp_path / "raw_complaints.parquet", "raw_complaints", flipped_rows)
    after_df = reports.predict_untimely_response(spark, tmp_path)
    assert probabilities and dict(
        collect_sorted(after_df, "raw_row_id", "untimely_probability")
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize("past", [[], ["Pending"], ["Yes"], ["No"]])
def test_predicts_valid_probabilities_with_minimal_training_data(spark, past):
    model = UntimelyModel.fit(
        make_enriched_df(spark, [complaint("1", timely=timely) for timely in past])
    )
    unseen_complaints = [
        complaint("2", company="Unseen"),
        dict.fromkeys(complaint("3")),
    ]
    probabilities = collect_sorted(
        model.predict(make_enriched_df(spark, unseen_complaints)),
        "untimely_probability",
    )
    assert [0 <= probability <= 1 for (probability,) in probabilities] == [True, True]
