"""Check ingested data for invalid rows, bad loads, incomplete months and company name variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.dates import month_index, parse_timestamp, utc_date
from gravamen.functions.keys import dimension_key
from gravamen.functions.sql import aliased_exprs
from gravamen.functions.strings import blank_to_null
from gravamen.operators.joins import broadcast_if_small
from gravamen.operators.population import drop_blank_ids
from gravamen.operators.ranking import with_totals
from gravamen.periods import shift_month
from gravamen.schemas import COMPLAINT_FIELDS, NARRATIVE
from gravamen.storage.scratch import checkpoint


def row_errors() -> Column:
    """Return a raw row's validation errors as a comma-separated string, empty if it is valid."""
    error_conditions = {
        "missing_id": blank_to_null("complaint_id").isNull(),
        "missing_product": blank_to_null("product").isNull(),
        "missing_issue": blank_to_null("issue").isNull(),
        "missing_company": blank_to_null("company").isNull(),
        "missing_timely": blank_to_null("timely").isNull(),
        "bad_received_date": parse_timestamp("date_received").isNull(),
        "bad_sent_date": blank_to_null("date_sent_to_company").isNotNull()
        & parse_timestamp("date_sent_to_company").isNull(),
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in error_conditions.items())
    )


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the ``raw_row_id`` and ``reasons`` of every rejected row.

    Among a complaint's valid rows, all but the first are rejected as ``repeated_id``. The first is
    found by aggregation and joined on row ID, so duplicate complaint IDs can't skew the join.
    """
    validated = checkpoint(
        raw.select(
            "raw_row_id",
            F.trim("complaint_id").alias("id"),
            row_errors().alias("faults"),
        )
    )
    first_valid_rows = (
        validated.filter("faults = ''")
        .groupBy("id")
        .agg(*aliased_exprs(raw_row_id="min(raw_row_id)"))
    )
    return validated.join(
        first_valid_rows.select("raw_row_id"), "raw_row_id", "left_anti"
    ).selectExpr("raw_row_id", "IF(faults = '', 'repeated_id', faults) AS reasons")


def assess_load_quality(
    raw: DataFrame, min_invalid_rows: int = 5, min_z_score: float = 4.0
) -> DataFrame:
    """Count invalid rows per load and flag loads whose error rate is far above the others'.

    A single bad export barely affects table-wide counts, but shows up here as an outlier.
    """
    loads = checkpoint(
        raw.withColumn("faults", row_errors())
        .groupBy("source_file", "ingested_at")
        .agg(*aliased_exprs(row_count="count(*)", faulty_rows="count_if(faults != '')"))
    )
    # Laplace smoothing keeps the other loads' error rate from being exactly 0 or 1.
    baseline_rate = "(all_faulty - faulty_rows + 1) / (all_rows - row_count + 2)"
    z_score = "(faulty_rows - row_count * rate) / sqrt(row_count * rate * (1 - rate))"
    return (
        with_totals(loads, all_rows="sum(row_count)", all_faulty="sum(faulty_rows)")
        .withColumn("rate", F.expr(baseline_rate))
        .selectExpr(
            *loads.columns,
            "100 * faulty_rows / row_count AS faulty_pct",
            f"{z_score} AS z_score",
            f"faulty_rows >= {min_invalid_rows} AND {z_score} >= {min_z_score} AS is_suspect",
        )
    )


def monthly_completeness(
    enriched: DataFrame, run_date: date, horizon: int = 12
) -> DataFrame:
    """Estimate each month's completeness from the arrival lag of earlier months' complaints.

    Late-arriving data leaves recent months undercounted, which understates growth. This uses the
    chain-ladder method: the development factor for each age comes from the months past that age.
    Only loads from full calendar months count, and a month is final after ``horizon`` months.
    """
    received_month = month_index("received_month")
    load_month = month_index(utc_date("ingested_at"))
    last_month = month_index(F.lit(shift_month(run_date, -1)))
    arrivals = checkpoint(
        enriched.filter((load_month <= last_month) & (received_month <= last_month))
        .groupBy(
            "received_month",
            F.least(last_month - received_month, F.lit(horizon)).alias("age"),
            F.least(
                F.greatest(load_month - received_month, F.lit(0)), F.lit(horizon)
            ).alias("lag"),
        )
        .agg(*aliased_exprs(n="count(*)"))
    )
    development_factors = (
        arrivals.filter("age > 0")
        .selectExpr("lag", "n", "explode(sequence(0, age - 1)) AS age")
        .groupBy("age")
        .agg(
            *aliased_exprs(
                factor="try_divide(sum(IF(lag <= age + 1, n, 0)), sum(IF(lag <= age, n, 0)))"
            )
        )
    )
    # The unpartitioned window is small: one row per age up to the horizon.
    cumulative_factor = F.product("factor").over(Window.orderBy(F.desc("age")))
    return (
        arrivals.groupBy("received_month", "age")
        .agg(*aliased_exprs(complaint_count="sum(n)"))
        .join(
            F.broadcast(development_factors.withColumn("to_come", cumulative_factor)),
            "age",
            "left",
        )
        .selectExpr(
            "received_month",
            "complaint_count",
            "100 / coalesce(to_come, 1) AS completeness_pct",
            "complaint_count * coalesce(to_come, 1) AS expected_complaints",
        )
    )


def company_name_variants(staged: DataFrame) -> DataFrame:
    """Find likely duplicate companies and suggest the most frequent name as the canonical one.

    The company dimension normalizes only case and surrounding spaces, so a stray tab, comma or
    accent splits a company and lowers its score. Names are grouped by their letters and digits,
    ignoring case and accents, which avoids pairwise comparison.
    """
    name_counts = (
        staged.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(*aliased_exprs(n="count(*)"))
    )
    match_key = F.regexp_replace("company_name", r"[^\p{L}\p{N}]+", "")
    companies = checkpoint(
        name_counts.groupBy(dimension_key("company").alias("company_key"))
        .agg(*aliased_exprs(company_name="min(company)", complaint_count="sum(n)"))
        .filter(match_key != "")
        .withColumn("letters", F.collate(match_key, "UNICODE_CI_AI"))
    )
    most_frequent_template = "min_by({}, struct(-complaint_count, company_name))"
    variant_groups = (
        companies.groupBy("letters")
        .agg(
            *aliased_exprs(
                suggested_key=most_frequent_template.format("company_key"),
                suggested_name=most_frequent_template.format("company_name"),
                variants="count(*)",
                merged_complaint_count="sum(complaint_count)",
            )
        )
        .filter("variants > 1")
    )
    return companies.join(broadcast_if_small(variant_groups), "letters").drop("letters")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the complaints that were added, removed or changed between two snapshots.

    A load overwrites the whole raw table, so these changes are visible only here. IDs are trimmed
    and deduplicated, keeping the first record in each snapshot. Narratives are compared by hash.
    """
    fields = [name for name in COMPLAINT_FIELDS if name != "complaint_id"]
    records = before.selectExpr("*", "false AS is_new").union(
        after.selectExpr("*", "true")
    )
    first_record = f"min_by(struct({', '.join(fields)}), struct(file_id, record_no))"
    changed_fields = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in fields
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        drop_blank_ids(records)
        .withColumn(NARRATIVE, F.sha2(NARRATIVE, 256))
        .groupBy("complaint_id")
        .agg(
            *aliased_exprs(
                old=f"{first_record} FILTER (WHERE NOT is_new)",
                new=f"{first_record} FILTER (WHERE is_new)",
            )
        )
        .filter("NOT old <=> new")
        .withColumn("change", F.expr(change_type))
        .selectExpr(
            "complaint_id",
            "change",
            f"IF(change = 'changed', concat_ws(',', {changed_fields}), NULL) AS changed_fields",
        )
    )
