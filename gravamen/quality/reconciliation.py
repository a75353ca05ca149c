"""Table-level reconciliation checks that detect dropped or double-counted rows in the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gravamen.functions.sql import sql_literals, aliased_exprs
from gravamen.operators.frames import create_local_df, union_all

TOTALLED_MARTS = (
    "company_risk",
    "product_risk",
    "issue_risk",
    "geography_risk",
    "monthly_trend",
)
REQUIRED_RELATIONS = ("complaint_fact", *TOTALLED_MARTS, "company_risk_score")
CHECKS = (*TOTALLED_MARTS, "company_risk_score", "first_month_null")


def reconcile_marts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per reconciliation check, with its expected and actual values.

    Each mart's complaint counts must sum to the fact table's row count, scoring must preserve the
    company count, and only the first month may have a null previous-month count. An empty mart
    counts as 0, so it is checked rather than skipped.
    """
    fact_df = relations["complaint_fact"]
    fact_count_df = fact_df.agg(*aliased_exprs(total="count(*)"))
    violations_df = find_first_month_violations(relations["monthly_trend"])
    entries = [
        create_local_df(
            fact_df.sparkSession,
            [(name, 0, 0) for name in CHECKS],
            "check_name string, expected long, actual long",
        ),
        _reconciliation_entries(fact_count_df, *TOTALLED_MARTS, expected="total"),
        *(
            _reconciliation_entries(relations[name], name, actual="complaint_count")
            for name in TOTALLED_MARTS
        ),
        _reconciliation_entries(
            relations["company_risk"], "company_risk_score", expected="1L"
        ),
        _reconciliation_entries(
            relations["company_risk_score"], "company_risk_score", actual="1L"
        ),
        _reconciliation_entries(violations_df, "first_month_null", actual="1L"),
    ]
    return (
        union_all(entries)
        .groupBy("check_name")
        .agg(*aliased_exprs(expected="sum(expected)", actual="sum(actual)"))
        .selectExpr("*", "expected = actual AS passed")
    )


def find_first_month_violations(trend_df: DataFrame) -> DataFrame:
    """Return the first month if it has a previous-month count, and any later month without one."""
    return (
        trend_df.selectExpr(
            "*", "row_number() OVER (ORDER BY month_start_date) = 1 AS is_first"
        )
        .filter("is_first != (previous_month_complaints IS NULL)")
        .drop("is_first")
    )


def _reconciliation_entries(
    rows: DataFrame, *check_names: str, expected: str = "0L", actual: str = "0L"
) -> DataFrame:
    """Return each row's contribution to the expected and actual totals of the given checks."""
    return rows.select(
        *aliased_exprs(
            check_name=f"explode(array({sql_literals(check_names)}))",
            expected=expected,
            actual=actual,
        )
    )
