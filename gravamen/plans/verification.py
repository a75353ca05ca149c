"""Run data quality assertions against a built warehouse and store the results and violations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from gravamen.errors import BadSettings
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.frames import create_local_df
from gravamen.operators.staging import enrich_complaints, stage_complaints
from gravamen.plans.overlap import overlapping
from gravamen.plans.warehouse import RAW, Warehouse
from gravamen.quality import assertions, reconciliation
from gravamen.quality.suites import COLUMN_SUITES, RECONCILIATION_SUITE, SUITE_NAMES
from gravamen.storage.scratch import checkpoint

log = logging.getLogger(__name__)

RESULTS_TABLE = "assertion_results"
VIOLATIONS_TABLE = "assertion_violations"
_RESULT_SCHEMA = (
    "suite string, relation_name string, column_name string, rule_name string, violations long, "
    "expected long, actual long"
)


class _AssertionResult(NamedTuple):
    suite: str
    relation_name: str
    column_name: str | None
    rule_name: str
    violations: int
    expected: int | None = None
    actual: int | None = None


@dataclass(frozen=True)
class VerificationReport:
    """Stored assertion results, with total and failed assertion counts."""

    results: DataFrame
    assertions: int
    failed: int

    @property
    def passed(self) -> bool:
        return self.failed == 0

    def by_suite_and_rule(self) -> DataFrame:
        return self.results.groupBy("suite", "rule_name").agg(
            *aliased_exprs(
                assertions="count(*)",
                failed_assertions="count_if(violations > 0)",
                violations="sum(violations)",
                passed="sum(violations) = 0",
            )
        )


def verify_warehouse(
    warehouse: Warehouse, suites: Sequence[str] = SUITE_NAMES
) -> VerificationReport:
    """Validate the published relations without modifying them.

    Writes each assertion's result to ``assertion_results`` and every violating row to
    ``assertion_violations``, both stored alongside the warehouse tables.
    """
    if unknown := set(suites) - set(SUITE_NAMES):
        raise BadSettings(f"unknown suites: {', '.join(sorted(unknown))}")
    with overlapping(warehouse.spark) as submit:
        futures = [
            submit(
                _run_column_suites,
                warehouse,
                [suite for suite in COLUMN_SUITES if suite in suites],
            )
        ]
        if RECONCILIATION_SUITE in suites:
            futures.append(submit(_run_reconciliation, warehouse))
    results = [result for future in futures for result in future.result()]

    table = warehouse.table(RESULTS_TABLE)
    table.replace(create_local_df(warehouse.spark, results, _RESULT_SCHEMA).coalesce(1))
    failed_count = sum(result.violations > 0 for result in results)
    level = logging.WARNING if failed_count else logging.INFO
    log.log(level, "%d of %d assertions failed", failed_count, len(results))
    return VerificationReport(table.read(), len(results), failed_count)


def complaint_layers(
    raw: DataFrame, date_formats: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Map the raw table and its two views to one wide DataFrame so their assertions share scans."""
    passthrough_cols: list[str] = []

    def add_qualified_columns(name: str, df: DataFrame) -> DataFrame:
        qualified_cols = {
            assertions.qualified(name, col): df[col]
            for col in df.columns
            if col not in passthrough_cols
        }
        passthrough_cols.extend(qualified_cols)
        return df.withColumns(qualified_cols)

    staged = stage_complaints(
        add_qualified_columns(RAW, raw), *passthrough_cols, date_formats=date_formats
    )
    enriched = enrich_complaints(
        add_qualified_columns("stage_complaints", staged), *passthrough_cols
    )
    layers = add_qualified_columns("enrich_complaints", enriched).selectExpr(
        *passthrough_cols
    )
    return dict.fromkeys([RAW, "stage_complaints", "enrich_complaints"], layers)


def _run_column_suites(
    warehouse: Warehouse, suites: Sequence[str]
) -> list[_AssertionResult]:
    if not suites:
        return []
    suite_names, checks = zip(
        *((name, check) for name in suites for check in COLUMN_SUITES[name])
    )
    relations = {
        name: warehouse.read(name) for name in assertions.required_relations(checks)
    }
    if RAW in relations:
        relations |= complaint_layers(relations[RAW], warehouse.date_formats)
    violating_values = checkpoint(assertions.find_violating_values(relations, checks))
    counts = sorted(assertions.count_violations(violating_values, checks).collect())
    failed_indices = [row.assertion_no for row in counts if row.violations]
    violating_rows = assertions.find_violating_rows(
        relations, checks, violating_values, failed_indices
    )
    warehouse.table(VIOLATIONS_TABLE).replace(violating_rows)
    return [_AssertionResult(suite_names[index], *result) for index, *result in counts]


def _run_reconciliation(warehouse: Warehouse) -> list[_AssertionResult]:
    relations = {
        name: warehouse.read(name) for name in reconciliation.REQUIRED_RELATIONS
    }
    return [
        _AssertionResult(
            RECONCILIATION_SUITE, name, None, "reconciliation", int(not passed), *totals
        )
        for name, *totals, passed in reconciliation.reconcile_marts(relations).collect()
    ]
