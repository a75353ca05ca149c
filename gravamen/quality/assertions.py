"""Declarative column assertions, evaluated in batches.

Each relation is scanned once, however many assertions it has, and one aggregation evaluates them
all. Not-null and accepted-values checks are row-level, so only their violations are shuffled.
Uniqueness and relationship checks need a count of every value: columns that hold the same key form
a *domain*, and each value is shuffled once per domain, with a count for each column.

A table and its row-wise views can also share a single scan. Map them all to the same DataFrame,
with each relation's columns named by :func:`qualified`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import identifier, literal, sql_literals, aliased_exprs
from gravamen.operators.frames import create_local_df, union_all, unique_column_name
from gravamen.operators.joins import lookup_join, measure_size

# A violation is encoded as "<assertion_no>:<value>", or as just the number if the value is null.
_VIOLATION_EXPR = "concat_ws(':', assertion_no, value) AS offence"
_VIOLATION_FIELDS = (
    "CAST(substring_index(offence, ':', 1) AS INT) AS assertion_no",
    "get(split(offence, ':', 2), 1) AS value",
)

Relations = Mapping[str, DataFrame]
AssertionsByNumber = Mapping[int, "Assertion"]


@dataclass(frozen=True)
class Assertion:
    """A data quality rule on one column. Create with the four factory functions below."""

    relation: str
    column: str
    rule: str
    values: tuple[str | int, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def not_null(relation: str, *columns: str) -> list[Assertion]:
    """Assert that the columns have no nulls. Each null is one violation."""
    return [Assertion(relation, column, "not_null") for column in columns]


def unique(relation: str, *columns: str) -> list[Assertion]:
    """Assert that each column is unique. Each duplicated non-null value is one violation."""
    return [Assertion(relation, column, "unique") for column in columns]


def accepted_values(relation: str, column: str, *values: str | int) -> list[Assertion]:
    """Assert that non-null values are in ``values``. Each failing row is one violation."""
    return [Assertion(relation, column, "accepted_values", values=values)]


def relationship(
    relation: str, column: str, parent: str, parent_column: str | None = None
) -> list[Assertion]:
    """Assert that non-null foreign keys exist in ``parent``. Each orphan row is one violation."""
    return [
        Assertion(relation, column, "relationship", (), parent, parent_column or column)
    ]


def required_relations(assertions: Sequence[Assertion]) -> list[str]:
    """Return the names of the relations that are tested or referenced as a parent."""
    return sorted(
        {
            name
            for assertion in assertions
            for name in (assertion.relation, assertion.parent)
            if name
        }
    )


def qualified(relation: str, column: str) -> str:
    """Return the prefixed column name used when several relations share one DataFrame."""
    return f"{relation}__{column}"


def find_violating_values(
    relations: Relations, assertions: Sequence[Assertion]
) -> DataFrame:
    """Return the ``violations`` count for each ``assertion_no`` and violating ``value``."""
    exprs_by_df = defaultdict(list)
    domains = defaultdict(dict)
    for number, assertion in enumerate(assertions):
        if assertion.rule in ("unique", "relationship"):
            domains[assertion.parent_column or assertion.column][number] = assertion
        else:
            column = _resolve_column(relations, assertion.relation, assertion.column)
            value = "NULL" if assertion.rule == "not_null" else column
            occurrence_expr = _key_occurrence_sql(
                _candidate_violation_sql(assertion, column), number, value, ["0"]
            )
            exprs_by_df[relations[assertion.relation]].append(occurrence_expr)

    # Each domain uses the number of its first assertion as its group ID (the "tally" column).
    case_branches, num_counters = [], 1
    for domain in domains.values():
        column_indexes = _index_key_columns(domain)
        for df, occurrence_expr in _key_occurrences(
            relations, min(domain), column_indexes
        ):
            exprs_by_df[df].append(occurrence_expr)
        result_exprs = (
            _result_struct_sql(
                number, _key_violation_count_sql(assertion, column_indexes)
            )
            for number, assertion in domain.items()
        )
        case_branches.append(
            f"WHEN tally = {min(domain)} THEN array({', '.join(result_exprs)})"
        )
        num_counters = max(num_counters, len(column_indexes))
    case_branches.append(f"WHEN true THEN array({_result_struct_sql('tally', 'n0')})")

    count_exprs = {
        f"n{index}": f"count_if(array_contains(places, {index}))"
        for index in range(num_counters)
    }
    occurrence_dfs = (
        source_df.selectExpr(f"explode(array({', '.join(exprs)}))")
        for source_df, exprs in exprs_by_df.items()
    )
    return (
        union_all(occurrence_dfs)
        .filter("col IS NOT NULL")
        .select("col.*")
        .groupBy("tally", "value")
        .agg(*aliased_exprs(**count_exprs))
        .selectExpr("value", f"inline(CASE {' '.join(case_branches)} END)")
        .filter("violations > 0")
        .select("assertion_no", "value", "violations")
    )


def count_violations(
    violating_values: DataFrame, assertions: Sequence[Assertion]
) -> DataFrame:
    """Sum the output of :func:`find_violating_values` per assertion, including passing ones."""
    counts = violating_values.groupBy("assertion_no").agg(
        *aliased_exprs(violations="sum(violations)")
    )
    return (
        _assertion_metadata(violating_values, assertions)
        .join(F.broadcast(counts), "assertion_no", "left")
        .fillna(0)
    )


def run_assertions(relations: Relations, assertions: Sequence[Assertion]) -> DataFrame:
    """Return the violation count of every assertion. A failure never stops the others."""
    violating_values = find_violating_values(relations, assertions)
    return count_violations(violating_values, assertions).drop("assertion_no")


def find_violating_rows(
    relations: Relations,
    assertions: Sequence[Assertion],
    violating_values: DataFrame,
    failed_numbers: Collection[int],
) -> DataFrame:
    """Return the rows violating the ``failed_numbers`` assertions as JSON, once per violated rule.

    ``violating_values`` is read several times and should be checkpointed.
    """
    assertions_by_df = defaultdict(dict)
    for number in failed_numbers:
        assertions_by_df[relations[assertions[number].relation]][number] = assertions[
            number
        ]
    violation_keys = violating_values.selectExpr(_VIOLATION_EXPR)
    size = measure_size(violation_keys)

    def match_violations(
        df: DataFrame, checks: AssertionsByNumber, *passthrough_columns: str
    ) -> DataFrame:
        candidates = _find_candidate_violations(
            relations, df, checks, *passthrough_columns
        )
        return lookup_join(candidates, violation_keys, "offence", size=size).selectExpr(
            "*", *_VIOLATION_FIELDS
        )

    violation_dfs = [
        violating_values.limit(0).selectExpr("assertion_no", "value", "'' AS row_json")
    ]
    for df, checks in assertions_by_df.items():
        relation_names = sorted({assertion.relation for assertion in checks.values()})
        struct_columns = {
            unique_column_name(f"_row{index}", df): name
            for index, name in enumerate(relation_names)
        }
        df = df.withColumns(
            {
                column: _relation_struct(df, name)
                for column, name in struct_columns.items()
            }
        )
        if not size.fits_broadcast:
            # The join will shuffle, so prefilter the full rows using only the tested columns.
            columns = {
                _resolve_column(relations, assertion.relation, assertion.column)
                for assertion in checks.values()
            }
            hashed_df = df.withColumn("_trace", F.xxhash64(*sorted(columns)))
            violating_hashes = (
                match_violations(hashed_df, checks, "_trace")
                .select("_trace")
                .distinct()
            )
            df = lookup_join(hashed_df, violating_hashes, "_trace")
        json_branches = (
            f"WHEN assertion_no IN ({sql_literals(n for n in checks if checks[n].relation == name)}) "
            f"THEN to_json({column})"
            for column, name in struct_columns.items()
        )
        violation_dfs.append(
            match_violations(df, checks, *struct_columns).selectExpr(
                "assertion_no",
                "value",
                f"CASE {' '.join(json_branches)} END AS row_json",
            )
        )
    metadata = F.broadcast(_assertion_metadata(violating_values, assertions))
    return metadata.join(union_all(violation_dfs), "assertion_no").drop("assertion_no")


def row_violations(
    relations: Relations, assertions: Sequence[Assertion], key: str
) -> DataFrame:
    """Return the ``key`` of each violating row in a single relation, once per violated rule.

    Uniqueness assertions are not supported. Only relationship checks need a shuffle, and they use
    just the parent's distinct values.
    """
    relation_names = {assertion.relation for assertion in assertions}
    if len(relation_names) != 1 or any(
        assertion.rule == "unique" for assertion in assertions
    ):
        raise ValueError("give row-level assertions on a single relation")
    df = relations[relation_names.pop()]

    def find_candidates(checks: AssertionsByNumber) -> DataFrame:
        return _find_candidate_violations(relations, df, checks, key).selectExpr(
            key, *_VIOLATION_FIELDS
        )

    row_checks, orphan_dfs = {}, []
    for number, assertion in enumerate(assertions):
        if assertion.parent:
            parent = relations[assertion.parent]
            parent_keys = parent.select(
                F.col(assertion.parent_column).cast("string").alias("value")
            )
            orphan_dfs.append(
                find_candidates({number: assertion}).join(
                    parent_keys.distinct(), "value", "left_anti"
                )
            )
        else:
            row_checks[number] = assertion
    violations = union_all(
        [*orphan_dfs, find_candidates(row_checks)] if row_checks else orphan_dfs
    )
    return violations.join(
        F.broadcast(_assertion_metadata(df, assertions)), "assertion_no"
    ).selectExpr(key, "column_name", "rule_name", "value AS bad_value")


def _resolve_column(relations: Relations, relation: str, column: str) -> str:
    qualified_name = qualified(relation, column)
    return identifier(
        qualified_name if qualified_name in relations[relation].columns else column
    )


def _relation_struct(df: DataFrame, relation: str) -> Column:
    """Build a struct of the columns in ``df`` that belong to ``relation``."""
    prefix = qualified(relation, "")
    columns = [name for name in df.columns if name.startswith(prefix)] or df.columns
    fields = (
        f"{literal(name.removeprefix(prefix))}, {identifier(name)}" for name in columns
    )
    return F.expr(f"named_struct({', '.join(fields)})")


def _candidate_violation_sql(assertion: Assertion, column: str) -> str:
    """Return a predicate for rows that violate the rule or, for cross-row rules, may violate it."""
    if assertion.rule == "accepted_values":
        return f"{column} NOT IN ({sql_literals(assertion.values)})"
    return (
        f"{column} IS NULL" if assertion.rule == "not_null" else f"{column} IS NOT NULL"
    )


def _find_candidate_violations(
    relations: Relations,
    df: DataFrame,
    checks: AssertionsByNumber,
    *passthrough_columns: str,
) -> DataFrame:
    """Return each row's ``passthrough_columns`` once per candidate violation (``offence``).

    Violations are encoded as strings and their array is built in a separate projection, which
    keeps the generated methods short enough for the JVM to compile.
    """
    violation_exprs = []
    for number, assertion in checks.items():
        column = _resolve_column(relations, assertion.relation, assertion.column)
        value_suffix = (
            ""
            if assertion.rule == "not_null"
            else f" || ':' || CAST({column} AS STRING)"
        )
        violation_exprs.append(
            f"IF({_candidate_violation_sql(assertion, column)}, '{number}'{value_suffix}, NULL)"
        )
    candidate_arrays = df.selectExpr(
        *passthrough_columns, f"array({', '.join(violation_exprs)}) AS offences"
    )
    # With a plain explode, Spark would build the array a second time to check whether it is empty.
    candidates = candidate_arrays.selectExpr(
        *passthrough_columns, "explode_outer(offences) AS offence"
    )
    return candidates.filter("offence IS NOT NULL")


def _index_key_columns(domain: AssertionsByNumber) -> dict[tuple[str, str], int]:
    """Assign an index to each (relation, column) pair in the domain, including parents."""
    tested_columns = [
        (assertion.relation, assertion.column) for assertion in domain.values()
    ]
    parent_columns = [
        (assertion.parent, assertion.parent_column)
        for assertion in domain.values()
        if assertion.parent
    ]
    return {
        column: index
        for index, column in enumerate(dict.fromkeys(tested_columns + parent_columns))
    }


def _key_occurrences(
    relations: Relations, group_id: int, column_indexes: Mapping[tuple[str, str], int]
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the DataFrame and occurrence expression for each key column.

    If several columns of a row hold the same value, only the first emits it, with all their indexes.
    """
    values_by_df = defaultdict(dict)
    for (name, column), index in column_indexes.items():
        values_by_df[relations[name]][
            index
        ] = f"CAST({_resolve_column(relations, name, column)} AS STRING)"
    for df, values in values_by_df.items():
        for index, value in values.items():
            differs_from_earlier = (
                f"NOT {other} <=> {value}" for i, other in values.items() if i < index
            )
            later_matches = (
                f"IF({other} = {value}, {i}, -1)"
                for i, other in values.items()
                if i > index
            )
            is_first = " AND ".join([f"{value} IS NOT NULL", *differs_from_earlier])
            yield df, _key_occurrence_sql(
                is_first, group_id, value, [str(index), *later_matches]
            )


def _key_occurrence_sql(
    condition: str, group_id: int, value: str, index_exprs: Sequence[str]
) -> str:
    return f"""IF({condition}, named_struct(
        'tally', {group_id}, 'value', CAST({value} AS STRING), 'places', array({", ".join(index_exprs)})
    ), NULL)"""


def _key_violation_count_sql(
    assertion: Assertion, column_indexes: Mapping[tuple[str, str], int]
) -> str:
    count_column = f"n{column_indexes[assertion.relation, assertion.column]}"
    if assertion.rule == "unique":
        return f"IF({count_column} > 1, 1L, 0L)"
    return f"IF(n{column_indexes[assertion.parent, assertion.parent_column]} = 0, {count_column}, 0L)"


def _result_struct_sql(number: int | str, count_expr: str) -> str:
    return f"named_struct('assertion_no', {number}, 'violations', {count_expr})"


def _assertion_metadata(df: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    return create_local_df(
        df.sparkSession,
        [
            (number, assertion.relation, assertion.column, assertion.rule)
            for number, assertion in enumerate(assertions)
        ],
        "assertion_no int, relation_name string, column_name string, rule_name string",
    )
