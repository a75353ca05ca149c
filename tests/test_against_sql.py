"""Test that every query with reference SQL matches DuckDB's result for that SQL."""

import importlib
import importlib.util

import pytest

from gravamen.queries import inputs_sql, warehouse
from gravamen.queries.catalog import all_queries
from tests.support import assert_same_rows, records

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def queries_with_reference_sql():
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, duck, data_dir, query, sql):
    actual = query(spark, data_dir)
    expected = duck.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = records(expected)
    assert expected_rows
    assert_same_rows(records(actual), expected_rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (warehouse.load_narrative_features, inputs_sql.FEATURES),
        (warehouse.stage_narrative_features, inputs_sql.STAGED_FEATURES),
    ],
    ids=["loaded", "staged"],
)
def test_features_match_reference_sql_and_share_load_timestamp(
    spark, duck, data_dir, query, sql
):
    rows = records(query(spark, data_dir))
    (loaded_at,) = {row.pop("loaded_at") for row in rows}
    assert loaded_at is not None
    assert_same_rows(rows, records(duck.sql(sql)))
