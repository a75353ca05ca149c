"""Helpers for building test inputs and comparing results. All test complaints are synthetic."""

import csv
import io
import json
import math
import zipfile
from contextlib import redirect_stdout
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gravamen.operators.staging import enrich_complaints, stage_complaints
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.tables import SCHEMAS

# Maps each complaint field to its column header in the bulk export.
EXPORT_HEADERS = {
    "date_received": "Date received",
    "product": "Product",
    "sub_product": "Sub-product",
    "issue": "Issue",
    "sub_issue": "Sub-issue",
    "complaint_what_happened": "Consumer complaint narrative",
    "company_public_response": "Company public response",
    "company": "Company",
    "state": "State",
    "zip_code": "ZIP code",
    "tags": "Tags",
    "submitted_via": "Submitted via",
    "date_sent_to_company": "Date sent to company",
    "company_response": "Company response to consumer",
    "timely": "Timely response?",
    "complaint_id": "Complaint ID",
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def complaint(complaint_id, **changes):
    """Build a complaint with all sixteen fields, overriding the defaults with ``changes``."""
    defaults = {
        "date_received": "2026-03-10",
        "product": "Card",
        "issue": "Fees",
        "company": "Alpha Bank",
        "state": "CA",
        "submitted_via": "Web",
        "timely": "Yes",
    }
    return (
        dict.fromkeys(COMPLAINT_FIELDS)
        | defaults
        | {"complaint_id": complaint_id}
        | changes
    )


def make_raw_rows(complaints, first_row_id=1):
    """Convert complaints to raw table rows by adding row IDs and lineage columns."""
    lineage = {
        "has_narrative": "false",
        "source_file": "a.csv",
        "ingested_at": utc("2026-03-11"),
    }
    return [
        {"raw_row_id": row_id} | lineage | row
        for row_id, row in enumerate(complaints, first_row_id)
    ]


def feature(complaint_id, **changes):
    """Build a feature row, overriding the defaults with ``changes``."""
    return {
        "complaint_id": complaint_id,
        "date_received": "2026-03-10",
        "month_start_date": "2026-03-01",
        "sentiment_score": "-0.5",
        "sentiment_label": "Negative",
        "topic_id": "1",
        "topic_name": "Fees",
        "topic_keywords": "fee, charge",
        "urgency_flag": "0",
        "narrative_word_count": "30",
    } | changes


def csv_text(rows, headers=None, **dialect):
    """Serialize rows as CSV. ``headers`` maps fields to header names (default: the field names)."""
    headers = headers or dict(zip(COMPLAINT_FIELDS, COMPLAINT_FIELDS))
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerows(
        [headers.values(), *([row.get(name) for name in headers] for row in rows)]
    )
    return buffer.getvalue()


def make_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive_row(archive_id, content):
    """Build an archive table row from a list of complaints or raw bytes."""
    if isinstance(content, list):
        content = make_zip_bytes({"complaints.csv": csv_text(content, EXPORT_HEADERS)})
    return {
        "archive_id": archive_id,
        "archive_name": f"{archive_id}.zip",
        "fetched_at": utc("2026-09-01"),
        "zip_bytes": content,
    }


def make_snapshot_file_row(file_id, snapshot_name, modified_at, content):
    """Build a snapshot file table row from complaints or raw CSV text."""
    return {
        "file_id": file_id,
        "snapshot_name": snapshot_name,
        "modified_at": utc(modified_at),
        "csv_text": content if isinstance(content, str) else csv_text(content),
    }


def response(response_id, fetched_at, *complaints):
    """Build a search response table row with one hit per complaint."""
    body = json.dumps({"hits": {"hits": [{"_source": row} for row in complaints]}})
    return {
        "response_id": response_id,
        "fetched_at": utc(fetched_at),
        "body_json": body,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named source table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_raw_df(spark, complaints):
    return make_table_df(spark, "raw_complaints", make_raw_rows(complaints))


def make_enriched_df(spark, complaints):
    return enrich_complaints(stage_complaints(make_raw_df(spark, complaints)))


def records(result):
    """Collect a Spark or DuckDB result as dicts, with timestamps as timezone-aware datetimes."""
    table = (
        result.toArrow()
        if hasattr(type(result), "toArrow")
        else result.to_arrow_table()
    )
    return table.to_pylist()


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(expected[0], key=float_columns.__contains__)

    def row_sort_key(row):
        return _sort_key(row[name] for name in sort_columns)

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if _values_differ(actual_row[name], value)
        }
        assert not mismatches, f"got and wanted {mismatches} in {expected_row}"


def _sort_key(cells):
    return [(cell is not None, cell) for cell in cells]


def _values_differ(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return not math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left != right
