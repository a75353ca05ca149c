"""Single-machine reference implementations of the ingestion steps that SQL cannot express."""

import csv
import hashlib
import io
import re
import zipfile
from datetime import date, datetime, timezone

from gravamen.functions.csv_text import NULL_VALUES
from gravamen.schemas import COMPLAINT_FIELDS
from tests.support import EXPORT_HEADERS

csv.field_size_limit(10**9)


def parse_csv(text, rename=str):
    """Parse CSV text and return its header and records."""
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    header = [rename(name) for name in rows[0]] if rows else []
    raw_records = (dict(reversed(list(zip(header, row)))) for row in rows[1:])
    return header, [
        dict.fromkeys(COMPLAINT_FIELDS)
        | {
            name: value
            for name, value in record.items()
            if name in COMPLAINT_FIELDS and _is_non_null(value)
        }
        for record in raw_records
    ]


def open_archive(row):
    """Validate a ZIP archive and return its validation result and parsed records."""
    result = {"archive_id": row["archive_id"], "record_count": 0}
    result |= {"member_name": None, "missing_columns": None}
    try:
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        csv_names = [
            name for name in archive.namelist() if name.lower().endswith(".csv")
        ]
        if not csv_names:
            return result | {"status": "no_csv"}, []
        text = archive.read(csv_names[0]).decode()
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return result | {"status": "unreadable"}, []
    field_by_header = {
        _normalize_header(label): name for name, label in EXPORT_HEADERS.items()
    }
    header, records = parse_csv(
        text, lambda label: field_by_header.get(_normalize_header(label))
    )
    result["member_name"] = csv_names[0]
    if missing := sorted(set(COMPLAINT_FIELDS) - set(header)):
        return (
            result
            | {"status": "missing_columns", "missing_columns": ",".join(missing)},
            [],
        )
    numbered_records = [
        {"archive_id": row["archive_id"], "record_no": record_no} | record
        for record_no, record in enumerate(records, 1)
    ]
    return result | {"status": "ok", "record_count": len(records)}, numbered_records


def received_at(record):
    text = (record["date_received"] or "").strip(" ")
    pattern = r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?"
    if re.fullmatch(pattern, text, re.ASCII):
        try:
            timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return None


def population(records):
    """Return the first record of each complaint received from September 2025 to August 2026."""
    first_by_id = {}
    for record in sorted(
        records, key=lambda row: (row["archive_id"], row["record_no"])
    ):
        timestamp = received_at(record)
        complaint_id = (record["complaint_id"] or "").strip()
        if (
            complaint_id
            and timestamp
            and date(2025, 9, 1) <= timestamp.date() < date(2026, 9, 1)
        ):
            cleaned = {
                "complaint_id": complaint_id,
                "received_month": timestamp.date().replace(day=1),
            }
            first_by_id.setdefault(complaint_id, record | cleaned)
    return list(first_by_id.values())


def draw(identifier, seed=42):
    return hashlib.md5(f"{seed}:{identifier}".encode()).hexdigest()


def sample(complaints, size):
    return sorted(complaints, key=lambda row: draw(row["complaint_id"]))[:size]


def _is_non_null(value):
    return value not in NULL_VALUES


def _normalize_header(header):
    return re.sub("[^a-z]", "", header.lower())
