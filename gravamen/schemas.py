"""Explicit schemas for every input. The library never infers a schema from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NARRATIVE = "complaint_what_happened"

# The sixteen fields of a complaint, in the column order of a snapshot file.
COMPLAINT_FIELDS = (
    "product",
    "complaint_what_happened",
    "date_sent_to_company",
    "issue",
    "sub_product",
    "zip_code",
    "tags",
    "complaint_id",
    "timely",
    "company_response",
    "submitted_via",
    "company",
    "date_received",
    "state",
    "company_public_response",
    "sub_issue",
)

# The fourteen narrative features, in the column order of a feature file.
FEATURE_FIELDS = (
    "complaint_id",
    "date_received",
    "month_start_date",
    "company",
    "product",
    "state",
    "sentiment_score",
    "sentiment_label",
    "topic_id",
    "topic_name",
    "topic_keywords",
    "urgency_flag",
    "urgency_reason",
    "narrative_word_count",
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each name to ``StringType``, for unpacking into :func:`build_schema`."""
    return dict.fromkeys(names, StringType())


RAW_COMPLAINTS = build_schema(
    raw_row_id=LongType(),
    **string_fields(COMPLAINT_FIELDS),
    has_narrative=StringType(),
    source_file=StringType(),
    ingested_at=TimestampType(),
)
BULK_ARCHIVES = build_schema(
    archive_id=LongType(),
    archive_name=StringType(),
    fetched_at=TimestampType(),
    zip_bytes=BinaryType(),
)
SNAPSHOT_FILES = build_schema(
    file_id=LongType(),
    snapshot_name=StringType(),
    modified_at=TimestampType(),
    csv_text=StringType(),
)
SEARCH_RESPONSES = build_schema(
    response_id=LongType(), fetched_at=TimestampType(), body_json=StringType()
)
FEATURE_ROWS = build_schema(**string_fields(FEATURE_FIELDS))
SENTIMENT_LEXICON = build_schema(
    token=StringType(), kind=StringType(), weight=DoubleType()
)
STOP_WORDS = build_schema(word=StringType())
REVIEWED_TOPICS = build_schema(
    reviewed_topic_id=LongType(),
    reviewed_name=StringType(),
    terms=ArrayType(
        build_schema(term=StringType(), idf=DoubleType(), weight=DoubleType())
    ),
)
