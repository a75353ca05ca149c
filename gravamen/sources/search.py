"""Read and parse landed JSON responses from the complaint search service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructType,
)

from gravamen.schemas import COMPLAINT_FIELDS, string_fields, build_schema
from gravamen.sources.landed import read_whole_files

HIT_FIELDS = (*COMPLAINT_FIELDS, "has_narrative")
# Sort keys for hits on the same complaint; the latest hit sorts last.
HIT_ORDER = ("fetched_at", "response_id", "hit_no")

_SOURCE_SCHEMA = build_schema(
    **string_fields(COMPLAINT_FIELDS), has_narrative=BooleanType()
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def list_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under ``folder`` as a response table, one response per file."""
    return read_whole_files(spark, folder, "*.json").selectExpr(
        "xxhash64(name) AS response_id",
        "modified_at AS fetched_at",
        "CAST(content AS STRING) AS body_json",
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. A streaming query keeps every ID it has seen in state."""
    return responses.dropDuplicates(["response_id"])


def flatten_hits(responses: DataFrame, fields: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """Return a typed row per hit with a ``_source`` object. ``hit_no`` counts skipped hits too."""
    hits = F.posexplode(parse_hits(fields)).alias("place", "hit")
    return (
        responses.select("response_id", "fetched_at", hits)
        .filter("hit._source IS NOT NULL")
        .selectExpr("response_id", "place + 1 AS hit_no", "fetched_at", "hit._source.*")
    )


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose body is null, is malformed JSON or has no hits array."""
    return responses.filter(parse_hits(["has_narrative"]).isNull())


def parse_hits(fields: Sequence[str], body_col: str = "body_json") -> Column:
    """Parse a response's hits with ``fields`` in each ``_source``, or return null if unreadable."""
    hit_schema = build_schema(
        _source=StructType([_SOURCE_SCHEMA[name] for name in fields])
    )
    # A single non-object element makes a typed array null, so fall back to parsing each hit.
    fallback = F.transform(
        _parse_hit_array(body_col, StringType()),
        lambda text: F.from_json(text, hit_schema, _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(_parse_hit_array(body_col, hit_schema), fallback)


def _parse_hit_array(body_col: str, element_type: DataType) -> Column:
    # Spark ignores anything after the first JSON value. To check that the body is exactly one
    # complete value, wrap it in an array and require one element followed by a sentinel field.
    length = F.octet_length(body_col)
    wrapped = F.concat(
        F.lit('{"body":['), body_col, F.lit('],"ended":'), length, F.lit("}")
    )
    body_type = ArrayType(build_schema(hits=build_schema(hits=ArrayType(element_type))))
    parsed = F.array(
        F.from_json(
            wrapped,
            build_schema(body=body_type, ended=IntegerType()),
            _STRICT_JSON_OPTIONS,
        )
    )

    def extract_hits(envelope: Column) -> Column:
        is_complete = (envelope["ended"] == length) & (F.size(envelope["body"]) == 1)
        return F.when(is_complete, envelope["body"][0]["hits"]["hits"])

    return F.transform(parsed, extract_hits)[0]
