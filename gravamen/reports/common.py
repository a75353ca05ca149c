"""Complaint transformations shared by all reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_labels(enriched: DataFrame) -> DataFrame:
    """Lowercase the label columns so that reports group case-insensitively.

    The submission channel is added as ``channel``. Missing labels stay null.
    """
    source_cols = {
        name: name
        for name in ("company", "product", "issue", "state", "company_response")
    }
    source_cols["channel"] = "submitted_via"
    return enriched.withColumns(
        {name: F.lower(source) for name, source in source_cols.items()}
    )


def fill_unknown(df: DataFrame, *label_cols: str) -> DataFrame:
    """Replace nulls with "unknown" in the given columns."""
    return df.fillna("unknown", subset=list(label_cols))


def explode_by_entity(
    df: DataFrame, *passthrough_cols: str, overall: bool = False
) -> DataFrame:
    """Unpivot each row into a company row, a product row and, if ``overall``, an "all" row.

    ``entity_type`` and ``entity_name`` identify the entity; the name may be null.
    """
    entities = ["'company', company", "'product', product", *["'all', 'all'"] * overall]
    stack_expr = (
        f"stack({len(entities)}, {', '.join(entities)}) AS (entity_type, entity_name)"
    )
    return df.selectExpr(stack_expr, *passthrough_cols)
