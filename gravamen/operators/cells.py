"""Pre-aggregate complaints by their labels, as the shared input to the dimensions and marts.

A *cell* aggregates all complaints with the same labels. A *member* is the natural key that is hashed
into a dimension key. Members can be grouped and counted directly, so only mart rows need hashing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gravamen.functions.keys import UNKNOWN_MEMBER
from gravamen.functions.sql import aliased_exprs

RISK_LABELS = ("company", "product", "sub_product", "issue", "sub_issue", "state")
# The label expressions that make up each risk key's member.
LABEL_COLUMNS_BY_KEY = {
    "company_key": ("company",),
    "product_key": ("product", "sub_product"),
    "issue_key": ("issue", "sub_issue"),
    "geography_key": (f"coalesce(state, '{UNKNOWN_MEMBER}')",),
}
RISK_KEYS = tuple(LABEL_COLUMNS_BY_KEY)
COUNT_AGGREGATES = {
    "complaint_count": "count(*)",
    "timely_responses": "sum(timely_response_flag)",
    "untimely_responses": "sum(untimely_response_flag)",
}


def member(key: str) -> str:
    """Return the SQL expression for a cell's member of ``key``; null when the key is null."""
    parent, *children = LABEL_COLUMNS_BY_KEY[key]
    return "lower({})".format(
        " || '|' || ".join([parent, *(f"nvl({child}, '')" for child in children)])
    )


def aggregate_complaint_cells(
    enriched: DataFrame, *extra_labels: str, **aggregates: str
) -> DataFrame:
    """Compute ``COUNT_AGGREGATES`` and any extra ``aggregates`` for each combination of labels."""
    return enriched.groupBy(*RISK_LABELS, *extra_labels).agg(
        *aliased_exprs(**COUNT_AGGREGATES, **aggregates)
    )


def member_facets(cells_df: DataFrame, key: str) -> DataFrame:
    """For each ``member`` of ``key``, return one row per label variant and per co-occurring member.

    ``facet`` is the index in ``RISK_KEYS`` of the key that ``label`` and ``sub_label`` belong to.
    Only the label variant rows carry the ``COUNT_AGGREGATES``, so each complaint is counted once.
    Rows are also partitioned by label, which avoids skew when a member has many rows.
    """

    def build_facet_exprs(facet_key: str) -> list[str]:
        if facet_key == key:
            return [
                *(*LABEL_COLUMNS_BY_KEY[key], "string(NULL)")[:2],
                *COUNT_AGGREGATES,
            ]
        return [member(facet_key), "string(NULL)", *["0L"] * len(COUNT_AGGREGATES)]

    stack_args = ", ".join(
        ", ".join([str(index), *build_facet_exprs(risk_key)])
        for index, risk_key in enumerate(RISK_KEYS)
    )
    columns = f"facet, label, sub_label, {', '.join(COUNT_AGGREGATES)}"
    return (
        cells_df.filter(f"{LABEL_COLUMNS_BY_KEY[key][0]} IS NOT NULL")
        .selectExpr("*", f"{member(key)} AS member")
        .selectExpr("member", f"stack({len(RISK_KEYS)}, {stack_args}) AS ({columns})")
        .groupBy("member", "facet", "label", "sub_label")
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in COUNT_AGGREGATES}))
    )


def warehouse_cells(enriched: DataFrame) -> DataFrame:
    """Aggregate complaints at a grain fine enough for all six dimensions and five marts."""
    date_aggregates = {
        "first_day": "min(received_date)",
        "last_day": "max(received_date)",
    }
    return aggregate_complaint_cells(
        enriched, "submitted_via", "received_month", **date_aggregates
    )


def ensure_cells(rows: DataFrame, extra_group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate fact rows by their risk keys and ``extra_group_cols``; return cells unchanged."""
    if set(COUNT_AGGREGATES) <= set(rows.columns):
        return rows
    return rows.groupBy(*dict.fromkeys([*RISK_KEYS, *extra_group_cols])).agg(
        *aliased_exprs(**COUNT_AGGREGATES)
    )


def received_dates(cells_df: DataFrame) -> DataFrame:
    """Return the first and last ``received_date`` of each cell from :func:`warehouse_cells`."""
    return cells_df.selectExpr("explode(array(first_day, last_day)) AS received_date")
