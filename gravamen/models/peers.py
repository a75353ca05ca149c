"""Cluster companies into peer groups by the product and issue distribution of their complaints.

A *profile* is the share of complaints in each product and each issue. Companies are clustered by
k-means on their profiles, weighted by complaint count, so a group's centre is the profile of its
combined complaints. Centres are computed from integer sums, so results are exactly reproducible.
"""

from __future__ import annotations

import logging
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.models.matrix import SparseRows, TermMatrix
from gravamen.operators.joins import lookup_join_stored
from gravamen.operators.ranking import number_rows
from gravamen.storage.scratch import checkpoint

log = logging.getLogger(__name__)


def assign_peer_groups(
    complaints_df: DataFrame, num_groups: int = 10, max_passes: int = 50
) -> DataFrame:
    """Return each ``company_key`` with its zero-based ``peer_group`` and ``distance`` to the centre.

    ``complaints_df`` holds enriched complaints with their dimension keys. Identical profiles share a
    group and no group is empty, so there are fewer than ``num_groups`` only if there are too few
    distinct profiles. Groups are initialized by each company's main product, and later passes never
    worsen the fit. Each pass returns one sum per group and product or issue, regardless of the
    number of companies.
    """
    profiles_df, num_features = _build_company_profiles(
        complaints_df.filter("company_key IS NOT NULL")
    )
    if not num_features:
        return profiles_df.selectExpr(
            "company_key", "0 AS peer_group", "0D AS distance"
        )
    centres = _normalize_counts(
        _sum_by_main_product(profiles_df, num_groups, num_features)
    )
    with TermMatrix(profiles_df, num_features) as matrix:
        for num_passes in count(1):
            new_centres = _normalize_counts(
                matrix.sum(partial(_sum_by_nearest_centre, centres)).reshape(
                    centres.shape
                )
            )
            has_all_groups = len(new_centres) == num_groups
            if (
                not has_all_groups
                and (outlier := _find_highest_cost_profile(profiles_df, new_centres))
                is not None
            ):
                new_centres = np.vstack([new_centres, outlier])
            elif np.array_equal(new_centres, centres) or (
                has_all_groups and num_passes >= max_passes
            ):
                break
            centres = new_centres
    log.info("Found %d peer groups in %d passes", len(new_centres), num_passes)
    return profiles_df.select("*", _assign_nearest_group(centres, new_centres)).select(
        "company_key", "placed.*"
    )


def _build_company_profiles(complaints_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a sparse vector of product and issue counts per company, and the number of features."""
    group_cols = (
        "company_key",
        "product_key",
        "issue_key",
        F.lower("product").alias("product"),
    )
    cells_df = checkpoint(complaints_df.groupBy(*group_cols).count())
    features_sql = (
        "concat_ws(' ', 'product', product_key), concat_ws(' ', 'issue', issue_key)"
    )
    exploded_df = cells_df.selectExpr(
        "company_key", f"explode(array({features_sql})) AS value", "count"
    )
    feature_index_df = checkpoint(
        number_rows(exploded_df.select("value").distinct(), ["value"], "number")
    )
    counts_df = exploded_df.groupBy("company_key", "value").agg(
        *aliased_exprs(weight="double(sum(count))")
    )
    vectors_df = (
        lookup_join_stored(counts_df, feature_index_df, "value")
        .groupBy("company_key")
        .agg(
            *aliased_exprs(
                entries="sort_array(collect_list(struct(int(number - 1) AS term, weight)))"
            )
        )
        .selectExpr(
            "company_key", "entries.term AS term_indices", "entries.weight AS weights"
        )
    )
    main_product_expr = "min_by(product, struct(-count, product IS NULL, product))"
    products_df = cells_df.groupBy("company_key", "product").agg(
        *aliased_exprs(count="sum(count)")
    )
    main_products_df = products_df.groupBy("company_key").agg(
        *aliased_exprs(main_product=main_product_expr, size="sum(count)")
    )
    return (
        checkpoint(vectors_df.join(main_products_df, "company_key")),
        feature_index_df.count(),
    )


def _sum_by_main_product(
    profiles_df: DataFrame, num_groups: int, num_features: int
) -> np.ndarray:
    """Sum feature counts for each of the largest main products, with the rest in the last group."""
    sizes_df = profiles_df.groupBy("main_product").agg(*aliased_exprs(size="sum(size)"))
    top_products = sizes_df.orderBy(
        F.desc("size"), F.asc_nulls_last("main_product")
    ).take(num_groups - 1)
    group_cases = (
        F.when(F.col("main_product").eqNullSafe(row[0]), i)
        for i, row in enumerate(top_products)
    )
    group_col = F.coalesce(*group_cases, F.lit(num_groups - 1)).alias("group")
    entries_df = profiles_df.select(
        group_col, F.inline(F.arrays_zip("term_indices", "weights"))
    )
    group_counts = np.zeros((num_groups, num_features))
    for group_id, feature_index, total in (
        entries_df.groupBy("group", "term_indices").sum("weights").collect()
    ):
        group_counts[group_id, feature_index] = total
    return group_counts


def _find_highest_cost_profile(
    profiles_df: DataFrame, centres: np.ndarray
) -> np.ndarray | None:
    """Return the profile with the largest weighted squared distance, or None if all distances are 0."""
    candidates_df = profiles_df.select(
        "*", _assign_nearest_group(centres, centres)
    ).filter("placed.distance > 0")
    cost = F.expr("size * placed.distance * placed.distance")
    if outlier := candidates_df.orderBy(cost.desc(), "company_key").first():
        return _normalize_counts(
            np.bincount(outlier.term_indices, outlier.weights, centres.shape[1])[None]
        )
    return None


def _assign_nearest_group(centres: np.ndarray, new_centres: np.ndarray) -> Column:
    """Return the nearest group in ``centres`` and the distance to its centre in ``new_centres``."""

    def assign_group(term_indices, weights):
        rows = SparseRows(term_indices, weights)
        nearest = _squared_distances(rows, centres).argmin(axis=0).astype(np.int32)
        distances = np.sqrt(
            _squared_distances(rows, new_centres)[nearest, np.arange(rows.count)]
        )
        return pa.StructArray.from_arrays(
            [nearest, distances], ["peer_group", "distance"]
        )

    assign_group_udf = F.arrow_udf(assign_group, "peer_group int, distance double")
    return assign_group_udf("term_indices", "weights").alias("placed")


def _sum_by_nearest_centre(centres: np.ndarray, rows: SparseRows) -> np.ndarray:
    nearest = _squared_distances(rows, centres).argmin(axis=0)
    return rows.combine(
        np.arange(len(centres))[:, None] == nearest, centres.shape[1]
    ).ravel()


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to profiles, dropping empty groups.

    Totals are halved because each complaint is counted under both a product and an issue.
    """
    counts = counts[counts.any(axis=1)]
    return counts / (counts.sum(axis=1, keepdims=True) / 2)


def _squared_distances(rows: SparseRows, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each centre to each row's profile; exactly 0 when equal."""

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.rows, values, rows.count)

    shares = rows.values / (sum_by_row(rows.values) / 2)[rows.rows]
    squared_distances = []
    for centre in centres:
        centre_values = centre[rows.columns]
        has_missing_features = sum_by_row(centre_values > 0) < np.count_nonzero(centre)
        missing_squared_norm = np.maximum(
            centre @ centre - sum_by_row(centre_values**2), 0
        )
        squared_distances.append(
            sum_by_row((shares - centre_values) ** 2)
            + has_missing_features * missing_squared_norm
        )
    return np.array(squared_distances)
