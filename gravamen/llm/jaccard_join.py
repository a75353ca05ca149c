"""An exact similarity self-join in the metric space of Jaccard distance.

Documents with identical shingle sets are deduplicated into one *node*, and similar nodes are
*linked*. A prefix filter first prunes the nodes that are far from all others and assigns the rest
to initial regions (see :mod:`gravamen.llm.neighbourhoods`). Each region is then joined recursively
(Jacox and Samet, 2008):

- Pivots partition it into Voronoi cells. If x and y are within distance e and y's nearest pivot is
  p, the triangle inequality gives ``d(x, p) <= d(x, x's nearest pivot) + 2 e``. Replicating x to
  each earlier cell that passes this test therefore keeps every link inside a cell.
- Large regions are partitioned by one Spark job per level, and small ones within a task.
- A region that pivots can't partition is compared in tiles of bounded size.

A large cluster of near-duplicates is such a region. Its nodes that link to the pivot, directly or
through the pivot's sample, are *anchored*: they are known to be in the same connected component.
Unless link counts are requested, anchored nodes aren't compared with each other, so such a cluster
is processed in linear time.

Cells overlap, so each node records its ``earlier`` cells, and a pair is counted only in the first
cell it shares. Tasks return link counts and spanning trees rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.llm.arrays import as_numpy, build_list_array, lengths_to_offsets
from gravamen.llm.batches import iter_groups, apply_text_udf
from gravamen.llm.components import connected_components, local_connected_components
from gravamen.llm.neighbourhoods import assign_initial_regions
from gravamen.llm.shingles import (
    SetArray,
    intersection_and_union_sizes,
    intersection_sizes,
    shingle_sets,
)
from gravamen.operators.frames import union_all
from gravamen.operators.joins import lookup_join_stored
from gravamen.storage.scratch import Materializer, scratch_table, temporary_tables

_ROUNDING = 1e-9
# Partitioning must prune this fraction of a region's pairs, which also bounds the recursion depth.
_MIN_SAVING = 0.25
_MEMBER = ["region", "earlier", "node", "copies", "shingles"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and tuning parameters for the join.

    Two sets of ``shingle_size``-word shingles link if their Jaccard similarity is at least
    ``percent`` / 100.

    The other settings affect performance only. A block holds about ``block_nodes`` nodes or
    ``block_shingles`` shingles, whichever limit is reached first. Pivots are selected from a sample
    of about ``pivot_sample`` nodes, and recursion stops at cells of ``leaf_nodes`` nodes. The
    prefix filter emits at most ``max_bundles`` bundles per chunk of texts.
    """

    shingle_size: int = 5
    percent: int = 75
    block_nodes: int = 256
    block_shingles: int = 2**19
    pivot_sample: int = 32
    leaf_nodes: int = 1
    max_bundles: int = 128

    def __post_init__(self) -> None:
        if not (self.shingle_size > 0 and 0 < self.percent <= 100):
            raise ValueError(
                "the shingle size must be positive, and the percentage 1 to 100"
            )

    def links(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * union_size

    @property
    def window(self) -> float:
        """Twice the maximum Jaccard distance between linked sets."""
        return 2 * (1 - self.percent / 100) + _ROUNDING


def similarity_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return each row's integer key, ``n_shingles``, ``component_id`` and optionally ``n_links``.

    ``component_id`` is the smallest key in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it links to. Texts that are null or contain no words
    have no shingles or links. Long texts are not truncated. Duplicate rows link to each other, but
    rows that only share a key don't. Null keys sort last. Other columns are ignored, and empty
    input gives empty output.
    """
    grouped = _assign_similarity_groups(docs, key, text, settings, count_links)
    columns = [
        F.col("id").alias(key),
        "n_shingles",
        F.col("first.id").alias("component_id"),
    ]
    return grouped.select(*columns, *["n_links"] * count_links)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Keep one row per group from :func:`similarity_groups`, with all columns unchanged.

    The row with the smallest key is kept exactly once, even if it has exact duplicates. Rows
    without words are all kept. The lookup table holds only the keys of linked rows, so texts aren't
    shuffled as long as it is small enough to broadcast.
    """
    dedup_flags = (
        _assign_similarity_groups(docs, key, text, settings, count_links=False)
        .filter("n_links > 0")
        .groupBy("row_key", (F.col("row_key") == F.col("first.row_key")).alias("stays"))
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter("is_repeated OR NOT stays")
    )
    dedup_flags = scratch_table(dedup_flags, "duplicate-rows")
    rows = docs.select(F.struct("*").alias("row"), _row_key(key, text).alias("row_key"))
    flagged_rows = lookup_join_stored(rows, dedup_flags, "row_key", "left")
    deduplicated = flagged_rows.filter(F.isnull("stays"))
    if not dedup_flags.filter("stays").isEmpty():
        exact_duplicates = flagged_rows.filter("stays").groupBy("row_key")
        deduplicated = deduplicated.select("row").union(
            exact_duplicates.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return deduplicated.select("row.*")


def choose_pivots(sample: SetArray, settings: JoinSettings) -> list[int]:
    """Select pivots more than ``settings.window`` apart, or none if they prune too few pairs."""
    distances = _jaccard_distances(sample, sample)
    pivots = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, pivots] > settings.window).all():
            pivots.append(int(candidate))
    # Sets far from all pivots are assigned to the first cell, so put the most isolated pivot first.
    pivots.reverse()
    if len(pivots) < 2:
        return []
    sizes = voronoi_cells(distances[:, pivots], settings).sum(axis=0)
    # Pool the singleton cells to estimate the unsampled sets that are far from every pivot.
    sizes = np.append(sizes[sizes > 1], np.sum(sizes == 1))
    return (
        pivots if np.square(sizes).sum() <= (1 - _MIN_SAVING) * len(sample) ** 2 else []
    )


def voronoi_cells(distances: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """Return a mask assigning each set to its nearest cell and earlier cells within the window."""
    in_window = distances <= distances.min(axis=1, keepdims=True) + settings.window
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1)[:, None]
    )


def compute_adjacency_matrix(
    left: pa.Array, right: pa.Array, settings: JoinSettings
) -> np.ndarray:
    """Return a boolean matrix of the links between left and right sets.

    Partitions recursively by pivots while doing so prunes enough pairs. For a self-join, pass the
    same array object as both sides.
    """
    set_arrays = SetArray.of(left), SetArray.of(right)
    if min(len(left), len(right)) > settings.leaf_nodes:
        pivots, left_distances = _select_farthest_pivots(left, settings)
        right_distances = (
            left_distances
            if right is left
            else _jaccard_distances(set_arrays[1], SetArray.of(left.take(pivots)))
        )
        left_cells = voronoi_cells(left_distances, settings)
        right_cells = voronoi_cells(right_distances, settings)
        n_pairs = left_cells.sum(axis=0) @ right_cells.sum(axis=0)
        if n_pairs <= (1 - _MIN_SAVING) * len(left) * len(right):
            adjacency = np.zeros((len(left), len(right)), bool)
            for left_mask, right_mask in zip(left_cells.T, right_cells.T):
                left_sets = left.filter(left_mask)
                right_sets = left_sets if right is left else right.filter(right_mask)
                adjacency[np.ix_(left_mask, right_mask)] |= compute_adjacency_matrix(
                    left_sets, right_sets, settings
                )
            return adjacency
    return settings.links(*intersection_and_union_sizes(*set_arrays))


def _select_farthest_pivots(
    sets: pa.Array, settings: JoinSettings
) -> tuple[list[int], np.ndarray]:
    """Return mutually unlinked pivots, chosen farthest-first, and each set's distances to them."""
    members = SetArray.of(sets)
    pivots = [0]
    distances = _jaccard_distances(members, SetArray.of(sets[:1]))
    while (
        len(pivots) < settings.pivot_sample
        and distances.min(axis=1).max() > settings.window / 2
    ):
        pivots.append(int(distances.min(axis=1).argmax()))
        distances = np.hstack(
            [
                distances,
                _jaccard_distances(members, SetArray.of(sets.take(pivots[-1:]))),
            ]
        )
    return pivots, distances


def _assign_similarity_groups(
    docs: DataFrame, key: str, text: str, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return each row's id, row_key, n_shingles, n_links and component representative (``first``).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("id"),
        _row_key(key, text).alias("row_key"),
        F.col(text).alias("text"),
    )

    def fingerprint_texts(chunk: pa.Array):
        sets = shingle_sets(chunk, settings.shingle_size)
        return sets.fingerprints(), sets.sizes()

    rows = apply_text_udf(
        texts, "text", fingerprint_texts, "fingerprint binary, n_shingles long"
    )
    rows = scratch_table(rows.drop("text"), "shingle-sets")
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "row_key")
    with temporary_tables(docs.sparkSession, "jaccard-join") as store:
        distinct_sets = store(
            rows.filter("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        )
        prefix_filter_args = (
            settings.shingle_size,
            settings.percent,
            settings.max_bundles,
        )
        region_assignments = assign_initial_regions(
            texts.select("text"), distinct_sets, *prefix_filter_args
        )
        nodes = store(
            region_assignments.withColumn("node", F.monotonically_increasing_id())
        )
        members = _build_region_members(texts, nodes, settings, store)
        edges = store(_join_regions(members, settings, count_links, store))
        components = _compute_components(nodes, edges, store).toDF(
            "fingerprint", "reached", "links"
        )
        groups = distinct_sets.join(components, "fingerprint", "left").select(
            "fingerprint",
            F.coalesce("reached", "first").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        groups = scratch_table(groups.filter("n_links > 0"), "similarity-groups")
    singleton_defaults = {
        "first": F.coalesce("first", sort_key),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return lookup_join_stored(rows, groups, "fingerprint", "left").withColumns(
        singleton_defaults
    )


def _build_region_members(
    texts: DataFrame, nodes: DataFrame, settings: JoinSettings, store: Materializer
) -> DataFrame:
    """Return one row per node and initial region.

    Shingle sets are materialised only for these nodes, from one representative text each.
    """
    node_lookup = nodes.select("first.row_key", "node", "copies", "regions")
    node_texts = lookup_join_stored(
        texts.drop("id"), node_lookup, "row_key"
    ).dropDuplicates(["node"])

    def compute_shingles(chunk: pa.Array):
        return [shingle_sets(chunk, settings.shingle_size).column()]

    sets = store(
        apply_text_udf(
            node_texts, "text", compute_shingles, "shingles array<long>"
        ).drop("text")
    )
    initial_columns = {
        "earlier": F.array().cast("array<long>"),
        "anchors": F.array().cast("array<long>"),
        "parent_size": F.lit(None).cast("long"),
    }
    return _explode_regions(sets.withColumns(initial_columns))


def _explode_regions(rows: DataFrame) -> DataFrame:
    """Explode ``regions`` to one row per region, appending the preceding regions to ``earlier``."""
    exploded = rows.drop("region").select(
        "*", F.posexplode("regions").alias("place", "region")
    )
    earlier = F.concat("earlier", F.slice("regions", 1, F.col("place")))
    anchor = F.get("anchors", F.col("place")).alias("anchor")
    return exploded.withColumn("earlier", earlier).select(
        *_MEMBER, "parent_size", anchor
    )


def _join_regions(
    members: DataFrame, settings: JoinSettings, count_links: bool, store: Materializer
) -> DataFrame:
    """Self-join each region, returning (``node``, ``root``) edges and ``links`` to sum per node."""
    weight = F.greatest(
        F.size("shingles") / settings.block_shingles, F.lit(1 / settings.block_nodes)
    )
    is_unanchored = F.lit(count_links) | F.isnull("anchor")
    has_shrunk = F.col("size") ** 2 <= (1 - _MIN_SAVING) * F.col("parent_size") ** 2
    should_partition = (F.col("loose_blocks") > 1) & F.coalesce(has_shrunk, F.lit(True))
    # Within a region, blocks of unanchored nodes are numbered before blocks of anchored nodes.
    block = F.when(is_unanchored, F.pmod(F.xxhash64("node"), "loose_blocks")).otherwise(
        F.col("loose_blocks") + F.pmod(F.xxhash64("node"), "anchored_blocks")
    )
    leaf_members = []
    while True:
        region_sizes = store(
            members.groupBy("region", "parent_size")
            .agg(
                F.count("*").alias("size"),
                F.ceil(F.sum(weight * is_unanchored.cast("int"))).alias("loose_blocks"),
                F.ceil(F.sum(weight * (~is_unanchored).cast("int"))).alias(
                    "anchored_blocks"
                ),
            )
            .filter("size > 1")
            .withColumn("blocks", F.col("loose_blocks") + F.col("anchored_blocks"))
            .withColumn("is_open", should_partition)
            .drop("parent_size")
        )
        block_members = lookup_join_stored(members, region_sizes, "region").withColumn(
            "block", block
        )
        leaf_members.append(block_members.filter("NOT is_open"))
        if region_sizes.filter("is_open").isEmpty():
            break
        members = _cut_regions(block_members.filter("is_open"), settings, store)
    anchor_edges = (
        union_all(leaf_members)
        .filter(~is_unanchored)
        .select("node", "anchor", F.lit(1))
    )
    return _join_tiles(union_all(leaf_members), settings).union(anchor_edges)


def _cut_regions(
    members: DataFrame, settings: JoinSettings, store: Materializer
) -> DataFrame:
    """Partition members into Voronoi cells, using the same sample for every block of a region."""
    is_sampled = (
        F.pmod(F.xxhash64("node", "region"), F.col("size")) < settings.pivot_sample
    )
    samples = members.filter(is_sampled).select(
        F.col("region").alias("of_region"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("of_block"),
        F.col("node").alias("sampled_node"),
        F.col("shingles").alias("sampled_set"),
    )
    members = members.select(*_MEMBER, "block", F.col("size").alias("parent_size"))
    cell_assignments = store(
        members.groupBy("region", "block")
        .cogroup(samples.groupBy("of_region", "of_block"))
        .applyInArrow(
            lambda block, sample: _assign_cells(
                block, sample.sort_by("sampled_node"), settings
            ),
            f"{members.schema.toDDL()}, cells array<long>, anchors array<long>",
        )
    )
    regions = F.transform("cells", lambda cell: F.xxhash64("region", cell))
    return _explode_regions(cell_assignments.withColumn("regions", regions))


def _assign_cells(
    block: pa.Table, sample: pa.Table, settings: JoinSettings
) -> pa.Table:
    """Add each node's ``cells`` and ``anchors`` (each cell's pivot if connected, else null)."""
    cells = np.ones((len(block), 1), bool)
    anchors = pa.nulls(len(block), pa.int64())
    if len(sample):
        sample_sets = SetArray.of(sample["sampled_set"])
        sample_nodes = as_numpy(sample["sampled_node"])
        intersection_size, union_size = intersection_and_union_sizes(
            sample_sets, sample_sets
        )
        pivots = choose_pivots(sample_sets, settings) or [
            (intersection_size / union_size).sum(axis=1).argmax()
        ]
        components = local_connected_components(
            len(sample), *np.nonzero(settings.links(intersection_size, union_size))
        )

        intersection_size, union_size = intersection_and_union_sizes(
            SetArray.of(block["shingles"]), sample_sets
        )
        cells = voronoi_cells(
            1 - intersection_size[:, pivots] / union_size[:, pivots], settings
        )
        adjacency = settings.links(intersection_size, union_size) & (
            as_numpy(block["node"])[:, None] != sample_nodes
        )
        is_connected = adjacency @ (components[:, None] == components[pivots])
        anchors = pa.array(
            sample_nodes[pivots][np.nonzero(cells)[1]], mask=~is_connected[cells]
        )
    offsets = lengths_to_offsets(cells.sum(axis=1))
    with_cells = block.append_column(
        "cells", build_list_array(np.nonzero(cells)[1], offsets)
    )
    return with_cells.append_column("anchors", build_list_array(anchors, offsets))


def _join_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Join each unanchored block with every block in its region, one tile per block pair.

    Most regions are a single tile. Tile sizes vary, so range partitioning balances rows per task.
    """
    is_unanchored = F.col("block") < F.col("loose_blocks")
    n_paired_blocks = F.when(is_unanchored, F.col("blocks")).otherwise(
        F.col("loose_blocks")
    )
    tile = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.filter("loose_blocks > 0")
        .select(
            "*", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("other")
        )
        .select(
            tile.alias("tile"),
            F.sign(F.col("block") - F.col("other")).alias("side"),
            *_MEMBER,
        )
        .repartitionByRange(n_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, settings), "node long, root long, links long"
        )
    )


def _find_tile_edges(settings: JoinSettings, batches) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        side, nodes, copies = (
            as_numpy(tile[name]) for name in ("side", "node", "copies")
        )
        left_idx, right_idx = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        left_sets = tile["shingles"].take(left_idx)
        adjacency = compute_adjacency_matrix(
            left_sets,
            tile["shingles"].take(right_idx) if side.any() else left_sets,
            settings,
        )
        adjacency &= (
            intersection_sizes(
                *(
                    SetArray.of(tile["earlier"].take(idx))
                    for idx in (left_idx, right_idx)
                )
            )
            == 0
        )
        rows, columns = np.nonzero(adjacency if side.any() else np.triu(adjacency, 1))
        endpoints = left_idx[rows], right_idx[columns]
        link_counts = sum(
            np.bincount(src, copies[dst], len(tile))
            for src, dst in (endpoints, endpoints[::-1])
        )
        if link_counts.any():
            roots = nodes[local_connected_components(len(tile), *endpoints)]
            edges = {
                "node": nodes,
                "root": roots,
                "links": link_counts.astype(np.int64),
            }
            yield pa.record_batch(edges).filter(link_counts > 0)


def _compute_components(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Return each linked node's fingerprint, component representative and inter-node link count."""
    roots = connected_components(edges.select("node", "root"), store)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = store(
        nodes.join(link_counts, "node")
        .join(roots, "node", "left")
        .select(
            "fingerprint", "first", "links", F.coalesce("root", "node").alias("root")
        )
    )
    representatives = linked_nodes.groupBy("root").agg(F.min("first").alias("reached"))
    return lookup_join_stored(linked_nodes, store(representatives), "root").select(
        "fingerprint", "reached", "links"
    )


def _jaccard_distances(left: SetArray, right: SetArray) -> np.ndarray:
    intersection_size, union_size = intersection_and_union_sizes(left, right)
    return 1 - intersection_size / union_size


def _row_key(key: str, text: str) -> Column:
    """Return a 128-bit hash of key and text to distinguish rows with null or duplicate keys."""
    hash_input = F.concat_ws(
        ":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text)
    )
    return F.unhex(F.md5(hash_input))
