"""Connected components of documents, computed from edges or from groups of candidate matches.

Components are DataFrames of ``doc_id`` and ``root``, the smallest reachable id. Roots have no row of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import checkpoint_table
from holdfast.plans.lookup import LookupTable

# Takes a tile's rows and returns a function that tests which candidate rows match a given row.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Takes group members and prunes some that provably have no match within their group.
CandidateFilter = Callable[[DataFrame], DataFrame]

# With up to this many blocks outside its largest component, searching a group is cheaper than filtering it.
_FEW_STRAY_BLOCKS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges that point from a ``doc_id`` to a smaller ``root``.

    Each iteration applies pointer jumping to a document's minimum edge and rewires its other edges to connect
    their targets instead (Liu and Tarjan, 2019). Path lengths halve, so long chains converge in few iterations.
    """
    edges = checkpoint_table(edges.select("doc_id", "root").distinct())
    while True:
        min_roots = LookupTable(
            edges.groupBy("doc_id").agg(F.min("root").alias("least"))
        )
        joined = min_roots.added_to(edges, ["doc_id"], ["root"])
        joined = min_roots.added_to(
            joined, ["root"], ["doc_id"], doc_id="root", least="above"
        )
        is_min_edge = F.col("root") == F.col("least")
        next_root = F.coalesce("above", "root")
        if joined.filter(~is_min_edge | F.col("above").isNotNull()).isEmpty():
            return edges
        rewired = joined.select(
            F.when(is_min_edge, F.col("doc_id"))
            .otherwise(F.greatest("least", next_root))
            .alias("doc_id"),
            F.least("least", next_root).alias("root"),
        )
        edges = checkpoint_table(rewired.filter("doc_id != root").distinct())


def cluster_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter,
    block_weight: int,
) -> DataFrame:
    """Compute the connected components of all matches between members of the same group.

    ``members`` has ``group``, ``doc_id`` and ``weight``; ``payloads`` holds the matcher's input for each document.
    Pairs are never materialised: a task takes a *tile* of one or two blocks of about ``block_weight``, skips
    documents already known to be connected, and returns at most one edge per document.

    A large group is first searched block by block, with its first member added to every block. This resolves a
    group of duplicates in linear time. Only the *strays*, members outside the largest component, are then compared
    with the other blocks. A group with many strays is pruned by ``candidate_filter`` before that comparison.
    """
    group_stats = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.sum("weight").alias("total")
    )
    large_groups = LookupTable(group_stats.filter(F.col("total") > block_weight))
    members = large_groups.added_to(members, ["group"], ["doc_id"])
    components = connected_components(
        _find_edges(_build_diagonal_tiles(members, block_weight), payloads, matcher)
    )
    if not large_groups.count:
        return components
    candidates = members.filter(F.col("total").isNotNull()).join(
        components, "doc_id", "left"
    )
    candidates = _with_component_stats(
        candidates.withColumn("root", F.coalesce("root", "doc_id"))
    )
    needs_filter = F.col("stray_weight") > _FEW_STRAY_BLOCKS * block_weight
    if not candidates.filter(needs_filter).isEmpty():
        candidates = _with_component_stats(
            candidates.filter(~needs_filter).unionByName(
                candidate_filter(candidates.filter(needs_filter))
            )
        )
    return connected_components(
        components.unionByName(
            _find_edges(_stray_tiles(candidates, block_weight), payloads, matcher)
        )
    )


def _build_diagonal_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per block of two or more members, deduplicating identical blocks across groups."""
    blocked = members.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("total") / block_weight))
    )
    with_sizes = blocked.withColumn(
        "size", F.count("*").over(Window.partitionBy("group", "block"))
    )
    blocks = with_sizes.filter("size > 1 OR block IS NOT NULL").groupBy(
        "group", "block"
    )
    ids = F.array_sort(
        F.array_union(F.collect_set("doc_id"), F.collect_set("first"))
    ).alias("ids")
    tiles = (
        blocks.agg(ids)
        .select("ids")
        .distinct()
        .selectExpr("xxhash64(ids) AS tile", "explode(ids) AS doc_id")
    )
    return tiles.selectExpr("*", "doc_id AS root", "true AS asks", "true AS answers")


def _with_component_stats(members: DataFrame) -> DataFrame:
    """Add each group's ``largest`` component and the ``stray_weight`` outside it, dropping groups with no strays."""
    members = checkpoint_table(members.select("group", "doc_id", "weight", "root"))
    components = (
        members.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
    )
    stats = components.agg(
        F.expr("max((weight, root)) AS largest"),
        F.expr("sum(weight) - max(weight) AS stray_weight"),
    )
    return (
        LookupTable(stats)
        .added_to(members, ["group"], ["doc_id"])
        .filter("stray_weight > 0")
    )


def _stray_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each stray block with itself and every later block. Stray blocks are numbered first."""
    blocked = (
        members.withColumn("n_stray", F.ceil(F.col("stray_weight") / block_weight))
        .withColumn("n_settled", F.ceil(F.col("largest.weight") / block_weight))
        .withColumn("dice", F.xxhash64("doc_id"))
        .withColumn(
            "block",
            F.expr(
                "if(root = largest.root, n_stray + pmod(dice, n_settled), pmod(dice, n_stray))"
            ),
        )
    )
    partner_expr = "explode(sequence(0, if(block < n_stray, n_stray + n_settled, n_stray) - 1)) AS partner"
    return blocked.selectExpr("*", partner_expr).selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "doc_id",
        "root",
        "block <= partner AS asks",
        "block >= partner AS answers",
    )


def _find_edges(tiles: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("answers", "ascending"), ("asks", "descending"), ("doc_id", "ascending")]
        )
        is_match = matcher(tile)
        is_candidate = tile["answers"].to_numpy().copy()
        initial_roots = tile["root"].to_numpy()
        roots = initial_roots.copy()
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (roots != roots[row]))
            if len(candidates) and len(
                matches := candidates[is_match(row, candidates)]
            ):
                roots_to_merge = roots[np.append(matches, row)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        is_changed = roots != initial_roots
        return pa.table(
            {"doc_id": initial_roots[is_changed], "root": roots[is_changed]}
        )

    tile_payloads = payloads.join(broadcast_if_small(tiles), "doc_id")
    return tile_payloads.groupBy("tile").applyInArrow(
        find_spanning_edges, "doc_id long, root long"
    )
