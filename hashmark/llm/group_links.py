"""Find which members of a group are connected, without enumerating all pairs or loading the group into one task.

Members that are already connected need not be compared, so two linear passes first find each group's main cluster:

1. Compare every member with the group's leader. Members that do not match are *outliers* (the `stray` column).
2. Compare every member with one block of outliers, which is a random sample of them. This connects a dense group
   even if its leader is atypical, and completes every group whose outliers fit in one block.
3. Compare each member still outside the main cluster with all others. A skewed group with many such members, such as
   pages from one template or a long chain of edits, is first split repeatedly for as long as that halves the work.

Each task processes a *tile* of two bounded-size blocks, and returns at most one edge per member.
"""

import itertools
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import to_object_array
from hashmark.llm.components import local_connected_components
from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import materialize

MAX_BLOCK_MEMBERS = 256
BLOCK_BYTES = 4 << 20
# A group with more outlier blocks than this is considered skewed and is a candidate for splitting.
SKEW_THRESHOLD_BLOCKS = 8
_OUTLIER_BLOCKS_SQL = f"ceil(sum(if(stray, load, 0)) / {BLOCK_BYTES})"
_TILE_RESULT_SCHEMA = "leader long, id long, load long, stray boolean, block long, root long, reached boolean"


class MatchCriterion(Protocol):
    """Decides whether two members match, based on their binary payloads."""

    def holds(self, left: bytes, right: bytes) -> bool: ...

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray: ...


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    criterion: MatchCriterion,
    block_members: int = MAX_BLOCK_MEMBERS,
    split_fn: Callable[[DataFrame, int], DataFrame] | None = None,
    skew_threshold_blocks: int = SKEW_THRESHOLD_BLOCKS,
) -> DataFrame:
    """Return edges (`id`, `root`) with the same connected components as all matching pairs within each group.

    `members` must be materialized and assigns each `id` to the group of a `leader`. `payloads` has `id` and
    `payload`. If the payloads are bucketed by id, they are shuffled only for the join with the leaders, whose hot
    keys Spark must be able to split.

    `split_fn` takes the members and the iteration number, and assigns each member to any number of `part`s of its
    group. An outlier and any member it matches must share a part in which one of the two is flagged as `stray`.
    """

    @F.arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(criterion.holds, to_object_array(left), to_object_array(right)),
            pa.bool_(),
        )

    def cluster_tiles(df: DataFrame, sample_only: bool) -> DataFrame:
        def cluster(tile: pa.Table) -> pa.Table:
            return _cluster_tile(tile.sort_by("id"), criterion, sample_only)

        tiles = _assign_tiles(df, sample_only).join(payloads, "id")
        return tiles.groupBy("leader", "left", "right").applyInArrow(
            cluster, _TILE_RESULT_SCHEMA
        )

    leaders = payloads.join(
        members.selectExpr("leader AS id").distinct(), "id", "left_semi"
    )
    pairs = null_safe_join(
        members.join(payloads, "id"),
        leaders.toDF("leader", "leader_payload"),
        ["leader"],
    )
    load_bytes = (
        F.greatest(F.octet_length("payload"), F.lit(BLOCK_BYTES // block_members))
        .cast("long")
        .alias("load")
    )
    is_outlier = (~is_match("leader_payload", "payload")).alias("stray")
    flagged_members = materialize(
        pairs.select("leader", "id", load_bytes, is_outlier), "tried"
    )

    tile_results = sample_results = materialize(
        cluster_tiles(flagged_members, sample_only=True), "sampled"
    )
    if not sample_results.filter("block > 0 AND stray").isEmpty():
        remaining = _flag_outliers(sample_results.filter("block > 0"))
        remaining = (
            _split_skewed_groups(remaining, split_fn, skew_threshold_blocks)
            if split_fn
            else remaining
        )
        tile_results = sample_results.unionByName(
            cluster_tiles(remaining, sample_only=False)
        )
    leader_edges = flagged_members.filter("NOT stray").selectExpr(
        "id", "leader AS root"
    )
    return leader_edges.unionByName(
        tile_results.filter("id != root").select("id", "root")
    )


def _assign_tiles(members: DataFrame, sample_only: bool) -> DataFrame:
    """Assign each member a `block` and emit one row per tile (`left`, `right`) it is in. Outlier blocks come first."""
    group_stats = members.groupBy("leader").agg(
        F.expr(f"{_OUTLIER_BLOCKS_SQL} AS stray_blocks"),
        F.expr(f"ceil(sum(if(stray, 0, load)) / {BLOCK_BYTES}) AS other_blocks"),
        F.expr("count(*) AS n_members"),
    )
    block_sql = "if(stray, pmod(xxhash64(id), stray_blocks), stray_blocks + pmod(xxhash64(id), greatest(other_blocks, 1)))"
    n_left_sql = "1" if sample_only else "stray_blocks"
    partner_blocks_sql = f"sequence(0, if(block < {n_left_sql}, stray_blocks + other_blocks, {n_left_sql}) - 1)"
    return (
        null_safe_join(
            members,
            group_stats.filter("stray_blocks > 0 AND n_members > 1"),
            ["leader"],
        )
        .withColumn("block", F.expr(block_sql))
        .selectExpr(
            *members.columns, "block", f"explode({partner_blocks_sql}) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS left",
            "greatest(block, partner) AS right",
        )
    )


def _cluster_tile(
    tile: pa.Table, criterion: MatchCriterion, compare_within_left: bool
) -> pa.Table:
    """Return each member's `root` in the tile, with `reached` set if it connects to the left block's largest cluster."""
    blocks = tile["block"].to_numpy()
    payloads = to_object_array(tile["payload"])
    in_left, in_right = (blocks == tile[side][0].as_py() for side in ("left", "right"))
    left = np.flatnonzero(in_left)
    right = np.flatnonzero(in_right | compare_within_left)
    roots = np.arange(len(tile))
    reached = np.zeros(len(tile), dtype=bool)
    if len(left) and len(right):
        rows, columns = np.nonzero(criterion.matrix(payloads[left], payloads[right]))
        src, dst = left[rows], right[columns]
        roots = local_connected_components(len(tile), src, dst)
        left_roots = local_connected_components(
            len(tile), src[in_left[dst]], dst[in_left[dst]]
        )
        reached = roots == roots[np.bincount(left_roots[left]).argmax()]
    passthrough_columns = {
        name: tile[name] for name in ("leader", "id", "load", "stray", "block")
    }
    return pa.table(
        {**passthrough_columns, "root": tile["id"].take(roots), "reached": reached}
    )


def _flag_outliers(members: DataFrame) -> DataFrame:
    """Recompute `stray` to flag the members outside their group's main cluster.

    The main cluster is the union of the leader's and the sample's clusters if they overlap, otherwise the larger one.
    """
    group_stats = members.groupBy("leader").agg(
        F.expr("bool_or(reached AND NOT stray) AS touch"),
        F.expr("count_if(reached) > count_if(NOT stray) AS sample_wins"),
    )
    is_outlier_sql = "CASE WHEN touch THEN stray AND NOT reached WHEN sample_wins THEN NOT reached ELSE stray END AS stray"
    return null_safe_join(members, group_stats, ["leader"]).selectExpr(
        "leader", "id", "load", is_outlier_sql
    )


def _split_skewed_groups(
    members: DataFrame,
    split_fn: Callable[[DataFrame, int], DataFrame],
    skew_threshold_blocks: int,
) -> DataFrame:
    """Repeatedly replace each skewed group with its subgroups, as long as that at least halves the estimated work."""
    members = materialize(members, "members")
    finalized = members.limit(0)
    for iteration in itertools.count(1):
        skewed_groups = _estimate_workloads(members, "leader").filter(
            F.col("stray_blocks") > skew_threshold_blocks
        )
        if skewed_groups.isEmpty():
            return finalized.unionByName(members)
        subgroups = materialize(
            split_fn(
                null_safe_join(members, skewed_groups, ["leader"], "left_semi"),
                iteration,
            ),
            "parts",
        )
        work_after_split = (
            _estimate_workloads(subgroups, "leader", "part")
            .groupBy("leader")
            .agg(F.sum("work").alias("work_in_parts"))
        )
        groups_to_split = null_safe_join(
            skewed_groups, work_after_split, ["leader"], "left"
        ).filter("2 * coalesce(work_in_parts, 0) <= work")
        groups_to_split = materialize(groups_to_split.select("leader"), "eased")
        finalized = finalized.unionByName(
            null_safe_join(members, groups_to_split, ["leader"], "left_anti")
        )
        # From here on `leader` is only a grouping key. A hash collision adds comparisons but loses no edges.
        rekeyed = null_safe_join(
            subgroups, groups_to_split, ["leader"], "left_semi"
        ).withColumn("leader", F.xxhash64("leader", "part"))
        members = materialize(rekeyed.select(*members.columns), "members")


def _estimate_workloads(members: DataFrame, *keys: str) -> DataFrame:
    """Return each group's `stray_blocks` and `work`, the bytes needed to send every member to each of those blocks."""
    work = F.expr(f"{_OUTLIER_BLOCKS_SQL} * double(sum(load)) AS work")
    return members.groupBy(*keys).agg(
        F.expr(f"{_OUTLIER_BLOCKS_SQL} AS stray_blocks"), work
    )
