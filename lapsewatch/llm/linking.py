"""Shared similarity-join logic that turns candidate groups into near-duplicate clusters.

Exact duplicates are first collapsed into one weighted *node*. Each group of candidate nodes is
partitioned into blocks of bounded size, and each pair of blocks is a *tile* that one task compares
in memory. Instead of emitting pairs, a tile returns one row per linked node: its link count, and
one edge to the root of its connected component within the tile.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.frames import index_array, prepare_join_side, checkpoint_frame

BLOCK_NODES = 512
TILE_KEYS = ("group", "low_block", "high_block")
TILE_LINKS_SCHEMA = "node long, root long, links long"

_CELLS_PER_BATCH = 1 << 18


def collapse_exact_duplicates(
    fingerprints: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one node per non-null ``digest``, with its first ``row`` and number of ``copies``.

    ``extra_columns`` names additional columns to keep, which must be equal across duplicates.
    """
    by_digest = fingerprints.where(F.isnotnull("digest")).groupBy(
        "digest", *extra_columns
    )
    nodes = by_digest.agg(
        F.min("row").alias("row"),
        F.min("row.id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    return checkpoint_frame(nodes.withColumn("node", F.monotonically_increasing_id()))


def assign_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Replicate each ``node`` of a ``group`` to all of its tiles, dropping singleton groups.

    ``load`` is the fraction of a block's capacity that a node uses.
    """
    return _replicate_to_tiles(
        members, load, is_done=F.lit(False), leading=F.col("open_blocks")
    )


def spanning_links(
    members: DataFrame, load: Column, link_tiles: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a subset of the links that yields the same connected components.

    The number of tiles is quadratic in group size, so each group is first compared only with its
    first block, which connects a dense cluster of near duplicates in linear time. A second pass
    compares only the nodes outside the group's largest component with all others.
    """
    initial_links = checkpoint_frame(
        link_tiles(
            _replicate_to_tiles(members, load, is_done=F.lit(False), leading=F.lit(1))
        )
    )
    group_sizes = members.groupBy("group").agg(_block_count(load).alias("blocks"))
    large_groups = prepare_join_side(
        group_sizes.where(F.col("blocks") > 1).select("group")
    )
    if large_groups.isEmpty():
        return initial_links
    components = connected_components(initial_links.select("node", "root"))
    labelled_members = checkpoint_frame(
        members.join(large_groups, "group").join(components, "node", "left")
    )
    component_sizes = labelled_members.groupBy("group", "component").agg(
        F.count("component").alias("nodes")
    )
    largest_components = prepare_join_side(
        component_sizes.groupBy("group").agg(
            F.max_by("component", "nodes").alias("main")
        )
    )
    is_done = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    remaining_tiles = _replicate_to_tiles(
        labelled_members.join(largest_components, "group"),
        load,
        is_done,
        leading=F.col("open_blocks"),
    )
    return initial_links.union(link_tiles(remaining_tiles))


class CandidatePairs:
    """A tile's remaining candidate pairs, stored as two parallel arrays of row indices."""

    def __init__(self, tile: pa.Table):
        self._tile = tile
        low_block = tile["low_block"][0].as_py()
        high_block = tile["high_block"][0].as_py()
        if low_block == high_block:
            self.left, self.right = np.triu_indices(len(tile), 1)
        else:
            block = tile["block"].to_numpy()
            low_rows = np.flatnonzero(block == low_block)
            high_rows = np.flatnonzero(block == high_block)
            self.left = np.repeat(low_rows, len(high_rows))
            self.right = np.tile(high_rows, len(low_rows))

    def __len__(self) -> int:
        return len(self.left)

    def keep(self, mask: np.ndarray) -> None:
        """Filter the pairs in place by a boolean mask."""
        self.left, self.right = self.left[mask], self.right[mask]

    def measure(
        self,
        matrix: np.ndarray,
        compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Apply ``compare`` to each pair's matrix rows, in batches with a bounded cell count."""
        batch_size = max(_CELLS_PER_BATCH // max(matrix.shape[1], 1), 1)
        slices = (
            slice(start, start + batch_size)
            for start in range(0, len(self) + 1, batch_size)
        )
        return np.concatenate(
            [compare(matrix[self.left[s]], matrix[self.right[s]]) for s in slices]
        )

    def involved(self) -> np.ndarray:
        """Return a mask of the tile's rows that appear in at least one pair."""
        mask = np.zeros(len(self._tile), bool)
        mask[self.left] = mask[self.right] = True
        return mask

    def as_links(self) -> pa.Table:
        """Treat the pairs as links and aggregate them by node into ``TILE_LINKS_SCHEMA``."""
        nodes = self._tile["node"].to_numpy()
        copies = self._tile["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, self.left, copies[self.right])
        np.add.at(link_counts, self.right, copies[self.left])
        sorted_nodes, rank = np.unique(nodes, return_inverse=True)
        roots = sorted_nodes[
            _find_component_roots(len(nodes), rank[self.left], rank[self.right])
        ][rank]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def with_components(
    fingerprints: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add each row's degree as ``n_links`` and its component's minimum id as ``component_id``.

    Exact duplicates are linked to each other. Rows with a null digest have no links.
    """
    tile_links = checkpoint_frame(tile_links)
    components = connected_components(tile_links.select("node", "root"))
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.join(components, "node")
    min_ids = checkpoint_frame(
        members.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    )
    linked_nodes = components.join(min_ids, "component").join(degrees, "node")
    clusters = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("lowest_id", "first_id").alias("component_id"),
    )
    return fingerprints.join(clusters, "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "row.id"),
        }
    )


def _block_count(load: Column) -> Column:
    return F.least(F.ceil(F.sum(load)), F.count(load)).cast("int")


def _replicate_to_tiles(
    members: DataFrame, load: Column, is_done: Column, leading: Column
) -> DataFrame:
    """Replicate nodes to the tiles that include one of the first ``leading`` blocks.

    Nodes marked ``is_done`` are assigned to the trailing blocks.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("nodes"),
        _block_count(F.when(~is_done, load)).alias("open_blocks"),
        _block_count(F.when(is_done, load)).alias("done_blocks"),
    )
    open_blocks = F.col("open_blocks")
    done_blocks = F.col("done_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_done, open_blocks + F.pmod(node_hash, done_blocks))
    n_tiles = F.when(F.col("block") < leading, open_blocks + done_blocks).otherwise(
        leading
    )
    tile_coords = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return (
        members.join(
            prepare_join_side(group_sizes.where(F.col("nodes") > 1).drop("nodes")),
            "group",
        )
        .withColumn(
            "block", block.otherwise(F.pmod(node_hash, open_blocks)).cast("int")
        )
        .withColumn("other", F.explode(index_array(n_tiles)))
        .withColumns(tile_coords)
        .select(*members.columns, "block", *tile_coords)
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
