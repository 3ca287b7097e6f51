"""An exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With all sets sorted by ascending document frequency, two sets that overlap in ``o`` shingles share
``m`` of them among the first ``size - o + m`` of each. A longer prefix costs more to probe but
requires more matches, and so leaves fewer candidates to verify. Each document uses the ``m`` with
the lowest estimated cost (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

1. Deduplicate identical sets, and prune those whose prefix shingles occur in no other set.
2. Sort each remaining set by document frequency and choose its prefix length.
3. Group sets that share a prefix shingle under the first set containing it, so that near
   duplicates land in a few groups rather than one per shingle.
4. Compare each group tile by tile: size filter, prefix filter, then full verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import linking
from lapsewatch.llm.arrays import Ragged, concat_ranges, iter_text_chunks
from lapsewatch.llm.frames import (
    array_sum,
    carried,
    prepare_join_side,
    evaluate_once,
    restore_columns,
    row_key,
    checkpoint_frame,
)
from lapsewatch.llm.linking import CandidatePairs
from lapsewatch.llm.shingles import count_shared_shingles, shingle_sets

MAX_MATCHES = 8

_BLOCK_SHINGLES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """The minimum Jaccard similarity for linking two documents, and the shingle size in words."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle must have a word"
            )


def cluster_by_jaccard(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = linking.BLOCK_NODES,
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Returns, for each input row, its id, ``n_shingles``, ``component_id`` (the minimum id in its
    component) and ``n_links`` (the number of other rows directly linked to it). Only the id and
    text columns are read. Nothing is sampled or capped; shingles are compared by 64-bit hash.

    Counting links among distinct near duplicates requires comparing all their pairs. Disabling
    ``count_links`` gives the same clusters and handles a dense cluster in roughly linear time.

    Null or blank texts have no shingles and are never linked. Repeated rows are treated as exact
    duplicates. A row with a null id is linked as usual, but never supplies the component id.
    """
    texts = _select_keyed_texts(docs, id_column, text_column)
    clusters = _cluster_texts(texts, config, count_links, block_nodes)
    count_columns = ["n_links"] if count_links else []
    return clusters.select(
        F.col("row.id").alias(id_column), "n_shingles", "component_id", *count_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each :func:`cluster_by_jaccard` cluster, unchanged.

    Rows with the same id and text are deduplicated.
    """
    clusters = _cluster_texts(
        _select_keyed_texts(docs, id_column, text_column), config, count_links=False
    )
    canonical_keys = clusters.where(
        F.col("row.id").eqNullSafe(F.col("component_id"))
    ).select("row")
    keyed = docs.select(row_key(id_column, text_column).alias("row"), carried(docs))
    return restore_columns(
        keyed.dropDuplicates(["row"]).join(
            canonical_keys.distinct(), "row", "left_semi"
        )
    )


def with_adaptive_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's required number of prefix ``matches``, dropping sets that cannot be linked.

    Expects ``n_shingles`` and the ascending document ``frequencies`` of each set's shared shingles.
    Shingles unique to a set sort first and can never match, so the added lengths count shared
    shingles only: ``one_match`` for the shortest prefix, ``prefix`` for the chosen one.

    The cost of probing a prefix is its number of postings. At most one in ``matches`` of those is
    a candidate, and verifying a candidate costs the set's size.
    """
    size = F.col("n_shingles")
    min_overlap = _ceil_fraction(threshold, size)

    def estimate_cost(matches: Column) -> Column:
        prefix_length = F.col("one_match") + matches - 1
        postings = array_sum(F.slice("frequencies", 1, prefix_length)) - prefix_length
        return F.struct(
            (postings * (1 + size / matches)).alias("cost"), matches.alias("matches")
        )

    match_counts = F.sequence(F.lit(1), F.least(min_overlap, F.lit(MAX_MATCHES)))
    return (
        sets.withColumn("one_match", F.size("frequencies") - min_overlap + 1)
        .where(F.col("one_match") > 0)
        .withColumn(
            "matches",
            evaluate_once(
                F.array_min(F.transform(match_counts, estimate_cost))["matches"]
            ),
        )
        .withColumn("prefix", F.col("one_match") + F.col("matches") - 1)
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(row_key(id_column, text_column), text_column).toDF("row", "text")


def _cluster_texts(
    texts: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
    block_nodes: int = linking.BLOCK_NODES,
) -> DataFrame:
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    shingle_words = config.shingle_words

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "n_shingles": sets.lengths,
                    "digest": sets.digests(),
                }
            )

    def link_tiles(tiled_members: DataFrame) -> DataFrame:
        tiles = tiled_members.groupBy(*linking.TILE_KEYS)
        return tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold), linking.TILE_LINKS_SCHEMA
        )

    row_type = texts.schema["row"].dataType.simpleString()
    fingerprints = checkpoint_frame(
        texts.mapInArrow(
            fingerprint_batches, f"row {row_type}, n_shingles long, digest binary"
        )
    )
    nodes = linking.collapse_exact_duplicates(fingerprints, "n_shingles")
    candidates = _find_candidate_nodes(
        texts, fingerprints, nodes, shingle_words, threshold
    )
    prefixed = with_adaptive_prefixes(
        _build_ordered_shingle_sets(texts, candidates, shingle_words), threshold
    )
    members = _assign_prefix_groups(
        checkpoint_frame(prefixed.drop("row", "frequencies")), threshold
    )
    load = F.greatest(F.lit(1 / block_nodes), F.col("n_shingles") / _BLOCK_SHINGLES)
    if count_links:
        links = link_tiles(linking.assign_tiles(members, load))
    else:
        links = linking.spanning_links(members, load, link_tiles)
    return linking.with_components(fingerprints, nodes, links)


def _find_candidate_nodes(
    texts: DataFrame,
    fingerprints: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the nodes that share enough shingles with the rest of the corpus to have a link.

    Counts are keyed by id when it is numeric, because adjacent ids compress well. Nodes with the
    same id then have their counts combined, which can only add candidates.
    """
    duplicates = prepare_join_side(
        fingerprints.select("row").distinct().join(nodes, "row", "left_anti")
    )
    owner = F.coalesce(F.col("row.id").try_cast("long"), F.xxhash64("row")).alias(
        "owner"
    )
    distinct_texts = texts.join(duplicates, "row", "left_anti").select(owner, "text")
    shared_counts = count_shared_shingles(
        distinct_texts, shingle_words, nodes.agg(F.sum("n_shingles")).first()[0] or 0
    )
    has_min_overlap = F.col("shared") >= _ceil_fraction(threshold, F.col("n_shingles"))
    candidates = (
        nodes.select("*", owner).join(shared_counts, "owner").where(has_min_overlap)
    )
    return prepare_join_side(candidates.select("row", "node", "n_shingles", "copies"))


def _build_ordered_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the ``shingles`` each candidate shares with another, by ascending ``frequencies``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch({"node": chunk["node"], "shingles": sets.to_arrow()})

    candidate_texts = texts.join(candidates, "row").select("node", "text")
    sets = checkpoint_frame(
        candidate_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")
    )
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = checkpoint_frame(
        postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias(
        "ordered"
    )
    ordered = (
        postings.join(frequencies.hint("merge"), "shingle")
        .groupBy("node")
        .agg(sorted_shingles)
    )
    shingle_lists = ordered.selectExpr(
        "node", "ordered.shingle shingles", "ordered.count frequencies"
    )
    return shingle_lists.join(candidates, "node")


def _assign_prefix_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``group`` it belongs to, with the set's ``earlier`` groups.

    In the smaller set of a linked pair, the first common shingle falls within an index prefix even
    shorter than ``one_match``. A shingle in no index prefix, as is usual for boilerplate, forms no
    group.
    """
    min_overlap_with_larger = _ceil_fraction(
        2 * threshold / (1 + threshold), F.col("n_shingles")
    )
    prefixes = sets.select(
        "node",
        (F.size("shingles") - min_overlap_with_larger).alias("front"),
        F.posexplode(F.slice("shingles", 1, F.col("one_match"))).alias(
            "place", "shingle"
        ),
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("group"),
        ((F.count("*") > 1) & F.bool_or(F.col("place") <= F.col("front"))).alias(
            "useful"
        ),
    )
    shingle_groups = checkpoint_frame(shingle_stats.where("useful").drop("useful"))
    by_node = prefixes.join(shingle_groups.hint("merge"), "shingle").groupBy("node")
    node_groups = checkpoint_frame(
        by_node.agg(F.sort_array(F.collect_set("group")).alias("groups"))
    )
    members = sets.join(node_groups, "node").select(
        "*", F.posexplode("groups").alias("rank", "group")
    )
    return members.withColumn("earlier", F.slice("groups", 1, F.col("rank"))).drop(
        "groups", "rank"
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Filter and verify a tile's pairs. Each pair is verified only in its first common group."""
    sizes = tile["n_shingles"].to_numpy()
    matches = tile["matches"].to_numpy()
    sets = Ragged.from_arrow(tile["shingles"])
    prefix_lengths = tile["prefix"].to_numpy()
    pairs = CandidatePairs(tile)
    count_overlaps = partial(_intersection_sizes, pairs)

    def meets_threshold(intersection: np.ndarray) -> np.ndarray:
        union = sizes[pairs.left] + sizes[pairs.right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    pairs.keep(meets_threshold(np.minimum(sizes[pairs.left], sizes[pairs.right])))
    pairs.keep(count_overlaps(Ragged.from_arrow(tile["earlier"])) == 0)
    prefixes = Ragged(
        sets.values[concat_ranges(sets.offsets[:-1], prefix_lengths)], prefix_lengths
    )
    pairs.keep(
        count_overlaps(prefixes)
        >= np.minimum(matches[pairs.left], matches[pairs.right])
    )
    pairs.keep(meets_threshold(count_overlaps(sets)))
    return pairs.as_links()


def _intersection_sizes(pairs: CandidatePairs, sets: Ragged) -> np.ndarray:
    """Compute each pair's intersection size using bitmaps of values that occur more than once."""
    row_indices = sets.rows()
    is_paired = pairs.involved()[row_indices]
    _, codes, counts = np.unique(
        sets.values[is_paired], return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    if not is_repeated.any():
        return np.zeros(len(pairs), np.int64)
    bits = (np.cumsum(is_repeated) - 1)[codes[is_repeated[codes]]].astype(np.uint64)
    bitmaps = np.zeros((len(sets), int(bits.max()) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (row_indices[is_paired][is_repeated[codes]], bits // 64),
        1 << bits % 64,
    )
    return pairs.measure(
        bitmaps, lambda a, b: np.bitwise_count(a & b).sum(axis=1, dtype=np.int64)
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    """Compute ``ceil(fraction * size)`` without floating-point error."""
    dividend = size * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", dividend, F.lit(fraction.denominator)).cast("int")
