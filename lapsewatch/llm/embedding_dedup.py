"""Find near-duplicate embeddings with learned binary codes and verify them by cosine similarity.

The Hamming tables index every vector by its binary code only. Full vectors are joined back just
for the tiles in which they belong to a candidate pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import linking
from lapsewatch.llm.arrays import Ragged
from lapsewatch.llm.binary_codes import HammingIndex, l2_normalize_rows
from lapsewatch.llm.frames import prepare_join_side, row_key, checkpoint_frame
from lapsewatch.llm.linking import CandidatePairs

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.99
SAMPLE_ROWS = 8192

# Key length grows with a label's row count, so a bucket holds up to this many unrelated vectors.
_BUCKET_ROWS = 256
_MIN_KEY_BITS = 4


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_nodes: int = linking.BLOCK_NODES,
) -> DataFrame:
    """Cluster vectors by linking same-label pairs with cosine similarity of at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the lowest id in its connected component) and ``kept`` (whether its
    id equals ``component_id``). Only the id, vector and label columns are read. If ``label_column``
    is None, vectors are compared regardless of label.

    Similarity is computed in double precision, and no pair below the threshold is linked. The codes
    are learned from at most ``sample_rows`` vectors, and are sized to reach the target ``recall``
    for pairs exactly at the threshold.

    A vector is never linked if it or its label is null, if it is empty or all zeros, or if it has a
    null or non-finite element. Vectors of different dimensions are not compared. Repeated rows are
    treated as duplicates. A row with a null id is linked normally but never sets ``component_id``.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("the threshold and the recall must lie in (0, 1]")
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column)
    keyed_df = embeddings.select(
        row_key(id_column, F.struct(label.isNull(), label, vector)).alias("row"),
        F.struct(label.alias("label"), F.size(vector).alias("length")).alias("scope"),
        vector.alias("vector"),
        F.coalesce(label.isNotNull() & _is_finite_nonzero(vector), F.lit(False)).alias(
            "usable"
        ),
    )
    valid_df = keyed_df.where("usable").drop("usable")
    index = _fit_index(valid_df, threshold, recall, sample_rows, seed)
    invalid_df = keyed_df.where(~F.col("usable")).select("row")
    all_rows = checkpoint_frame(
        _encode(valid_df, index).unionByName(invalid_df, allowMissingColumns=True)
    )
    nodes = linking.collapse_exact_duplicates(all_rows, "scope", "code")

    @F.arrow_udf("array<long>")
    def compute_band_keys(codes: pa.Array) -> pa.Array:
        return _to_list_array(index.keys(_to_matrix(codes).view(np.uint64)))

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(_find_candidate_pairs(tile, index).involved())

    def verify_candidates(tile: pa.Table) -> pa.Table:
        pairs = _find_candidate_pairs(tile, index)
        unit_vectors = l2_normalize_rows(_to_matrix(tile["vector"]).astype(np.float64))
        pairs.keep(pairs.measure(unit_vectors, np.vecdot) >= threshold)
        return pairs.as_links()

    index_entries = nodes.select(
        "*", F.posexplode(compute_band_keys("code")).alias("table", "key")
    )
    bucket_members = index_entries.select(
        "node", "code", F.struct("scope", "table", "key").alias("group")
    )
    tiled_df = linking.assign_tiles(bucket_members, F.lit(1 / block_nodes))
    candidates = checkpoint_frame(
        tiled_df.groupBy(*linking.TILE_KEYS).applyInArrow(
            filter_candidates, tiled_df.schema
        )
    )
    candidate_nodes = prepare_join_side(
        nodes.join(candidates, "node", "left_semi").select("row", "node", "copies")
    )
    candidate_vectors = (
        valid_df.join(candidate_nodes, "row")
        .select("node", "copies", "vector")
        .distinct()
    )
    tiles = candidates.join(candidate_vectors, "node").groupBy(*linking.TILE_KEYS)
    clustered_df = linking.with_components(
        all_rows,
        nodes,
        tiles.applyInArrow(verify_candidates, linking.TILE_LINKS_SCHEMA),
    )
    is_representative = F.col("row.id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered_df.select(
        F.col("row.id").alias(id_column), "n_links", "component_id", is_representative
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _fit_index(
    vectors: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> HammingIndex:
    """Fit the index on a sample. The largest scope sets the vector dimension and key length."""
    largest_group = (
        vectors.groupBy("scope").count().orderBy(F.desc("count"), "scope").first()
    )
    if largest_group is None:
        return HammingIndex.fit(np.ones((1, 1)), threshold, recall, 0, seed)
    same_dim_df = vectors.where(F.col("scope.length") == largest_group.scope.length)
    sample_table = (
        same_dim_df.orderBy(F.xxhash64("row", F.lit(seed))).limit(sample_rows).toArrow()
    )
    sample = l2_normalize_rows(_to_matrix(sample_table["vector"]).astype(np.float64))
    key_bits = max(
        math.ceil(math.log2(largest_group["count"] / _BUCKET_ROWS)), _MIN_KEY_BITS
    )
    return HammingIndex.fit(sample, threshold, recall, key_bits, seed)


def _encode(vectors: DataFrame, index: HammingIndex) -> DataFrame:
    """Replace each vector with its ``code`` and a ``digest`` shared by duplicates in its scope."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim_batch = batch.filter(dims == dim)
                unit_vectors = l2_normalize_rows(
                    _to_matrix(same_dim_batch["vector"]).astype(np.float64)
                )
                digests = Ragged(
                    unit_vectors.ravel(), np.full(len(unit_vectors), dim)
                ).digests()
                digest_batch = same_dim_batch.drop_columns("vector").append_column(
                    "digest", digests
                )
                yield digest_batch.append_column(
                    "code", _to_list_array(index.encode(unit_vectors))
                )

    output_schema = (
        f"{vectors.drop('vector').schema.toDDL()}, digest binary, code array<long>"
    )
    encoded_df = vectors.mapInArrow(encode_batches, output_schema)
    return encoded_df.withColumn("digest", F.struct("digest", "scope"))


def _find_candidate_pairs(tile: pa.Table, index: HammingIndex) -> CandidatePairs:
    """Find pairs within the Hamming radius, each only in the first table where its keys match."""
    codes = _to_matrix(tile["code"]).view(np.uint64)
    pairs = CandidatePairs(tile)
    distances = pairs.measure(codes, lambda a, b: np.bitwise_count(a ^ b).sum(axis=1))
    pairs.keep(distances <= index.radius)
    earlier_keys = index.keys(codes)[:, : tile["group"][0]["table"].as_py()]
    pairs.keep(pairs.measure(earlier_keys, lambda a, b: (a != b).all(axis=1)))
    return pairs


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(list_array).values.reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()
