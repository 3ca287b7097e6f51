"""Build word shingle sets and count how many of each set's shingles occur elsewhere in a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    Ragged,
    RollingHash,
    Tokens,
    mix_hash64,
    concat_ranges,
    iter_text_chunks,
)

_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 64
_SHARED_SENTINEL = 0
_NO_OWNER = np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each full text's distinct ``width``-word shingles as 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    word_hashes = Tokens(pc.ascii_lower(texts)).hashes()
    spans = np.minimum(word_hashes.lengths, width)
    counts = np.where(spans > 0, word_hashes.lengths - spans + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], counts)
    shingle_hashes = RollingHash(word_hashes.values).of(
        starts, starts + np.repeat(spans, counts)
    )
    return Ragged(mix_hash64(shingle_hashes), counts).distinct()


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return, per ``owner``, an upper bound on the shingles of its ``text`` ``shared`` with others.

    Most shingles in a corpus occur once, and this is the only step that processes all of them. They
    are shuffled as 32-bit fingerprints packed by bucket, so a rare collision overcounts by one. A
    shingle duplicated within a batch is emitted once, which prevents bucket skew from boilerplate.
    Owners with no shared shingles are omitted.
    """
    num_buckets = max(total_shingles // _SHINGLES_PER_BUCKET, _MIN_BUCKETS)

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            distinct_rows = (
                pa.table(chunk)
                .group_by(["owner", "text"], use_threads=False)
                .aggregate([])
            )
            sets = shingle_sets(distinct_rows["text"].combine_chunks(), width)
            yield _bucket_shingles(sets, distinct_rows["owner"].to_numpy(), num_buckets)

    bucketed_df = texts.mapInArrow(
        emit_fingerprints, "bucket long, marks array<int>, owners array<long>"
    )
    counts = bucketed_df.groupBy("bucket").applyInArrow(
        _count_shared_in_bucket, "owner long, shared long"
    )
    return counts.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _bucket_shingles(
    sets: Ragged, set_owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition shingles into buckets by hash.

    A duplicated shingle is emitted once without an owner so that other batches can still match it.
    Each set containing it is counted through a sentinel fingerprint in a bucket chosen per set.
    """
    shingles, row_indices = sets.values, sets.rows()
    is_duplicate = _duplicate_mask(shingles)
    shared_shingles = np.unique(shingles[is_duplicate])
    routing_keys = np.concatenate([shingles, shared_shingles])
    set_hashes = mix_hash64(
        mix_hash64(set_owners.view(np.uint64)) + np.arange(len(sets), dtype=np.uint64)
    )
    routing_keys[np.flatnonzero(is_duplicate)] = (
        set_hashes[row_indices[is_duplicate]] << 32 | _SHARED_SENTINEL
    )
    owners = np.concatenate(
        [set_owners[row_indices], np.full(len(shared_shingles), _NO_OWNER)]
    )
    bucket_ids = ((routing_keys >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "marks": Ragged(
                routing_keys.astype(np.int32)[order], bucket_sizes
            ).to_arrow(),
            "owners": Ragged(owners[order], bucket_sizes).to_arrow(),
        }
    )


def _count_shared_in_bucket(parcels: pa.Table) -> pa.Table:
    fingerprints, owners = (
        Ragged.from_arrow(parcels[name]).values for name in ("marks", "owners")
    )
    is_shared = _duplicate_mask(fingerprints) | (fingerprints == _SHARED_SENTINEL)
    matched_owners, counts = np.unique(owners[is_shared], return_counts=True)
    return pa.table({"owner": matched_owners, "shared": counts})


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
