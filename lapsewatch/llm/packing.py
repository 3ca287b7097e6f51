"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths when documents do not attend to each other. Pieces are processed longest
first. Each is assigned to the sequence that satisfies all three limits and minimizes the weighted
norm of the remaining capacity (Panigrahy et al., "Heuristics for vector bin packing").
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.llm.frames import (
    carried,
    index_array,
    restore_columns,
    checkpoint_frame,
)

POOL_PIECES = 8192

_SEQUENCES_PER_POOL = 1 << 32
_REPEATS_PER_RUN = 1 << 16


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. ``attention`` defaults to one full-length piece's cost.

    ``weights`` scale the unused fractions of tokens, documents and attention in the best-fit norm.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum token count, document count and attention cost of a sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its token ``offset``, packing contiguously from 0.

    Only ``length`` is required. Other columns pass through, and the two new columns overwrite any
    of the same name. Pieces are hash-partitioned by content into pools of about ``pool_pieces``
    with similar length distributions. Each pool is packed independently, which wastes less than one
    sequence per pool. The result does not depend on the input's partitioning or order.

    Duplicate rows are all packed and are distributed across pools. A null or negative length is
    treated as 0. A piece that exceeds a capacity limit by itself gets its own sequence.
    """
    distinct_df = checkpoint_frame(
        pieces.groupBy(carried(pieces)).agg(F.count("*").alias("repeats"))
    )
    total_pieces = distinct_df.agg(F.sum("repeats")).first()[0] or 1
    run_start = F.explode(
        F.sequence(F.lit(0), F.col("repeats") - 1, F.lit(_REPEATS_PER_RUN))
    )
    run_indices = index_array(
        F.least(F.col("repeats") - F.col("before"), F.lit(_REPEATS_PER_RUN))
    )
    exploded_df = distinct_df.withColumn("before", run_start).withColumn(
        "repeat", F.explode(run_indices)
    )
    row_hash = F.xxhash64("carried", F.col("before") + F.col("repeat"))
    pooled_df = exploded_df.select(
        "carried",
        F.greatest(F.col("carried.length").cast("long"), F.lit(0)).alias("length"),
        row_hash.alias("rank"),
        F.pmod(row_hash, F.lit(-(-total_pieces // pool_pieces))).alias("pool"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        order = np.lexsort((pool["rank"].to_numpy(), -lengths))
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        sequence_ids[order], offsets[order] = pack_best_fit(lengths[order], capacity)
        return pool.append_column("sequence", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    output_schema = (
        StructType([*pooled_df.schema]).add("sequence", "long").add("offset", "long")
    )
    packed_df = pooled_df.groupBy("pool").applyInArrow(pack_pool, output_schema)
    sequence_id = F.col("pool") * _SEQUENCES_PER_POOL + F.col("sequence")
    return restore_columns(packed_df, sequence_id=sequence_id, offset=F.col("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` per sequence, with start offsets in ``boundaries``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("boundaries"),
        ids.alias("ids"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and offset."""
    limits = np.array(capacity.limits)
    scale = np.square(np.array(capacity.weights) / limits)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(free_capacity[0, :num_sequences] >= demand[0])
        residual = free_capacity[:, candidates] - demand[:, None]
        feasible = np.flatnonzero((residual >= 0).all(axis=0))
        if len(feasible):
            norms = scale @ np.square(residual[:, feasible], dtype=float)
            best_idx = candidates[feasible[norms.argmin()]]
        else:
            best_idx = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            best_idx,
            limits[0] - free_capacity[0, best_idx],
        )
        free_capacity[:, best_idx] -= demand
    return sequence_ids, offsets
