"""Assign records to weighted shards by rendezvous hashing, using only DataFrame operations.

Each (key, shard) pair is scored from its hash, and the key goes to the highest-scoring shard.
Adding a shard therefore only moves records into it, removing a shard only moves that shard's
records, and changing a weight only moves records to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import carried, evaluate_once, restore_columns, uniform
from lapsewatch.operators.ordering import with_row_numbers

Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column | str, shards: Shards) -> Column:
    """Return the shard assigned to a key.

    ``shards`` is a number of equally weighted shards or a mapping from shard to weight. Each shard
    receives keys in proportion to its weight. Keys are hashed as strings, so widening an id's type
    does not change its assignment. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("name at least one shard, and give each a positive weight")
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        return F.struct(
            (-weight / F.ln(uniform(key_str, shard))).alias("bid"), shard.alias("shard")
        )

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame, shards: Shards, key_column: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based row number in the shard by key.

    Both overwrite input columns of the same name. Each shard is numbered in slices, so no task
    holds an entire shard. Records with equal keys, including null, share a shard and get adjacent
    slots in an order determined by their content. Duplicate rows each get their own slot.
    """
    sharded_df = records.select(
        carried(records),
        F.col(key_column).alias("key"),
        F.xxhash64(carried(records).cast("string")).alias("content"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("shard", evaluate_once(rendezvous_shard("key", shards)))
    numbered_df = with_row_numbers(
        sharded_df, "number", ["key", "content", "origin"], by=["shard"]
    )
    return restore_columns(numbered_df, shard=F.col("shard"), slot=F.col("number") - 1)


def moved_records(
    records: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key_column: str = "doc_id",
) -> DataFrame:
    """Return the records moved by resharding, with their ``old_shard`` and ``new_shard``."""
    assignments = records.withColumns(
        {
            "old_shard": rendezvous_shard(key_column, old_shards),
            "new_shard": rendezvous_shard(key_column, new_shards),
        }
    )
    return assignments.where(F.col("old_shard") != F.col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write records as Parquet partitioned by shard, with a contiguous slot range per file."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
