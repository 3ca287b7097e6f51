"""Parallelism helpers: run independent jobs concurrently and repartition CPU-heavy workloads."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS = 8

# The remaining memory is reserved for running tasks and for data shared by all model fits.
_CACHE_MEMORY_FRACTION = 0.7


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def cache_capacity(spark: SparkSession) -> int:
    """Return the cluster's total on-heap storage memory in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def fits_in_cache(cached_bytes: int, capacity_bytes: int) -> bool:
    """Return whether one model's cached training data is within the cache memory budget."""
    return cached_bytes <= _CACHE_MEMORY_FRACTION * capacity_bytes


def max_concurrent_fits(cached_bytes: int, capacity_bytes: int) -> int:
    """Return how many models to fit concurrently when each caches its own copy of the data.

    A copy that does not fit in memory spills to disk and is deserialized again on every pass.
    """
    return min(
        max(int(_CACHE_MEMORY_FRACTION * capacity_bytes) // max(cached_bytes, 1), 1),
        PARALLEL_JOBS,
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a materialized DataFrame across all cores, with a deterministic row order.

    Spark sizes partitions by bytes, which leaves cores idle when each row is scored by hundreds of
    trees. The shuffle is skipped if the DataFrame already has enough partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, partition_key).sortWithinPartitions(partition_key)


def repartition_by_row_count(
    df: DataFrame, partition_key: str, total_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by key for a step that holds ``total_rows`` rows in memory across its tasks.

    Spark would size partitions by compressed bytes, which is a poor estimate of memory use.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(ceil(total_rows / rows_per_task), num_cores), partition_key
    )
