"""Many-to-one joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import MAX_BROADCAST_ROWS
from lapsewatch.operators.sketches import find_frequent_values
from lapsewatch.sources.storage import materialize

_SALT_COLUMN = "_salt"


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table, salting hot and null keys across all shuffle partitions.

    Hot keys are detected with a frequency sketch, and only their lookup rows are replicated, once
    per partition. The salt is derived from the fact's input partition ID, which also distributes
    duplicate rows and is stable under retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    is_hot_key = F.col(join_key).isin(find_frequent_values(facts, join_key))
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fact_salt = F.when(
        F.isnull(join_key) | is_hot_key, F.spark_partition_id() % num_salts
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn(_SALT_COLUMN, lookup_salt)
    return (
        facts.withColumn(_SALT_COLUMN, fact_salt)
        .join(salted_lookup, [join_key, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a narrow derived table whose size Spark cannot estimate.

    The lookup is materialized and counted first. A small lookup is broadcast to avoid shuffling
    the facts; a large one falls back to :func:`salted_join`.
    """
    lookup = materialize(lookup)
    if lookup.count() <= broadcast_rows:
        return facts.join(F.broadcast(lookup), join_key, how)
    return salted_join(facts, lookup, join_key, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Filter a large table to rows whose join key appears in ``keys_df``."""
    return size_aware_join(
        df, keys_df.select(join_key).distinct(), join_key, "left_semi"
    )
