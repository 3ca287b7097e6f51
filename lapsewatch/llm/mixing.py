"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import (
    carried,
    index_array,
    prepare_join_side,
    evaluate_once,
    restore_columns,
    checkpoint_frame,
    uniform,
)
from lapsewatch.sources.tables import create_local_dataframe

# Above this many copies, a document's replication is split across several tasks.
_COPIES_PER_RUN = 64
# Counts further than this many standard deviations from the mean are too rare for a 52-bit draw.
_POISSON_TAIL_WIDTH = 10


def temperature_weights(
    docs: DataFrame,
    exponent: float,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Weight each source by a power of its size: exponent 1 is proportional, 0 is uniform."""
    sizes = _source_sizes(docs, source_column, size)
    return sizes.select("source", F.pow("size", exponent).alias("weight"))


def repetition_rates(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    epochs: float = 1.0,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return the sampling ``rate`` of each ``source``: the expected number of copies per document.

    Only sources with a positive weight and size are included. Together they make up the whole
    output, which is ``epochs`` times as large as the input.
    """
    if not epochs > 0:
        raise ValueError("epochs must be positive")
    if isinstance(weights, Mapping):
        weights = create_local_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    target_weights = weights.groupBy(F.col("source").alias("wanted")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = _source_sizes(docs, source_column, size)
    sources = checkpoint_frame(
        sizes.join(target_weights, F.col("source").eqNullSafe(F.col("wanted")), "left")
    )
    is_valid = (
        (F.col("size") > 0) & (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    totals = sources.agg(F.sum("size"), F.sum(F.when(is_valid, F.col("weight"))))
    total_size, total_weight = totals.first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rate = F.col("weight") * size_per_weight / F.col("size")
    return sources.where(is_valid).select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the result.

    ``weights`` maps sources to weights, or has the columns ``source`` and ``weight``. A weight is
    a proportion of the total ``size``, which defaults to the document count. Each document's copy
    count is a Poisson draw at its source's rate, so the proportions hold in expectation. Sampling
    and order are deterministic given the seed and keys, regardless of partitioning or task retries.

    Returns one row per copy: the input columns, ``copy`` (zero-based) and ``shuffle_key``, by which
    the rows are sorted. Both replace input columns of the same name.

    Null is a valid source or key value, and a null size counts as 0. Sources without a positive
    weight or size are dropped. Rows with equal keys get the same number of copies.
    """
    rates = repetition_rates(docs, weights, epochs, size, source_column)
    source_key = F.col("source").alias("listed")
    cdf_tables = prepare_join_side(
        rates.select(source_key, "rate", *_poisson_cdf_table(F.col("rate")))
    )
    keyed = docs.select(
        carried(docs),
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), *key_columns).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    draw = uniform("key")
    n_copies = F.col("least") + F.size(F.filter("cumulative", lambda prob: prob < draw))
    sampled = keyed.join(cdf_tables, F.col("source").eqNullSafe(F.col("listed")))
    sampled = sampled.select(
        "carried", "key", "origin", evaluate_once(n_copies).alias("count")
    )

    runs = sampled.withColumn(
        "run", F.explode(index_array(F.ceil(F.col("count") / _COPIES_PER_RUN)))
    )
    if not cdf_tables.where(F.col("rate") > _COPIES_PER_RUN).isEmpty():
        runs = runs.repartition("key", "run", "origin")
    first_copy = F.col("run") * _COPIES_PER_RUN
    last_copy = F.least(first_copy + _COPIES_PER_RUN, F.col("count")) - 1
    copies = runs.withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))

    # Break ties by input partition so a heavily duplicated row spans several range partitions.
    shuffled = copies.withColumn("place", F.xxhash64("key", "copy")).orderBy(
        "place", "origin"
    )
    return restore_columns(shuffled, copy=F.col("copy"), shuffle_key=F.col("place"))


def _source_sizes(
    docs: DataFrame, source_column: str, size: Column | None
) -> DataFrame:
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    return docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(doc_size).alias("size")
    )


def _poisson_cdf_table(rate: Column) -> list[Column]:
    """Return the minimum count that can be sampled (``least``) and the Poisson CDF from there.

    Probability masses are computed relative to that of the minimum count and normalised at the
    end, because exp(-rate) underflows at high rates.
    """
    half_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    def normalise(acc: Column) -> Column:
        return F.transform(acc["sums"], lambda x: x / F.element_at(acc["sums"], -1))

    initial = F.struct(F.lit(1.0).alias("mass"), F.array(F.lit(1.0)).alias("sums"))
    counts = F.sequence(min_count + 1, F.ceil(rate + half_width))
    cdf = F.aggregate(counts, initial, accumulate_mass, normalise)
    return [min_count.alias("least"), cdf.alias("cumulative")]
