"""Fixed-size sketches for heavy hitters, distinct counts and quantiles."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers take 8 kB and give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_frequent_values(df: DataFrame, column: str, support: float = 0.005) -> list:
    """Return up to ``1 / support`` non-null values, including all with frequency > ``support``."""
    values = df.select(column).where(F.col(column).isNotNull())
    return sorted(values.freqItems([column], support).first()[0])


def find_heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Return keys whose ``key_rows`` exceeds ``support * row_count``, ignoring rows with null keys.

    A sketch produces a bounded list of candidates and a second pass counts only those, so neither
    pass shuffles the full key set. The result is exact.
    """
    non_null_rows = df.where(F.col(key).isNotNull())
    candidate_key = F.when(
        F.col(key).isin(find_frequent_values(df, key, support / 2)), F.col(key)
    )
    counts = non_null_rows.groupBy(candidate_key.alias(key)).agg(
        F.count("*").alias("key_rows")
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct(key, "key_rows")).alias("candidates"),
        F.sum("key_rows").alias("row_count"),
    )
    is_heavy_hitter = F.col(key).isNotNull() & (
        F.col("key_rows") > F.col("row_count") * support
    )
    return counts_with_total.select(F.inline("candidates"), "row_count").where(
        is_heavy_hitter
    )


def build_monthly_sketches(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of non-null keys per ``month``."""
    return (
        df.where(F.col(key).isNotNull() & F.col(date_column).isNotNull())
        .groupBy(F.trunc(date_column, "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_monthly_sketches` into an ``estimate`` per month, year and ``all``."""
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        sketches.withColumn("period_name", F.explode(F.array(*periods)))
        .groupBy("period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )


def approx_quantiles_expr(value_expr: str, probabilities: Iterable[float]) -> str:
    """Build a SQL aggregate for the array of approximate quantiles at the given probabilities."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return f"percentile_approx(double({value_expr}), array({probabilities_sql}), {QUANTILE_ACCURACY})"


def compute_quantile_cuts(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute ``num_bins - 1`` cut points per feature for approximate equal-frequency binning."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantile_aggs = [
        F.expr(
            f"struct('{name}' feature, count({name}) row_count, {approx_quantiles_expr(name, probabilities)} cuts)"
        )
        for name in features
    ]
    return (
        df.agg(F.array(*quantile_aggs).alias("features"))
        .select(F.inline("features"))
        .select(
            "feature", "row_count", F.posexplode("cuts").alias("place", "cut_value")
        )
        .select(
            "feature", (F.col("place") + 1).alias("cut_no"), "row_count", "cut_value"
        )
    )
