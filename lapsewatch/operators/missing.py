"""Replace and impute missing values, and cast string columns to their target types.

``token`` is the sentinel string for a missing value. Pass None for typed input that uses null.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import MISSING_TOKEN, UNKNOWN_CODE
from lapsewatch.functions.parsing import is_missing, parse_as_type, whole_number
from lapsewatch.operators.joins import size_aware_join


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Unparseable values become null."""
    return df.withColumns(
        {name: parse_as_type(F.col(name), dtype) for name, dtype in types.items()}
    )


def replace_missing_codes(
    df: DataFrame,
    columns: Iterable[str],
    token: str | None = MISSING_TOKEN,
    code: int = UNKNOWN_CODE,
) -> DataFrame:
    """Parse code columns as integers, mapping the token to ``code`` and invalid values to null."""
    return df.withColumns(
        {name: _parse_int_or_fill(name, F.lit(code), token) for name in columns}
    )


def replace_missing_text(
    df: DataFrame, defaults: Mapping[str, str], token: str | None = MISSING_TOKEN
) -> DataFrame:
    """Replace the missing-value token with each column's default string."""
    return df.withColumns(
        {
            name: F.when(is_missing(F.col(name), token), default).otherwise(F.col(name))
            for name, default in defaults.items()
        }
    )


def fill_null_text(
    df: DataFrame, columns: Iterable[str], value: str = MISSING_TOKEN
) -> DataFrame:
    """Fill nulls in string columns with ``value``, so they form a separate category."""
    return df.fillna(value, subset=list(columns))


def fill_null_numeric(
    df: DataFrame, value: float = 0, exclude: Iterable[str] = ()
) -> DataFrame:
    """Fill null and NaN in numeric columns. String, date and timestamp columns are unchanged."""
    return df.fillna(value, subset=sorted(set(df.columns) - set(exclude)))


def impute_by_lookup(
    df: DataFrame,
    column: str,
    by: str,
    mapping: Mapping[int, int],
    token: str | None = MISSING_TOKEN,
) -> DataFrame:
    """Parse a column as integers, imputing missing values from a per-group lookup.

    Missing values in groups absent from ``mapping`` become null.
    """
    lookup = F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])
    return df.withColumn(
        column, _parse_int_or_fill(column, F.try_element_at(lookup, F.col(by)), token)
    )


def impute_group_mean(
    df: DataFrame, column: str, by: str, token: str | None = MISSING_TOKEN
) -> DataFrame:
    """Parse a column as integers, imputing missing values with the group mean.

    Means are rounded to the nearest integer, with ties away from zero. The added ``imputed`` column
    flags the filled rows. Groups with a null key or no observed values are not imputed.
    """
    parsed = df.where(F.col(by).isNotNull()).select(
        by, whole_number(F.col(column)).alias(column)
    )
    group_means = parsed.groupBy(by).agg(
        F.round(F.avg(column)).cast("int").alias("_mean")
    )
    mean = F.col("_mean")
    imputed_columns = {
        column: _parse_int_or_fill(column, mean, token),
        "imputed": is_missing(F.col(column), token) & mean.isNotNull(),
    }
    with_means = size_aware_join(df, group_means, by, "left")
    return with_means.withColumns(imputed_columns).select(*df.columns, "imputed")


def _parse_int_or_fill(column: str, replacement: Column, token: str | None) -> Column:
    value = F.col(column)
    return F.when(is_missing(value, token), replacement).otherwise(whole_number(value))
