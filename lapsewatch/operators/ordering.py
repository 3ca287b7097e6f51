"""Skew-resistant window functions: row numbers, running totals and lead values.

A standard window sends an entire group to one task. Here the rows are first range-partitioned into
slices of roughly equal size. Each slice of a group is processed independently, then combined with
the rest of the group through a single partial aggregate row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.sources.storage import materialize

SLICE_COLUMN = "_slice"

_CELL_COLUMN = "_cell"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three phases.

    ``summary`` aggregates one slice. ``carry`` derives each slice's carry-over value from the
    group's partial aggregates. ``finish`` combines that value with the slice's own rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def sum_before(value: Column, window: WindowSpec) -> Column:
    """Return the sum over the preceding rows of a window, or 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        summary=F.sum(value),
        carry=sum_before,
        finish=lambda carry, window: carry
        + F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over each row's entire group."""
    return SlicedWindowFunction(
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        finish=lambda carry, window: carry,
    )


def next_value(sort_column: Column) -> SlicedWindowFunction:
    """Compute the lead of ``sort_column``. Rows must be in ascending order of that column."""
    return SlicedWindowFunction(
        summary=F.min(sort_column),
        carry=lambda summary, window: F.lead(summary).over(window),
        finish=lambda carry, window: F.coalesce(
            F.lead(sort_column).over(window), carry
        ),
    )


def with_slice_ids(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into roughly equal slices and add an ID that is non-decreasing in sort order.

    Spark resamples the range boundaries on each execution; materialize the result before reuse.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def apply_sliced_window(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    window_functions: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Add one column per window function. ``order_by`` must be unique within each group.

    Null keys form their own group, and an empty ``by`` treats the whole table as one group.
    """
    sliced = materialize(with_slice_ids(df, by, order_by)).withColumn(
        _CELL_COLUMN, F.struct(*by, SLICE_COLUMN)
    )
    slice_key = F.col(_CELL_COLUMN)
    group_window = Window.partitionBy(*[slice_key[name] for name in by]).orderBy(
        slice_key[SLICE_COLUMN]
    )
    slice_window = Window.partitionBy(_CELL_COLUMN).orderBy(*order_by)
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, func in window_functions.items():
        temp_column = f"_{name}"
        summary_exprs.append(func.summary.alias(temp_column))
        carry_exprs.append(
            func.carry(F.col(temp_column), group_window).alias(temp_column)
        )
        result_exprs.append(func.finish(F.col(temp_column), slice_window).alias(name))
    carry_values = (
        sliced.groupBy(_CELL_COLUMN)
        .agg(*summary_exprs)
        .select(_CELL_COLUMN, *carry_exprs)
    )
    return sliced.join(carry_values, _CELL_COLUMN).select(*df.columns, *result_exprs)


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return apply_sliced_window(df, by, order_by, {output_column: running_sum(F.lit(1))})


def top_k(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of each group, with 1-based row numbers.

    For ``k`` up to the window group limit threshold, Spark limits each input partition to ``k``
    rows per group before the shuffle. Above it, fall back to a sliced window.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= limit_threshold:
        window = Window.partitionBy(*by).orderBy(*order_by)
        ranked = df.withColumn(output_column, F.row_number().over(window))
    else:
        ranked = with_row_numbers(df, output_column, order_by, by)
    return ranked.where(F.col(output_column) <= k).withColumn(
        output_column, F.col(output_column).cast("int")
    )


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows, optionally sorted. Each partition emits at most that many."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
