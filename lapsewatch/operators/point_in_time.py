"""Point-in-time filtering and aggregation of facts, and forward-looking churn labels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, HORIZON_MONTHS, LABEL_COL
from lapsewatch.functions.aggregates import Measures, alias_expressions
from lapsewatch.functions.temporal import inactive_on

AS_OF = "as_of"
BOUNDED_LABEL = "churned_bounded"


def filter_as_of(df: DataFrame, time_column: str, as_of: date) -> DataFrame:
    """Keep rows dated on or before ``as_of``. Rows with a null date are dropped.

    The column is compared with a literal of the same type, so predicate pushdown can skip files.
    """
    return df.where(F.col(time_column) < _next_midnight(df, time_column, as_of))


def filter_after(df: DataFrame, time_column: str, day: date) -> DataFrame:
    """Keep rows dated after the end of ``day``, with the same pushdown as :func:`filter_as_of`."""
    return df.where(F.col(time_column) >= _next_midnight(df, time_column, day))


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer ID."""
    return df.where(F.isnotnull(CUSTOMER_ID_COL))


def explode_as_of_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Replicate each row once per distinct ``as_of`` date, so one scan covers all dates.

    Input that already has an ``as_of`` column is date-specific and is returned unchanged.
    """
    if AS_OF in df.columns:
        return df
    date_literals = [F.lit(day) for day in sorted(set(days))]
    as_of_expr = (
        date_literals[0]
        if len(date_literals) == 1
        else F.explode(F.array(*date_literals))
    )
    return df.withColumn(AS_OF, as_of_expr)


def per_day_and_customer(
    dated: DataFrame, days: Sequence[date], measures: Measures
) -> DataFrame:
    """Aggregate the output of :func:`explode_as_of_dates` by as-of date and customer.

    A single date is omitted from the shuffle key, so joins on customer ID can reuse the shuffle.
    With multiple dates, customer ID comes first: a sort-merge join sorts by the key, and must fall
    back to full row comparisons whenever the leading column ties.
    """
    if len(set(days)) > 1:
        aggregated = dated.groupBy(CUSTOMER_ID_COL, AS_OF).agg(
            *alias_expressions(measures)
        )
        return aggregated.select(
            AS_OF, CUSTOMER_ID_COL, *[f"`{name}`" for name in measures]
        )
    return (
        dated.groupBy(CUSTOMER_ID_COL)
        .agg(*alias_expressions(measures))
        .select(F.lit(days[0]).alias(AS_OF), "*")
    )


def label_subscribers(
    subscriptions: DataFrame,
    days: Sequence[date],
    measures: Measures | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute measures and churn labels per as-of date and customer who had subscribed by then.

    ``churned`` is 1 unless a subscription ends strictly after the horizon, even one that also
    starts after it. ``churned_bounded`` considers only subscriptions started by the horizon, so a
    later reactivation does not clear the label.

    Measures and labels share one scan and one shuffle. Subscriptions that had not yet started are
    masked with nulls, so measures must count a column rather than ``*``.
    """
    has_started = f"_start <= {AS_OF}"
    horizon = F.add_months(AS_OF, horizon_months)
    masked_columns = {
        name: F.expr(f"CASE WHEN {has_started} THEN `{name}` END")
        for name in subscriptions.columns
        if name != CUSTOMER_ID_COL
    }
    label_aggs = {
        "_subscribed": f"bool_or({has_started})",
        "_last_end": "max(_end)",
        "_bounded_end": F.max(F.when(F.col("_start") <= horizon, F.col("_end"))),
    }
    labels = {
        LABEL_COL: inactive_on(F.col("_last_end"), horizon),
        BOUNDED_LABEL: inactive_on(F.col("_bounded_end"), horizon),
    }
    return (
        explode_as_of_dates(drop_null_customers(subscriptions), days)
        .selectExpr("*", "start_date AS _start", "end_date AS _end")
        .withColumns(masked_columns)
        .transform(per_day_and_customer, days, {**(measures or {}), **label_aggs})
        .where("_subscribed")
        .withColumns(labels)
        .drop(*label_aggs)
    )


def label_active_subscribers(
    subscriptions: DataFrame, as_of: date, measures: Measures | None = None
) -> DataFrame:
    """Apply :func:`label_subscribers` to customers with an active subscription on ``as_of``.

    Measures cover active subscriptions only. Expired subscriptions can neither be active nor reach
    the horizon, so they are filtered out at the scan.
    """
    return label_subscribers(
        subscriptions.where(F.col("end_date") > as_of), [as_of], measures
    )


def _next_midnight(df: DataFrame, time_column: str, day: date) -> Column:
    return F.lit(day + timedelta(days=1)).cast(df.schema[time_column].dataType)
