"""Aggregate expressions. All combine map-side, so any number of them needs only one shuffle.

Expressions are SQL strings. A profile uses dozens of them, and a string takes one JVM call where
the equivalent Column API chain takes about fifty. Strings can also be defined without a session.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.defaults import UNKNOWN_CODE
from lapsewatch.functions.parsing import MONEY_TYPE
from lapsewatch.functions.temporal import SECONDS_PER_DAY

Measures = Mapping[str, Column | str]


def alias_expressions(expressions: Measures) -> list[Column]:
    """Alias each Column or SQL expression with its key, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def sums(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up subtotals."""
    return alias_expressions({name: f"sum({name})" for name in columns})


def group_totals(column: str) -> dict[str, str]:
    """Build ``<column>_total`` and ``<column>_mean``, skipping nulls; null if no values remain."""
    return {f"{column}_total": f"sum({column})", f"{column}_mean": f"avg({column})"}


def sum_or_zero(expr: str) -> str:
    """Sum ``expr``, returning 0 if there are no non-null values."""
    return f"coalesce(sum({expr}), 0)"


def sum_if(condition: str, expr: str) -> str:
    """Sum ``expr`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(f"CASE WHEN {condition} THEN {expr} END")


def money_total(amount_col: str) -> str:
    """Sum a monetary column exactly, with the same value and type as Spark's ``sum``.

    Spark sums decimals of up to eight digits as longs, and wider ones as much slower objects, so
    the whole millions and the remainder are summed separately.
    """
    is_under_million = f"{amount_col} > CAST(-1000000 AS {MONEY_TYPE}) AND {amount_col} < CAST(1000000 AS {MONEY_TYPE})"
    millions = f"CAST(sum(if({is_under_million}, 0, {amount_col} DIV 1000000)) AS decimal(19,0))"
    remainder = f"sum(CAST(if({is_under_million}, {amount_col}, {amount_col} % 1000000) AS decimal(8,2)))"
    return f"CAST({millions} * 1000000 + {remainder} AS decimal(28,2))"


def exact_mean(amount_col: str) -> str:
    """Compute the mean of a monetary column as a double, using an exact sum and one division."""
    return f"try_divide(double({money_total(amount_col)}), count({amount_col}))"


def activity_span(start_col: str, end_col: str) -> str:
    """Count the days from the earliest start to the latest end, including gaps."""
    return f"datediff(max({end_col}), min({start_col}))"


def conditional_counts(**conditions: str) -> dict[str, str]:
    """Count the rows matching each condition. Nulls match neither a condition nor its negation."""
    return {name: f"count_if({condition})" for name, condition in conditions.items()}


def conditional_share(condition: str, id_col: str) -> str:
    """Compute the ratio of rows matching ``condition`` to rows with a non-null ``id_col``."""
    return f"try_divide(count_if({condition}), count({id_col}))"


def event_rate(id_col: str, time_col: str, period_days: float = 1) -> str:
    """Compute events per period, based on the whole seconds between the first and last event.

    Returns 0 for a single event, and null for multiple events with no elapsed time.
    """
    span_seconds = (
        f"bigint(to_timestamp_ntz(max({time_col})) - to_timestamp_ntz(min({time_col})))"
    )
    rate = f"try_divide(count({id_col}) * double({period_days}), {span_seconds} / {SECONDS_PER_DAY})"
    return f"CASE WHEN count({id_col}) > 1 THEN {rate} ELSE 0 END"


def category_counts(code_col: str, codes: Iterable[int], prefix: str) -> dict[str, str]:
    """Build a ``<prefix>_<code>`` count for each listed code, followed by ``<prefix>_unknown``.

    Null and unlisted codes are not counted. Unlike a pivot, this needs no extra pass over the data
    and returns 0 rather than null for a code that does not occur.
    """
    codes_by_suffix = {code: code for code in codes} | {"unknown": UNKNOWN_CODE}
    return conditional_counts(
        **{
            f"{prefix}_{suffix}": f"{code_col} = {code}"
            for suffix, code in codes_by_suffix.items()
        }
    )
