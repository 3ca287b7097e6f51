"""Parse numbers, dates and timestamps from strings. Invalid input becomes null and never raises.

Each cast is guarded by a regex, because Spark's casts accept more than the source format allows
and a failed cast incurs the cost of an exception per value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from lapsewatch.defaults import MISSING_TOKEN

MONEY_TYPE = "decimal(18,2)"

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str, padded: bool = False) -> Column:
    """Check whether the whole string matches, allowing surrounding whitespace if ``padded``."""
    padding = r"\s*+" if padded else ""
    return text.rlike(rf"\A{padding}(?:{pattern}){padding}\z")


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding whitespace; null on overflow."""
    return F.when(matches(text, INTEGER_PATTERN, padded=True), text.try_cast(data_type))


def amount(text: Column, data_type: str = MONEY_TYPE) -> Column:
    """Parse a number with an optional decimal point and exponent, rounding half away from zero."""
    # Strings of only digits, dots and minus signs skip the regex; the cast validates them.
    # Rescaling a value like 1e-999999999 would stall a task, so detect extremes with a double cast.
    magnitude = F.abs(text.try_cast("double"))
    raw_text = text.cast("string")
    bounded_text = F.when(magnitude == 0, "0").when(magnitude < float("inf"), raw_text)
    fast_path = F.when(
        (raw_text != "") & (F.ltrim(raw_text, F.lit(".0123456789-")) == ""), raw_text
    )
    return fast_path.when(
        matches(text, DECIMAL_PATTERN, padded=True), bounded_text
    ).try_cast(data_type)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(matches(text, DATE_PATTERN), text.try_cast("date"))


def wall_clock_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return F.when(
        matches(text, f"{DATE_PATTERN} {TIME_PATTERN}"), text.try_cast("timestamp_ntz")
    )


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type`` with the matching parser, falling back to ``try_cast``."""
    target_type = DataType.fromDDL(data_type)
    if isinstance(target_type, IntegralType):
        return whole_number(text, data_type)
    if isinstance(target_type, FractionalType):
        return amount(text, data_type)
    if isinstance(target_type, DateType):
        return parse_date(text)
    if isinstance(target_type, TimestampNTZType):
        is_timestamp = matches(
            text, rf"{DATE_PATTERN}(?:[ T]{TIME_PATTERN}(?:\.[0-9]++)?)?"
        )
        return F.when(is_timestamp, text.try_cast(data_type))
    return text.try_cast(data_type)


def is_missing(value: Column, token: str | None = MISSING_TOKEN) -> Column:
    """Check whether the value equals ``token``. Use ``token=None`` to null-check typed input."""
    return value.isNull() if token is None else value.cast("string").eqNullSafe(token)


def presence_flag(value: Column, token: str | None = MISSING_TOKEN) -> Column:
    """Return 0 for the missing-value token and 1 otherwise. Null gives 1 unless ``token=None``."""
    return (~is_missing(value, token)).cast("int")
