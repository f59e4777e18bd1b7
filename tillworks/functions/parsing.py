"""Parsers for raw point-of-sale strings. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, when
from pyspark.sql.types import DataType, LongType

from tillworks.schemas import MONEY

# Checked before casting because Spark's casts are too lenient ('NaN', '1d', a bare date, tabs).
_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"

# Fast path: common formats that are guaranteed to be in range and can be cast directly.
_PLAIN_AMOUNT_PATTERN = r"^\d{1,15}+\.\d++\z"
_PLAIN_COUNT_PATTERN = r"^\d{1,15}+\z"


def parse_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` as a naive timestamp, ignoring surrounding spaces."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_money(text: Column) -> Column:
    """Parse a decimal with magnitude below 10^15, rounding half away from zero to cents."""
    return _parse_number(text, _PLAIN_AMOUNT_PATTERN, MONEY)


def parse_quantity(text: Column) -> Column:
    """Parse a decimal with magnitude below 10^15, truncating toward zero."""
    return _parse_number(text, _PLAIN_COUNT_PATTERN, LongType())


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting surrounding whitespace or other characters."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _parse_number(text: Column, plain_pattern: str, data_type: DataType) -> Column:
    # decimal(37,22) enforces the 10^15 limit but rounds at its last digit. Only 18 significant
    # digits matter, so zero the 19th to stop that rounding from carrying into them.
    sanitized = regexp_replace(text, r"^(?<kept>[^1-9eE]*+(?:\d\.?){18})\d", "${kept}0")
    # Check extreme magnitudes as doubles: expanding an exponent like e-99999999 takes minutes.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(plain_pattern), text.try_cast(data_type))
        .when(~text.rlike(_NUMBER_PATTERN) | (magnitude > 1e15), None)
        .when(magnitude < 0.001, lit(0).cast(data_type))
        .otherwise(sanitized.try_cast("decimal(37,22)").cast(data_type))
    )
