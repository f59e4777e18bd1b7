"""Exact arithmetic on amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when
from pyspark.sql.types import DecimalType

from tillworks.schemas import MONEY_SUM

_LOW_BITS = 20


def safe_divide(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Return `dividend / divisor` rounded half away from zero, or null if the divisor is zero."""
    return _rounded_ratio(dividend, divisor, places, factor=1)


def percent(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded like `safe_divide`."""
    return _rounded_ratio(part, total, places, factor=100)


def growth_pct(current: Column | str, base: Column | str) -> Column:
    """Return the percent change from `base` to one decimal place; null if `base` is 0 or null."""
    return percent(_cast_money_sum(current) - _cast_money_sum(base), base, places=1)


def sum_money(col_name: str) -> Column:
    """Return the exact sum of a `MONEY` column.

    A decimal sum uses arbitrary-precision objects for every row. Summing the high and low bits
    of the cents as two integers is much cheaper, and handles trillions of sales without overflow.
    """
    cents = f"cast(`{col_name}` * 100 as bigint)"
    high_sum = f"cast(sum(shiftright({cents}, {_LOW_BITS})) as decimal(19,0))"
    low_sum = f"sum({cents} & {2**_LOW_BITS - 1})"
    return expr(f"({high_sum} * {2**_LOW_BITS} + {low_sum}) * 0.01").cast(MONEY_SUM)


def coalesce_zero(col_name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return coalesce(col_name, lit(0)).alias(col_name)


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching `condition`; non-matching rows contribute 0."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _cast_money_sum(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast(MONEY_SUM)


def _rounded_ratio(
    dividend: Column | str, divisor: Column | str, places: int, factor: int
) -> Column:
    # Decimal division rounds its result, which risks double rounding. Subtracting the remainder
    # first makes the division exact, giving the quotient truncated to `places + 1` decimals.
    scale_factor = 10 ** (places + 1)
    scaled = _cast_money_sum(dividend) * (factor * scale_factor)
    divisor = nullif(_cast_money_sum(divisor), lit(0))
    truncated = (scaled - scaled % divisor) / divisor / scale_factor
    return truncated.cast(DecimalType(MONEY_SUM.precision, places))
