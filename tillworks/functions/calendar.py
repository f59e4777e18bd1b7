"""Calendar fields of timezone-naive sale timestamps, independent of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    extract,
    get,
    lit,
    month,
    trunc,
    weekday,
    weekofyear,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Inclusive hour range of each segment of the trading day. All other hours are off-peak.
TIME_SEGMENTS = {"morning_peak": (7, 9), "mid_day": (10, 19), "evening_peak": (20, 21)}
OFF_PEAK = "off_peak"


def date_of(timestamp: Column | str) -> Column:
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    return trunc(date_of(timestamp), "month")


def iso_year(timestamp: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return extract(lit("YEAROFWEEK"), date_of(timestamp))


def weekday_number(name: Column | str) -> Column:
    """Map weekday names to 1 ('Monday') through 7 ('Sunday'), and any other string to 0."""
    return array_position(
        lit(list(WEEKDAYS)), col(name) if isinstance(name, str) else name
    )


def calendar_parts(timestamp_col: str) -> dict[str, Column]:
    """Return the date, hour, English weekday name, month and ISO week, keyed by column name."""
    day = date_of(timestamp_col)
    return {
        "fecha": day,
        "hora": F.hour(timestamp_col),
        "dia_sem": get(lit(list(WEEKDAYS)), weekday(day)),
        "mes": month(day),
        "semana": weekofyear(day),
    }


def time_segment(
    hour: Column, segments: Mapping[str, tuple[int, int]] = TIME_SEGMENTS
) -> Column:
    """Return the name of the first segment containing `hour`, or `OFF_PEAK` if none does."""
    cases = [
        when(hour.between(*hour_range), name) for name, hour_range in segments.items()
    ]
    return coalesce(*cases, lit(OFF_PEAK))
