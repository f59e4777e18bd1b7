"""Hourly sales forecast for staffing: weekly pattern x recent level x prior-year seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tillworks.functions.calendar import date_of

TEST_DAYS = 28
LEVEL_DAYS = 56
# Whole weeks, so that a day is compared with the same weekday.
YEAR_DAYS = 364

# Prior strength, in sales. Shrinks estimates from small samples towards the overall pattern.
_PRIOR_SALES = 1000


def hourly_traffic_forecast(fact: DataFrame) -> DataFrame:
    """Return predicted and actual hourly sales for the trading days in the latest four weeks.

    The model is trained on earlier days only. `baseline` is the training mean for the hour.
    """
    # Unpartitioned windows are safe: with one row per hour of a trading day, the data stays small.
    global_window = Window.partitionBy()
    hourly_sales = _count_hourly_sales(fact).withColumns(
        {
            "age": datediff(F.max("fecha").over(global_window), "fecha"),
            "weekday": weekday("fecha"),
        }
    )
    age, actual = col("age"), col("actual")
    training_sales = when(age >= TEST_DAYS, actual)

    def sum_training_sales(window: WindowSpec) -> Column:
        return coalesce(F.sum(training_sales).over(window), lit(0))

    hour_window = Window.partitionBy("hora")
    weekday_window = Window.partitionBy("weekday")
    hour_share = try_divide(
        sum_training_sales(hour_window), sum_training_sales(global_window)
    )
    weekday_hour_share = (
        sum_training_sales(Window.partitionBy("weekday", "hora"))
        + _PRIOR_SALES * hour_share
    ) / (sum_training_sales(weekday_window) + _PRIOR_SALES)
    daily_mean = 24 * coalesce(
        avg(training_sales).over(weekday_window),
        avg(training_sales).over(global_window),
    )
    with_expected = hourly_sales.withColumns(
        {
            "baseline": avg(training_sales).over(hour_window),
            "usual": daily_mean * weekday_hour_share,
        }
    )

    def level_ratio(min_age: int, days: int) -> Column:
        """Return a period's smoothed ratio of actual to expected sales, or null if it had none."""
        in_period = age.between(min_age, min_age + days - 1)
        observed, expected = (
            F.sum(when(in_period, x)).over(global_window)
            for x in (actual, col("usual"))
        )
        return (observed + _PRIOR_SALES) / (expected + _PRIOR_SALES)

    # Last year's level shift into these weeks is partly noise, so damp it with a square root.
    seasonal_factor = sqrt(
        level_ratio(YEAR_DAYS, TEST_DAYS)
        / level_ratio(YEAR_DAYS + TEST_DAYS, LEVEL_DAYS)
    )
    recent_level = level_ratio(TEST_DAYS, LEVEL_DAYS)
    predicted = (
        col("usual")
        * coalesce(recent_level, lit(1))
        * coalesce(seasonal_factor, lit(1))
    )
    return (
        with_expected.withColumn("predicted", predicted)
        .filter((age < TEST_DAYS) & col("baseline").isNotNull())
        .select("fecha", "hora", "actual", "baseline", "predicted")
        .orderBy("fecha", "hora")
    )


def _count_hourly_sales(fact: DataFrame) -> DataFrame:
    """Count sales per hour for every day with sales, filling missing hours with zero."""
    return (
        fact.groupBy(
            date_of("fecha_hora").alias("fecha"), hour("fecha_hora").alias("hora")
        )
        .count()
        .groupBy("fecha")
        .agg(map_from_entries(collect_list(struct("hora", "count"))).alias("sales"))
        .withColumn("hora", explode(sequence(lit(0), lit(23))))
        .select(
            "fecha",
            "hora",
            coalesce(try_element_at("sales", "hora"), lit(0)).alias("actual"),
        )
    )
