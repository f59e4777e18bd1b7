"""Four-week demand forecast per product, as a weighted sum of recent and prior-year sales rates.

A single regression is fitted across all products, on earlier forecast origins whose outcome is known
before the test period starts. Weeks are counted backwards: week 0 ends with the latest sale.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from tillworks.functions.calendar import date_of
from tillworks.functions.money import sum_if
from tillworks.runtime import checkpoint

HORIZON_WEEKS = 4
QUARTER_WEEKS = 13
YEAR_WEEKS = 52
TRAINING_ORIGINS = 6

RATE_FEATURES = (
    "last_week",
    "last_month",
    "last_quarter",
    "last_year",
    "same_season",
    "seasonal_step",
)

# Units added to both terms of last year's seasonal ratio to shrink it towards 1 for slow sellers.
_SEASON_PRIOR_UNITS = 50
# Regularises the forecast towards the unweighted mean of the rates when there are few examples.
_RIDGE_PENALTY = 100.0


def product_demand_forecast(fact: DataFrame) -> DataFrame:
    """Return predicted and actual units for the latest four weeks, per product with earlier sales.

    `baseline_units` is the naive forecast for comparison: units sold in the preceding four weeks.
    """
    examples = checkpoint(_build_examples(fact))
    is_test = col("origin") == HORIZON_WEEKS
    # Treat a product with no sales in the last quarter as discontinued.
    is_active = col("last_quarter") > 0
    weights = _fit_ridge_regression(examples.filter(~is_test & is_active))
    weighted_sum = sum(
        col(feature) * weight for feature, weight in zip(RATE_FEATURES, weights)
    )
    predicted = when(is_active, greatest(weighted_sum, lit(0.0))).otherwise(0.0)
    return examples.filter(is_test).select(
        "producto_id",
        "actual_units",
        "baseline_units",
        predicted.alias("predicted_units"),
    )


def _build_examples(fact: DataFrame) -> DataFrame:
    """Build rate features and target units per product and forecast `origin` (in weeks ago)."""
    latest_date = fact.agg(date_of(F.max("fecha_hora"))).scalar()
    weekly_units = (
        fact.filter(col("producto_id").isNotNull() & (col("cantidad") > 0))
        .withColumn("week", floor(datediff(latest_date, date_of("fecha_hora")) / 7))
        .groupBy("producto_id", "week")
        .agg(F.sum("cantidad").alias("units"))
    )
    origins = [HORIZON_WEEKS * (i + 1) for i in range(TRAINING_ORIGINS + 1)]
    lag_weeks = col("week") - col("origin")
    weeks_on_sale = F.max(lag_weeks) + 1

    def sum_units(min_lag: int, weeks: int) -> Column:
        return sum_if(lag_weeks.between(min_lag, min_lag + weeks - 1), "units")

    def sales_rate(min_lag: int, weeks: int) -> Column:
        """Return mean units per horizon, excluding weeks before the product's first sale."""
        observed_weeks = least(lit(weeks), weeks_on_sale - min_lag)
        return when(
            observed_weeks > 0,
            sum_units(min_lag, weeks) / observed_weeks * HORIZON_WEEKS,
        )

    # Compare last year's horizon, padded on both sides, with the quarter before that horizon.
    season_rate = sales_rate(YEAR_WEEKS - 2 * HORIZON_WEEKS, 3 * HORIZON_WEEKS)
    preseason_rate = sales_rate(YEAR_WEEKS, QUARTER_WEEKS)
    seasonal_ratio = (season_rate + _SEASON_PRIOR_UNITS) / (
        preseason_rate + _SEASON_PRIOR_UNITS
    )
    return (
        weekly_units.withColumn("origin", explode(lit(origins)))
        .groupBy("producto_id", "origin")
        .agg(
            sum_units(-HORIZON_WEEKS, HORIZON_WEEKS).alias("actual_units"),
            sum_units(0, HORIZON_WEEKS).alias("baseline_units"),
            sales_rate(0, 1).alias("last_week"),
            sales_rate(0, HORIZON_WEEKS).alias("last_month"),
            sales_rate(0, QUARTER_WEEKS).alias("last_quarter"),
            sales_rate(0, YEAR_WEEKS).alias("last_year"),
            coalesce(season_rate, sales_rate(0, YEAR_WEEKS)).alias("same_season"),
            (sales_rate(0, QUARTER_WEEKS) * coalesce(seasonal_ratio, lit(1))).alias(
                "seasonal_step"
            ),
        )
        .filter(col("last_week").isNotNull())
    )


def _fit_ridge_regression(examples: DataFrame) -> list[float]:
    """Fit a weighted ridge regression of actual units on the rates in one aggregation pass."""
    # The variance of a count grows with its size, so high-volume examples are down-weighted.
    terms = (*RATE_FEATURES, "actual_units")
    moment_exprs = [
        expr(f"sum({a} * {b} / (1 + last_year))") for a in RATE_FEATURES for b in terms
    ]
    moments = np.nan_to_num(
        np.array(examples.agg(*moment_exprs).first(), float)
    ).reshape(len(RATE_FEATURES), -1)
    gram = moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(RATE_FEATURES))
    return np.linalg.solve(
        gram, moments[:, -1] + _RIDGE_PENALTY / len(RATE_FEATURES)
    ).tolist()
