"""Score sales for anomalies against product baselines to flag likely point-of-sale errors.

All component scores are in standard deviations. Centres and spreads are estimated from percentiles,
so they are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    transform,
    when,
    zip_with,
)

from tillworks.operators.joins import lookup
from tillworks.runtime import checkpoint

FEATURE_NAMES = ("price", "quantity", "total", "hour")
REVIEW_THRESHOLD = 5.0
# Penalty for an invalid value, such as a negative price, added to the score of its magnitude.
INVALID_VALUE_SCORE = 10.0

# Minimum log-scale spread: prices vary by about 10% in promotions, quantities by far more.
_MIN_SPREAD = {"precio_unit": 0.1, "cantidad": 0.5}
_TOTAL_SPREAD = 0.05
# The distance between the 10th and the 90th percentile of a normal distribution.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Products with fewer sales than this fall back to the catalogue price and the minimum spreads.
_MIN_SALES = 10
# Weight of the prior, in sales, that smooths a product's hourly counts towards the overall pattern.
_HOUR_PRIOR_SALES = 24
# Typical spread of a product's log hourly sales within a day.
_HOUR_SPREAD = 1.0


def unusual_sale_scores(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return four component scores, their Euclidean norm `score` and a `reason` for each sale.

    The reason is the feature with the highest component score, or null if `score` is below 5. Sales
    with a null product id are compared with each other. Scores are unbounded, so the worst errors
    rank first.
    """
    baselines = _with_hour_scores(
        checkpoint(_compute_product_baselines(fact, products))
    )
    sales = lookup(
        fact, baselines, "producto_id", spread_by="venta_id", match_nulls=True
    )
    price = col("precio_unit").cast("double")
    quantity = col("cantidad")
    # A non-positive price or quantity is scored separately, so do not penalise the total as well.
    expected_total = F.abs(price * quantity)
    total_ratio = when(
        expected_total > 0, col("total").cast("double") / expected_total
    ).otherwise(1)
    component_scores = {
        "price_score": _log_distance(price, *_baseline_columns("price")),
        "quantity_score": _log_distance(quantity, *_baseline_columns("quantity")),
        "total_score": _log_distance(total_ratio, lit(0), lit(_TOTAL_SPREAD)),
        "hour_score": coalesce(get("hour_scores", "hora"), lit(INVALID_VALUE_SCORE)),
    }
    max_score = greatest(*component_scores)
    top_feature = coalesce(
        *[when(col(f"{name}_score") == max_score, name) for name in FEATURE_NAMES]
    )
    return (
        sales.withColumns(component_scores)
        .select("venta_id", "producto_id", *component_scores)
        .withColumn(
            "score", sqrt(sum(col(name) * col(name) for name in component_scores))
        )
        .withColumn("reason", when(col("score") >= REVIEW_THRESHOLD, top_feature))
    )


def _baseline_columns(feature: str) -> tuple[Column, Column]:
    return col(f"{feature}_centre"), col(f"{feature}_spread")


def _log_distance(value: Column, centre: Column, spread: Column) -> Column:
    distance = coalesce(F.abs(log(F.abs(value)) - centre) / spread, lit(0.0))
    return when(value > 0, distance).otherwise(INVALID_VALUE_SCORE + distance)


def _compute_product_baselines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's hourly sales and the centre and spread of its log price and quantity."""
    deciles = [
        percentile_approx(log(name), [0.1, 0.5, 0.9], 200).alias(name)
        for name in _MIN_SPREAD
    ]
    hourly_counts = array(*[count_if(col("hora") == hour) for hour in range(24)])
    product_stats = fact.groupBy("producto_id").agg(
        F.count("*").alias("sales"), *deciles, hourly_counts.alias("hour_sales")
    )
    has_enough_sales = col("sales") >= _MIN_SALES

    def estimate_spread(name: str) -> Column:
        observed_spread = when(
            has_enough_sales, (col(name)[2] - col(name)[0]) / _INTERDECILE_RANGE_SIGMAS
        )
        return greatest(observed_spread, lit(_MIN_SPREAD[name]))

    fallback_log_price = when(~has_enough_sales, log("precio_referencia"))
    return product_stats.join(products, "producto_id", "left").select(
        "producto_id",
        "hour_sales",
        coalesce(fallback_log_price, col("precio_unit")[1]).alias("price_centre"),
        estimate_spread("precio_unit").alias("price_spread"),
        col("cantidad")[1].alias("quantity_centre"),
        estimate_spread("cantidad").alias("quantity_spread"),
    )


def _with_hour_scores(baselines: DataFrame) -> DataFrame:
    """Score each hour's rarity relative to the product's peak hour, using leave-one-out counts."""
    hourly_totals = baselines.agg(
        *[F.sum(col("hour_sales")[hour]) for hour in range(24)]
    ).first()
    smoothed_totals = [sales or 1 for sales in hourly_totals]
    prior = lit(
        [_HOUR_PRIOR_SALES * sales / sum(smoothed_totals) for sales in smoothed_totals]
    )
    leave_one_out_counts = zip_with(
        "hour_sales",
        prior,
        lambda count, pseudocount: greatest(count - 1, lit(0)) + pseudocount,
    )
    peak = array_max("hour_sales")
    scores = transform("hour_sales", lambda sales: log(peak / sales) / _HOUR_SPREAD)
    scored = baselines.withColumn("hour_sales", leave_one_out_counts).withColumn(
        "hour_scores", scores
    )
    return scored.drop("hour_sales")
