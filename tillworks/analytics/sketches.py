"""Approximate aggregates from fixed-size, mergeable sketches, which avoid a full shuffle."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tillworks.functions.calendar import date_of, month_start
from tillworks.functions.money import coalesce_zero
from tillworks.operators.joins import lookup

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14


def ticket_quantiles(
    fact: DataFrame, products: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and upper percentiles of ticket size per category and month.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    categories = products.select("producto_id", "categoria")
    sales = lookup(fact, categories, "producto_id", spread_by="venta_id", how="inner")
    ticket = col("total").cast("double")
    estimates = percentile_approx(
        ticket, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        sales.groupBy("categoria", month_start("fecha_hora").alias("month_start"))
        .agg(count("*").alias("transactions"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def daily_sku_sketches(fact: DataFrame) -> DataFrame:
    """Count each day's sales with a non-null product ID and build an HLL sketch of those IDs."""
    return (
        fact.filter(col("producto_id").isNotNull())
        .groupBy(date_of("fecha_hora").alias("fecha"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("producto_id", REGISTER_BITS).alias("sketch"),
        )
    )


def active_skus_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per day, month, year and overall from the daily sketches."""
    period_starts = {
        "day": col("fecha"),
        "month": trunc("fecha", "month"),
        "year": trunc("fecha", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return _merge_sketches(
        sketches.select("*", inline(array(*periods))), "grain", "period_start"
    )


def active_skus_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct products in an inclusive date range without scanning the fact table."""
    return _merge_sketches(sketches.filter(col("fecha").between(start_date, end_date)))


def frequent_products(
    raw: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find product names that account for at least `min_share` of raw rows per arrival month.

    Counts are accurate to within `error` times the month's row count. Names with a share below
    `min_share - error` are never returned.
    """
    # Sketch error is below 3.5 / num_counters, half of `error`; the threshold uses the other half.
    num_counters = math.ceil(7 / error)
    threshold = min_share - error / 2
    max_items = math.ceil(1 / (min_share - error))
    top_items = expr(f"approx_top_k(producto, {max_items}, {num_counters})")
    return (
        raw.filter(col("producto").isNotNull())
        .groupBy(month_start("recibido").alias("month_start"))
        .agg(count("*").alias("month_lines"), top_items.alias("leaders"))
        .select("month_start", "month_lines", inline("leaders"))
        .filter(col("count") >= col("month_lines") * threshold)
        .select(
            "month_start",
            col("item").alias("producto"),
            "month_lines",
            col("count").alias("estimated_lines"),
        )
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_skus"),
    )
    return merged.select(*keys, coalesce_zero("transactions"), "active_skus")
