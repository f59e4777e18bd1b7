"""Product rankings, ABC classification, demand and price analytics.

Rankings treat ids with the same name and category as one product. Catalogue size is unbounded, so
no query here sorts all products, or an entire category, in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    desc,
    lit,
    unix_date,
    when,
    year,
)

from tillworks.functions import bitsets
from tillworks.functions.money import coalesce_zero, percent, safe_divide, sum_if
from tillworks.operators.joins import lookup, with_group_aggregates
from tillworks.operators.ordering import with_running_sums
from tillworks.operators.totals import product_totals, totals
from tillworks.runtime import checkpoint

PRODUCT = ("producto", "categoria")

# Inclusive upper bounds on cumulative revenue share, in percent, for classes A and B.
ABC_LIMITS = (80, 95)


def aggregate_by_product_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product name and category."""
    return totals(product_totals(sales, products), *PRODUCT)


def with_abc_class(
    by_product: DataFrame,
    limits: tuple[float, float] = ABC_LIMITS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each product's revenue share, cumulative share and ABC (Pareto) class.

    The class is based on the rounded cumulative share including the product itself, so a product
    that crosses a limit falls into the next class.
    """
    running = with_running_sums(
        by_product, [desc("revenue"), *PRODUCT], within, revenue=col("revenue")
    )
    shares = running.withColumns(
        {
            "pct_of_total": percent("revenue", "overall_revenue"),
            "cumulative_pct": percent("running_revenue", "overall_revenue"),
        }
    )
    cum_pct = col("cumulative_pct")
    abc_class = (
        when(cum_pct <= limits[0], "A").when(cum_pct <= limits[1], "B").otherwise("C")
    )
    return shares.withColumn("abc_class", abc_class).drop(
        "running_revenue", "overall_revenue"
    )


def product_abc(
    sales: DataFrame, products: DataFrame, limits: tuple[float, float] = ABC_LIMITS
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share, in descending revenue order."""
    revenue = aggregate_by_product_name(sales, products).select(*PRODUCT, "revenue")
    return with_abc_class(revenue, limits).orderBy(desc("revenue"), *PRODUCT)


def abc_matrix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product count and revenue per category and ABC class."""
    return (
        product_abc(sales, products)
        .groupBy("categoria", "abc_class")
        .agg(count("*").alias("skus"), F.sum("revenue").alias("revenue"))
        .orderBy("categoria", "abc_class")
    )


def abc_class_migration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ABC class per year alongside its prior-year class."""
    yearly = totals(
        product_totals(sales, products, year("fecha").alias("anio")), "anio", *PRODUCT
    )
    classified = with_abc_class(
        yearly.select("anio", *PRODUCT, "revenue"), within=["anio"]
    )
    prior_year = Window.partitionBy(*PRODUCT).orderBy("anio").rangeBetween(-1, -1)
    return classified.drop("pct_of_total").withColumn(
        "prev_class", F.max("abc_class").over(prior_year)
    )


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's volume, revenue, per-sale averages and revenue per day with sales."""
    day = unix_date("fecha")
    by_id = product_totals(
        sales,
        products,
        bitsets.word_index(day).alias("word"),
        days=bit_or(bitsets.bit_mask(day)),
    )
    by_name = totals(by_id, *PRODUCT, "word", days=bit_or("days"))
    return (
        totals(by_name, *PRODUCT, days=F.sum(bit_count("days")))
        .select(
            *PRODUCT,
            col("transactions").alias("num_transactions"),
            col("units").alias("units_sold"),
            col("revenue").alias("total_revenue"),
            safe_divide("revenue", "transactions").alias("avg_ticket"),
            safe_divide("units", "transactions").alias("avg_units_per_txn"),
            safe_divide("revenue", "days").alias("revenue_per_trading_day"),
        )
        .orderBy(desc("total_revenue"), *PRODUCT)
    )


def product_rank_in_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue within each category; ties share a rank and leave gaps."""
    revenue = aggregate_by_product_name(sales, products).select(
        "categoria", "producto", "revenue"
    )
    numbered = with_running_sums(
        revenue, [desc("revenue"), "producto"], ["categoria"], place=lit(1)
    )
    ranked = with_group_aggregates(
        numbered,
        ["categoria", "revenue"],
        spread_by="producto",
        rank_in_category=("min", "running_place"),
    )
    return ranked.select(*revenue.columns, "rank_in_category").orderBy(
        "categoria", "rank_in_category", "producto"
    )


def product_rolling_demand(
    sales: DataFrame, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return units and revenue per product id and sales day, with rolling calendar-day sums."""
    # Each window partition holds at most one row per day, regardless of sales volume.
    day_window = Window.partitionBy("producto_id").orderBy("day_no")
    rolling_sums = [
        F.sum(measure)
        .over(day_window.rangeBetween(1 - span, 0))
        .alias(f"{measure}_{span}d")
        for span in spans
        for measure in ("units", "revenue")
    ]
    return (
        totals(sales.filter(col("producto_id").isNotNull()), "producto_id", "fecha")
        .withColumn("day_no", unix_date("fecha"))
        .select("producto_id", "fecha", "units", "revenue", *rolling_sums)
    )


def dormant_products(
    sales: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return products never sold, or last sold at least `idle_days` before the latest sale date."""
    by_product = checkpoint(
        totals(sales, "producto_id", last_sold=F.max("fecha")).select(
            "producto_id", "last_sold", "transactions", "revenue"
        )
    )
    report_date = by_product.agg(F.max("last_sold")).scalar()
    return (
        products.join(by_product, "producto_id", "left")
        .select(
            "producto_id",
            *PRODUCT,
            "last_sold",
            datediff(report_date, "last_sold").alias("idle_days"),
            coalesce_zero("transactions"),
            coalesce_zero("revenue"),
        )
        .filter(col("last_sold").isNull() | (col("idle_days") >= idle_days))
    )


def price_deviation(
    fact: DataFrame, products: DataFrame, tolerance_pct: int = 3
) -> DataFrame:
    """Return each product's price range, exact median price and out-of-tolerance sales counts.

    Only positive prices are included, and the tolerance is relative to the reference price. The
    median is computed from a histogram of distinct prices, which may span many tasks.
    """
    price = col("precio_unit")
    sales_count = col("count")
    valid_sales = fact.filter((price > 0) & col("producto_id").isNotNull())
    price_counts = checkpoint(valid_sales.groupBy("producto_id", "precio_unit").count())
    ref_prices = products.select("producto_id", "precio_referencia")
    histogram = with_running_sums(
        lookup(
            price_counts,
            ref_prices,
            "producto_id",
            spread_by="precio_unit",
            how="inner",
        ),
        order_by=["precio_unit"],
        within=["producto_id"],
        sales=sales_count,
    )
    lower_median = F.min(when(col("running_sales") * 2 >= col("overall_sales"), price))
    upper_median = F.min(when(col("running_sales") * 2 > col("overall_sales"), price))
    ref_price = col("precio_referencia")
    return histogram.groupBy("producto_id", "precio_referencia").agg(
        F.sum(sales_count).alias("transactions"),
        F.min(price).alias("min_price"),
        ((lower_median + upper_median) / 2).alias("median_price"),
        F.max(price).alias("max_price"),
        sum_if(price * 100 < ref_price * (100 - tolerance_pct), "count").alias(
            "sales_below"
        ),
        sum_if(price * 100 > ref_price * (100 + tolerance_pct), "count").alias(
            "sales_above"
        ),
    )
