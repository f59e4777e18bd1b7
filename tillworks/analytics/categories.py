"""Category analytics based on the product dimension. Sales of unknown products are excluded."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    struct,
    when,
)

from tillworks.analytics.revenue import month_keys
from tillworks.functions.calendar import MONTHS, date_of
from tillworks.functions.money import growth_pct, safe_divide, sum_if
from tillworks.operators.joins import join_matching_nulls, lookup
from tillworks.operators.ordering import with_running_sums
from tillworks.operators.totals import product_totals, totals, with_revenue_share
from tillworks.runtime import checkpoint


def category_kpis(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return volume, revenue, revenue share and the count of product names sold per category."""
    by_name = totals(product_totals(sales, products), "categoria", "producto")
    by_category = totals(by_name, "categoria", distinct_skus=count("producto"))
    return (
        with_revenue_share(by_category.drop("min_ticket", "max_ticket"))
        .select(
            "categoria",
            "transactions",
            col("units").alias("units_sold"),
            "revenue",
            safe_divide("revenue", "transactions").alias("avg_ticket"),
            "revenue_share_pct",
            "distinct_skus",
        )
        .orderBy(desc("revenue"), "categoria")
    )


def category_month_pivot(
    sales: DataFrame, products: DataFrame, months: Iterable[int] = range(1, 9)
) -> DataFrame:
    """Pivot category revenue by the given months; `total` also includes unlisted months."""
    month_cols = [
        sum_if(col("mes") == m, "revenue").alias(MONTHS[m - 1]) for m in months
    ]
    return (
        product_totals(sales, products, "mes")
        .groupBy("categoria")
        .agg(*month_cols, F.sum("revenue").alias("total"))
        .orderBy(desc("total"), "categoria")
    )


def category_monthly_trend(
    sales: DataFrame, products: DataFrame, by_year: bool = False
) -> DataFrame:
    """Compare each category's monthly revenue with its previous month with sales.

    A category's first month is labelled flat.
    """
    keys = month_keys(by_year)
    monthly = totals(
        product_totals(sales, products, *keys.values()), "categoria", *keys
    )
    revenue = col("revenue")
    previous = col("prev_month")
    trend = when(revenue > previous, "growth").when(revenue < previous, "decline")
    month_window = Window.partitionBy("categoria").orderBy(*keys)
    return (
        monthly.withColumn("prev_month", lag(revenue).over(month_window))
        .select(
            "categoria",
            *keys,
            revenue,
            previous,
            growth_pct(revenue, previous).alias("mom_growth_pct"),
            trend.otherwise("flat").alias("trend"),
        )
        .orderBy("categoria", *keys)
    )


def milestone_crossing_sales(
    fact: DataFrame, products: DataFrame, marks: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Return the first sale at which each category's cumulative revenue reaches each threshold.

    `marks` are percentages of the category's total revenue. Daily totals identify the days on
    which a threshold can be crossed, so only those days' sales are sorted.
    """
    categories = products.select("producto_id", "categoria")
    day_keys = ["categoria", "fecha"]
    sort_keys = ["fecha_hora", "venta_id"]
    gross_revenue = sum_if(col("total") > 0, "total")
    by_product = product_totals(fact, categories, "fecha", takings=gross_revenue)
    candidates = checkpoint(_find_candidate_crossing_days(by_product, marks))
    # Collect the dates (bounded by the calendar) so a literal filter applies before the lookup.
    dates = [row.fecha for row in candidates.select("fecha").distinct().collect()]
    dated = fact.select(
        "producto_id", date_of("fecha_hora").alias("fecha"), *sort_keys, "total"
    )
    sales = checkpoint(dated.filter(col("fecha").isin(dates)))
    sales = lookup(sales, categories, "producto_id", spread_by="venta_id", how="inner")
    matched_sales = join_matching_nulls(
        sales, candidates.select(*day_keys), day_keys, "left_semi"
    )
    running = with_running_sums(
        matched_sales.select(*day_keys, *sort_keys, "total"),
        sort_keys,
        day_keys,
        revenue=col("total"),
        sales=lit(1),
    )
    sale = struct(
        (col("sales_before") + col("running_sales")).alias("sale_no"),
        (col("opening") + col("running_revenue")).alias("cumulative_revenue"),
        *sort_keys,
    )
    return (
        join_matching_nulls(running, candidates, day_keys)
        .filter(_reaches_threshold(sale["cumulative_revenue"]))
        .groupBy("categoria", "mark")
        .agg(F.min(sale).alias("sale"))
        .select("categoria", "mark", "sale.*")
        .select(
            "categoria",
            "mark",
            "venta_id",
            "fecha_hora",
            "sale_no",
            "cumulative_revenue",
        )
        .orderBy("categoria", "mark")
    )


def _reaches_threshold(revenue: Column) -> Column:
    return revenue * 100 >= col("mark") * col("category_revenue")


def _find_candidate_crossing_days(
    by_product: DataFrame, marks: Sequence[int]
) -> DataFrame:
    """Return the days on which each category may first reach each threshold.

    If all totals are positive, there is exactly one such day. With refunds, cumulative revenue can
    reach the threshold intraday and close below it, so every earlier day whose gross revenue would
    bring it to the threshold is also a candidate.
    """
    day_window = Window.partitionBy("categoria").orderBy("fecha")
    prior_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    daily = (
        totals(by_product, "categoria", "fecha", takings=F.sum("takings"))
        .withColumns(
            {
                "category_revenue": F.sum("revenue").over(
                    Window.partitionBy("categoria")
                ),
                "opening": coalesce(F.sum("revenue").over(prior_days), lit(0)),
                "sales_before": coalesce(
                    F.sum("transactions").over(prior_days), lit(0)
                ),
            }
        )
        .withColumn("highest_opening", F.max("opening").over(day_window))
        .withColumn("mark", explode(lit(list(marks))))
    )
    return daily.filter(
        (col("category_revenue") > 0)
        & _reaches_threshold(col("opening") + col("takings"))
        & ~_reaches_threshold(col("highest_opening"))
    ).select(
        "categoria", "fecha", "mark", "category_revenue", "opening", "sales_before"
    )
