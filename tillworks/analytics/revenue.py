"""Revenue time series.

Windows run over one row per day, week or month, so their size is bounded by the date range. Frames
are row-based: periods without sales are skipped, not zero-filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    month,
    row_number,
    weekofyear,
    when,
    year,
)

from tillworks.functions.calendar import iso_year
from tillworks.functions.money import growth_pct, percent, safe_divide
from tillworks.operators.totals import totals


def revenue_kpis(sales: DataFrame) -> DataFrame:
    """Return one row of top-line KPIs; for empty input, counts are 0 and amounts are null."""
    return totals(totals(sales, "fecha"), trading_days=F.count("*")).select(
        coalesce("transactions", lit(0)).alias("total_transactions"),
        col("revenue").alias("total_revenue"),
        safe_divide("revenue", "transactions").alias("avg_ticket"),
        "min_ticket",
        "max_ticket",
        "trading_days",
    )


def month_keys(by_year: bool) -> dict[str, Column]:
    """Return grouping keys: the stored month (all years combined), or the date's year and month."""
    if by_year:
        return {"anio": year("fecha").alias("anio"), "mes": month("fecha").alias("mes")}
    return {"mes": col("mes")}


def monthly_growth(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Return monthly revenue, growth and running total; `by_year` adds year-on-year growth."""
    keys = month_keys(by_year)
    month_window = Window.orderBy(*keys)
    growth = [
        growth_pct("revenue", lag("revenue").over(month_window)).alias("mom_growth_pct")
    ]
    if by_year:
        prior_year = Window.partitionBy("mes").orderBy("anio").rangeBetween(-1, -1)
        prior_year_revenue = F.sum("revenue").over(prior_year)
        growth.append(growth_pct("revenue", prior_year_revenue).alias("yoy_growth_pct"))
    cumulative = F.sum("revenue").over(month_window).alias("cumulative_revenue")
    return (
        totals(sales, *keys.values())
        .select(*keys, "revenue", "transactions", *growth, cumulative)
        .orderBy(*keys)
    )


def weekly_rolling_revenue(
    sales: DataFrame, weeks: int = 4, by_year: bool = False
) -> DataFrame:
    """Return revenue per ISO week with its rolling average; `by_year` also groups by ISO year."""
    if by_year:
        keys = ["anio_iso", "semana"]
        weekly = totals(
            sales,
            iso_year("fecha").alias("anio_iso"),
            weekofyear("fecha").alias("semana"),
        )
    else:
        keys = ["semana"]
        weekly = totals(sales, "semana")
    rolling_sum, count = _rolling_revenue(keys, weeks)
    rolling_avg = safe_divide(rolling_sum, count).alias(f"rolling_{weeks}w_avg")
    return weekly.select(*keys, "revenue", rolling_avg).orderBy(*keys)


def daily_rolling_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Return daily revenue, its rolling average over trading days and the deviation from it."""
    rolling_sum, count = _rolling_revenue(["fecha"], days)
    return (
        totals(sales, "fecha")
        .select(
            "fecha",
            "revenue",
            "transactions",
            safe_divide(rolling_sum, count).alias(f"rolling_{days}d_avg"),
            safe_divide(col("revenue") * count - rolling_sum, count).alias(
                "deviation_from_avg"
            ),
        )
        .orderBy("fecha")
    )


def best_worst_days(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` and bottom `k` days by revenue.

    Ties are broken by earliest date, and a day can appear in both segments.
    """

    def label_top_k(name: str, sort_order: Column) -> Column:
        row_num = row_number().over(Window.orderBy(sort_order, "fecha"))
        return when(row_num <= k, f"{name}_{k}")

    labels = array(
        label_top_k("top", desc("revenue")), label_top_k("bottom", asc("revenue"))
    )
    return (
        totals(sales, "fecha")
        .withColumn("segments", array_compact(labels))
        .select(
            "fecha", "transactions", "revenue", explode("segments").alias("segment")
        )
        .orderBy("segment", desc("revenue"), "fecha")
    )


def revenue_milestones(
    sales: DataFrame, marks: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Return the first day and each day whose cumulative revenue share rounds to one of `marks`."""
    day_window = Window.orderBy("fecha")
    running = totals(sales, "fecha").withColumns(
        {
            "day_no": row_number().over(day_window),
            "cumulative_revenue": F.sum("revenue").over(day_window),
            "overall": F.sum("revenue").over(Window.partitionBy()),
        }
    )
    is_milestone = percent("cumulative_revenue", "overall", places=0).isin(*marks)
    share = percent("cumulative_revenue", "overall", places=1).alias("cumulative_pct")
    return (
        running.filter(is_milestone | (col("day_no") == 1))
        .select("fecha", "revenue", "cumulative_revenue", share)
        .orderBy("fecha")
    )


def _rolling_revenue(
    order_by: Sequence[str], window_size: int
) -> tuple[Column, Column]:
    """Return the rolling revenue sum and row count; frames are partial at the start."""
    frame = Window.orderBy(*order_by).rowsBetween(1 - window_size, Window.currentRow)
    return F.sum("revenue").over(frame), F.count("*").over(frame)
