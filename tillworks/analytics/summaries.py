"""Summaries of clean sales, by the names and categories written on the sales themselves."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    lit,
    min_by,
    row_number,
    when,
)

from tillworks.functions.money import coalesce_zero, safe_divide
from tillworks.operators.ordering import with_row_number
from tillworks.operators.totals import as_totals, totals
from tillworks.runtime import checkpoint

_MIN_SEQUENCE = -(2**63)


def daily_summary(sales: DataFrame) -> DataFrame:
    """Per day: sales with an id, revenue, the mean ticket of all sales, and units.

    The result is unordered, so that it serves streams as well.
    """
    return incremental_daily_summary(sales).drop("num_ventas")


def incremental_daily_summary(sales: DataFrame) -> DataFrame:
    """The daily summary plus `num_ventas`, the number of all sales, so that more can be added."""
    return _aggregate_with_id_count(sales, "fecha").select(
        "fecha",
        col("identified").alias("num_transacciones"),
        col("revenue").alias("ingresos"),
        safe_divide("revenue", "transactions").alias("ticket_promedio"),
        col("units").alias("unidades"),
        col("transactions").alias("num_ventas"),
    )


def update_daily_summary(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """An extensible daily summary after further sales."""
    measures = {
        "num_transacciones": "identified",
        "ingresos": "revenue",
        "unidades": "units",
        "num_ventas": "transactions",
    }
    both = summary.unionByName(incremental_daily_summary(sales))
    return incremental_daily_summary(both.withColumnsRenamed(measures))


def headline_summary(clean: DataFrame) -> DataFrame:
    """One row with the number of sales, their revenue and the mean ticket."""
    return totals(clean).select(*_summary_metrics())


def top_products(clean: DataFrame, k: int = 5) -> DataFrame:
    """The `k` product names with most revenue, whatever their category."""
    return _rank_by_revenue(clean, "producto").limit(k)


def category_revenue(clean: DataFrame) -> DataFrame:
    """All categories by falling revenue."""
    return _rank_by_revenue(clean, "categoria")


def peak_hours(clean: DataFrame, k: int = 5) -> DataFrame:
    """The `k` busiest hours; here `transactions` counts only sales that have an id."""
    return (
        _aggregate_with_id_count(clean, "hora")
        .select("hora", "identified", *_summary_metrics())
        .select(
            "hora", col("identified").alias("transactions"), "revenue", "avg_ticket"
        )
        .orderBy(desc("transactions"), "hora")
        .limit(k)
    )


def load_totals(clean: DataFrame) -> DataFrame:
    """Totals by day and hour (`by_time`) and by name and category, from one pass over the sales.

    Those by time have `units`. Those by name have the `secuencia`, price and supplier of their
    first sale, so products can be described and numbered from them as from the sales.
    """
    by_time = col("by_time")
    keys = {name: when(by_time, col(name)) for name in ("fecha", "hora")}
    keys |= {name: when(~by_time, col(name)) for name in ("producto", "categoria")}
    # A line without a position comes first, as it does in a sort.
    line = when(~by_time, coalesce("secuencia", lit(_MIN_SEQUENCE)))
    first = {
        name: min_by(name, line)
        for name in ("secuencia", "precio_unit", "proveedor_id")
    }
    twice = as_totals(clean).withColumn("by_time", explode(lit([True, False])))
    twice = twice.withColumns({**keys, "units": when(by_time, col("units"))})
    return _aggregate_with_id_count(twice, "by_time", *keys, **first).select(
        "by_time", *keys, "identified", "transactions", "units", "revenue", *first
    )


def load_summary(stored_totals: DataFrame) -> DataFrame:
    """The headline, top products, categories and peak hours of `load_totals`, as one table."""
    by_time = stored_totals.filter("by_time")
    by_name = stored_totals.filter("not by_time")

    def section(name: str, rows: DataFrame, label: Column) -> DataFrame:
        return rows.select(
            lit(name).alias("section"),
            col("place").cast("bigint"),
            label.alias("label"),
            "transactions",
            "revenue",
            "avg_ticket",
        )

    def ranked(few: DataFrame, measure: str, label: str) -> DataFrame:
        return few.withColumn(
            "place", row_number().over(Window.orderBy(desc(measure), label))
        )

    # Tills may type any number of categories, so these are not ranked in one task.
    categories = with_row_number(
        category_revenue(by_name), [desc("revenue"), "categoria"], "place"
    )
    products = ranked(top_products(by_name), "revenue", "producto")
    hours = ranked(peak_hours(by_time), "transactions", "hora")
    sections = [
        section(
            "headline",
            headline_summary(by_time).withColumn("place", lit(1)),
            lit("all"),
        ),
        section("top_product", products, col("producto")),
        section("category", categories, col("categoria")),
        section("peak_hour", hours, format_string("%02d:00", "hora")),
    ]
    return reduce(DataFrame.unionByName, sections)


def category_revenue_drift(clean: DataFrame) -> DataFrame:
    """Category revenue as written on the sales, against that of the products' first categories."""
    written = checkpoint(
        totals(clean, "producto", "categoria", first_line=F.min("secuencia")).select(
            "producto", "categoria", "first_line", "revenue"
        )
    )
    assigned = (
        written.groupBy("producto")
        .agg(
            min_by("categoria", "first_line").alias("categoria"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("categoria")
        .agg(F.sum("revenue").alias("dimension_revenue"))
    )
    return (
        written.filter(col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(F.sum("revenue").alias("revenue"))
        .join(assigned, "categoria", "left")
        .select("categoria", "revenue", coalesce_zero("dimension_revenue"))
        .withColumn("difference", col("revenue") - col("dimension_revenue"))
    )


def _aggregate_with_id_count(
    sales: DataFrame, *keys: str, **extra: Column
) -> DataFrame:
    """Totals that also count the sales that have an id."""
    is_summary = "identified" in sales.columns
    identified = F.sum("identified") if is_summary else count("venta_id")
    return totals(sales, *keys, identified=identified, **extra)


def _summary_metrics() -> list[Column]:
    return [
        coalesce_zero("transactions"),
        col("revenue"),
        safe_divide("revenue", "transactions").alias("avg_ticket"),
    ]


def _rank_by_revenue(sales: DataFrame, key: str) -> DataFrame:
    named = totals(sales.filter(col(key).isNotNull()), key)
    return named.select(key, *_summary_metrics()).orderBy(desc("revenue"), key)
