"""Summary tables maintained from a stream of fact rows that may arrive out of order.

There is no watermark, because late sales must always be counted. Summaries keyed only by time use
Spark's streaming state. Those that grow with the product catalogue are merged incrementally into
their target table, which also lets each batch be pre-aggregated before the dimension joins.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    hour,
    row_number,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.analytics.summaries import daily_summary
from tillworks.functions.calendar import month_start, time_segment
from tillworks.operators.totals import product_totals, supplier_totals, totals
from tillworks.runtime import shuffle_partitions, staging
from tillworks.schemas import MONEY_SUM
from tillworks.sources.updates import WarehouseUpdate
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.streaming.sink import publish_batches

LIVE_DAILY_SUMMARY = Table(
    "live_daily_summary", key=("fecha",), partition="year(fecha)"
)
LIVE_HOURLY_TRAFFIC = Table(
    "live_hourly_traffic", key=("window_start",), partition="year(window_start)"
)
LIVE_SUPPLIER_REVENUE = Table(
    "live_supplier_revenue",
    key=("proveedor_id", "month_start"),
    partition="month_start",
)
LIVE_CATEGORY_REVENUE = Table(
    "live_category_revenue", key=("categoria", "last_day"), partition="year(last_day)"
)
LIVE_PRODUCT_REVENUE = Table("live_product_revenue", partition="fecha", rebalance=False)
LIVE_TOP_PRODUCTS = Table(
    "live_top_products", key=("fecha",), partition="trunc(fecha, 'month')"
)


def start_daily_summary(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily summary, updating past days when late sales arrive."""
    return _upsert_changes(
        daily_summary(sales), warehouse, LIVE_DAILY_SUMMARY, interval
    )


def start_hourly_traffic(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain transaction counts and revenue per one-hour tumbling window."""
    window_start = col("window.start")
    hourly_totals = totals(sales, window("fecha_hora", "1 hour")).select(
        window_start.alias("window_start"),
        "transactions",
        "revenue",
        time_segment(hour(window_start)).alias("time_segment"),
    )
    return _upsert_changes(hourly_totals, warehouse, LIVE_HOURLY_TRAFFIC, interval)


def start_supplier_revenue(
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain transaction counts, units and revenue per supplier id and month."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        monthly = product_totals(
            batch_df, products, month_start("fecha").alias("month_start")
        )
        return supplier_totals(monthly, suppliers, "month_start").select(
            *LIVE_SUPPLIER_REVENUE.key,
            col("nombre").alias("supplier"),
            "ciudad",
            "transactions",
            "units",
            "revenue",
        )

    return _start_incremental_aggregation(
        sales,
        warehouse,
        LIVE_SUPPLIER_REVENUE,
        aggregate_batch,
        interval,
        supplier="max",
        ciudad="max",
    )


def start_rolling_category_revenue(
    sales: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    days: int = 7,
) -> StreamingQuery:
    """Maintain rolling category totals over the `days` calendar days ending on each date."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Aggregate by day first to avoid exploding individual sales into overlapping windows.
        daily = totals(
            product_totals(batch_df, products, "fecha"), "categoria", "fecha"
        )
        window_end = explode(
            array(*[date_add("fecha", offset) for offset in range(days)])
        )
        window_totals = totals(
            daily.withColumn("last_day", window_end), *LIVE_CATEGORY_REVENUE.key
        )
        return window_totals.select(
            *LIVE_CATEGORY_REVENUE.key, "transactions", "revenue"
        )

    return _start_incremental_aggregation(
        sales, warehouse, LIVE_CATEGORY_REVENUE, aggregate_batch, interval
    )


def start_top_products(
    sales: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top `k` product names by revenue for each day.

    Daily revenue is also stored for every name, since a late sale can move any into the top `k`.
    """
    product_names = products.select("producto_id", "producto").dropna()
    # Spark also applies the rank limit before the shuffle, so no task collects all of a day's rows.
    rank = row_number().over(
        Window.partitionBy("fecha").orderBy(desc("revenue"), "producto")
    )

    def rank_changed_days(update: WarehouseUpdate, batch_df: DataFrame) -> None:
        with staging(update.spark) as stage:
            revenue_df = stage(
                product_totals(batch_df, product_names, "fecha")[
                    "fecha", "producto", "revenue"
                ]
            )
            partitions = None
            if warehouse.has(LIVE_PRODUCT_REVENUE):
                partitions = LIVE_PRODUCT_REVENUE.partitions_of(revenue_df)
                revenue_df = revenue_df.union(
                    warehouse.read(LIVE_PRODUCT_REVENUE, partitions, revenue_df.schema)
                )
            total_revenue = F.sum("revenue").cast(MONEY_SUM).alias("revenue")
            daily = revenue_df.groupBy("fecha", "producto").agg(total_revenue)
            # Write each day's file from one task; a day has at most one row per product name.
            daily = daily.repartition(shuffle_partitions(update.spark), "fecha")
            daily = update.replace(LIVE_PRODUCT_REVENUE, daily, partitions)
        ranked = daily.select("fecha", rank.alias("place"), "producto", "revenue")
        changed_days = daily.select("fecha").distinct()
        update.upsert(
            LIVE_TOP_PRODUCTS, ranked.filter(col("place") <= k), replacing=changed_days
        )

    return publish_batches(
        sales, warehouse, LIVE_TOP_PRODUCTS.name, rank_changed_days, interval
    )


def _upsert_changes(
    aggregated: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    def upsert_batch(update: WarehouseUpdate, batch_df: DataFrame) -> None:
        with staging(update.spark) as stage:
            update.upsert(table, stage(batch_df) if warehouse.has(table) else batch_df)

    return publish_batches(aggregated, warehouse, table.name, upsert_batch, interval)


def _start_incremental_aggregation(
    sales: DataFrame,
    warehouse: Warehouse,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    interval: str | None,
    **agg_functions: str,
) -> StreamingQuery:
    def merge_batch(update: WarehouseUpdate, batch_df: DataFrame) -> None:
        with staging(update.spark) as stage:
            update.accumulate(table, stage(aggregate_batch(batch_df)), **agg_functions)

    return publish_batches(sales, warehouse, table.name, merge_batch, interval)
