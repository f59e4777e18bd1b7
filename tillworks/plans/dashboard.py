"""Build the feeds for the four dashboard pages. All share one long-format schema."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.analytics.products import (
    PRODUCT,
    aggregate_by_product_name,
    with_abc_class,
)
from tillworks.analytics.sketches import daily_sku_sketches
from tillworks.analytics.summaries import top_products
from tillworks.analytics.suppliers import aggregate_by_supplier
from tillworks.functions.money import coalesce_zero
from tillworks.operators.totals import product_totals, totals
from tillworks.runtime import run_concurrently, staging
from tillworks.sources.tables import Tables
from tillworks.sources.warehouse import Table, Warehouse

OVERVIEW_FEED = Table("dashboard_overview")
PRODUCTS_FEED = Table("dashboard_products")
TIME_FEED = Table("dashboard_time")
SUPPLIERS_FEED = Table("dashboard_suppliers")
SKU_SKETCHES = Table("daily_sku_sketches")

TOP_PRODUCTS = 20


def refresh_dashboard(
    spark: SparkSession, star_path: str, output_path: str
) -> DataFrame:
    """Overwrite the four page feeds at `output_path` and return the union of their stored rows.

    The fact table is scanned only twice: once to aggregate by time and once by product.
    """
    tables = Tables(spark, star_path)
    warehouse = Warehouse(spark, output_path)
    with staging(spark) as stage:
        grains = [("mes", "semana", "dia_sem", "hora"), ("producto_id",)]
        by_time, by_product = run_concurrently(
            spark, [partial(stage, totals(tables.fact, *grain)) for grain in grains]
        )
        page_builders = {
            PRODUCTS_FEED: partial(products_page, by_product, tables.products),
            SUPPLIERS_FEED: partial(
                suppliers_page, by_product, tables.products, tables.suppliers
            ),
            OVERVIEW_FEED: partial(overview_page, by_time, by_product, tables.products),
            TIME_FEED: partial(time_page, by_time),
        }

        def write_feed(feed: Table) -> DataFrame:
            return warehouse.replace(feed, page_builders[feed]())

        feeds = run_concurrently(
            spark, [partial(write_feed, feed) for feed in page_builders]
        )
    return _union_panels(*feeds)


def store_sku_sketches(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the daily sketches used to count distinct active products for a date filter."""
    return warehouse.replace(SKU_SKETCHES, daily_sku_sketches(fact))


def overview_page(
    by_time: DataFrame, by_product: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the KPI, monthly trend and category panels."""
    return _union_panels(
        _build_panel("kpi", by_time),
        _build_panel("month", by_time, "mes"),
        _build_panel("category", product_totals(by_product, products), "categoria"),
    )


def products_page(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build the top products panel and the category by ABC class matrix."""
    by_name = aggregate_by_product_name(sales, products).select(
        *PRODUCT, "transactions", "revenue"
    )
    return _union_panels(
        _build_panel("top_product", top_products(by_name, TOP_PRODUCTS), "producto"),
        _build_panel("abc", with_abc_class(by_name), "categoria", "abc_class"),
    )


def time_page(sales: DataFrame) -> DataFrame:
    """Build the weekday by hour heatmap, weekday totals and weekly trend panels."""
    return _union_panels(
        _build_panel("heatmap", sales, "dia_sem", "hora"),
        _build_panel("weekday", sales, "dia_sem"),
        _build_panel("week", sales, "semana"),
    )


def suppliers_page(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the supplier contribution and city map panels."""
    by_supplier = aggregate_by_supplier(sales, products, suppliers)
    return _union_panels(
        _build_panel("supplier", by_supplier, "nombre", "ciudad"),
        _build_panel("city", by_supplier, "ciudad"),
    )


def _build_panel(name: str, sales: DataFrame, *keys: str) -> DataFrame:
    label, detail, *_ = [*map(col, keys), lit(None), lit(None)]
    return totals(sales, *keys).select(
        lit(name).alias("panel"),
        label.cast("string").alias("label"),
        detail.cast("string").alias("detail"),
        coalesce_zero("transactions"),
        "revenue",
    )


def _union_panels(*panels: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, panels)
