"""Sketch and model queries. Most have no SQL equivalent, so tests check their guarantees."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import sketches
from tillworks.models import (
    anomalies,
    classifier,
    demand,
    elasticity,
    footfall,
    segments,
)
from tillworks.plans.dashboard import store_sku_sketches
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.sql_parts import PRODUCT_SALES_CTE
from tillworks.sources.tables import Tables


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket size per category and month."""
    tables = Tables(spark, data_dir)
    return to_output_types(sketches.ticket_quantiles(tables.fact, tables.products))


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKUs sold per day, month, year and overall from stored daily sketches."""
    daily_sketches = store_sku_sketches(
        Tables(spark, data_dir).fact, new_warehouse(spark)
    )
    return sketches.active_skus_by_period(daily_sketches)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names found in at least 0.5% of a month's raw rows, with estimated counts."""
    return sketches.frequent_products(Tables(spark, data_dir).raw)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the latest four weeks."""
    return demand.product_demand_forecast(Tables(spark, data_dir).fact)


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales per day and hour for the latest four weeks."""
    return to_output_types(
        footfall.hourly_traffic_forecast(Tables(spark, data_dir).fact)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    tables = Tables(spark, data_dir)
    return elasticity.price_elasticity(tables.fact, tables.products)


PRICE_ELASTICITY_SQL = f"""
with {PRODUCT_SALES_CTE},
centred as (
    select categoria, producto_id,
        ln(precio_unit) - avg(ln(precio_unit)) over product as price,
        ln(cantidad) - avg(ln(cantidad)) over product as quantity,
        min(precio_unit) over product < max(precio_unit) over product as varied
    from sold where precio_unit > 0 and cantidad > 0 window product as (partition by producto_id)
)
select categoria, count(*) as transactions, count(distinct producto_id) as skus,
    if(bool_or(varied), regr_slope(quantity, price), null) as elasticity
from centred group by categoria
"""


def product_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by their time-of-day sales profile."""
    return to_output_types(segments.product_time_segments(Tables(spark, data_dir).fact))


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category with a classifier trained on labelled product names."""
    tables = Tables(spark, data_dir)
    return classifier.product_category_classifier(tables.products, tables.categories)


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale for anomalies in price, quantity, total and hour relative to its product."""
    tables = Tables(spark, data_dir)
    return anomalies.unusual_sale_scores(tables.fact, tables.products)
