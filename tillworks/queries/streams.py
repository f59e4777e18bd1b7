"""Queries that run the streaming jobs until all available input files are processed.

A large backlog is split into batches: by file count where ordering does not matter, and by
`secuencia` range for the raw feed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.operators.totals import product_totals
from tillworks.plans.outputs import output_breakdown
from tillworks.queries.cleaning import CLEAN_SALES_SQL
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.ingestion import PARSED_LINES_CTE
from tillworks.queries.loading import PRODUCT_DIMENSION_SQL, SALES_FACT_SQL
from tillworks.queries.merges import SUPPLIER_MASTER_UPSERT_SQL
from tillworks.queries.sql_parts import (
    CATALOGUE_CTE,
    DAILY_AGGREGATES,
    MONTH_START,
    PRODUCT_SALES_CTE,
    SUPPLIER_SALES_CTE,
    breakdown_sql,
    segment_sql,
)
from tillworks.sources.tables import (
    CSV_LINES,
    FACT,
    RAW_SALES,
    SUPPLIER_CHANGES,
    Tables,
)
from tillworks.streaming import alerts, ingest, load, summaries
from tillworks.streaming.feed_order import LINES_PER_BATCH

FILES_PER_BATCH = 2000


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as a stream and return the per-file ingestion log."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    lines_stream = tables.stream(CSV_LINES, FILES_PER_BATCH)
    ingest.start_line_ingest(lines_stream, warehouse).awaitTermination()
    return warehouse.read(ingest.FILE_LOG)


STREAM_CSV_INGEST_SQL = f"""
with {PARSED_LINES_CTE}
select archivo, count(*) as line_count, count(*) filter (status = 'ok') as records,
    count(*) filter (status = 'malformed') as malformed,
    count(*) filter (status = 'skipped') as skipped,
    min(venta_id) as min_venta_id, max(venta_id) as max_venta_id
from parsed group by archivo
"""


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed as a stream and return the clean sales table."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    raw_stream = tables.stream(RAW_SALES)
    load.start_cleaning(
        raw_stream, warehouse, lines_per_batch=LINES_PER_BATCH
    ).awaitTermination()
    return to_output_types(warehouse.read(load.CLEAN_SALES))


STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into an empty star schema and return its products with sales totals."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    raw_stream = tables.stream(RAW_SALES)
    load.start_star_load(
        raw_stream, warehouse, lines_per_batch=LINES_PER_BATCH
    ).awaitTermination()
    star = Tables(spark, warehouse.location)
    totals_df = product_totals(star.fact, star.products)
    return to_output_types(
        totals_df, *schemas.PRODUCTS.names, "transactions", "revenue"
    )


STREAM_STAR_LOAD_SQL = f"""
with {CATALOGUE_CTE}
select catalogue.*, count(*) as transactions, sum(total)::double as revenue
from clean join catalogue on clean.producto is not distinct from catalogue.producto
group by all
"""


def stream_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and supplier changes into a new star schema and return its output breakdown."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    database = "tillworks_live"
    load.start_star_load(
        tables.stream(RAW_SALES),
        warehouse,
        lines_per_batch=LINES_PER_BATCH,
        supplier_master=tables.suppliers,
        supplier_changes=tables.stream(SUPPLIER_CHANGES, FILES_PER_BATCH),
        database=database,
    ).awaitTermination()
    return to_output_types(output_breakdown(warehouse, database))


STREAM_ETL_RUN_SQL = breakdown_sql(
    products=PRODUCT_DIMENSION_SQL,
    suppliers=SUPPLIER_MASTER_UPSERT_SQL,
    fact=SALES_FACT_SQL,
)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily summary from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    summaries.start_daily_summary(sales_stream, warehouse).awaitTermination()
    return to_output_types(warehouse.read(summaries.LIVE_DAILY_SUMMARY))


STREAM_DAILY_SUMMARY_SQL = f"select {DAILY_AGGREGATES} from fact_ventas group by all"


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute transactions and revenue per hourly window from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    summaries.start_hourly_traffic(sales_stream, warehouse).awaitTermination()
    return to_output_types(warehouse.read(summaries.LIVE_HOURLY_TRAFFIC))


STREAM_HOURLY_TRAFFIC_SQL = f"""
select date_trunc('hour', fecha_hora) as window_start, count(*) as transactions,
    sum(total)::double as revenue, {segment_sql("hour(fecha_hora)")} as time_segment
from fact_ventas group by all
"""


def stream_supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly revenue per supplier from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    summaries.start_supplier_revenue(
        sales_stream, tables.products, tables.suppliers, warehouse
    ).awaitTermination()
    return to_output_types(warehouse.read(summaries.LIVE_SUPPLIER_REVENUE))


STREAM_SUPPLIER_REVENUE_SQL = f"""
with {SUPPLIER_SALES_CTE}
select proveedor_id, {MONTH_START} as month_start, nombre as supplier, ciudad,
    count(*) as transactions, sum(cantidad)::bigint as units, sum(total)::double as revenue
from supplied group by all
"""


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each day's top five product names by revenue from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    summaries.start_top_products(
        sales_stream, tables.products, warehouse
    ).awaitTermination()
    return to_output_types(warehouse.read(summaries.LIVE_TOP_PRODUCTS))


STREAM_TOP_PRODUCTS_SQL = f"""
with {PRODUCT_SALES_CTE}
select fecha, row_number() over (partition by fecha order by sum(total) desc, producto) as place,
    producto, sum(total)::double as revenue
from sold where producto is not null group by fecha, producto qualify place <= 5
"""


def stream_rolling_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute trailing seven-day revenue per category from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    summaries.start_rolling_category_revenue(
        sales_stream, tables.products, warehouse
    ).awaitTermination()
    return to_output_types(warehouse.read(summaries.LIVE_CATEGORY_REVENUE))


STREAM_ROLLING_CATEGORY_REVENUE_SQL = f"""
with {PRODUCT_SALES_CTE}
select categoria, fecha + ahead::int as last_day, count(*) as transactions,
    sum(total)::double as revenue
from sold, range(7) as days(ahead) group by all
"""


def stream_sales_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 14 days in each product's sales from a sales stream."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sales_stream = tables.stream(FACT, FILES_PER_BATCH)
    alerts.start_gap_alerts(sales_stream, warehouse).awaitTermination()
    return warehouse.read(alerts.GAP_ALERTS)


STREAM_SALES_GAP_ALERTS_SQL = """
select producto_id, fecha_hora as last_sale,
    lead(fecha_hora) over (partition by producto_id order by fecha_hora) as next_sale
from fact_ventas where producto_id is not null
qualify coalesce(next_sale, (select max(fecha_hora) from fact_ventas))
    > last_sale + interval 336 hours
"""
