"""Queries that merge feeds into copies of the stored tables. Input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillworks.operators.cleaning import clean_sales
from tillworks.operators.merging import with_merge_action
from tillworks.plans import incremental, outputs
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.sql_parts import (
    CATALOGUE_CTE,
    CLEAN_SALES_CTE,
    DAILY_AGGREGATES,
    breakdown_sql,
)
from tillworks.runtime import staging
from tillworks.sources.catalog import publish_star
from tillworks.sources.tables import FACT, PRODUCTS, SUPPLIERS, Tables
from tillworks.sources.updates import updating
from tillworks.sources.warehouse import Table, Warehouse

_FEED_CTE = (
    f"{CLEAN_SALES_CTE}, feed as (select * from clean where venta_id is not null)"
)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales, and return the fact table with each row's merge action."""
    tables = Tables(spark, data_dir)
    warehouse = _seed_warehouse(FACT, tables.fact)
    with updating(warehouse) as update, staging(spark) as stage:
        unused_columns = "secuencia", "recibido", "categoria", "proveedor_id"
        clean_df = clean_sales(
            tables.raw, in_place=True, park=lambda df: stage(df.drop(*unused_columns))
        )
        feed_df = incremental.merge_sales(update, clean_df, tables.products)
    return to_output_types(
        with_merge_action(warehouse.read(FACT), tables.fact, feed_df, "venta_id")
    )


FACT_UPSERT_SQL = f"""
with {_FEED_CTE},
merged as (
    select *, 'kept' as action from fact_ventas anti join feed using (venta_id)
    union all
    select venta_id, fecha_hora,
        (select min(producto_id) from dim_productos known where known.producto = feed.producto),
        cantidad, precio_unit, total, hora, dia_sem, mes, semana,
        if(venta_id in (select venta_id from fact_ventas), 'updated', 'inserted')
    from feed
)
select * replace (precio_unit::double as precio_unit, total::double as total) from merged
"""


def product_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new product names into the product dimension, preserving existing ids."""
    tables = Tables(spark, data_dir)
    warehouse = _seed_warehouse(PRODUCTS, tables.products)
    with updating(warehouse) as update:
        inserted_df = incremental.merge_products(update, clean_sales(tables.raw))
    is_new = col("producto_id") >= lit(inserted_df.agg(F.min("producto_id")).first()[0])
    return to_output_types(
        warehouse.read(PRODUCTS).withColumn("is_new", coalesce(is_new, lit(False)))
    )


PRODUCT_DIMENSION_MERGE_SQL = f"""
with {CATALOGUE_CTE}
select * replace (precio_referencia::double as precio_referencia), false as is_new
from dim_productos
union all
select (select coalesce(max(producto_id), 0) from dim_productos)
        + row_number() over (order by producto_id),
    producto, categoria, precio_referencia, proveedor_id, true
from catalogue anti join dim_productos using (producto)
where producto is not null
"""


def supplier_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a feed of late, duplicate and out-of-order changes into the supplier dimension."""
    tables = Tables(spark, data_dir)
    warehouse = _seed_warehouse(SUPPLIERS, tables.suppliers)
    with updating(warehouse) as update:
        changes_df = incremental.merge_suppliers(update, tables.supplier_changes)
    return with_merge_action(
        warehouse.read(SUPPLIERS), tables.suppliers, changes_df, "proveedor_id"
    )


SUPPLIER_MASTER_UPSERT_SQL = """
select *, 'kept' as action from dim_proveedores anti join proveedores_cambios using (proveedor_id)
union all
select proveedor_id, nombre, ciudad, telefono,
    if(proveedor_id in (select proveedor_id from dim_proveedores), 'updated', 'inserted')
from proveedores_cambios where proveedor_id is not null
qualify row_number() over (partition by proveedor_id order by modificado desc, cambio_id desc) = 1
"""


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the dates affected by the feed, and return the stored daily summary."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    with updating(warehouse) as update:
        refreshed_dates_df = incremental.refresh_daily_summary(
            update, clean_sales(tables.raw), tables.fact
        )
    return to_output_types(
        warehouse.read(outputs.DAILY_SUMMARY)
        .drop("num_ventas")
        .join(refreshed_dates_df.withColumn("refreshed", lit(True)), "fecha", "left")
        .fillna({"refreshed": False})
    )


DAILY_SUMMARY_INCREMENTAL_SQL = f"""
with {_FEED_CTE},
merged as (
    select * from fact_ventas anti join feed using (venta_id) union all by name select * from feed
),
touched as (
    select fecha from feed
    union
    select fecha_hora::date from fact_ventas semi join feed using (venta_id)
)
select *, fecha in (select fecha from touched) as refreshed
from (select {DAILY_AGGREGATES} from merged group by all)
"""


def etl_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into a published copy of the star schema and return its output breakdown."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    database = "tillworks_merged"
    incremental.import_star(tables, warehouse)
    publish_star(Tables(spark, warehouse.location), database)
    incremental.merge_feed(warehouse, tables.raw, tables.supplier_changes)
    return to_output_types(outputs.output_breakdown(warehouse, database))


ETL_INCREMENTAL_RUN_SQL = breakdown_sql(
    products=PRODUCT_DIMENSION_MERGE_SQL,
    suppliers=SUPPLIER_MASTER_UPSERT_SQL,
    fact=FACT_UPSERT_SQL.replace("dim_productos", "products"),
)


def _seed_warehouse(table: Table, df: DataFrame) -> Warehouse:
    warehouse = new_warehouse(df.sparkSession)
    incremental.import_table(warehouse, table, df)
    return warehouse
