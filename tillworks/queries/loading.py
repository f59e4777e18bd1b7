"""Queries that build, store, publish and export the star schema."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.summaries import daily_summary
from tillworks.operators import modelling
from tillworks.operators.cleaning import clean_sales
from tillworks.operators.joins import join_matching_nulls, lookup
from tillworks.plans import load, outputs
from tillworks.queries.cleaning import CLEAN_SALES_SQL
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.sql_parts import (
    CATALOGUE_CTE,
    CLEAN_SALES_CTE,
    PRODUCT_SALES_CTE,
    ratio_sql,
)
from tillworks.runtime import run_concurrently, staging
from tillworks.sources.catalog import publish_star
from tillworks.sources.drops import IncomingFiles
from tillworks.sources.extracts import SALES_EXTRACT
from tillworks.sources.tables import PRODUCTS, Tables

_KEYED_SALES = (
    "clean join catalogue on clean.producto is not distinct from catalogue.producto"
)


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, model, store, publish and export the raw feed, and return the load summary.

    Tables and views go to the `tillworks_trial` database, so a published star schema is unaffected.
    """
    output_dir = new_warehouse(spark).location
    return to_output_types(
        load.run_load(spark, data_dir, output_dir, database="tillworks_trial").summary
    )


ETL_FULL_RUN_SQL = f"""
with {CLEAN_SALES_CTE},
figures as (
    select 'headline' as section, 'all' as label, count(*) as transactions,
        sum(total) as amount, count(*) as sales
    from clean
    union all
    select 'top_product', producto, count(*), sum(total), count(*) from clean group by all
    union all
    select 'category', categoria, count(*), sum(total), count(*) from clean group by all
    union all
    select 'peak_hour', printf('%02d:00', hora), count(venta_id), sum(total), count(*)
    from clean group by all
)
select section,
    row_number() over (
        partition by section order by if(section = 'peak_hour', transactions, amount) desc, label
    ) as place,
    label, transactions, amount::double as revenue, {ratio_sql("amount", "sales")} as avg_ticket
from figures where label is not null
qualify place <= 5 or section = 'category'
"""


def etl_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files and workbooks over an earlier load, and return each sale with its source file.

    Rows are read from the earlier load's output paths, and `categoria` from the sales extract.
    """
    input_tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    database = "tillworks_drops"
    load.run_load(spark, data_dir, warehouse.location, database=database)
    incoming_files = IncomingFiles.in_tables(
        input_tables.csv_lines, input_tables.workbooks
    )
    load.load_files(
        incoming_files, input_tables.suppliers, warehouse, database=database
    )

    output_tables = Tables(spark, warehouse.location)
    product_names_df = output_tables.products.select("producto_id", "producto")
    sales_df = lookup(
        output_tables.fact,
        product_names_df,
        "producto_id",
        spread_by="venta_id",
        in_place=True,
    )
    for table, column in (
        (SALES_EXTRACT, "categoria"),
        (load.VALIDATED_SALES, "archivo"),
    ):
        sales_df = join_matching_nulls(
            sales_df, warehouse.read(table)["venta_id", column], ["venta_id"]
        )
    return to_output_types(
        sales_df,
        *("venta_id", "fecha_hora", "producto_id", "cantidad", "total"),
        *("producto", "categoria", "archivo"),
    )


class _SimulatedFailure(Exception):
    pass


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load after it writes the product dimension, restart it, and return output totals."""

    def fail_after_products(table_name: str) -> None:
        if table_name == PRODUCTS.name:
            raise _SimulatedFailure

    warehouse = new_warehouse(spark)
    database = "tillworks_drill"
    run_load = partial(
        load.run_load, spark, data_dir, warehouse.location, database=database
    )
    with suppress(_SimulatedFailure):
        run_load(on_stored=fail_after_products)
    run_load()
    return to_output_types(outputs.output_totals(warehouse, database))


ETL_RESTART_SQL = f"""
with {CATALOGUE_CTE},
counted as (
    select ['fact_ventas', 'ventas'] as names, count(*) as row_count, sum(total) as amount
    from clean
    union all
    select ['resumen_diario', 'v_ventas_diarias'], count(distinct fecha), sum(total) from clean
    union all
    select ['dim_productos', 'productos'], count(*), null from catalogue
    union all
    select ['dim_proveedores', 'proveedores'], count(*), null from dim_proveedores
)
select unnest(names) as output_name, row_count, amount::double as revenue from counted
"""


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from cleaned sales, with ids from 1 in first-seen order."""
    return to_output_types(
        modelling.product_dimension(clean_sales(Tables(spark, data_dir).raw))
    )


PRODUCT_DIMENSION_SQL = f"with {CATALOGUE_CTE} select * from catalogue"


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-column dimension from the supplier master, keeping suppliers without sales."""
    return modelling.supplier_dimension(Tables(spark, data_dir).suppliers)


SUPPLIER_DIMENSION_SQL = (
    "select proveedor_id, nombre, ciudad, telefono from dim_proveedores"
)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-column fact table from cleaned sales, replacing product names with ids."""
    *_, fact_df = modelling.build_star(Tables(spark, data_dir).raw)
    return to_output_types(fact_df)


SALES_FACT_SQL = f"""
with {CATALOGUE_CTE}
select venta_id, fecha_hora, producto_id, cantidad, precio_unit::double as precio_unit,
    total::double as total, hora, dia_sem, mes, semana
from {_KEYED_SALES}
"""


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's category and supplier."""
    return to_output_types(
        modelling.product_attribute_history(clean_sales(Tables(spark, data_dir).raw))
    )


PRODUCT_ATTRIBUTE_HISTORY_SQL = f"""
with {CLEAN_SALES_CTE},
flagged as (
    select *, (categoria, proveedor_id) is distinct from lag((categoria, proveedor_id))
        over (partition by producto order by fecha_hora, secuencia) as changed
    from clean where producto is not null and categoria is not null and proveedor_id is not null
),
numbered as (
    select *, sum(changed::int) over (partition by producto order by fecha_hora, secuencia) as run
    from flagged
)
select producto, run::bigint as version_no, categoria, proveedor_id, min(fecha_hora) as valid_from,
    lead(min(fecha_hora)) over (partition by producto order by run) as valid_to,
    count(*) as transactions, sum(total)::double as revenue
from numbered group by producto, run, categoria, proveedor_id
"""


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, and read each sale back joined to its product and supplier."""
    input_tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    load.store_star(
        warehouse,
        load.store_clean_sales(warehouse, input_tables.raw),
        input_tables.suppliers,
    )
    output_tables = Tables(spark, warehouse.location)
    return to_output_types(
        modelling.denormalise_sales(
            output_tables.fact, output_tables.products, output_tables.suppliers
        ),
        *("venta_id", "fecha_hora", "cantidad", "total"),
        *("producto_id", "producto", "categoria"),
        *("proveedor_id", "nombre", "ciudad", "telefono"),
    )


LOAD_STAR_SCHEMA_SQL = f"""
with {CATALOGUE_CTE}
select venta_id, fecha_hora, cantidad, total::double as total,
    catalogue.* exclude (precio_referencia), nombre, ciudad, telefono
from {_KEYED_SALES}
left join dim_proveedores on dim_proveedores.proveedor_id = catalogue.proveedor_id
"""


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema and its three views in the catalog, and query each view's totals."""
    publish_star(Tables(spark, data_dir))
    return to_output_types(outputs.view_totals(spark))


PUBLISH_VIEWS_SQL = f"""
with {PRODUCT_SALES_CTE}
select 'v_ventas_diarias' as view_name, count(distinct fecha_hora::date) as row_count,
    sum(total)::double as revenue
from fact_ventas
union all
select 'v_top_productos', count(distinct [producto, categoria]), sum(total)::double from sold
union all
select 'v_ventas_categoria', count(distinct [categoria]), sum(total)::double from sold
"""


def export_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four CSV extracts, then read back and return the sales extract."""
    tables = Tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    with staging(spark) as stage:
        clean_df = stage(clean_sales(tables.raw))
        products_df = modelling.product_dimension(clean_df)
        suppliers_df = modelling.supplier_dimension(tables.suppliers)
        export_tasks = [
            partial(outputs.export_sales, warehouse, clean_df),
            partial(outputs.export_days, warehouse, daily_summary(clean_df)),
            partial(outputs.export_dimensions, warehouse, products_df, suppliers_df),
        ]
        run_concurrently(spark, export_tasks)
    return to_output_types(warehouse.read(SALES_EXTRACT))


EXPORT_CSV_EXTRACTS_SQL = f"""
select * replace (nullif(producto, '') as producto, nullif(categoria, '') as categoria)
from ({CLEAN_SALES_SQL})
"""
