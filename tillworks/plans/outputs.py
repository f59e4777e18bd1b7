"""Auxiliary tables and extracts for the star schema, and control totals for all outputs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, left, lit, nullif
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.analytics.summaries import incremental_daily_summary
from tillworks.analytics.views import REVENUE_COLUMNS
from tillworks.functions.calendar import date_of
from tillworks.operators.joins import lookup
from tillworks.runtime import run_concurrently
from tillworks.sources import extracts
from tillworks.sources.catalog import (
    DEFAULT_DATABASE,
    read_published_table,
    refresh_published_tables,
)
from tillworks.sources.tables import FACT, STAR_SCHEMA_TABLES
from tillworks.sources.updates import WarehouseUpdate, updating
from tillworks.sources.warehouse import Table, Warehouse


def id_table(name: str) -> Table:
    """Define a table of sale ids, partitioned by id range.

    Nearby ids share a partition, so a batch of mostly recent ids touches few of the 1,024.
    """
    schema = StructType([schemas.FACT["venta_id"]])
    partition_expr = "pmod(shiftright(venta_id, 26), 1024)"
    return Table(
        name,
        schema,
        partition=partition_expr,
        partition_column="tramo",
        rebalance=False,
    )


# Tables maintained by merges and streams: the daily summary, every sale id seen so far, and the
# supplier changes in effect. Each is valid only while a marker with its name is set.
DAILY_SUMMARY = Table("ventas_por_dia", key=("fecha",), partition="year(fecha)")
SEEN_IDS = id_table("fact_ventas_ids")
SUPPLIER_VERSIONS = Table("proveedores_vigentes", schemas.SUPPLIER_CHANGES)
# Marker indicating that the extracts are in sync with the star schema.
EXPORTED = "extracts"

_REVENUE_COLUMNS = {
    "fact_ventas": "total",
    "ventas": "total",
    "resumen_diario": "ingresos",
}


def reset_star(warehouse: Warehouse) -> None:
    """Prepare for a full reload: invalidate auxiliary outputs and truncate the fact table.

    Truncating prevents readers from joining old sales to new product ids.
    """
    with updating(warehouse) as update:
        fact_markers = [
            marker for marker in update.marks if marker.startswith(FACT.name)
        ]
        update.forget(
            DAILY_SUMMARY.name, SUPPLIER_VERSIONS.name, EXPORTED, *fact_markers
        )
    if warehouse.has(FACT):
        warehouse.replace(
            FACT, warehouse.spark.createDataFrame([], FACT.schema).limit(0)
        )
        refresh_published_tables(warehouse, [FACT.name])


def export_sales(warehouse: Warehouse, clean: DataFrame) -> None:
    warehouse.replace(extracts.SALES_EXTRACT, clean.select(*schemas.CLEAN_SALES.names))


def export_days(warehouse: Warehouse, summary: DataFrame) -> None:
    days = summary.select(*schemas.DAILY_SUMMARY.names).orderBy("fecha")
    warehouse.replace(extracts.DAILY_EXTRACT, days)


def export_dimensions(
    warehouse: Warehouse, products: DataFrame, suppliers: DataFrame
) -> None:
    writes = [
        partial(warehouse.replace, extracts.PRODUCTS_EXTRACT, products),
        partial(warehouse.replace, extracts.SUPPLIERS_EXTRACT, suppliers),
    ]
    run_concurrently(warehouse.spark, writes)


def mark_exported(warehouse: Warehouse) -> None:
    with updating(warehouse) as update:
        update.marks[EXPORTED] = 1


def export_star(update: WarehouseUpdate) -> None:
    """Rebuild the daily summary and the four extracts from the stored star schema if stale.

    The sales extract takes each sale's product name, category and supplier from the product
    dimension.
    """
    warehouse = update.warehouse
    update.derive(
        DAILY_SUMMARY, lambda: incremental_daily_summary(warehouse.read(FACT))
    )
    if EXPORTED in update.marks:
        return
    fact, products, suppliers = map(warehouse.read, STAR_SCHEMA_TABLES)
    sales = lookup(fact, products, "producto_id", spread_by="venta_id", in_place=True)
    exports = [
        partial(
            export_sales, warehouse, sales.withColumn("fecha", date_of("fecha_hora"))
        ),
        partial(export_days, warehouse, warehouse.read(DAILY_SUMMARY)),
        partial(export_dimensions, warehouse, products, suppliers),
    ]
    run_concurrently(warehouse.spark, exports)
    update.marks[EXPORTED] = 1


def control_totals(outputs: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Return each output's `name`, `row_count` and the `total` of its revenue column, if any."""
    aggregates = [
        df.agg(lit(name).alias("name"), *_measures(revenue_column))
        for name, (df, revenue_column) in outputs.items()
    ]
    return reduce(DataFrame.unionByName, aggregates)


def view_totals(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return the row count and revenue of each published view, read through the catalog."""
    return control_totals(_read_views(spark, database)).toDF(
        "view_name", "row_count", "revenue"
    )


def output_totals(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Read back a load's tables, extracts and daily view, and return row counts and revenue."""
    daily_view = "v_ventas_diarias"
    outputs = _read_stored_outputs(warehouse) | {
        daily_view: _read_views(warehouse.spark, database)[daily_view]
    }
    return control_totals(outputs).toDF("output_name", "row_count", "revenue")


def output_breakdown(
    warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return row count and revenue by `label` for reconciling every table, extract and view.

    The label is the month for outputs with a date, the city for suppliers, and otherwise the
    category. Empty labels are treated as null, since CSV extracts cannot distinguish the two.
    """

    def get_label(df: DataFrame) -> Column:
        for time_column in {"fecha_hora", "fecha"}.intersection(df.columns):
            return left(date_of(time_column).cast("string"), lit(7))
        return nullif("ciudad" if "ciudad" in df.columns else "categoria", lit(""))

    outputs = _read_stored_outputs(warehouse) | _read_views(warehouse.spark, database)
    aggregates = [
        df.groupBy(lit(name), get_label(df)).agg(*_measures(revenue_column))
        for name, (df, revenue_column) in outputs.items()
    ]
    return reduce(DataFrame.union, aggregates).toDF(
        "output_name", "label", "row_count", "revenue"
    )


def _measures(revenue_column: str | None) -> list[Column]:
    total = (F.sum(revenue_column) if revenue_column else lit(None)).cast(
        schemas.MONEY_SUM
    )
    return [count("*").alias("row_count"), total.alias("total")]


def _read_stored_outputs(
    warehouse: Warehouse,
) -> dict[str, tuple[DataFrame, str | None]]:
    return {
        table.name: (warehouse.read(table), _REVENUE_COLUMNS.get(table.name))
        for table in (*STAR_SCHEMA_TABLES, *extracts.EXTRACTS)
    }


def _read_views(spark: SparkSession, database: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        view: (read_published_table(spark, view, database), revenue_column)
        for view, revenue_column in REVENUE_COLUMNS.items()
    }
