"""Full load: build the star schema, its views, four CSV extracts and a summary from raw sales."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics.summaries import daily_summary, load_summary, load_totals
from tillworks.operators import cleaning, modelling
from tillworks.plans import outputs
from tillworks.plans.ingest import ingest_files
from tillworks.runtime import run_concurrently, staging, store
from tillworks.sources.catalog import (
    DEFAULT_DATABASE,
    publish_star,
    refresh_published_tables,
)
from tillworks.sources.drops import IncomingFiles
from tillworks.sources.tables import FACT, PRODUCTS, SUPPLIERS, Tables
from tillworks.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# The first occurrence of each sale with its validation result. The valid rows are the clean sales.
VALIDATED_SALES = Table("ventas_revisadas")
UNREADABLE_SALES = Table("ventas_ilegibles")
REJECTED_SALES = Table("ventas_rechazadas")


class UnreadableSalesError(ValueError):
    """Raised in strict mode when a sale's timestamp or quantity cannot be parsed."""


class IncompleteLoadError(RuntimeError):
    """Raised when the fact table's row count differs from the number of clean sales."""


@dataclass(frozen=True)
class CleanSales:
    """Stored clean sales: the 13 clean columns plus `secuencia` and `recibido`."""

    rows: DataFrame
    raw_rows: int
    clean_rows: int

    @property
    def dropped_rows(self) -> int:
        return self.raw_rows - self.clean_rows


@dataclass(frozen=True)
class LoadResult:
    clean: CleanSales
    loaded_rows: dict[str, int]
    summary: DataFrame


def run_load(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    supplier_source: str | None = None,
    strict: bool = False,
    database: str = DEFAULT_DATABASE,
    on_stored: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load `ventas_raw` from the folder `source` into the warehouse at `output`.

    The supplier master, `dim_proveedores`, is read from `supplier_source`, defaulting to `source`.
    The star schema and extracts are overwritten in place. If the load is interrupted, rerun it.
    """
    raw = Tables(spark, source).raw
    supplier_master = Tables(spark, supplier_source or source).suppliers
    return load_sales(
        Warehouse(spark, output, on_stored), raw, supplier_master, strict, database
    )


def load_files(
    source: IncomingFiles | str,
    supplier_master: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    database: str = DEFAULT_DATABASE,
) -> LoadResult:
    """Ingest CSV files and workbooks from a folder or from two tables, and load them together.

    Sales are deduplicated across all files, keeping the first occurrence. `VALIDATED_SALES`
    records its source file.
    """
    raw = ingest_files(source, warehouse)
    return load_sales(warehouse, raw, supplier_master, strict, database)


def load_sales(
    warehouse: Warehouse,
    raw: DataFrame,
    supplier_master: DataFrame,
    strict: bool = False,
    database: str = DEFAULT_DATABASE,
) -> LoadResult:
    """Rebuild the warehouse's star schema and extracts from `raw`, and publish the views."""
    clean = store_clean_sales(warehouse, raw, strict)
    totals = store(load_totals(clean.rows))
    product_totals = totals.filter("not by_time")
    outputs.reset_star(warehouse)
    # Concurrent steps all run to completion even if one fails, so write the dimensions before
    # starting the sales extract, which is by far the largest output.
    products, suppliers = _write_dimensions(warehouse, product_totals, supplier_master)

    def build_star_schema() -> dict[str, int]:
        loaded_rows = _write_fact(warehouse, clean, products, suppliers, product_totals)
        publish = partial(
            publish_star, Tables(warehouse.spark, warehouse.location), database
        )
        dimensions = map(warehouse.read, (PRODUCTS, SUPPLIERS))
        export = partial(outputs.export_dimensions, warehouse, *dimensions)
        run_concurrently(warehouse.spark, [publish, export])
        return loaded_rows

    def build_summaries() -> DataFrame:
        outputs.export_days(warehouse, daily_summary(totals.filter("by_time")))
        return load_summary(totals)

    steps = [
        build_star_schema,
        build_summaries,
        partial(outputs.export_sales, warehouse, clean.rows),
    ]
    loaded_rows, summary, _ = run_concurrently(warehouse.spark, steps)
    outputs.mark_exported(warehouse)
    return LoadResult(clean, loaded_rows, summary)


def store_clean_sales(
    warehouse: Warehouse, raw: DataFrame, strict: bool = False
) -> CleanSales:
    """Clean the feed once for all downstream steps, and quarantine unparseable sales.

    In strict mode, an unparseable sale fails the run before anything is written to the warehouse.
    """
    observation = Observation()
    validate = partial(cleaning.screen_sales, raw, in_place=True)
    validated, raw_rows = run_concurrently(warehouse.spark, [validate, raw.count])
    metrics = F.count("*").alias("rows"), F.count("reason").alias("faulty")
    validated = validated.observe(observation, *metrics)
    with staging(warehouse.spark) as stage:
        if strict:
            validated = stage(validated)
            _raise_if_unreadable(validated)
        validated = warehouse.replace(VALIDATED_SALES, validated)
    warehouse.replace(UNREADABLE_SALES, cleaning.unreadable(validated))
    clean_rows = observation.get["rows"] - observation.get["faulty"]
    clean = CleanSales(cleaning.accepted(validated), raw_rows, clean_rows)
    log.info(
        "%d raw rows: %d dropped, %d clean", raw_rows, clean.dropped_rows, clean_rows
    )
    return clean


def store_star(
    warehouse: Warehouse, clean: CleanSales, supplier_master: DataFrame
) -> dict[str, int]:
    """Overwrite both dimensions and the fact table. Returns the row count of each."""
    outputs.reset_star(warehouse)
    return _write_fact(
        warehouse, clean, *_write_dimensions(warehouse, clean.rows, supplier_master)
    )


def quarantine_rejected_sales(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store every raw row that cleaning drops, with its rejection reason."""
    return warehouse.replace(REJECTED_SALES, cleaning.rejected_sales(raw))


def _write_dimensions(
    warehouse: Warehouse, sales: DataFrame, supplier_master: DataFrame
) -> list[DataFrame]:
    """Write both dimensions. `sales` holds clean sales or their `load_totals` by product name."""
    return run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(PRODUCTS, modelling.product_dimension(sales)),
            lambda: _write_suppliers(warehouse, supplier_master),
        ],
    )


def _write_fact(
    warehouse: Warehouse,
    clean: CleanSales,
    products: DataFrame,
    suppliers: DataFrame,
    product_totals: DataFrame | None = None,
) -> dict[str, int]:
    def write_and_count() -> int:
        return warehouse.replace(
            FACT, modelling.sales_fact(clean.rows, products, product_totals)
        ).count()

    counts = run_concurrently(
        warehouse.spark, [write_and_count, products.count, suppliers.count]
    )
    loaded_rows = dict(zip((FACT.name, PRODUCTS.name, SUPPLIERS.name), counts))
    if loaded_rows[FACT.name] != clean.clean_rows:
        outputs.reset_star(warehouse)
        raise IncompleteLoadError(
            f"Stored {loaded_rows[FACT.name]} of {clean.clean_rows} clean sales"
        )
    refresh_published_tables(warehouse, loaded_rows)
    log.info("Loaded rows: %s", loaded_rows)
    return loaded_rows


def _write_suppliers(warehouse: Warehouse, supplier_master: DataFrame) -> DataFrame:
    """Write the supplier master, which may be the existing dimension or derived from it."""
    existing = warehouse.read_or_empty(SUPPLIERS)
    if set(supplier_master.inputFiles()) & set(existing.inputFiles()):
        if supplier_master.sameSemantics(existing):
            return existing
        supplier_master = store(supplier_master)
    return warehouse.replace(SUPPLIERS, modelling.supplier_dimension(supplier_master))


def _raise_if_unreadable(validated: DataFrame) -> None:
    count, first_sequence = (
        cleaning.unreadable(validated).agg(F.count("*"), F.min("secuencia")).first()
    )
    if count:
        raise UnreadableSalesError(
            f"{count} sales have an unreadable time or quantity, the first at secuencia {first_sequence}"
        )
