"""Streaming cleaning and loading of raw sales, in `secuencia` order.

A duplicate may arrive months after the original, so sale ids cannot be expired with a watermark.
Previously seen ids are therefore stored in a table rather than in executor memory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from tillworks import schemas
from tillworks.analytics.summaries import update_daily_summary, load_totals
from tillworks.operators import cleaning
from tillworks.operators.joins import (
    in_key_range,
    join_matching_nulls,
    key_pruning_filter,
)
from tillworks.operators.merging import new_products
from tillworks.operators.modelling import sales_fact, supplier_dimension
from tillworks.plans import outputs
from tillworks.plans.incremental import merge_suppliers
from tillworks.plans.load import UNREADABLE_SALES
from tillworks.runtime import run_concurrently, staging
from tillworks.sources import extracts
from tillworks.sources.catalog import publish_star
from tillworks.sources.tables import (
    FACT,
    PRODUCTS,
    STAR_SCHEMA_TABLES,
    SUPPLIERS,
    Tables,
)
from tillworks.sources.updates import WarehouseUpdate, updating
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.streaming.feed_order import LINES_PER_BATCH, process_in_feed_order
from tillworks.streaming.sink import publish_batches

CLEAN_SALES = Table("ventas_limpias", schemas.CLEAN_SALES, key=("venta_id",))
CLEANED_IDS = outputs.id_table("ventas_limpias_ids")


def start_cleaning(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lines_per_batch: int = LINES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream that appends cleaned sales to `ventas_limpias`.

    Duplicates are dropped even if the first occurrence of the sale id was invalid.
    """

    def process_batch(update: WarehouseUpdate, batch_df: DataFrame) -> None:
        process_in_feed_order(
            update, batch_df, CLEAN_SALES.name, clean_batch, lines_per_batch
        )

    return publish_batches(raw, warehouse, "cleaning", process_batch, interval)


def start_star_load(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lines_per_batch: int = LINES_PER_BATCH,
    *,
    supplier_master: DataFrame | None = None,
    supplier_changes: DataFrame | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the star schema, its views and its extracts.

    New products are assigned the next available ids. If the supplier dimension is missing, it is
    seeded from `supplier_master`. `supplier_changes` is a second stream that may be out of order;
    one query consumes both, so the warehouse has a single writer. The views are published in
    `database`, if one is given.
    """
    with updating(warehouse) as update:
        if supplier_master is not None and not warehouse.has(SUPPLIERS):
            update.replace(SUPPLIERS, supplier_dimension(supplier_master))
            update.commit()
        _create_missing_outputs(update)
    if database:
        publish_star(Tables(warehouse.spark, warehouse.location), database)

    def process_batch(update: WarehouseUpdate, batch_df: DataFrame) -> None:
        sales = batch_df.filter("secuencia is not null").select(*raw.columns)
        process_in_feed_order(update, sales, FACT.name, load_batch, lines_per_batch)
        if supplier_changes is not None:
            changes = batch_df.filter("secuencia is null").select(
                *supplier_changes.columns
            )
            # Filters are not pushed down to a micro-batch's files, so without staging every
            # action on the supplier changes would also scan all of the batch's sales.
            with staging(update.spark) as stage:
                changes = stage(changes)
                if not changes.isEmpty():
                    merge_suppliers(update, changes)

    stream = (
        raw if supplier_changes is None else supplier_changes.unionByName(raw, True)
    )
    return publish_batches(stream, warehouse, "star_load", process_batch, interval)


def clean_batch(update: WarehouseUpdate, raw: DataFrame) -> None:
    """Clean, deduplicate and append one batch of raw sales for `start_cleaning`."""

    def write_clean_sales(clean: DataFrame) -> None:
        update.append(CLEAN_SALES, clean.select(*schemas.CLEAN_SALES.names))

    _load_new_valid_sales(update, raw, CLEAN_SALES, CLEANED_IDS, write_clean_sales)


def load_batch(update: WarehouseUpdate, raw: DataFrame) -> None:
    """Load one `start_star_load` batch into the star schema, daily summary and extracts."""

    def write_star_schema(clean: DataFrame) -> None:
        with staging(update.spark) as stage:
            totals = stage(load_totals(clean))
            steps = [
                partial(
                    _append_to_star_schema, update, clean, totals.filter("not by_time")
                ),
                partial(_update_daily_summary, update, totals.filter("by_time")),
            ]
            run_concurrently(update.spark, steps)

    def write_sales_extract(clean: DataFrame) -> None:
        update.append(extracts.SALES_EXTRACT, clean.select(*schemas.CLEAN_SALES.names))

    _create_missing_outputs(update)
    _load_new_valid_sales(
        update, raw, FACT, outputs.SEEN_IDS, write_star_schema, write_sales_extract
    )


def _append_to_star_schema(
    update: WarehouseUpdate, clean: DataFrame, sold: DataFrame
) -> None:
    """Append sales and new products. `sold` holds the `load_totals` rows per product name."""
    existing_products = update.warehouse.read(PRODUCTS)
    added_products = update.append(PRODUCTS, new_products(sold, existing_products))
    update.append(extracts.PRODUCTS_EXTRACT, added_products)
    update.append(
        FACT, sales_fact(clean, existing_products.unionByName(added_products), sold)
    )


def _update_daily_summary(update: WarehouseUpdate, by_time: DataFrame) -> None:
    summary = update_daily_summary(
        update.warehouse.read(outputs.DAILY_SUMMARY), by_time
    )
    summary = update.replace(outputs.DAILY_SUMMARY, summary).select(
        *schemas.DAILY_SUMMARY.names
    )
    update.replace(extracts.DAILY_EXTRACT, summary.orderBy("fecha"))


def _create_missing_outputs(update: WarehouseUpdate) -> None:
    """Create the star schema tables, daily summary and extracts if they do not exist."""
    for table in reversed(STAR_SCHEMA_TABLES):
        if not update.warehouse.has(table):
            update.warehouse.replace(table, update.warehouse.read_or_empty(table))
    outputs.export_star(update)


def _load_new_valid_sales(
    update: WarehouseUpdate,
    raw: DataFrame,
    target: Table,
    seen_ids_table: Table,
    *writers: Callable[[DataFrame], None],
) -> None:
    """Pass each writer the valid sales whose ids have not yet been processed for `target`."""
    warehouse = update.warehouse
    update.derive(
        seen_ids_table, lambda: warehouse.read_or_empty(target).select("venta_id")
    )
    with staging(update.spark) as stage:
        screened = stage(cleaning.screen_sales(raw))
        sale_ids = screened.select("venta_id")
        seen_ids = warehouse.read(
            seen_ids_table, seen_ids_table.partitions_of(sale_ids)
        )
        seen_ids = seen_ids.filter(key_pruning_filter(sale_ids, "venta_id"))
        # Ids increase over time, so most fall outside the stored range and can skip the join.
        sale_ids = sale_ids.filter(
            in_key_range(seen_ids, "venta_id") | isnull("venta_id")
        )
        # Duplicates are rare, so finding them first usually avoids a second shuffle of the sales.
        duplicate_ids = stage(
            join_matching_nulls(seen_ids, sale_ids, ["venta_id"], "left_semi")
        )
        if not duplicate_ids.isEmpty():
            screened = stage(
                join_matching_nulls(screened, duplicate_ids, ["venta_id"], "left_anti")
            )
        steps = [partial(writer, cleaning.accepted(screened)) for writer in writers]
        steps += [
            partial(
                update.append,
                seen_ids_table,
                screened.select("venta_id").orderBy("venta_id"),
            ),
            partial(update.append, UNREADABLE_SALES, cleaning.unreadable(screened)),
        ]
        run_concurrently(update.spark, steps)
