"""Incrementally update a stored star schema without a full rebuild.

Every step is idempotent: rerunning it with the same feed changes nothing.
"""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillworks import schemas
from tillworks.analytics.summaries import incremental_daily_summary
from tillworks.functions.calendar import date_of
from tillworks.operators import merging
from tillworks.operators.joins import in_key_range, key_pruning_filter
from tillworks.plans import outputs
from tillworks.plans.load import CleanSales, store_clean_sales
from tillworks.plans.outputs import DAILY_SUMMARY, SEEN_IDS, SUPPLIER_VERSIONS
from tillworks.runtime import (
    checkpoint,
    run_concurrently,
    session_setting,
    staging,
    store,
)
from tillworks.sources.catalog import refresh_published_tables
from tillworks.sources.extracts import SUPPLIERS_EXTRACT
from tillworks.sources.tables import (
    FACT,
    PRODUCTS,
    STAR_SCHEMA_TABLES,
    SUPPLIERS,
    Tables,
)
from tillworks.sources.updates import WarehouseUpdate, updating
from tillworks.sources.warehouse import Table, Warehouse

_SUMMARY_INPUT_COLUMNS = ("venta_id", "fecha_hora", "cantidad", "total")
_OPEN_FILES_PER_TASK = 32


def import_star(source: Tables, warehouse: Warehouse) -> None:
    """Copy a star schema into a warehouse and export it, as the baseline for merges and streams."""
    if source.location(FACT) == warehouse.path(FACT):
        raise ValueError(f"{warehouse.location} cannot be imported into itself")
    outputs.reset_star(warehouse)
    for table in reversed(STAR_SCHEMA_TABLES):
        import_table(warehouse, table, source.read(table))
    refresh_published_tables(warehouse, [table.name for table in STAR_SCHEMA_TABLES])
    with updating(warehouse) as update:
        outputs.export_star(update)


def import_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Copy a table without a shuffle, since stored sales are already roughly ordered by time.

    Each task keeps one writer open per month partition, and sorts only at the open writer limit.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_setting(warehouse.spark, max_writers_key, _OPEN_FILES_PER_TASK):
        warehouse.replace(dataclasses.replace(table, rebalance=False), df)


def merge_feed(
    warehouse: Warehouse,
    raw: DataFrame,
    supplier_changes: DataFrame | None = None,
    strict: bool = False,
) -> CleanSales:
    """Merge a feed into the star schema and refresh its daily summary, views and extracts.

    If the merge is interrupted, rerun it to recover.
    """
    with updating(warehouse) as update:
        clean = store_clean_sales(warehouse, raw, strict)

        def merge_products_and_sales() -> None:
            products = warehouse.read(PRODUCTS).unionByName(
                merge_products(update, clean.rows)
            )
            merge_sales(update, clean.rows, products)

        steps = [
            merge_products_and_sales,
            partial(refresh_daily_summary, update, clean.rows),
        ]
        if supplier_changes is not None:
            steps.append(partial(merge_suppliers, update, supplier_changes))
        update.forget(outputs.EXPORTED)
        run_concurrently(warehouse.spark, steps)
        update.commit()
        outputs.export_star(update)
    return clean


def merge_products(update: WarehouseUpdate, clean: DataFrame) -> DataFrame:
    """Append the feed's new product names to the dimension, and return their rows."""
    named_sales = clean.filter(col("producto").isNotNull())
    return update.append(
        PRODUCTS, merging.new_products(named_sales, update.warehouse.read(PRODUCTS))
    )


def merge_suppliers(update: WarehouseUpdate, changes: DataFrame) -> DataFrame:
    """Upsert supplier changes and return the current records of all suppliers changed so far.

    The latest change per supplier is persisted so late-arriving older changes cannot overwrite it.
    """
    if SUPPLIER_VERSIONS.name in update.marks:
        changes = update.warehouse.read(SUPPLIER_VERSIONS).unionByName(changes)
    update.marks[SUPPLIER_VERSIONS.name] = 1
    latest_changes = update.replace(
        SUPPLIER_VERSIONS, merging.latest_supplier_changes(changes)
    )
    records = latest_changes.select(*schemas.SUPPLIERS.names)
    suppliers = update.upsert(SUPPLIERS, records)
    if outputs.EXPORTED in update.marks:
        update.replace(SUPPLIERS_EXTRACT, suppliers)
    return records


def merge_sales(
    update: WarehouseUpdate, clean: DataFrame, products: DataFrame
) -> DataFrame:
    """Upsert new and corrected sales into the fact table and return the feed's fact rows.

    Only month partitions containing an incoming sale or its previous version are rewritten.
    """
    feed = store(merging.build_feed_fact(clean, products))
    with staging(update.spark) as stage:
        replaced = stage(_find_replaced_sales(feed, update.warehouse.read(FACT)))
        affected_months = FACT.partitions_of(
            replaced.union(feed.select(*replaced.columns))
        )
        update.upsert(FACT, feed, replacing=replaced, partitions=affected_months)
    if SEEN_IDS.name in update.marks:
        update.append(SEEN_IDS, feed.select("venta_id"))
    return feed


def refresh_daily_summary(
    update: WarehouseUpdate, clean: DataFrame, fact: DataFrame | None = None
) -> DataFrame:
    """Recompute the stored summary for the dates affected by a feed, and return those dates.

    Call this before merging the feed, because a correction may change a sale's date. Dates with no
    remaining sales are deleted. `fact` is required only if the warehouse has no fact table.
    """

    def read_stored_sales(dates: DataFrame | None = None) -> DataFrame:
        if fact is not None:
            return fact
        months = None if dates is None else FACT.partitions_of(dates.toDF("fecha_hora"))
        return update.warehouse.read(FACT, months)

    update.derive(DAILY_SUMMARY, lambda: incremental_daily_summary(read_stored_sales()))
    sale_date = date_of("fecha_hora")
    with staging(update.spark) as stage:
        feed = stage(
            clean.filter(col("venta_id").isNotNull()).select(*_SUMMARY_INPUT_COLUMNS)
        )
        replaced = stage(_find_replaced_sales(feed, read_stored_sales()))
        changed = replaced.union(feed.select(*replaced.columns))
        affected_dates = checkpoint(changed.select(sale_date.alias("fecha")).distinct())
        merged_sales = (
            read_stored_sales(affected_dates)
            .select(*_SUMMARY_INPUT_COLUMNS)
            # Safe to broadcast: there is at most one row per calendar date.
            .join(broadcast(affected_dates), sale_date == col("fecha"), "left_semi")
            .join(replaced, "venta_id", "left_anti")
            .unionByName(feed)
        )
        update.upsert(
            DAILY_SUMMARY,
            incremental_daily_summary(merged_sales),
            replacing=affected_dates,
        )
    return affected_dates


def _find_replaced_sales(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the id and timestamp of each stored sale that the feed replaces.

    The result is usually much smaller than the feed, so these can be deleted without a shuffle.
    """
    stored = fact.filter(key_pruning_filter(feed, "venta_id")).select(
        "venta_id", "fecha_hora"
    )
    return stored.join(
        feed.filter(in_key_range(stored, "venta_id")), "venta_id", "left_semi"
    )
