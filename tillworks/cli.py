"""Run the sales jobs and queries from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import dashboard, incremental, ingest, load, report
from tillworks.queries import all_queries
from tillworks.session import build_session
from tillworks.sources.catalog import DEFAULT_DATABASE, publish_star
from tillworks.sources.tables import (
    CSV_LINES,
    FACT,
    PRODUCTS,
    RAW_SALES,
    SUPPLIER_CHANGES,
    SUPPLIERS,
    Tables,
)
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import alerts, summaries
from tillworks.streaming.feed_order import LINES_PER_BATCH
from tillworks.streaming.ingest import start_file_ingest, start_line_ingest
from tillworks.streaming.load import load_batch, start_cleaning, start_star_load

# Maps each streaming job to its start function, source table and lookup dimensions.
STREAMS = {
    "csv-lines": (start_line_ingest, CSV_LINES),
    "clean-sales": (start_cleaning, RAW_SALES),
    "star-load": (start_star_load, RAW_SALES),
    "daily-summary": (summaries.start_daily_summary, FACT),
    "hourly-traffic": (summaries.start_hourly_traffic, FACT),
    "supplier-revenue": (summaries.start_supplier_revenue, FACT, PRODUCTS, SUPPLIERS),
    "top-products": (summaries.start_top_products, FACT, PRODUCTS),
    "category-revenue": (summaries.start_rolling_category_revenue, FACT, PRODUCTS),
    "gap-alerts": (alerts.start_gap_alerts, FACT),
}

_ARGUMENTS = {
    "source": {"help": "folder with the input tables"},
    "star": {"help": "warehouse or folder that holds the star"},
    "folder": {"help": "folder with the tills' files"},
    "warehouse": {"help": "folder in which the outputs are stored"},
    "master_folder": {"help": "folder with dim_proveedores"},
    "statement": {"help": "a Spark SQL query"},
    "job": {"choices": sorted(STREAMS)},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--suppliers": {"help": "folder with dim_proveedores, if the source has none"},
    "--supplier-changes": {
        "action": "store_true",
        "help": "also apply proveedores_cambios",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an unreadable time or quantity",
    },
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "catalog database for tables and views",
    },
    "--interval": {
        "help": "keep running, e.g. '1 minute'; by default stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
    "--lines-per-batch": {
        "type": int,
        "default": LINES_PER_BATCH,
        "help": "for raw sales",
    },
    "--load": {
        "action": "store_true",
        "help": "also clean the sales and add them to the star",
    },
    "--save": {"help": "write the whole result as Parquet to this new folder"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.spark_log)
    try:
        result = options.run(spark, options)
    except load.UnreadableSalesError as exc:
        raise SystemExit(f"Nothing was loaded: {exc}") from None
    if result is not None:
        result.show(options.rows, truncate=60)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean raw sales, store the star, publish its views and export the extracts."""
    return load.run_load(
        spark,
        options.source,
        options.warehouse,
        supplier_source=options.suppliers,
        strict=options.strict,
        database=options.database,
    ).summary


def _load_folder(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the full load on a folder of CSV files and workbooks."""
    reader = Tables(spark, options.master_folder)
    warehouse = Warehouse(spark, options.warehouse)
    return load.load_files(
        options.folder, reader.suppliers, warehouse, options.strict, options.database
    ).summary


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the answers to all sixteen business questions."""
    return report.run_report(spark, options.star, options.warehouse)


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the feeds of the four dashboard pages."""
    feeds = dashboard.refresh_dashboard(spark, options.star, options.warehouse)
    return feeds.groupBy("panel").count().orderBy("panel")


def _ingest_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store CSV files as raw sales and quarantine their malformed lines."""
    lines = ingest.ingest_csv(options.folder, Warehouse(spark, options.warehouse))
    return lines.groupBy("status").count()


def _ingest_workbooks(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store .xlsx workbooks as raw sales and quarantine their unusable rows."""
    rows = ingest.ingest_workbooks(options.folder, Warehouse(spark, options.warehouse))
    return rows.groupBy("status").count()


def _load_csv_atomically(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load each CSV file all or nothing."""
    return ingest.load_validated_files(
        options.folder, Warehouse(spark, options.warehouse)
    )


def _import_star(spark: SparkSession, options: Namespace) -> None:
    """Copy an existing star into a warehouse, as the base for merges."""
    incremental.import_star(
        Tables(spark, options.star), Warehouse(spark, options.warehouse)
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a feed into the warehouse's star, and refresh its views and extracts."""
    reader = Tables(spark, options.source)
    changes = reader.supplier_changes if options.supplier_changes else None
    incremental.merge_feed(
        Warehouse(spark, options.warehouse), reader.raw, changes, options.strict
    )
    publish_star(Tables(spark, options.warehouse), options.database)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Follow the files of a table with a streaming job."""
    start_query, source_table, *dimensions = STREAMS[options.job]
    reader = Tables(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    inputs = [
        reader.stream(source_table, options.files_per_batch),
        *map(reader.read, dimensions),
    ]
    kwargs = (
        {"lines_per_batch": options.lines_per_batch}
        if source_table == RAW_SALES
        else {}
    )
    start_query(*inputs, warehouse, options.interval, **kwargs).awaitTermination()


def _stream_star(spark: SparkSession, options: Namespace) -> None:
    """Keep the whole star, its views and its extracts current from the feeds."""
    reader = Tables(spark, options.source)
    start_star_load(
        reader.stream(RAW_SALES),
        Warehouse(spark, options.warehouse),
        options.interval,
        options.lines_per_batch,
        supplier_master=reader.suppliers if reader.has(SUPPLIERS) else None,
        supplier_changes=(
            reader.stream(SUPPLIER_CHANGES) if options.supplier_changes else None
        ),
        database=options.database,
    ).awaitTermination()


def _watch_csv(spark: SparkSession, options: Namespace) -> None:
    """Ingest CSV files as they are dropped into a folder."""
    start_file_ingest(
        options.folder,
        Warehouse(spark, options.warehouse),
        options.interval,
        options.files_per_batch,
        next_step=load_batch if options.load else None,
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run one named query."""
    result = all_queries()[options.name](spark, options.source)
    return result.write.parquet(options.save) if options.save else result


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a star and answer a SQL query over its tables and views."""
    publish_star(Tables(spark, options.star), options.database)
    spark.catalog.setCurrentDatabase(options.database)
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    parser.add_argument("--rows", type=int, default=50, help="result rows to print")
    parser.add_argument("--spark-log", default="ERROR", help="level of Spark's own log")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    load_args = ("source", "warehouse", "--strict", "--database")
    stream_args = ("warehouse", "--interval", "--files-per-batch")
    add_command("load", _load, *load_args, "--suppliers")
    add_command("load-folder", _load_folder, "folder", "master_folder", *load_args[1:])
    add_command("report", _report, "star", "warehouse")
    add_command("dashboard", _dashboard, "star", "warehouse")
    add_command("ingest-csv", _ingest_csv, "folder", "warehouse")
    add_command("ingest-workbooks", _ingest_workbooks, "folder", "warehouse")
    add_command("gate", _load_csv_atomically, "folder", "warehouse")
    add_command("import-star", _import_star, "star", "warehouse")
    add_command("merge", _merge, *load_args, "--supplier-changes")
    add_command("stream", _stream, "job", "source", *stream_args, "--lines-per-batch")
    stream_star_args = (
        "--interval",
        "--lines-per-batch",
        "--supplier-changes",
        "--database",
    )
    add_command("stream-star", _stream_star, "source", "warehouse", *stream_star_args)
    add_command("watch-csv", _watch_csv, "folder", *stream_args, "--load")
    add_command("query", _query, "name", "source", "--save")
    add_command("sql", _sql, "star", "statement", "--database")
    return parser
