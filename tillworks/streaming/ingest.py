"""Streaming ingestion of till CSV files, with a log of per-file statistics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.ingest import MALFORMED_LINES
from tillworks.runtime import run_concurrently
from tillworks.sources import till_csv
from tillworks.sources.drop_folder import DropFolder
from tillworks.sources.tables import RAW_SALES
from tillworks.sources.updates import WarehouseUpdate
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.streaming.sink import BatchStep, publish_batches

FILE_LOG = Table("registro_archivos", key=("archivo",))
SKIPPED_FILES = Table("archivos_omitidos")

_LAST_LINE_KEY = "file_ingest_last_line"


def start_line_ingest(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of CSV lines to `ventas_raw` and the quarantine. Files may span batches."""
    return publish_batches(lines, warehouse, "line_ingest", _ingest_lines, interval)


def start_file_ingest(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
    next_step: BatchStep | None = None,
) -> StreamingQuery:
    """Ingest CSV files from a drop folder, numbering lines in arrival order.

    `next_step`, such as `load_batch`, receives each batch's raw sales and is committed with them.
    Files that cannot be streamed are listed in `SKIPPED_FILES` each time the stream starts.
    """
    drop_folder = DropFolder(warehouse.spark, folder)
    warehouse.replace(SKIPPED_FILES, drop_folder.not_streamed())

    def ingest_files(update: WarehouseUpdate, text_df: DataFrame) -> None:
        lines = till_csv.number_lines(text_df, after_id=_get_last_position(update))
        raw_sales = _ingest_lines(update, lines)
        update.marks[_LAST_LINE_KEY] = _get_column_max(
            lines, "linea_id"
        ) or _get_last_position(update)
        if next_step:
            next_step(update, raw_sales)

    text_df = drop_folder.stream_csv_text(files_per_batch)
    return publish_batches(text_df, warehouse, "file_ingest", ingest_files, interval)


def _get_last_position(update: WarehouseUpdate) -> int:
    """Return the highest sequence number used so far, by this stream or any other job."""
    last_streamed_id = update.marks.get(_LAST_LINE_KEY, 0)
    existing_df = update.warehouse.read_or_empty(RAW_SALES)
    # Predicate pushdown uses file statistics to skip the rows this stream already wrote.
    return (
        _get_column_max(
            existing_df.filter(col("secuencia") > last_streamed_id), "secuencia"
        )
        or last_streamed_id
    )


def _get_column_max(df: DataFrame, column: str) -> int | None:
    return df.agg(F.max(column)).first()[0]


def _ingest_lines(update: WarehouseUpdate, lines: DataFrame) -> DataFrame:
    """Stage writes to the raw, quarantine and file log tables, and return the new raw sales."""
    parsed_df = till_csv.parse_lines(lines)
    status = col("status")
    file_stats = parsed_df.groupBy("archivo").agg(
        count("*").alias("line_count"),
        count_if(status == "ok").alias("records"),
        count_if(status == "malformed").alias("malformed"),
        count_if(status == "skipped").alias("skipped"),
        F.min("venta_id").alias("min_venta_id"),
        F.max("venta_id").alias("max_venta_id"),
    )
    writes = [
        partial(update.append, RAW_SALES, till_csv.records(lines)),
        partial(update.append, MALFORMED_LINES, till_csv.malformed(lines)),
        partial(
            update.accumulate,
            FILE_LOG,
            file_stats,
            min_venta_id="min",
            max_venta_id="max",
        ),
    ]
    raw_sales, *_ = run_concurrently(update.spark, writes)
    return raw_sales
