"""Ingest till files, either as raw sales for a load or with all-or-nothing validation per file.

When the source is a folder, an outcome is recorded for every file, including those not read.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    localtimestamp,
    when,
)

from tillworks import schemas
from tillworks.functions.money import coalesce_zero
from tillworks.operators import cleaning
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_row_number
from tillworks.runtime import run_concurrently, staging
from tillworks.sources import till_csv
from tillworks.sources.drop_folder import CSV, XLSX, DropFolder
from tillworks.sources.drops import IncomingFiles
from tillworks.sources.tables import RAW_SALES
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.sources.workbooks import ROW_ORDER, number_rows, workbook_rows

MALFORMED_LINES = Table("lineas_malformadas", schemas.CSV_LINES)
UNUSABLE_ROWS = Table("filas_inservibles")
FILE_OUTCOMES = Table("resultado_archivos")
FILE_VALIDATION_RESULTS = Table("control_archivos")
ACCEPTED_SALES = Table("ventas_admitidas")

_RECORD_COLUMNS = schemas.TILL_RECORD.names


def ingest_csv(source: DataFrame | str, warehouse: Warehouse) -> DataFrame:
    """Write the records from a DataFrame of lines or a folder of CSV files to `ventas_raw`.

    Malformed lines go to a quarantine table. Returns the stored records and malformed lines with
    their `status`.
    """
    lines, files = _read_lines_and_files(source, warehouse)
    writes = [
        partial(warehouse.replace, RAW_SALES, till_csv.records(lines)),
        partial(warehouse.replace, MALFORMED_LINES, till_csv.malformed(lines)),
    ]
    if isinstance(source, str):
        writes.append(
            partial(_log_outcomes, warehouse, files, {CSV: till_csv.parse_lines(lines)})
        )
    records, malformed, *_ = run_concurrently(warehouse.spark, writes)
    return (
        records.withColumns({"linea_id": col("secuencia"), "status": lit("ok")})
        .unionByName(
            malformed.withColumn("status", lit("malformed")), allowMissingColumns=True
        )
        .select("linea_id", "archivo", "status", *schemas.TILL_RECORD.names)
    )


def ingest_workbooks(source: DataFrame | str, warehouse: Warehouse) -> DataFrame:
    """Write the sales from a DataFrame or folder of workbooks to `ventas_raw`.

    All other rows go to a quarantine table. Returns the stored sales and quarantined rows with
    their `status`.
    """
    folder = DropFolder(warehouse.spark, source) if isinstance(source, str) else None
    with staging(warehouse.spark) as stage:
        rows = stage(
            number_rows(workbook_rows(folder.workbooks() if folder else source))
        )
        sales = rows.filter("status = 'ok'").withColumn("recibido", localtimestamp())
        writes = [
            partial(warehouse.replace, RAW_SALES, sales),
            partial(warehouse.replace, UNUSABLE_ROWS, rows.filter("status != 'ok'")),
        ]
        if folder:
            writes.append(
                partial(_log_outcomes, warehouse, folder.files(), {XLSX: rows})
            )
        sales, unusable, *_ = run_concurrently(warehouse.spark, writes)
    return sales.drop("recibido").unionByName(unusable)


def ingest_files(source: IncomingFiles | str, warehouse: Warehouse) -> DataFrame:
    """Write the sales from CSV files and workbooks to `ventas_raw`, each with its `archivo`.

    Sales are numbered by file name, with a CSV file before a workbook of the same name, and then by
    position in the file. Other rows are quarantined, and each file's outcome is recorded in
    `FILE_OUTCOMES`.
    """
    incoming = (
        IncomingFiles.in_folder(warehouse.spark, source)
        if isinstance(source, str)
        else source
    )
    # Parse the lines once for all four tables. Only the quarantine table needs the raw text.
    malformed_text = when(col("status") == "malformed", col("texto"))
    parsed = till_csv.parse_lines(incoming.csv_lines).withColumn(
        "texto", malformed_text
    )
    with staging(warehouse.spark) as stage:
        reads = [partial(stage, parsed), partial(workbook_rows, incoming.workbooks)]
        lines, sheet_rows = run_concurrently(warehouse.spark, reads)
        writes = [
            partial(_store_sales, warehouse, lines, sheet_rows),
            partial(warehouse.replace, MALFORMED_LINES, till_csv.malformed(lines)),
            partial(
                warehouse.replace, UNUSABLE_ROWS, sheet_rows.filter("status != 'ok'")
            ),
            partial(
                _log_outcomes, warehouse, incoming.files, {CSV: lines, XLSX: sheet_rows}
            ),
        ]
        return run_concurrently(warehouse.spark, writes)[0]


def load_validated_files(source: DataFrame | str, warehouse: Warehouse) -> DataFrame:
    """Load the clean sales of each CSV file that passes validation. Returns one result per file.

    A file is rejected if any of its deduplicated sales has an unparseable timestamp or quantity. An
    invalid amount only drops its row, and malformed lines are ignored. Besides 'loaded' and
    'refused', a file in a folder may have the status 'empty', or 'skipped' if it is not a CSV file.
    """
    lines, files = _read_lines_and_files(source, warehouse)
    records = till_csv.records(lines)
    with staging(warehouse.spark) as stage:
        validated = stage(cleaning.screen_sales(records, keys=("archivo", "venta_id")))
        file_results = _validate_files(lines, validated)
        if isinstance(source, str):
            default_status = when(col("formato") == CSV, "empty").otherwise("skipped")
            file_results = (
                files.join(file_results, "archivo", "left")
                .withColumn("status", coalesce("status", default_status))
                .fillna(0, ["sale_rows", "fatal_rows", "loaded_rows"])
                .drop("formato")
            )
        file_results = warehouse.replace(FILE_VALIDATION_RESULTS, file_results)
        accepted_files = file_results.filter(col("status") == "loaded").select(
            "archivo"
        )
        sales = lookup(
            cleaning.accepted(validated),
            accepted_files,
            "archivo",
            spread_by="secuencia",
            how="inner",
        )
        warehouse.replace(
            ACCEPTED_SALES, sales.select(*schemas.CLEAN_SALES.names, "archivo")
        )
    return file_results


def _store_sales(
    warehouse: Warehouse, lines: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    csv_sales = lines.filter("status = 'ok'").select(
        "archivo", "linea_id", *_RECORD_COLUMNS
    )
    workbook_sales = sheet_rows.filter("status = 'ok'").select(
        *ROW_ORDER, *_RECORD_COLUMNS
    )
    combined = csv_sales.unionByName(workbook_sales, allowMissingColumns=True)
    # CSV lines have a null `libro_id`, so they sort before a workbook of the same name.
    sales = with_row_number(combined, [*ROW_ORDER, "linea_id"], "secuencia")
    sales = sales.withColumn("recibido", localtimestamp())
    return warehouse.replace(
        RAW_SALES, sales.select(*schemas.RAW_SALES.names, "archivo")
    )


def _read_lines_and_files(
    source: DataFrame | str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame | None]:
    if isinstance(source, DataFrame):
        return source, None
    folder = DropFolder(warehouse.spark, source)
    return till_csv.read_lines(folder), folder.files()


def _log_outcomes(
    warehouse: Warehouse, files: DataFrame, rows: dict[str, DataFrame]
) -> None:
    """Write each file's `outcome` and `records` and `set_aside` counts. `rows` is keyed by format."""
    status_dfs = [
        df.select("archivo", lit(format_name).alias("formato"), "status")
        for format_name, df in rows.items()
    ]
    status = col("status")
    file_format = col("formato")
    by_file = reduce(DataFrame.union, status_dfs).groupBy("archivo", "formato")
    counts = by_file.agg(
        count_if(status == "ok").alias("records"),
        count_if(status.isin("malformed", "no_header")).alias("set_aside"),
        bool_or(status == "damaged").alias("damaged"),
    )
    outcome = (
        when(~file_format.isin(CSV, XLSX), file_format)
        .when(~file_format.isin(*rows), "skipped")
        .when(col("damaged"), "damaged")
        .when(col("records") + col("set_aside") > 0, "read")
        .otherwise("empty")
    )
    file_counts = files.join(counts, ["archivo", "formato"], "left")
    columns = (
        outcome.alias("outcome"),
        coalesce_zero("records"),
        coalesce_zero("set_aside"),
    )
    warehouse.replace(FILE_OUTCOMES, file_counts.select("archivo", *columns))


def _validate_files(lines: DataFrame, validated: DataFrame) -> DataFrame:
    is_fatal = col("reason").isin(*cleaning.UNREADABLE)
    counts = validated.groupBy("archivo").agg(
        count("*").alias("sale_rows"),
        count_if(is_fatal).alias("fatal_rows"),
        F.min(when(is_fatal, col("nro_linea"))).alias("first_fatal_line"),
        count_if(col("reason").isNull()).alias("valid_rows"),
    )
    is_rejected = col("first_fatal_line").isNotNull()
    return (
        lines.select("archivo")
        .distinct()
        .join(counts, "archivo", "left")
        .select(
            "archivo",
            coalesce_zero("sale_rows"),
            coalesce_zero("fatal_rows"),
            "first_fatal_line",
            when(is_rejected, "refused").otherwise("loaded").alias("status"),
            when(is_rejected, 0)
            .otherwise(coalesce_zero("valid_rows"))
            .alias("loaded_rows"),
        )
    )
