"""Read raw sales from workbooks. Spark distributes the files across tasks and casts cell values.

Sales rows follow a sheet's header, whose column names are matched in any order and case. Extra
columns and repeated headers are ignored. Hidden sheets are included.
"""

from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    regexp_replace,
    trim,
    when,
)

from tillworks import schemas
from tillworks.functions.parsing import parse_id
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_row_number
from tillworks.runtime import checkpoint, ship_package, store
from tillworks.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Row, Workbook

ROW_ORDER = ("archivo", "libro_id", "nro_hoja", "fila")

_FIELDS = tuple(schemas.TILL_RECORD.names)
_ID_FIELDS = ("venta_id", "proveedor_id")
_ROW_COLUMN_TYPES = {
    "libro_id": "bigint",
    "archivo": "string",
    "nro_hoja": "bigint",
    "hoja": "string",
    "fila": "bigint",
    "status": "string",
    "day_zero": "string",
    **dict.fromkeys(_FIELDS, "string"),
}
_NULL_CELLS = (None,) * (len(_FIELDS) + 1)
_ROWS_PER_BATCH = 10_000
_SECONDS_PER_DAY = 86_400
# Upper bound on date serial numbers, to keep dates within four-digit years.
_MAX_DATE_SERIAL = 2_950_000


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """Parse workbooks into one row per non-empty sheet row, with its location and eight fields.

    `status` is 'ok'; 'malformed' for a non-integer ID; 'no_header' for a row with no header above
    it, such as a title or a note; or 'damaged' for every row of a file that could not be fully
    read, plus one placeholder row for the file itself. A zero-byte file yields one 'empty' row.
    Empty strings become null, date cells are formatted with second precision, and formulas return
    their cached result.
    """
    ship_package(workbooks.sparkSession)
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _ROW_COLUMN_TYPES.items()
    )
    parsed_df = store(
        workbooks.select(*schemas.WORKBOOKS.names).mapInPandas(
            _parse_workbook_batches, schema_ddl
        )
    )
    corrupt_workbooks = parsed_df.where("status = 'damaged'").select(
        "libro_id", lit(True).alias("damaged")
    )

    parsed_ids = {
        name: parse_id(regexp_replace(trim(name), r"\.0*\z", "")) for name in _ID_FIELDS
    }
    invalid_id_flags = [
        (trim(name) != "") & value.isNull() for name, value in parsed_ids.items()
    ]
    status = (
        when(col("damaged"), "damaged")
        .when(invalid_id_flags[0] | invalid_id_flags[1], "malformed")
        .otherwise(col("status"))
    )
    converted_columns = {**parsed_ids, "fecha_hora": _format_timestamp()}
    return lookup(
        parsed_df, checkpoint(corrupt_workbooks), "libro_id", spread_by="fila"
    ).select(
        *("libro_id", "archivo", "nro_hoja", "hoja", "fila"),
        status.alias("status"),
        *[converted_columns.get(name, col(name)).alias(name) for name in _FIELDS],
    )


def number_rows(df: DataFrame) -> DataFrame:
    """Add `secuencia`, a global row number ordered by file name, sheet and row."""
    return with_row_number(
        df, [asc_nulls_last(name) for name in ROW_ORDER], "secuencia"
    )


def _format_timestamp() -> Column:
    """Return the timestamp as a string, converting date serial numbers with second precision."""
    days = when(col("day_zero").isNotNull(), col("fecha_hora").try_cast("double"))
    seconds = F.round(days * _SECONDS_PER_DAY).cast("bigint")
    timestamp = col("day_zero").cast("timestamp_ntz") + seconds * expr(
        "interval 1 second"
    )
    return when(days.between(0, _MAX_DATE_SERIAL), timestamp.cast("string")).otherwise(
        col("fecha_hora")
    )


def _parse_workbook_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        (workbook_id, file_name, *row)
        for batch in batches
        for workbook_id, file_name, content in batch.itertuples(index=False)
        for row in _parse_workbook_rows(content)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pd.DataFrame(list(chunk), columns=list(_ROW_COLUMN_TYPES), dtype=object)


def _parse_workbook_rows(content: bytes) -> Iterator[tuple]:
    try:
        workbook = Workbook(content)
        for sheet_number, (sheet_name, part_path) in enumerate(workbook.sheets(), 1):
            for row in _parse_sheet_rows(workbook.rows(part_path), workbook.day_zero):
                yield sheet_number, sheet_name, *row
    except CORRUPT_WORKBOOK_ERRORS:
        yield None, None, None, "damaged" if content else "empty", *_NULL_CELLS


def _parse_sheet_rows(rows: Iterator[Row], epoch_date: str) -> Iterator[tuple]:
    column_indexes = None
    for row in rows:
        headers = {text.strip().lower(): column for column, text in row.texts.items()}
        if all(name in headers for name in _FIELDS):
            column_indexes = {name: headers[name] for name in _FIELDS}
        elif column_indexes is None:
            yield row.number, "no_header", *_NULL_CELLS
        elif any(
            cells := [
                row.texts.get(column) or None for column in column_indexes.values()
            ]
        ):
            yield row.number, "ok", (
                epoch_date if column_indexes["fecha_hora"] in row.dates else None
            ), *cells
