"""Parse the CSV files exported by tills. Multiline records are not supported.

Lines are validated against the RFC 4180 grammar instead of going through Spark's CSV reader, which
silently repairs stray and unclosed quotes and does not expose line numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    length,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from tillworks import schemas
from tillworks.operators.ordering import with_running_sums
from tillworks.runtime import checkpoint
from tillworks.sources.drop_folder import DropFolder
from tillworks.sources.extracts import BYTE_ORDER_MARK

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_ID_PATTERN = r'(?:[+-]?\d++|"(?:[+-]?\d++)?")?'
# A line may start with a byte order mark and end with a carriage return.
_RECORD_PATTERN = (
    rf"^{BYTE_ORDER_MARK}?{_ID_PATTERN}(?:,{_FIELD_PATTERN}){{6}},{_ID_PATTERN}\r?\z"
)
_SKIPPED_LINE_PATTERN = (
    rf"^{BYTE_ORDER_MARK}?(?:{','.join(schemas.TILL_RECORD.names)})?\r?\z"
)
_ID_TRIM_CHARS = f'{BYTE_ORDER_MARK}"\r'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` column and the eight fields of each valid record. Empty fields become null.

    The status is 'skipped' for an empty line or the header, 'ok' for exactly eight fields whose IDs
    are empty or 64-bit integers, and otherwise 'malformed'.
    """
    status = (
        when(_is_record(), "ok").when(_is_skipped(), "skipped").otherwise("malformed")
    )
    record = when(col("status") == "ok", col("texto"))
    return _with_fields(lines.withColumn("status", status), record)


def records(lines: DataFrame) -> DataFrame:
    """Return valid records as raw sales with an ingestion timestamp, file name and line number."""
    return _with_fields(lines.filter(_is_record()), col("texto")).select(
        col("linea_id").alias("secuencia"),
        *schemas.TILL_RECORD.names,
        localtimestamp().alias("recibido"),
        "archivo",
        "nro_linea",
    )


def malformed(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their file name, line number and raw text."""
    return lines.filter(~_is_record() & ~_is_skipped()).select(*schemas.CSV_LINES.names)


def read_lines(folder: DropFolder) -> DataFrame:
    """Recursively read a folder's CSV files into a DataFrame of numbered lines."""
    return number_lines(folder.csv_text())


def number_lines(text_df: DataFrame, after_id: int = 0) -> DataFrame:
    """Assign per-file line numbers and global line IDs, ordered by file name.

    Large files stay split: a line's number is its position in its block plus the line count of all
    preceding blocks. `text_df` must come directly from the reader, with its row order intact.
    """
    text_df = checkpoint(text_df.withColumn("row", monotonically_increasing_id()))
    block_keys = ["archivo", "block"]
    block_stats = text_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    block_offsets = (
        with_running_sums(block_stats, block_keys, lines=col("lines"))
        .withColumn("before_block", col("running_lines") - col("lines"))
        .withColumn(
            "before_file", F.min("before_block").over(Window.partitionBy("archivo"))
        )
    )
    global_position = col("before_block") + col("row") - col("first_row") + 1
    return text_df.join(block_offsets, block_keys).select(
        (global_position + after_id).alias("linea_id"),
        "archivo",
        (global_position - col("before_file")).alias("nro_linea"),
        "texto",
    )


def _is_skipped() -> Column:
    return col("texto").rlike(_SKIPPED_LINE_PATTERN)


def _is_record() -> Column:
    line = col("texto")
    is_valid_sale_id, is_valid_supplier_id = (
        (text == "") | text.try_cast("bigint").isNotNull() for text in _ids(line)
    )
    return line.rlike(_RECORD_PATTERN) & is_valid_sale_id & is_valid_supplier_id


def _ids(record: Column) -> list[Column]:
    """Extract the sale and supplier IDs (the first and last fields) as strings."""
    return [
        btrim(substring_index(record, ",", count), lit(_ID_TRIM_CHARS))
        for count in (1, -1)
    ]


def _with_fields(lines: DataFrame, record: Column) -> DataFrame:
    """Add the eight fields of `record`, which must be a valid record or null."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    unquoted_fields = when(record.contains('"'), transform(raw_fields, _unquote))
    sale_id, supplier_id = (
        nullif(text, lit("")).try_cast("bigint") for text in _ids(record)
    )
    text_fields = [nullif(get("cells", position), lit("")) for position in range(1, 7)]
    return (
        lines.withColumn("cells", unquoted_fields.otherwise(split(record, ",")))
        .withColumns(
            dict(zip(schemas.TILL_RECORD.names, [sale_id, *text_fields, supplier_id]))
        )
        .drop("cells")
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
