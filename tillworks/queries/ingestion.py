"""Ingestion queries for point-of-sale CSV files and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.plans import ingest
from tillworks.queries.common import new_warehouse
from tillworks.queries.sql_parts import VALID_SALE_PREDICATE, typed_sql
from tillworks.sources.tables import Tables

_FIELD_NAMES = schemas.TILL_RECORD.names
_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(_FIELD_NAMES))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(cell.{name} like '"%', replace(cell.{name}[2:-2], '""', '"'), cell.{name}), '')
        as {name}"""
    for name in _FIELD_NAMES
)
_IDS_VALID = " and ".join(
    f"""({name} is null or regexp_full_match({name}, '[+-]?[0-9]+')
        and try_cast({name} as bigint) is not null)"""
    for name in ("venta_id", "proveedor_id")
)
_RECORD_FIELDS = ", ".join(
    f"if(status = 'ok', {field.name}, null)::{field.dataType.simpleString()} as {field.name}"
    for field in schemas.TILL_RECORD
)

PARSED_LINES_CTE = rf"""bare as (
    select *, regexp_replace(regexp_replace(texto, '^\x{{FEFF}}', ''), '\r$', '') as line
    from ventas_csv
),
cut as (select *, regexp_extract(line, '^{_RECORD_PATTERN}$', {_FIELD_NAMES}) as cell from bare),
judged as (
    select *, case when line in ('', '{",".join(_FIELD_NAMES)}') then 'skipped'
        when regexp_full_match(line, '{_RECORD_PATTERN}') and {_IDS_VALID} then 'ok'
        else 'malformed' end as status
    from (select *, {_UNQUOTED_FIELDS} from cut)
),
parsed as (select linea_id, archivo, nro_linea, status, {_RECORD_FIELDS} from judged)"""


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records as raw sales, quarantine malformed lines, and return both."""
    return ingest.ingest_csv(Tables(spark, data_dir).csv_lines, new_warehouse(spark))


INGEST_SALES_CSV_SQL = f"""
with {PARSED_LINES_CTE} select * exclude (nro_linea) from parsed where status <> 'skipped'
"""


def ingest_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbook sales rows as raw sales, quarantine the other rows, and return both."""
    ingested_df = ingest.ingest_workbooks(
        Tables(spark, data_dir).workbooks, new_warehouse(spark)
    )
    return ingested_df.select(
        "secuencia", "libro_id", "archivo", "hoja", "fila", "status", *_FIELD_NAMES
    )


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file, load or reject it as a whole, and return its load status."""
    return ingest.load_validated_files(
        Tables(spark, data_dir).csv_lines, new_warehouse(spark)
    )


STRICT_LOAD_GATE_SQL = f"""
with {PARSED_LINES_CTE},
marked as (
    select *, fecha_hora is null or cantidad is null as fatal, {VALID_SALE_PREDICATE} as valid,
        status = 'ok'
            and linea_id = min(linea_id) over (partition by archivo, status, venta_id) as kept
    from ({typed_sql("parsed")})
)
select archivo, count(*) filter (kept) as sale_rows,
    count(*) filter (kept and fatal) as fatal_rows,
    min(nro_linea) filter (kept and fatal) as first_fatal_line,
    if(fatal_rows > 0, 'refused', 'loaded') as status,
    if(fatal_rows > 0, 0, count(*) filter (kept and valid)) as loaded_rows
from marked group by archivo
"""
