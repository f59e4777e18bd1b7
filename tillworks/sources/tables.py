"""Shared table definitions and a reader that applies their declared schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.functions.calendar import date_of
from tillworks.sources.files import build_file_stream_reader
from tillworks.sources.warehouse import Table, Warehouse

BY_SALE_MONTH = "left(cast(cast(fecha_hora as date) as string), 7)"
# Cluster about four million consecutive ids per file, so id lookups can skip files by statistics.
BY_ID_RANGE = "shiftright(venta_id, 22)"

RAW_SALES = Table("ventas_raw", schemas.RAW_SALES, key=("secuencia",))
CSV_LINES = Table("ventas_csv", schemas.CSV_LINES)
WORKBOOKS = Table("ventas_xlsx", schemas.WORKBOOKS)
FACT = Table(
    "fact_ventas",
    schemas.FACT,
    key=("venta_id",),
    partition=BY_SALE_MONTH,
    block=BY_ID_RANGE,
)
PRODUCTS = Table("dim_productos", schemas.PRODUCTS, key=("producto_id",))
SUPPLIERS = Table("dim_proveedores", schemas.SUPPLIERS, key=("proveedor_id",))
SUPPLIER_CHANGES = Table("proveedores_cambios", schemas.SUPPLIER_CHANGES)
CATEGORIES = Table("categorias", schemas.CATEGORIES)

STAR_SCHEMA_TABLES = (FACT, PRODUCTS, SUPPLIERS)
INPUT_TABLES = (
    RAW_SALES,
    CSV_LINES,
    WORKBOOKS,
    *STAR_SCHEMA_TABLES,
    SUPPLIER_CHANGES,
    CATEGORIES,
)


class Tables:
    """Reader for the warehouse tables in a directory, falling back to `<name>.parquet`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, location)

    def location(self, table: Table) -> str:
        path = self.warehouse.path(table)
        return path if self.warehouse.has(table) else f"{path}.parquet"

    def has(self, table: Table) -> bool:
        return self.warehouse.has(table) or self.warehouse.folder.exists(
            f"{table.name}.parquet"
        )

    def read(self, table: Table) -> DataFrame:
        if self.warehouse.has(table):
            return self.warehouse.read(table)
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing files, followed by any new ones.

        Only stream from a warehouse table while it is append-only, e.g. written by another stream.
        A merge or reload rewrites its files, which would cause their rows to be reprocessed.

        Raw sales ignore `files_per_batch`, because all pending files must be read together to order
        their rows. Downstream jobs limit the batch size by line count instead.
        """
        if not self.has(table):
            raise LookupError(
                f"{self.warehouse.location} has no {table.name} to follow"
            )
        reader = build_file_stream_reader(
            self.spark, None if table == RAW_SALES else files_per_batch
        )
        parent_dir, _, name = self.location(table).rpartition("/")
        # Use a glob so the path can be either a single file or a directory.
        return reader.schema(table.schema).parquet(
            f"{parent_dir}/{{{name}}}", recursiveFileLookup=True
        )

    def fact_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read sales in an inclusive date range, listing only the matching month partitions."""
        start_month, end_month = (
            12 * day.year + day.month - 1 for day in (start_date, end_date)
        )
        months = [
            f"{month // 12:04d}-{month % 12 + 1:02d}"
            for month in range(start_month, end_month + 1)
        ]
        sales_df = (
            self.warehouse.read(FACT, months) if self.warehouse.has(FACT) else self.fact
        )
        return sales_df.filter(date_of("fecha_hora").between(start_date, end_date))

    @property
    def raw(self) -> DataFrame:
        return self.read(RAW_SALES)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read(CSV_LINES)

    @property
    def workbooks(self) -> DataFrame:
        return self.read(WORKBOOKS)

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def suppliers(self) -> DataFrame:
        return self.read(SUPPLIERS)

    @property
    def supplier_changes(self) -> DataFrame:
        return self.read(SUPPLIER_CHANGES)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)
