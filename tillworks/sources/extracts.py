"""CSV extracts in the dialect that spreadsheet and BI tools expect."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tillworks import schemas
from tillworks.sources.warehouse import Table

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180 quoting with a header; strings are preserved exactly, including whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class Extract(Table):
    """A directory of UTF-8 CSV files, each with a byte order mark (BOM) and a header.

    Nulls and empty strings are written identically, and both are read back as null.
    """

    def writer(self, df: DataFrame) -> DataFrameWriter:
        # Spark has no encoding that writes a UTF-8 BOM, so prepend it to the first column name.
        first_column = df.columns[0]
        with_bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        return with_bom_df.write.format("csv").options(**_CSV_OPTIONS)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("csv").options(**_CSV_OPTIONS, multiLine=True)


SALES_EXTRACT = Extract("ventas", schemas.CLEAN_SALES, key=("venta_id",))
PRODUCTS_EXTRACT = Extract("productos", schemas.PRODUCTS, key=("producto_id",))
SUPPLIERS_EXTRACT = Extract("proveedores", schemas.SUPPLIERS, key=("proveedor_id",))
DAILY_EXTRACT = Extract("resumen_diario", schemas.DAILY_SUMMARY, key=("fecha",))

EXTRACTS = (SALES_EXTRACT, PRODUCTS_EXTRACT, SUPPLIERS_EXTRACT, DAILY_EXTRACT)
