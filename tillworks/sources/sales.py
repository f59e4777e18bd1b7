"""Read raw sales directly from files, for jobs that do not need to quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from tillworks import schemas
from tillworks.sources import till_csv
from tillworks.sources.drop_folder import DropFolder
from tillworks.sources.workbooks import number_rows, workbook_rows


def read_sales(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw sales from a directory of 'parquet', 'csv' or 'xlsx' files.

    Parquet files already contain `secuencia` and `recibido`. For other formats, `secuencia` is
    assigned in file name and line order, and `recibido` is set to the current time.
    """
    if file_format == "parquet":
        return spark.read.schema(schemas.RAW_SALES).parquet(path)
    if file_format == "csv":
        sales_df = till_csv.records(till_csv.read_lines(DropFolder(spark, path)))
    elif file_format == "xlsx":
        numbered_df = number_rows(workbook_rows(DropFolder(spark, path).workbooks()))
        valid_df = numbered_df.filter(col("status") == "ok")
        sales_df = valid_df.withColumn("recibido", localtimestamp())
    else:
        raise ValueError(
            f"Sales come as 'parquet', 'csv' or 'xlsx', not {file_format!r}"
        )
    return sales_df.select(*schemas.RAW_SALES.names)
