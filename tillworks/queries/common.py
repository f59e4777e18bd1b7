"""Shared query helpers for casting results to output types and creating warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType

from tillworks.runtime import new_location
from tillworks.sources.warehouse import Warehouse

_OUTPUT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def to_output_types(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all by default), casting decimals to double and integers to bigint."""
    schema = df.schema

    def to_select_expr(name: str) -> str:
        output_type = _OUTPUT_TYPES.get(type(schema[name].dataType))
        return (
            f"cast(`{name}` as {output_type}) as `{name}`"
            if output_type
            else f"`{name}`"
        )

    return df.selectExpr(*map(to_select_expr, columns or schema.names))


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_location(spark, "warehouse"))
