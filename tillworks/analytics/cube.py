"""Sales cube over month, category and supplier city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, grouping_id, when

from tillworks.functions.calendar import month_start
from tillworks.operators.totals import product_totals, totals

DIMENSIONS = ("month_start", "categoria", "ciudad")


def sales_cube(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return totals and distinct product id counts for all eight grouping sets.

    `rollup_level` is the grouping id, which distinguishes a rolled-up dimension from a null value.
    Its bit values are 4 for month, 2 for category and 1 for city.
    """
    # Each product has one category and one city, so product counts are additive over both. Across
    # months, a product is counted only in its first month. This avoids a distinct aggregate over
    # the cube.
    first_month = F.min("month_start").over(Window.partitionBy("producto_id"))
    monthly = product_totals(sales, products, month_start("fecha").alias("month_start"))
    by_supplier = totals(
        monthly.withColumn("is_debut", col("month_start") == first_month),
        "month_start",
        "categoria",
        "proveedor_id",
        skus=count("*"),
        debuts=count_if("is_debut"),
    ).join(suppliers, "proveedor_id")
    cells = totals(by_supplier, *DIMENSIONS, skus=F.sum("skus"), debuts=F.sum("debuts"))
    skus = when(grouping("month_start") == 1, F.sum("debuts")).otherwise(F.sum("skus"))
    measures = ("transactions", "units", "revenue")
    return (
        cells.cube(*DIMENSIONS)
        .agg(
            grouping_id().alias("rollup_level"),
            *[F.sum(name).alias(name) for name in measures],
            skus.alias("skus"),
        )
        .select("rollup_level", *DIMENSIONS, *measures, "skus")
    )
