"""Revenue by supplier and by supplier city. Sales without a known supplier are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillworks.functions.money import safe_divide
from tillworks.operators.totals import (
    product_totals,
    supplier_totals,
    totals,
    with_revenue_share,
)


def aggregate_by_supplier(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return totals and the number of distinct products sold (`skus`) by supplier name and city."""
    by_supplier = supplier_totals(product_totals(sales, products), suppliers)
    return totals(by_supplier, "nombre", "ciudad", skus=F.sum("skus"))


def supplier_revenue(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return revenue, share and SKU count per supplier, merging IDs with the same name and city."""
    by_supplier = aggregate_by_supplier(sales, products, suppliers).select(
        col("nombre").alias("supplier"),
        "ciudad",
        col("skus").alias("skus_supplied"),
        "transactions",
        "revenue",
    )
    return (
        with_revenue_share(by_supplier)
        .withColumn("avg_ticket", safe_divide("revenue", "transactions"))
        .orderBy(desc("revenue"), "supplier", "ciudad")
    )


def city_revenue(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return revenue, revenue share and the number of suppliers with sales per city."""
    by_city = totals(
        aggregate_by_supplier(sales, products, suppliers),
        "ciudad",
        suppliers=count("*"),
    )
    shares = with_revenue_share(by_city.select("ciudad", "suppliers", "revenue"))
    return shares.orderBy(desc("revenue"), "ciudad")
