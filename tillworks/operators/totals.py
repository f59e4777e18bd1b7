"""Aggregate sales measures at any grain.

`totals` accepts individual sales or its own output. Any analysis built on it can therefore run on
the fact table or on a much smaller summary that retains its grouping columns. Dimensions are joined
after aggregation, once skewed product keys have been reduced to a few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillworks.functions.calendar import date_of
from tillworks.functions.money import percent, sum_money
from tillworks.runtime import checkpoint
from tillworks.schemas import MONEY, MONEY_SUM

# SQL aggregate expression for each measure.
_MEASURES = {
    "transactions": "sum(transactions)",
    "units": "sum(units)",
    "revenue": f"cast(sum(revenue) as {MONEY_SUM.simpleString()})",
    "min_ticket": "min(min_ticket)",
    "max_ticket": "max(max_ticket)",
}


def as_totals(sales: DataFrame) -> DataFrame:
    """Add measure columns and the date (`fecha`) to each sale. Aggregated input is unchanged."""
    if "transactions" in sales.columns:
        return sales
    return sales.withColumns(
        {
            "fecha": date_of("fecha_hora"),
            "transactions": lit(1),
            "units": col("cantidad"),
            "revenue": col("total"),
            "min_ticket": col("total"),
            "max_ticket": col("total"),
        }
    )


def totals(sales: DataFrame, *keys: Column | str, **extra: Column) -> DataFrame:
    """Aggregate `transactions`, `units`, `revenue`, `min_ticket`, `max_ticket` and `extra` by key.

    Measures missing from pre-aggregated input are omitted. Spark prunes unused measures all the
    way down to the scan.
    """
    sales = as_totals(sales)
    measures = {
        name: F.expr(sql) for name, sql in _MEASURES.items() if name in sales.columns
    }
    if ("revenue", MONEY.simpleString()) in sales.dtypes:
        measures["revenue"] = sum_money("revenue")
    agg_exprs = [expr.alias(name) for name, expr in (measures | extra).items()]
    return sales.groupBy(*keys).agg(*agg_exprs)


def product_totals(
    sales: DataFrame, products: DataFrame, *keys: Column | str, **extra: Column
) -> DataFrame:
    """Aggregate sales by product id and `keys`, then inner join the product dimension."""
    return totals(sales, "producto_id", *keys, **extra).join(products, "producto_id")


def supplier_totals(
    by_product: DataFrame, suppliers: DataFrame, *keys: str
) -> DataFrame:
    """Roll up product totals by supplier and inner join `suppliers`; `skus` counts input rows."""
    by_supplier = totals(by_product, "proveedor_id", *keys, skus=count("*"))
    return by_supplier.join(suppliers, "proveedor_id")


def with_revenue_share(df: DataFrame) -> DataFrame:
    """Add `revenue_share_pct`, avoiding a window that would move all rows to one partition."""
    df = checkpoint(df)
    total_revenue = df.agg(F.sum("revenue")).scalar()
    return df.withColumn("revenue_share_pct", percent("revenue", total_revenue))
