"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy, try_divide, when


def price_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log quantity on log price per category, with product fixed effects.

    The slope is the ratio of the products' summed centred moments, so no design matrix is needed.
    It is null if no product in the category sold at more than one price.
    """
    price = col("precio_unit")
    quantity = col("cantidad")
    log_cols = log(quantity), log(price)
    has_price_variation = F.min(price) < F.max(price)
    return (
        fact.filter((price > 0) & (quantity > 0))
        .groupBy("producto_id")
        .agg(
            count("*").alias("transactions"),
            when(has_price_variation, regr_sxy(*log_cols)).alias("co_movement"),
            when(has_price_variation, regr_sxx(*log_cols)).alias("price_movement"),
        )
        .join(products, "producto_id")
        .groupBy("categoria")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("skus"),
            try_divide(F.sum("co_movement"), F.sum("price_movement")).alias(
                "elasticity"
            ),
        )
    )
