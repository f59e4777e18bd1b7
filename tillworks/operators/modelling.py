"""Build the star schema from clean sales: a fact table and product and supplier dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks import schemas
from tillworks.operators.cleaning import accepted, dedupe_first, screen_sales
from tillworks.operators.joins import count_key_frequencies, lookup
from tillworks.operators.ordering import collapse_runs, with_row_number
from tillworks.runtime import checkpoint


def first_sales(clean: DataFrame) -> DataFrame:
    """Return the attributes and `secuencia` of the first sale per product name, including null."""
    product_attributes = clean.select(
        "producto",
        "categoria",
        col("precio_unit").alias("precio_referencia"),
        "proveedor_id",
        "secuencia",
    )
    return dedupe_first(product_attributes, ["producto"])


def assign_product_ids(first_sale_rows: DataFrame, after_id: int = 0) -> DataFrame:
    """Convert first sales to dimension rows with consecutive surrogate keys in feed order."""
    numbered = with_row_number(first_sale_rows, ["secuencia"], "producto_id")
    products = numbered.withColumn("producto_id", col("producto_id") + after_id)
    return products.select(*schemas.PRODUCTS.names)


def product_dimension(clean: DataFrame) -> DataFrame:
    """Build one row per exact product name, with attributes from its first sale in feed order."""
    return assign_product_ids(first_sales(clean))


def supplier_dimension(master: DataFrame) -> DataFrame:
    """Cast supplier master data to the dimension schema, retaining suppliers without sales."""
    return master.select(
        *[col(field.name).cast(field.dataType) for field in schemas.SUPPLIERS]
    )


def sales_fact(
    clean: DataFrame, products: DataFrame, sold: DataFrame | None = None
) -> DataFrame:
    """Build the fact table. Duplicate product names map to their lowest id, unknown names to null.

    Pass `sold`, sales totals with `producto` and `transactions`, to avoid recounting the join keys.
    """
    product_ids = products.groupBy("producto").agg(
        F.min("producto_id").alias("producto_id")
    )
    key_counts = (
        None
        if sold is None
        else count_key_frequencies(sold, "producto", "transactions")
    )
    joined = lookup(
        clean,
        product_ids,
        "producto",
        spread_by="venta_id",
        match_nulls=True,
        in_place=True,
        uses=key_counts,
    )
    return joined.select(*schemas.FACT.names)


def build_star(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean a feed once and return the clean sales, product dimension and fact table."""
    clean = accepted(checkpoint(screen_sales(raw).drop("recibido", "as_sent")))
    products = checkpoint(product_dimension(clean))
    return clean, products, sales_fact(clean, products)


def denormalise_sales(
    fact: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Left join product and supplier columns onto each sale, leaving nulls where unmatched."""
    catalogue = lookup(products, suppliers, "proveedor_id", spread_by="producto_id")
    return lookup(fact, catalogue, "producto_id", spread_by="venta_id", in_place=True)


def product_attribute_history(clean: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's category and supplier, with validity ranges.

    Sales with a null name, category or supplier cannot identify a version and are ignored.
    """
    attributes = ["categoria", "proveedor_id"]
    sales = clean.dropna(subset=["producto", *attributes])
    versions = collapse_runs(
        sales.select("producto", *attributes, "fecha_hora", "secuencia", "total"),
        order_by=["fecha_hora", "secuencia"],
        within=["producto"],
        same=attributes,
        valid_from=("min", "fecha_hora"),
        transactions=("sum", lit(1)),
        revenue=("sum", "total"),
    ).withColumnRenamed("run_no", "version_no")
    # Use a self-join instead of `lead`, because one product may have as many versions as sales.
    next_versions = versions.select(
        "producto",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["producto", "version_no"], "left").select(
        "producto",
        "version_no",
        *attributes,
        "valid_from",
        "valid_to",
        "transactions",
        "revenue"
    )
