"""Compute the changes needed to merge a new feed into an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tillworks.operators.cleaning import dedupe_first
from tillworks.operators.joins import in_key_range, join_matching_nulls
from tillworks.operators.modelling import first_sales, assign_product_ids, sales_fact


def new_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Build dimension rows for names missing from `products`, with ids after its maximum id."""
    existing_names = products.select("producto").distinct()
    unmatched = join_matching_nulls(
        first_sales(clean), existing_names, ["producto"], "left_anti"
    )
    max_id = products.agg(F.max("producto_id")).first()[0]
    return assign_product_ids(unmatched, after_id=max_id or 0)


def build_feed_fact(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Build fact rows for clean sales with a non-null merge key. Null names match no product."""
    return sales_fact(
        clean.dropna(subset=["venta_id"]), products.dropna(subset=["producto"])
    )


def latest_supplier_changes(changes: DataFrame) -> DataFrame:
    """Return each supplier's latest change by modification time, breaking ties by last arrival."""
    valid_changes = changes.filter(col("proveedor_id").isNotNull())
    return dedupe_first(
        valid_changes, ["proveedor_id"], [desc("modificado"), desc("cambio_id")]
    )


def with_merge_action(
    merged: DataFrame, target: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Label each merged row's `action` as 'kept', 'inserted' or 'updated'.

    `merged` contains the keys of the pre-merge `target` and of `changes`, so only rows where their
    key ranges overlap need a join.
    """
    in_change_range = in_key_range(changes, key)
    existing = target.filter(in_change_range).select(
        key, lit("updated").alias("action")
    )
    in_overlap = in_key_range(existing, key)
    changed = changes.filter(in_overlap).select(key).join(existing, key, "left")
    return (
        merged.filter(in_overlap)
        .join(changed.fillna({"action": "inserted"}), key, "left")
        .unionByName(
            merged.filter(~in_overlap).withColumn(
                "action", when(in_change_range, "inserted")
            )
        )
        .fillna({"action": "kept"})
    )
