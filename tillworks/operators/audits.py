"""Audits of the feed and star schema: row counts and duplicate, late, missing or unmatched sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
)

from tillworks import schemas
from tillworks.functions import bitsets
from tillworks.functions.calendar import date_of, month_start
from tillworks.functions.money import sum_if
from tillworks.operators.cleaning import clean_sales, coerce_types, rejection_reason
from tillworks.operators.ordering import with_previous
from tillworks.operators.totals import totals


def load_audit(raw: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return a one-row summary of the row counts at each stage of loading `raw`.

    The fact table has one row per clean sale and the product dimension has one per name, including
    null, so both counts are derived without building the tables.
    """
    by_name = clean_sales(raw).groupBy("producto").count()
    clean_counts = struct(F.sum("count").alias("sales"), count("*").alias("names"))
    by_category = raw.groupBy("categoria").count()
    raw_counts = by_category.agg(
        F.sum("count").alias("lines"), count("categoria").alias("categories")
    )
    raw_rows, clean_rows = (coalesce(name, lit(0)) for name in ("lines", "clean.sales"))
    return raw_counts.withColumn("clean", by_name.agg(clean_counts).scalar()).select(
        raw_rows.alias("raw_rows"),
        col("categories").alias("raw_categories"),
        (raw_rows - clean_rows).alias("dropped_rows"),
        clean_rows.alias("clean_rows"),
        lit(len(schemas.CLEAN_SALES)).alias("clean_columns"),
        col("clean.names").alias("product_rows"),
        suppliers.agg(count("*")).scalar().alias("supplier_rows"),
        clean_rows.alias("fact_rows"),
    )


def duplicate_sales_audit(raw: DataFrame) -> DataFrame:
    """Count rows and versions per duplicated sale id, flagging sales lost to an invalid first row."""
    versions = raw.groupBy(*schemas.TILL_RECORD.names).agg(
        count("*").alias("copies"), F.min("secuencia").alias("secuencia")
    )
    first_valid_seq = F.min(when(col("valid"), col("secuencia")))
    return (
        coerce_types(versions)
        .withColumn("valid", rejection_reason().isNull())
        .groupBy("venta_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("secuencia").alias("first_secuencia"),
            count("*").alias("versions"),
            sum_if(col("valid"), "copies").alias("valid_copies"),
            coalesce(first_valid_seq > F.min("secuencia"), lit(False)).alias("lost"),
        )
        .filter(col("copies") > 1)
    )


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Summarise late-arriving and future-dated sales per arrival date."""
    lag_days = datediff("arrival_date", "fecha")
    return (
        totals(clean, date_of("recibido").alias("arrival_date"), "fecha")
        .groupBy("arrival_date")
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_if(lag_days > 0, "transactions").alias("late_sales"),
            sum_if(lag_days > 0, "revenue").alias("late_revenue"),
            count_if(lag_days > 0).alias("days_reopened"),
            sum_if(lag_days < 0, "transactions").alias("future_sales"),
            F.max(lag_days).alias("max_lag_days"),
        )
        .orderBy("arrival_date")
    )


def sale_id_gaps(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Find the ranges of sale ids missing from both tables, between the minimum and maximum id."""
    sale_id = col("venta_id")
    id_bitmap = (
        fact.select(sale_id)
        .unionByName(raw.select(sale_id))
        .filter(sale_id.isNotNull())
        .groupBy(bitsets.word_index(sale_id).alias("word"))
        .agg(bit_or(bitsets.bit_mask(sale_id)).alias("bits"))
    )
    word, bits = col("word"), col("bits")
    id_bitmap = with_previous(
        id_bitmap, ["word"], bitsets.highest_set_bit(word, bits), "id_before_word"
    )

    # A gap ends just before an id whose predecessor is missing, and starts after the previous id seen.
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    upper_mask = call_function(
        "shiftleft",
        lit(-1).cast("bigint"),
        pmod(sale_id, bitsets.WORD_BITS).cast("int"),
    )
    lower_bits = bits.bitwiseAND(bitwise_not(upper_mask))
    previous_id = when(lower_bits == 0, col("id_before_word")).otherwise(
        bitsets.highest_set_bit(word, lower_bits)
    )
    return (
        id_bitmap.withColumn("venta_id", explode(bitsets.decode_word(word, run_starts)))
        .withColumn("gap_start", previous_id + 1)
        .filter(col("gap_start") < sale_id)
        .select(
            "gap_start",
            (sale_id - 1).alias("gap_end"),
            (sale_id - col("gap_start")).alias("missing"),
        )
    )


def revenue_reconciliation(
    fact: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Break down monthly revenue by whether it matches the product and supplier dimensions."""
    known_products = products.select(
        "producto_id", "proveedor_id", lit(True).alias("product")
    )
    known_suppliers = suppliers.select("proveedor_id", lit(True).alias("supplier"))
    by_product = totals(
        fact, month_start("fecha").alias("month_start"), "producto_id"
    ).join(known_products, "producto_id", "left")
    by_supplier = totals(by_product, "month_start", "product", "proveedor_id").join(
        known_suppliers, "proveedor_id", "left"
    )
    has_product = col("product").isNotNull()
    has_supplier = col("supplier").isNotNull()
    return (
        by_supplier.groupBy("month_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
            sum_if(~has_product, "revenue").alias("no_product_revenue"),
            sum_if(has_product & ~has_supplier, "revenue").alias("no_supplier_revenue"),
            sum_if(has_supplier, "revenue").alias("matched_revenue"),
        )
        .orderBy("month_start")
    )
