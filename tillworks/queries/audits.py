"""Data quality checks and audits for the raw feed and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import audits, quality
from tillworks.operators.cleaning import clean_sales
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import (
    CATALOGUE_CTE,
    CLEAN_SALES_CTE,
    MONTH_START,
    VALID_SALE_PREDICATE,
    typed_sql,
)
from tillworks.sources.tables import Tables

_EXPECTED_TOTAL = "precio_unit::decimal(36, 2) * cantidad"
_RATIO_IN_TOLERANCE = f"""total::decimal(36, 2) * 10 * sign({_EXPECTED_TOTAL})
    between 9 * abs({_EXPECTED_TOTAL}) and 11 * abs({_EXPECTED_TOTAL})"""
_CATEGORY_KNOWN = "categoria in (select categoria from categorias)"


def _rules_sql(*rules: tuple[str, str, str]) -> str:
    return " union all ".join(
        f"""select '{rule}' as rule, count(*) as rows_checked,
            count(*) filter (holds is not true) as violations
        from (select {predicate} as holds from {source})"""
        for rule, source, predicate in rules
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the clean sales and the products derived from them."""
    tables = Tables(spark, data_dir)
    return quality.quality_report(clean_sales(tables.raw), tables.categories)


QUALITY_REPORT_SQL = f"with {CATALOGUE_CTE} " + _rules_sql(
    ("unique_id", "clean", "row_number() over (partition by venta_id) = 1"),
    (
        "filled",
        "clean",
        "venta_id::double + cantidad + precio_unit + total is not null",
    ),
    ("positive_total", "clean", "total > 0"),
    ("min_quantity", "clean", "cantidad >= 1"),
    ("date_range", "clean", "fecha between '2024-01-01' and '2024-08-31'"),
    ("hour_range", "clean", "hora between 0 and 23"),
    ("month_range", "clean", "mes between 1 and 12"),
    ("known_category", "clean", _CATEGORY_KNOWN),
    ("total_ratio", f"clean where {_EXPECTED_TOTAL} <> 0", _RATIO_IN_TOLERANCE),
    ("unique_product", "catalogue", "row_number() over (partition by producto) = 1"),
    ("positive_price", "catalogue", "precio_referencia > 0"),
)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of key and row-level constraints in the stored star schema."""
    tables = Tables(spark, data_dir)
    return quality.star_integrity_report(
        tables.fact, tables.products, tables.suppliers, tables.categories
    )


STAR_INTEGRITY_REPORT_SQL = _rules_sql(
    (
        "known_product",
        "fact_ventas",
        "producto_id in (select producto_id from dim_productos)",
    ),
    ("positive_total", "fact_ventas", "total > 0"),
    ("min_quantity", "fact_ventas", "cantidad >= 1"),
    (
        "calendar",
        "fact_ventas",
        """hora = hour(fecha_hora) and dia_sem = dayname(fecha_hora)
            and mes = month(fecha_hora) and semana = weekofyear(fecha_hora)""",
    ),
    ("total_ratio", f"fact_ventas where {_EXPECTED_TOTAL} <> 0", _RATIO_IN_TOLERANCE),
    (
        "unique_product",
        "dim_productos",
        "row_number() over (partition by producto) = 1",
    ),
    ("positive_price", "dim_productos", "precio_referencia > 0"),
    ("known_category", "dim_productos", _CATEGORY_KNOWN),
    (
        "known_supplier",
        "dim_productos",
        "proveedor_id in (select proveedor_id from dim_proveedores)",
    ),
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load's row counts, from raw input to output tables."""
    tables = Tables(spark, data_dir)
    return to_output_types(audits.load_audit(tables.raw, tables.suppliers))


LOAD_AUDIT_SQL = f"""
with {CATALOGUE_CTE}
select count(*) as raw_rows, count(distinct categoria) as raw_categories,
    count(*) - (select count(*) from clean) as dropped_rows,
    (select count(*) from clean) as clean_rows, 13::bigint as clean_columns,
    (select count(*) from catalogue) as product_rows,
    (select count(*) from dim_proveedores) as supplier_rows,
    (select count(*) from clean) as fact_rows
from ventas_raw
"""


def duplicate_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sale ids, whether their rows conflict, and whether a valid sale was lost."""
    return audits.duplicate_sales_audit(Tables(spark, data_dir).raw)


DUPLICATE_SALES_AUDIT_SQL = f"""
with sent as (
    select *, [fecha_hora, producto, categoria, precio_unit, cantidad, total, proveedor_id::text]
        as wording
    from ventas_raw
)
select venta_id, count(*) as copies, min(secuencia) as first_secuencia,
    count(distinct wording) as versions, count(*) filter ({VALID_SALE_PREDICATE}) as valid_copies,
    valid_copies > 0 and not arg_min({VALID_SALE_PREDICATE}, secuencia) as lost
from ({typed_sql("sent")}) group by venta_id having copies > 1
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, maximum lag and revenue of late-arriving sales per arrival date."""
    return to_output_types(
        audits.late_arrivals(clean_sales(Tables(spark, data_dir).raw))
    )


LATE_ARRIVALS_SQL = f"""
with {CLEAN_SALES_CTE}, arrived as (select *, recibido::date - fecha as delay from clean)
select recibido::date as arrival_date, count(*) as transactions,
    count(*) filter (delay > 0) as late_sales, sum(if(delay > 0, total, 0))::double as late_revenue,
    count(distinct fecha) filter (delay > 0) as days_reopened,
    count(*) filter (delay < 0) as future_sales, max(delay) as max_lag_days
from arrived group by all order by arrival_date
"""


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of sale ids missing from both the fact table and the raw feed."""
    tables = Tables(spark, data_dir)
    return audits.sale_id_gaps(tables.fact, tables.raw)


SALE_ID_GAPS_SQL = """
select lag(venta_id) over (order by venta_id) + 1 as gap_start, venta_id - 1 as gap_end,
    venta_id - gap_start as missing
from (select venta_id from fact_ventas union select venta_id from ventas_raw)
where venta_id is not null
qualify missing > 0
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue in the fact table with the product and supplier reports.

    Those reports show less revenue when sales have no matching product or supplier.
    """
    tables = Tables(spark, data_dir)
    return to_output_types(
        audits.revenue_reconciliation(tables.fact, tables.products, tables.suppliers)
    )


REVENUE_RECONCILIATION_SQL = f"""
select {MONTH_START} as month_start, count(*) as transactions, sum(total)::double as revenue,
    sum(if(item.producto_id is null, total, 0))::double as no_product_revenue,
    sum(if(item.producto_id is not null and firm.proveedor_id is null, total, 0))::double
        as no_supplier_revenue,
    sum(if(firm.proveedor_id is not null, total, 0))::double as matched_revenue
from fact_ventas sale
left join dim_productos item on item.producto_id = sale.producto_id
left join dim_proveedores firm on firm.proveedor_id = item.proveedor_id
group by all order by month_start
"""
