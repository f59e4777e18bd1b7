"""Queries for each cleaning step on the raw feed, and summaries of the clean sales."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.analytics import summaries
from tillworks.operators import cleaning, matching
from tillworks.plans import load
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.sql_parts import (
    CALENDAR_COLUMNS,
    CATALOGUE_CTE,
    CLEAN_SALES_CTE,
    DAILY_AGGREGATES,
    DEDUPLICATED_SALES_CTE,
    components_sql,
    ratio_sql,
    typed_sql,
)
from tillworks.sources.tables import Tables

_TYPED_COLUMNS = ("secuencia", "venta_id", *cleaning.PARSERS)


def dedupe_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping each sale's first occurrence as is, even if invalid."""
    return cleaning.dedupe_first(Tables(spark, data_dir).raw, ["venta_id"])


DEDUPE_FIRST_SALE_SQL = f"with {DEDUPLICATED_SALES_CTE} select * from first_copies"


def coerce_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's timestamp, price, quantity and total; unparseable values become null."""
    return to_output_types(
        cleaning.coerce_types(Tables(spark, data_dir).raw), *_TYPED_COLUMNS
    )


COERCE_SALE_TYPES_SQL = f"""
select secuencia, venta_id, fecha_hora, precio_unit::double as precio_unit, cantidad,
    total::double as total
from ({typed_sql("ventas_raw")})
"""


def drop_null_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed raw rows with a non-null price and total."""
    typed = cleaning.coerce_types(Tables(spark, data_dir).raw)
    return to_output_types(cleaning.drop_null_financials(typed), *_TYPED_COLUMNS)


DROP_NULL_FINANCIALS_SQL = (
    f"{COERCE_SALE_TYPES_SQL} where precio_unit + total is not null"
)


def keep_positive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed raw rows whose total is at least one cent."""
    typed = cleaning.coerce_types(Tables(spark, data_dir).raw)
    return to_output_types(cleaning.keep_positive_totals(typed), *_TYPED_COLUMNS)


KEEP_POSITIVE_TOTALS_SQL = f"{COERCE_SALE_TYPES_SQL} where total > 0"


def add_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, hour, weekday, month and ISO week per raw row; null for invalid timestamps."""
    enriched = cleaning.add_calendar_features(
        cleaning.coerce_types(Tables(spark, data_dir).raw)
    )
    return to_output_types(
        enriched, "secuencia", "fecha_hora", "fecha", "hora", "dia_sem", "mes", "semana"
    )


ADD_CALENDAR_FEATURES_SQL = f"""
select secuencia, fecha_hora, fecha_hora::date as fecha, {CALENDAR_COLUMNS} from ({typed_sql("ventas_raw")})
"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13-column clean table, quarantining unparseable sales and logging row counts."""
    clean = load.store_clean_sales(new_warehouse(spark), Tables(spark, data_dir).raw)
    return to_output_types(clean.rows, *schemas.CLEAN_SALES.names)


CLEAN_SALES_SQL = f"""
with {CLEAN_SALES_CTE}
select venta_id, fecha_hora, producto, categoria, precio_unit::double as precio_unit, cantidad,
    total::double as total, proveedor_id, fecha, hora, dia_sem, mes, semana
from clean
"""


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, and return them with their rejection reason."""
    quarantined = load.quarantine_rejected_sales(
        Tables(spark, data_dir).raw, new_warehouse(spark)
    )
    return quarantined.select("secuencia", "venta_id", "reason")


REJECTED_SALES_SQL = f"""
select secuencia, venta_id,
    case when secuencia > min(secuencia) over (partition by venta_id) then 'duplicate'
        when fecha_hora is null then 'bad_time'
        when cantidad is null then 'bad_quantity'
        when precio_unit is null or total is null then 'bad_amount'
        when total <= 0 then 'not_positive' end as reason
from ({typed_sql("ventas_raw")})
qualify reason is not null
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean sales by day, as in the daily extract."""
    return to_output_types(
        summaries.daily_summary(_read_clean_sales(spark, data_dir)).orderBy("fecha")
    )


DAILY_SUMMARY_SQL = f"with {CLEAN_SALES_CTE} select {DAILY_AGGREGATES} from clean group by all order by 1"


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and average ticket of the clean sales."""
    return to_output_types(
        summaries.headline_summary(_read_clean_sales(spark, data_dir))
    )


HEADLINE_SUMMARY_SQL = f"""
with {CLEAN_SALES_CTE}
select count(*) as transactions, sum(total)::double as revenue,
    {ratio_sql("sum(total)", "count(*)")} as avg_ticket
from clean
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product names by revenue in the clean sales."""
    return to_output_types(
        summaries.top_products(_read_clean_sales(spark, data_dir), k=20),
        "producto",
        "revenue",
    )


TOP_PRODUCTS_SQL = f"""
with {CLEAN_SALES_CTE}
select producto, sum(total)::double as revenue from clean where producto is not null
group by producto order by sum(total) desc, producto limit 20
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of the clean sales by the category recorded on each sale."""
    return to_output_types(
        summaries.category_revenue(_read_clean_sales(spark, data_dir)),
        "categoria",
        "revenue",
    )


CATEGORY_REVENUE_SQL = f"""
with {CLEAN_SALES_CTE}
select categoria, sum(total)::double as revenue from clean where categoria is not null
group by categoria order by sum(total) desc, categoria
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most clean sales."""
    return to_output_types(
        summaries.peak_hours(_read_clean_sales(spark, data_dir)), "hora", "transactions"
    )


PEAK_HOURS_SQL = f"""
with {CLEAN_SALES_CTE}
select hora, count(venta_id) as transactions from clean
group by hora order by transactions desc, hora limit 5
"""


def category_revenue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the category recorded on each sale and by product dimension category."""
    return to_output_types(
        summaries.category_revenue_drift(_read_clean_sales(spark, data_dir))
    )


CATEGORY_REVENUE_DRIFT_SQL = f"""
with {CATALOGUE_CTE},
written as (select categoria, sum(total) as amount from clean group by categoria),
assigned as (
    select catalogue.categoria, sum(total) as amount
    from clean join catalogue on clean.producto is not distinct from catalogue.producto
    group by all
)
select categoria, written.amount::double as revenue,
    coalesce(assigned.amount, 0)::double as dimension_revenue,
    (written.amount - coalesce(assigned.amount, 0))::double as difference
from written left join assigned using (categoria)
where categoria is not null
"""


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of the same product name in the raw feed by fuzzy matching."""
    return to_output_types(matching.product_name_groups(Tables(spark, data_dir).raw))


PRODUCT_NAME_GROUPS_SQL = rf"""
with recursive spelling as (
    select producto, count(*) as line_count,
        trim(regexp_replace(lower(nfc_normalize(producto)), '[\s\v\x85\p{{Z}}]+', ' ', 'g')) as form
    from ventas_raw group by producto having form <> ''
),
wildcard as (
    select distinct form, substr(form, 1, cut) as head, substr(form, cut + 1 + width) as tail
    from (select form, unnest(range(length(form) + 1)) as cut from spelling), range(2) as _(width)
    where not regexp_matches(substr(form, cut + 1, width), '[0-9]')
),
link as (
    select distinct x.form as a, y.form as b from wildcard x join wildcard y using (head, tail)
),
{components_sql("select form from spelling")}
select producto, line_count,
    first_value(producto) over (partition by root order by line_count desc, producto) as group_name,
    count(*) over (partition by root) as group_size
from spelling join component on node = form
"""


def _read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(Tables(spark, data_dir).raw)
