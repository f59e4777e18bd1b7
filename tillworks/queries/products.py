"""Product analytics queries over the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import products, views
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import PRODUCT_SALES_CTE, percent_sql, ratio_sql
from tillworks.sources.tables import Tables


def _abc_classes_sql(period_expr: str) -> str:
    return f"""earned as (
        select {period_expr} as anio, producto, categoria, count(*) as sales, sum(total) as amount
        from sold group by all
    ),
    shares as (
        select *, amount::double as revenue,
            {percent_sql("amount", "sum(amount) over whole")} as pct_of_total,
            {percent_sql("sum(amount) over so_far", "sum(amount) over whole")} as cumulative_pct
        from earned
        window whole as (partition by anio),
            so_far as (whole order by amount desc, producto nulls first, categoria nulls first)
    ),
    classed as (
        select *, if(cumulative_pct <= 80, 'A', if(cumulative_pct <= 95, 'B', 'C')) as abc_class
        from shares
    )"""


ABC_CLASSES_CTE = _abc_classes_sql("null")


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.product_abc(tables.fact, tables.products))


PRODUCT_ABC_SQL = f"""
with {PRODUCT_SALES_CTE}, {ABC_CLASSES_CTE}
select producto, categoria, revenue, pct_of_total, cumulative_pct, abc_class
from classed order by amount desc, producto nulls first, categoria nulls first
"""


def abc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU count and revenue per category and ABC class."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.abc_matrix(tables.fact, tables.products))


ABC_MATRIX_SQL = f"""
with {PRODUCT_SALES_CTE}, {ABC_CLASSES_CTE}
select categoria, abc_class, count(*) as skus, sum(amount)::double as revenue
from classed group by all order by categoria nulls first, abc_class
"""


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class per year alongside its class in the previous year."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.abc_class_migration(tables.fact, tables.products))


ABC_CLASS_MIGRATION_SQL = f"""
with {PRODUCT_SALES_CTE}, {_abc_classes_sql("year(fecha)")}
select now.anio, now.producto, now.categoria, now.revenue, now.cumulative_pct, now.abc_class,
    before.abc_class as prev_class
from classed now
left join classed before on before.anio = now.anio - 1
    and before.producto is not distinct from now.producto
    and before.categoria is not distinct from now.categoria
"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's transactions, units, revenue, mean ticket and revenue per day sold."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.product_performance(tables.fact, tables.products))


PRODUCT_PERFORMANCE_SQL = f"""
with {PRODUCT_SALES_CTE}
select producto, categoria, count(*) as num_transactions, sum(cantidad)::bigint as units_sold,
    sum(total)::double as total_revenue, {ratio_sql("sum(total)", "count(*)")} as avg_ticket,
    {ratio_sql("sum(cantidad)", "count(*)")} as avg_units_per_txn,
    {ratio_sql("sum(total)", "count(distinct fecha)")} as revenue_per_trading_day
from sold group by producto, categoria
order by total_revenue desc, producto nulls first, categoria nulls first
"""


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within their category."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        products.product_rank_in_category(tables.fact, tables.products)
    )


PRODUCT_RANK_IN_CATEGORY_SQL = f"""
with {PRODUCT_SALES_CTE}, {ABC_CLASSES_CTE}
select categoria, producto, amount::double as revenue,
    rank() over (partition by categoria order by amount desc) as rank_in_category
from earned order by categoria nulls first, rank_in_category, producto nulls first
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per product, as in the `v_top_productos` view."""
    tables = Tables(spark, data_dir)
    return to_output_types(views.product_sales(tables.fact, tables.products))


PRODUCT_SALES_SQL = f"""
with {PRODUCT_SALES_CTE}
select producto, categoria, sum(total)::double as ingresos_total,
    sum(cantidad)::bigint as unidades_vendidas
from sold group by all order by ingresos_total desc, producto nulls first, categoria nulls first
"""


def product_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per product with trailing 7-day and 28-day totals, for restocking."""
    return to_output_types(
        products.product_rolling_demand(Tables(spark, data_dir).fact)
    )


PRODUCT_ROLLING_DEMAND_SQL = """
with daily as (
    select producto_id, fecha_hora::date as fecha, sum(cantidad)::bigint as units,
        sum(total) as amount
    from fact_ventas where producto_id is not null group by all
)
select producto_id, fecha, units, amount::double as revenue,
    (sum(units) over week)::bigint as units_7d, (sum(amount) over week)::double as revenue_7d,
    (sum(units) over month)::bigint as units_28d, (sum(amount) over month)::double as revenue_28d
from daily
window week as (partition by producto_id order by fecha range interval 6 days preceding),
    month as (partition by producto_id order by fecha range interval 27 days preceding)
"""


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its catalogue price."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.price_deviation(tables.fact, tables.products))


PRICE_DEVIATION_SQL = f"""
with {PRODUCT_SALES_CTE}
select producto_id, precio_referencia::double as precio_referencia, count(*) as transactions,
    min(precio_unit)::double as min_price,
    median(precio_unit::decimal(28, 3))::double as median_price,
    max(precio_unit)::double as max_price,
    count(*) filter (precio_unit < precio_referencia::decimal(28, 2) * 0.97) as sales_below,
    count(*) filter (precio_unit > precio_referencia::decimal(28, 2) * 1.03) as sales_above
from sold where precio_unit > 0 group by producto_id, sold.precio_referencia
"""


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue products that have never sold or have not sold for at least 90 days."""
    tables = Tables(spark, data_dir)
    return to_output_types(products.dormant_products(tables.fact, tables.products))


DORMANT_PRODUCTS_SQL = """
select producto_id, producto, categoria, max(fecha_hora)::date as last_sold,
    (select max(fecha_hora)::date from fact_ventas) - max(fecha_hora)::date as idle_days,
    count(venta_id) as transactions, coalesce(sum(total), 0)::double as revenue
from dim_productos left join fact_ventas using (producto_id)
group by producto_id, producto, categoria having last_sold is null or idle_days >= 90
"""
