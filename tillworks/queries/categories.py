"""Category queries over the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import categories, views
from tillworks.functions.calendar import MONTHS
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import (
    PRODUCT_SALES_CTE,
    growth_sql,
    percent_sql,
    ratio_sql,
)
from tillworks.sources.tables import Tables

_MONTH_COLUMNS = ", ".join(
    f"sum(if(mes = {number}, total, 0))::double as {name}"
    for number, name in enumerate(MONTHS[:8], 1)
)


def _trend_sql(**period_exprs: str) -> str:
    keys = ", ".join(period_exprs)
    select_list = ", ".join(f"{sql} as {key}" for key, sql in period_exprs.items())
    return f"""
    with {PRODUCT_SALES_CTE},
    months as (select categoria, {select_list}, sum(total) as amount from sold group by all),
    steps as (
        select *, lag(amount) over (partition by categoria order by {keys}) as base from months
    )
    select categoria, {keys}, amount::double as revenue, base::double as prev_month,
        {growth_sql("amount", "base")} as mom_growth_pct,
        if(amount > base, 'growth', if(amount < base, 'decline', 'flat')) as trend
    from steps order by categoria nulls first, {keys}
    """


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's KPIs, revenue share and number of distinct products sold."""
    tables = Tables(spark, data_dir)
    return to_output_types(categories.category_kpis(tables.fact, tables.products))


CATEGORY_KPIS_SQL = f"""
with {PRODUCT_SALES_CTE}
select categoria, count(*) as transactions, sum(cantidad)::bigint as units_sold,
    sum(total)::double as revenue, {ratio_sql("sum(total)", "count(*)")} as avg_ticket,
    {percent_sql("sum(total)", "select sum(total) from sold")} as revenue_share_pct,
    count(distinct producto) as distinct_skus
from sold group by categoria order by revenue desc, categoria nulls first
"""


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot category revenue into one column per month from January to August."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        categories.category_month_pivot(tables.fact, tables.products)
    )


CATEGORY_MONTH_PIVOT_SQL = f"""
with {PRODUCT_SALES_CTE}
select categoria, {_MONTH_COLUMNS}, sum(total)::double as total
from sold group by categoria order by total desc, categoria nulls first
"""


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue and a trend label per category, combining all years."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        categories.category_monthly_trend(tables.fact, tables.products)
    )


CATEGORY_MONTHLY_TREND_SQL = _trend_sql(mes="mes::bigint")


def category_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue per category, grouped by year and month."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        categories.category_monthly_trend(tables.fact, tables.products, by_year=True)
    )


CATEGORY_TREND_BY_YEAR_SQL = _trend_sql(anio="year(fecha)", mes="month(fecha)")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the view `v_ventas_categoria`."""
    tables = Tables(spark, data_dir)
    return to_output_types(views.category_sales(tables.fact, tables.products))


CATEGORY_SALES_SQL = f"""
with {PRODUCT_SALES_CTE}
select categoria, sum(total)::double as ingresos_total, count(*) as num_ventas,
    ingresos_total / num_ventas as ticket_promedio
from sold group by categoria order by ingresos_total desc, categoria nulls first
"""


def milestone_crossing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales at which each category reached 25, 50, 75 and 100% of its revenue."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        categories.milestone_crossing_sales(tables.fact, tables.products)
    )


MILESTONE_CROSSING_SALES_SQL = f"""
with {PRODUCT_SALES_CTE},
running as (
    select categoria, venta_id, fecha_hora, row_number() over so_far as sale_no,
        sum(total) over so_far as reached, sum(total) over (partition by categoria) as amount
    from sold window so_far as (partition by categoria order by fecha_hora, venta_id)
)
select categoria, mark, venta_id, fecha_hora, sale_no, reached::double as cumulative_revenue
from running, range(25, 101, 25) as marks(mark)
where amount > 0 and reached * 100 >= mark * amount
qualify sale_no = min(sale_no) over (partition by categoria, mark)
order by categoria nulls first, mark
"""
