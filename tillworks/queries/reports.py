"""Reporting queries: the full analysis report, dashboard feeds, sales cube and key findings."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import cube, findings
from tillworks.plans.dashboard import refresh_dashboard
from tillworks.plans.report import run_report
from tillworks.queries import categories, cross_sell, products, revenue, suppliers
from tillworks.queries.common import new_warehouse, to_output_types
from tillworks.queries.sql_parts import (
    MONTH_START,
    PRODUCT_SALES_CTE,
    SUPPLIER_SALES_CTE,
    percent_sql,
    ratio_sql,
)
from tillworks.sources.tables import Tables


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all 16 business queries, and return a control total for each."""
    return to_output_types(run_report(spark, data_dir, new_warehouse(spark).location))


ANALYSIS_REPORT_SQL = " union all ".join(
    f"""select '{query_name}' as question, count(*) as row_count,
        sum({control_column}::decimal(28, 2))::double as control_total from ({query_sql})"""
    for query_name, query_sql, control_column in [
        ("revenue_kpis", revenue.REVENUE_KPIS_SQL, "total_revenue"),
        ("monthly_growth", revenue.MONTHLY_GROWTH_SQL, "revenue"),
        ("weekly_rolling_revenue", revenue.WEEKLY_ROLLING_REVENUE_SQL, "revenue"),
        ("daily_rolling_revenue", revenue.DAILY_ROLLING_REVENUE_SQL, "revenue"),
        ("best_worst_days", revenue.BEST_WORST_DAYS_SQL, "revenue"),
        ("revenue_milestones", revenue.REVENUE_MILESTONES_SQL, "revenue"),
        ("hourly_traffic", revenue.HOURLY_TRAFFIC_SQL, "revenue"),
        ("weekday_performance", revenue.WEEKDAY_PERFORMANCE_SQL, "revenue"),
        ("product_abc", products.PRODUCT_ABC_SQL, "revenue"),
        ("product_performance", products.PRODUCT_PERFORMANCE_SQL, "total_revenue"),
        ("product_rank_in_category", products.PRODUCT_RANK_IN_CATEGORY_SQL, "revenue"),
        ("category_kpis", categories.CATEGORY_KPIS_SQL, "revenue"),
        ("category_month_pivot", categories.CATEGORY_MONTH_PIVOT_SQL, "total"),
        ("category_monthly_trend", categories.CATEGORY_MONTHLY_TREND_SQL, "revenue"),
        ("supplier_revenue", suppliers.SUPPLIER_REVENUE_SQL, "revenue"),
        ("cross_sell_pairs", cross_sell.CROSS_SELL_PAIRS_SQL, "co_occurrence_days"),
    ]
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds for the four dashboard pages, and return the data for every panel."""
    return to_output_types(
        refresh_dashboard(spark, data_dir, new_warehouse(spark).location)
    )


DASHBOARD_REFRESH_SQL = f"""
with {SUPPLIER_SALES_CTE}, {products.ABC_CLASSES_CTE},
best as (
    select producto from sold where producto is not null
    group by producto order by sum(total) desc, producto limit 20
)
select 'abc' as panel, categoria as label, abc_class as detail,
    sum(sales)::bigint as transactions, sum(amount)::double as revenue
from classed group by all
""" + "".join(
    f"""union all select '{panel}', {label}::text, {detail}::text, count(*), sum(total)::double
    from {source} group by all
    """
    for panel, label, detail, source in [
        ("kpi", "null", "null", "fact_ventas"),
        ("month", "mes", "null", "fact_ventas"),
        ("week", "semana", "null", "fact_ventas"),
        ("weekday", "dia_sem", "null", "fact_ventas"),
        ("heatmap", "dia_sem", "hora", "fact_ventas"),
        ("category", "categoria", "null", "sold"),
        ("top_product", "producto", "null", "sold join best using (producto)"),
        ("supplier", "nombre", "ciudad", "supplied"),
        ("city", "ciudad", "null", "supplied"),
    ]
)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, category and supplier city for the dashboard filters."""
    tables = Tables(spark, data_dir)
    return to_output_types(
        cube.sales_cube(tables.fact, tables.products, tables.suppliers)
    )


SALES_CUBE_SQL = f"""
with {SUPPLIER_SALES_CTE}, dated as (select *, {MONTH_START} as month_start from supplied)
select grouping(month_start, categoria, ciudad) as rollup_level, month_start, categoria, ciudad,
    count(*) as transactions, sum(cantidad)::bigint as units, sum(total)::double as revenue,
    count(distinct producto_id) as skus
from dated group by cube (month_start, categoria, ciudad) having count(*) > 0
"""


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven management summary metrics: totals, best sellers and peak-hour share."""
    tables = Tables(spark, data_dir)
    return to_output_types(findings.key_findings(tables.fact, tables.products))


_MEAN_TICKET = ratio_sql("sum(total)", "count(*)")
_PEAK_SHARE = percent_sql("count(*) filter (hora in (7, 8, 9, 20, 21))", "count(*)")

KEY_FINDINGS_SQL = f"with {PRODUCT_SALES_CTE} " + " union all ".join(
    f"""(select '{finding}' as finding, {label}::text as label, ({value})::double as value
    from {source} group by all order by value desc, label limit 1)"""
    for finding, label, value, source in [
        ("revenue", "null", "sum(total)", "fact_ventas"),
        ("transactions", "null", "count(*)", "fact_ventas"),
        ("avg_ticket", "null", _MEAN_TICKET, "fact_ventas"),
        ("peak_hours_share_pct", "null", _PEAK_SHARE, "fact_ventas"),
        ("top_category", "categoria", "sum(total)", "sold where categoria is not null"),
        ("top_product", "producto", "sum(total)", "sold where producto is not null"),
        (
            "highest_avg_ticket",
            "producto",
            _MEAN_TICKET,
            "sold where producto is not null",
        ),
    ]
)
