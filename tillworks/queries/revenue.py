"""Queries for revenue and traffic over time, based on the stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import revenue, traffic, views
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import growth_sql, percent_sql, ratio_sql, segment_sql
from tillworks.sources.tables import Tables

_ALL_REVENUE = "select sum(total) from fact_ventas"
_TRAILING_MEAN = ratio_sql("sum(amount) over recent", "count(*) over recent")


def _periods_sql(group_keys: str) -> str:
    return f"""periods as (
        select {group_keys}, count(*) as transactions, sum(total) as amount, amount::double as revenue
        from fact_ventas group by all
    )"""


_DAILY_TOTALS_CTE = _periods_sql("fecha_hora::date as fecha")


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-line revenue KPIs over the entire fact table."""
    return to_output_types(revenue.revenue_kpis(Tables(spark, data_dir).fact))


REVENUE_KPIS_SQL = f"""
select count(*) as total_transactions, sum(total)::double as total_revenue,
    {ratio_sql("sum(total)", "count(*)")} as avg_ticket, min(total)::double as min_ticket,
    max(total)::double as max_ticket, count(distinct fecha_hora::date) as trading_days
from fact_ventas
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month number across all years, with growth and a running total."""
    return to_output_types(revenue.monthly_growth(Tables(spark, data_dir).fact))


MONTHLY_GROWTH_SQL = f"""
with {_periods_sql("mes::bigint as mes")}
select mes, revenue, transactions,
    {growth_sql("amount", "lag(amount) over so_far")} as mom_growth_pct,
    (sum(amount) over so_far)::double as cumulative_revenue
from periods window so_far as (order by mes) order by mes
"""


def monthly_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per year and month, with month-over-month and year-over-year growth."""
    return to_output_types(
        revenue.monthly_growth(Tables(spark, data_dir).fact, by_year=True)
    )


MONTHLY_GROWTH_BY_YEAR_SQL = f"""
with {_periods_sql("year(fecha_hora) as anio, month(fecha_hora) as mes")},
year_before as (select anio + 1 as anio, mes, amount as base from periods)
select anio, mes, revenue, transactions,
    {growth_sql("amount", "lag(amount) over so_far")} as mom_growth_pct,
    {growth_sql("amount", "base")} as yoy_growth_pct,
    (sum(amount) over so_far)::double as cumulative_revenue
from periods left join year_before using (anio, mes)
window so_far as (order by anio, mes) order by anio, mes
"""


def weekly_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per week number across all years, with a four-week rolling mean."""
    return to_output_types(revenue.weekly_rolling_revenue(Tables(spark, data_dir).fact))


WEEKLY_ROLLING_REVENUE_SQL = f"""
with {_periods_sql("semana::bigint as semana")}
select semana, revenue, {_TRAILING_MEAN} as rolling_4w_avg
from periods window recent as (order by semana rows 3 preceding) order by semana
"""


def weekly_rolling_by_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per ISO year and week, with a four-week rolling mean."""
    return to_output_types(
        revenue.weekly_rolling_revenue(Tables(spark, data_dir).fact, by_year=True)
    )


WEEKLY_ROLLING_BY_ISO_YEAR_SQL = f"""
with {_periods_sql("isoyear(fecha_hora) as anio_iso, weekofyear(fecha_hora) as semana")}
select anio_iso, semana, revenue, {_TRAILING_MEAN} as rolling_4w_avg
from periods window recent as (order by anio_iso, semana rows 3 preceding) order by anio_iso, semana
"""


def daily_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with its rolling mean over seven trading days."""
    return to_output_types(revenue.daily_rolling_revenue(Tables(spark, data_dir).fact))


DAILY_ROLLING_REVENUE_SQL = f"""
with {_DAILY_TOTALS_CTE}
select fecha, revenue, transactions, {_TRAILING_MEAN} as rolling_7d_avg,
    {ratio_sql("amount * count(*) over recent - sum(amount) over recent", "count(*) over recent")}
        as deviation_from_avg
from periods window recent as (order by fecha rows 6 preceding) order by fecha
"""


def best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten trading days by revenue."""
    return to_output_types(revenue.best_worst_days(Tables(spark, data_dir).fact))


BEST_WORST_DAYS_SQL = f"""
with {_DAILY_TOTALS_CTE}
select fecha, transactions, revenue, segment
from periods, (values ('top_10', -1), ('bottom_10', 1)) as ends(segment, direction)
qualify row_number() over (partition by segment order by amount * direction, fecha) <= 10
order by segment, amount desc, fecha
"""


def revenue_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day and days whose cumulative revenue share rounds to 25, 50, 75 or 100%."""
    return to_output_types(revenue.revenue_milestones(Tables(spark, data_dir).fact))


REVENUE_MILESTONES_SQL = f"""
with {_DAILY_TOTALS_CTE},
running as (
    select *, sum(amount) over so_far as reached, row_number() over so_far as day_no
    from periods window so_far as (order by fecha)
)
select fecha, revenue, reached::double as cumulative_revenue,
    {percent_sql("reached", _ALL_REVENUE, 1)} as cumulative_pct
from running
where day_no = 1 or {percent_sql("reached", _ALL_REVENUE, 0)} in (25, 50, 75, 100)
order by fecha
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transactions, revenue and mean ticket, as in the `v_ventas_diarias` view."""
    return to_output_types(views.daily_sales(Tables(spark, data_dir).fact))


DAILY_SALES_SQL = f"""
with {_DAILY_TOTALS_CTE}
select fecha, transactions as num_transacciones, revenue as ingresos_dia,
    revenue / transactions as ticket_promedio
from periods
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per hour of the day."""
    return to_output_types(traffic.hourly_traffic(Tables(spark, data_dir).fact))


HOURLY_TRAFFIC_SQL = f"""
with {_periods_sql("hora::bigint as hora")}
select hora, transactions, revenue,
    {percent_sql("transactions", "select count(*) from fact_ventas")} as txn_share_pct,
    {segment_sql("hora")} as time_segment
from periods order by hora
"""


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and mean ticket per day of the week."""
    return to_output_types(traffic.weekday_performance(Tables(spark, data_dir).fact))


WEEKDAY_PERFORMANCE_SQL = f"""
with {_periods_sql("dia_sem")},
week as (select dayname(date '2001-01-01' + at_day::int) as dia_sem, at_day from range(7) _(at_day))
select dia_sem, transactions, revenue, {ratio_sql("amount", "transactions")} as avg_ticket,
    {percent_sql("amount", _ALL_REVENUE)} as revenue_share_pct
from periods left join week using (dia_sem) order by at_day nulls first, dia_sem
"""


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per day of the week and hour."""
    return to_output_types(traffic.traffic_heatmap(Tables(spark, data_dir).fact))


TRAFFIC_HEATMAP_SQL = f"""
with {_periods_sql("dia_sem, hora::bigint as hora")} select * exclude (amount) from periods
"""
