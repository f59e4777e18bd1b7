"""Supplier queries over the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import suppliers
from tillworks.operators import matching
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import (
    PRODUCT_SALES_CTE,
    SUPPLIER_SALES_CTE,
    components_sql,
    percent_sql,
    ratio_sql,
)
from tillworks.sources.tables import Tables

_SHARE = percent_sql("sum(total)", "select sum(total) from supplied")


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's revenue, revenue share and number of distinct products sold."""
    star = Tables(spark, data_dir)
    return to_output_types(
        suppliers.supplier_revenue(star.fact, star.products, star.suppliers)
    )


SUPPLIER_REVENUE_SQL = f"""
with {SUPPLIER_SALES_CTE}
select nombre as supplier, ciudad, count(distinct producto_id) as skus_supplied,
    count(*) as transactions, sum(total)::double as revenue, {_SHARE} as revenue_share_pct,
    {ratio_sql("sum(total)", "count(*)")} as avg_ticket
from supplied group by nombre, ciudad
order by revenue desc, supplier nulls first, ciudad nulls first
"""


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by supplier city."""
    star = Tables(spark, data_dir)
    return to_output_types(
        suppliers.city_revenue(star.fact, star.products, star.suppliers)
    )


CITY_REVENUE_SQL = f"""
with {SUPPLIER_SALES_CTE}
select ciudad, count(distinct [nombre]) as suppliers, sum(total)::double as revenue,
    {_SHARE} as revenue_share_pct
from supplied group by ciudad order by revenue desc, ciudad nulls first
"""


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids that refer to the same company and add each group's combined revenue."""
    star = Tables(spark, data_dir)
    return to_output_types(
        matching.supplier_duplicate_groups(star.fact, star.products, star.suppliers)
    )


SUPPLIER_DUPLICATE_GROUPS_SQL = f"""
with recursive {PRODUCT_SALES_CTE},
firm as (
    select proveedor_id, nullif(lower(trim(nombre, ' ')), '') as name,
        nullif(regexp_replace(telefono, '[^0-9]', '', 'g'), '') as phone
    from dim_proveedores
),
link as (
    select x.proveedor_id as a, y.proveedor_id as b
    from firm x join firm y on x.name = y.name or x.phone = y.phone
),
{components_sql("select proveedor_id from firm")},
earned as (select proveedor_id as node, sum(total) as amount from sold group by all)
select node as proveedor_id, root as group_id, count(*) over (partition by root) as group_size,
    coalesce(sum(amount) over (partition by root), 0)::double as group_revenue
from component left join earned using (node)
"""
