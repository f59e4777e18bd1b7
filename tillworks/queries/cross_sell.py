"""Cross-sell queries based on same-day product co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import bundles, cross_sell
from tillworks.queries.common import to_output_types
from tillworks.queries.sql_parts import PRODUCT_SALES_CTE, components_sql
from tillworks.sources.tables import Tables

_SUPPLIER_PAIRS_CTE = f"""{PRODUCT_SALES_CTE},
selling as (
    select *, count(*) over (partition by producto_id) as days
    from (select distinct proveedor_id, producto_id, fecha from sold)
),
together as (
    select proveedor_id, x.producto_id as product_id_a, y.producto_id as product_id_b,
        x.days as days_a, y.days as days_b, count(*) as shared_days,
        (select count(distinct fecha_hora::date) from fact_ventas) as trading_days
    from selling x join selling y using (proveedor_id, fecha)
    where x.producto_id < y.producto_id
    group by 1, 2, 3, 4, 5 having count(*) >= 10
)"""


def _top_pairs_sql(daily_weight_expr: str) -> str:
    return f"""
    with {PRODUCT_SALES_CTE}, shelf as (select fecha, producto, {daily_weight_expr} as weight from sold group by 1, 2)
    select x.producto as product_a, y.producto as product_b,
        sum(x.weight * y.weight)::bigint as co_occurrence_days
    from shelf x join shelf y using (fecha) where x.producto < y.producto
    group by all having co_occurrence_days >= 10
    order by co_occurrence_days desc, product_a, product_b limit 20
    """


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product name pairs by number of same-day sale pairs."""
    tables = Tables(spark, data_dir)
    return cross_sell.cross_sell_pairs(tables.fact, tables.products)


CROSS_SELL_PAIRS_SQL = _top_pairs_sql("count(*)")


def cross_sell_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product name pairs by number of distinct days on which both sold."""
    tables = Tables(spark, data_dir)
    return cross_sell.cross_sell_pairs(tables.fact, tables.products, distinct_days=True)


CROSS_SELL_DISTINCT_DAYS_SQL = _top_pairs_sql("1")


def supplier_bundle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-supplier product pairs that co-occur on at least ten days, with their lift."""
    tables = Tables(spark, data_dir)
    return to_output_types(bundles.supplier_bundle_pairs(tables.fact, tables.products))


SUPPLIER_BUNDLE_PAIRS_SQL = f"""
with {_SUPPLIER_PAIRS_CTE}
select * exclude (trading_days), shared_days * trading_days / (days_a * days_b) as lift
from together
"""


def cross_sell_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each supplier's products into connected components of pairs with high same-day lift."""
    tables = Tables(spark, data_dir)
    return to_output_types(bundles.cross_sell_groups(tables.fact, tables.products))


CROSS_SELL_GROUPS_SQL = f"""
with recursive {_SUPPLIER_PAIRS_CTE},
link as (
    select unnest([product_id_a, product_id_b]) as a, unnest([product_id_b, product_id_a]) as b
    from together where 2 * shared_days * trading_days >= 3 * days_a * days_b
),
{components_sql("select a from link")}
select node as producto_id, (select count(*) from link where a = node) as links, root as group_id,
    count(*) over (partition by root) as group_size
from component
"""
