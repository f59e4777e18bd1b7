"""The three analytical views. Each catalog view shares its SQL with the matching function."""

from pyspark.sql import DataFrame

_DAILY_SALES_SQL = """
    with days as (
        select cast(fecha_hora as date) as fecha, count(*) as sales, sum(total) as revenue
        from {fact} group by all
    )
    select fecha, sales as num_transacciones, revenue as ingresos_dia,
           cast(revenue as double) / sales as ticket_promedio
    from days
"""

# Pre-aggregate sales by product so that best sellers cannot skew the join.
_PRODUCT_SALES_CTE = """
    with by_product as (
        select producto_id, count(*) as sales, sum(cantidad) as units, sum(total) as revenue
        from {fact} group by all
    ),
    sold as (select * from by_product join {products} using (producto_id))
"""

_TOP_PRODUCTS_SQL = f"""{_PRODUCT_SALES_CTE}
    select producto, categoria, sum(revenue) as ingresos_total, sum(units) as unidades_vendidas
    from sold group by all order by ingresos_total desc, producto, categoria
"""

_CATEGORY_SALES_SQL = f"""{_PRODUCT_SALES_CTE}
    select categoria, sum(revenue) as ingresos_total, sum(sales) as num_ventas,
           cast(sum(revenue) as double) / sum(sales) as ticket_promedio
    from sold group by all order by ingresos_total desc, categoria
"""

VIEWS = {
    "v_ventas_diarias": _DAILY_SALES_SQL,
    "v_top_productos": _TOP_PRODUCTS_SQL,
    "v_ventas_categoria": _CATEGORY_SALES_SQL,
}

REVENUE_COLUMNS = {
    "v_ventas_diarias": "ingresos_dia",
    "v_top_productos": "ingresos_total",
    "v_ventas_categoria": "ingresos_total",
}


def daily_sales(fact: DataFrame) -> DataFrame:
    """Return the transaction count, revenue and unrounded average ticket per day."""
    return fact.sparkSession.sql(_DAILY_SALES_SQL, fact=fact)


def product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and units for each product sold, highest revenue first."""
    return fact.sparkSession.sql(_TOP_PRODUCTS_SQL, fact=fact, products=products)


def category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, count and unrounded average ticket per category, highest revenue first."""
    return fact.sparkSession.sql(_CATEGORY_SALES_SQL, fact=fact, products=products)
