"""Shared DuckDB SQL fragments for the statements that accompany each query."""


def ratio_sql(dividend: str, divisor: str, scale: int = 2) -> str:
    """Build SQL to divide amounts or counts, rounding half away from zero in integer arithmetic."""
    numerator, denominator = (
        f"(({expr})::decimal(34, 2) * 100)::hugeint" for expr in (dividend, divisor)
    )
    scaled_quotient = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({scaled_quotient}))::double / {10**scale})"


def percent_sql(part: str, total: str, scale: int = 2) -> str:
    return ratio_sql(f"({part}) * 100", total, scale)


def growth_sql(current: str, baseline: str) -> str:
    return percent_sql(f"{current} - {baseline}", baseline, 1)


def segment_sql(hour: str) -> str:
    return f"""case when {hour} in (7, 8, 9) then 'morning_peak'
        when {hour} between 10 and 19 then 'mid_day'
        when {hour} in (20, 21) then 'evening_peak' else 'off_peak' end"""


def components_sql(nodes_sql: str) -> str:
    """Build recursive CTEs that find the connected components of the given nodes.

    They read symmetric edges from `link(a, b)` and define `component(node, root)`.
    """
    return f"""
    reach(node, other) as (
        select node, node from ({nodes_sql}) as start(node)
        union
        select reach.node, link.b from reach join link on link.a = reach.other
    ),
    component as (select node, min(other) as root from reach group by node)"""


def breakdown_sql(products: str, suppliers: str, fact: str) -> str:
    """Build SQL for the row count and revenue by label of each table, view and extract.

    Each argument is a query that returns the corresponding star schema table.
    """
    return f"""
    with products as ({products}), suppliers as ({suppliers}),
    sales as (
        select producto_id, fecha_hora::date as fecha, strftime(fecha_hora, '%Y-%m') as label,
            total::decimal(18, 2) as amount
        from ({fact})
    ),
    known_sales as (select * from sales join products using (producto_id)),
    counted(names, label, row_count, amount) as (
        select ['fact_ventas', 'ventas'], label, count(*), sum(amount) from sales group by label
        union all
        select ['resumen_diario', 'v_ventas_diarias'], label, count(distinct fecha), sum(amount)
        from sales group by label
        union all
        select ['dim_productos', 'productos'], nullif(categoria, ''), count(*), null
        from products group by 2
        union all
        select ['dim_proveedores', 'proveedores'], nullif(ciudad, ''), count(*), null
        from suppliers group by 2
        union all
        select ['v_top_productos'], nullif(categoria, ''), count(distinct [producto, categoria]),
            sum(amount)
        from known_sales group by 2
        union all
        select ['v_ventas_categoria'], nullif(categoria, ''), count(distinct [categoria]),
            sum(amount)
        from known_sales group by 2
    )
    select unnest(names) as output_name, label, row_count, amount::double as revenue from counted
    """


def _number_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    value = f"try_cast({trimmed} as decimal(38, 20))"
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""case when regexp_full_match({trimmed}, '{number_pattern}')
        and abs({value}) < 1000000000000000 then {value} end"""


def typed_sql(source: str) -> str:
    """Build SQL to cast the timestamp, quantity and money columns of `source` (null if invalid)."""
    timestamp_pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    timestamp_text = "trim(fecha_hora, ' ')"
    return f"""select * replace (
        case when regexp_full_match({timestamp_text}, '{timestamp_pattern}') and {timestamp_text} >= '0001'
            then try_cast({timestamp_text} as timestamp) end as fecha_hora,
        round({_number_sql("precio_unit")}, 2)::decimal(18, 2) as precio_unit,
        trunc({_number_sql("cantidad")})::bigint as cantidad,
        round({_number_sql("total")}, 2)::decimal(18, 2) as total
    ) from {source}"""


VALID_SALE_PREDICATE = """(fecha_hora is not null and cantidad is not null and precio_unit is not null
    and coalesce(total > 0, false))"""

CALENDAR_COLUMNS = """hour(fecha_hora) as hora, dayname(fecha_hora) as dia_sem,
    month(fecha_hora) as mes, weekofyear(fecha_hora) as semana"""

MONTH_START = "date_trunc('month', fecha_hora)::date"

DEDUPLICATED_SALES_CTE = """first_copies as (
    select * from ventas_raw qualify secuencia = min(secuencia) over (partition by venta_id)
)"""

CLEAN_SALES_CTE = f"""{DEDUPLICATED_SALES_CTE},
clean as (
    select *, fecha_hora::date as fecha, {CALENDAR_COLUMNS} from ({typed_sql("first_copies")}) where {VALID_SALE_PREDICATE}
)"""

CATALOGUE_CTE = f"""{CLEAN_SALES_CTE},
first_sales as (
    select * from clean qualify secuencia = min(secuencia) over (partition by producto)
),
catalogue as (
    select row_number() over (order by secuencia) as producto_id, producto, categoria,
        precio_unit::double as precio_referencia, proveedor_id
    from first_sales
)"""

PRODUCT_SALES_CTE = """sold as (
    select *, fecha_hora::date as fecha from fact_ventas join dim_productos using (producto_id)
)"""

SUPPLIER_SALES_CTE = f"""{PRODUCT_SALES_CTE},
supplied as (select * from sold join dim_proveedores using (proveedor_id))"""

DAILY_AGGREGATES = f"""fecha_hora::date as fecha, count(venta_id) as num_transacciones,
    sum(total)::double as ingresos, {ratio_sql("sum(total)", "count(*)")} as ticket_promedio,
    sum(cantidad)::bigint as unidades"""
