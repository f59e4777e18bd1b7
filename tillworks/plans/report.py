"""Run all sixteen business analyses as one report."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    categories,
    cross_sell,
    products,
    revenue,
    suppliers,
    traffic,
)
from tillworks.operators.totals import totals
from tillworks.plans.outputs import control_totals
from tillworks.runtime import run_concurrently, staging
from tillworks.sources.tables import Tables
from tillworks.sources.warehouse import Table, Warehouse


class Question(NamedTuple):
    """An analysis function, its input names, and the column summed for its control total."""

    answer: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str = "revenue"

    @property
    def name(self) -> str:
        return self.answer.__name__


_BY_TIME = ("by_hour",)
_BY_PRODUCT = ("by_product_month", "products")
_BY_SALE = ("fact", "products")

# Start the slowest analyses first, so the faster ones can use the remaining cluster capacity.
ANALYSES = (
    Question(cross_sell.cross_sell_pairs, _BY_SALE, "co_occurrence_days"),
    Question(products.product_performance, _BY_SALE, "total_revenue"),
    Question(products.product_abc, _BY_PRODUCT),
    Question(products.product_rank_in_category, _BY_PRODUCT),
    Question(suppliers.supplier_revenue, (*_BY_PRODUCT, "suppliers")),
    Question(categories.category_kpis, _BY_PRODUCT),
    Question(categories.category_month_pivot, _BY_PRODUCT, "total"),
    Question(categories.category_monthly_trend, _BY_PRODUCT),
    Question(revenue.revenue_kpis, _BY_TIME, "total_revenue"),
    Question(revenue.monthly_growth, _BY_TIME),
    Question(revenue.weekly_rolling_revenue, _BY_TIME),
    Question(revenue.daily_rolling_revenue, _BY_TIME),
    Question(revenue.best_worst_days, _BY_TIME),
    Question(revenue.revenue_milestones, _BY_TIME),
    Question(traffic.hourly_traffic, _BY_TIME),
    Question(traffic.weekday_performance, _BY_TIME),
)


def run_report(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Write each analysis's full result to `output_dir`, as a table named after the analysis.

    Fourteen analyses share two small pre-aggregations of the fact table; only the two that need
    per-product sale dates scan it directly. Returns each result's row count and control total.
    """
    tables = Tables(spark, star_dir)
    warehouse = Warehouse(spark, output_dir)
    with staging(spark) as stage:
        by_hour = totals(tables.fact, "fecha", "hora", "dia_sem", "mes", "semana")
        by_month = totals(tables.fact, "producto_id", "mes").drop(
            "min_ticket", "max_ticket"
        )
        by_hour, by_month = run_concurrently(
            spark, [partial(stage, by_hour), partial(stage, by_month)]
        )
        inputs = {
            "by_hour": by_hour,
            "by_product_month": by_month,
            "fact": tables.fact,
            "products": tables.products,
            "suppliers": tables.suppliers,
        }

        def run_analysis(analysis: Question) -> tuple[str, tuple[DataFrame, str]]:
            result = analysis.answer(*[inputs[name] for name in analysis.inputs])
            stored = warehouse.replace(Table(analysis.name), result)
            return analysis.name, (stored, analysis.control_column)

        results = run_concurrently(
            spark, [partial(run_analysis, analysis) for analysis in ANALYSES]
        )
    return control_totals(dict(results)).toDF("question", "row_count", "control_total")
