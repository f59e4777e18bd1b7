"""Headline metrics for a management summary."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tillworks.functions.calendar import time_segment
from tillworks.functions.money import percent, safe_divide, sum_if
from tillworks.operators.totals import product_totals, totals
from tillworks.runtime import checkpoint
from tillworks.schemas import MONEY_SUM


def key_findings(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per `finding` with its `value` and, for rankings, the top item's `label`.

    Rankings exclude null names and categories, and break ties by ascending label. The fact table
    is scanned once.
    """
    is_peak = time_segment(col("hora")).isin("morning_peak", "evening_peak")
    by_product = checkpoint(
        totals(sales, "producto_id", at_peak=sum_if(is_peak, "transactions"))
    )
    revenue = col("revenue")
    avg_ticket = safe_divide("revenue", "transactions")

    def make_finding(name: str, value: Column, label: str | None = None) -> Column:
        return struct(
            lit(name).alias("finding"),
            (col(label) if label else lit(None).cast("string")).alias("label"),
            value.cast(MONEY_SUM).alias("value"),
        )

    def get_top_ranked(name: str, value: Column, label: str) -> DataFrame:
        groups = totals(
            product_totals(by_product, products).dropna(subset=[label]), label
        )
        top_group = groups.orderBy(value.desc(), label).limit(1)
        return top_group.select(inline(array(make_finding(name, value, label))))

    overall = array(
        make_finding("revenue", revenue),
        make_finding("transactions", coalesce("transactions", lit(0))),
        make_finding("avg_ticket", avg_ticket),
        make_finding("peak_hours_share_pct", percent("at_peak", "transactions")),
    )
    finding_dfs = [
        totals(by_product, at_peak=F.sum("at_peak")).select(inline(overall)),
        get_top_ranked("top_category", revenue, "categoria"),
        get_top_ranked("top_product", revenue, "producto"),
        get_top_ranked("highest_avg_ticket", avg_ticket, "producto"),
    ]
    return reduce(DataFrame.unionByName, finding_dfs)
