"""Customer traffic by hour of day and day of week."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.functions.calendar import TIME_SEGMENTS, time_segment, weekday_number
from tillworks.functions.money import percent, safe_divide
from tillworks.operators.totals import totals


def hourly_traffic(
    sales: DataFrame, segments: Mapping[str, tuple[int, int]] = TIME_SEGMENTS
) -> DataFrame:
    """Return transactions, revenue, transaction share and time segment per hour."""
    total_transactions = F.sum("transactions").over(Window.partitionBy())
    return (
        totals(sales, "hora")
        .select(
            "hora",
            "transactions",
            "revenue",
            percent("transactions", total_transactions).alias("txn_share_pct"),
            time_segment(col("hora"), segments).alias("time_segment"),
        )
        .orderBy("hora")
    )


def weekday_performance(sales: DataFrame) -> DataFrame:
    """Return transactions, revenue, average ticket and revenue share per weekday, Monday first."""
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return (
        totals(sales, "dia_sem")
        .select(
            "dia_sem",
            "transactions",
            "revenue",
            safe_divide("revenue", "transactions").alias("avg_ticket"),
            percent("revenue", total_revenue).alias("revenue_share_pct"),
        )
        .orderBy(weekday_number("dia_sem"), "dia_sem")
    )


def traffic_heatmap(sales: DataFrame) -> DataFrame:
    """Return transactions and revenue per weekday and hour, omitting cells with no sales."""
    return (
        totals(sales, "dia_sem", "hora")
        .select("dia_sem", "hora", "transactions", "revenue")
        .orderBy(weekday_number("dia_sem"), "hora")
    )
