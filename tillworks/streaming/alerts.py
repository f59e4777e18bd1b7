"""Alerts for gaps in a product's sales, which may indicate a stockout.

State is stored as selling periods rather than individual sales. A period is a run of sales with no
long gap. New sales never split a period, so the result is independent of arrival order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lead,
    lit,
    make_dt_interval,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.calendar import date_of
from tillworks.runtime import run_concurrently, staging
from tillworks.sources.updates import WarehouseUpdate
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.streaming.sink import publish_batches

# Closed gaps are partitioned by end month and only change when a sale arrives late. Open gaps,
# one per product, are bucketed by product ID.
_BY_GAP_END_MONTH = "coalesce(left(cast(next_sale as string), 7), concat('open-', pmod(producto_id, 32)))"

SELLING_PERIODS = Table(
    "live_selling_spells", key=("producto_id", "last_sale"), partition=_BY_GAP_END_MONTH
)
GAP_ALERTS = Table(
    "live_gap_alerts", key=("producto_id", "last_sale"), partition=_BY_GAP_END_MONTH
)

_LATEST_EVENT_TIME_KEY = "live_gap_alerts_clock"
_EPOCH = "timestamp_ntz '1970-01-01'"


def start_gap_alerts(
    sales: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_gap_days: int = 14,
) -> StreamingQuery:
    """Maintain a table of all gaps longer than `max_gap_days`; late sales split or retract them."""
    step = partial(_update_alerts, max_gap_days=max_gap_days)
    return publish_batches(sales, warehouse, GAP_ALERTS.name, step, interval)


def build_selling_periods(sales: DataFrame, max_gap_days: int) -> DataFrame:
    """Return each product's first and last sale in date buckets too short to contain a gap."""
    date_bucket = floor(unix_date(date_of("fecha_hora")) / max_gap_days).alias(
        "stretch"
    )
    return (
        sales.groupBy("producto_id", date_bucket)
        .agg(
            F.min("fecha_hora").alias("first_sale"),
            F.max("fecha_hora").alias("last_sale"),
        )
        .drop("stretch")
    )


def merge_selling_periods(periods: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each product's periods that overlap or are at most `max_gap_days` apart.

    The number of periods per product is bounded by the date range.
    """
    window = Window.partitionBy("producto_id").orderBy("first_sale", "last_sale")
    previous_max_end = F.max("last_sale").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap", _is_gap(previous_max_end, col("first_sale"), max_gap_days)
        )
        .withColumn("spell", count_if("after_gap").over(window))
        .groupBy("producto_id", "spell")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
        .drop("spell")
    )


def _update_alerts(
    update: WarehouseUpdate, batch: DataFrame, max_gap_days: int
) -> None:
    """Recompute periods affected by the batch or advancing event time, and upsert the changes."""
    with staging(update.spark) as materialize:
        batch_periods = materialize(build_selling_periods(batch, max_gap_days))
        earliest, latest = batch_periods.agg(
            _to_epoch_micros("min(first_sale)"), _to_epoch_micros("max(last_sale)")
        ).first()
        # Sales without a product ID raise no alert, but still advance the latest event time.
        if latest is not None:
            update.marks[_LATEST_EVENT_TIME_KEY] = max(
                latest, update.marks.get(_LATEST_EVENT_TIME_KEY, latest)
            )
        is_overdue = _is_gap(
            col("last_sale"),
            _from_epoch_micros(update.marks.get(_LATEST_EVENT_TIME_KEY, 0)),
            max_gap_days,
        )
        batch_periods = batch_periods.filter(col("producto_id").isNotNull())

        def with_alert_columns(periods: DataFrame) -> DataFrame:
            window = Window.partitionBy("producto_id").orderBy("first_sale")
            periods = periods.withColumn("next_sale", lead("first_sale").over(window))
            return periods.withColumn(
                "is_alert", col("next_sale").isNotNull() | is_overdue
            )

        existing_periods = update.warehouse.read_or_empty(
            SELLING_PERIODS, with_alert_columns(batch_periods).schema
        )
        is_open = col("next_sale").isNull()
        candidate_periods = existing_periods.filter(
            is_open | (col("next_sale") >= _from_epoch_micros(earliest or 0))
        )
        newly_overdue = existing_periods.filter(is_open & ~col("is_alert") & is_overdue)
        affected_periods = candidate_periods.join(
            batch_periods, "producto_id", "left_semi"
        ).select(*existing_periods.columns)
        old_periods = materialize(affected_periods.union(newly_overdue).distinct())
        periods = merge_selling_periods(
            old_periods.select(*batch_periods.columns).union(batch_periods),
            max_gap_days,
        )
        new_periods = materialize(with_alert_columns(periods))

        def upsert_changes(table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
            deltas = old_df.withColumn("change", lit(-1)).union(
                new_df.withColumn("change", lit(1))
            )
            net_deltas = deltas.groupBy(*old_df.columns).agg(
                F.sum("change").alias("change")
            )
            changed_df = materialize(net_deltas.filter("change != 0"))
            update.upsert(
                table,
                changed_df.filter("change > 0").drop("change"),
                replacing=changed_df,
            )

        alert_columns = "producto_id", "last_sale", "next_sale"
        alerts = [
            df.filter("is_alert").select(*alert_columns)
            for df in (old_periods, new_periods)
        ]
        writes = [
            partial(upsert_changes, SELLING_PERIODS, old_periods, new_periods),
            partial(upsert_changes, GAP_ALERTS, *alerts),
        ]
        run_concurrently(update.spark, writes)


def _to_epoch_micros(timestamp_expr: str) -> Column:
    return expr(f"cast({timestamp_expr} - {_EPOCH} as decimal(24, 6)) * 1000000").cast(
        "bigint"
    )


def _from_epoch_micros(micros: int) -> Column:
    return expr(f"{_EPOCH} + {micros}L * interval 1 microsecond")


def _is_gap(start: Column, end: Column, max_gap_days: int) -> Column:
    return end > start + make_dt_interval(lit(max_gap_days))
