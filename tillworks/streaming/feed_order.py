"""Process raw sales in `secuencia` order, regardless of file timestamps or input row order."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile_approx, when

from tillworks.runtime import staging
from tillworks.sources.updates import WarehouseUpdate
from tillworks.streaming.sink import BatchStep

LINES_PER_BATCH = 200_000_000


class OutOfOrderError(RuntimeError):
    """A line arrived after later ones were committed, which could break keep-first deduplication."""


def process_in_feed_order(
    update: WarehouseUpdate,
    raw_sales: DataFrame,
    target: str,
    step: BatchStep,
    lines_per_batch: int,
) -> None:
    """Apply `step` to `raw_sales` in ascending sequence ranges of about `lines_per_batch` lines.

    Each range is committed separately, so a failure during a large backlog loses at most one range
    of work. A line at or below the high-water mark of completed micro-batches raises
    `OutOfOrderError` before anything is written.
    """
    committed_key = f"{target}_stored_line"
    completed_key = f"{target}_finished_line"
    seq = col("secuencia")
    last_completed_seq = update.marks.get(completed_key)
    is_pending = (
        seq > update.marks[committed_key]
        if committed_key in update.marks
        else lit(True)
    )
    pending_count, min_seq, max_seq = raw_sales.agg(
        count_if(is_pending), F.min(seq), F.max(seq)
    ).first()
    if None not in (min_seq, last_completed_seq) and min_seq <= last_completed_seq:
        raise OutOfOrderError(
            f"Line {min_seq} arrived after line {last_completed_seq} was stored in {target}. "
            "Load the whole feed again, or stream it into a new warehouse."
        )

    raw_sales = raw_sales.filter(is_pending)
    num_batches = math.ceil(pending_count / lines_per_batch)
    if num_batches <= 1:
        step(update, raw_sales)
    else:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        split_points = raw_sales.agg(
            percentile_approx(seq, quantiles, 100 * num_batches)
        ).first()[0]
        upper_bounds = sorted({*split_points, max_seq})
        with staging(update.spark) as materialize:
            partitioned_df = materialize(
                raw_sales.withColumn("last_line", _find_range_end(upper_bounds)),
                "last_line",
            )
            for upper_bound in upper_bounds:
                step(
                    update,
                    partitioned_df.filter(col("last_line") == upper_bound).drop(
                        "last_line"
                    ),
                )
                update.marks[committed_key] = upper_bound
                update.commit()
    if max_seq is not None:
        update.marks[committed_key] = update.marks[completed_key] = max_seq


def _find_range_end(upper_bounds: Sequence[int]) -> Column:
    """Build a binary search expression for the first of the ascending bounds >= `secuencia`."""
    if len(upper_bounds) == 1:
        return lit(upper_bounds[0]).cast("bigint")
    left = upper_bounds[: len(upper_bounds) // 2]
    right = upper_bounds[len(upper_bounds) // 2 :]
    is_in_left_half = col("secuencia") <= left[-1]
    return when(is_in_left_half, _find_range_end(left)).otherwise(
        _find_range_end(right)
    )
