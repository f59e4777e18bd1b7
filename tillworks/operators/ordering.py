"""Order-dependent calculations over groups of any size.

A window function processes a whole partition, or the whole table, in one task. These operators
first range-partition the rows into slices of similar size. Each slice is processed independently,
with values carried over from earlier slices through a summary with one row per slice and group.

The ordering must be total within a group, and summed amounts must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillworks.operators.joins import join_matching_nulls
from tillworks.runtime import checkpoint, shuffle_partitions

Ordering = Sequence[Column | str]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_IDS_PER_PARTITION = 1 << 33


def with_running_sums(
    df: DataFrame, order_by: Ordering, within: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """For each `name=amount`, add `running_name` (including the current row) and `overall_name`."""
    sliced = _slice(df, order_by, within)
    slice_summary = sliced.groupBy("_slice", *within).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    summary_window = _slice_summary_window(within)
    window = _slice_window(order_by, within)
    carryover, sums = {}, {}
    for name, amount in amounts.items():
        running = f"running_{name}"
        overall = f"overall_{name}"
        carryover[running] = F.sum(name).over(summary_window.rowsBetween(_START, -1))
        carryover[overall] = F.sum(name).over(summary_window.rowsBetween(_START, _END))
        local_running_sum = F.sum(amount).over(window.rowsBetween(_START, 0))
        sums[running] = coalesce(running, lit(0)) + local_running_sum
        sums[overall] = coalesce(
            overall, F.sum(amount).over(window.rowsBetween(_START, _END))
        )
    joined = _with_slice_carryover(
        _repartition_by_slice(sliced), slice_summary, within, carryover
    )
    return joined.withColumns(sums).drop("_slice")


def with_row_number(df: DataFrame, order_by: Ordering, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    sliced = checkpoint(
        _with_local_row_number(_range_partition(df, order_by), order_by, name)
    )
    slice_summary = sliced.groupBy("_slice").agg(F.max(name).alias("_rows"))
    carryover = {
        "_before": F.sum("_rows").over(
            _slice_summary_window(()).rowsBetween(_START, -1)
        )
    }
    row_number = coalesce("_before", lit(0)) + col(name)
    joined = _with_slice_carryover(sliced, slice_summary, (), carryover)
    return joined.withColumn(name, row_number).drop("_slice", "_before")


def with_previous(
    df: DataFrame, order_by: Ordering, value: Column, name: str
) -> DataFrame:
    """Add `value` lagged by one row (null in the first). It must increase along the ordering."""
    sliced = _slice(df, order_by, ())
    slice_summary = sliced.groupBy("_slice").agg(F.max(value).alias(name))
    carryover = {name: lag(name).over(_slice_summary_window(()))}
    previous = coalesce(lag(value).over(_slice_window(order_by, ())), name)
    joined = _with_slice_carryover(
        _repartition_by_slice(sliced), slice_summary, (), carryover
    )
    return joined.withColumn(name, previous).drop("_slice")


def collapse_runs(
    df: DataFrame,
    order_by: Ordering,
    within: Sequence[str],
    same: Sequence[str],
    **aggregations: tuple[str, Column | str],
) -> DataFrame:
    """Collapse consecutive rows with equal `same` columns into one row per run (gaps and islands).

    `run_no` numbers each group's runs from 1. Aggregations over a run are specified as
    `name=(function, input)`, where the function is 'min', 'max' or 'sum'.
    """
    state = struct(*same)
    ordering = [*within, *order_by]
    numbered = _with_local_row_number(_range_partition(df, ordering), ordering, "_row")
    numbered = _with_local_row_number(
        numbered, [*within, *same, "_row"], "_row_of_state"
    )
    # The row number difference is constant within a run, so pre-aggregate before the next shuffle.
    segments = numbered.groupBy(
        "_slice", *within, *same, expr("_row - _row_of_state as _lead")
    ).agg(
        F.min("_row").alias("_row"),
        *[call_function(*spec).alias(name) for name, spec in aggregations.items()],
    )
    segment_no = F.row_number().over(_slice_window(["_row"], within)).cast("long")
    segments = checkpoint(
        _repartition_by_slice(segments)
        .withColumn("_piece", segment_no)
        .drop("_row", "_lead")
    )

    # A slice's first segment continues a run if the previous slice ended in the same state.
    summary_window = _slice_summary_window(within)
    continues_run = (
        col("_first").eqNullSafe(lag("_last").over(summary_window)).cast("int")
    )
    slice_summary = (
        segments.groupBy("_slice", *within)
        .agg(
            min_by(state, "_piece").alias("_first"),
            max_by(state, "_piece").alias("_last"),
            F.max("_piece").alias("_pieces"),
        )
        .withColumn("_runs", col("_pieces") - continues_run)
    )
    carryover = {"_offset": F.sum("_runs").over(summary_window) - col("_pieces")}
    run_no = coalesce("_offset", lit(0)) + col("_piece")
    return (
        _with_slice_carryover(segments, slice_summary, within, carryover)
        .groupBy(*within, run_no.alias("run_no"), *same)
        .agg(
            *[
                call_function(spec[0], name).alias(name)
                for name, spec in aggregations.items()
            ]
        )
    )


def _with_slice_carryover(
    sliced: DataFrame,
    slice_summary: DataFrame,
    within: Sequence[str],
    carryover: Mapping[str, Column],
) -> DataFrame:
    """Join values computed over slice summaries; they are null for single-slice groups."""
    # Only a slice's first and last groups can span slices, which limits the broadcast to two
    # rows per slice.
    slice_count = count("*").over(
        _slice_summary_window(within).rowsBetween(_START, _END)
    )
    spanning_groups = (
        slice_summary.withColumns({**carryover, "_spans": slice_count > 1})
        .filter("_spans")
        .select("_slice", *within, *carryover)
    )
    return join_matching_nulls(
        sliced, broadcast(spanning_groups), ["_slice", *within], "left"
    )


def _slice(df: DataFrame, order_by: Ordering, within: Sequence[str]) -> DataFrame:
    return checkpoint(_range_partition(df, [*within, *order_by]))


def _range_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and add `_slice`. Bounds are sampled, so checkpoint before reading twice."""
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _with_local_row_number(df: DataFrame, order_by: Ordering, name: str) -> DataFrame:
    """Number rows from 1 within each partition, avoiding the shuffle a window would require."""
    row_number = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    return df.sortWithinPartitions(*order_by).withColumn(name, row_number)


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for a window. Hashing would put several slices in the same task."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), "_slice")


def _slice_window(order_by: Ordering, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *within).orderBy(*order_by)


def _slice_summary_window(within: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries, at most one row per shuffle partition."""
    return Window.partitionBy(*within).orderBy("_slice")
