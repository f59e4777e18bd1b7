"""Top-k pairs of product names by same-day co-occurrence.

Each name is represented as a vector of daily sales counts, and a pair's count is the dot product
of its vectors. The exact top-k is computed without enumerating all pairs:

1. The top pairs among the highest-volume names (by sales or by sales days) set a threshold.
2. Names that cannot reach the threshold in any pair are pruned, mostly on volume alone, before
   their vectors are built. Usually only the best sellers remain and the search ends early.
3. Otherwise the remaining names are compared blockwise, with each task multiplying two small
   matrices and returning only its local top-k.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tillworks.functions import bitsets
from tillworks.operators.joins import lookup
from tillworks.operators.totals import as_totals, product_totals, totals
from tillworks.runtime import checkpoint, shuffle_partitions

NAMES_PER_BLOCK = 512

_PAIR_SCHEMA = "product_a string, product_b string, co_occurrence_days bigint"


def cross_sell_pairs(
    sales: DataFrame,
    products: DataFrame,
    k: int = 20,
    min_count: int = 10,
    distinct_days: bool = False,
    block_names: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` product name pairs with `co_occurrence_days` of at least `min_count`.

    By default, same-day pairs of sales are counted: three sales of one name and two of the other
    count as six. With `distinct_days`, each shared day counts once. Ties are broken by name.
    `block_names` controls task size and does not affect the result.
    """
    min_count = max(min_count, 1)
    search_tile = _make_tile_search(k, min_count)
    product_names = products.select("producto_id", "producto").dropna()
    volumes = checkpoint(_compute_volumes(sales, product_names, distinct_days))

    def build_vectors(names: DataFrame) -> DataFrame:
        ids = checkpoint(product_names.join(names, "producto", "left_semi"))
        return checkpoint(_build_day_vectors(sales, ids, distinct_days))

    def find_top_pairs(tiles: DataFrame) -> DataFrame:
        pairs = tiles.groupBy("row_block", "column_block").applyInPandas(
            search_tile, _PAIR_SCHEMA
        )
        return pairs.orderBy(
            desc("co_occurrence_days"), "product_a", "product_b"
        ).limit(k)

    seeds = build_vectors(
        volumes.orderBy(desc("volume"), "producto").limit(block_names)
    )
    seed_pairs = checkpoint(
        find_top_pairs(_replicate_to_tiles(seeds.withColumn("leads", lit(True)), 1, 1))
    )
    top_pairs = seed_pairs.take(k)
    kth_pair = top_pairs[-1] if len(top_pairs) == k else None
    threshold = kth_pair.co_occurrence_days if kth_pair else min_count

    if distinct_days:
        candidates = _filter_candidates_by_days(volumes, threshold, kth_pair)
    else:
        candidates = _filter_candidates_by_sales(volumes, seeds, threshold)
    if candidates.count() <= block_names:
        return seed_pairs

    cutoff_name = kth_pair.product_a if kth_pair else None
    vectors = _contenders(
        build_vectors(candidates), threshold, cutoff_name, distinct_days
    )
    num_names, num_leads = vectors.agg(F.count("*"), count_if("leads")).first()
    if not num_leads:
        return seed_pairs
    tiles = _replicate_to_tiles(
        vectors, math.ceil(num_leads / block_names), math.ceil(num_names / block_names)
    )
    # Use a fixed partition count because tiles are compute-heavy relative to their byte size.
    num_partitions = shuffle_partitions(sales.sparkSession)
    return find_top_pairs(
        tiles.repartition(num_partitions, "row_block", "column_block")
    )


def _compute_volumes(
    sales: DataFrame, product_names: DataFrame, distinct_days: bool
) -> DataFrame:
    """Count sales per product name, or distinct sales days if `distinct_days` is set."""
    if not distinct_days:
        by_product = product_totals(sales, product_names)
        return by_product.groupBy("producto").agg(F.sum("transactions").alias("volume"))
    day = unix_date("fecha")
    return (
        as_totals(sales)
        .groupBy("producto_id", bitsets.word_index(day).alias("word"))
        .agg(bit_or(bitsets.bit_mask(day)).alias("days"))
        .join(product_names, "producto_id")
        .groupBy("producto", "word")
        .agg(bit_count(bit_or("days")).alias("days"))
        .groupBy("producto")
        .agg(F.sum("days").alias("volume"))
    )


def _filter_candidates_by_sales(
    volumes: DataFrame, seeds: DataFrame, threshold: int
) -> DataFrame:
    # A pair's count is bounded by one member's total sales times the other's maximum daily sales.
    # That maximum is at most `peak` for a seed, and at most the total sales for any other name.
    peak, min_sales = seeds.agg(
        F.max(array_max("counts")), F.min("transactions")
    ).first()
    return volumes.where(
        col("volume") >= threshold // (max(peak, min_sales) if peak else 1)
    )


def _filter_candidates_by_days(
    volumes: DataFrame, threshold: int, kth_pair: Row | None
) -> DataFrame:
    # A name with exactly `threshold` days can at best tie, so its pair must win the name tie-break.
    candidates = volumes.where(col("volume") >= threshold)
    if kth_pair and candidates.where(col("producto") < kth_pair.product_a).isEmpty():
        return candidates.where(
            (col("volume") > threshold) | (col("producto") <= kth_pair.product_b)
        )
    return candidates


def _build_day_vectors(
    sales: DataFrame, ids: DataFrame, distinct_days: bool
) -> DataFrame:
    """Build a sparse vector per name (at most one entry per day); `weight` is its squared norm."""
    matched = lookup(
        as_totals(sales), ids, "producto_id", spread_by="fecha", how="inner"
    )
    count = lit(1).cast("bigint") if distinct_days else col("transactions")
    entry = struct(unix_date("fecha").alias("days"), count.alias("counts"))
    return totals(
        totals(matched, "producto", "fecha"),
        "producto",
        entries=collect_list(entry),
        weight=F.sum(count.cast("decimal(19,0)") * count),
    ).select("producto", "transactions", "weight", "entries.days", "entries.counts")


def _contenders(
    vectors: DataFrame, threshold: int, cutoff_name: str | None, distinct_days: bool
) -> DataFrame:
    """Return candidate vectors, with `leads` set on at least one member of any top-k pair.

    A pair's count cannot exceed the larger of its weights (Cauchy-Schwarz). One member's weight
    must therefore exceed the threshold, or equal it with a name that can still win the tie-break
    against `cutoff_name`.
    """
    weight = col("weight")
    wins_tie = lit(True) if cutoff_name is None else col("producto") <= cutoff_name
    if distinct_days:
        vectors = vectors.where(weight >= threshold)
    return vectors.withColumn(
        "leads", (weight > threshold) | ((weight == threshold) & wins_tie)
    )


def _replicate_to_tiles(
    vectors: DataFrame, row_blocks: int, col_blocks: int
) -> DataFrame:
    """Replicate each `leads` vector across one tile grid row, and every vector down one column."""

    def bucket(num_blocks: int) -> Column:
        return pmod(xxhash64("producto"), lit(num_blocks)).cast("int")

    def block_ids(num_blocks: int) -> Column:
        return sequence(lit(0), lit(num_blocks - 1))

    def assign_tile(row_block: Column, col_block: Column, is_row: bool) -> Column:
        return struct(
            row_block.alias("row_block"),
            col_block.alias("column_block"),
            lit(is_row).alias("is_row"),
        )

    as_row = transform(
        block_ids(col_blocks), lambda j: assign_tile(bucket(row_blocks), j, True)
    )
    as_col = transform(
        block_ids(row_blocks), lambda i: assign_tile(i, bucket(col_blocks), False)
    )
    assignments = when(col("leads"), concat(as_row, as_col)).otherwise(as_col)
    return vectors.select("*", inline(assignments))


def _make_tile_search(k: int, min_count: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that finds a tile's top-k pairs. Executors need only NumPy and pandas."""

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("producto", ignore_index=True)
        rank = (tile["producto"] != tile["producto"].shift()).cumsum().to_numpy()
        days, day_idx = np.unique(
            np.concatenate(tile["days"].tolist()), return_inverse=True
        )
        # float64 is exact for integers below 2^53, and no dot product exceeds the maximum weight.
        exact_dtype = np.float64 if tile["weight"].max() < 2**53 else object
        matrix = np.zeros((len(tile), len(days)), exact_dtype)
        vector_idx = np.repeat(np.arange(len(tile)), tile["days"].map(len))
        matrix[vector_idx, day_idx] = np.concatenate(tile["counts"].tolist()).astype(
            exact_dtype
        )

        rows = np.flatnonzero(tile["is_row"])
        columns = np.flatnonzero(~tile["is_row"])
        counts = matrix[rows] @ matrix[columns].T
        # Pairs of two `leads` names appear twice; keep the one with the lower name in the row.
        counts[
            tile["leads"].to_numpy()[columns] & (rank[rows, None] >= rank[columns])
        ] = 0
        kth_largest = np.partition(counts, -k, axis=None)[-k] if counts.size >= k else 0
        row_idx, col_idx = np.nonzero(counts >= max(kth_largest, min_count))

        pair_counts = counts[row_idx, col_idx].astype(np.int64)
        first = np.minimum(rows[row_idx], columns[col_idx])
        second = np.maximum(rows[row_idx], columns[col_idx])
        top_idx = np.lexsort((rank[second], rank[first], -pair_counts))[:k]
        names = tile["producto"].to_numpy()
        return pd.DataFrame(
            {
                "product_a": names[first[top_idx]],
                "product_b": names[second[top_idx]],
                "co_occurrence_days": pair_counts[top_idx],
            }
        )

    return search_tile
