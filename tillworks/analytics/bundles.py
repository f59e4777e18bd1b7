"""Bundle candidates: products from the same supplier that sell on the same days.

Each product's sales days are encoded as a bitmap, so comparing two products takes a few bitwise
operations and only qualifying pairs are materialized as rows. Large supplier catalogues are split
into blocks; each pair of blocks forms a tile that is processed by a single task.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from tillworks.functions import bitsets
from tillworks.operators.components import (
    connected_components,
    local_connected_components,
)
from tillworks.operators.joins import with_group_aggregates
from tillworks.operators.totals import as_totals
from tillworks.runtime import checkpoint, ship_package, shuffle_partitions

BLOCK_PRODUCTS = 1024

_TILE = ("proveedor_id", "low_block", "high_block")
_PAIR = (
    "proveedor_id",
    "product_id_a",
    "product_id_b",
    "days_a",
    "days_b",
    "shared_days",
)


@dataclass(frozen=True)
class _LinkRule:
    min_shared_days: int
    min_lift: Fraction
    trading_days: int

    def links_in(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and shared-day count of each qualifying pair in the tile."""
        low_block, high_block = (
            tile[name][0].as_py() for name in ("low_block", "high_block")
        )
        days, block = (tile[name].to_numpy() for name in ("days", "block"))
        words, bits = (tile[name].combine_chunks() for name in ("word", "bits"))
        unique_words, word_idx = np.unique(words.flatten(), return_inverse=True)
        bitmaps = np.zeros((len(unique_words), len(tile)), np.uint64)
        bitmaps[word_idx, words.value_parent_indices()] = (
            bits.flatten().to_numpy().view(np.uint64)
        )

        rows = np.flatnonzero(block == low_block)
        columns = np.flatnonzero(block == high_block)
        shared = np.zeros((len(rows), len(columns)), np.int64)
        for word in bitmaps:
            shared += np.bitwise_count(word[rows, None] & word[columns])
        min_rate = self.min_lift / self.trading_days
        threshold = days[rows, None] * days[columns] * min_rate.numerator
        linked = (shared >= self.min_shared_days) & (
            shared * min_rate.denominator >= threshold
        )
        row_idx, col_idx = np.nonzero(
            np.triu(linked, 1) if low_block == high_block else linked
        )
        return (
            np.stack([rows[row_idx], columns[col_idx]], axis=1),
            shared[row_idx, col_idx],
        )


def supplier_bundle_pairs(
    sales: DataFrame,
    products: DataFrame,
    min_shared_days: int = 10,
    min_lift: Fraction = Fraction(0),
    block_products: int = BLOCK_PRODUCTS,
) -> DataFrame:
    """Return same-supplier product id pairs that share enough sales days, with their lift.

    Lift is the ratio of observed shared days to those expected if the products were independent.
    `block_products` controls task size and does not affect the result.
    """
    tiles, rule = _search(sales, products, min_shared_days, min_lift, block_products)

    def find_pairs(tile: pa.Table) -> pa.Table:
        edges, shared = rule.links_in(tile)
        supplier, ids, days = map(
            np.asarray, tile.select(["proveedor_id", "producto_id", "days"])
        )
        src, dst = edges.T
        a, b = np.where(ids[src] < ids[dst], [src, dst], [dst, src])
        return pa.table(
            [supplier[a], ids[a], ids[b], days[a], days[b], shared], names=_PAIR
        )

    pairs = tiles.applyInArrow(
        find_pairs, ", ".join(f"{name} bigint" for name in _PAIR)
    )
    lift = col("shared_days") * rule.trading_days / (col("days_a") * col("days_b"))
    return pairs.withColumn("lift", lift)


def cross_sell_groups(
    sales: DataFrame,
    products: DataFrame,
    min_shared_days: int = 10,
    min_lift: Fraction = Fraction(3, 2),
    block_products: int = BLOCK_PRODUCTS,
) -> DataFrame:
    """Group high-lift pairs into connected components, each labelled by its lowest product id.

    Pairs are never materialized as rows. Instead, each tile emits every linked product's degree
    and a representative of its local component.
    """
    tiles, rule = _search(sales, products, min_shared_days, min_lift, block_products)

    def build_stars(tile: pa.Table) -> pa.Table:
        edges, _ = rule.links_in(tile)
        ids = tile["producto_id"].to_numpy()
        links = np.bincount(edges.ravel(), minlength=len(tile))
        roots = ids[local_connected_components(edges, len(tile))]
        return pa.table({"node": ids, "centre": roots, "links": links}).filter(
            links > 0
        )

    stars = checkpoint(
        tiles.applyInArrow(build_stars, "node bigint, centre bigint, links bigint")
    )
    degrees = stars.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(stars.select("node", "centre"))
    sized = with_group_aggregates(
        members, ["component"], spread_by="node", size=("sum", lit(1))
    )
    return sized.join(degrees, "node").select(
        col("node").alias("producto_id"),
        "links",
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )


def _search(
    sales: DataFrame,
    products: DataFrame,
    min_shared_days: int,
    min_lift: Fraction,
    block_products: int,
) -> tuple[GroupedData, _LinkRule]:
    """Return candidate products grouped by tile, and the rule used to link them."""
    ship_package(sales.sparkSession)
    bitmaps, trading_days = _build_sales_day_bitmaps(sales)
    # Shared days cannot exceed a product's own sales days, so prune products that sell too rarely
    # to reach `min_shared_days` or too often to reach `min_lift`.
    eligible = bitmaps.filter(
        (col("days") >= min_shared_days)
        & (col("days") * min_lift.numerator <= trading_days * min_lift.denominator)
    )
    product_suppliers = products.select("producto_id", "proveedor_id").dropna()
    tiles = _replicate_to_tiles(
        checkpoint(eligible.join(product_suppliers, "producto_id")), block_products
    )
    return tiles.groupBy(*_TILE), _LinkRule(min_shared_days, min_lift, trading_days)


def _build_sales_day_bitmaps(sales: DataFrame) -> tuple[DataFrame, int]:
    """Return each product's sales-day count and sparse bitmap, and the number of trading days."""
    day = unix_date("fecha")
    packed = checkpoint(
        as_totals(sales)
        .groupBy("producto_id", bitsets.word_index(day).alias("word"))
        .agg(bit_or(bitsets.bit_mask(day)).alias("bits"))
    )
    day_count = F.sum(bit_count("bits")).alias("days")
    trading_day_bitmap = packed.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmaps = (
        packed.groupBy("producto_id")
        .agg(day_count, collect_list(struct("word", "bits")).alias("bitmap"))
        .select("producto_id", "days", "bitmap.word", "bitmap.bits")
    )
    return bitmaps, trading_day_bitmap.agg(day_count).first()[0] or 0


def _replicate_to_tiles(items: DataFrame, block_products: int) -> DataFrame:
    """Hash each product to a `block` and replicate it to its supplier's tiles with that block."""
    sized = with_group_aggregates(
        items, ["proveedor_id"], spread_by="producto_id", range_size=("sum", lit(1))
    )
    num_blocks = ceil(col("range_size") / block_products)
    return (
        sized.withColumn("block", pmod(xxhash64("producto_id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *items.columns,
            "block",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
        # Use a fixed partition count because tiles are compute-heavy relative to their byte size.
        .repartition(shuffle_partitions(items.sparkSession), *_TILE)
    )
