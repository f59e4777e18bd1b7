"""Skew-resistant join that splits arbitrarily large buckets into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64


def tile_counts(
    left_count: Column, right_count: Column, tile_size: int
) -> list[Column]:
    """Return the two columns `join_in_tiles` needs, for tiles of about `tile_size` rows per side."""
    return [
        ceil(left_count / tile_size).cast("int").alias("tile_rows"),
        ceil(right_count / tile_size).cast("int").alias("tile_columns"),
    ]


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    bucket_col: str,
    salt_col: str,
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `left` (aliased `a`) to `right` (aliased `b`) on `bucket_col` and `condition`.

    Both inputs must include their bucket's `tile_counts`. Each left row is replicated across one
    row of tiles and each right row across one column, so every pair is compared exactly once and a
    large bucket is spread over many tasks.
    """

    def replicate_to_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_index = pmod(xxhash64(salt_col), col(f"tile_{hashed_axis}s")).cast("int")
        replica_index = explode(sequence(lit(0), col(f"tile_{replicated_axis}s") - 1))
        return df.select(
            "*",
            hashed_index.alias(f"tile_{hashed_axis}"),
            replica_index.alias(f"tile_{replicated_axis}"),
        )

    join_keys = (bucket_col, "tile_row", "tile_column")
    same_tile = [col(f"a.{key}") == col(f"b.{key}") for key in join_keys]
    left_tiled = replicate_to_tiles(left, "row", "column")
    right_tiled = replicate_to_tiles(right, "column", "row")
    return left_tiled.alias("a").join(
        right_tiled.alias("b"), [*same_tile, condition], how
    )
