"""Helpers for running NumPy code over a text column in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import lengths_to_offsets, run_starts
from tillworks.runtime import session_setting, ship_package

# Chosen so that intermediate arrays, tens of times larger than the slice, fit in the CPU cache.
SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def valid_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences, which Arrow does not accept."""
    return make_valid_utf8(text)


def limit_arrow_batch_bytes(
    spark: SparkSession, limit: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches sent to Python at about `limit` bytes.

    Each batch is held in full both off-heap and in the Python worker, regardless of slicing.
    """
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", limit)


def slice_by_size(sizes: pa.Array, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each at most `limit` in size excluding its last row."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    bounds = [*np.flatnonzero(run_starts(starts // limit)).tolist(), len(sizes)]
    return [slice(*pair) for pair in zip(bounds, bounds[1:])]


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def sliced_udf(
    func: Callable[..., Columns],
    schema_ddl: str,
    limit: int = SLICE_BYTES,
    size_of: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row, matching `schema_ddl`.

    `func` receives slices of whole rows, about `limit` in size as measured on its first argument.
    """
    ship_package(SparkSession.active())
    schema = arrow_schema(schema_ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            record_batch(
                func(*[column[rows] for column in columns]), schema
            ).to_struct_array()
            for rows in slice_by_size(size_of(columns[0]), limit)
        ]
        # Python workers are reused and would otherwise retain their peak allocation indefinitely.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    return arrow_udf(process_batch, StructType.fromDDL(schema_ddl))


def flat_map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema_ddl: str,
    limit: int = SLICE_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of about `limit` bytes and flatten the results."""
    ship_package(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch[sized_by]), limit):
                for columns in func(batch[rows]):
                    yield record_batch(columns, schema)

    return df.mapInArrow(process_partition, schema_ddl)
