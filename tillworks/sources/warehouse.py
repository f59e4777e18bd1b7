"""File-based warehouse for job output. Each table is directly readable at `<folder>/<name>`.

Tables are plain Parquet or CSV, written and overwritten by Spark's built-in writers. Only one job
may write to a warehouse at a time.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.sources.files import Folder

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Name prefixes of the files and folders that Spark writes into a table.
_SPARK_OUTPUT_PATTERN = re.compile(r"[_.]|part-|\w+=")


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. If `schema` is omitted, it is inferred on read.

    `key` lists the columns that identify a row. `partition` is a low-cardinality SQL expression
    with simple values, such as a month, which is stored as the partition column `periodo`.
    `rebalance` shuffles before writing so that each partition's file count scales with its size.
    `block` is a SQL expression that subdivides a partition in that shuffle, regardless of size.
    """

    name: str
    schema: StructType | None = field(default=None, compare=False)
    key: tuple[str, ...] = ()
    partition: str | None = None
    partition_column: str = "periodo"
    rebalance: bool = True
    block: str | None = None

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values in `df`, or None (all) if unpartitioned."""
        if self.partition is None:
            return None
        values = df.select(self._partition_value()).distinct().collect()
        return [value or _NULL_PARTITION for (value,) in values]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition is None:
            return _parquet_writer(df)
        output_df = df.withColumn(self.partition_column, self._partition_value())
        if self.rebalance:
            with_block_df = output_df.withColumn("_block", expr(self.block or "0"))
            output_df = with_block_df.hint(
                "rebalance", self.partition_column, "_block"
            ).drop("_block")
        return _parquet_writer(output_df).partitionBy(self.partition_column)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("parquet")

    def _partition_value(self) -> Column:
        return expr(self.partition).cast("string")


class Warehouse:
    """A folder of tables. `on_stored` is called with the table name after each write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_stored: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.uri
        self._on_stored = on_stored

    def path(self, table: Table) -> str:
        return self.folder.child(table.name)

    def has(self, table: Table) -> bool:
        return self.folder.exists(table.name)

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table without its partition column, limiting file listing to `partitions`."""
        if not self.has(table):
            raise LookupError(f"{self.location} has no table {table.name}")
        schema = schema or table.schema
        pattern = table.name
        if partitions is not None:
            pattern += f"/{table.partition_column}={{{','.join(partitions)}}}"
            if not self.folder.matches(pattern):
                return _create_empty_df(self.spark, schema or self.read(table).schema)
        reader = table.reader(self.spark).option("basePath", self.path(table))
        if schema:
            partition_fields = (
                [StructField(table.partition_column, StringType())]
                if table.partition
                else []
            )
            reader = reader.schema(StructType([*schema, *partition_fields]))
        df = reader.load(self.folder.child(pattern))
        return df.drop(table.partition_column) if table.partition else df

    def read_or_empty(
        self, table: Table, schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or table.schema
        return (
            self.read(table, schema=schema)
            if self.has(table)
            else _create_empty_df(self.spark, schema)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return a DataFrame backed by the new files."""
        if self.has(table) and not self._is_spark_output(table):
            raise FileExistsError(
                f"{self.path(table)} is not a stored table, and is left as it is"
            )
        table.writer(df).save(
            self.path(table), mode="overwrite", partitionOverwriteMode="static"
        )
        self._finish(table, df)
        return self.read(table, schema=df.schema)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        old_files = self._data_files(table, partitions)
        writer = table.writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table), mode="overwrite")
        # File names are unique per write, so old ones remain only in partitions with no new rows.
        stale_files = old_files & self._data_files(table, partitions)
        for partition in {partition for partition, _ in stale_files}:
            self._leave_empty(table, df.schema, partition)
        self._finish(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        table.writer(df).save(self.path(table), mode="append")
        self._finish(table, df)

    def _data_files(
        self, table: Table, partitions: Collection[str]
    ) -> set[tuple[str, ...]]:
        """Return (partition, file name) for every data file in the given partitions."""
        prefix = f"{table.name}/{table.partition_column}="
        paths = self.folder.glob(f"{prefix}{{{','.join(partitions)}}}/[!_.]*")
        return {tuple(path.removeprefix(prefix).split("/")) for path in paths}

    def _is_spark_output(self, table: Table) -> bool:
        entries = [
            name.rpartition("/")[2] for name in self.folder.glob(f"{table.name}/*")
        ]
        return self.folder.is_folder(table.name) and all(
            map(_SPARK_OUTPUT_PATTERN.match, entries)
        )

    def _finish(self, table: Table, df: DataFrame) -> None:
        # A table with no partitions needs an empty file so readers can still infer its schema.
        if table.partition and not self.folder.matches(
            f"{table.name}/{table.partition_column}=*"
        ):
            self._leave_empty(table, df.schema, _NULL_PARTITION)
        if self._on_stored:
            self._on_stored(table.name)

    def _leave_empty(self, table: Table, schema: StructType, partition: str) -> None:
        location = f"{self.path(table)}/{table.partition_column}={partition}"
        _create_empty_df(self.spark, schema).write.parquet(location, mode="overwrite")


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").option("compression", "zstd")


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
