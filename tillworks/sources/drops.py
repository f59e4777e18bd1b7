"""A batch of incoming CSV and XLSX till files, read from a directory or from tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.sources import till_csv
from tillworks.sources.drop_folder import CSV, XLSX, DropFolder


@dataclass(frozen=True)
class IncomingFiles:
    """The contents and listing of a batch of till files.

    `files` lists every file with its format, even if it has no rows in `csv_lines` or `workbooks`.
    """

    csv_lines: DataFrame
    workbooks: DataFrame
    files: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, location: str) -> Self:
        folder = DropFolder(spark, location)
        return cls(till_csv.read_lines(folder), folder.workbooks(), folder.files())

    @classmethod
    def in_tables(cls, csv_lines: DataFrame, workbooks: DataFrame) -> Self:
        listings = [
            df.select("archivo", lit(file_format).alias("formato"))
            for file_format, df in ((CSV, csv_lines), (XLSX, workbooks))
        ]
        return cls(csv_lines, workbooks, listings[0].union(listings[1]).distinct())
