"""Read the landing directory for till files. `archivo` is a file's path relative to it.

Spark's readers silently skip empty files and names that start with '_' or '.'. This module
therefore lists the directory itself, and tasks read the few till files with a leading '_' directly.
"""

import io
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StructType

from tillworks.runtime import ship_package
from tillworks.sources.files import Folder, build_file_stream_reader

CSV = "csv"
XLSX = "xlsx"
HIDDEN = "hidden"
UNSUPPORTED = "unsupported"

# HIDDEN matches dotfiles, spreadsheet lock files and files in directories starting with '_' or '.'.
_FORMAT_PATTERNS = {
    HIDDEN: re.compile(r"(^|/)(\.|_[^/]*/|~\$[^/]*\.xlsx$)", re.I),
    CSV: re.compile(r"(?i:\.csv)(\.gz)?$"),
    XLSX: re.compile(r"\.xlsx$", re.I),
}
_CSV_READ_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz}",
    "recursiveFileLookup": True,
}
_XLSX_READ_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": True,
}
_LINES_PER_BATCH = 10_000
_FILE_CONTENT_SCHEMA = StructType().add("archivo", "string").add("content", "binary")


class DropFolder:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def files(self) -> DataFrame:
        """List all files recursively, with the detected format in `formato`."""
        listing = list(self._formats.items())
        return self._spark.createDataFrame(listing, "archivo string, formato string")

    def csv_text(self) -> DataFrame:
        """Read the CSV lines in order, as `archivo`, `block` (file split offset) and `texto`."""
        reader = self._spark.read.options(**_CSV_READ_OPTIONS, lineSep="\n")
        lines_df = self._located(reader.text(self._folder.uri))
        if (fallback_df := self._fetched(CSV, _read_line_batches)) is None:
            return lines_df
        fallback_lines_df = fallback_df.select(
            "archivo", lit(0), col("content").cast("string")
        )
        return lines_df.union(fallback_lines_df)

    def stream_csv_text(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of `csv_text` as files arrive, excluding the files in `not_streamed`."""
        reader = build_file_stream_reader(self._spark, files_per_batch).options(
            **_CSV_READ_OPTIONS, lineSep="\n"
        )
        return self._located(reader.text(self._folder.uri))

    def not_streamed(self) -> DataFrame:
        """Return the subset of `files` that the CSV file stream does not pick up."""
        visible_df = self._spark.read.format("binaryFile").load(
            self._folder.uri, **_CSV_READ_OPTIONS
        )
        visible_df = visible_df.filter("length > 0").select(self._file_name())
        return self.files().join(visible_df, "archivo", "left_anti")

    def workbooks(self) -> DataFrame:
        """Read one row per .xlsx file. `libro_id` is non-deterministic until materialised."""
        files_df = self._spark.read.format("binaryFile").load(
            self._folder.uri, **_XLSX_READ_OPTIONS
        )
        workbooks_df = files_df.filter(~col("_metadata.file_name").startswith("~$"))
        workbooks_df = workbooks_df.select(
            self._file_name(), col("content").alias("contenido")
        )
        if (fallback_df := self._fetched(XLSX, _whole)) is not None:
            workbooks_df = workbooks_df.union(fallback_df)
        return workbooks_df.withColumn("libro_id", monotonically_increasing_id())

    @cached_property
    def _formats(self) -> dict[str, str]:
        paths, pattern = [], "*"
        while matches := self._folder.glob(pattern):
            paths, pattern = paths + matches, f"{pattern}/*"
        parent_dirs = {path.rpartition("/")[0] for path in paths}
        formats = {
            path: _detect_format(path) for path in paths if path not in parent_dirs
        }
        return {
            path: file_format
            for path, file_format in formats.items()
            if file_format in (CSV, XLSX) or not self._folder.is_folder(path)
        }

    def _fetched(
        self,
        file_format: str,
        read_chunks: Callable[[pa.NativeFile], Iterator[tuple[bytes, ...]]],
    ) -> DataFrame | None:
        """Use PyArrow to read the files that Spark skips because of a leading underscore.

        Return rows of `archivo` and `content`, or None if there are no such files.
        """
        is_skipped_by_spark = re.compile(r"(^|/)_[^/=]*$").search
        paths = [
            path
            for path, fmt in self._formats.items()
            if fmt == file_format and is_skipped_by_spark(path)
        ]
        if not paths:
            return None
        ship_package(self._spark)
        uri = re.sub("^s3[an]:", "s3:", self._folder.escaped_uri)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for path in (
                path for batch in batches for path in batch["archivo"].to_pylist()
            ):
                with filesystem.open_input_stream(f"{root}/{path}") as stream:
                    for chunk in read_chunks(stream):
                        yield pa.record_batch(
                            [[path] * len(chunk), chunk], _FILE_CONTENT_SCHEMA.names
                        )

        paths_df = self._spark.createDataFrame(
            [(path,) for path in paths], "archivo string"
        )
        return paths_df.mapInArrow(read_files, _FILE_CONTENT_SCHEMA)

    def _located(self, lines_df: DataFrame) -> DataFrame:
        block_start = col("_metadata.file_block_start").alias("block")
        return lines_df.select(
            self._file_name(), block_start, col("value").alias("texto")
        )

    def _file_name(self) -> Column:
        path = regexp_replace("_metadata.file_path", "^[^:]+:(//[^/]*)?", "")
        # A '+' is literal in a path, so escape it to stop url_decode from turning it into a space.
        path = url_decode(replace(path, lit("+"), lit("%2B")))
        root = unquote(urlparse(self._folder.escaped_uri).path).rstrip("/")
        return substr(path, lit(len(root) + 2)).alias("archivo")


def _detect_format(path: str) -> str:
    return next(
        (fmt for fmt, pattern in _FORMAT_PATTERNS.items() if pattern.search(path)),
        UNSUPPORTED,
    )


def _read_line_batches(stream: pa.NativeFile) -> Iterator[tuple[bytes, ...]]:
    lines = (line.removesuffix(b"\n") for line in io.BufferedReader(stream))
    return batched(lines, _LINES_PER_BATCH)


def _whole(stream: pa.NativeFile) -> Iterator[tuple[bytes, ...]]:
    yield (stream.read(),)
