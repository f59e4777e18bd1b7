"""Helpers for shared scratch storage, lineage truncation and concurrent Spark actions.

Intermediate results are written to the directory configured in `spark.checkpoint.dir`, so they
survive executor loss.
"""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import Folder

CONCURRENT_ACTIONS = 6

Materialiser = Callable[..., DataFrame]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writers and readers buffer a whole row group in memory, and a single row can be megabytes in
# size, so keep row groups small and check their size starting from the first row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_contexts_with_package = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark).rstrip('/')}/{_unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared scratch directory to avoid recomputation on reuse."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet in the shared scratch directory.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    """
    return _written(rows, new_location(rows.sparkSession, "table"))


@contextmanager
def staging(
    spark: SparkSession, *, release_shuffles: bool = False
) -> Iterator[Materialiser]:
    """Yield a function that materialises a DataFrame, optionally partitioned, until context exit.

    With `release_shuffles`, Spark deletes each step's shuffle files as soon as the step finishes,
    so peak disk usage depends on the largest step rather than the sum of all steps. The setting
    applies to the whole session while the context is active.
    """
    scratch_dir = Folder(spark, shared_folder(spark))
    staging_name = _unique_name("staging")

    def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
        return _written(
            rows, scratch_dir.child(f"{staging_name}/{uuid.uuid4().hex}"), *partition_by
        )

    should_enable_cleanup = (
        release_shuffles and spark.conf.get(_RELEASE_SHUFFLES).lower() != "true"
    )
    if should_enable_cleanup:
        spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield materialise
    finally:
        if should_enable_cleanup:
            spark.conf.set(_RELEASE_SHUFFLES, "false")
        scratch_dir.remove(staging_name)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session-wide config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    # If the package is not a directory, it was submitted as an archive and is already distributed.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = Folder(spark, shared_folder(spark))
    archive_name = f"{_unique_name('code')}.zip"
    scratch_dir.write_bytes(archive_name, zip_buffer.getvalue())
    sc.addPyFile(scratch_dir.child(archive_name))
    _contexts_with_package.add(sc)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _written(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    rows.write.options(**_SMALL_ROW_GROUPS).parquet(
        location, partitionBy=[*partition_by] or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _unique_name(label: str) -> str:
    return f"tillworks-{label}-{uuid.uuid4().hex}"
