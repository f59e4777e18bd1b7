"""Crash-safe, exactly-once updates to warehouse tables.

A merge or micro-batch reads from the same tables it modifies, so it cannot safely be rerun after a
partial write. All output is therefore staged in `_update` and recorded in a write-ahead manifest
before it is applied to the target tables. If applying it is interrupted, the next job completes
the commit before reading anything.

The manifest also stores `marks`, the progress markers of each stream.
"""

import dataclasses
import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function
from pyspark.sql.types import StructType

from tillworks.operators.joins import join_matching_nulls
from tillworks.runtime import run_concurrently
from tillworks.sources.catalog import refresh_published_tables
from tillworks.sources.extracts import Extract
from tillworks.sources.warehouse import Table, Warehouse

_STAGED, _APPLIED = "staged.json", "applied.json"


class WarehouseUpdate:
    """Stages at most one change per table. Staged changes are not applied until `commit`.

    Different tables may be changed from different threads. Each change returns its staged rows,
    which remain readable until that table is changed again.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._aside = Warehouse(self.spark, warehouse.folder.child("_update"))
        self._steps: list[dict] = []
        staged_manifest = self._read_note(_STAGED)
        self._applied = self._read_note(_APPLIED)
        if staged_manifest["number"] > self._applied["number"]:
            self._apply(staged_manifest, is_retry=True)
        self.marks: dict[str, int] = dict(self._applied["marks"])

    def derive(self, table: Table, build: Callable[[], DataFrame]) -> None:
        """Build and write a derived table immediately, unless it is marked as up to date."""
        if table.name not in self.marks:
            self.warehouse.replace(table, build())
            self.marks[table.name] = 1

    def forget(self, *marker_keys: str) -> None:
        for key in marker_keys:
            self.marks.pop(key, None)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        return self._stage(table, rows, {"append": True})

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Stage an overwrite of the given partitions, or of the whole table by default."""
        return self._stage(
            table, rows, {} if partitions is None else {"partitions": [*partitions]}
        )

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Stage an upsert of `rows`, replacing existing rows whose key appears in `replacing`.

        `replacing` defaults to `rows`; any additional keys in it are deleted. Only the partitions
        it touches are rewritten. Finding them requires scanning it, unless `partitions` is given.
        """
        if not self.warehouse.has(table):
            return self.replace(table, rows)
        replacing = rows if replacing is None else replacing
        if partitions is None:
            partitions = table.partitions_of(replacing)
        existing_df = self.warehouse.read(table, partitions, rows.schema)
        unchanged_df = join_matching_nulls(
            existing_df, replacing.select(*table.key), table.key, "left_anti"
        )
        return self.replace(table, unchanged_df.unionByName(rows), partitions)

    def accumulate(
        self, table: Table, rows: DataFrame, **agg_functions: str
    ) -> DataFrame:
        """Merge partial aggregates into the affected partitions. `rows` is evaluated twice.

        Non-key columns are summed unless `agg_functions` specifies another aggregate function.
        """
        if not self.warehouse.has(table):
            return self.replace(table, rows)
        partitions = table.partitions_of(rows)
        agg_exprs = [
            call_function(agg_functions.get(field.name, "sum"), field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in rows.schema
            if field.name not in table.key
        ]
        combined_df = self.warehouse.read(table, partitions, rows.schema).unionByName(
            rows
        )
        merged_df = combined_df.groupBy(*table.key).agg(*agg_exprs)
        return self.replace(table, merged_df.select(*rows.columns), partitions)

    def commit(self) -> None:
        """Apply the staged changes and persist the progress markers with them."""
        if self._steps or self.marks != self._applied["marks"]:
            version = self._applied["number"] + 1
            markers = dict(self.marks)
            manifest, self._steps = {
                "number": version,
                "marks": markers,
                "steps": self._steps,
            }, []
            self._aside.folder.write_text(_STAGED, json.dumps(manifest))
            self._apply(manifest, is_retry=False)

    def _stage(self, table: Table, rows: DataFrame, write_options: dict) -> DataFrame:
        if any(step["table"]["name"] == table.name for step in self._steps):
            raise ValueError(f"{table.name} is already being changed")
        actual_fields = {field.simpleString() for field in rows.schema}
        if any(
            field.simpleString() not in actual_fields for field in table.schema or ()
        ):
            raise ValueError(
                f"{table.name} holds other columns than {rows.schema.simpleString()}"
            )
        staged_df = self._aside.replace(Table(table.name), rows)
        table_metadata = vars(table) | {"schema": staged_df.schema.jsonValue()}
        self._steps.append(
            {
                "table": table_metadata,
                "is_extract": isinstance(table, Extract),
                **write_options,
            }
        )
        return staged_df

    def _apply(self, manifest: dict, is_retry: bool) -> None:
        # Write the unpartitioned dimensions first so readers never see a sale without its product.
        for is_partitioned in (False, True):
            steps = [
                s
                for s in manifest["steps"]
                if bool(s["table"]["partition"]) == is_partitioned
            ]
            run_concurrently(
                self.spark, [partial(self._write, step, is_retry) for step in steps]
            )
        refresh_published_tables(
            self.warehouse, [step["table"]["name"] for step in manifest["steps"]]
        )
        self._applied = {"number": manifest["number"], "marks": manifest["marks"]}
        self._aside.folder.write_text(_APPLIED, json.dumps(self._applied))

    def _write(self, step: dict, is_retry: bool) -> None:
        table = (Extract if step["is_extract"] else Table)(**step["table"])
        table = dataclasses.replace(
            table, schema=StructType.fromJson(step["table"]["schema"])
        )
        rows = self._aside.read(Table(table.name, table.schema))
        if step.get("append"):
            self.warehouse.append(
                table, self._not_yet_stored(table, rows) if is_retry else rows
            )
        elif "partitions" not in step:
            self.warehouse.replace(table, rows)
        elif step["partitions"]:
            self.warehouse.replace_partitions(table, rows, step["partitions"])

    def _not_yet_stored(self, table: Table, rows: DataFrame) -> DataFrame:
        # Spark's next commit to a folder also publishes the completed task output of a killed job,
        # so trigger it with an empty append before checking which rows exist.
        self.warehouse.append(table, rows.limit(0))
        join_keys = table.key or rows.columns
        return join_matching_nulls(
            rows, self.warehouse.read(table).select(*join_keys), join_keys, "left_anti"
        )

    def _read_note(self, file_name: str) -> dict:
        """Read a manifest, treating a missing or partially written file as version 0."""
        folder = self._aside.folder
        try:
            return json.loads(
                folder.read_text(file_name) if folder.exists(file_name) else ""
            )
        except ValueError:
            return {"number": 0, "marks": {}}


@contextmanager
def updating(warehouse: Warehouse) -> Iterator[WarehouseUpdate]:
    """Yield an update that is committed if the block exits without an exception."""
    update = WarehouseUpdate(warehouse)
    yield update
    update.commit()
