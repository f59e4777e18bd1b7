"""Exactly-once delivery of a stream into a warehouse.

Each micro-batch is committed as one update, which also records the batch id. A batch that Spark
replays after a restart is therefore reprocessed if it was never committed, and skipped otherwise.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.sources.updates import WarehouseUpdate, updating
from tillworks.sources.warehouse import Warehouse

BatchStep = Callable[[WarehouseUpdate, DataFrame], object]


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: BatchStep,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse's checkpoint for `name` if it exists.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    checkpoint_dir = f"_streams/{name}"
    if name in WarehouseUpdate(warehouse).marks and not warehouse.folder.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"{warehouse.folder.child(checkpoint_dir)} is gone, so the stream cannot tell which input it "
            "has stored. Restore it, or start again in a new warehouse."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with updating(warehouse) as update:
            if batch_id > update.marks.get(name, -1):
                apply_batch(update, batch_df)
                update.marks[name] = batch_id
            else:
                # Already committed, but Spark only rebuilds its state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", warehouse.folder.child(checkpoint_dir))
        .trigger(**trigger)
        .start()
    )
