"""An exactly-once streaming sink that writes to a store.

Spark's checkpoint, kept inside the store, records which input belongs to each micro-batch. After a restart
Spark may replay the last batch, but never an earlier one. Exactly-once semantics therefore only require
that each batch is idempotent and ends in a single commit.

If ``every`` is a trigger interval such as '5 minutes', the stream keeps running. Otherwise it processes the
available data and stops, which suits scheduled jobs; the next run resumes from the checkpoint.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwright.sources.store import Store, Version

MicroBatchHandler = Callable[[DataFrame, Version], Version]


def commit_micro_batches(
    stream_df: DataFrame, store: Store, handler: MicroBatchHandler, every: str | None
) -> StreamingQuery:
    """For each micro-batch, call ``handler`` with the batch and the current version, and commit the result."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = store.latest()
        if batch_id > base.notes.get("batch_id", -1):
            version = handler(batch_df, base)
            partitioned_tables = [
                name
                for name, table in version.tables.items()
                if any("=" in folder for folder in table.folders)
            ]
            store.commit(
                replace(
                    version,
                    notes={
                        **version.notes,
                        "batch_id": batch_id,
                        "by_label": partitioned_tables,
                    },
                )
            )

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{store.location}/stream"
    ).start()
