"""Helpers for writing streams to the warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.plans.loads.run import Run
from starloom.storage.audit import MICRO_BATCH
from starloom.storage.table import Table
from starloom.storage.warehouse import Batch


@dataclass(frozen=True)
class StreamOptions:
    """Rate limit and trigger options for a streaming query.

    Attributes:
        max_files: Maximum number of source files per micro-batch, which bounds batch size when there is a backlog.
        interval: Processing-time trigger interval, such as ``"1 minute"``, for a long-running query. By default
            the query stops after processing all files that were available when it started.
    """

    max_files: int | None = 1000
    interval: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_audited_stream(
    run: Run,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[Batch, DataFrame], None],
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Write each micro-batch of ``stream_df`` as one audited batch of ``table``.

    Spark replays the last micro-batch if the query stopped before checkpointing it. The audit table records
    whether that batch was committed, so the replay is either reprocessed in full or skipped.
    """

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        step = f"{MICRO_BATCH} {batch_id} of stream {query_id}"
        if run.warehouse.has_loaded(table, step):
            # The micro-batch must still be evaluated, or a stateful query would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with run.warehouse.batch(table, run.settings.run_date, step) as batch:
                write_batch(batch, batch_df)

    run_foreach_batch(run, table, stream_df, process_micro_batch, options)


def run_foreach_batch(
    run: Run,
    table: Table,
    stream_df: DataFrame,
    process_micro_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> None:
    """Run a ``foreachBatch`` query in update mode, with a per-table checkpoint under the warehouse root."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option(
            "checkpointLocation",
            f"{run.warehouse.root}/stream_checkpoints/{table.name}",
        )
        .foreachBatch(process_micro_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_updates(batch: Batch, updates: DataFrame) -> None:
    """Upsert the updated rows of a streaming aggregation and record the insert and update counts."""
    key_cols = list(batch.table.key)
    staged_df, metrics = batch.scratch.save(
        updates, low=F.min(key_cols[0]), high=F.max(key_cols[0])
    )
    if metrics["row_count"] and batch.warehouse.folders(batch.table):
        # Read only the key columns within the updated range. Both filters run in the scan, before any shuffle.
        in_range_df = batch.warehouse.read(batch.table).filter(
            col(key_cols[0]).between(metrics["low"], metrics["high"])
        )
        batch.updated = in_range_df.join(staged_df, key_cols, "left_semi").count()
    batch.inserted = metrics["row_count"] - batch.updated
    batch.upsert(batch.table, staged_df)
