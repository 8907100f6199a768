"""Fault injection drill: run the regular loads with read and write errors, and report what the audit table and readers see."""

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, raise_error

from starloom.plans.loads.run import Run
from starloom.plans.loads.star import LOADS, load_tables
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.folders import Folder
from starloom.storage.table import Table
from starloom.storage.warehouse import BATCH_SK, Batch, Warehouse

READ_FAILS, WRITE_FAILS, SUCCEEDS = 1, 2, 3


@dataclass(frozen=True)
class FailingSources(Sources):
    """Sources that fail mid-scan for the tables listed in the thread-local ``faults.tables``."""

    faults: threading.local = field(default_factory=threading.local)

    def read(self, table: str) -> DataFrame:
        """Read a table. If a fault is set for it, the returned DataFrame raises an error when evaluated."""
        df = super().read(table)
        if table not in getattr(self.faults, "tables", ()):
            return df
        error = raise_error(f"{table} cannot be read")
        return df.union(
            self.spark.range(0, 1, 1, 1).select(
                [error.cast(column.dataType) for column in df.schema]
            )
        )


class FailingWarehouse(Warehouse):
    """A warehouse that injects a read failure and then a write failure into one batch per table.

    ``attempts`` maps each of these tables to every attempt's batch key and the rows a new reader saw afterwards.
    """

    def __init__(self, sources: FailingSources, days: Mapping[Table, date | None]):
        super().__init__(sources.spark)
        self._sources, self._days = sources, days
        self.attempts: dict[Table, list[tuple[int, DataFrame]]] = defaultdict(list)

    @contextmanager
    def batch(
        self, table: Table, as_of: date, step: str | None = None
    ) -> Iterator[Batch]:
        """Run a batch, injecting the fault scheduled for the current attempt, if any."""
        is_target_batch = self._days.get(table) == as_of
        attempt = len(self.attempts[table]) + 1 if is_target_batch else SUCCEEDS
        spec = LOADS[table]
        failing_tables = (
            [spec.extracts, "school_extract"] if spec.extracts else spec.reads[:1]
        )
        self._sources.faults.tables = failing_tables if attempt == READ_FAILS else ()
        batch_sk = None
        try:
            with super().batch(table, as_of, step) as batch:
                batch_sk = batch.record.batch_sk
                if attempt == WRITE_FAILS:
                    Folder(
                        self.spark, f"{self.root}/{table.name}/{BATCH_SK}={batch_sk}"
                    ).publish("_in_the_way", "")
                yield batch
                if attempt == WRITE_FAILS:
                    # The load had nothing to write, so force a write to trigger the path conflict.
                    batch.append(table, table.initial_rows(self.spark))
        finally:
            if is_target_batch:
                reader = Run(self._sources, Warehouse(self.spark, self.root))
                self.attempts[table].append((batch_sk, reader.rows(table)))


def warehouse_failure_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a full load in which each table's last batch fails on read, fails on write, and then succeeds.

    The date and program dimensions read no source, so they get no faults. Returns the audit record of each
    attempt, with the row count visible to readers afterwards.
    """
    sources = FailingSources(spark, source_dir, known_through=settings.known_through)
    last_batch_dates = {
        table: (
            max(sources.extract_dates(spec.extracts), default=None)
            if spec.extracts
            else settings.run_date
        )
        for table, spec in LOADS.items()
        if spec.extracts or spec.reads
    }
    warehouse = FailingWarehouse(sources, last_batch_dates)
    load_tables(Run(sources, warehouse, settings), LOADS, attempts=SUCCEEDS)
    row_counts = (
        df.agg(
            lit(batch_sk).alias(BATCH_SK),
            lit(attempt).alias("attempt"),
            count("*").alias("rows_after"),
        )
        for attempts in warehouse.attempts.values()
        for attempt, (batch_sk, df) in enumerate(attempts, 1)
    )
    audit_df = reduce(DataFrame.union, row_counts).join(
        warehouse.audit.table(), BATCH_SK
    )
    return audit_df.select(
        "table_name", "attempt", "status_code", "phase", "message", "rows_after"
    )
