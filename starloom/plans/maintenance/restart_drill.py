"""Crash recovery drill: interrupt a full load just before a commit, then resume it in a new run."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.loads.entry_points import load_summary
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import LOADS, load_tables
from starloom.plans.schema import DIM_CHILD
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import Table
from starloom.storage.warehouse import Batch, Warehouse


class SimulatedCrashError(Exception):
    """Raised to simulate a killed process."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes one batch after all its files are written but before it is committed."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        as_of: date | None,
        root: str | None = None,
    ):
        super().__init__(spark, root)
        self._stop_at = (table, as_of)

    def commit(self, batch: Batch) -> None:
        """Raise ``SimulatedCrashError`` for the target batch and commit all others."""
        if (batch.table, batch.as_of) == self._stop_at:
            raise SimulatedCrashError(f"stopped in batch {batch.record.batch_sk}")
        super().commit(batch)


def warehouse_restart(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Crash a full load in the last batch of the child dimension, restart it, and return row and batch counts.

    The restart is a regular full load that relies only on persisted state. It skips the successful batches and
    reruns the interrupted one under a new batch key.
    """
    sources = Sources(spark, source_dir, known_through=settings.known_through)
    crashing_warehouse = CrashingWarehouse(
        spark, DIM_CHILD, max(sources.extract_dates("child_extract"), default=None)
    )
    with suppress(SimulatedCrashError):
        load_tables(Run(sources, crashing_warehouse, settings), LOADS)
    restarted_run = load_tables(
        Run.open(spark, source_dir, crashing_warehouse.root, settings), LOADS
    )
    return load_summary(restarted_run).drop("failed_batches")
