"""Audited, atomic loads on plain Parquet.

Each batch writes to its own folders, ``<table>/batch_sk=<key>``, and never modifies existing files. Readers
only see the folders that the audit table lists for successful batches, so a failed or interrupted batch
leaves every table unchanged.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from starloom.functions.text import as_json
from starloom.storage.audit import AUDIT_TABLE, AuditLog, BatchRecord
from starloom.storage.exploded import write_partitioned
from starloom.storage.folders import Folder, NewFolder
from starloom.storage.scratch import Scratch, get_checkpoint_dir, write_with_metrics
from starloom.storage.table import (
    REJECT_REASON,
    SOURCE_ROWS,
    UNKNOWN_KEY,
    Lineage,
    Table,
)

BATCH_SK = "batch_sk"

# Minimum number of recent, similarly sized folders that triggers compaction.
COMPACTION_THRESHOLD = 8


class Warehouse:
    """The tables stored under ``root``, which defaults to a new folder in the shared checkpoint directory.

    An instance sees the batches committed before it was opened, plus those that it runs itself.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_checkpoint_dir(spark)}/warehouse-{uuid4().hex}"
        )
        self.user = strip_login_domain(spark.sparkContext.sparkUser())
        self.audit = AuditLog(spark, f"{self.root}/{AUDIT_TABLE}")
        self._made: dict[str, NewFolder] = {}

    def read(self, table: Table, as_of: date | None = None) -> DataFrame:
        """Read the table's current snapshot, or the snapshot produced by batches dated up to ``as_of``."""
        return self.read_with_batch(table, as_of).drop(BATCH_SK)

    def read_with_batch(self, table: Table, as_of: date | None = None) -> DataFrame:
        """Like ``read``, but include a ``batch_sk`` column identifying the batch that wrote each row's file."""
        return self.read_folders(table, self.folders(table, as_of))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Like ``read_with_batch``, but read only the given folders."""
        if not folders:
            return table.initial_rows(self.spark).withColumn(
                BATCH_SK, lit(None).cast("bigint")
            )
        reader = self.spark.read.schema(table.schema.add(BATCH_SK, "long"))
        reader = reader.option("basePath", f"{self.root}/{table.name}")
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
        return (
            _keep_latest_batch_per_key(df, table)
            if table.upsert_on and len(folders) > 1
            else df
        )

    def folders(self, table: Table, as_of: date | None = None) -> list[str]:
        """Return the folders in the table's snapshot, relative to the root and oldest first."""
        active: set[str] = set()
        for record in self.audit.in_force():
            if as_of is None or record.as_of is None or record.as_of <= as_of:
                active.difference_update(record.dropped)
                active.update(record.added)
            elif record.final and record.table_name == table.name:
                raise LookupError(
                    f"the states of {table.name} before {record.as_of} are gone"
                )
        return sorted(
            sorted(folder for folder in active if folder.startswith(f"{table.name}/")),
            key=_parse_batch_sk,
        )

    def new_folder(self, table: Table, batch_sk: int) -> str:
        """Reserve a batch's output folder for a table and return its relative path."""
        folder = f"{table.name}/{BATCH_SK}={batch_sk}"
        self._made[folder] = NewFolder(self.spark, f"{self.root}/{folder}")
        return folder

    def obsolete_folders(self, undoable: int) -> list[str]:
        """Return the folders not needed for reads or for rolling back each table's latest ``undoable`` batches."""
        records = self.audit.in_force()
        retained = {folder for record in records for folder in record.added}
        retained -= {folder for record in records for folder in record.dropped}
        rollback_depth = Counter()
        for record in reversed(records):
            rollback_depth[record.table_name] += undoable + 1 if record.final else 1
            if rollback_depth[record.table_name] <= undoable:
                retained.update(record.dropped)

        root = Folder(self.spark, self.root)
        partly_retained = {
            folder.rpartition("/")[0] for folder in retained if folder.count("/") == 2
        }
        existing = {
            folder
            for folder in root.names(f"*/{BATCH_SK}=*")
            if _parse_batch_sk(folder) != UNKNOWN_KEY
        }
        existing.update(*(root.names(f"{folder}/*=*") for folder in partly_retained))
        return sorted(
            folder
            for folder in existing - retained - partly_retained
            if self.audit.is_closed(_parse_batch_sk(folder))
        )

    def remove_earlier_states(self, *tables: Table) -> list[str]:
        """After a final batch, delete the tables' obsolete folders created by this run and return any that remain."""
        prefixes = tuple(f"{table.name}/" for table in tables)
        obsolete = {
            folder
            for folder in self.obsolete_folders(undoable=0)
            if folder.startswith(prefixes)
        }
        for folder in obsolete & self._made.keys():
            self._made[folder].remove()
        return sorted(
            folder
            for folder in obsolete
            if Folder(self.spark, f"{self.root}/{folder}").exists()
        )

    def loads_of(self, table: Table) -> list[BatchRecord]:
        """Return the table's committed batches that have not been rolled back, oldest first."""
        return [
            record
            for record in self.audit.in_force()
            if record.table_name == table.name
        ]

    def newest_load(self, table: Table) -> BatchRecord:
        """Return the latest batch from ``loads_of``."""
        loads = self.loads_of(table)
        if not loads:
            raise LookupError(f"{table.name} has not been loaded")
        return loads[-1]

    def has_loaded(self, table: Table, step: date | str) -> bool:
        """Return whether ``step`` has already been loaded into the table."""
        return any(record.step == str(step) for record in self.loads_of(table))

    @contextmanager
    def batch(
        self, table: Table, as_of: date, step: str | None = None
    ) -> Iterator["Batch"]:
        """Run the ``with`` block as one audited load of ``table``.

        An exception marks the batch as failed and is re-raised. An interruption, such as a killed process, leaves it
        marked as running until the next load. ``step`` identifies the unit of work and defaults to ``as_of``.
        """
        record = self.audit.open(
            f"LOAD: {table.name.upper()}",
            table_name=table.name,
            as_of=as_of,
            step=step or str(as_of),
        )
        with Scratch(self.spark) as scratch:
            batch = Batch(self, table, record, scratch)
            try:
                yield batch
            except Exception as error:
                self.audit.fail(record, batch.phase, str(error))
                raise
        self.commit(batch)

    def commit(self, batch: "Batch") -> None:
        """Atomically make all of a batch's writes visible to readers."""
        self.audit.succeed(
            batch.record,
            row_insert_count=batch.inserted,
            row_update_count=batch.updated,
            row_delete_count=batch.deleted,
            row_reject_count=batch.rejected,
            final=batch.final,
            added=batch.added,
            dropped=batch.dropped,
        )

    def undo(self, table: Table) -> int:
        """Roll back the table's latest batch and return its key.

        This is a metadata-only operation: readers see the previous folders again. Both the batch and its rollback
        remain in the audit table, and the rolled-back step can be reloaded.
        """
        batch_sk = self.newest_load(table).batch_sk
        if self.newest_load(table).final:
            raise LookupError(
                f"batch {batch_sk} cannot be undone, since the states of {table.name} before it are gone"
            )
        self.audit.succeed(
            self.audit.open(
                f"UNDO: {table.name.upper()}", table_name=table.name, undoes=batch_sk
            )
        )
        return batch_sk


class Batch:
    """Tracks the writes and row counts of a single load.

    ``phase`` is recorded in the audit table if the load fails; see ``Table.phases``. A load sets ``final`` if it
    must never be rolled back.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, record: BatchRecord, scratch: Scratch
    ):
        self.warehouse = warehouse
        self.table = table
        self.record = record
        self.as_of = record.as_of
        self.scratch = scratch
        self.lineage = Lineage(
            record.batch_sk, record.as_of, warehouse.user, table.system
        )
        self.phase = table.phases[0]
        self.final = False
        self.inserted = self.updated = self.deleted = self.rejected = 0
        self.added: list[str] = []
        self.dropped: list[str] = []

    def append(self, table: Table, df: DataFrame, explode: str | None = None) -> int:
        """Append ``df`` to a table and return the number of rows appended.

        For a partitioned table, ``explode`` may name an array or range column. Each input row is then
        written, and counted, once per element.
        """
        warehouse = self.warehouse
        if table.name != self.table.quarantine.name:
            self.phase = self.table.phases[1]
        folder = warehouse.new_folder(table, self.record.batch_sk)
        spark = warehouse.spark
        path = f"{warehouse.root}/{folder}"
        df = table.arrange(df, explode)
        if table.partition_by:
            non_null_columns = [
                column.name for column in table.columns if not column.nullable
            ]
            row_count = write_partitioned(
                df, path, table.partition_by, explode, non_null_columns
            )
            self.added += [
                f"{folder}/{name}"
                for name in Folder(spark, path).names(f"{table.partition_by}=*")
            ]
            return row_count

        folders_to_compact = self._small_folders(table)
        if folders_to_compact:
            incoming_df, incoming_metrics = self.scratch.save(
                df.withColumn(BATCH_SK, lit(self.record.batch_sk))
            )
            df = warehouse.read_folders(table, folders_to_compact).unionByName(
                incoming_df
            )
            df = table.arrange(
                _keep_latest_batch_per_key(df, table)
                if table.upsert_on
                else df.hint("rebalance")
            )
            self.dropped += folders_to_compact
        write_metrics = write_with_metrics(
            df.sortWithinPartitions(*table.upsert_on) if table.upsert_on else df, path
        )
        if write_metrics["row_count"]:
            self.added.append(folder)
        return (incoming_metrics if folders_to_compact else write_metrics)["row_count"]

    def replace(self, table: Table, df: DataFrame, explode: str | None = None) -> int:
        """Overwrite a table with ``df`` and return the number of rows written."""
        self.dropped += self.warehouse.folders(table)
        return self.append(table, df, explode)

    def refresh(self, df: DataFrame, explode: str | None = None) -> None:
        """Fully refresh the batch's target table, counting new rows as inserted and existing rows as deleted."""
        self.deleted = (
            self.warehouse.read(self.table).count()
            if self.warehouse.folders(self.table)
            else 0
        )
        self.inserted = self.replace(self.table, df, explode)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[date],
        explode: str | None = None,
    ) -> int:
        """Overwrite only the given partitions, clearing any for which ``df`` has no rows."""
        suffixes = tuple(
            f"/{table.partition_by}={partition}" for partition in partitions
        )
        self.dropped += [
            folder
            for folder in self.warehouse.folders(table)
            if folder.endswith(suffixes)
        ]
        return self.append(
            table, df.filter(col(table.partition_by).isin(list(partitions))), explode
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows that have the same ``upsert_on`` key.

        Only the incoming rows are written, occasionally compacted with the table's small folders. Cost therefore
        scales with the size of the change, and a large folder is rewritten only once newer ones approach its size.
        """
        self.append(table, df)

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this batch has written to a table."""
        folders = [
            folder for folder in self.added if folder.startswith(f"{table.name}/")
        ]
        return self.warehouse.read_folders(table, folders).drop(BATCH_SK)

    def quarantine(self, df: DataFrame) -> None:
        """Quarantine rows with their ``reject_reason``. Optional ``source_rows`` counts the source rows behind each."""
        record_json = as_json(
            *(name for name in df.columns if name not in (REJECT_REASON, SOURCE_ROWS))
        )
        rejected_df = (
            df if SOURCE_ROWS in df.columns else df.withColumn(SOURCE_ROWS, lit(1))
        )
        quarantine_df = rejected_df.select(
            lit(self.as_of).alias("as_of"),
            REJECT_REASON,
            record_json.alias("record"),
            SOURCE_ROWS,
        )
        self.rejected = self.append(self.table.quarantine, quarantine_df)

    def supersede_quarantine(self) -> None:
        """Drop rows quarantined by earlier batches for the same date, since this batch revalidates all of them."""
        same_day_loads = (
            record
            for record in self.warehouse.loads_of(self.table)
            if record.as_of == self.as_of
        )
        same_day_folders = {
            folder for record in same_day_loads for folder in record.added
        }
        self.dropped += [
            folder
            for folder in self.warehouse.folders(self.table.quarantine)
            if folder in same_day_folders
        ]

    def _small_folders(self, table: Table) -> list[str]:
        """Return the newest folders if enough qualify for compaction, stopping at one over twice their total size."""
        if not (table.compacted or table.upsert_on):
            return []
        candidates, total_size = [], 0
        for folder in reversed(self.warehouse.folders(table)):
            size = Folder(
                self.warehouse.spark, f"{self.warehouse.root}/{folder}"
            ).size()
            if folder in self.dropped or candidates and size > 2 * total_size:
                break
            candidates.append(folder)
            total_size += size
        return candidates if len(candidates) >= COMPACTION_THRESHOLD else []


def strip_login_domain(login: str) -> str:
    """Extract ``name`` from ``DOMAIN\\name`` or ``name@REALM``."""
    return login.rpartition("\\")[2].partition("@")[0]


def _parse_batch_sk(folder: str) -> int:
    return int(re.search(rf"/{BATCH_SK}=(-?\d+)", folder)[1])


def _keep_latest_batch_per_key(df: DataFrame, table: Table) -> DataFrame:
    latest_batch_window = Window.partitionBy(*table.upsert_on).orderBy(desc(BATCH_SK))
    return (
        df.withColumn("_age", rank().over(latest_batch_window))
        .filter("_age = 1")
        .drop("_age")
    )
