"""The batch audit table. It doubles as the commit log: a batch's rows are visible once it is marked successful."""

import json
import threading
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, desc_nulls_last, row_number

from starloom.storage.folders import Folder
from starloom.storage.table import UNKNOWN_KEY

AUDIT_TABLE = "dim_batch_audit"
RUNNING, SUCCEEDED, FAILED = "R", "S", "F"
MAX_MESSAGE_LENGTH = 500
MICRO_BATCH = "micro-batch"

# Opening a warehouse reads the latest summary plus at most this many batch records.
BATCHES_PER_SUMMARY = 100

_SCHEMA = """
    batch_sk bigint, batch_desc string, start_dt timestamp_ntz, end_dt timestamp_ntz, status_code string,
    row_insert_count bigint, row_update_count bigint, row_delete_count bigint, row_reject_count bigint,
    message string, phase string, table_name string, as_of date, step string, undoes bigint, final boolean,
    added array<string>, dropped array<string>
"""


@dataclass(frozen=True)
class BatchRecord:
    """An audit log entry recording the state of a batch.

    ``step`` identifies the unit of work within ``table_name``, such as an extract date, so that a restart can
    skip it. ``added`` and ``dropped`` are the folders that the batch adds to and removes from the readable snapshot.
    ``undoes`` is the key of the batch that this one rolls back. A ``final`` batch cannot be rolled back, because
    earlier snapshots are no longer available. ``phase`` is the load phase in which a failed batch raised its error.
    """

    batch_sk: int
    batch_desc: str
    start_dt: datetime
    end_dt: datetime | None = None
    status_code: str = RUNNING
    row_insert_count: int | None = None
    row_update_count: int | None = None
    row_delete_count: int | None = None
    row_reject_count: int | None = None
    message: str | None = None
    phase: str | None = None
    table_name: str | None = None
    as_of: date | None = None
    step: str | None = None
    undoes: int | None = None
    final: bool = False
    added: list[str] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)


_ZERO_ROW_COUNTS = {
    "row_insert_count": 0,
    "row_update_count": 0,
    "row_delete_count": 0,
    "row_reject_count": 0,
}

# Placeholder batch referenced by unknown members and by rows that have never been updated.
_DEFAULT_BATCH = BatchRecord(
    UNKNOWN_KEY,
    "DEFAULT BATCH",
    datetime(1900, 1, 1),
    datetime(1900, 1, 1),
    SUCCEEDED,
    message="",
    **_ZERO_ROW_COUNTS,
)


class AuditLog:
    """An append-only JSON table with one file per batch state.

    Supports one writer process at a time, with any number of threads. State files are write-once, and a
    new writer first fails any batches it found running. This fences off a zombie writer, which can
    neither commit those batches nor open a new one.

    Streams add batches indefinitely, so the records that readers and loads need are periodically written to a
    summary file, with each stream's micro-batches merged into one record. The table itself retains every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._lock = threading.RLock()
        self._records = self._read_records()
        self._found_running = [
            record for record in self._records.values() if record.status_code == RUNNING
        ]
        if not self._records:
            self._store(_DEFAULT_BATCH)

    def table(self) -> DataFrame:
        """Return the audit table, deduplicated to the latest state of each batch."""
        latest_state_window = Window.partitionBy("batch_sk").orderBy(
            desc_nulls_last("end_dt")
        )
        states_df = self._spark.read.schema(_SCHEMA).json(
            self._folder.path, mode="FAILFAST"
        )
        return (
            states_df.withColumn("_state", row_number().over(latest_state_window))
            .filter("_state = 1")
            .drop("_state")
        )

    def history(self, limit: int | None = None) -> DataFrame:
        """Return the status, row counts and timestamps of each batch, newest first."""
        history_df = self.table().drop("added", "dropped").orderBy(desc("batch_sk"))
        return history_df if limit is None else history_df.limit(limit)

    def in_force(self) -> list[BatchRecord]:
        """Return the committed batches that have not been rolled back, oldest first."""
        with self._lock:
            succeeded = [
                record
                for record in self._records.values()
                if record.status_code == SUCCEEDED
            ]
        rolled_back_sks = {record.undoes for record in succeeded}
        return [
            record
            for record in succeeded
            if record.undoes is None and record.batch_sk not in rolled_back_sks
        ]

    def is_closed(self, batch_sk: int) -> bool:
        """Return whether a batch is known to have succeeded or failed."""
        with self._lock:
            record = self._records.get(batch_sk)
            return (
                record.status_code != RUNNING
                if record
                else batch_sk < max(self._records)
            )

    def open(self, description: str, **record_fields) -> BatchRecord:
        """Record a new running batch with the next batch key."""
        with self._lock:
            for stale_record in self._found_running:
                self.fail(
                    stale_record, "STOPPED", "still running when the next load began"
                )
            self._found_running = []
            record = self._store(
                BatchRecord(
                    max(self._records) + 1, description, _utc_now(), **record_fields
                )
            )
            if (record.batch_sk + 1) % BATCHES_PER_SUMMARY == 0:
                self._summarise()
            return record

    def succeed(self, record: BatchRecord, **updates) -> None:
        """Mark a batch as successful, making the folders in ``added`` visible to readers."""
        self._close(record, status_code=SUCCEEDED, **updates)

    def fail(self, record: BatchRecord, phase: str | None, error: str) -> None:
        """Mark a batch as failed."""
        message = f"{phase}: {error}" if phase else error
        self._close(
            record,
            status_code=FAILED,
            phase=phase,
            message=message[:MAX_MESSAGE_LENGTH],
        )

    def _close(self, record: BatchRecord, **updates) -> None:
        self._store(
            replace(
                record,
                end_dt=max(_utc_now(), record.start_dt),
                **{**_ZERO_ROW_COUNTS, **updates},
            )
        )

    def _store(self, record: BatchRecord) -> BatchRecord:
        state = "opened" if record.status_code == RUNNING else "closed"
        self._folder.publish(
            _format_file_name(record.batch_sk, state), _serialize_record(record)
        )
        with self._lock:
            self._records[record.batch_sk] = record
        return record

    def _read_records(self) -> dict[int, BatchRecord]:
        """Load the latest summary and replay newer states. Keys are contiguous, so those files need no listing."""
        summary_files = self._folder.names("_summaries/*.json")
        lines = (
            self._folder.read(summary_files[-1]).splitlines() if summary_files else []
        )
        records = {
            record.batch_sk: record for record in map(_deserialize_record, lines)
        }
        running_sks = [
            batch_sk
            for batch_sk, record in records.items()
            if record.status_code == RUNNING
        ]
        for batch_sk in chain(
            running_sks, count(max(records, default=UNKNOWN_KEY - 1) + 1)
        ):
            line = self._folder.read(
                _format_file_name(batch_sk, "closed")
            ) or self._folder.read(_format_file_name(batch_sk, "opened"))
            if line is None:
                break
            records[batch_sk] = _deserialize_record(line)
        return records

    def _summarise(self) -> None:
        latest_by_table: dict[str, BatchRecord] = {}
        for record in self.in_force():
            previous = latest_by_table.get(record.table_name)
            if previous and all(
                (entry.step or "").startswith(MICRO_BATCH)
                for entry in (previous, record)
            ):
                del self._records[previous.batch_sk]
                added = {*previous.added, *record.added}
                dropped = {*previous.dropped, *record.dropped}
                merged = replace(
                    record,
                    final=True,
                    added=sorted(added - dropped),
                    dropped=sorted(dropped - added),
                )
                self._records[record.batch_sk] = merged
            latest_by_table[record.table_name] = self._records[record.batch_sk]
        lines = "".join(map(_serialize_record, self._records.values()))
        Folder(self._spark, f"{self._folder.path}/_summaries").publish(
            _format_file_name(max(self._records), "summary"), lines
        )


def _format_file_name(batch_sk: int, state: str) -> str:
    return f"batch{batch_sk:09d}-{state}.json"


def _serialize_record(record: BatchRecord) -> str:
    return json.dumps(asdict(record), default=lambda value: value.isoformat()) + "\n"


def _deserialize_record(line: str) -> BatchRecord:
    values = json.loads(line)
    for name, field_type in (
        ("start_dt", datetime),
        ("end_dt", datetime),
        ("as_of", date),
    ):
        values[name] = values[name] and field_type.fromisoformat(values[name])
    return BatchRecord(**values)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
