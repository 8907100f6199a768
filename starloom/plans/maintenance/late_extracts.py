"""Backfill of an SCD2 history when a skipped extract arrives after newer ones.

Rolling back and reloading the newer batches would reassign surrogate keys that facts already reference.
The backfill preserves all existing keys and only adds new ones.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull, lit
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from starloom.functions.dates import ONE_DAY, DayRange
from starloom.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from starloom.operators.periods import (
    VALID_FROM,
    VALID_TO,
    build_history_from_snapshots,
    backfill_snapshot,
)
from starloom.plans.loads.run import Run
from starloom.sources.tables import EXTRACT_DATE
from starloom.storage.table import Table, optional, required

# ``added`` flags the versions inserted by a backfill.
EMPLOYEE_HISTORY = Table(
    "employee_history",
    (
        required("employee_sk", LongType()),
        required("id", LongType()),
        optional("schoolid", LongType()),
        optional("jobtitle", StringType()),
        required(VALID_FROM, DateType()),
        required(VALID_TO, DateType()),
        required("added", BooleanType()),
    ),
    key=("employee_sk",),
)

_SOURCE_TABLE = "employee_extract"
_TRACKED_COLUMNS = ("schoolid", "jobtitle")
_SURROGATE_KEY_ORDER = (VALID_FROM, "id")


def build_employee_history(run: Run, extract_dates: Sequence[date]) -> None:
    """Build and write the history of employees' schools and job titles in one pass over the given extracts."""
    with run.warehouse.batch(EMPLOYEE_HISTORY, run.settings.run_date) as batch:
        versions = build_history_from_snapshots(
            run.sources.read(_SOURCE_TABLE),
            "id",
            _TRACKED_COLUMNS,
            EXTRACT_DATE,
            sorted(extract_dates),
        )
        batch.refresh(
            assign_surrogate_keys(
                versions, batch.table.sk, _SURROGATE_KEY_ORDER
            ).withColumn("added", lit(False))
        )


def merge_late_extract(run: Run, late: date, following: date) -> None:
    """Idempotently merge the extract dated ``late``; ``following`` is the date of the next extract in the history."""
    if late >= following:
        raise ValueError(f"the extract of {late} is not older than that of {following}")
    sk = EMPLOYEE_HISTORY.sk
    step = f"late extract {late}"
    if run.warehouse.has_loaded(EMPLOYEE_HISTORY, step):
        return
    with run.warehouse.batch(EMPLOYEE_HISTORY, run.settings.run_date, step) as batch:
        existing_df = run.warehouse.read(EMPLOYEE_HISTORY)
        backfilled_df = backfill_snapshot(
            existing_df,
            late=run.sources.extract(_SOURCE_TABLE, late),
            days=DayRange(late, following - ONE_DAY),
            following=run.sources.extract(_SOURCE_TABLE, following),
            key="id",
            tracked=_TRACKED_COLUMNS,
        )
        versions, counts = batch.scratch.save(
            backfilled_df, new=count_if(isnull(sk)), redated=count_if("redated")
        )
        new_versions = assign_surrogate_keys(
            versions.filter(isnull(sk)),
            sk,
            _SURROGATE_KEY_ORDER,
            after=get_max_surrogate_key(existing_df, sk),
            row_count=counts["new"],
        ).withColumn("added", lit(True))
        batch.replace(
            EMPLOYEE_HISTORY, versions.filter(isnotnull(sk)).unionByName(new_versions)
        )
        batch.inserted, batch.updated = counts["new"], counts["redated"]


def late_extract_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the employee history without the second-newest extract, then merge that extract as a late arrival."""
    run = Run.open(spark, source_dir)
    extract_dates = run.sources.extract_dates(_SOURCE_TABLE)
    build_employee_history(run, extract_dates[:-2] + extract_dates[-1:])
    if len(extract_dates) > 1:
        merge_late_extract(run, late=extract_dates[-2], following=extract_dates[-1])
    return run.warehouse.read(EMPLOYEE_HISTORY)
