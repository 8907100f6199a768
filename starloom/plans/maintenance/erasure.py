"""Erasure of personal data (PII) for persons deleted from the source system."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, greatest, isnotnull, lit, when

from starloom.functions.text import as_json
from starloom.plans.loads.entry_points import VALIDITY_COLUMNS, read_stored_rows
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import load_tables
from starloom.plans.loads.versioned import PERSON_SCD2
from starloom.plans.schema import DIM_CHILD, DIM_FRANCHISE_EMPLOYEE, DIM_PERSON
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.table import UNKNOWN_KEY


def erase_departed_persons(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load persons, then erase names and birth dates from all versions of those missing from the latest extract.

    Keys and validity dates are preserved, so referencing tables are unaffected. The batch cannot be rolled
    back. Earlier table snapshots written by this run are deleted. Snapshots from previous runs can no longer be
    read through the warehouse, but their files remain until your retention job removes them; a warning lists them.
    """
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    # Child and employee batches read the person dimension as of their extract date, so load them before erasing.
    load_tables(
        run,
        [
            DIM_PERSON,
            *filter(run.warehouse.loads_of, (DIM_CHILD, DIM_FRANCHISE_EMPLOYEE)),
        ],
    )
    departed_ids = find_departed_persons(run.sources)
    if run.warehouse.loads_of(DIM_PERSON) and (
        remaining_folders := erase_persons(run, departed_ids)
    ):
        warnings.warn(
            f"erased values may remain until these folders are removed: {remaining_folders}",
            stacklevel=2,
        )
    versions = read_stored_rows(run, DIM_PERSON, *VALIDITY_COLUMNS)
    return _flag_erased_persons(versions, departed_ids).select(
        *versions.columns, "erased"
    )


def find_departed_persons(sources: Sources) -> DataFrame:
    """Return the ids that appear in an earlier person extract but not in the latest one."""
    last_seen_df = (
        sources.read("person_extract")
        .groupBy("id")
        .agg(F.max(EXTRACT_DATE).alias("day"))
    )
    return (
        last_seen_df.filter(col("day") < sources.last_extract_date("person_extract"))
        .select("id")
        .toDF(PERSON_SCD2.key)
    )


def erase_persons(run: Run, person_ids: DataFrame) -> list[str]:
    """Erase the personal data for ``person_ids``, which must be distinct, in one batch.

    Returns the folders from previous runs that still contain the data.
    """
    warehouse = run.warehouse
    quarantine = DIM_PERSON.quarantine
    with warehouse.batch(
        DIM_PERSON, warehouse.newest_load(DIM_PERSON).as_of, step="erasure"
    ) as batch:
        batch.final = True
        staged_ids, _ = batch.scratch.save(person_ids)
        versions = _flag_erased_persons(warehouse.read(DIM_PERSON), staged_ids)
        has_pii = greatest(*map(isnotnull, PERSON_SCD2.tracked))
        needs_erasure = col("erased") & has_pii & (col(PERSON_SCD2.sk) != UNKNOWN_KEY)
        redacted_columns = {
            name: when(~needs_erasure, col(name)) for name in PERSON_SCD2.tracked
        }
        update_batch_sk = when(needs_erasure, batch.record.batch_sk).otherwise(
            col("update_batch_sk")
        )
        batch.updated = versions.filter(needs_erasure).count()
        if batch.updated:
            batch.replace(
                DIM_PERSON,
                versions.withColumns(
                    {**redacted_columns, "update_batch_sk": update_batch_sk}
                ),
            )

        person_id = get_json_object("record", f"$.{PERSON_SCD2.key}").cast("bigint")
        rejects = _flag_erased_persons(
            warehouse.read(quarantine).withColumn(PERSON_SCD2.key, person_id),
            staged_ids,
        )
        redacted_record = when(col("erased"), as_json(PERSON_SCD2.key)).otherwise(
            col("record")
        )
        if not rejects.filter(redacted_record != col("record")).isEmpty():
            batch.replace(quarantine, rejects.withColumn("record", redacted_record))
    return warehouse.remove_earlier_states(DIM_PERSON, quarantine)


def _flag_erased_persons(df: DataFrame, person_ids: DataFrame) -> DataFrame:
    return df.join(
        person_ids.withColumn("erased", lit(True)), PERSON_SCD2.key, "left"
    ).fillna(False, ["erased"])
