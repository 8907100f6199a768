"""Dense surrogate key assignment for large tables such as the event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType

from starloom.functions.dates import start_of_day
from starloom.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import Table, required
from starloom.storage.warehouse import Warehouse

EVENT_KEYS = Table(
    "event_keys",
    (
        required("id", LongType()),
        required("event_sk", LongType()),
        required("load_number", IntegerType()),
    ),
    key=("id",),
)


def key_new_events(warehouse: Warehouse, events: DataFrame, as_of: date) -> None:
    """Append surrogate keys for new ``events``, ordered by child and event id. Existing keys never change."""
    load_number = len(warehouse.loads_of(EVENT_KEYS))
    with warehouse.batch(EVENT_KEYS, as_of) as batch:
        existing_keys = warehouse.read(EVENT_KEYS)
        # Materialize the new events because the sort reads its input twice, first to sample it.
        new_events, _ = batch.scratch.save(
            events.select("id", "childid")
            .dropDuplicates(["id"])
            .join(existing_keys, "id", "anti")
        )
        new_keys = assign_surrogate_keys(
            new_events,
            "event_sk",
            ["childid", "id"],
            after=get_max_surrogate_key(existing_keys, "event_sk"),
        )
        batch.inserted = batch.append(
            EVENT_KEYS, new_keys.withColumn("load_number", lit(load_number))
        )


def assign_event_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign surrogate keys to enrollment events in two loads: those recorded before the report year, then the rest."""
    events = Sources(spark, source_dir).read("child_event")
    warehouse = Warehouse(spark)
    first_load_date = settings.report_days.first
    key_new_events(
        warehouse,
        events.filter(col("recordedon") < start_of_day(first_load_date)),
        first_load_date,
    )
    key_new_events(warehouse, events, settings.run_date)
    return warehouse.read(EVENT_KEYS)
