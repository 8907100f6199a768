"""Two ways to enforce a visit table's primary key: fail the load on duplicates, or upsert the latest review."""

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from starloom.operators.constraints import DuplicateKeyError, require_unique
from starloom.operators.picks import latest_per_key
from starloom.plans.staging.visits import get_completed_reviews, get_quality_visits
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import Table, required
from starloom.storage.warehouse import Warehouse

_VISIT_COLUMNS = (
    required("school_number", IntegerType()),
    required("form_id", LongType()),
    required("visit_date", DateType()),
    required("review_id", LongType()),
    required("score_value", DecimalType(10, 4)),
    required("pass_ind", BooleanType()),
    required("visit_time", TimestampNTZType()),
)
_LATEST_VISIT_KEY = ("school_number", "form_id", "visit_date")
_RECENCY_ORDER = ("visit_time", "review_id")

QUALITY_VISITS = Table(
    "quality_visits", _VISIT_COLUMNS, key=("school_number", "visit_date")
)
LATEST_VISITS = Table(
    "latest_visits", _VISIT_COLUMNS, key=_LATEST_VISIT_KEY, upsert_on=_LATEST_VISIT_KEY
)


def overwrite_with_key_check(
    warehouse: Warehouse, table: Table, df: DataFrame, as_of: date
) -> None:
    """Overwrite a table. A duplicate key fails the batch with ``DuplicateKeyError`` and leaves the table unchanged."""
    with warehouse.batch(table, as_of) as batch:
        staged, _ = batch.scratch.save(df)
        batch.phase = batch.table.phases[1]
        require_unique(staged, table.key)
        batch.refresh(staged)


def strict_load_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load three variants of the quality visits into a table with an enforced key and return each batch's audit row.

    The variants are: only visits with a unique school and date, all visits, and the visit with the highest
    review ID per school and date. ``rows_after`` is the table's row count after the batch.
    """
    warehouse = Warehouse(spark)
    visits = get_quality_visits(Sources(spark, source_dir).read("review"), settings)
    latest_visits = latest_per_key(
        visits, QUALITY_VISITS.key, ["review_id"], count_as="visits"
    )
    row_counts = []
    for batch_sk, batch_df in enumerate(
        (latest_visits.filter("visits = 1"), visits, latest_visits)
    ):
        with suppress(DuplicateKeyError):
            overwrite_with_key_check(
                warehouse, QUALITY_VISITS, batch_df, settings.run_date
            )
        stored = warehouse.read(QUALITY_VISITS)
        row_counts.append(
            stored.agg(lit(batch_sk).alias("batch_sk"), count("*").alias("rows_after"))
        )
    count_columns = ("row_insert_count", "row_update_count", "row_delete_count")
    audit_log = warehouse.audit.table().join(
        reduce(DataFrame.union, row_counts), "batch_sk"
    )
    return audit_log.select(
        "batch_sk", "status_code", *count_columns, "rows_after", "message"
    )


def merge_reviews(
    warehouse: Warehouse, batch_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Upsert a batch of reviews. An older review never overwrites a newer one, so batches may arrive out of order."""
    key = list(LATEST_VISITS.key)
    with warehouse.batch(LATEST_VISITS, settings.run_date) as batch:
        reviews = get_completed_reviews(batch_df, settings).filter(
            "school_number IS NOT NULL"
        )
        stored = warehouse.read(LATEST_VISITS).select(
            *key, struct(*_RECENCY_ORDER).alias("stored")
        )
        is_new = isnull("stored")
        incoming = latest_per_key(reviews, key, _RECENCY_ORDER).join(
            stored, key, "left"
        )
        upserts, counts = batch.scratch.save(
            incoming.filter(is_new | (struct(*_RECENCY_ORDER) > col("stored"))),
            inserted=count_if(is_new),
        )
        batch.upsert(LATEST_VISITS, upserts)
        batch.inserted, batch.updated = (
            counts["inserted"],
            counts["row_count"] - counts["inserted"],
        )


def site_visit_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all reviews in two arbitrary batches and return the latest review per school, form and date."""
    warehouse = Warehouse(spark)
    reviews = Sources(spark, source_dir).read("review")
    in_first_batch = F.hash("review_id") < 0
    for batch_df in (reviews.filter(in_first_batch), reviews.filter(~in_first_batch)):
        merge_reviews(warehouse, batch_df, settings)
    return warehouse.read(LATEST_VISITS).drop("visit_time")
