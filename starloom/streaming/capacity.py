"""Streaming sliding-window aggregation of school capacity readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, to_date, try_divide, window
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType

from starloom.plans.loads.run import Run
from starloom.storage.table import Table, optional, required
from starloom.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_audited_stream,
    upsert_updates,
)

_WINDOW_KEY = ("schoolid", "window_start")

CAPACITY_WINDOWS = Table(
    "capacity_windows",
    (
        required("schoolid", LongType()),
        required("window_start", DateType()),
        required("readings", LongType()),
        required("missing_values", LongType()),
        optional("min_capacity", DecimalType(10, 4)),
        optional("max_capacity", DecimalType(10, 4)),
        optional("mean_capacity", DoubleType()),
    ),
    key=_WINDOW_KEY,
    upsert_on=_WINDOW_KEY,
)


def stream_capacity_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Aggregate each school's capacity readings over four-week sliding windows that start every Sunday."""
    run = Run.open(spark, source_dir, warehouse_dir)
    # Windows align to the Unix epoch, a Thursday, so offset them by three days to start on Sunday.
    sliding_window = window(
        "calculationdate", "28 days", slideDuration="7 days", startTime="3 days"
    )
    windowed_df = (
        run.sources.stream("school_statistic", options.max_files)
        .filter("schoolid IS NOT NULL AND calculationdate IS NOT NULL")
        .groupBy("schoolid", sliding_window)
        .agg(
            count("*").alias("readings"),
            count_if(isnull("ftecapacity")).alias("missing_values"),
            F.min("ftecapacity").alias("min_capacity"),
            F.max("ftecapacity").alias("max_capacity"),
            try_divide(F.sum("ftecapacity").cast("double"), count("ftecapacity")).alias(
                "mean_capacity"
            ),
        )
        .withColumn("window_start", to_date("window.start"))
    )
    run_audited_stream(
        run, CAPACITY_WINDOWS, windowed_df.drop("window"), upsert_updates, options
    )
    return run.warehouse.read(CAPACITY_WINDOWS)
