"""Build SCD Type 2 validity periods from multiple snapshots in one pass, and backfill late snapshots.

Values are normalized before a null-safe comparison. A key has at most one period per snapshot, so the
size of each window partition is bounded by the number of snapshot dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_add,
    date_sub,
    get,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from starloom.functions.dates import MAX_DATE, ONE_DAY, DayRange
from starloom.functions.text import normalize_for_comparison

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def next_snapshot_date(
    snapshot_date_col: str, snapshot_dates: Sequence[date]
) -> Column:
    """Return the date after ``snapshot_date_col`` in the ascending ``snapshot_dates``, or null for the last one."""
    dates_array = lit(list(snapshot_dates)).cast("array<date>")
    return get(
        dates_array, array_position(dates_array, col(snapshot_date_col)).cast("int")
    )


def build_history_from_snapshots(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    snapshot_date_col: str,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Build one version per run of consecutive ``snapshot_dates`` in which a key is present and unchanged."""
    valid_to = coalesce(
        date_sub(next_snapshot_date(snapshot_date_col, snapshot_dates), 1),
        lit(MAX_DATE),
    )
    periods = snapshots.filter(
        col(snapshot_date_col).isin(list(snapshot_dates))
    ).select(
        key,
        *tracked,
        col(snapshot_date_col).alias(VALID_FROM),
        valid_to.alias(VALID_TO),
    )
    return _merge_adjacent_versions(periods.distinct(), key, tracked)


def backfill_snapshot(
    history: DataFrame,
    late: DataFrame,
    days: DayRange,
    following: DataFrame,
    key: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Backfill a late-arriving snapshot into a history, as if it had been loaded in order.

    ``late`` covers ``days``, which end the day before the ``following`` snapshot. That range is removed from
    the existing versions and filled from ``late``, then adjacent versions with equal values are merged. A
    version split by the backfill resumes with the values from ``following``.

    An existing version's other columns, such as its surrogate key, stay with the version that contains its
    original start date; ``redated`` flags whether that version's range changed. They are null for new versions.
    """
    valid_from = col(VALID_FROM)
    valid_to = col(VALID_TO)
    overlaps_backfill = (valid_from < days.first) & (valid_to >= days.first)
    truncated = history.withColumns(
        {
            VALID_TO: when(overlaps_backfill, days.first - ONE_DAY).otherwise(valid_to),
            "_old_start": valid_from,
            "_old_end": valid_to,
        }
    )
    resumed = (
        history.filter(overlaps_backfill & (valid_to > days.last))
        .select(key, lit(days.last + ONE_DAY).alias(VALID_FROM), VALID_TO)
        .join(following.select(key, *tracked).dropDuplicates([key]), key)
    )
    backfilled = late.select(
        key, *tracked, lit(days.first).alias(VALID_FROM), lit(days.last).alias(VALID_TO)
    )
    periods = truncated.unionByName(
        resumed.unionByName(backfilled.distinct()), allowMissingColumns=True
    )
    passthrough_aggs = [
        F.min(name).alias(name)
        for name in history.columns
        if name not in (key, *tracked, VALID_FROM, VALID_TO)
    ]
    range_changed = (F.min("_old_start") != F.min(valid_from)) | (
        F.min("_old_end") != F.max(valid_to)
    )
    return _merge_adjacent_versions(
        periods, key, tracked, *passthrough_aggs, range_changed.alias("redated")
    )


def _merge_adjacent_versions(
    periods: DataFrame, key: str, tracked: Sequence[str], *aggregates: Column
) -> DataFrame:
    dtypes = dict(periods.dtypes)
    normalized_values = struct(
        *(
            normalize_for_comparison(col(name), dtypes[name]).alias(name)
            for name in tracked
        )
    )
    window = Window.partitionBy(key).orderBy(VALID_FROM)
    is_adjacent = date_add(lag(VALID_TO).over(window), 1) == col(VALID_FROM)
    is_same_version = is_adjacent & lag(normalized_values).over(window).eqNullSafe(
        normalized_values
    )
    return (
        periods.withColumn("_opens", when(is_same_version, 0).otherwise(1))
        .withColumn("_version", F.sum("_opens").over(window))
        .groupBy(key, "_version")
        .agg(
            *(min_by(name, VALID_FROM).alias(name) for name in tracked),
            F.min(VALID_FROM).alias(VALID_FROM),
            F.max(VALID_TO).alias(VALID_TO),
            *aggregates,
        )
        .drop("_version")
    )
