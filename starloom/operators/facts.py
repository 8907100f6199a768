"""Operators for daily snapshot facts (one row per entity and day) and transaction facts (one row per transaction)."""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from starloom.functions.dates import DayRange, date_key, month_index
from starloom.operators.constraints import find_duplicate_keys
from starloom.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    MONTH,
    clip,
    to_day_ranges,
    explode_days,
)
from starloom.operators.joins import salted_join
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import Scratch
from starloom.storage.table import REJECT_REASON

KEY_CLASH = "key_clash"

# Exploding spans into days multiplies the row count, so use more tasks than the session's shuffle partitions.
TASKS_PER_PARTITION = 2

# Flags for whether a monthly segment contains the first and the last day of its span.
_OPENS, _CLOSES = "_opens", "_closes"

# Zero-based index of a segment's month within the snapshot's date range.
_MONTH_INDEX = "_nth_month"


def build_daily_snapshot(
    spans: DataFrame,
    date_range: DayRange,
    key_cols: Sequence[str],
    day_col: str,
    as_date_key: bool = False,
    as_lists: bool = False,
    as_ranges: bool = False,
) -> DataFrame:
    """Expand spans to their days within ``date_range``, as dates or yyyymmdd keys, for a write partitioned by ``month``.

    Spans are split by month, repartitioned and sorted before they are exploded, so daily rows are never shuffled or
    sorted, and each task's output is ordered by ``key_cols``. This requires spans that do not overlap and that share
    at most their first or last day with a span matching on the key columns before ``day_col``. A batch writes the rows
    in that order; any other write partitioned by month does so under ``enable_concurrent_writers``.

    With ``as_lists``, consecutive days are returned as an array in ``day_col``. A batch configured to ``explode``
    that column writes the same rows at a fraction of the cost. ``as_ranges`` is cheaper still: it returns only the
    first and last of those days and leaves the expansion to the batch.
    """
    partitioned_df = _repartition_by_month(
        clip(spans, date_range),
        date_range,
        [name for name in key_cols if name != day_col],
    )
    segments = _clip_to_month(partitioned_df, date_range, as_date_key)
    if key_cols[-1] != day_col:
        segments = _split_boundary_days(segments)
    sorted_df = segments.drop(_OPENS, _CLOSES).sortWithinPartitions(
        *(FIRST_DAY if name == day_col else name for name in key_cols)
    )
    return (
        to_day_ranges(sorted_df, day_col)
        if as_ranges
        else explode_days(sorted_df, day_col, as_lists)
    )


def reject_grain_conflicts(
    transactions: DataFrame, row_id_col: str, grain: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Set ``reject_reason`` to ``key_clash`` on all valid transactions that have a duplicate grain key.

    The transactions are materialised once. Duplicates are detected from the grain columns alone, and the full rows
    are not shuffled as long as there are few duplicates. The result is only valid while ``scratch`` is open.
    """
    staged_df, _ = scratch.save(transactions)
    duplicate_keys, _ = scratch.save(
        find_duplicate_keys(staged_df.filter(isnull(REJECT_REASON)), grain)
    )
    reason = coalesce(REJECT_REASON, when(isnotnull("records"), KEY_CLASH))
    flagged_df = salted_join(
        staged_df, duplicate_keys, grain, "left", spread_by=row_id_col
    )
    return flagged_df.withColumn(REJECT_REASON, reason).drop("records")


def _repartition_by_month(
    spans: DataFrame, date_range: DayRange, grain: Sequence[str]
) -> DataFrame:
    """Replicate each span per month it covers and repartition by month, so that each task writes a single file."""
    num_months = len(date_range.months())
    tasks_per_month = ceil(
        TASKS_PER_PARTITION * get_shuffle_partitions(spans.sparkSession) / num_months
    )
    month_indexes = sequence(
        *(
            month_index(bound) - month_index(lit(date_range.first))
            for bound in (FIRST_DAY, LAST_DAY)
        )
    )
    partition_id = col(_MONTH_INDEX) * tasks_per_month + pmod(
        F.hash(*grain), tasks_per_month
    )
    return spans.withColumn(_MONTH_INDEX, explode(month_indexes)).repartitionById(
        num_months * tasks_per_month, partition_id
    )


def _clip_to_month(
    spans: DataFrame, date_range: DayRange, as_date_key: bool
) -> DataFrame:
    """Clip repartitioned spans to their ``month``. Month bounds are constants to avoid per-row calendar arithmetic."""
    month_starts = [lit(start) for start in date_range.months()]

    def select_for_month(values: Iterable[Column]) -> Column:
        return array(*values)[col(_MONTH_INDEX)]

    def encode_day(day: Column) -> Column:
        # Date keys are consecutive integers within a month.
        return (
            select_for_month(map(date_key, month_starts)) + datediff(day, start)
            if as_date_key
            else day
        )

    first = col(FIRST_DAY)
    last = col(LAST_DAY)
    start = select_for_month(month_starts)
    end = select_for_month(map(last_day, month_starts))
    bounds = {
        FIRST_DAY: encode_day(greatest(first, start)),
        LAST_DAY: encode_day(least(last, end)),
    }
    return spans.withColumns(
        {**bounds, _OPENS: first >= start, _CLOSES: last <= end, MONTH: start}
    ).drop(_MONTH_INDEX)


def _split_boundary_days(segments: DataFrame) -> DataFrame:
    """Split each span's first and last day out of their monthly segments into separate rows. Some parts may be empty."""
    first = col(FIRST_DAY)
    last = col(LAST_DAY)
    part = col("_part")
    inner_first = first + col(_OPENS).cast("int")
    inner_last = last - col(_CLOSES).cast("int")
    after_inner = greatest(inner_first, inner_last + 1)
    bounds = {
        FIRST_DAY: when(part == 0, first)
        .when(part == 1, inner_first)
        .otherwise(after_inner),
        LAST_DAY: when(part == 0, inner_first - 1)
        .when(part == 1, inner_last)
        .otherwise(last),
    }
    return (
        segments.withColumn("_part", explode(lit([0, 1, 2])))
        .withColumns(bounds)
        .drop("_part")
    )
