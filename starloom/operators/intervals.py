"""Convert event logs to status intervals, and intervals to daily rows.

A *span* is a row with an inclusive ``first_day`` and ``last_day``. A year of spans is about a hundred times
smaller than the equivalent daily rows, so overlap removal, key resolution and headcounts operate on spans.
Spans are exploded into days last, if at all, and daily rows are never shuffled.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from starloom.functions.dates import DayRange, ceil_to_day, month_index
from starloom.operators.ordering import OrderedLog, SortOrder

STATUS = "status"
FIRST_DAY, LAST_DAY = "first_day", "last_day"
MONTH = "month"


@dataclass(frozen=True)
class Lifecycle:
    """Rules for when an entity's last event ends. Earlier events end at the next event, regardless of status.

    A last event with a ``terminal`` status ends when it starts, and one with an ``ongoing`` status lasts
    until the run date. A last event with any other status has a null end and covers no days.
    """

    terminal: Collection[str]
    ongoing: Collection[str]

    def end_of_last(self, start: Column, as_of: date) -> Column:
        """Return the end of an entity's last event, given its ``start``."""
        status = col(STATUS)
        return when(status.isin(*self.terminal), start).when(
            status.isin(*self.ongoing), as_of
        )


def build_status_intervals(
    log: OrderedLog, start_col: str, end_col: str, lifecycle: Lifecycle, as_of: date
) -> DataFrame:
    """Add ``end_col`` to every event, and an ``is_last`` flag that marks each entity's last event."""
    next_start = col(end_col)
    return log.with_next(end_col, col(start_col)).rows.withColumns(
        {
            end_col: coalesce(next_start, lifecycle.end_of_last(col(start_col), as_of)),
            "is_last": next_start.isNull(),
        }
    )


def build_status_spans(
    events: DataFrame,
    entity_col: str,
    time_col: str,
    tie_break: SortOrder,
    lifecycle: Lifecycle,
    as_of: date,
    event_id_col: str | None = None,
    end_inclusive: bool = True,
) -> DataFrame:
    """Build status spans per entity. An event covers each day whose start (midnight) falls within its interval.

    Events are first aggregated by entity, day and attributes (all other columns, including ``status``),
    since only the latest event of such a group can extend past its day. The rows left per entity are bounded by
    the number of days and attribute values, regardless of event count, so the window that follows is safe from skew.

    Args:
        tie_break: Sort order for events with the same timestamp, in terms of ``event_id_col`` and the attributes.
        event_id_col: Column that identifies duplicates of an event. If omitted, every row is a distinct event.
        end_inclusive: Whether an event also covers the midnight at which the next event starts.
    """
    attributes = [
        name
        for name in events.columns
        if name not in (entity_col, time_col, event_id_col)
    ]
    event_time = col(time_col)
    has_multiple_events = (
        F.min(event_id_col) != F.max(event_id_col) if event_id_col else count("*") > 1
    )
    daily_events = events.groupBy(
        entity_col,
        *attributes,
        ceil_to_day(event_time).alias(FIRST_DAY),
        event_time.cast("date").alias("_day"),
    ).agg(
        *(F.max(name).alias(name) for name in (time_col, event_id_col) if name),
        has_multiple_events.alias("_several"),
    )

    day = col("_day")
    window = Window.partitionBy(entity_col).orderBy(time_col, *tie_break)
    end_from_next = (
        lead(day).over(window)
        if end_inclusive
        else date_sub(lead(FIRST_DAY).over(window), 1)
    )
    last_day = coalesce(end_from_next, lifecycle.end_of_last(day, as_of))
    if end_inclusive:
        # The earlier events of a group have a successor, so they cover their day even if the latest does not.
        last_day = greatest(last_day, when(col("_several"), day))
    return _drop_empty_spans(
        daily_events.select(
            entity_col, *attributes, FIRST_DAY, last_day.alias(LAST_DAY)
        )
    )


def clip(spans: DataFrame, date_range: DayRange) -> DataFrame:
    """Clip spans to ``date_range``, dropping those that are out of range, reversed or have a null end."""
    in_range_df = _drop_empty_spans(spans).filter(
        (col(FIRST_DAY) <= date_range.last) & (col(LAST_DAY) >= date_range.first)
    )
    return in_range_df.withColumns(
        {
            FIRST_DAY: greatest(FIRST_DAY, lit(date_range.first)),
            LAST_DAY: least(LAST_DAY, lit(date_range.last)),
        }
    )


def remove_overlaps(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Trim spans so that each key covers the same days as before, but every day only once."""
    first_uncovered_day = date_add(_max_preceding_end(key_cols, FIRST_DAY, LAST_DAY), 1)
    return _drop_empty_spans(
        spans.withColumn(FIRST_DAY, greatest(FIRST_DAY, first_uncovered_day))
    )


def intersect_spans(
    spans: DataFrame, other_spans: DataFrame, join_key: str
) -> DataFrame:
    """Intersect ``spans`` with the ``other_spans`` that have the same key, keeping the columns of both."""
    joined_df = spans.join(
        other_spans.withColumnsRenamed({FIRST_DAY: "_from", LAST_DAY: "_until"}),
        join_key,
    )
    intersections = joined_df.withColumns(
        {FIRST_DAY: greatest(FIRST_DAY, "_from"), LAST_DAY: least(LAST_DAY, "_until")}
    )
    return _drop_empty_spans(intersections).drop("_from", "_until")


def merge_intervals(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_step: Column,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals into runs (gaps and islands), numbered from 1 in ``run``.

    An interval extends a run if it starts at most ``max_step`` after the run's current end.
    """
    continues_run = (
        col(start_col) <= _max_preceding_end(key_cols, start_col, end_col) + max_step
    )
    flagged_df = intervals.withColumn("_opens", when(continues_run, 0).otherwise(1))
    numbered_df = flagged_df.withColumn(
        "run",
        F.sum("_opens").over(Window.partitionBy(*key_cols).orderBy(start_col, end_col)),
    )
    return numbered_df.groupBy(*key_cols, "run").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggregates
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries, adding the first day of each segment's month as ``month``."""
    first_month = trunc(FIRST_DAY, "month")
    max_month_offset = month_index(LAST_DAY) - month_index(FIRST_DAY)
    segments = _drop_empty_spans(spans).withColumn(
        MONTH, explode(sequence(lit(0), max_month_offset))
    )
    return segments.withColumn(MONTH, add_months(first_month, col(MONTH))).withColumns(
        {
            FIRST_DAY: greatest(FIRST_DAY, MONTH),
            LAST_DAY: least(LAST_DAY, F.last_day(MONTH)),
        }
    )


def explode_days(spans: DataFrame, day_col: str, as_lists: bool = False) -> DataFrame:
    """Return one row per span and day, or with ``as_lists`` one row per span with an array of its days."""
    days = sequence(FIRST_DAY, LAST_DAY)
    return (
        _drop_empty_spans(spans)
        .withColumn(day_col, days if as_lists else explode(days))
        .drop(FIRST_DAY, LAST_DAY)
    )


def to_day_ranges(spans: DataFrame, day_col: str) -> DataFrame:
    """Return one row per non-empty span, with its first and last day as a struct in ``day_col``."""
    return (
        _drop_empty_spans(spans)
        .withColumn(day_col, struct(FIRST_DAY, LAST_DAY))
        .drop(FIRST_DAY, LAST_DAY)
    )


def count_spans_by_day(
    spans: DataFrame,
    group_cols: Sequence[str],
    day_col: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the active spans that meet each condition, for every group and day with at least one active span.

    Each span emits +1 on its first day and -1 on the day after its last. These deltas are summed per group and
    day before any shuffle, so the cost scales with the number of spans rather than the days they cover.
    """
    conditions = {"_covering": lit(True), **count_conditions}
    deltas = array(
        struct(col(FIRST_DAY).alias("_on"), lit(1).alias("_step")),
        struct(date_add(LAST_DAY, 1).alias("_on"), lit(-1).alias("_step")),
    )
    net_deltas = (
        spans.select("*", inline(deltas))
        .groupBy(*group_cols, col("_on").alias(FIRST_DAY))
        .agg(
            *(
                F.sum(when(condition, col("_step")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(FIRST_DAY)
    running_totals = net_deltas.withColumns(
        {LAST_DAY: date_sub(lead(FIRST_DAY).over(window), 1)}
        | {name: F.sum(name).over(window) for name in conditions}
    )
    return explode_days(running_totals.filter("_covering > 0"), day_col).select(
        *group_cols, day_col, *count_conditions
    )


def find_first_outcomes(
    events: DataFrame,
    entity_col: str,
    day_col: str,
    start_status: str,
    outcomes: Sequence[str],
) -> DataFrame:
    """Return each entity's first day with ``start_status``, and the first day on or after it with each outcome.

    Output columns are named after the statuses. Entities that never had the start status are omitted.
    """
    status, day = col(STATUS), col(day_col)
    status_days = (
        events.filter(status.isin(start_status, *outcomes))
        .select(entity_col, STATUS, day_col)
        .distinct()
    )
    with_start_df = status_days.withColumn(
        start_status,
        F.min(when(status == start_status, day)).over(Window.partitionBy(entity_col)),
    )
    return (
        with_start_df.filter(day >= col(start_status))
        .groupBy(entity_col, start_status)
        .agg(
            *(
                F.min(when(status == outcome, day)).alias(outcome)
                for outcome in outcomes
            )
        )
    )


def _max_preceding_end(key_cols: Sequence[str], start_col: str, end_col: str) -> Column:
    """Return the latest end among the preceding intervals with the same key."""
    return F.max(end_col).over(
        Window.partitionBy(*key_cols)
        .orderBy(start_col, end_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _drop_empty_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(f"{FIRST_DAY} <= {LAST_DAY}")
