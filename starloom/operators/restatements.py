"""Restatable daily snapshots, stored as one bitmap of days per key and month.

Spans are packed arithmetically, so building, diffing and replacing all run at monthly grain. Bitmaps are
exploded into daily rows only on read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_add,
    dayofmonth,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from starloom.operators.intervals import FIRST_DAY, LAST_DAY, MONTH, split_by_month

DAYS = "days"
DAYS_BEFORE = "days_before"
DAYS_AFTER = "days_after"
CHANGE_TYPE = "change"
INSERT, DELETE = "insert", "delete"


def day_bitmask(day_of_month: Column) -> Column:
    """Return the bitmask for a day of the month."""
    return call_function("shiftleft", lit(1).cast("bigint"), day_of_month.cast("int"))


def pack_monthly_bitmaps(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate spans into one ``days`` bitmap per key and month."""
    span_mask = day_bitmask(dayofmonth(LAST_DAY) + 1) - day_bitmask(
        dayofmonth(FIRST_DAY)
    )
    return split_by_month(spans).groupBy(*key, MONTH).agg(bit_or(span_mask).alias(DAYS))


def diff_monthly_bitmaps(
    stored: DataFrame, recomputed: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return the months whose bitmaps differ, with their ``days_before`` and ``days_after``."""
    combined = stored.withColumnRenamed(DAYS, DAYS_BEFORE).unionByName(
        recomputed.withColumnRenamed(DAYS, DAYS_AFTER), allowMissingColumns=True
    )
    bitmap_aggs = (
        zeroifnull(bit_or(name)).alias(name) for name in (DAYS_BEFORE, DAYS_AFTER)
    )
    return (
        combined.groupBy(*grain)
        .agg(*bitmap_aggs)
        .filter(col(DAYS_BEFORE) != col(DAYS_AFTER))
    )


def unpack_days(
    monthly_df: DataFrame, bitmap: Column | str, date_col: str
) -> DataFrame:
    """Explode monthly bitmaps into one row for each day whose bit is set."""
    day_of_month = col("_day_of_month")
    candidates = monthly_df.withColumn(
        "_day_of_month", explode(sequence(lit(1), lit(31)))
    )
    return (
        candidates.filter(bit_get(bitmap, day_of_month) == 1)
        .withColumn(date_col, date_add(MONTH, day_of_month - 1))
        .drop(day_of_month)
    )


def explode_changed_days(diff_df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day that a restatement inserts or deletes, with the change type in ``change``."""
    before = col(DAYS_BEFORE)
    after = col(DAYS_AFTER)
    change_type = when(bit_get(after, dayofmonth(date_col)) == 1, INSERT).otherwise(
        DELETE
    )
    changed_days = unpack_days(
        diff_df.filter(before != after), before.bitwiseXOR(after), date_col
    )
    return changed_days.withColumn(CHANGE_TYPE, change_type).drop(
        DAYS_BEFORE, DAYS_AFTER
    )


def count_added_days(bitmap_col: str, over: str) -> Column:
    """Return an aggregate that counts the days set in ``bitmap_col`` but not in the baseline bitmap ``over``."""
    return zeroifnull(F.sum(bit_count(col(bitmap_col).bitwiseAND(bitwise_not(over)))))
