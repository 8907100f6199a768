"""Percentiles, ranks and frequent values, computed from value counts to avoid sorting the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from starloom.operators.joins import salted_join

WEIGHT = "weight"


def build_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Sum ``weight`` (the row count by default) per group and value, as input for ``percentile`` and ``median``.

    Intended for values with a bounded range, such as a number of days: each group is reduced to that many
    rows before the shuffle, and percentiles are exact. Null values are kept but not ranked.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        (count("*") if weight is None else F.sum(weight)).alias(WEIGHT)
    )
    non_null_weight = when(col(value_col).isNotNull(), col(WEIGHT))
    group_window = Window.partitionBy(*group_cols)
    return value_counts.withColumns(
        {
            "_up_to": F.sum(non_null_weight).over(group_window.orderBy(value_col)),
            "_known": F.sum(non_null_weight).over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``build_histogram`` output to the smallest value whose cumulative share is at least ``percent``."""
    return F.min(when(col("_up_to") * 100 >= col("_known") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate ``build_histogram`` output to the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("_up_to") * 2 > col("_known"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``count_col``, like SQL ``RANK``. Groups and counts must be non-null.

    Only the distinct counts of a group are sorted. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, so the window stays small even if one group contains most rows.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(*group_cols, count_col)
        .agg(count("*").alias(WEIGHT))
        .select(
            *group_cols,
            count_col,
            (coalesce(F.sum(WEIGHT).over(preceding_window), lit(0)) + 1).alias(rank_col)
        )
    )
    return salted_join(df, ranks, [*group_cols, count_col]).select(
        *df.columns, rank_col
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values found in at least ``min_share`` of the non-null rows, with ``value_rows`` and ``total_rows``.

    The first pass finds candidates using ``2 / min_share`` counters, which guarantees no false negatives. The
    second pass computes exact counts for those candidates only. Neither pass shuffles the input values.
    """
    values = df.select(column).dropna()
    sketch = values.stat.freqItems([column], min_share / 2)
    candidates = sketch.select(explode(sketch.columns[0]).alias("value"))
    counts = (
        values.join(broadcast(candidates), col(column) == col("value"), "left")
        .groupBy("value")
        .agg(count("*").alias("value_rows"))
    )
    return (
        counts.agg(
            collect_list(struct("value", "value_rows")).alias("counts"),
            F.sum("value_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            col("value").isNotNull()
            & (col("value_rows") / col("total_rows") >= min_share)
        )
    )
