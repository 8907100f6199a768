"""Deduplicate to one row per key. Uses aggregates, so hot keys are reduced map-side instead of in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on input order. ``count_as`` names an
    optional column holding the number of input rows for the key.
    """
    return _select_per_key(df, key, order_by, F.max, count_as)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key, nulls first. See ``latest_per_key``."""
    return _select_per_key(df, key, order_by, F.min, count_as)


def _select_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    aggregated = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_picked"), *count_aggs
    )
    return aggregated.select(*key, "_picked.*", *([count_as] if count_as else []))
