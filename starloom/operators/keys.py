"""Assign surrogate keys and resolve them from natural keys."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, to_date

from starloom.functions.text import fold, parse_integer
from starloom.operators.joins import salted_join
from starloom.operators.ordering import (
    ROW_POSITION,
    SLICE_ID,
    SortOrder,
    sort_into_slices,
)
from starloom.operators.versions import VersionScope, select_versions
from starloom.storage.table import UNKNOWN_KEY

# Up to this many rows, a single-partition sort is cheaper than range partitioning.
SINGLE_SORT_ROWS = 20_000

MatchMode = Literal["exact", "integer", "label", "day"]


def get_max_surrogate_key(df: DataFrame, sk_col: str) -> int:
    """Return the largest surrogate key, or -1 for an empty table so that keys start at 0."""
    (max_key,) = df.agg(F.max(sk_col)).first()
    return UNKNOWN_KEY if max_key is None else max_key


def assign_surrogate_keys(
    df: DataFrame,
    sk_col: str,
    order_by: SortOrder,
    after: int = UNKNOWN_KEY,
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order_by`` order, starting at ``after + 1``.

    The result matches a global ``row_number``, but each range partition is numbered by a separate task.
    Pass ``row_count`` if it is already known, so that small batches can skip range partitioning.
    """
    if row_count is not None and row_count <= SINGLE_SORT_ROWS:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(sk_col, monotonically_increasing_id() + (after + 1))

    sliced_df, _ = sort_into_slices(df, order_by)
    return sliced_df.withColumn(sk_col, col(ROW_POSITION) + (after + 1)).drop(
        SLICE_ID, ROW_POSITION
    )


def resolve_surrogate_keys(
    df: DataFrame,
    dimension: DataFrame,
    on: tuple[str, str],
    sk_col: str,
    match: MatchMode = "exact",
    versions: VersionScope = "all",
    keep_unmatched: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Add the surrogate key ``sk_col`` of every dimension row whose natural key matches.

    Args:
        on: The natural key columns in ``df`` and ``dimension``, respectively. Null keys never match.
        match: Compare exactly, as integers (``'007'`` is 7), as labels (see ``fold``) or by day.
        versions: With ``"all"``, a row is repeated for each matching version, regardless of its validity period.
        keep_unmatched: Keep unmatched rows with a null surrogate key instead of dropping them.
        skewed: Whether the input may have hot keys. Disable for rows that are already aggregated and partitioned
            by the join key, so that the join reuses their partitioning.
    """
    candidates = select_versions(dimension, versions)
    key_lookup = candidates.select(
        _normalize_join_key(candidates, on[1], match).alias("_match"), sk_col
    )
    keyed_df = df.withColumn("_match", _normalize_join_key(df, on[0], match))
    how = "left" if keep_unmatched else "inner"
    joined_df = (
        salted_join(keyed_df, key_lookup, ["_match"], how)
        if skewed
        else keyed_df.join(key_lookup, "_match", how)
    )
    return joined_df.drop("_match")


def _normalize_join_key(df: DataFrame, name: str, match: MatchMode) -> Column:
    if match == "integer":
        return parse_integer(name) if dict(df.dtypes)[name] == "string" else col(name)
    return {"exact": col, "label": fold, "day": to_date}[match](name)
