"""Insert-only dimensions: labels derived from source data, and manually maintained code lists."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from starloom.functions.text import fold
from starloom.operators.constraints import conform_to_schema, require_unique
from starloom.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from starloom.operators.ordering import SortOrder
from starloom.storage.scratch import Scratch
from starloom.storage.table import REJECT_REASON, SOURCE_ROWS


@dataclass(frozen=True)
class LookupMergeResult:
    """The keyed rows to append to a lookup dimension, the rejected source rows, and the count of each."""

    additions: DataFrame
    rejects: DataFrame
    inserted: int
    rejected: int


def merge_lookup_dimension(
    dimension: DataFrame,
    source_df: DataFrame,
    label_col: str,
    sk_col: str,
    scratch: Scratch,
    order_by: SortOrder | None = None,
    deduplicate: bool = True,
) -> LookupMergeResult:
    """Assign surrogate keys to labels missing from the dimension. The result is only valid while ``scratch`` is open.

    Labels are normalised with ``fold`` for comparison. Null never matches, so it is always treated as new. Rows
    with a ``reject_reason`` are returned as rejects. New keys continue from the largest existing key, ordered by
    ``order_by`` or else by label. With ``deduplicate``, the variants of a label are collapsed into one row with
    the minimum spelling and, if the column is present, the sum of ``source_rows``.
    """
    is_valid = col(REJECT_REASON).isNull()
    candidates = conform_to_schema(source_df, []).withColumn(
        "_label", when(is_valid, fold(label_col))
    )
    if deduplicate:
        rejected_label = when(~is_valid, col(label_col)).alias("_reject")
        counts = (
            [F.sum(SOURCE_ROWS).alias(SOURCE_ROWS)]
            if SOURCE_ROWS in source_df.columns
            else []
        )
        candidates = candidates.groupBy("_label", REJECT_REASON, rejected_label).agg(
            F.min(label_col).alias(label_col), *counts
        )
    unmatched_df = candidates.join(
        dimension.select(fold(label_col).alias("_label")), "_label", "left_anti"
    )
    staged_df, counts = scratch.save(
        unmatched_df.drop("_label", "_reject"), inserted=count_if(is_valid)
    )
    additions = assign_surrogate_keys(
        staged_df.filter(is_valid).drop(REJECT_REASON),
        sk_col,
        order_by or [fold(label_col)],
        after=get_max_surrogate_key(dimension, sk_col),
        row_count=counts["inserted"],
    )
    return LookupMergeResult(
        additions,
        staged_df.filter(~is_valid),
        counts["inserted"],
        counts["row_count"] - counts["inserted"],
    )


def build_code_dimension_rows(
    dimension: DataFrame, codes: Mapping[int, str], sk_col: str, label_col: str
) -> DataFrame:
    """Build the rows to append for a code list, keyed by code. Raise ``DuplicateKeyError`` if a code already exists."""
    entries = [
        struct(lit(code).cast("bigint").alias(sk_col), lit(name).alias(label_col))
        for code, name in codes.items()
    ]
    codes_df = dimension.sparkSession.sql("VALUES (0)").select(inline(array(*entries)))
    require_unique(dimension.select(sk_col).union(codes_df.select(sk_col)), [sk_col])
    return codes_df
