"""Skew-resistant row numbering, lag and lead over sorted data.

``Window.partitionBy(entity)`` sends all rows of an entity to one task, which becomes a straggler when a placeholder
entity accounts for a third of a log. This module instead range-partitions rows on the full sort order into evenly
sized *slices*. Each slice is processed independently, and a summary of the slice boundaries propagates results
between slices. There are at most as many slices as shuffle partitions, so the summaries do not grow with the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starloom.storage.scratch import checkpoint

SLICE_ID = "_slice"
ROW_POSITION = "_place"

SortOrder = Sequence[Column | str]


def sort_into_slices(
    df: DataFrame, order_by: SortOrder, *aggregates: Column
) -> tuple[DataFrame, pa.Table]:
    """Sort rows into slices. Return them with ``SLICE_ID`` and ``ROW_POSITION``, plus each slice's ``aggregates``.

    ``ROW_POSITION`` is a global, zero-based row number without gaps: each slice numbers its own rows, which are
    then offset by the total size of the preceding slices. Ties are distributed by source partition ID, so large
    groups of identical rows are also split.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
    # Checkpoint because Spark samples the range boundaries, so recomputation could produce different slices.
    sliced_df = checkpoint(
        sorted_df.withColumns(
            {
                SLICE_ID: spark_partition_id(),
                ROW_POSITION: monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sliced_df.groupBy(SLICE_ID).agg(
        F.min(ROW_POSITION).alias("first"), count("*").alias("size"), *aggregates
    )
    summary = slice_stats.toArrow().sort_by(SLICE_ID)

    slice_ids, first_ids, sizes = (
        summary[name].to_pylist() for name in (SLICE_ID, "first", "size")
    )
    offsets = {
        slice_id: start - first_id
        for slice_id, first_id, start in zip(
            slice_ids, first_ids, accumulate(sizes, initial=0)
        )
    }
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(slice_ids, default=0) + 1)
    )
    global_position = expr(f"{ROW_POSITION} + array({offsets_sql})[{SLICE_ID}]")
    return sliced_df.withColumn(ROW_POSITION, global_position), summary.drop_columns(
        "first"
    )


@dataclass(frozen=True)
class OrderedLog:
    """An event log ordered per entity, with skew-resistant ``row_number``, ``lag`` and ``lead``.

    Value expressions may reference the log's original columns and ``ROW_POSITION``, but not columns added here::

        OrderedLog.of(events, "childid", ["day", "id"]).numbered("rank").with_next("until", F.col("day")).rows
    """

    entity: str
    extended: DataFrame
    at_edges: DataFrame

    @classmethod
    def of(cls, df: DataFrame, entity_col: str, order_by: SortOrder) -> "OrderedLog":
        """Sort ``df`` by ``entity_col``, which must be non-null, and ``order_by``. Ties are ordered arbitrarily."""
        # Only the first and last entity of a slice can span multiple slices.
        boundary_entities = array(F.min(entity_col), F.max(entity_col)).alias("ends")
        sliced_df, summary = sort_into_slices(
            df, [entity_col, *order_by], boundary_entities
        )
        boundaries_df = df.sparkSession.createDataFrame(summary).select(
            SLICE_ID, explode("ends").alias(entity_col)
        )
        # Windows require a shuffle. Give each slice its own partition, since hashing could put several in one.
        max_slice_id = max(summary[SLICE_ID].to_pylist(), default=0)
        partitioned_df = (
            sliced_df.repartitionById(max_slice_id + 1, SLICE_ID)
            if max_slice_id
            else sliced_df
        )
        return cls(
            entity_col,
            partitioned_df,
            sliced_df.join(
                broadcast(boundaries_df), [entity_col, SLICE_ID], "left_semi"
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with ``ROW_POSITION`` and the columns added so far."""
        return self.extended.drop(SLICE_ID)

    def numbered(self, name: str) -> "OrderedLog":
        """Add a 1-based row number within each entity."""
        log = self._add(name, col(ROW_POSITION), F.min, F.min, least)
        return replace(
            log,
            extended=log.extended.withColumn(name, col(ROW_POSITION) - col(name) + 1),
        )

    def with_previous(self, name: str, value: Column) -> "OrderedLog":
        """Add the nearest non-null ``value`` among the entity's preceding rows."""
        return self._add(
            name, value, _nearest_non_null("lag"), _boundary_non_null(max_by), coalesce
        )

    def with_next(self, name: str, value: Column) -> "OrderedLog":
        """Add the nearest non-null ``value`` among the entity's following rows."""
        return self._add(
            name, value, _nearest_non_null("lead"), _boundary_non_null(min_by), coalesce
        )

    def _add(
        self,
        name: str,
        value: Column,
        window_fn: Callable,
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> "OrderedLog":
        """Apply ``window_fn`` within each slice and across the per-slice aggregates, then combine the results."""
        partition_cols = [self.entity, SLICE_ID]
        summaries = (
            self.at_edges.withColumn(name, value)
            .groupBy(partition_cols)
            .agg(agg_fn(name).alias(name))
        )
        across_slices = window_fn(name).over(
            Window.partitionBy(self.entity).orderBy(SLICE_ID)
        )
        within_slice = window_fn(name).over(
            Window.partitionBy(partition_cols).orderBy(ROW_POSITION)
        )
        joined_df = (
            self.extended.withColumn(name, value)
            .withColumn(name, within_slice)
            .join(
                broadcast(
                    summaries.select(*partition_cols, across_slices.alias("_carried"))
                ),
                partition_cols,
                "left",
            )
        )
        return replace(
            self,
            extended=joined_df.withColumn(name, combine_fn(name, "_carried")).drop(
                "_carried"
            ),
        )


def _nearest_non_null(offset_function: str) -> Callable[[str], Column]:
    return lambda name: expr(f"{offset_function}(`{name}`) IGNORE NULLS")


def _boundary_non_null(agg_fn: Callable) -> Callable[[str], Column]:
    return lambda name: agg_fn(name, when(isnotnull(name), col(ROW_POSITION)))
