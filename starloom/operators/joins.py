"""Skew-resistant joins for data where a few hot keys account for much of the large side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from starloom.session import can_broadcast, get_shuffle_partitions

# Minimum fraction of rows for a key to be salted, so at most 1 / HOT_KEY_THRESHOLD keys qualify.
HOT_KEY_THRESHOLD = 0.005

# Salts are hash-partitioned, so an even distribution needs many more salts than partitions.
SALTS_PER_PARTITION = 4
MIN_SALTS = 512

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)`` for an inner, left, semi or anti join, salting hot keys.

    A lookup within the session's broadcast threshold is broadcast. Otherwise rows with a hot key are distributed
    across all partitions by a hash of their content, and only the lookup rows for hot keys are replicated.
    Keys below ``HOT_KEY_THRESHOLD`` are left to Spark's adaptive skew join handling.

    Args:
        spread_by: Row ID column to derive the salt from. If omitted, all columns are hashed, preventing column pruning.
        profile: DataFrame to scan for hot keys, if one with the same keys is cheaper to read than ``df``.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)

    hot_key_salts = max(
        MIN_SALTS, SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    num_salts = when(
        _is_hot_key(df if profile is None else profile, on), hot_key_salts
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT, pmod(F.hash(*([spread_by] if spread_by else df.columns)), num_salts)
    )
    # Hashes depend on the data type, so cast the lookup keys to make both sides agree on which keys are hot.
    key_types = dict(df.dtypes)
    cast_lookup_df = lookup_df.withColumns(
        {name: col(name).try_cast(key_types[name]) for name in on}
    )
    replicated_df = cast_lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows and could trigger a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT], how).drop(_SALT)


def _is_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a condition matching keys that reach ``HOT_KEY_THRESHOLD``, found in one pass with a fixed-size sketch."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    max_hot_keys = int(1 / HOT_KEY_THRESHOLD)
    top_keys, total_rows = df.selectExpr(
        f"approx_top_k({key_hash}, {max_hot_keys}, {5 * max_hot_keys})", "count(*)"
    ).first()
    hot_hashes = [
        f"{value}L"
        for value, count in top_keys
        if count >= max(HOT_KEY_THRESHOLD * total_rows, MIN_SALTS)
    ]
    return (
        expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else lit(False)
    )


def as_of_join(
    df: DataFrame,
    snapshots: DataFrame,
    on: str,
    day_col: str,
    snapshot_date_col: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's snapshot as of ``day_col`` (``then``) and its latest snapshot (``newest``).

    Both are structs of the snapshot's columns. The first snapshot also applies to all earlier days. Rows without
    a snapshot are kept with nulls, and ``then`` is null when the day is null. ``snapshots`` must have one row
    per key and ``snapshot_date_col``, so a key's history is bounded by the number of snapshot dates.
    """
    snapshot = struct(
        snapshot_date_col,
        *(name for name in snapshots.columns if name not in (on, snapshot_date_col)),
    )
    histories = snapshots.groupBy(on).agg(
        sort_array(collect_list(snapshot)).alias("_history")
    )
    as_of_index = size(
        F.filter("_history", lambda entry: entry[snapshot_date_col] <= col(day_col))
    )
    as_of_snapshot = when(
        col(day_col).isNotNull(), element_at("_history", greatest(as_of_index, lit(1)))
    )
    joined_df = salted_join(df, histories, [on], "left", profile=profile)
    return joined_df.withColumns(
        {"then": as_of_snapshot, "newest": element_at("_history", -1)}
    ).drop("_history")


def add_range_sums(
    df: DataFrame,
    facts: DataFrame,
    on: str,
    day_col: str,
    sum_specs: Mapping[str, tuple[str, int, int]],
) -> DataFrame:
    """Add sums over the facts with the same key within a date range around each row's day, or 0 if there are none.

    ``sum_specs`` maps each output column to a measure of ``facts`` and the inclusive start and end offsets, in days
    from the row's day. To avoid the row explosion of a range join, both sides are aggregated to one row per key
    and day and summed with a sliding window.
    """
    measures = sorted({measure for measure, _, _ in sum_specs.values()})
    requested_days = df.select(on, day_col, lit(True).alias("_asked"))
    daily_df = (
        facts.unionByName(requested_days, allowMissingColumns=True)
        .groupBy(on, day_col)
        .agg(
            bool_or("_asked").alias("_asked"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )
    window = Window.partitionBy(on).orderBy("_day_number")
    totals = {
        name: zeroifnull(
            F.sum(measure).over(window.rangeBetween(start_offset, end_offset))
        )
        for name, (measure, start_offset, end_offset) in sum_specs.items()
    }
    sums_df = (
        daily_df.withColumn("_day_number", unix_date(day_col))
        .withColumns(totals)
        .filter("_asked")
    )
    return salted_join(
        df, sums_df.select(on, day_col, *sum_specs), [on, day_col]
    ).select(*df.columns, *sum_specs)


def followed_within(
    earlier: DataFrame,
    later: DataFrame,
    on: str,
    earlier_time: str,
    later_time: str,
    days: int,
) -> DataFrame:
    """Join each ``earlier`` row to the ``later`` rows with the same key that follow it within ``days`` * 24 hours.

    Timestamps are bucketed by that duration, and each earlier row is joined to its own bucket and the next. The
    cost therefore scales with the output size, and a hot key's history is distributed across many tasks.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(to_date(time_col)) / days)

    bucketed_earlier = earlier.withColumn(
        "_bucket",
        explode(array(time_bucket(earlier_time), time_bucket(earlier_time) + 1)),
    )
    candidates = salted_join(
        later.withColumn("_bucket", time_bucket(later_time)),
        bucketed_earlier,
        [on, "_bucket"],
    ).drop("_bucket")
    earlier_ts = col(earlier_time)
    later_ts = col(later_time)
    return candidates.filter(
        (later_ts > earlier_ts) & (later_ts <= earlier_ts + make_dt_interval(lit(days)))
    )
