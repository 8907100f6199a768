"""Type 2 slowly changing dimensions (SCD2), maintained from full snapshots of a source table.

A merge has two steps. ``detect_scd2_changes`` compares the snapshot with the dimension in one shuffle and
returns the keys that need an action. That change set is usually small, so ``expire_versions`` and
``build_new_versions`` can apply it without shuffling the dimension a second time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count_if, lit, struct, when

from starloom.functions.dates import MIN_DATE, ONE_DAY
from starloom.functions.text import normalize_for_comparison
from starloom.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from starloom.operators.versions import (
    is_current_version,
    drop_unknown_member,
    add_lineage_columns,
)
from starloom.storage.scratch import Scratch
from starloom.storage.table import EXPIRATION_DATE, REJECT_REASON, UNKNOWN_KEY, Lineage

ACTION = "action"
NEW = "new"
CHANGED = "changed"
MISSING = "missing"
RETURNED = "returned"
REJECTED = "rejected"


@dataclass(frozen=True)
class Scd2:
    """The keys, tracked columns and versioning rules of an SCD2 dimension.

    The defaults match the legacy rules used to write the warehouse's existing history. Each flag fixes one
    of their known limitations.

    Attributes:
        sk: The surrogate key, one per version.
        key: The natural key.
        tracked: The columns whose changes create a new version. Text is normalized before comparison.
        null_safe: Detect changes to or from null. By default they are only picked up along with another change.
        current_only: Expire only the current version of a missing key. By default every run in which a key is
            missing resets the expiration date of all its versions, which makes them overlap.
        reopen: Create a new version for a key that reappears. By default it stays expired.
    """

    sk: str
    key: str
    tracked: Sequence[str]
    null_safe: bool = False
    current_only: bool = False
    reopen: bool = False

    def corrected(self) -> "Scd2":
        """Return a copy with ``null_safe``, ``current_only`` and ``reopen`` enabled."""
        return replace(self, null_safe=True, current_only=True, reopen=True)

    def differences(
        self, new_struct: str, old_struct: str, dtypes: Mapping[str, str]
    ) -> dict[str, Column]:
        """Map each tracked column to a condition that detects a change between the two structs."""

        def has_changed(name: str) -> Column:
            new_value, old_value = (
                normalize_for_comparison(col(f"{side}.{name}"), dtypes[name])
                for side in (new_struct, old_struct)
            )
            return (
                ~new_value.eqNullSafe(old_value)
                if self.null_safe
                else new_value != old_value
            )

        return {name: has_changed(name) for name in self.tracked}


@dataclass(frozen=True)
class Scd2Result:
    """The merged dimension, the rejected snapshot rows, and the audit counts.

    ``inserted`` counts new and reopened keys, ``updated`` counts changed keys, and ``deleted`` counts the
    versions that were expired because their key is missing from the snapshot.
    """

    dimension: DataFrame
    rejects: DataFrame
    inserted: int
    updated: int
    deleted: int
    rejected: int


def scd2_merge(
    dimension: DataFrame,
    snapshot: DataFrame,
    spec: Scd2,
    lineage: Lineage,
    scratch: Scratch,
) -> Scd2Result:
    """Merge one snapshot into a dimension. The result is only readable while ``scratch`` is open."""
    action = col(ACTION)
    changes, counts = scratch.save(
        detect_scd2_changes(dimension, snapshot, spec),
        inserted=count_if(action.isin(NEW, RETURNED)),
        updated=count_if(action == CHANGED),
        deleted=F.sum(when(action == MISSING, col("versions_to_end"))),
        rejected=count_if(action == REJECTED),
    )
    new_versions = assign_surrogate_keys(
        build_new_versions(changes, spec, lineage),
        spec.sk,
        [spec.key],
        after=get_max_surrogate_key(dimension, spec.sk),
        row_count=counts["inserted"] + counts["updated"],
    )
    return Scd2Result(
        dimension=expire_versions(dimension, changes, spec, lineage).unionByName(
            new_versions
        ),
        rejects=changes.filter(action == REJECTED).select(
            spec.key, *spec.tracked, REJECT_REASON
        ),
        inserted=counts["inserted"],
        updated=counts["updated"],
        deleted=counts["deleted"] or 0,
        rejected=counts["rejected"],
    )


def detect_scd2_changes(
    dimension: DataFrame, snapshot: DataFrame, spec: Scd2
) -> DataFrame:
    """Return one row per new, changed, missing, returned or rejected key, with the snapshot's values.

    Snapshot rows are deduplicated. A key is rejected, and left unchanged in the dimension, if it has a
    ``reject_reason`` or conflicting rows. The unknown member is excluded.
    """
    tracked_values = struct(*spec.tracked)
    reject_reason = (
        col(REJECT_REASON) if REJECT_REASON in snapshot.columns else lit(None)
    )
    source_df = snapshot.select(
        spec.key,
        tracked_values.alias("_offered"),
        reject_reason.cast("string").alias(REJECT_REASON),
    )
    target_df = drop_unknown_member(dimension, spec.sk).select(
        spec.key,
        when(is_current_version(), tracked_values).alias("_open"),
        (is_current_version().cast("int") if spec.current_only else lit(1)).alias(
            "versions_to_end"
        ),
    )
    conflict_reason = when(
        F.min("_offered") != F.max("_offered"), f"{spec.key}: conflicting rows"
    )
    versions_to_expire = col("versions_to_end")
    action = (
        when(col(REJECT_REASON).isNotNull(), REJECTED)
        .when(col("_offered").isNull(), when(versions_to_expire > 0, MISSING))
        .when(versions_to_expire.isNull(), NEW)
        .when(col("_open").isNull(), RETURNED if spec.reopen else None)
        .when(
            reduce(
                or_,
                spec.differences("_offered", "_open", dict(snapshot.dtypes)).values(),
            ),
            CHANGED,
        )
    )
    return (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(spec.key)
        .agg(
            F.min("_offered").alias("_offered"),
            coalesce(F.min(REJECT_REASON), conflict_reason).alias(REJECT_REASON),
            any_value("_open", True).alias("_open"),
            F.sum("versions_to_end").alias("versions_to_end"),
        )
        .select(
            spec.key,
            "_offered.*",
            REJECT_REASON,
            "versions_to_end",
            action.alias(ACTION),
        )
        .filter(col(ACTION).isNotNull())
    )


def expire_versions(
    dimension: DataFrame, changes: DataFrame, spec: Scd2, lineage: Lineage
) -> DataFrame:
    """Return the dimension with the versions of changed and missing keys expired on the day before the batch."""
    action = col(ACTION)
    keys_to_expire = changes.filter(action.isin(CHANGED, MISSING)).select(
        spec.key, ACTION
    )
    is_eligible = (
        is_current_version()
        if spec.current_only
        else is_current_version() | (action == MISSING)
    )
    should_expire = action.isNotNull() & is_eligible & (col(spec.sk) != UNKNOWN_KEY)
    updates = {
        EXPIRATION_DATE: when(should_expire, lineage.as_of - ONE_DAY).otherwise(
            col(EXPIRATION_DATE)
        ),
        "update_batch_sk": when(should_expire, lineage.batch_sk).otherwise(
            col("update_batch_sk")
        ),
    }
    return (
        dimension.join(keys_to_expire, spec.key, "left")
        .withColumns(updates)
        .select(dimension.columns)
    )


def build_new_versions(changes: DataFrame, spec: Scd2, lineage: Lineage) -> DataFrame:
    """Build the versions to insert, without surrogate keys. A key's first version is effective from ``MIN_DATE``."""
    action = col(ACTION)
    effective_date = when(action == NEW, MIN_DATE).otherwise(lineage.as_of)
    inserts = changes.filter(action.isin(NEW, CHANGED, RETURNED)).select(
        spec.key, *spec.tracked, ACTION
    )
    return add_lineage_columns(inserts, lineage, effective_date).drop(ACTION)
