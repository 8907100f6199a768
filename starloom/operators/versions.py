"""Helpers for the lineage and validity columns of dimension rows."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.dates import MIN_DATE, MAX_DATE
from starloom.storage.table import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    UNKNOWN_KEY,
    Lineage,
    Table,
)

VersionScope = Literal["all", "current"]


def is_current_version() -> Column:
    """Return a condition that is true for versions that have not been expired."""
    return col(EXPIRATION_DATE) == MAX_DATE


def get_current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current versions of a dimension, including the unknown member."""
    return dimension.filter(is_current_version())


def select_versions(dimension: DataFrame, scope: VersionScope) -> DataFrame:
    """Return all versions of a dimension or only the current ones, depending on ``scope``."""
    return get_current_rows(dimension) if scope == "current" else dimension


def drop_unknown_member(dimension: DataFrame, sk: str) -> DataFrame:
    """Filter out a dimension's unknown member."""
    return dimension.filter(col(sk) != UNKNOWN_KEY)


def with_unknown_member(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with exactly one unknown member, as defined by ``table``."""
    return table.initial_rows(df.sparkSession).union(
        table.arrange(drop_unknown_member(df, table.sk))
    )


def add_lineage_columns(
    df: DataFrame,
    lineage: Lineage,
    effective_date: Column | date = MIN_DATE,
    expiration_date: Column | date = MAX_DATE,
) -> DataFrame:
    """Add the six lineage columns to rows that a batch is about to insert."""
    return df.withColumns(
        {
            EFFECTIVE_DATE: lit(effective_date),
            EXPIRATION_DATE: lit(expiration_date),
            "last_update_user": lit(lineage.user),
            "src_system_code": lit(lineage.system),
            "insert_batch_sk": lit(lineage.batch_sk).cast("bigint"),
            "update_batch_sk": lit(UNKNOWN_KEY).cast("bigint"),
        }
    )
