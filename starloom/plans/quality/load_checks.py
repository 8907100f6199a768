"""Post-load data quality reports. Each job reads the given warehouse, or loads a new one if none is given."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    datediff,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from starloom.functions.dates import day_of_date_key
from starloom.operators.constraints import conform_to_schema
from starloom.operators.intervals import MONTH
from starloom.operators.restatements import day_bitmask
from starloom.plans.loads.star import LOADS, open_or_load_warehouse
from starloom.plans.loads.versioned import SCD2_SPECS
from starloom.plans.schema import get_date_key_column, get_foreign_keys
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.table import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    REJECT_REASON,
    SOURCE_ROWS,
    Table,
)

PRIMARY_KEY = "primary key"
COLUMN_LIMITS = "column limits"
FOREIGN_KEY = "foreign key"


def warehouse_integrity_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count primary key, column constraint and foreign key violations in each warehouse table.

    Parquet enforces none of these, so this verifies that a load satisfied them. Program codes are not validated on
    load, so any missing from ``dim_program`` appear here. Each table is scanned at most twice for its own rules.
    """
    read = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, LOADS
    ).warehouse.read

    def count_violations(table: Table) -> DataFrame:
        parent_keys = {
            name: read(parent).select(parent.sk)
            for name, parent in get_foreign_keys(table).items()
        }
        if table.partition_by == MONTH:
            counts = _count_daily_fact_violations(read(table), table, parent_keys)
        else:
            counts = _count_key_and_constraint_violations(read(table), table)
            if parent_keys:
                counts = counts.union(_count_orphans(read(table), parent_keys))
        return counts.select(lit(table.name).alias("table_name"), "rule", "violations")

    return reduce(DataFrame.union, map(count_violations, LOADS)).fillna(0)


def quarantine_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count quarantined records by table, load date and reject reason, with one example record per group.

    If a table was loaded twice for the same date, only the later load counts. A rejected label is counted once for
    every source row that contains it.
    """
    read = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, LOADS
    ).warehouse.read
    return (
        reduce(
            DataFrame.union,
            (
                read(table.quarantine).withColumn("table_name", lit(table.name))
                for table in LOADS
            ),
        )
        .groupBy("table_name", "as_of", REJECT_REASON)
        .agg(F.sum(SOURCE_ROWS).alias("records"), F.min("record").alias("example"))
    )


def dimension_churn_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the new versions triggered by each tracked column, per SCD2 dimension and extract date.

    Every version fans out fact rows, so the highest-churn columns are candidates to clean or stop tracking.
    Change detection matches the merge. Versions opened by a returning member are not attributed to any column.
    """
    run = open_or_load_warehouse(spark, source_dir, warehouse_dir, settings, SCD2_SPECS)

    def get_column_changes(table: Table) -> DataFrame:
        spec = (
            SCD2_SPECS[table].corrected()
            if settings.corrected_history
            else SCD2_SPECS[table]
        )
        versions = run.members(table)
        values = struct(*spec.tracked, EXPIRATION_DATE)
        change_flags = spec.differences("new", "old", dict(versions.dtypes))
        is_contiguous = datediff(EFFECTIVE_DATE, f"old.{EXPIRATION_DATE}") == 1
        return (
            versions.withColumn("new", values)
            .withColumn(
                "old", lag("new").over(Window.partitionBy(spec.key).orderBy(spec.sk))
            )
            .filter(is_contiguous if spec.reopen else isnotnull("old"))
            .withColumn(
                "changed",
                array(
                    *(
                        when(has_changed, name)
                        for name, has_changed in change_flags.items()
                    )
                ),
            )
            .select(
                lit(table.name).alias("table_name"),
                to_date(EFFECTIVE_DATE).alias("extract_date"),
                explode(array_compact("changed")).alias("column_name"),
            )
        )

    changes = reduce(DataFrame.union, map(get_column_changes, SCD2_SPECS))
    return changes.groupBy(changes.columns).agg(F.count("*").alias("versions"))


def _count_key_and_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count rows that duplicate another row's primary key and rows that violate a column constraint."""
    grouped = conform_to_schema(df, table.columns).groupBy(*table.key)
    per_key = grouped.agg(
        (F.count("*") - 1).alias("surplus"), F.count(REJECT_REASON).alias("broken")
    )
    return _count_violations_by_rule(
        per_key, {PRIMARY_KEY: F.sum("surplus"), COLUMN_LIMITS: F.sum("broken")}
    )


def _count_orphans(df: DataFrame, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Count orphaned rows per foreign key. ``parent_keys`` maps each foreign key column to its parent table's keys."""
    references = df.select(
        posexplode(array(*parent_keys)).alias("place", "value"), lit(1).alias("count")
    )
    return _count_unmatched_references(references, parent_keys)


def _count_daily_fact_violations(
    df: DataFrame, table: Table, parent_keys: dict[str, DataFrame]
) -> DataFrame:
    """Count violations of all rules for a daily fact table whose primary key consists of its foreign keys.

    Days are packed into monthly bitmasks to avoid shuffling daily rows, and the non-date foreign keys are checked
    once per month instead of once per day. The date foreign key is checked using only the date key column.
    """
    date_key = get_date_key_column(table)
    non_date_keys = {
        name: keys for name, keys in parent_keys.items() if name != date_key
    }
    distinct_days = bit_count(bit_or(day_bitmask(day_of_date_key(date_key))))
    rule_counts = {
        PRIMARY_KEY: F.count("*") - distinct_days,
        COLUMN_LIMITS: F.count(REJECT_REASON),
    }
    references = (
        conform_to_schema(df, table.columns)
        .groupBy(*non_date_keys, col(date_key) - day_of_date_key(date_key))
        .agg(
            array(*(F.count("*") for _ in non_date_keys), *rule_counts.values()).alias(
                "counts"
            )
        )
        .select(
            array(*non_date_keys).alias("values"),
            posexplode("counts").alias("place", "count"),
        )
        .withColumn("value", get("values", "place"))
    )
    date_references = (
        df.groupBy(col(date_key).alias("value")).count().withColumn("place", lit(0))
    )
    return _count_unmatched_references(references, non_date_keys, *rule_counts).union(
        _count_unmatched_references(date_references, {date_key: parent_keys[date_key]})
    )


def _count_unmatched_references(
    references: DataFrame, parent_keys: dict[str, DataFrame], *extra_rules: str
) -> DataFrame:
    """Sum ``count`` per rule for references whose ``value`` is missing from the parent table.

    Each distinct value is looked up once. ``place`` is the rule index: the foreign keys in ``parent_keys`` come
    first, followed by ``extra_rules``, whose counts are always included.
    """
    rule_index = col("place")
    relevant = references.filter(isnotnull("value") | (rule_index >= len(parent_keys)))
    per_value = relevant.groupBy("place", "value").agg(F.sum("count").alias("count"))
    indexed_keys = (
        keys.toDF("value").withColumn("place", lit(i))
        for i, keys in enumerate(parent_keys.values())
    )
    unmatched = per_value.join(
        reduce(DataFrame.union, indexed_keys), ["place", "value"], "left_anti"
    )
    rules = enumerate(
        [*(f"{FOREIGN_KEY} {name}" for name in parent_keys), *extra_rules]
    )
    rule_counts = {
        rule: F.sum(when(rule_index == i, col("count"))) for i, rule in rules
    }
    return _count_violations_by_rule(unmatched, rule_counts)


def _count_violations_by_rule(
    df: DataFrame, rule_counts: dict[str, Column]
) -> DataFrame:
    totals = df.agg(*(count.alias(rule) for rule, count in rule_counts.items()))
    return totals.unpivot([], list(rule_counts), "rule", "violations")
