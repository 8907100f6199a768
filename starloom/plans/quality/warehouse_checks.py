"""Dimension-to-source reconciliation. Each job reads the given warehouse, or loads a new one if none is given."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.text import fold
from starloom.operators.facts import KEY_CLASH
from starloom.operators.versions import is_current_version
from starloom.plans.loads.facts import (
    get_fact_dimension_versions,
    count_school_versions,
    validate_incidents,
)
from starloom.plans.loads.star import open_or_load_warehouse
from starloom.plans.schema import DIM_CHILD, DIM_INCIDENT_TYPE, DIM_PERSON, DIM_SCHOOL
from starloom.plans.staging.incidents import (
    BAD_NUMBER,
    NO_SCHOOL,
    NO_TYPE,
    OUT_OF_WINDOW,
)
from starloom.plans.staging.people import normalize_persons
from starloom.plans.staging.schools import (
    join_children_by_school,
    join_schools_by_number,
)
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.scratch import Scratch, checkpoint
from starloom.storage.table import EFFECTIVE_DATE, EXPIRATION_DATE, REJECT_REASON

REPEAT, LOADED = "repeat", "loaded"
INCIDENT_OUTCOMES = (
    REPEAT,
    OUT_OF_WINDOW,
    BAD_NUMBER,
    NO_SCHOOL,
    NO_TYPE,
    KEY_CLASH,
    LOADED,
)


def dimension_history_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find persons whose versions overlap, or who are in the latest extract with a missing or stale current version."""
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, [DIM_PERSON]
    )
    attributes = struct(
        fold("first_name").alias("first"),
        fold("last_name").alias("last"),
        "date_of_birth",
    )

    # Sweep line over each person's version boundaries: a version overlaps all those still valid when it starts.
    boundaries = array(
        struct(col(EFFECTIVE_DATE).alias("day"), lit(1).alias("step")),
        struct(date_add(EXPIRATION_DATE, 1).alias("day"), lit(-1).alias("step")),
    )
    running_window = (
        Window.partitionBy("fms_person_id")
        .orderBy("day", "step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    histories = (
        run.members(DIM_PERSON)
        .select(
            "fms_person_id",
            when(is_current_version(), attributes).alias("stored"),
            inline(boundaries),
        )
        .withColumn("valid", F.sum("step").over(running_window))
        .filter("step = 1")
        .groupBy("fms_person_id")
        .agg(
            count("*").alias("versions"),
            F.sum(col("valid") - 1).alias("overlapping_pairs"),
            any_value("stored", True).alias("stored"),
        )
    )
    source = normalize_persons(run.sources.last_extract("person_extract")).select(
        "fms_person_id", attributes.alias("listed")
    )
    in_source = isnotnull("listed")
    has_current_version = isnotnull("stored")
    return (
        histories.join(source, "fms_person_id", "left")
        .withColumn("stuck_closed", in_source & ~has_current_version)
        .withColumn(
            "stale", in_source & has_current_version & (col("listed") != col("stored"))
        )
        .filter("overlapping_pairs > 0 OR stuck_closed OR stale")
        .drop("listed", "stored")
    )


def incident_load_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count all source incidents by outcome: loaded into the fact table, or the rule that dropped them."""
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, [DIM_SCHOOL, DIM_INCIDENT_TYPE]
    )
    incidents = run.sources.read("incident").drop("description")
    fact_row_count = F.sum(when(isnull(REJECT_REASON), col("school_versions")))
    with Scratch(spark) as scratch:
        deduplicated_counts = checkpoint(
            validate_incidents(run, incidents, scratch)
            .groupBy(coalesce(REJECT_REASON, lit(LOADED)).alias("outcome"))
            .agg(count("*").alias("source_rows"), fact_row_count.alias("fact_rows"))
        )
    duplicate_count = (
        incidents.agg(count("*")).scalar()
        - deduplicated_counts.agg(F.sum("source_rows")).scalar()
    )
    all_outcomes = spark.range(1).select(
        explode(lit(list(INCIDENT_OUTCOMES))).alias("outcome")
    )
    return (
        all_outcomes.join(deduplicated_counts, "outcome", "left")
        .withColumn(
            "source_rows",
            when(col("outcome") == REPEAT, duplicate_count).otherwise(
                col("source_rows")
            ),
        )
        .fillna(0)
    )


def version_fanout_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report how many enrollment fact rows each status day fans out to, given child and school version counts.

    A factor of 0 means that those children are dropped from the fact table.
    """
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, [DIM_CHILD, DIM_SCHOOL]
    )
    versions_per_school = join_schools_by_number(
        run.sources.last_extract("school_extract"), count_school_versions(run)
    )
    child_versions = get_fact_dimension_versions(run, DIM_CHILD).withColumnRenamed(
        "fms_child_id", "childid"
    )
    versions_per_child = child_versions.groupBy("childid").agg(
        count("*").alias("child_versions")
    )
    total_children = run.sources.last_extract("child_extract").agg(count("*")).scalar()
    return (
        join_children_by_school(run.sources, versions_per_school, "left")
        .join(versions_per_child, "childid", "left")
        .fillna(0, ["child_versions", "school_versions"])
        .groupBy("child_versions", "school_versions")
        .agg(count("*").alias("children"))
        .withColumn("factor", col("child_versions") * col("school_versions"))
        .withColumn("share", col("children") / total_children)
    )
