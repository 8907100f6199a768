"""Pre-load data quality checks on the source tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
    VarcharType,
)

from starloom.functions.dates import start_of_day
from starloom.functions.text import fold, parse_integer
from starloom.operators.constraints import (
    count_constraint_violations,
    count_foreign_key_violations,
    find_duplicate_keys,
)
from starloom.operators.distributions import find_frequent_values, rank_by_count
from starloom.plans.staging.incidents import get_incidents_in_period, with_incident_type
from starloom.plans.staging.schools import exclude_test_schools
from starloom.plans.staging.visits import get_quality_visits
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.scratch import checkpoint
from starloom.storage.table import optional, required

# Type and nullability constraints that the warehouse imposes on each source column.
COLUMN_CONSTRAINTS = {
    "school_extract": (
        required("number", IntegerType()),
        required("name", VarcharType(50)),
        optional("regionnumber", VarcharType(100)),
        required("region", VarcharType(2)),
        required("postalcode", VarcharType(5)),
    ),
    "person_extract": (
        optional("givenname", VarcharType(100)),
        optional("familyname", VarcharType(100)),
    ),
    "employee_extract": (optional("jobtitle", VarcharType(100)),),
    "school_statistic": (optional("ftecapacity", DecimalType(6, 2)),),
    "child_event": (required("childid", LongType()), required("type", VarcharType(25))),
    "child_transition": (
        required("childid", LongType()),
        required("actualtransitiondate", TimestampNTZType()),
    ),
    "employee_event": (required("type", VarcharType(50)),),
    "incident": (optional("accountnumber", IntegerType()),),
    "review": (optional("school_number", IntegerType()),),
}

FOREIGN_KEYS = {
    "child_extract.id": "person_extract.id",
    "employee_extract.id": "person_extract.id",
    "child_extract.schoolid": "school_extract.id",
    "employee_extract.schoolid": "school_extract.id",
    "school_statistic.schoolid": "school_extract.id",
    "child_event.childid": "child_extract.id",
    "child_transition.childid": "child_extract.id",
    "employee_event.employeeid": "employee_extract.id",
    "incident.subjectid": "incident_subject.subjectid",
    "review.form_id": "review_form.form_id",
}

LABEL_COLUMNS = (
    "child_event.type",
    "employee_event.type",
    "employee_extract.jobtitle",
    "school_extract.regionnumber",
    "incident_subject.title",
)

LOG_KEYS = (
    "child_event.childid",
    "child_transition.childid",
    "employee_event.employeeid",
    "school_statistic.schoolid",
)


def column_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values per source column that would violate the warehouse's not-null, length and numeric constraints."""
    sources = Sources(spark, source_dir)
    return _union_all(
        count_constraint_violations(sources.read(table), constraints).select(
            lit(table).alias("table_name"), "*"
        )
        for table, constraints in COLUMN_CONSTRAINTS.items()
    )


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys that cause the loads to drop rows.

    When both tables are extracts, the parent row must have the same extract date.
    """
    sources = Sources(spark, source_dir)

    def check_foreign_key(source: str, target: str) -> DataFrame:
        (df, column), (parent_df, parent_column) = _resolve_column(
            sources, source
        ), _resolve_column(sources, target)
        extra_join_keys = (
            [EXTRACT_DATE]
            if EXTRACT_DATE in df.columns and EXTRACT_DATE in parent_df.columns
            else []
        )
        counts = count_foreign_key_violations(
            df, column, parent_df, parent_column, extra_join_keys
        )
        return counts.select(lit(source).alias("reference"), "*")

    return _union_all(
        check_foreign_key(source, target) for source, target in FOREIGN_KEYS.items()
    )


def fact_grain_violations(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List incident and site visit fact keys shared by multiple source records, ranked by descending record count."""
    sources = Sources(spark, source_dir)
    typed_incidents = with_incident_type(
        get_incidents_in_period(sources.read("incident").drop("description"), settings),
        sources,
    )
    incidents = typed_incidents.select(
        lit("incident"), "school_number", "incident_type", "createdon", "incidentid"
    )
    visits = get_quality_visits(sources.read("review"), settings).select(
        lit("site_visit"),
        "school_number",
        lit(""),
        start_of_day(col("visit_date")),
        "review_id",
    )
    key = ["fact", "school_number", "label", "key_time"]
    records = incidents.union(visits).toDF(*key, "id")
    duplicate_keys = find_duplicate_keys(
        records, key, F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return rank_by_count(
        checkpoint(duplicate_keys), ["fact"], "records", "severity_rank"
    )


def school_number_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile school numbers across the operations, CRM and review systems, flagging unknown and ambiguous ones."""
    sources = Sources(spark, source_dir)
    numbers_by_system = {
        "schools": exclude_test_schools(sources.last_extract("school_extract")).select(
            "id", "number"
        ),
        "incidents": sources.read("incident")
        .select("incidentid", "accountnumber")
        .distinct(),
        "reviews": sources.read("review")
        .select("review_id", "school_number")
        .distinct(),
    }
    system = col("system")
    spellings = (
        _union_all(
            df.toDF("id", "text").withColumn("system", lit(name))
            for name, df in numbers_by_system.items()
        )
        .groupBy("text")
        .agg(
            *(count_if(system == name).alias(name) for name in numbers_by_system),
            F.min(when(system == "schools", col("id"))).alias("school_id"),
        )
    )
    school_count = F.sum("schools")
    return (
        spellings.withColumn("school_number", parse_integer("text"))
        .filter("school_number IS NOT NULL")
        .groupBy("school_number")
        .agg(
            *(F.sum(name).alias(name) for name in numbers_by_system),
            count("*").alias("spellings"),
            when(school_count == 0, "unknown")
            .when(school_count == 1, "matched")
            .otherwise("ambiguous")
            .alias("match_status"),
            when(school_count == 1, F.min("school_id")).alias("school_id"),
        )
    )


def label_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report lookup labels that several spellings normalize to, with the stored and the most frequent spelling."""
    sources = Sources(spark, source_dir)

    def get_spellings(source: str) -> DataFrame:
        df, column = _resolve_column(sources, source)
        return df.filter(isnotnull(column)).select(
            lit(source).alias("source"), col(column).alias("spelling")
        )

    spelling_counts = (
        _union_all(map(get_spellings, LABEL_COLUMNS))
        .groupBy("source", "spelling")
        .count()
    )
    return (
        spelling_counts.groupBy("source", fold("spelling").alias("label"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("total_rows"),
            F.min("spelling").alias("stored_spelling"),
            min_by("spelling", struct(-col("count"), "spelling")).alias(
                "common_spelling"
            ),
            F.max("count").alias("common_rows"),
        )
        .filter("spellings > 1")
    )


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys with at least ``min_share`` of a log's rows, to detect placeholder records and faulty feeds."""
    sources = Sources(spark, source_dir)
    return _union_all(
        find_frequent_values(*_resolve_column(sources, source), min_share).select(
            lit(source).alias("source"),
            col("value").alias("key_value"),
            col("value_rows").alias("estimated_rows"),
            "total_rows",
        )
        for source in LOG_KEYS
    )


def _resolve_column(sources: Sources, qualified_column: str) -> tuple[DataFrame, str]:
    table, column = qualified_column.split(".")
    return sources.read(table), column


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
