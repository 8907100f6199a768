"""Fuzzy matching of likely duplicate person records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
)

from starloom.functions.text import as_json, fold
from starloom.operators.graphs import connected_components, with_group_size
from starloom.operators.joins import salted_join
from starloom.plans.staging.people import get_known_birth_date
from starloom.sources.tables import Sources
from starloom.storage.scratch import checkpoint

_IDENTITY_COLUMNS = ["birth_day", "given", "family"]


def duplicate_person_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster persons in the latest extract who share a birth date and whose names are within edit distance 1.

    Either the given or the family name must match exactly. Each cluster is a connected component of these matches,
    identified by its smallest person ID. To avoid pairwise comparison, exact matches are first collapsed into one
    identity, and identities are then linked through shared wildcard patterns.
    """
    extract = Sources(spark, source_dir).last_extract("person_extract")
    normalized = extract.select(
        "id",
        get_known_birth_date().alias("birth_day"),
        fold("givenname").alias("given"),
        fold("familyname").alias("family"),
    )
    people = checkpoint(
        normalized.filter("birth_day IS NOT NULL AND given != '' AND family != ''")
    )
    identities = checkpoint(
        people.groupBy(_IDENTITY_COLUMNS).agg(
            F.min("id").alias("node"), count("*").alias("persons")
        )
    )

    components = connected_components(
        _build_one_edit_edges(identities), "node", "partner"
    )
    clustered = (
        identities.join(components, "node", "left")
        .filter("component IS NOT NULL OR persons > 1")
        .select(*_IDENTITY_COLUMNS, coalesce("component", "node").alias("cluster_id"))
    )
    members = salted_join(people, clustered, _IDENTITY_COLUMNS).select(
        "id", "cluster_id"
    )
    return with_group_size(members, "cluster_id", "cluster_size").select(
        "id", "cluster_id", "cluster_size"
    )


def _build_one_edit_edges(identities: DataFrame) -> DataFrame:
    """Build enough edges to connect all identities that are one edit apart.

    A pattern is a name with one wildcard that matches zero or one character: "anna" matches "an?a" and "ann?a".
    Two names are one edit apart if and only if they share a pattern, so each identity is linked to the smallest
    node matching each of its patterns. A pattern matches at most one identity per wildcard value.
    """
    blocking_variants = array(
        struct(
            lit("given").alias("equal_in"),
            col("given").alias("equal"),
            col("family").alias("name"),
        ),
        struct(
            lit("family").alias("equal_in"),
            col("family").alias("equal"),
            col("given").alias("name"),
        ),
    )
    blocking_key = ["birth_day", "equal_in", "equal"]
    names = identities.select("node", "birth_day", inline(blocking_variants))
    # Most blocks (birth date plus one name) contain a single identity, so skip pattern generation for them.
    shared_blocks = (
        names.groupBy(blocking_key).count().filter("count > 1").drop("count")
    )
    candidates = salted_join(names, shared_blocks, blocking_key, "left_semi")

    wildcard_positions = (
        candidates.withColumn("before", explode(sequence(lit(0), length("name"))))
        .withColumn("skipped", explode(lit([0, 1])))
        .filter(col("before") + col("skipped") <= length("name"))
    )
    literal_chars = concat(
        left("name", "before"), substr("name", col("before") + col("skipped") + 1)
    )
    # Hash the pattern so that the key stays short regardless of name length.
    pattern_hash = unhex(
        sha2(as_json(*blocking_key, "before", literal_chars.alias("rest")), 256)
    )
    patterns = wildcard_positions.select("node", pattern_hash.alias("pattern"))
    return patterns.select(
        "node", F.min("node").over(Window.partitionBy("pattern")).alias("partner")
    )
