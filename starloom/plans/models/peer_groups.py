"""K-means clustering of schools into peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit, log1p

from starloom.plans.staging.incidents import get_incidents_with_school_number
from starloom.plans.staging.visits import get_quality_visits
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.scratch import checkpoint

# k-means can converge to a poor local optimum, so fit it with this many seeds and keep the lowest-cost model.
NUM_RESTARTS = 3


def school_peer_groups(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    groups: int = 4,
) -> DataFrame:
    """Cluster visited schools by mean score, pass rate and incident volume, so similar schools can be compared."""
    sources = Sources(spark, source_dir)
    visit_stats = (
        get_quality_visits(sources.read("review"), settings)
        .groupBy("school_number")
        .agg(
            (F.sum("score_value").cast("double") / count("*")).alias("mean_score"),
            (count_if("pass_ind") / count("*")).alias("pass_rate"),
        )
    )
    incident_counts = (
        get_incidents_with_school_number(sources.read("incident"))
        .groupBy("school_number")
        .agg(count("*").alias("incidents"))
    )
    schools = checkpoint(
        visit_stats.join(incident_counts, "school_number", "left")
        .fillna(0, ["incidents"])
        .sort("school_number")
    )
    if schools.isEmpty():
        return schools.withColumn("peer_group", lit(0))

    features = schools.withColumn(
        "profile", array_to_vector(array("mean_score", "pass_rate", log1p("incidents")))
    )
    scaled = (
        StandardScaler(withMean=True, inputCol="profile", outputCol="features")
        .fit(features)
        .transform(features)
    )
    # Only the row solver handles fewer distinct schools than clusters.
    k_means = KMeans(k=groups, tol=0.01, solver="row", predictionCol="peer_group")
    models = [k_means.fit(scaled, {k_means.seed: seed}) for seed in range(NUM_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*schools.columns, "peer_group")
