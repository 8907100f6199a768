"""Incident type classification from description text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    isnotnull,
    lit,
    regexp_extract_all,
    upper,
)

from starloom.functions.dates import start_of_day
from starloom.operators.bayes import classify_naive_bayes
from starloom.plans.staging.incidents import with_incident_type
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.scratch import Scratch, checkpoint

WORD_SMOOTHING = 0.2

# Matches a run of letters and digits. A description with neither becomes one token, so every incident has a feature.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\A[^\p{L}\p{N}]+\z"


def classify_incident_type(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a type, with a confidence score, for unlabeled incidents and those from the report year onward.

    A naive Bayes model is trained on the earlier, labeled incidents. It tokenizes the full description and counts
    each token once, so that boilerplate repeated in a long description does not outweigh informative tokens.
    """
    sources = Sources(spark, source_dir)
    # Unlike lowercasing, uppercasing also normalizes spellings such as "ß" and "SS" to the same token.
    tokens = array_distinct(
        regexp_extract_all(upper("description"), lit(_TOKEN_PATTERN), 0)
    )
    in_training = isnotnull("known_type") & (
        col("createdon") < start_of_day(settings.report_days.first)
    )
    tokenized = (
        sources.read("incident")
        .filter("description != ''")
        .select("incidentid", "subjectid", "createdon", tokens.alias("words"))
        .dropDuplicates(["incidentid"])
    )
    labeled = with_incident_type(tokenized, sources, "left").withColumnRenamed(
        "incident_type", "known_type"
    )
    with Scratch(spark) as scratch:
        incidents, _ = scratch.save(
            labeled.select(
                "incidentid", "known_type", "words", in_training.alias("is_example")
            )
        )
        training_df = incidents.filter("is_example").withColumnRenamed(
            "known_type", "label"
        )
        scoring_df = incidents.filter("is_example IS NOT TRUE")
        raw_predictions = classify_naive_bayes(
            training_df, scoring_df, "incidentid", WORD_SMOOTHING, scratch
        )
        predictions = raw_predictions.toDF("incidentid", "predicted_type", "confidence")
        return checkpoint(
            scoring_df.select("incidentid", "known_type").join(
                predictions, "incidentid", "left"
            )
        )
