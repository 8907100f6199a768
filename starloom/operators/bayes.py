"""Multinomial naive Bayes that stores its model as a table, so the vocabulary never needs to be truncated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    log,
    log1p,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    when,
)

from starloom.operators.joins import salted_join
from starloom.storage.scratch import Scratch


def classify_naive_bayes(
    training_df: DataFrame,
    input_df: DataFrame,
    id_col: str,
    smoothing: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the most likely ``label`` and its ``probability`` for each input id. Ties go to the smallest label.

    Both DataFrames need a ``words`` array, and ``training_df`` also needs a ``label``. Out-of-vocabulary words are
    ignored. An empty training set returns no rows. The result is valid only while ``scratch`` is open.
    """
    word_counts = (
        training_df.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    # All words unseen for a label have the same log-likelihood, so store only each seen word's gain over that baseline.
    gains = collect_list(struct("label", log1p(col("count") / smoothing).alias("gain")))
    vocabulary, vocabulary_stats = scratch.save(
        word_counts.groupBy("word").agg(gains.alias("gains"))
    )

    label_stats = training_df.groupBy("label").agg(
        count("*").alias("examples"), F.sum(size("words")).alias("length")
    )
    unseen_word_cost = log(
        col("length") / smoothing + max(vocabulary_stats["row_count"], 1)
    )
    label_params = label_stats.agg(
        collect_list(
            struct(
                "label", log("examples").alias("prior"), unseen_word_cost.alias("cost")
            )
        )
    )

    words = input_df.select(id_col, explode_outer("words").alias("word"))
    words_with_gains = salted_join(
        words, vocabulary, ["word"], "left", spread_by=id_col
    )
    gains_by_label = (
        words_with_gains.select(
            id_col, posexplode_outer("gains").alias("place", "entry")
        )
        .groupBy(id_col, "entry.label")
        .agg(
            F.sum("entry.gain").alias("gain"),
            count_if(col("place") == 0).alias("known_words"),
        )
    )
    gains_by_id = gains_by_label.groupBy(id_col).agg(
        map_from_entries(
            collect_list(when(isnotnull("label"), struct("label", "gain")))
        ).alias("gains"),
        F.sum("known_words").alias("known_words"),
    )
    neg_log_posterior = expr(
        "known_words * cost - prior - zeroifnull(try_element_at(gains, label))"
    )
    candidates = gains_by_id.withColumn("labels", label_params.scalar()).select(
        "*", inline("labels")
    )
    relative_odds = exp(
        F.min("surprise").over(Window.partitionBy(id_col)) - col("surprise")
    )
    return (
        candidates.withColumn("surprise", neg_log_posterior)
        .withColumn("odds", relative_odds)
        .groupBy(id_col)
        .agg(
            F.min(struct("surprise", "label"))["label"].alias("label"),
            (1 / F.sum("odds")).alias("probability"),
        )
    )
