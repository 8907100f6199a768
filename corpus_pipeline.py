"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's output, and the corpus directory. The filtering stages return
input rows unchanged and preserve all columns, regardless of their names. Every stage processes the full text,
treats null text as empty, and returns no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import queries
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.files import new_temp_path
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.toxicity import drop_toxic
from starloom.session import build_session
from starloom.storage.folders import TemporaryFolder
from starloom.storage.scratch import get_checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop rows flagged by the corpus's toxicity classifier. Only text is scored, so duplicates get the same result."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, corpus_dir), queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the row with the largest id; null ids rank lowest."""
    return drop_exact_duplicates(docs, new_temp_path(spark, "hash-index"))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest id, or a null-id row if all ids are null."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Clean rows are kept even if they share an id with a contaminated row."""
    return drop_contaminated(docs, queries.read_table(spark, corpus_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack token ids into training sequences and return one row per segment. Empty text yields only the end token."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents.

    Each stage's output is checkpointed as Parquet on shared storage and read back, so losing an executor never
    recomputes an earlier stage. Each checkpoint is deleted as soon as the next one is complete.
    """
    docs = queries.read_table(spark, corpus_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = TemporaryFolder(spark, get_checkpoint_dir(spark))
        stage(spark, docs, corpus_dir).write.parquet(f"{checkpoint.path}/{name}")
        docs = spark.read.parquet(f"{checkpoint.path}/{name}")
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run_pipeline(build_session(), source).write.parquet(target)
