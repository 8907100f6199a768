"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.storage.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_with_metrics(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write a new Parquet folder and return its ``row_count`` and the given metrics, observed during the write."""
    observation = Observation()
    aggregates = [
        expr.alias(name)
        for name, expr in {"row_count": F.count(lit(1)), **metrics}.items()
    ]
    writer = df.observe(observation, *aggregates).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    return observation.get


class Scratch:
    """A context manager for temporary tables, which are deleted on exit.

    Unlike a checkpoint, a temporary table has size statistics, so Spark can choose a broadcast join
    before it shuffles the other side.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def save(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` and return the stored copy, along with its ``row_count`` and the given metrics."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        observed_metrics = write_with_metrics(df, path, **metrics)
        return self._spark.read.schema(df.schema).parquet(path), observed_metrics
