"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..runtime import job_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder that all executors share, and read them
    back: later steps neither compute them again nor depend on the executors
    that made them."""
    spark = rows.sparkSession
    folder = job_dir(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that runs inside as
    soon as it ends. For steps that store what later steps read."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
