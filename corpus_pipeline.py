"""Clean a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and gives back the documents it
keeps, with their columns; the last gives their token ids. Stages are written
out and read again in between, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm.decontamination import benchmark_leaks
from dwellkit.llm.jobs import encoded_and_decoded
from dwellkit.llm.quality import train_quality
from dwellkit.llm.simhash import near_duplicates
from dwellkit.llm.storage import stored
from dwellkit.llm.toxicity import score_toxicity, train_toxicity


def _rows(docs: DataFrame, *more: Column) -> DataFrame:
    """Each document as one column ``row`` beside ``more``, so that no column of
    the input can clash with those that a stage adds."""
    return docs.select(F.struct("*").alias("row"), *more)


def _numbered(docs: DataFrame) -> DataFrame:
    """``row`` and a unique ``key``, as ``doc_id`` may repeat or be null. They are
    written out, so that the keys stay the same."""
    return stored(_rows(docs, F.monotonically_increasing_id().alias("key")), "corpus_rows")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality rules score 0.5 or more. Null and empty
    texts are scored like others, by their statistics."""
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that score below 0.7 for toxicity, as null and empty texts
    do."""
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(_rows(docs, F.col("text")), model).where(F.col("toxicity") < 0.7).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest ``doc_id``, and a single one of those that share it. Documents
    without an id count as the last of their group. Null, empty and blank texts
    are near duplicates of each other."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle=4, distance=4)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item, as null and empty texts do."""
    rows = _numbered(docs)
    leaks = benchmark_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of what is left, with the text they decode to. Null and
    empty texts have no ids; very long ones come in parts."""
    return encoded_and_decoded(docs)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
