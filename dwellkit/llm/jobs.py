"""Named jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import job_dir
from .bitsliced import quantised, top_matches
from .chat import format_turns, read_conversations
from .decontamination import benchmark_leaks
from .katz import score_katz, train_katz
from .language import identify_language, train_language
from .lexical import best_documents
from .pieces import encode_pieces
from .quality import score_quality, train_quality
from .sampling import id_remainder
from .sharding import shard_documents
from .storage import stored
from .tokens import id_digest, map_documents, write_ids
from .simhash import near_duplicates
from .toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _learnable(rows: DataFrame) -> DataFrame:
    """The two thirds of the documents whose labels a model may see."""
    return rows.where(id_remainder("doc_id", 3) != 1)


def _judged(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document (1 good), to drop junk before training. A
    third of the documents is held out of the fit to measure it."""
    docs = _table(spark, tables_dir, "documents")
    model = train_quality(docs, _learnable(_table(spark, tables_dir, "labels")))
    return _judged(score_quality(docs, model), "score", 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document (1 toxic), to drop abuse before training. A
    third of the documents is held out of the fit to measure it."""
    docs = _table(spark, tables_dir, "documents")
    model = train_toxicity(docs, _learnable(_table(spark, tables_dir, "labels")))
    return _judged(score_toxicity(docs, model), "toxicity", 0.7)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document. A third of the documents is held out of the
    fit to measure it."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), train_language(_learnable(docs)))
    return found.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what the formatted text
    reads back as, so that a copy of it can be checked elsewhere."""
    return read_conversations(format_turns(turns.select("conv_id", "turn", "role", "text")))


def packed_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to packed files and give, from
    these files, each document's position, length and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    folder = job_dir(spark, "token_ids", tables_dir)
    write_ids(_table(spark, tables_dir, "documents"), folder, definition)
    files = spark.read.parquet(f"{folder}/files")
    return map_documents(files, folder, "doc_id long, start long, n_tokens long, ids_crc32 long", id_digest)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints over four-word runs differ in four
    bits or fewer, so that one of each group can be kept."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the
    passage is, to keep test questions out of training data."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows most like each fiftieth embedding, exactly, to judge
    approximate indexes by."""
    vectors = stored(quantised(_table(spark, tables_dir, "embeddings")), "quantised_vectors")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with the text they decode to."""
    return encoded_and_decoded(_table(spark, tables_dir, "documents"), tokenizer_dir)


def encoded_and_decoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of the 32k-piece model for ``docs``, and the text read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return encode_pieces(docs, model, decoded=True)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word model of nine tenths of
    them, next to that of single words, to find texts unlike the corpus."""
    docs = _table(spark, tables_dir, "documents")
    model = train_katz(docs.where(id_remainder("doc_id", 10) != 0), order=2)
    return score_katz(docs, model).select(
        "doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal size for training readers, with each
    document's place in its shard and a checksum to verify copies by."""
    found = shard_documents(_table(spark, tables_dir, "documents"), 16, job_dir(spark, "slot_map", tables_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most rare words with each benchmark item, to
    look for paraphrased test questions."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
