"""From raw documents to token ids: drop poor and repeated texts, clean the rest, and encode it.

Each stage takes the documents that the one before it kept and decides about all of them. Stages are written to
the shared checkpoint folder as Parquet, so a lost executor or a failed stage repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import decontamination, near_duplicates, piece_encoding, quality_ranking, secret_scan
from starmart.sources.files import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking, learned from ``labels``, rejects."""
    ranking = quality_ranking.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_ranking.keep_good(docs, ranking)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of an item of ``benchmark``."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the bytes of the text that each token stands for."""
    return piece_encoding.encode_pieces(docs, piece_encoding.model_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; the result of the last one."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
