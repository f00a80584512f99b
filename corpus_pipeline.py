"""Turn raw documents into token ids for training, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, decontamination, near_duplicates, quality, secrets
from shelfscope.sources import tables


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it is there, as long as ``text`` is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves, are too short or hold little but boilerplate, and cut boilerplate lines out of the others."""
    return _recounted(quality.keep_good_documents(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.keep_first_of_each_class(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _recounted(decontamination.remove_phrases(docs, tables.read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _recounted(secrets.mask_secrets(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read by the next."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = tables.fresh_output_path(spark, name.replace(" ", "-"))
        tables.write_parquet(stage(spark, docs, sf_dir), path)
        docs = tables.read_parquet(spark, path)
    return docs
