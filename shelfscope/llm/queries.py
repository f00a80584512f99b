"""The corpus jobs over a data folder: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm import bpe, collocations, decontamination, html_text, language_id, language_model, near_duplicates, periodic_runs, quality, secrets, source_mix, token_store, toxicity
from shelfscope.sources import tables


def _sha256_of(joined: Column) -> Column:
    return F.sha2(joined.cast("binary"), 256)


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a binary store and describe each document as read back."""
    folder = tables.fresh_output_path(spark, "token-store")
    token_store.write_store(tables.read_table(spark, data_dir, "documents"), folder)
    return token_store.read_store(spark, folder)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by byte-pair merges, decode them and give the digests of both."""
    return bpe.round_trip_digests(tables.read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that it shares with benchmark items, and name the items."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_phrases(docs, tables.read_table(spark, data_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256_of(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the secrets in each document; a digest covers those of the fixed forms."""
    found = secrets.find_secrets(tables.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    fixed = F.filter("secrets", lambda span: span["kind"] != "entropy")
    return found.select("doc_id", *counts, _sha256_of(_listed(fixed)).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by repetition and by the lines it shares with others of its source."""
    return quality.judge_documents(tables.read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a word model from nine tenths of the documents and score all of them."""
    return language_model.score_documents(tables.read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the documents and name every document's."""
    return language_id.identify_languages(tables.read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document the class of its near-duplicates, named by the smallest id in it."""
    return near_duplicates.duplicate_classes(tables.read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents of four fifths of all ids and score every document."""
    return toxicity.score_toxicity(tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(tables.read_table(spark, data_dir, "pages"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Describe the longest periodic run of each document, with digests of all its runs and of the collapsed text.

    Of runs of one length the first counts, then the one of the smallest period.
    Documents without a run, NULL and empty ones included, have NULL in its place."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    rank = F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(rank)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        _sha256_of(F.array_join(listed, "")).alias("runs_sha256"),
        _sha256_of(F.col("collapsed")).alias("collapsed_sha256"),
        "n_words",
    )


# Mean weights of the sources in alphabetical order, again and again.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def source_curriculum(docs: DataFrame) -> DataFrame:
    """A schedule for every source: every other one fades to a third of its first weight, the rest grow threefold."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    placed = docs.select("source").distinct().withColumn("place", place)
    mean = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("place") % len(SOURCE_WEIGHTS) + 1)
    fades = F.col("place") % 2 == 0
    return placed.select("source", (mean * F.when(fades, 1.5).otherwise(0.5)).alias("start_weight"), (mean * F.when(fades, 0.5).otherwise(1.5)).alias("end_weight"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source targets that change over training, and say how often each is used and when."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = source_mix.mix_documents(docs, source_curriculum(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phrases of each language whose words stand together most."""
    return collocations.mine_collocations(tables.read_table(spark, data_dir, "documents"))
