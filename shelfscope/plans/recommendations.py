"""Jobs from landed reviews and items to item vectors, profiles and recommendations.

Every job takes a SparkSession and the folder holding the source tables and
returns a DataFrame.  Jobs that must leave output behind write it under the
cluster's shared work folder (``spark.checkpoint.dir``) and return what they
read back, which also cuts the lineage a lost executor would replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.hashing import DEFAULT_NUM_FEATURES
from shelfscope.operators import cleaning, explanations, features, interactions, similarity, vectors
from shelfscope.sources.tables import (
    ITEM_LANDED,
    REVIEW_LANDED,
    STOP_WORDS,
    fresh_output_path,
    read_table,
    write_parquet,
)


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The distinct words of the stop list, a fixed vocabulary of the language."""
    words = read_table(spark, data_dir, STOP_WORDS).select("word").filter(F.col("word").isNotNull())
    return [r.word for r in words.distinct().collect()]


def clean_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews of the landed review table."""
    return cleaning.clean_reviews(read_table(spark, data_dir, REVIEW_LANDED))


def clean_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean item table of the landed item metadata."""
    return cleaning.clean_items(read_table(spark, data_dir, ITEM_LANDED))


def item_weights(
    spark: SparkSession,
    data_dir: str,
    num_features: int = DEFAULT_NUM_FEATURES,
    items: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Long-form TF-IDF of the clean items and the IDF table.

    Weights carry ``doc_id, parent_asin, bucket, tf, idf, weight``; every
    clean item row is its own document."""
    items = clean_item_table(spark, data_dir) if items is None else items
    docs = features.number_documents(items.select("parent_asin", "combined_text"))
    return features.tfidf(
        docs,
        ["doc_id", "parent_asin"],
        "combined_text",
        load_stop_words(spark, data_dir),
        num_features,
        materialize=lambda df: _materialized(df, "item_terms"),
    )


def _materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and continue from there.

    One pass computes and writes it (a reliable ``checkpoint()`` would
    compute it twice); later stages, and any retry after a lost executor,
    start from the written files instead of replaying the lineage."""
    path = fresh_output_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_item_vectors(spark: SparkSession, data_dir: str, path: str,
                       num_features: int = DEFAULT_NUM_FEATURES) -> None:
    """Write one row per item row: ``parent_asin``, its entries, and ``features``,
    a Spark ML sparse vector of width ``num_features`` (replacing ``path``)."""
    weights, _ = item_weights(spark, data_dir, num_features)
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("bucket").alias("index"), "tf", F.col("weight").alias("value")))
    )
    per_doc = weights.groupBy("doc_id", "parent_asin").agg(entries.alias("entries"))
    out = per_doc.select(
        "parent_asin", "entries", vectors.to_ml_vector(F.col("entries"), num_features).alias("features")
    )
    write_parquet(out, path)


def item_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF item vectors (width 10,000), one per item row.

    Writes one Spark ML sparse vector per item row as Parquet and returns
    the long form ``parent_asin, bucket, tf, weight`` read back from it."""
    path = fresh_output_path(spark, "item_vectors")
    write_item_vectors(spark, data_dir, path)
    return (
        spark.read.parquet(path)
        .select("parent_asin", F.inline("entries"))
        .select("parent_asin", F.col("index").alias("bucket"), "tf", F.col("value").alias("weight"))
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF per bucket over the clean item texts."""
    _, idf = item_weights(spark, data_dir)
    return idf.select(F.col("bucket").cast("int"), "df", "idf")


def l2_normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item vectors scaled to unit length; an all-zero vector stays zero."""
    weights, _ = item_weights(spark, data_dir)
    docs = vectors.assemble(weights, ["doc_id", "parent_asin"], "bucket", "weight")
    unit = docs.withColumn(
        "entries", vectors.normalized(F.col("entries"), vectors.norm(F.col("entries")))
    )
    return vectors.explode_entries(unit, ["parent_asin"], "unit_weight")


def scale_vectors_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rating * weight`` for each clean review and each vector row of its item."""
    weights, _ = item_weights(spark, data_dir)
    return vectors.scale_by_rating(clean_review_table(spark, data_dir), weights)


def review_vector_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed item: reviews, vector rows, and the rows their inner join gives."""
    reviews = clean_review_table(spark, data_dir).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    docs = clean_item_table(spark, data_dir).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("vector_rows")
    )
    return (
        reviews.join(docs, "parent_asin", "left")
        .select("parent_asin", "reviews", F.coalesce("vector_rows", F.lit(0)).alias("vector_rows"))
        .withColumn("joined", F.col("reviews") * F.col("vector_rows"))
    )


def _profiles(spark: SparkSession, data_dir: str, weights: DataFrame, sample: bool) -> DataFrame:
    reviews = clean_review_table(spark, data_dir)
    if sample:
        reviews = interactions.sample_by_entity(reviews, "user_id")
    return vectors.user_profiles(reviews, weights)


def user_profiles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's profile: per bucket, the sum of rating × item weight."""
    weights, _ = item_weights(spark, data_dir)
    return _profiles(spark, data_dir, weights, sample=False)


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of a seeded 20% user sample, written as Parquet and read back."""
    weights, _ = item_weights(spark, data_dir)
    path = fresh_output_path(spark, "user_profiles")
    write_parquet(_profiles(spark, data_dir, weights, sample=True), path)
    return spark.read.parquet(path)


def unit_vector_tables(
    weights: DataFrame,
    profiles: DataFrame | None,
    num_features: int = DEFAULT_NUM_FEATURES,
    num_tables: int = 1,
    projections_per_table: int = 1,
) -> tuple[DataFrame | None, DataFrame]:
    """User and document vectors with the hash bucket of their direction, for the similarity join.

    The join scales them to unit length and stores what it needs of them, so only a
    side that is read several times should be written first.  Each side is one
    aggregation (see :func:`vectors.assemble_unit_hashed`)."""
    sizes = {"num_features": num_features, "num_tables": num_tables, "projections_per_table": projections_per_table}
    docs = vectors.assemble_unit_hashed(weights, ["doc_id", "parent_asin"], "bucket", "weight", **sizes)
    users = None if profiles is None else vectors.assemble_unit_hashed(profiles, ["user_id"], "bucket", "value", **sizes)
    return users, docs


class SimilarityInputs:
    """User and document vectors of one data folder, for the similarity join.

    With ``store`` they are written, for callers that read them more than once."""

    def __init__(self, spark: SparkSession, data_dir: str, sample_users: bool = False,
                 num_features: int = DEFAULT_NUM_FEATURES, with_profiles: bool = True,
                 num_tables: int = 1, projections_per_table: int = 1, store: bool = False) -> None:
        self.weights, _ = item_weights(spark, data_dir, num_features)
        self.profiles = _profiles(spark, data_dir, self.weights, sample_users) if with_profiles else None
        self.num_tables = num_tables
        self.users, self.docs = unit_vector_tables(
            self.weights, self.profiles, num_features, num_tables, projections_per_table
        )
        if store:
            self.docs = _materialized(self.docs, "item_unit_vectors")
            self.users = _materialized(self.users, "user_unit_vectors") if with_profiles else None

    def exact_pairs(self) -> DataFrame:
        return similarity.nearest_per_item(similarity.similar_pairs(self.users, self.docs))

    def hashed_pairs(self) -> DataFrame:
        """Qualifying pairs among those whose buckets agree (in any table, with several)."""
        if self.num_tables == 1:
            pairs = similarity.similar_pairs(self.users, self.docs, hash_key="lsh_bucket")
        else:
            pairs = similarity.similar_pairs(self.users, self.docs, any_hash_keys="lsh_buckets")
        return similarity.nearest_per_item(pairs)


def lsh_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-projection bucket (seed 42, width 1.0) of every non-zero unit item vector."""
    docs = SimilarityInputs(spark, data_dir, with_profiles=False).docs
    return docs.select("parent_asin", F.col("lsh_bucket").alias("bucket"))


def similarity_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, item) pair of unit vectors strictly closer than distance 1.0."""
    return SimilarityInputs(spark, data_dir).exact_pairs()


def similarity_pairs_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying pairs among those whose random-projection buckets agree."""
    return SimilarityInputs(spark, data_dir).hashed_pairs()


# Ten tables of six projections compare about a tenth of all pairs and find most near ones.
SEARCH_TABLES, SEARCH_PROJECTIONS = 10, 6


def similarity_pairs_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying pairs among those whose signatures agree in any of several hash tables.

    The users to compare with an item are looked up by table and signature, so far
    fewer pairs are scored than in exact search."""
    return SimilarityInputs(
        spark, data_dir, num_tables=SEARCH_TABLES, projections_per_table=SEARCH_PROJECTIONS
    ).hashed_pairs()


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's qualifying items numbered by distance, then item key."""
    ranked = similarity.rank_candidates(SimilarityInputs(spark, data_dir).exact_pairs())
    return ranked.select("user_id", "item", "distance", "rank")


def top_k_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten nearest qualifying items as flat ranked rows."""
    ranked = similarity.top_k(SimilarityInputs(spark, data_dir).exact_pairs())
    return ranked.select("user_id", "rank", "item", "distance")


def _write_recommendations(spark: SparkSession, pairs: DataFrame, name: str) -> DataFrame:
    recs = similarity.collect_recommendations(similarity.top_k(pairs))
    path = fresh_output_path(spark, name)
    write_parquet(recs, path)
    return spark.read.parquet(path)


def recommend_exact_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten nearest items per user (exact search), written as Parquet."""
    pairs = SimilarityInputs(spark, data_dir).exact_pairs()
    return _write_recommendations(spark, pairs, "recommendations_exact")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed item the other reviewed item that led to it most: "because you reviewed ..."."""
    inputs = SimilarityInputs(spark, data_dir)
    pairs = similarity.similar_pairs(inputs.users, inputs.docs)
    nearest = pairs.groupBy("user_id", F.col("parent_asin").alias("item")).agg(F.min(F.struct("distance", "doc_id")).alias("nearest"))
    ranked = similarity.top_k(nearest.select("user_id", "item", "nearest.*"))
    listed = _materialized(ranked.withColumn("place", F.monotonically_increasing_id()), "listed_items")
    parts = explanations.match_parts(listed, clean_review_table(spark, data_dir), inputs.weights)
    return explanations.strongest_reasons(listed, _materialized(parts, "match_parts"))


def recommend_lsh_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten nearest items per user among hashed candidates, written as Parquet."""
    pairs = SimilarityInputs(spark, data_dir).hashed_pairs()
    return _write_recommendations(spark, pairs, "recommendations_lsh")


def lsh_recall_against_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many qualifying pairs the hashed candidate search finds, against exact search.

    The number of candidate pairs is counted per bucket (users × items in the
    bucket), never by listing the pairs."""
    inputs = SimilarityInputs(spark, data_dir, store=True)
    exact = inputs.exact_pairs()
    found = inputs.hashed_pairs()
    users, docs = inputs.users, inputs.docs
    users_per_bucket = users.groupBy("lsh_bucket").agg(F.count(F.lit(1)).alias("users"))
    items_per_bucket = docs.groupBy("lsh_bucket").agg(F.count_distinct("parent_asin").alias("items"))
    candidates = users_per_bucket.join(items_per_bucket, "lsh_bucket").select(
        F.sum(F.col("users") * F.col("items")).cast("bigint")
    ).scalar()
    exact_n = exact.select(F.count(F.lit(1))).scalar()
    found_n = found.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        exact_n.alias("exact_pairs"),
        F.coalesce(candidates, F.lit(0).cast("bigint")).alias("candidate_pairs"),
        found_n.alias("found_pairs"),
        F.try_divide(found_n.cast("double"), exact_n.cast("double")).alias("recall"),
    )


SIMILAR_ITEM_DECIMALS = 6


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item up to ten other items whose texts are most alike, written as Parquet.

    Item vectors take the place of the users, so the same join finds the pairs closer
    than 1.0.  Of an item's several vectors the nearest counts."""
    docs = SimilarityInputs(spark, data_dir, with_profiles=False).docs
    items = docs.select(F.col("parent_asin").alias("user_id"), "entries")
    pairs = similarity.similar_pairs(items, docs).where(F.col("user_id") != F.col("parent_asin"))
    nearest = similarity.nearest_per_item(pairs).withColumn("distance", F.round("distance", SIMILAR_ITEM_DECIMALS))
    path = fresh_output_path(spark, "similar_items")
    write_parquet(similarity.top_k(nearest).select(F.col("user_id").alias("parent_asin"), "rank", F.col("item").alias("similar_item"), "distance"), path)
    return spark.read.parquet(path)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have a profile, a non-zero profile, and a list; list lengths."""
    inputs = SimilarityInputs(spark, data_dir, store=True)
    recs = similarity.collect_recommendations(similarity.top_k(inputs.exact_pairs()))
    lengths = recs.select(F.size("top_10_recommendations").alias("n"))
    with_profile = inputs.profiles.select(F.count_distinct("user_id")).scalar()
    with_vector = inputs.users.select(F.count(F.lit(1))).scalar()
    summary = lengths.agg(
        F.count(F.lit(1)).alias("users_with_list"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries"),
        F.count_if(F.col("n") == similarity.TOP_K).alias("full_lists"),
    )
    return summary.select(
        with_profile.alias("users_with_profile"),
        with_vector.alias("users_with_vector"),
        "users_with_list",
        "entries",
        "full_lists",
        F.try_divide(F.col("entries").cast("double"), F.col("users_with_list").cast("double")).alias(
            "mean_list_length"
        ),
    )


CHAIN_STAGES = ("clean_reviews", "clean_items", "item_vectors", "user_profiles", "recommendations")


def run_recommendation_chain(
    spark: SparkSession,
    data_dir: str,
    output_root: str,
    fraction: float = interactions.SAMPLE_FRACTION,
    seed: int = interactions.SAMPLE_SEED,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Landed reviews and items to top-ten recommendations for a seeded user sample.

    Stages, each written to ``output_root/<stage>`` (replacing what a
    previous run left there) and read back by the next: clean reviews, clean
    items, item vectors, user profiles, recommendations."""
    paths = {stage: f"{output_root.rstrip('/')}/{stage}" for stage in CHAIN_STAGES}
    write_parquet(clean_review_table(spark, data_dir), paths["clean_reviews"])
    write_parquet(clean_item_table(spark, data_dir), paths["clean_items"])
    weights, _ = item_weights(spark, data_dir, num_features, items=spark.read.parquet(paths["clean_items"]))
    write_parquet(weights, paths["item_vectors"])
    weights = spark.read.parquet(paths["item_vectors"])
    reviews = interactions.sample_by_entity(spark.read.parquet(paths["clean_reviews"]), "user_id", fraction, seed)
    write_parquet(vectors.user_profiles(reviews, weights), paths["user_profiles"])
    users, docs = unit_vector_tables(weights, spark.read.parquet(paths["user_profiles"]), num_features)
    pairs = similarity.nearest_per_item(similarity.similar_pairs(users, docs))
    write_parquet(similarity.collect_recommendations(similarity.top_k(pairs)), paths["recommendations"])
    return spark.read.parquet(paths["recommendations"])


def reviews_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain for a 20% user sample, in a fresh output folder."""
    return run_recommendation_chain(spark, data_dir, fresh_output_path(spark, "recommendation_run"))
