"""Sparse vectors: assembly, scaling, summing, normalising and hashing.

A vector is one row holding ``entries``: an array of
``struct(order, index, value)`` sorted by ``(order, index)``.  ``index`` is
the feature bucket; ``order`` is a global per-feature key (minus the IDF, so
rare features come first) that every vector shares.  An array holds at most ``num_features`` entries,
so a vector is bounded by construction whatever the data size.

Long form ``(id, bucket, value)`` is used wherever vectors are summed or
joined, because that is an ordinary hash aggregate with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.hashing import DEFAULT_NUM_FEATURES
from shelfscope.operators.joins import skew_aware_join

LSH_SEED = 42
LSH_BUCKET_LENGTH = 1.0


def assemble(
    long_df: DataFrame,
    id_cols: list[str],
    index_col: str = "bucket",
    value_col: str = "weight",
    order_col: str | None = None,
) -> DataFrame:
    """Collect long-form rows into one vector row per id (at most num_features entries)."""
    order = (-F.col(order_col)) if order_col else F.lit(0.0)
    entry = F.struct(
        order.cast("double").alias("order"),
        F.col(index_col).cast("int").alias("index"),
        F.col(value_col).cast("double").alias("value"),
    )
    return long_df.groupBy(*id_cols).agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def norm(entries: Column) -> Column:
    """Euclidean length of a vector."""
    return F.sqrt(
        F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"])
    )


def scale_entries(entries: Column, factor: Column) -> Column:
    return F.transform(
        entries,
        lambda e: F.struct(
            e["order"].alias("order"), e["index"].alias("index"), (e["value"] * factor).alias("value")
        ),
    )


def normalized(entries: Column, length: Column) -> Column:
    """Entries scaled to unit length; a zero vector stays all zeros."""
    factor = F.when(length > 0, F.lit(1.0) / length).otherwise(F.lit(0.0))
    return scale_entries(entries, factor)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Unit-length vectors; zero vectors are dropped, since they have no direction."""
    with_norm = vectors.withColumn("_norm", norm(F.col("entries")))
    return (
        with_norm.filter(F.col("_norm") > 0)
        .withColumn("entries", normalized(F.col("entries"), F.col("_norm")))
        .drop("_norm")
    )


def explode_entries(vectors: DataFrame, keep: list[str], value_name: str = "value") -> DataFrame:
    """Back to long form: one row per vector entry."""
    return vectors.select(*keep, F.inline(F.col("entries"))).select(
        *keep, F.col("index").alias("bucket"), F.col("value").alias(value_name)
    )


_VECTOR_JSON_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def to_ml_vector(entries: Column, size: int = DEFAULT_NUM_FEATURES) -> Column:
    """A Spark ML sparse vector of width ``size``, built without a Python UDF."""
    by_index = F.array_sort(
        F.transform(entries, lambda e: F.struct(e["index"].alias("i"), e["value"].alias("v")))
    )
    raw = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.transform(by_index, lambda e: e["i"]).alias("indices"),
        F.transform(by_index, lambda e: e["v"]).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(raw.alias("v"))), _VECTOR_JSON_SCHEMA)["v"]


def attach_item_vectors(reviews: DataFrame, weights: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Reviews joined with every long-form vector row of their item (inner, exact key).

    Reviews of items without a vector vanish.  The reviews of hot items are
    dealt over many tasks instead of piling into one."""
    return skew_aware_join(reviews, weights, key)


def scale_by_rating(reviews: DataFrame, weights: DataFrame, key: str = "parent_asin") -> DataFrame:
    """``rating * weight`` for every review and every vector row of its item.

    An inner equi-join on the item key: reviews of items without a vector give
    nothing, and repeated reviews and vector rows each give their own rows."""
    return attach_item_vectors(
        reviews.select("user_id", key, "rating"), weights.select(key, "bucket", "weight"), key
    ).select(
        "user_id",
        key,
        "bucket",
        (F.col("rating").cast("double") * F.col("weight")).alias("scaled"),
    )


def user_profiles(reviews: DataFrame, weights: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Per user and bucket, the sum of ``rating * weight`` over reviewed item vectors.

    Both sides are pre-aggregated before the join: ratings per (user, item)
    and weights per (item, bucket) summed over the item's vector rows.  The
    sum is unchanged (it is bilinear), while repeated reviews, re-crawled
    items and hot items shrink to one row each before the shuffle.

    An item's vector travels to its users as one row of two arrays, a fraction of
    the size of a row for each entry.  With columns ``tf`` and ``idf``, the arrays
    hold term counts, which take less room than weights, and each sum is multiplied
    by its bucket's IDF at the end.  The result stays partitioned by user, so
    that a user's entries can be collected without another shuffle."""
    counted = {"tf", "idf"} <= set(weights.columns)
    per_user_item = reviews.groupBy("user_id", key).agg(
        F.sum(F.col("rating").cast("double")).alias("rating_sum")
    )
    per_item = weights.groupBy(key, "bucket").agg(F.sum("tf" if counted else "weight").alias("amount"))
    # Two lists take less room in the shuffle than a list of pairs; without NULLs they stay in step.
    per_item = per_item.where(F.col("bucket").isNotNull() & F.col("amount").isNotNull())
    packed = per_item.groupBy(key).agg(F.collect_list("bucket").alias("buckets"), F.collect_list("amount").alias("amounts"))
    profiles = (
        attach_item_vectors(per_user_item, packed, key)
        .select("user_id", "rating_sum", "buckets", "amounts")
        .repartition("user_id")
        .select("user_id", "rating_sum", F.inline(F.arrays_zip("buckets", "amounts")).alias("bucket", "amount"))
        .groupBy("user_id", "bucket")
        .agg(F.sum(F.col("rating_sum") * F.col("amount")).alias("value"))
    )
    if not counted:
        return profiles
    # One row for each bucket, at most num_features.
    idf = F.broadcast(weights.groupBy("bucket").agg(F.first("idf").alias("idf")))
    return profiles.join(idf, "bucket").select("user_id", "bucket", (F.col("value") * F.col("idf")).alias("value"))


def gaussian_component(index: Column, seed: int = LSH_SEED, table: int = 0) -> Column:
    """A standard normal draw fixed by (seed, table, index), via Box-Muller on md5 bits."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{table}:"), index.cast("string")))
    u1 = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    u2 = (F.conv(F.substring(digest, 9, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def random_direction(spark, num_features: int = DEFAULT_NUM_FEATURES, seed: int = LSH_SEED, table: int = 0) -> DataFrame:
    """The seeded random direction as a table ``(index, r)``, one row per bucket.

    Every component is a function of (seed, table, index) alone, so any
    executor computes the same direction; the table has exactly
    ``num_features`` rows, which bounds what is broadcast."""
    return spark.range(num_features).select(
        F.col("id").cast("int").alias("index"), gaussian_component(F.col("id"), seed, table).alias("r")
    )


def with_lsh_bucket(
    vectors: DataFrame,
    id_cols: list[str],
    num_features: int = DEFAULT_NUM_FEATURES,
    seed: int = LSH_SEED,
    bucket_length: float = LSH_BUCKET_LENGTH,
    table: int = 0,
    out: str = "lsh_bucket",
) -> DataFrame:
    """Random-projection hash: ``floor(v . r / bucket_length)`` for a seeded unit direction ``r``.

    The projection is a broadcast join of the vector entries with the
    direction table and a sum per vector; the direction's length is a
    one-row scalar subquery."""
    spark = vectors.sparkSession
    direction = random_direction(spark, num_features, seed, table)
    length = direction.select(F.sqrt(F.sum(F.col("r") * F.col("r")))).scalar()
    projections = (
        vectors.select(*id_cols, F.inline(F.col("entries")))
        .join(F.broadcast(direction), "index")
        .groupBy(*id_cols)
        .agg(F.sum(F.col("value") * F.col("r")).alias("_projection"))
    )
    bucket = F.floor(F.coalesce(F.col("_projection"), F.lit(0.0)) / length / F.lit(float(bucket_length)))
    return vectors.join(projections, id_cols, "left").withColumn(out, bucket).drop("_projection")


def unit_directions(
    spark, num_features: int = DEFAULT_NUM_FEATURES, seed: int = LSH_SEED, count: int = 1
) -> DataFrame:
    """``count`` seeded random unit directions as ``(index, r0, r1, ...)``."""
    raw = spark.range(num_features).select(
        F.col("id").cast("int").alias("index"),
        *[gaussian_component(F.col("id"), seed, t).alias(f"r{t}") for t in range(count)],
    )
    lengths = raw.select(F.array(*[F.sqrt(F.sum(F.col(f"r{t}") * F.col(f"r{t}"))) for t in range(count)])).scalar()
    return raw.select("index", *[(F.col(f"r{t}") / lengths[t]).alias(f"r{t}") for t in range(count)])


def assemble_unit_hashed(
    long_df: DataFrame,
    id_cols: list[str],
    index_col: str,
    value_col: str,
    order_col: str | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
    seed: int = LSH_SEED,
    bucket_length: float = LSH_BUCKET_LENGTH,
    num_tables: int = 1,
    projections_per_table: int = 1,
) -> DataFrame:
    """Unit vectors with their random-projection buckets, in one aggregation.

    Per id, one ``groupBy`` collects the entries and sums ``value^2`` and
    ``value * r`` for every direction ``r`` (a broadcast of a table with
    exactly ``num_features`` rows), so the length and the projections of the
    unit vector come with the vector itself.  A table's bucket is
    ``floor(v . r / bucket_length)`` for one projection, or the array of
    ``projections_per_table`` such values (pairs then collide only when all
    agree, which cuts candidates roughly ``2^k``-fold for unit vectors).
    Adds ``lsh_buckets`` (one per table) and ``lsh_bucket`` (table 0).  Zero
    vectors are dropped.

    Without ``order_col``, entries are ``(index, value)`` in no order and keep their
    values: the similarity join scales them itself, and values that many vectors share
    take less room than scaled ones.  If ``long_df`` also has ``tf`` and ``idf``, whose
    product is the value, term counts are shuffled in place of values."""
    count = num_tables * projections_per_table
    directions = unit_directions(long_df.sparkSession, num_features, seed, count).withColumnRenamed(
        "index", index_col
    )
    value = F.col(value_col).cast("double")
    entry = [F.col(index_col).cast("int").alias("index"), value.alias("value")]
    counted = not order_col and {"tf", "idf"} <= set(long_df.columns)
    if order_col:
        entries = F.sort_array(F.collect_list(F.struct((-F.col(order_col)).cast("double").alias("order"), *entry)))
    elif counted:
        entries = F.struct(F.collect_list(F.col(index_col).cast("int")).alias("index"), F.collect_list("tf").alias("tf"))
    else:
        entries = F.collect_list(F.struct(*entry))
    projections = [F.sum(value * F.coalesce(F.col(f"r{i}"), F.lit(0.0))).alias(f"_p{i}") for i in range(count)]
    grouped = (
        long_df.join(F.broadcast(directions), index_col, "left")
        .groupBy(*id_cols)
        .agg(entries.alias("entries"), F.sum(value * value).alias("_square"), *projections)
        .filter(F.col("_square") > 0)
    )
    length = F.sqrt(F.col("_square"))

    def floor_of(i: int) -> Column:
        return F.floor(F.col(f"_p{i}") / length / F.lit(float(bucket_length)))

    if projections_per_table == 1:
        per_table = [floor_of(t) for t in range(num_tables)]
    else:
        per_table = [
            F.array(*[floor_of(t * projections_per_table + j) for j in range(projections_per_table)])
            for t in range(num_tables)
        ]
    scaled = normalized(F.col("entries"), length) if order_col else F.col("entries")
    if counted:
        idf = long_df.groupBy(F.col(index_col).cast("long").alias("id")).agg(F.first("idf").alias("idf"))
        every = long_df.sparkSession.range(num_features).join(F.broadcast(idf), "id", "left").select("id", F.coalesce("idf", F.lit(0.0)).alias("idf"))
        grouped = grouped.withColumn("_idf", every.select(F.sort_array(F.collect_list(F.struct("id", "idf")))["idf"]).scalar())
        scaled = F.transform(F.arrays_zip("entries.index", "entries.tf"), lambda e: F.struct(e["index"].alias("index"), (e["tf"] * F.get("_idf", e["index"])).alias("value")))
    return grouped.select(
        *id_cols, scaled.alias("entries"), F.array(*per_table).alias("lsh_buckets")
    ).withColumn("lsh_bucket", F.element_at("lsh_buckets", 1))
