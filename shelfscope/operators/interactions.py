"""User-item interactions: support filters and seeded user samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.cleaning import review_interactions
from shelfscope.operators.joins import hot_keys_of_counts, skew_aware_join

MIN_SUPPORT = 5
SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 42


def frequent_keys(df: DataFrame, key: str, min_count: int = MIN_SUPPORT, count_name: str = "reviews") -> DataFrame:
    """Key values with at least ``min_count`` rows (a HAVING filter)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= min_count)
    )


def keep_frequent(df: DataFrame, key: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Rows whose key has at least ``min_count`` rows.

    A partial-then-final count followed by a left semi join, in which the rows
    of keys that hold a large share of the data are dealt over many tasks."""
    frequent = frequent_keys(df, key, min_count, "_rows")
    return skew_aware_join(
        df, frequent.select(key), key, "left_semi", hot=hot_keys_of_counts(frequent, key, "_rows")
    )


def support_passes(interactions: DataFrame, min_items: int = MIN_SUPPORT, min_users: int = MIN_SUPPORT) -> DataFrame:
    """Keep interactions of frequent items, then of frequent users: one pass each.

    Not a fixed-point k-core: an item may end with fewer than ``min_items``
    rows after the user pass."""
    by_item = keep_frequent(interactions, "item_id", min_items)
    return keep_frequent(by_item, "user_id", min_users)


def support_filter(reviews: DataFrame, min_items: int = MIN_SUPPORT, min_users: int = MIN_SUPPORT) -> DataFrame:
    """Typed reviews reduced to interactions, then :func:`support_passes`."""
    return support_passes(review_interactions(reviews), min_items, min_users)


def sampled(key: Column, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    """True for keys in a seeded Bernoulli sample, decided by the key alone.

    A key is kept when the first eight hex digits of ``md5("<seed>:<key>")``,
    read as an unsigned number, fall below ``fraction * 2^32``.  The choice is
    the same whatever the data layout, partitioning or number of executors."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return draw < F.lit(int(fraction * 2**32))


def sample_keys(df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """The distinct non-NULL keys of ``df`` that fall in the sample."""
    return df.select(key).filter(F.col(key).isNotNull() & sampled(F.col(key), fraction, seed)).distinct()


def sample_by_entity(df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every row of each sampled key; a plain filter, no join or shuffle."""
    return df.filter(F.col(key).isNotNull() & sampled(F.col(key), fraction, seed))
