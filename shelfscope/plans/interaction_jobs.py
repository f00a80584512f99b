"""Interaction jobs: frequent items and users, user samples, the support filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning, interactions, profiling
from shelfscope.plans.recommendations import clean_review_table
from shelfscope.sources import jsonl
from shelfscope.sources.tables import REVIEW_RAW, fresh_output_path, read_table, write_parquet


def _usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(read_table(spark, data_dir, REVIEW_RAW))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least five usable reviews."""
    return interactions.frequent_keys(_usable_reviews(spark, data_dir), "parent_asin")


# Some stored NaN bit patterns escape DuckDB's isnan(); their text form is 'nan'.
FREQUENT_ITEMS_SQL = """
SELECT parent_asin, count(*) AS reviews FROM review_raw
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND lower(CAST(rating AS VARCHAR)) NOT IN ('nan', '-nan')
GROUP BY parent_asin HAVING count(*) >= 5
"""


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least five usable reviews."""
    return interactions.frequent_keys(_usable_reviews(spark, data_dir), "user_id")


FREQUENT_USERS_SQL = """
SELECT user_id, count(*) AS reviews FROM review_raw
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND lower(CAST(rating AS VARCHAR)) NOT IN ('nan', '-nan')
GROUP BY user_id HAVING count(*) >= 5
"""


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct users with at least one clean review."""
    return profiling.distinct_values(clean_review_table(spark, data_dir), "user_id")


# Clean-review keys in plain SQL: user and item set, rating a decimal number
# (so 'nan' and words drop out).
_CLEAN_REVIEW_KEYS_SQL = r"""
SELECT user_id, parent_asin FROM review_landed
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
  AND regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                     '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""

DISTINCT_REVIEWERS_SQL = f"SELECT DISTINCT user_id FROM ({_CLEAN_REVIEW_KEYS_SQL})"

# The seeded sample: first eight hex digits of md5('42:' || user_id) below 0.2 * 2^32.
SAMPLE_USERS_SQL = (
    f"SELECT DISTINCT user_id FROM ({_CLEAN_REVIEW_KEYS_SQL}) "
    "WHERE ('0x' || substr(md5('42:' || user_id), 1, 8))::UBIGINT < 858993459"
)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 20% sample of the distinct reviewers, decided by each user id alone."""
    return interactions.sample_keys(clean_review_table(spark, data_dir), "user_id")


_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

# Every clean review of a sampled user: rating as a float, time as whole
# seconds from epoch milliseconds (make_timestamp takes epoch microseconds).
REVIEWS_OF_SAMPLED_USERS_SQL = f"""
SELECT user_id, parent_asin,
  CAST({_TRIM.format(c="rating")} AS FLOAT) AS rating,
  CASE WHEN regexp_matches({_TRIM.format(c="timestamp")}, {_DECIMAL})
       THEN make_timestamp(CAST(floor(CAST({_TRIM.format(c="timestamp")} AS DOUBLE) / 1000) AS BIGINT) * 1000000)
  END AS timestamp
FROM review_landed
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
  AND regexp_matches({_TRIM.format(c="rating")}, {_DECIMAL})
  AND ('0x' || substr(md5('42:' || user_id), 1, 8))::UBIGINT < 858993459
"""


def reviews_of_sampled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review of the sampled users."""
    sampled = interactions.sample_by_entity(clean_review_table(spark, data_dir), "user_id")
    return sampled.select("user_id", "parent_asin", "rating", "timestamp")


def support_filter_interactions(spark: SparkSession, review_paths: list[str], output_path: str) -> DataFrame:
    """Interactions of frequent items, then frequent users, from review JSON Lines.

    Reads the files (gzip allowed) with a declared schema, so no inference
    pass scans them.  The usable interactions (four columns) are written as
    Parquet once, because each support pass reads its input twice (to count
    and to filter) and gzip JSON is neither splittable nor cheap to parse.
    Writes the result as Parquet (replacing the previous output) and returns
    what was written."""
    reviews = jsonl.scan_jsonl(spark, review_paths, jsonl.REVIEW_SCHEMA)
    staged = fresh_output_path(spark, "interactions_staged")
    write_parquet(cleaning.review_interactions(reviews), staged)
    write_parquet(interactions.support_passes(spark.read.parquet(staged)), output_path)
    return spark.read.parquet(output_path)


SUPPORT_FILTER_SQL = """
WITH i AS (
  SELECT user_id, parent_asin AS item_id, rating, timestamp FROM review_raw
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND lower(CAST(rating AS VARCHAR)) NOT IN ('nan', '-nan')),
s1 AS (SELECT * FROM i WHERE item_id IN (SELECT item_id FROM i GROUP BY item_id HAVING count(*) >= 5))
SELECT * FROM s1 WHERE user_id IN (SELECT user_id FROM s1 GROUP BY user_id HAVING count(*) >= 5)
"""

