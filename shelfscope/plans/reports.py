"""Table reports: row counts, group counts, skew, missing rates, schema and previews.

Each job takes a SparkSession and the folder of source tables.  The
``*_SQL`` constants state the same results in plain SQL over the source
tables (as DuckDB views), and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import profiling
from shelfscope.sources.tables import ITEM_LANDED, ITEM_RAW, REVIEW_LANDED, REVIEW_RAW, SOURCE_TABLES, read_table

TOP_N = 10


def count_rows_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every source table."""
    return profiling.row_counts({t: read_table(spark, data_dir, t) for t in SOURCE_TABLES})


ROWS_PER_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SOURCE_TABLES
)


def reviews_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per item key, NULL key included, keys compared exactly."""
    return profiling.count_by_key(read_table(spark, data_dir, REVIEW_RAW), "parent_asin")


REVIEWS_PER_ITEM_SQL = "SELECT parent_asin, count(*) AS reviews FROM review_raw GROUP BY parent_asin"


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and distinct reviewed items per user, NULL user included."""
    return profiling.count_by_key(
        read_table(spark, data_dir, REVIEW_RAW), "user_id", distinct_of={"items": "parent_asin"}
    )


REVIEWS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS reviews, count(DISTINCT parent_asin) AS items "
    "FROM review_raw GROUP BY user_id"
)


def items_per_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item records and distinct item keys per main category, NULL included."""
    return profiling.count_by_key(
        read_table(spark, data_dir, ITEM_RAW), "main_category", "records", {"items": "parent_asin"}
    )


ITEMS_PER_MAIN_CATEGORY_SQL = (
    "SELECT main_category, count(*) AS records, count(DISTINCT parent_asin) AS items "
    "FROM item_raw GROUP BY main_category"
)


def missing_rates_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage of brand, title and description of the item table."""
    return profiling.missing_rates(read_table(spark, data_dir, ITEM_RAW))


MISSING_RATES_CORE_SQL = """
SELECT (1 - count(brand) / count(*)) * 100 AS brand_missing_pct,
       (1 - count(title) / count(*)) * 100 AS title_missing_pct,
       (1 - count(description) / count(*)) * 100 AS description_missing_pct
FROM item_raw
"""


def top_main_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent main categories with counts and rank."""
    return profiling.top_values(read_table(spark, data_dir, ITEM_RAW), "main_category", TOP_N)


TOP_MAIN_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, main_category ASC NULLS FIRST) AS INTEGER) AS rank,
       main_category, count(*) AS count
FROM item_raw GROUP BY main_category
QUALIFY rank <= 10
"""


def most_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items holding the most reviews, their share of all reviews and their users."""
    reviews = read_table(spark, data_dir, REVIEW_RAW)
    total = reviews.select(F.count(F.lit(1)).cast("double")).scalar()
    per_item = reviews.filter(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("user_id").alias("users")
    )
    order = [F.col("reviews").desc(), F.col("parent_asin").asc()]
    top = per_item.orderBy(*order).limit(TOP_N)
    rank = F.row_number().over(profiling.ordered_window(*order)).cast("int")
    return top.select(
        rank.alias("rank"), "parent_asin", "reviews", (F.col("reviews") / total).alias("share"), "users"
    )


MOST_REVIEWED_ITEMS_SQL = """
WITH g AS (
  SELECT parent_asin, count(*) AS reviews, count(DISTINCT user_id) AS users
  FROM review_raw WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, parent_asin) AS INTEGER) AS rank,
       parent_asin, reviews, reviews / (SELECT count(*) FROM review_raw) AS share, users
FROM g QUALIFY rank <= 10
"""


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the item table, from its metadata."""
    return profiling.schema_report(spark, read_table(spark, data_dir, ITEM_RAW))


def null_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL percentage of every column of the item table."""
    return profiling.null_profile(read_table(spark, data_dir, ITEM_RAW))


def profile_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, top main categories and missing rates in one row."""
    return profiling.profile_table(read_table(spark, data_dir, ITEM_RAW))


PREVIEW_COLUMNS = ("parent_asin", "title", "price", "rating_number", "main_category")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable five-row preview of the item table."""
    order = [
        F.col(c).asc_nulls_first() for c in ("parent_asin", "price", "rating_number", "title")
    ]
    return profiling.preview(read_table(spark, data_dir, ITEM_RAW), list(PREVIEW_COLUMNS), order, 5)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY parent_asin NULLS FIRST, price NULLS FIRST,
            rating_number NULLS FIRST, title NULLS FIRST) AS INTEGER) AS position,
       parent_asin, title, price, rating_number, main_category
FROM item_raw QUALIFY position <= 5
"""


def duplicate_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys held by more than one record, with their distinct records."""
    return profiling.duplicate_keys(read_table(spark, data_dir, ITEM_RAW), "parent_asin")


DUPLICATE_ITEM_KEYS_SQL = """
SELECT parent_asin, sum(copies) AS records, count(*) AS distinct_records
FROM (SELECT *, count(*) AS copies FROM item_raw WHERE parent_asin IS NOT NULL GROUP BY ALL)
GROUP BY parent_asin HAVING sum(copies) > 1
"""


def landing_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows and distinct item keys per kind and category."""
    parts = []
    for kind, table in (("review", REVIEW_LANDED), ("meta", ITEM_LANDED)):
        counts = profiling.count_by_key(
            read_table(spark, data_dir, table), "category", "rows", {"items": "parent_asin"}
        )
        parts.append(counts.select(F.lit(kind).alias("kind"), "category", "rows", "items"))
    return parts[0].unionByName(parts[1])


LANDING_PARTITION_COUNTS_SQL = """
SELECT 'review' AS kind, category, count(*) AS rows, count(DISTINCT parent_asin) AS items
FROM review_landed GROUP BY category
UNION ALL
SELECT 'meta' AS kind, category, count(*) AS rows, count(DISTINCT parent_asin) AS items
FROM item_landed GROUP BY category
"""


# Epoch values below this many milliseconds fall before March 1973, far older
# than any review of the catalog; such values are almost surely in seconds.
SECONDS_LIKE_BELOW_MS = 100_000_000_000


def epoch_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: reviews with a time, those whose time looks like seconds, and their share.

    Cleaning reads every time as milliseconds, so values written in seconds
    land in 1970; this report sizes them before anyone relies on review times."""
    reviews = read_table(spark, data_dir, REVIEW_RAW).filter(F.col("timestamp").isNotNull())
    seconds_like = F.col("timestamp") < F.lit(SECONDS_LIKE_BELOW_MS)
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("timed_reviews"),
        F.count_if(seconds_like).alias("seconds_like"),
    ).withColumn("share", F.col("seconds_like") / F.col("timed_reviews"))


EPOCH_UNIT_REPORT_SQL = """
SELECT category, count(*) AS timed_reviews,
       count(*) FILTER (WHERE timestamp < 100000000000) AS seconds_like,
       count(*) FILTER (WHERE timestamp < 100000000000) / count(*) AS share
FROM review_raw WHERE timestamp IS NOT NULL GROUP BY category
"""


# The item table's columns in table order, for the plain-SQL statements below.
ITEM_RAW_COLUMNS = (
    "parent_asin", "main_category", "title", "average_rating", "rating_number", "features", "description",
    "price", "images", "videos", "store", "categories", "details", "brand", "bought_together", "category",
)

NULL_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM item_raw"
    for i, c in enumerate(ITEM_RAW_COLUMNS)
)

PROFILE_ITEM_TABLE_SQL = f"""
WITH top AS (
  SELECT main_category, count(*) AS count FROM item_raw GROUP BY main_category
  ORDER BY count DESC, main_category ASC NULLS FIRST LIMIT 10)
SELECT count(*) AS total_records, CAST({len(ITEM_RAW_COLUMNS)} AS INTEGER) AS column_count,
  (1 - count(brand) / count(*)) * 100 AS brand_missing_pct,
  (1 - count(title) / count(*)) * 100 AS title_missing_pct,
  (1 - count(description) / count(*)) * 100 AS description_missing_pct,
  (SELECT list({{'main_category': main_category, 'count': count}} ORDER BY count DESC, main_category ASC NULLS FIRST)
   FROM top) AS top_main_categories
FROM item_raw
"""
