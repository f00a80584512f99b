"""Text and value cleaning jobs over the review and item tables.

Jobs that inspect one column work on its distinct values: the distinct is a
partial-then-final aggregate, and the cleaning expression then runs once per
value.  The ``*_SQL`` constants state results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions import parsing, text
from shelfscope.functions.hashing import with_term_bucket
from shelfscope.operators import cleaning, features
from shelfscope.plans.recommendations import clean_item_table, clean_review_table, load_stop_words
from shelfscope.sources import landing
from shelfscope.sources.tables import (
    ITEM_LANDED,
    ITEM_RAW,
    REVIEW_LANDED,
    REVIEW_RAW,
    fresh_output_path,
    read_table,
    write_parquet,
)


def _distinct(spark: SparkSession, data_dir: str, table: str, column: str, alias: str | None = None,
              keep_null: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, table).select(F.col(column).alias(alias or column))
    if not keep_null:
        df = df.filter(F.col(alias or column).isNotNull())
    return df.distinct()


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned reviews, written as Parquet (replacing the previous output)."""
    path = fresh_output_path(spark, "clean_reviews")
    write_parquet(clean_review_table(spark, data_dir), path)
    return spark.read.parquet(path)


_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _sql_number(column: str, sql_type: str) -> str:
    """A decimal text after stripping white space, 'nan' in any case as NaN, else NULL."""
    t = _TRIM.format(c=column)
    return (f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CAST({t} AS {sql_type}) "
            f"WHEN lower({t}) = 'nan' THEN CAST('nan' AS {sql_type}) END")


CLEAN_REVIEWS_SQL = f"""
WITH t AS (
  SELECT *, {_sql_number("rating", "FLOAT")} AS r, {_sql_number("helpful_vote", "DOUBLE")} AS hv,
         {_sql_number("timestamp", "DOUBLE")} AS ms
  FROM review_landed)
SELECT user_id, parent_asin, asin, r AS rating, coalesce(title, '') AS title, coalesce(text, '') AS text,
  CASE WHEN NOT isnan(hv) AND trunc(hv) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(hv) AS INTEGER) END
    AS helpful_vote,
  coalesce(verified_purchase IN ('TRUE', 'true', 'True'), false) AS verified_purchase,
  CASE WHEN NOT isnan(ms) THEN make_timestamp(CAST(floor(ms / 1000) AS BIGINT) * 1000000) END AS timestamp,
  images, category
FROM t WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND r IS NOT NULL AND NOT isnan(r)
"""

_STRIP = "translate(coalesce({c}, ''), '[]''\"', '')"

CLEAN_ITEMS_SQL = f"""
WITH t AS (
  SELECT parent_asin, {_sql_number("average_rating", "FLOAT")} AS average_rating,
    {_sql_number("rating_number", "DOUBLE")} AS n, {_sql_number("price", "FLOAT")} AS price, store,
    {_STRIP.format(c="title")} AS clean_title, {_STRIP.format(c="categories")} AS clean_categories,
    left({_STRIP.format(c="features")}, 500) AS clean_features,
    left({_STRIP.format(c="description")}, 1000) AS clean_description
  FROM item_landed WHERE parent_asin IS NOT NULL)
SELECT parent_asin, average_rating,
  CASE WHEN NOT isnan(n) AND sign(n) * floor(abs(n) + 0.5) BETWEEN -2147483648 AND 2147483647
       THEN CAST(sign(n) * floor(abs(n) + 0.5) AS INTEGER) END AS rating_number,
  price, store, clean_title, clean_categories, clean_features, clean_description,
  concat_ws(' ', clean_title, clean_categories, clean_features, clean_description) AS combined_text
FROM t
"""


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-column item table, written as Parquet (replacing the previous output)."""
    path = fresh_output_path(spark, "clean_items")
    write_parquet(clean_item_table(spark, data_dir), path)
    return spark.read.parquet(path)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item titles as lower-case ASCII words, with their tokens."""
    return cleaning.clean_titles(read_table(spark, data_dir, ITEM_RAW))


def title_cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned title prefixes and first tokens, per distinct (item, title)."""
    titles = read_table(spark, data_dir, ITEM_RAW).select("parent_asin", "title").distinct()
    return cleaning.title_comparison(cleaning.clean_titles(titles))


def split_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each distinct cleaned title."""
    cleaned = cleaning.clean_titles(read_table(spark, data_dir, ITEM_RAW)).select("title_clean").distinct()
    return cleaned.withColumn("tokens", text.split_tokens(F.col("title_clean")))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct title, lower-cased by full Unicode rules."""
    return _distinct(spark, data_dir, ITEM_RAW, "title").withColumn("lowered", text.lowercase(F.col("title")))


def strip_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct title with markup tags replaced by spaces."""
    return _distinct(spark, data_dir, ITEM_RAW, "title", keep_null=False).withColumn(
        "stripped", text.strip_html(F.col("title"))
    )


STRIP_HTML_TAGS_SQL = (
    "SELECT DISTINCT title, regexp_replace(title, '<[^>]+>', ' ', 'g') AS stripped "
    "FROM item_raw WHERE title IS NOT NULL"
)


def keep_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct title with every non a-z, 0-9, white-space character made a space."""
    return _distinct(spark, data_dir, ITEM_RAW, "title", keep_null=False).withColumn(
        "kept", text.keep_alphanumeric(F.col("title"))
    )


# Unicode White_Space as an explicit class (the SQL engine's \s is ASCII only).
UNICODE_SPACE_CLASS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

KEEP_ALPHANUMERIC_SQL = (
    "SELECT DISTINCT title, regexp_replace(title, '[^a-z0-9" + UNICODE_SPACE_CLASS + "]', ' ', 'g') AS kept "
    "FROM item_raw WHERE title IS NOT NULL"
)

COLLAPSE_WHITESPACE_SQL = (
    "SELECT DISTINCT text, trim(regexp_replace(text, '[" + UNICODE_SPACE_CLASS + "]+', ' ', 'g')) AS collapsed "
    "FROM review_raw WHERE text IS NOT NULL"
)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text with white-space runs collapsed and ends trimmed."""
    return _distinct(spark, data_dir, REVIEW_RAW, "text", keep_null=False).withColumn(
        "collapsed", text.collapse_whitespace(F.col("text"))
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each distinct review text (NULL read as an empty text)."""
    return _distinct(spark, data_dir, REVIEW_RAW, "text").withColumn("tokens", text.tokenize(F.col("text")))


def _filtered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, REVIEW_RAW).select(
        F.coalesce(F.col("text"), F.lit("")).alias("text")
    ).distinct()
    words = load_stop_words(spark, data_dir)
    return features.with_terms(texts, "text", words, "filtered")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each distinct review text without stop words; order and repeats kept."""
    return _filtered_texts(spark, data_dir)


def hashed_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term left after stop-word removal, its hash bucket and its document count."""
    terms = _filtered_texts(spark, data_dir).select(F.explode(F.array_distinct("filtered")).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    return with_term_bucket(counted, "term", "bucket").select(
        "term", F.col("bucket").cast("int"), "documents"
    )


def parse_lenient_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed price text read as a float, NULL when unreadable."""
    return _distinct(spark, data_dir, ITEM_LANDED, "price", "price_text").withColumn(
        "price", parsing.lenient_float(F.col("price_text"))
    )


# A decimal number after stripping surrounding white space; 'nan' in any case is NaN.
PARSE_LENIENT_FLOAT_SQL = r"""
SELECT DISTINCT price AS price_text,
  CASE WHEN regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS FLOAT)
       WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) = 'nan' THEN CAST('nan' AS FLOAT)
  END AS price
FROM item_landed
"""


def parse_lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed integer text, truncated and rounded."""
    votes = read_table(spark, data_dir, REVIEW_LANDED).select(F.col("helpful_vote").alias("value_text"))
    counts = read_table(spark, data_dir, ITEM_LANDED).select(F.col("rating_number").alias("value_text"))
    values = votes.unionByName(counts).distinct()
    return values.select(
        "value_text",
        parsing.truncated_int(F.col("value_text")).alias("truncated"),
        parsing.rounded_int(F.col("value_text")).alias("rounded"),
    )


PARSE_LENIENT_INT_SQL = r"""
WITH v AS (
  SELECT DISTINCT value_text FROM (
    SELECT helpful_vote AS value_text FROM review_landed
    UNION ALL SELECT rating_number FROM item_landed)),
n AS (
  SELECT value_text,
    CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x
  FROM v)
SELECT value_text,
  CASE WHEN trunc(x) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(x) AS INTEGER) END AS truncated,
  CASE WHEN sign(x) * floor(abs(x) + 0.5) BETWEEN -2147483648 AND 2147483647
       THEN CAST(sign(x) * floor(abs(x) + 0.5) AS INTEGER) END AS rounded
FROM n
"""


def parse_verified_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct verified-purchase text as a never-NULL boolean."""
    return _distinct(spark, data_dir, REVIEW_LANDED, "verified_purchase", "flag_text").withColumn(
        "verified", parsing.parse_flag(F.col("flag_text"))
    )


PARSE_VERIFIED_FLAG_SQL = (
    "SELECT DISTINCT verified_purchase AS flag_text, "
    "coalesce(verified_purchase IN ('TRUE', 'true', 'True'), false) AS verified FROM review_landed"
)


def review_time_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed epoch-millisecond text as whole seconds and a timestamp."""
    values = _distinct(spark, data_dir, REVIEW_LANDED, "timestamp", "ts_text")
    return values.select(
        "ts_text",
        parsing.epoch_ms_seconds(F.col("ts_text")).alias("epoch_seconds"),
        parsing.epoch_ms_to_timestamp(F.col("ts_text")).alias("review_time"),
    )


REVIEW_TIME_FROM_EPOCH_SQL = f"""
WITH t AS (SELECT DISTINCT timestamp AS ts_text FROM review_landed),
n AS (SELECT ts_text, {_sql_number("ts_text", "DOUBLE")} AS ms FROM t)
SELECT ts_text,
  CASE WHEN NOT isnan(ms) THEN CAST(floor(ms / 1000) AS BIGINT) END AS epoch_seconds,
  CASE WHEN NOT isnan(ms) THEN make_timestamp(CAST(floor(ms / 1000) AS BIGINT) * 1000000) END AS review_time
FROM n
"""


def strip_list_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed category list text without brackets and quotes."""
    return _distinct(spark, data_dir, ITEM_LANDED, "categories", "categories_text").withColumn(
        "stripped", text.strip_list_syntax(F.col("categories_text"))
    )


STRIP_LIST_SYNTAX_SQL = (
    "SELECT DISTINCT categories AS categories_text, "
    "translate(coalesce(categories, ''), '[]''\"', '') AS stripped FROM item_landed"
)


def truncate_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped feature and description texts cut to 500 and 1,000 characters."""
    pairs = read_table(spark, data_dir, ITEM_LANDED).select("features", "description").distinct()
    return pairs.select(
        "features",
        "description",
        text.truncate_text(text.strip_list_syntax(F.col("features")), cleaning.FEATURES_MAX_CHARS).alias(
            "clean_features"
        ),
        text.truncate_text(
            text.strip_list_syntax(F.col("description")), cleaning.DESCRIPTION_MAX_CHARS
        ).alias("clean_description"),
    )


TRUNCATE_ITEM_TEXT_SQL = """
SELECT DISTINCT features, description,
  left(translate(coalesce(features, ''), '[]''"', ''), 500) AS clean_features,
  left(translate(coalesce(description, ''), '[]''"', ''), 1000) AS clean_description
FROM item_landed
"""


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews with user, item and a usable rating."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, REVIEW_RAW))


# Some stored NaN bit patterns escape DuckDB's isnan(); their text form is 'nan'.
DROP_INCOMPLETE_REVIEWS_SQL = (
    "SELECT * FROM review_raw WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL "
    "AND rating IS NOT NULL AND lower(CAST(rating AS VARCHAR)) NOT IN ('nan', '-nan')"
)


def stringify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews with every column turned into a string, NULL kept."""
    return landing.stringify_columns(read_table(spark, data_dir, REVIEW_RAW))
