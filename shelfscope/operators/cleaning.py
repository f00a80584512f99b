"""Typing and cleaning of landed reviews, item metadata and item titles.

Every function here is a narrow transformation (project and filter): no
shuffle, and predicates on source columns reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import parsing, text

# Columns a review must have for it to be usable.
REVIEW_REQUIRED = ("user_id", "parent_asin", "rating")

# Cuts applied to stripped item texts, in characters.
FEATURES_MAX_CHARS = 500
DESCRIPTION_MAX_CHARS = 1000

# Columns of the clean item table, in order.
CLEAN_ITEM_COLUMNS = (
    "parent_asin",
    "average_rating",
    "rating_number",
    "price",
    "store",
    "clean_title",
    "clean_categories",
    "clean_features",
    "clean_description",
    "combined_text",
)


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns in one projection: ``{output_name: source}``.

    A source may name a struct field with a dotted path (``"details.brand"``);
    columns not named are dropped, and the scan reads only what is kept."""
    return df.select(*[F.col(source).alias(name) for name, source in mapping.items()])


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in the named columns by their default values."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def usable_rating(rating: Column) -> Column:
    """A rating is usable when it is neither NULL nor NaN."""
    return rating.isNotNull() & ~F.isnan(rating)


def drop_incomplete(df: DataFrame, required=REVIEW_REQUIRED, rating: str = "rating") -> DataFrame:
    """Keep rows whose required columns are all set and whose rating is a number."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    if rating in df.columns:
        cond = cond & usable_rating(F.col(rating))
    return df.filter(cond)


# Texts that landing wrote for missing values.
MISSING_TOKENS = ("None", "nan")


def null_tokens(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """All-string records in which every value that is exactly one of ``tokens`` is NULL."""
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns]) if tokens else df


def clean_reviews(landed: DataFrame, missing: tuple[str, ...] = ()) -> DataFrame:
    """Type landed all-string reviews and drop those lacking user, item or rating.

    rating becomes a float (NaN and unreadable rows are dropped), helpful_vote
    an int cut toward zero, verified_purchase a never-NULL boolean, timestamp
    a whole-second timestamp from epoch milliseconds; NULL titles and texts
    become ``""``.  Other columns pass through unchanged.  Texts named in
    ``missing`` count as NULL in every column."""
    landed = null_tokens(landed, missing)
    typed = {
        "rating": parsing.lenient_float(F.col("rating")),
        "helpful_vote": parsing.truncated_int(F.col("helpful_vote")),
        "verified_purchase": parsing.parse_flag(F.col("verified_purchase")),
        "timestamp": parsing.epoch_ms_to_timestamp(F.col("timestamp")),
    }
    out = landed.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in landed.columns]
    )
    return drop_incomplete(fill_defaults(out, {"title": "", "text": ""}))


def clean_items(
    landed: DataFrame,
    features_max_chars: int = FEATURES_MAX_CHARS,
    description_max_chars: int = DESCRIPTION_MAX_CHARS,
    missing: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Turn landed all-string item metadata into the ten-column item table.

    Numbers are parsed leniently (rating_number rounded), list texts lose
    their brackets and quotes, features and description are cut after
    stripping, and ``combined_text`` joins the four clean texts with spaces.
    Texts named in ``missing`` count as NULL in every column, and the columns
    named in ``keep`` pass through behind the ten."""
    landed = null_tokens(landed, missing)
    clean_title = text.strip_list_syntax(F.col("title"))
    clean_categories = text.strip_list_syntax(F.col("categories"))
    clean_features = text.truncate_text(text.strip_list_syntax(F.col("features")), features_max_chars)
    clean_description = text.truncate_text(
        text.strip_list_syntax(F.col("description")), description_max_chars
    )
    stage = landed.filter(F.col("parent_asin").isNotNull()).select(
        F.col("parent_asin"),
        parsing.lenient_float(F.col("average_rating")).alias("average_rating"),
        parsing.rounded_int(F.col("rating_number")).alias("rating_number"),
        parsing.lenient_float(F.col("price")).alias("price"),
        F.col("store"),
        clean_title.alias("clean_title"),
        clean_categories.alias("clean_categories"),
        clean_features.alias("clean_features"),
        clean_description.alias("clean_description"),
        *keep,
    )
    table = stage.withColumn(
        "combined_text",
        text.combine_text(
            F.col("clean_title"),
            F.col("clean_categories"),
            F.col("clean_features"),
            F.col("clean_description"),
        ),
    )
    return table.select(*CLEAN_ITEM_COLUMNS, *keep) if keep else table


def best_item_records(items: DataFrame) -> DataFrame:
    """One record for each item: its clean title, store and price.

    Of several records of an item the one with the most ratings counts, then the
    highest price, then the last title and store in code point order; NULL comes
    last.  The best record is a maximum, so nothing is sorted and each task sends
    one record per item at most."""
    best = F.max(F.struct("rating_number", "price", "clean_title", "store"))
    return items.groupBy("parent_asin").agg(best.alias("best")).select(
        "parent_asin", F.col("best.clean_title").alias("item_title"), "best.store", "best.price"
    )


def clean_titles(items: DataFrame) -> DataFrame:
    """Normalise titles to lower-case ASCII words and split them into tokens."""
    return (
        items.filter(F.col("title").isNotNull() & F.col("parent_asin").isNotNull())
        .select("parent_asin", "title")
        .withColumn("title_clean", text.clean_title(F.col("title")))
        .withColumn("title_tokens", text.split_tokens(F.col("title_clean")))
    )


def title_comparison(
    titles: DataFrame, prefix_chars: int = 100, first_tokens: int = 5
) -> DataFrame:
    """Raw and cleaned title prefixes and the first tokens, side by side."""
    return titles.select(
        "parent_asin",
        "title",
        F.substring("title", 1, prefix_chars).alias("raw_prefix"),
        F.substring("title_clean", 1, prefix_chars).alias("clean_prefix"),
        F.slice("title_tokens", 1, first_tokens).alias("first_tokens"),
    )


# Interactions keep these review columns, renaming the item key.
INTERACTION_COLUMNS = {"user_id": "user_id", "item_id": "parent_asin", "rating": "rating", "timestamp": "timestamp"}


def review_interactions(reviews: DataFrame) -> DataFrame:
    """Reduce typed reviews to ``user_id, item_id, rating, timestamp``, usable rows only."""
    return drop_incomplete(
        project_columns(reviews, INTERACTION_COLUMNS), required=("user_id", "item_id", "rating")
    )
