"""Keep stored results up to date with new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import cleaning
from shelfscope.sources import versions

# Of several records of an item the greatest by these columns counts.
_RECORD_ORDER = ("rating_number", "price", "average_rating", "clean_title", "store")
_RECORD = (*_RECORD_ORDER, *(c for c in cleaning.CLEAN_ITEM_COLUMNS if c not in ("parent_asin", *_RECORD_ORDER)))


def item_records(landed: DataFrame) -> DataFrame:
    """Clean items of landed metadata, with missing values and NaN numbers as NULL."""
    items = cleaning.clean_items(landed, missing=cleaning.MISSING_TOKENS)
    return items.select(*[F.nanvl(c, F.lit(None)).alias(c) if c in ("average_rating", "price") else F.col(c) for c in items.columns])


def merge_crawl(stored: DataFrame, crawl: DataFrame) -> DataFrame:
    """One record for each item of either table; an item of the crawl takes the crawl's record as a whole.

    Both have the columns of clean items; ``from_crawl`` tells where a record is from.
    The best record is a maximum, so one aggregation does the work without sorting a key's records."""
    both = crawl.withColumn("from_crawl", F.lit(True)).unionByName(stored.select(*crawl.columns).withColumn("from_crawl", F.lit(False)))
    best = both.groupBy("parent_asin").agg(F.max(F.struct("from_crawl", *_RECORD)).alias("best"))
    return best.select("parent_asin", "best.*").select(*cleaning.CLEAN_ITEM_COLUMNS, "from_crawl")


def refresh_item_table(spark: SparkSession, table_root: str, landed_crawl: DataFrame) -> DataFrame:
    """Merge a landed crawl into the item table at ``table_root``, replace the table all at once, and return it."""
    merged = merge_crawl(versions.read_current(spark, table_root), item_records(landed_crawl))
    versions.replace_table(merged, table_root)
    return versions.read_current(spark, table_root)
