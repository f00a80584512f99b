"""Tables replaced all at once, item records merged by crawl, and recommendation measures."""

import os

import pytest
from pyspark.sql import functions as F
from shelfscope.plans import refresh_jobs
from shelfscope.sources import versions
from shelfscope.sources.tables import fresh_output_path


def test_failed_write_keeps_the_old_table(spark):
    root = fresh_output_path(spark, "versions")
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, root)
    versions.replace_table(spark.range(5), root)
    old = versions.read_current(spark, root)
    broken = versions.read_current(spark, root).withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        versions.replace_table(broken, root)
    assert versions.read_current(spark, root).count() == 5
    versions.replace_table(versions.read_current(spark, root).where("id > 2"), root)
    assert versions.read_current(spark, root).count() == 2 and old.count() == 5


def landed_items(spark, rows):
    names = ["parent_asin", "rating_number", "price", "title", "store"]
    rest = ["average_rating", "categories", "features", "description"]
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names)).select("*", *[F.lit(None).cast("string").alias(c) for c in rest])


def test_crawl_replaces_whole_records(spark):
    root = fresh_output_path(spark, "items")
    stored = landed_items(spark, [("a", "3", "1.5", "old a", "s"), ("b", "3", "1.0", "low", "s"), ("b", "3", "2.0", "high", None), ("None", "1", "1", "x", "y")])
    crawl = landed_items(spark, [("a", None, "nan", "new a", "None"), ("c", "1", "NaN", "c", "z"), ("c", "1", "0.5", "c", "z"), (None, "1", "1", "x", "y")])
    versions.replace_table(refresh_jobs.item_records(stored), root)
    expected = [("a", None, None, None, "new a", True), ("b", 3, 2.0, None, "high", False), ("c", 1, 0.5, "z", "c", True)]
    for _ in range(2):
        table = refresh_jobs.refresh_item_table(spark, root, crawl)
        assert sorted(tuple(row) for row in table.select("parent_asin", "rating_number", "price", "store", "clean_title", "from_crawl").collect()) == expected
