"""The summary jobs against plain SQL, and landing and parsing cases that once lost data."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfscope.functions import parsing, text


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


def test_far_times_and_line_separators(spark):
    df = spark.createDataFrame([("9100000000000000", "abc \u0085")], "t string, x string")
    row = df.select(parsing.epoch_ms_seconds(F.col("t")).alias("s"), text.tokenize(F.col("x")).alias("w")).first()
    assert row.s == 9_100_000_000_000
    assert row.w == ["abc", "\u0085"]
