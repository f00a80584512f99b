"""Hashed feature buckets for terms.

Item vectors put each term into one of ``num_features`` buckets by the
standard 32-bit MurmurHash3 (x86 variant, seed 42) of its UTF-8 bytes, read as
a signed integer, then the non-negative remainder.  That is exactly Spark ML's
``HashingTF``, which runs in the JVM and counts a whole token list per row, so
term frequencies need no explode and no shuffle.  (Spark SQL's ``hash()``
uses the same seed but mixes the last one to three bytes differently, so it
disagrees for most terms and is not used.)

``HashingTF`` yields an ML vector; one JSON round trip per row turns it into
plain ``indices``/``values`` arrays that SQL expressions can work on.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 10_000

# Layout of a Spark ML vector as plain SQL types.
VECTOR_STRUCT = "type tinyint, size int, indices array<int>, values array<double>"


def with_hashed_counts(
    df: DataFrame, terms: str, out: str, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Add ``out``: ``struct(indices, values)`` of the term counts per bucket.

    Indices are sorted and unique; values are raw counts (as doubles)."""
    vec = f"__tf_{out}"
    hashed = HashingTF(inputCol=terms, outputCol=vec, numFeatures=num_features).transform(df)
    parsed = F.from_json(F.to_json(F.struct(F.col(vec).alias("v"))), f"v struct<{VECTOR_STRUCT}>")["v"]
    return hashed.withColumn(
        out, F.struct(parsed["indices"].alias("indices"), parsed["values"].alias("values"))
    ).drop(vec)


def with_term_bucket(
    df: DataFrame, term: str, out: str, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Add ``out``: the bucket of a single term (NULL for a NULL term)."""
    arr = f"__terms_{out}"
    counted = with_hashed_counts(
        df.withColumn(arr, F.when(F.col(term).isNotNull(), F.array(F.col(term)))), arr, f"__c_{out}", num_features
    )
    return counted.withColumn(out, F.element_at(F.col(f"__c_{out}.indices"), 1)).drop(arr, f"__c_{out}")
