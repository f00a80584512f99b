"""Equi-joins that stay balanced when a few keys hold much of the data.

A sort-merge join sends every row of one key to one task.  When one item or
user holds a large share of the rows (a third, say), that task does a large
share of the work.  :func:`skew_aware_join` deals the rows of the few *hot*
keys over many tasks and gives each of these tasks a copy of the partner
rows.  All rows take one shuffle join, and the input is read once.

Only the hot keys themselves are broadcast.  Each holds at least
``hot_share`` of the rows, so there are at most ``1 / hot_share`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding at least this share of the rows is treated as hot.
HOT_SHARE = 0.01
# Number of parts the rows of a hot key are dealt into.
HOT_PARTS = 64


def hot_keys_of_counts(counts: DataFrame, key: str, rows: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Hot keys from a table of row counts per key (``key``, ``rows``).

    The total is the sum of the counts (a scalar subquery over the same
    aggregate, so Spark computes the counts once); NULL is never hot."""
    total = counts.select(F.sum(rows).cast("double")).scalar()
    return counts.filter(F.col(key).isNotNull() & (F.col(rows) >= total * F.lit(hot_share))).select(key)


def hot_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows: at most ``1 / hot_share`` of them."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return hot_keys_of_counts(counts, key, "_rows", hot_share)


def skew_aware_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = HOT_SHARE,
    hot: DataFrame | None = None,
    parts: int = HOT_PARTS,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys of ``big`` dealt over ``parts`` tasks.

    ``how`` is ``inner``, ``left`` or ``left_semi``.  A row's part follows from its
    values, so a repeated task deals it alike.  The result has the same rows
    as the plain join.  ``hot`` may pass the hot keys when they are already
    known (for example from counts the caller has anyway)."""
    if how not in ("inner", "left", "left_semi"):
        raise ValueError("skew_aware_join supports inner, left and left_semi joins")
    hot = F.broadcast((hot_keys(big, key, hot_share) if hot is None else hot).withColumn("_hot", F.lit(True)))
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(parts)).cast("int")
    dealt = big.join(hot, key, "left").withColumn("_part", F.when(F.col("_hot"), part).otherwise(0)).drop("_hot")
    all_parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copies = small.join(hot, key, "left").withColumn("_part", F.explode(all_parts)).drop("_hot")
    return dealt.join(copies, [key, "_part"], how).drop("_part")
